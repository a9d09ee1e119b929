"""Every operator gives a defined result on odd rows and on an empty table."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (
    digests, infill, language, lines, mixing, neural_lm, periods, pieces, quality_model, repetition, simhash, token_files, toxicity,
)


def _exact(docs, work, _):
    index = digests.open_index(docs.sparkSession, f"{work}/index")
    return digests.deduplicate(docs, index, work)


def _files(docs, work, tokenizer_file):
    token_files.write(docs, tokenizer_file("word_bpe_49k.json").decode(), work)
    return token_files.read(docs.sparkSession, work)


OPERATORS = {
    "toxicity": lambda d, w, t: toxicity.score(d, toxicity.fit(d, d)),
    "language": lambda d, w, t: language.identify(d, language.fit(d)),
    "quality": lambda d, w, t: repetition.assess(d),
    "pieces": lambda d, w, t: pieces.round_trip(d, t("piece_bpe_32k.model"), keep_ids=True),
    "near duplicates": lambda d, w, t: simhash.group(d, w),
    "token files": _files,
    "lines": lambda d, w, t: lines.drop_repeated(d, w),
    "exact duplicates": _exact,
    "fill in middle": lambda d, w, t: infill.fill_in_middle(d),
    "periodic runs": lambda d, w, t: periods.summary(d),
    "learned quality": lambda d, w, t: quality_model.score(d, quality_model.fit(d, d.withColumn("quality", F.col("toxic")), w)),
    "model scores": lambda d, w, t: neural_lm.score(d.withColumn("held_out", F.col("doc_id") % 2 == 0), w),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_out_for_each_row_in(odd, work, tokenizer_file, name):
    out = OPERATORS[name](odd, work, tokenizer_file)
    assert sorted(r["doc_id"] for r in out.select("doc_id").collect()) == sorted(r["doc_id"] for r in odd.select("doc_id").collect())


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table(odd, work, tokenizer_file, name):
    assert OPERATORS[name](odd.limit(0), work, tokenizer_file).count() == 0


def test_mixture_of_odd_rows(odd, work):
    assert mixing.mix(odd, work, ["lang", "source"], share=1.0).columns == odd.columns
    assert mixing.choose(odd.limit(0), f"{work}/empty", ["lang"]).count() == 0


def test_defined_results_of_odd_texts(odd):
    found = {r["doc_id"]: r for r in language.identify(odd, language.fit(odd)).collect()}
    assert found[0]["lang_pred"] == found[1]["lang_pred"] == found[2]["lang_pred"] == "und" and found[3]["lang_pred"] == "en"
    counts = {r["doc_id"]: r for r in repetition.assess(odd).collect()}
    assert counts[0]["n_words"] == 0 and not counts[0]["kept"] and counts[5]["n_words"] == 60000 and counts[5]["base_failed"]


def test_one_row_stays_of_near_duplicates_with_repeats(spark, work):
    text = "one two three four five six seven"
    docs = spark.createDataFrame([(2, text, "a"), (2, text, "a"), (3, text, "b"), (None, text, "c"), (5, None, "d"), (5, None, "d")],
                                 "doc_id long, text string, source string")
    stay = simhash.keep_first(docs, work)
    assert stay.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["source"]) for r in stay.collect()) == [(0, "c"), (2, "a"), (5, "d")]
