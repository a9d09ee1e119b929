"""Operators on single texts against brute force, the tokenizer libraries and held-out rows."""

from __future__ import annotations

import json
import random

import numpy as np
import pytest

from ledgerlake.llm import huffman, language, neural_lm, pieces, repetition, token_files, toxicity


def _longest_repeats(words: list[str]) -> list[int]:
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(len(words)):
            k = 0
            while i != j and max(i, j) + k < len(words) and words[i + k] == words[j + k]:
                k += 1
            longest[i] = max(longest[i], k)
    return [x if x > 1 else 0 for x in longest]


def test_repeats_equal_brute_force():
    rng = random.Random(1)
    texts = [" ".join(rng.choices("aab" if i % 2 else "abcdef", k=rng.randint(0, 40))) for i in range(60)]
    for text, (_, row) in zip(texts, repetition.measure(texts, 4).iterrows(), strict=True):
        longest = _longest_repeats(text.split())
        covered = {i + k for i, n in enumerate(longest) if n >= 4 for k in range(n)}
        windows = {i + k for i, n in enumerate(longest) if n >= 3 for k in range(3)}
        assert row["n_words"] == len(longest) and row["longest_repeat"] == max(longest, default=0)
        assert row["n_repeat_words"] == len(windows)
        assert abs(row["repeated_share"] - len(covered) / max(1, len(longest))) < 1e-9


ALPHABET = ["a", "B", "e", "in", "the", " ", "  ", "\n", "\t", "é", "é", "́", "▁", "漢", "𝒳", "<s>", "<|endoftext|>", "\x00", "...", "!!", "'s", "12", "İ", "aaaa"]


def _random_texts(n: int) -> list[str]:
    rng = random.Random(2)
    return ["", " ", "a" * 3000, "ab" * 2000, *["".join(rng.choices(ALPHABET, k=rng.randint(1, 50))) for _ in range(n)]]


def test_pieces_equal_the_library(tokenizer_file):
    import sentencepiece

    model = tokenizer_file("piece_bpe_32k.model")
    library, own = sentencepiece.SentencePieceProcessor(model_proto=model), pieces.PieceTokenizer(model)
    texts = _random_texts(3000)
    for text, ids in zip(texts, own.encode(texts), strict=True):
        assert ids == [*library.encode(text), library.eos_id()]
        assert own.decode(ids) == library.decode(ids)


def test_words_with_marks_are_looked_up_by_their_parts(tokenizer_file):
    from tokenizers import Tokenizer

    text = tokenizer_file("word_bpe_49k.json").decode()
    library, table = Tokenizer.from_str(text), token_files.word_table(text)
    # Odd words made up for this test: marks next to other scripts, apostrophes, digits and special tokens.
    odd = ["well-known", "(naïve)", "it's-x", "(a)--'q'", "–-", "-–", "é-e", "5,000.00", "x≠y", "a-\u0301b", "a=\u0338b", "e\u0301t", "don't.",
           "a<|endoftext|>B,", "<|EndofText|>-x", "İ-X", "ß", "ворона,", "σς", "ŉ", "a_b`c", "日本-語"]
    ids, lengths = table.each([w.encode() for w in odd])
    assert [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])] == [library.encode(w, add_special_tokens=False).ids for w in odd]


def test_token_files_hold_what_the_library_encodes(spark, work, tokenizer_file):
    from tokenizers import Tokenizer

    text = tokenizer_file("word_bpe_49k.json").decode()
    texts = _random_texts(1500)
    token_files.write(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5), text, work, parts=3)
    library, start = Tokenizer.from_str(text), 0
    for row in token_files.read(spark, work, keep_ids=True).orderBy("doc_id").collect():
        want = [*library.encode(texts[row["doc_id"]], add_special_tokens=False).ids, 1]
        assert row["ids"] == want and row["start"] == start and row["n_tokens"] == len(want)
        start += len(want)


def test_tokenizer_that_minds_letter_case_is_refused(tokenizer_file):
    other = json.loads(tokenizer_file("word_bpe_49k.json"))
    other["normalizer"] = None
    with pytest.raises(ValueError, match="letter case"):
        token_files.word_table(json.dumps(other))


def test_huffman_codes_are_prefix_free_and_limited():
    rng = np.random.default_rng(1)
    counts = (2.0 ** rng.integers(0, 40, 300)).astype(np.int64)
    lengths = huffman.code_lengths(counts, 12)
    assert lengths.max() <= 12 and (0.5 ** lengths.astype(float)).sum() == 1
    book, runs = huffman.Codebook(lengths), rng.integers(1, 200, 40)
    ids = rng.integers(0, 300, runs.sum())
    assert (book.decode(*book.encode(ids, runs), runs) == ids).all()


def test_toxicity_of_insults_and_their_misspellings(spark):
    rng = random.Random(3)  # made-up words; "grobnik" stands for an insult
    text = lambda: " ".join("".join(rng.choices(["ta", "lo", "mi", "se", "run", "pa"], k=3)) for _ in range(30))
    seen = spark.createDataFrame([(i, text() + " grobnik" * (i % 2), i % 2) for i in range(400)], "doc_id long, text string, toxic int")
    model = toxicity.fit(seen, seen)
    clean = [text() for _ in range(100)]
    score = lambda word: toxicity.score_texts([f"{t} {word}" for t in clean], model)
    assert (score("grobnik") > 0.5).mean() >= 0.95
    # The misspelt word was never seen, yet it makes the same text more toxic than a common word does.
    assert (score("gr0bnik") > score("talomi")).all()


def test_language_proportions(spark):
    rng = random.Random(4)  # two made-up languages
    text = lambda parts, n: " ".join("".join(rng.choices(parts, k=3)) for _ in range(n))
    x, y = ["tha", "ing", "ow"], ["üß", "ker", "zu"]
    rows = [(i, text(y if i % 2 else x, 40), "yy" if i % 2 else "xx") for i in range(100)]
    model = language.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    share = language.mixtures([text(x, 50), text(y, 50), text(x, 60) + " " + text(y, 20)], model)
    assert share[0, 0] == 1 and share[1, 1] == 1 and abs(share[2, 0] - 0.75) < 0.05


def test_model_scores(spark, work):
    rng = random.Random(5)  # two made-up languages, so the words before tell the next one
    words = [[a + b for a in "bcdfg" for b in "aeiou"], [a + b for a in "KLMNP" for b in ("ar", "or", "er", "ir")]]
    rows = [(i, " ".join(rng.choices(words[i % 2], k=60)), i % 10 == 0) for i in range(400)]
    out = {r["doc_id"]: r for r in neural_lm.score(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean"), work, common=30).collect()}
    counts, total = {}, 0
    for i, text, held in rows:
        if not held:
            total += 61
            for w in text.lower().split():
                counts[w] = counts.get(w, 0) + 1
    ends = sum(not r[2] for r in rows)
    for i, text, _ in rows[:20]:
        want = sum(np.log10((c + 0.1) / (total + 0.1 * (len(counts) + 2))) for c in [*(counts.get(w, 0) for w in text.lower().split()), ends])
        assert abs(out[i]["base_score"] - want) < 1e-6 and out[i]["train_tokens"] == total and out[i]["n_tokens"] == 61
    held = [r for r in out.values() if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_symbol_probabilities_equal_brute_force_and_sum_to_one():
    symbols, rng = 130, np.random.default_rng(1)
    weights = neural_lm.Weights.start(rng.dirichlet(np.ones(symbols)), 1)
    text = lambda *s: np.array(s, "<u2").tobytes()
    each = np.array([neural_lm.log_probabilities([text(5, 129, s)], weights)[0][2] for s in range(symbols)])
    assert abs((10 ** each).sum() - 1) < 1e-4
    expected = np.append(sum(weights.context[c] * weights.place[k] for k, c in enumerate([129, 5, symbols, symbols, symbols])), 1)
    softmax = lambda x: np.exp(x - x.max()) / np.exp(x - x.max()).sum()
    groups = softmax(weights.group @ expected)
    for s in range(symbols):
        own = slice(s // weights.size * weights.size, (s // weights.size + 1) * weights.size)
        inside = softmax(weights.symbol[own] @ expected)
        assert abs(10 ** each[s] - groups[s // weights.size] * inside[s % weights.size]) < 1e-5


def test_training_steps_equal_brute_force_with_each_context_looked_up_once():
    symbols, rng = 130, np.random.default_rng(2)
    texts = [rng.integers(0, symbols, n) for n in (1, 700, 3, 40)]
    run = neural_lm.runs([t.astype("<u2").tobytes() for t in texts], symbols)
    assert run.size < 1.4 * sum(map(len, texts))  # five vectors a token if each target looked up its own context
    weights = neural_lm.Weights.start(rng.dirichlet(np.ones(symbols)), 1)
    noise = neural_lm.Noise(neural_lm.by_group(rng.dirichlet(np.ones(symbols)), weights.size), groups=32, symbols=2)
    start, squares = weights.like(weights.flat()), weights.like(np.zeros(weights.flat().size))
    neural_lm.learn(weights, squares, run, noise, np.random.default_rng(3))

    target, rng = np.concatenate(texts), np.random.default_rng(3)
    groups, drawn = noise.draw_groups(rng), noise.draw_symbols(target // weights.size, rng)
    error = lambda x: 1 / (1 + np.exp(-x))
    context, place, at = np.zeros(start.context.shape), np.zeros(start.place.shape), 0
    for text in texts:
        for i, s in enumerate(text):
            before = [text[i - k] if i >= k else symbols for k in range(1, 6)]
            expected = np.append((start.context[before] * start.place).sum(0), 1)
            g, back = s // weights.size, 0
            choices = [(start.group, noise.group_odds, g, 1), *((start.group, noise.group_odds, x, 0) for x in groups),
                       (start.symbol, noise.symbol_odds, s, 1), *((start.symbol, noise.symbol_odds, x, 0) for x in drawn[:, at])]
            for vectors, odds, x, true in choices:
                back = back + (true - error(vectors[x] @ expected - odds[x])) * vectors[x]
            for k, b in enumerate(before):
                context[b] += back[:-1] * start.place[k]
                place[k] += back[:-1] * start.context[b]
            at += 1
    assert np.allclose(np.sqrt(squares.context), abs(context), rtol=1e-3, atol=1e-4)
    assert np.allclose(np.sqrt(squares.place), abs(place), rtol=1e-3, atol=1e-3)


def test_noise_comes_as_often_as_the_symbols():
    share = neural_lm.by_group(np.random.default_rng(4).dirichlet(np.full(130, 0.3)), 12)
    noise = neural_lm.Noise(share, groups=32, symbols=2)
    drawn = noise.limit + np.bincount(noise.other, 1 - noise.limit, minlength=share.size)
    assert np.allclose(drawn.reshape(share.shape) / 12, share / share.sum(1, keepdims=True), atol=1e-9)


def test_repeated_rows_score_alike(spark, work):
    rows = [(i, f"common words and w{i % 50}", i % 10 == 0) for i in range(200)]
    docs = spark.createDataFrame([*rows, (7, "unseen x1 x2", True), (7, "unseen x1 x2", True)], "doc_id long, text string, held_out boolean")
    out = [r for r in neural_lm.score(docs, work, common=10).collect() if r["held_out"] and r["n_tokens"] == 4]
    alone = neural_lm.score(docs.dropDuplicates(), f"{work}/once", common=10).where("held_out AND n_tokens = 4").collect()
    assert [tuple(r)[:6] for r in out] == [tuple(alone[0])[:6]] * 2


def test_steps_of_a_symbol_are_summed_without_loss():
    # A common symbol gets thousands of small steps beside a large one.
    steps = np.full((1, 20_001), 0.01, np.float32)
    steps[0, 0] = 1e6
    weights, squares = np.zeros((3, 1), np.float32), np.zeros((3, 1), np.float32)
    neural_lm._climb(weights, squares, np.full(20_001, 1, np.uint16), steps, 0.5)
    assert np.sqrt(squares[:, 0]).tolist() == pytest.approx([0, 1e6 + 200, 0], rel=1e-6)
    assert weights[:, 0].tolist() == pytest.approx([0, 0.5, 0])
