"""Mixing sources to target weights over a tree of labels.

A token budget runs down a tree, such as domain, language, source, split at each node by the
weights of its children. A child that can't supply its part gives the rest to its siblings, and
only what no sibling can use goes up to the siblings of its parent. Each leaf then takes whole
passes over its documents (epochs) and, in the seeded order of the last one, the documents
that fill the remaining tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges of the seeded order that a leaf's documents are spread over, so that none sits in one task.
SLOTS = 1024
SALTS = 256


def budgets(supply: DataFrame, levels: list[str], weights: dict[tuple[str, ...], float], budget: float,
            max_epochs: int) -> DataFrame:
    """Add `target`, the tokens each leaf should give, to `supply` (the levels and `tokens`).

    Siblings are filled in the order in which they run dry. The highest level reached in that
    order is the tokens for each unit of weight that all others get.
    """
    weight = F.create_map(*[F.lit(x) for k, w in weights.items() for x in ("\x1f".join(k), float(w))]) if weights else None
    nodes = supply.withColumn("room", F.col("tokens").cast("double") * max_epochs).withColumn("target", F.lit(float(budget)))
    for n in range(1, len(levels) + 1):
        own = F.coalesce(F.try_element_at(weight, F.concat_ws("\x1f", *levels[:n])), F.lit(1.0)) if weights else F.lit(1.0)
        children = nodes.groupBy(*levels[:n]).agg(F.sum("room").alias("cap"), F.max("target").alias("given")).withColumn("weight", own)
        family = Window.partitionBy(*(levels[:n - 1] or [F.lit(0)]))
        ordered = family.orderBy(F.col("cap") / F.col("weight"), levels[n - 1])
        before = F.sum("cap").over(ordered) - F.col("cap")
        rest = F.sum("weight").over(ordered.rowsBetween(0, Window.unboundedFollowing))
        children = (children.where("weight > 0").withColumn("level", (F.col("given") - before) / rest)
                    .withColumn("share", F.least("cap", F.col("weight") * F.max("level").over(family)))
                    .select(*levels[:n], "share"))
        nodes = nodes.join(children, levels[:n]).withColumn("target", F.col("share")).drop("share")
    return nodes.drop("room")


def choose(docs: DataFrame, folder: str, levels: list[str], weights: dict[tuple[str, ...], float] | None = None,
           share: float = 0.5, max_epochs: int = 1, seed: int = 7) -> DataFrame:
    """The documents of the mixture: doc_id, the levels, `tokens` (words) and `copies` (1 or more).

    The budget is `share` of all tokens (over 1 where documents may repeat). `weights` gives the
    weight of a node by its path of labels from the top; others weigh 1, and a weight of 0 leaves
    a node out. `max_epochs` is how often a document may come at most. A leaf passes its target by
    less than one document. Null labels form a leaf named `(none)`. Texts without a word have no
    tokens and come along where their place in the order is reached; null doc_ids are left out.
    Rows that repeat a doc_id each count. The same input and seed give the same choice. Word
    counts go to `folder`, a new shared folder.
    """
    counted = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", *[F.coalesce(F.col(c).cast("string"), F.lit("(none)")).alias(c) for c in levels],
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("tokens"))
    counted.write.parquet(f"{folder}/tokens")
    rows = docs.sparkSession.read.parquet(f"{folder}/tokens")
    supply = rows.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    total = supply.agg(F.sum("tokens")).first()[0] or 0
    leaves = (budgets(supply, levels, weights or {}, share * total, max_epochs)
              .withColumn("epochs", F.when(F.col("tokens") > 0, F.floor(F.col("target") / F.greatest("tokens", F.lit(1)) + 1e-9)).otherwise(0))
              .withColumn("rest", F.col("target") - F.col("epochs") * F.col("tokens"))
              .select(*levels, "epochs", "rest"))
    # Each epoch has an order of its own. The order's range is cut into slots: sums over slots tell
    # how many tokens come before each, and only rows within a slot are sorted.
    # A leaf may hold most rows, so its rows are spread over salts and its plan is repeated for each.
    salted = leaves.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    placed = (rows.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")).join(salted, [*levels, "salt"])
              .withColumn("draw", F.xxhash64("doc_id", F.lit(seed), "epochs"))
              .withColumn("slot", F.pmod(F.shiftright("draw", 40), F.lit(SLOTS))))
    slots = placed.groupBy(*levels, "slot").agg(F.sum("tokens").alias("held"))
    slots = slots.withColumn("before", F.sum("held").over(Window.partitionBy(*levels).orderBy("slot")) - F.col("held")).drop("held")
    inside = Window.partitionBy(*levels, "slot").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = placed.withColumn("running", F.sum("tokens").over(inside) - F.col("tokens")).join(slots, [*levels, "slot"])
    extra = (F.col("before") + F.col("running") < F.col("rest") - 1e-6).cast("int")
    return (placed.withColumn("copies", (F.col("epochs") + extra).cast("int")).where("copies > 0")
            .select("doc_id", *levels, "tokens", "copies"))


def mix(docs: DataFrame, folder: str, levels: list[str], **options) -> DataFrame:
    """The rows of `docs` that `choose` takes, repeated by their copies, with the columns of `docs`."""
    chosen = choose(docs, folder, levels, **options).groupBy("doc_id").agg(F.max("copies").alias("copies"))
    # The row is kept as one column, so that no name of its own can clash.
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id")).join(chosen, F.col("id") == F.col("doc_id"))
    return rows.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
