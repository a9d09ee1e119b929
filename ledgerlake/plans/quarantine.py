"""A daily load that goes on despite faulty rows: sound rows are loaded, the others set aside.

Tables are judged parents first. A row that isn't loaded is no parent, so a faulty customer makes
its accounts orphans, and those their transactions. Equal rows are judged once, with their
number, so a row that was sent very often costs no more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.conform import CONFORMERS
from ledgerlake.operators.joins import flag_membership
from ledgerlake.operators.quality import type_check_sql, type_violation_flag
from ledgerlake.schemas import FOREIGN_KEYS, PRIMARY_KEY, STAGING, STAGING_TARGET
from ledgerlake.sources.tables import read_table, write_table

#: Copies of one row that a task writes in one go.
CHUNK = 10_000


def judge(rows: DataFrame, name: str, parents: DataFrame | None) -> DataFrame:
    """Add `outcome` to the distinct staged rows of table `name`; `parents` are the loaded rows it refers to.

    The first that holds: 'bad_value' (a value is too long or doesn't parse), 'no_key', 'conflict'
    (another row has the key but differs), 'orphan' (its parent isn't loaded), else 'loaded'.
    """
    key = PRIMARY_KEY[name]
    shared = rows.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    rows = flag_membership(rows, key, shared, "_conflict")
    orphan = F.lit(False)
    if parents is not None:
        fk, _, parent_key = FOREIGN_KEYS[name]
        rows = flag_membership(rows, fk, parents.select(parent_key), "_has_parent")
        orphan = F.col(fk).isNotNull() & ~F.col("_has_parent")
    outcome = (F.when(type_violation_flag(rows.select(*STAGING[name].fieldNames())), "bad_value").when(F.col(key).isNull(), "no_key")
               .when(F.col("_conflict"), "conflict").when(orphan, "orphan").otherwise("loaded"))
    return rows.withColumn("outcome", outcome).drop("_conflict", "_has_parent")


def _repeated(rows: DataFrame, times: str) -> DataFrame:
    """Each row as often as its column `times` says, in chunks that spread over tasks."""
    chunks = rows.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col(times) - 1) / CHUNK))))
    size = F.least(F.lit(CHUNK), F.col(times) - F.col("_chunk") * CHUNK).cast("int")
    return chunks.hint("rebalance").withColumn("_copy", F.explode(F.sequence(F.lit(1), size))).drop("_chunk", "_copy", times)


def load_sound_rows(spark: SparkSession, staged: dict[str, DataFrame], warehouse: str, quarantine: str) -> DataFrame:
    """Replace the typed tables under `warehouse` with the sound rows of `staged`; returns every row's outcome.

    Columns: table_name (the staging table), row_key and `outcome`: as in `judge`, and 'repeat' for all but
    one of several equal rows that would be loaded. Faulty rows are stored under `quarantine`, one
    table for each staging table, with their text as staged and their outcome. A rerun gives the same tables.
    """
    outcomes = []
    for name in STAGING:
        columns = STAGING[name].fieldNames()
        parent = FOREIGN_KEYS[name][1] if name in FOREIGN_KEYS else None
        parents = read_table(spark, warehouse, STAGING_TARGET[parent]) if parent else None
        write_table(staged[name].groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")), f"{quarantine}/work", f"{name}_distinct")
        distinct = read_table(spark, f"{quarantine}/work", f"{name}_distinct")
        write_table(judge(distinct, name, parents), f"{quarantine}/work", f"{name}_judged")
        judged = read_table(spark, f"{quarantine}/work", f"{name}_judged")

        sound = F.col("outcome") == "loaded"
        write_table(CONFORMERS[name](judged.where(sound)), warehouse, STAGING_TARGET[name])
        write_table(_repeated(judged.where(~sound), "copies"), quarantine, name)
        each = judged.select(F.lit(name).alias("table_name"), F.col(PRIMARY_KEY[name]).alias("row_key"), "outcome", "copies")
        repeats = each.where(sound & (F.col("copies") > 1)).withColumns({"outcome": F.lit("repeat"), "copies": F.col("copies") - 1})
        outcomes += [each.where(sound).drop("copies"), _repeated(each.where(~sound).union(repeats), "copies")]
    return reduce(DataFrame.union, outcomes)


def _outcome_sql(table: str) -> str:
    """One SELECT over a staging table; loaded rows of its parent are in `<parent>_outcomes`."""
    key, columns = PRIMARY_KEY[table], ", ".join(STAGING[table].fieldNames())
    bad = " OR ".join(f"COALESCE({c}, false)" for c in (type_check_sql(table, c) for c in STAGING[table].fieldNames()) if c)
    orphan = "false"
    if table in FOREIGN_KEYS:
        fk, parent, _ = FOREIGN_KEYS[table]
        orphan = f"{fk} IS NOT NULL AND {fk} NOT IN (SELECT row_key FROM {parent}_outcomes WHERE outcome = 'loaded')"
    return f"""{table}_outcomes AS (
    SELECT '{table}' AS table_name, {key} AS row_key,
           CASE WHEN {bad} THEN 'bad_value' WHEN {key} IS NULL THEN 'no_key'
                WHEN {key} IN (SELECT {key} FROM (SELECT DISTINCT {columns} FROM {table}) GROUP BY 1 HAVING COUNT(*) > 1 AND {key} IS NOT NULL) THEN 'conflict'
                WHEN {orphan} THEN 'orphan'
                WHEN ROW_NUMBER() OVER (PARTITION BY {columns}) > 1 THEN 'repeat' ELSE 'loaded' END AS outcome
    FROM {table})"""


QUARANTINE_OUTCOMES_SQL = ("WITH " + ", ".join(_outcome_sql(t) for t in STAGING)
                           + " " + " UNION ALL ".join(f"SELECT * FROM {t}_outcomes" for t in STAGING))
