"""Sums over time ranges of a key's rows, such as what left an account within a day of a deposit.

The sum over a range is the difference of two running totals: the one at the range's end less the one
at its start. A total at some distance from a row counts every value from a moment that lies this
distance before the value's own, so one pass over a key's time gives all totals. Rows are
dealt out by key once; only then are these moments added.

A key with very many rows is spread over tasks: its time is cut into slices, values are summed
within their slice, and the totals of all earlier slices, one row for each, are carried over.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions import wall_clock_instant
from ledgerlake.operators.joins import frequent_keys

HOUR = 3_600_000_000
SLICE = 60_000_000


def micros(ts: Column | str) -> Column:
    """The wall-clock reading of a zone-less timestamp as a number of microseconds."""
    return F.unix_micros(wall_clock_instant(ts))


def totals_at(rows: DataFrame, key: str, time: Column, values: dict[str, Column], offsets: dict[str, int],
              asks: Column | None = None, hot: Collection | None = None) -> DataFrame:
    """Running totals of each row's key at given distances from the row's own time.

    `time` counts microseconds. For each offset and value there is a column `<offset>_<value>`: the sum of
    the value over all rows of the same key up to and including the row's time plus the offset. Rows
    come out where `asks` holds (default: all); those with a NULL key or time are left out. NULL
    values add nothing. `hot` names the keys to spread over tasks, by default those that are
    frequent in a sample of `rows`.
    """
    hot = list(frequent_keys(rows, key) if hot is None else hot)
    names = {f"{o}_{v}": (o, v) for o in offsets for v in values}
    placed = rows.where(F.col(key).isNotNull() & time.isNotNull())

    def moments(some: DataFrame) -> DataFrame:
        """A row for each row that asks, and one for each offset at the moment from which its values count."""
        row = F.struct(*[F.col(c) for c in rows.columns])
        moment = lambda at, offset, row, of: F.struct(at.alias("_at"), F.lit(offset).cast("string").alias("_offset"), row.alias("_row"),
                                                      *[of(value).alias(f"_{name}") for name, value in values.items()])
        asking = moment(time, None, row if asks is None else F.when(asks, row), lambda value: F.when(F.lit(False), value))
        counted = [moment(time - F.lit(distance), offset, F.when(F.lit(False), row), lambda value: value) for offset, distance in offsets.items()]
        return (some.select(F.col(key).alias("_key"), F.inline(F.array(asking, *counted)))
                .where(reduce(or_, [F.col(f"_{v}").isNotNull() for v in ["row", *values]])))

    def total(name: str) -> Column:
        offset, value = names[name]
        return F.sum(F.when(F.col("_offset") == offset, F.col(f"_{value}")))

    def result(some: DataFrame, found: Callable[[str], Column]) -> DataFrame:
        # The key comes from the column that rows are dealt out by, so a join on it needs no other shuffle.
        own = [F.col("_key" if c == key else f"_row.`{c}`").alias(c) for c in rows.columns]
        return some.where(F.col("_row").isNotNull()).select(*own, *[found(name).alias(name) for name in names])

    # The default frame of an ordered window ends with all rows of the same time.
    running = lambda by: [F.coalesce(total(n).over(Window.partitionBy(*by).orderBy("_at")), F.lit(0)).alias(f"_{n}_running") for n in names]
    usual = moments(placed.where(~F.col(key).isin(hot)).repartition(F.col(key)))
    out = result(usual.select("_key", "_row", *running(["_key"])), lambda n: F.col(f"_{n}_running"))
    if not hot:
        return out

    busy = moments(placed.where(F.col(key).isin(hot))).withColumn("_slice", F.floor(F.col("_at") / SLICE))
    earlier = Window.partitionBy("_key").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = (busy.groupBy("_key", "_slice").agg(*[total(n).alias(n) for n in names])
               .select("_key", "_slice", *[F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_{n}_carried") for n in names]))
    inside = busy.select("_key", "_slice", "_row", *running(["_key", "_slice"])).join(carried, ["_key", "_slice"])
    return out.union(result(inside, lambda n: F.col(f"_{n}_carried") + F.col(f"_{n}_running")))
