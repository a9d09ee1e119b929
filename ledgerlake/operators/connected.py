"""Groups of customers who share contact details, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_customers(customers: DataFrame, folder: str) -> DataFrame:
    """Each customer's group (its smallest customer_id) and the group's size.

    Customers with the same email or address are linked; letter case and surrounding spaces don't
    count, and NULL or empty values link nobody. In each round every group joins the one that comes
    first, in an order drawn anew, among those it shares a value with. That removes a fixed share of
    the groups on average, so long chains take few rounds. Each round's tables go to `folder`, a new
    shared folder: a lost executor costs one round at most, and Spark can split the joins on a value that very many customers share.
    """
    spark = customers.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    contacts = [F.struct(F.lit(c).alias("kind"), F.lower(F.trim(c)).alias("text")) for c in ("email", "address")]
    members = customers.select(F.col("customer_id").alias("group"), F.explode(F.array(*contacts)).alias("value")).where("value.text != ''")
    groups = customers.select("customer_id", F.col("customer_id").alias("group"))
    turn = 0
    while True:
        members = stored(members.distinct(), f"members-{turn}")
        order = F.struct(F.xxhash64(F.lit(turn), "group"), "group")
        first = stored(members.groupBy("value").agg(F.min(order)["group"].alias("into"), F.count("*").alias("n")).where("n > 1").drop("n"), f"first-{turn}")
        if first.isEmpty():
            break
        shared = members.join(first, "value")
        joins = stored(shared.groupBy("group").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "into"), "into"))["into"].alias("into")), f"joins-{turn}")
        groups = stored(groups.join(joins, "group", "left").select("customer_id", F.coalesce("into", "group").alias("group")), f"groups-{turn}")
        members = shared.select("group", "value").join(joins, "group").select(F.col("into").alias("group"), "value")
        turn += 1
    sizes = stored(groups.groupBy("group").agg(F.min("customer_id").alias("group_id"), F.count("*").alias("group_size")), "sizes")
    return groups.join(sizes, "group").select("customer_id", "group_id", "group_size")


CONNECTED_CUSTOMERS_SQL = """
WITH RECURSIVE contacts AS (
    SELECT customer_id, 'email' AS kind, lower(trim(email)) AS value FROM dim_customers WHERE trim(email) <> ''
    UNION SELECT customer_id, 'address', lower(trim(address)) FROM dim_customers WHERE trim(address) <> ''
), links AS (
    SELECT DISTINCT a.customer_id AS a, b.customer_id AS b FROM contacts a JOIN contacts b USING (kind, value)
), reach AS (
    SELECT customer_id AS a, customer_id AS b FROM dim_customers
    UNION SELECT reach.a, links.b FROM reach JOIN links ON links.a = reach.b
)
SELECT a AS customer_id, MIN(b) AS group_id, COUNT(*) AS group_size FROM reach GROUP BY a
"""
