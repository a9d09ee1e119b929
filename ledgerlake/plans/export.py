"""A copy of the warehouse for analysts, without anything that tells who the customers are."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.sources.tables import read_table, write_table

IDS = ["customer_id", "account_id", "transaction_id"]
PERSONAL = ["first_name", "last_name", "email", "address"]


def pseudonym(value: Column, secret: str) -> Column:
    """HMAC-SHA-256 of a text under `secret`, in hex; NULL stays NULL.

    Equal texts have equal pseudonyms, and without the secret nobody can tell which text one stands for.
    """
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))  # the pads that HMAC defines
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def pseudonymise(table: DataFrame, secret: str) -> DataFrame:
    """`table` with pseudonyms for ids and without names, emails and addresses; all else is unchanged."""
    return table.select(*[
        (pseudonym(F.col(f.name), secret) if f.name in IDS else F.lit(None).cast(f.dataType) if f.name in PERSONAL else F.col(f.name)).alias(f.name)
        for f in table.schema])


def pseudonymised_export(tables: dict[str, DataFrame], secret: str, target: str) -> DataFrame:
    """Write pseudonymised copies of the typed tables to `target`; returns the copied transactions.

    With one secret, ids match across tables and exports. Neither the secret nor a list of ids is stored.
    """
    if not secret:
        raise ValueError("an empty secret protects nothing")
    for name, table in tables.items():
        write_table(pseudonymise(table, secret), target, name)
    return read_table(tables["fact_transactions"].sparkSession, target, "fact_transactions")
