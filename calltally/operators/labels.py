"""Address label files: case-insensitive keys and the first label per address in file order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ADDRESS_TEXT = r"^0x[0-9a-f]{40}\z"  # \z: the very end; Java's $ also matches before a final line break


def normalized_label_addresses(accounts: DataFrame, tokens: DataFrame) -> DataFrame:
    """One row per line of both files: ``source, line_no, address_key, address_bytes, label``.

    ``address_key`` is the address text lower-cased and nothing else, so white
    space is kept and breaks a match; ``address_bytes`` is its 20 bytes when the
    key is ``0x`` and 40 hex digits.
    """
    both = accounts.select(F.lit("account").alias("source"), "*").unionByName(
        tokens.select(F.lit("token").alias("source"), "*")
    )
    key = F.lower("address")
    return both.select(
        "source", "line_no", key.alias("address_key"),
        F.when(key.rlike(ADDRESS_TEXT), F.unhex(F.substring(key, 3, 40))).alias("address_bytes"),
        "label",
    )


def _first_of(source: str):
    return F.min(F.when(F.col("source") == source, F.struct("line_no", "label")))


def first_labels(normalized: DataFrame) -> DataFrame:
    """Per address key: the first account label and first token label in file order, and the custom label.

    "First" is the least ``line_no``, even when its label is null and a later
    line has one. Both files are reduced in one aggregation keyed by address,
    with no join: the minimum of ``(line_no, label)`` per source.
    """
    agg = normalized.groupBy("address_key").agg(_first_of("account").alias("a"), _first_of("token").alias("t"))
    return agg.select(
        "address_key",
        F.col("a.label").alias("account_label"),
        F.col("t.label").alias("token_label"),
        F.coalesce(F.col("a.label"), F.col("t.label")).alias("custom_label"),
    )


def attach_custom_label(df: DataFrame, key: str, labels: DataFrame) -> DataFrame:
    """Add ``custom_label`` to every row of ``df``, matching ``lower(key)`` to the label key."""
    lab = labels.select(F.col("address_key").alias("_lk"), "custom_label")
    return df.join(lab, F.lower(F.col(key)) == F.col("_lk"), "left").drop("_lk")
