"""Per-destination aggregates, rankings and report formatting."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from calltally.functions.binary import hex_upper

STATS_COLUMNS = [
    "destination_contract", "interaction_count", "unique_safe_wallets",
    "first_interaction_date", "last_interaction_date",
]


def destination_stats(calls: DataFrame) -> DataFrame:
    """Calls, exact distinct wallets, first and last date per destination.

    ``calls`` holds one row per transaction. The distinct count is planned as a
    two-level aggregate keyed first by (destination, wallet), so a destination
    that takes a third of all calls is still combined map-side before any
    shuffle reaches one task.
    """
    return calls.groupBy("destination").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.count_distinct("safe_wallet").alias("unique_safe_wallets"),
        F.min("block_date").alias("first_interaction_date"),
        F.max("block_date").alias("last_interaction_date"),
    )


def format_stats(stats: DataFrame) -> DataFrame:
    """Render the destination as ``0x`` and upper-case hex, in report column order."""
    return stats.select(hex_upper(F.col("destination")).alias("destination_contract"), *STATS_COLUMNS[1:])


def top_k(df: DataFrame, count_column: str, key_column: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest count, ties broken by key ascending.

    Planned as a take-ordered: each partition keeps its own top ``k`` and only
    those reach the final merge.
    """
    return df.orderBy(F.col(count_column).desc(), F.col(key_column).asc()).limit(k)


def sort_by_count(df: DataFrame, count_column: str, key_column: str) -> DataFrame:
    """Full descending sort by count, ties by key; no limit."""
    return df.orderBy(F.col(count_column).desc(), F.col(key_column).asc())


def number_rows(df: DataFrame, count_column: str, key_column: str, name: str = "rank") -> DataFrame:
    """Number an already small, limited result 1..n by count desc, key asc."""
    order = Window.orderBy(F.col(count_column).desc(), F.col(key_column).asc())
    return df.withColumn(name, F.row_number().over(order).cast("int"))


def forwarded_counts(forwarded: DataFrame) -> DataFrame:
    """Inner calls per forwarded address (binary ``to``), repeats included, nulls dropped."""
    return (
        forwarded.filter(F.col("to").isNotNull())
        .groupBy("to")
        .agg(F.count(F.lit(1)).alias("multisend_interaction_count"))
    )
