"""Small daily summaries of wallet activity that answer questions about any range of dates.

A summary is a sketch, which can be merged with others of its kind. Days are summarised once and appended to a stored table;
rows that arrive later add one more sketch to their day, and no other day is touched. A range is answered by merging the
sketches of its days, without reading transactions again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.functions.binary import hex_upper
from calltally.operators import transactions as X
from calltally.session import new_run_dir
from calltally.sources.tables import read_table

#: Date ranges that the reports answer unless told otherwise, both ends included.
RANGES = [
    ("2019-01-01", "2025-06-30"), ("2020-02-29", "2020-02-29"), ("2021-11-17", "2022-03-04"), ("2024-07-01", "2025-06-30"),
    ("2025-06-01", "2025-06-30"), ("2030-01-01", "2030-12-31"),
]
#: 2 to this power registers: a standard error below 1%.
WALLET_PRECISION = 14
#: Destinations that a sketch keeps count of; errors stay below 4 / 10,000 of all calls.
TRACKED = 10_000


def add_wallet_days(tx: DataFrame, path: str) -> None:
    """Append one sketch of active wallets per day of ``tx`` to the summaries in ``path``; repeated rows change nothing."""
    days = X.successful_executions(tx).groupBy("block_date").agg(F.hll_sketch_agg("address", WALLET_PRECISION).alias("wallets"))
    days.write.mode("append").parquet(path)


def add_destination_days(tx: DataFrame, system: DataFrame, path: str) -> None:
    """Append one sketch of called destinations per day of ``tx`` to the summaries in ``path``.

    Repeated rows within ``tx`` count once; a transaction must not be in more than one of the calls that fill a path.
    """
    calls = X.exclude_infrastructure(X.call_destinations(tx), system).select("block_date", hex_upper(F.col("destination")).alias("destination"))
    days = calls.groupBy("block_date").agg(F.expr(f"approx_top_k_accumulate(destination, {TRACKED})").alias("destinations"))
    days.write.mode("append").parquet(path)


def _in_ranges(days: DataFrame, ranges: list[tuple[str, str]]) -> DataFrame:
    """Each day once for every range that holds it."""
    listed = F.array(*(F.struct(*(F.lit(dt.date.fromisoformat(d)).alias(n) for n, d in zip(("first_date", "last_date"), r, strict=True))) for r in ranges))
    held = F.filter(listed, lambda r: F.col("block_date").between(r["first_date"], r["last_date"]))
    return days.select("*", F.inline(held))


def wallets_in_ranges(days: DataFrame, ranges: list[tuple[str, str]]) -> DataFrame:
    """The number of distinct wallets active in each of ``ranges``, from the stored ``days`` alone; 0 where there are none."""
    merged = _in_ranges(days, ranges).groupBy("first_date", "last_date").agg(
        F.hll_sketch_estimate(F.hll_union_agg("wallets")).cast("double").alias("approx_wallets"))
    asked = days.sparkSession.createDataFrame([tuple(map(dt.date.fromisoformat, r)) for r in ranges], "first_date date, last_date date")
    return asked.join(merged, ["first_date", "last_date"], "left").fillna(0.0, ["approx_wallets"])


def destinations_in_ranges(days: DataFrame, ranges: list[tuple[str, str]], k: int = 20) -> DataFrame:
    """The ``k`` destinations called most in each of ``ranges``, with approximate counts, from the stored ``days`` alone."""
    merged = _in_ranges(days, ranges).groupBy("first_date", "last_date").agg(F.expr(f"approx_top_k_combine(destinations, {TRACKED})").alias("all"))
    return merged.select("first_date", "last_date", F.inline(F.expr(f"approx_top_k_estimate(all, {k})"))).select(
        "first_date", "last_date", F.col("item").alias("destination_contract"), F.col("count").alias("approx_count"))


def wallets_between_dates(spark: SparkSession, data_dir: str, ranges: list[tuple[str, str]] = RANGES) -> DataFrame:
    """How many distinct wallets were active in each date range.

    Rows that were loaded within a day of their block time are summarised first; late ones are then added to their days.
    """
    path = new_run_dir(spark, "wallet_days")
    tx = read_table(spark, data_dir, "wallet_tx")
    late = F.col("loaded_at") > F.col("block_time") + F.expr("INTERVAL '1' DAY")
    for rows in (tx.filter(~late), tx.filter(late)):
        add_wallet_days(rows, path)
    return wallets_in_ranges(spark.read.parquet(path), ranges)


def heavy_destinations(spark: SparkSession, data_dir: str, ranges: list[tuple[str, str]] = RANGES, k: int = 20) -> DataFrame:
    """The contracts that wallets called most in each date range."""
    path = new_run_dir(spark, "destination_days")
    add_destination_days(read_table(spark, data_dir, "wallet_tx"), read_table(spark, data_dir, "system_contracts"), path)
    return destinations_in_ranges(spark.read.parquet(path), ranges, k)
