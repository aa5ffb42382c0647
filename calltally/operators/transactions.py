"""Filters and projections over wallet transactions.

Raw rows may repeat: exact copies, and re-deliveries that differ only in
``loaded_at``. Every filter here reads columns that copies share, so filters
commute with de-duplication; jobs filter first and collapse copies last, on the
narrowest projection that still answers the question.
"""

from __future__ import annotations

import datetime as dt
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltally.functions.binary import zeros

EXEC_METHOD = "execTransaction"
DESTINATION_BYTES = 20

TX_COLUMNS = ["tx_hash", "address", "block_time", "block_date", "block_number", "method", "success", "input"]


def as_timestamp(value) -> dt.datetime:
    """Parse an ``as_of`` given as text or a datetime."""
    if isinstance(value, dt.datetime):
        return value
    return dt.datetime.fromisoformat(str(value))


def ts_literal(value: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


@lru_cache(maxsize=None)
def is_successful() -> Column:
    """Whether a row is a successful execution call, as :func:`successful_executions` has it."""
    return (
        (F.col("method") == EXEC_METHOD)
        & (F.col("success") == F.lit(True))
        & F.col("input").isNotNull()
        & (F.length("input") >= 36)
    )


def successful_executions(tx: DataFrame) -> DataFrame:
    """Rows that are successful execution calls with calldata long enough to hold a destination.

    ``method`` must equal ``execTransaction`` exactly, ``success`` must be true
    (null fails) and ``input`` must hold at least 36 bytes. The selector is not
    checked. The first two predicates reach the Parquet scan.
    """
    return tx.filter(is_successful())


@lru_cache(maxsize=None)
def destination() -> Column:
    """The call's destination: input bytes 17-36, counted from 1."""
    return F.substring("input", 17, DESTINATION_BYTES)


def one_row_per_tx(tx: DataFrame) -> DataFrame:
    """Collapse copies to one row per ``tx_hash``, keeping the earliest ``loaded_at``.

    Copies agree on every other column, so grouping on them is exact; partial
    aggregation drops copies before the shuffle, and the shuffle is keyed by
    the transaction hash, which spreads evenly whatever the wallet or target.
    """
    keys = [c for c in tx.columns if c != "loaded_at"]
    return tx.groupBy(*keys).agg(F.min("loaded_at").alias("loaded_at")).select(*tx.columns)


def non_zero_destination(df: DataFrame, column: str = "destination") -> DataFrame:
    """Drop null destinations and the all-zero address."""
    return df.filter(F.col(column).isNotNull() & (F.col(column) != zeros(DESTINATION_BYTES)))


def call_destinations(tx: DataFrame) -> DataFrame:
    """``tx_hash, safe_wallet, block_date, destination`` for every successful execution.

    One row per transaction; zero and null destinations are dropped.
    """
    calls = (
        successful_executions(tx)
        .select("tx_hash", F.col("address").alias("safe_wallet"), "block_date", destination().alias("destination"))
        .transform(non_zero_destination)
    )
    return calls.distinct()


def trailing_dates(df: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows with ``block_date`` on or after the date of ``as_of`` minus ``days``; no upper bound."""
    start = as_timestamp(as_of).date() - dt.timedelta(days=days)
    return df.filter(F.col("block_date") >= F.lit(start))


def trailing_time(df: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Rows with ``block_time`` at or after ``as_of`` minus exactly ``days`` x 24 hours; no upper bound.

    The implied ``block_date`` bound is added too, so a date-partitioned table
    prunes partitions and Parquet row groups skip on statistics.
    """
    start = as_timestamp(as_of) - dt.timedelta(days=days)
    return df.filter((F.col("block_date") >= F.lit(start.date())) & (F.col("block_time") >= ts_literal(start)))


def router_addresses(system: DataFrame) -> DataFrame:
    """Addresses whose batches are unpacked (``batch_router`` true)."""
    return system.filter(F.col("batch_router")).select(F.col("address").alias("router"))


def excluded_addresses(system: DataFrame) -> DataFrame:
    """Wallet infrastructure left out of the all-time ranking (``excluded`` true)."""
    return system.filter(F.col("excluded")).select(F.col("address").alias("excluded_address"))


def to_routers(df: DataFrame, system: DataFrame, column: str = "destination") -> DataFrame:
    """Keep rows whose ``column`` is a batch router.

    The router list is a fixed table of a handful of rows, so it is broadcast.
    """
    routers = F.broadcast(router_addresses(system))
    return df.join(routers, F.col(column) == F.col("router"), "left_semi")


def not_to_routers(df: DataFrame, system: DataFrame, column: str = "destination") -> DataFrame:
    """Drop rows whose ``column`` is a batch router (null destinations stay)."""
    routers = F.broadcast(router_addresses(system))
    return df.join(routers, F.col(column) == F.col("router"), "left_anti")


def exclude_infrastructure(df: DataFrame, system: DataFrame, column: str = "destination") -> DataFrame:
    """Drop rows whose ``column`` is listed as excluded infrastructure."""
    excluded = F.broadcast(excluded_addresses(system))
    return df.join(excluded, F.col(column) == F.col("excluded_address"), "left_anti")
