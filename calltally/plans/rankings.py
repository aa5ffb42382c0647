"""Destination rankings: all-time, recent by date, recent by time, and the transaction sets behind them.

Every job scans ``wallet_tx`` with its declared schema, filters successful
execution calls, slices the destination out of the calldata and aggregates.
Filters on ``method``, ``success`` and the time window reach the Parquet scan;
only the four columns a ranking needs leave it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally import DEFAULT_AS_OF
from calltally.operators import stats as S
from calltally.operators import transactions as X
from calltally.sources.tables import read_table

# Reference SQL (DuckDB, over views named as the tables) for the simpler rankings.
_CALLS_SQL = """
  SELECT DISTINCT tx_hash, address, block_date, block_time, substr(hex(input), 33, 40) AS dest
  FROM wallet_tx
  WHERE method = 'execTransaction' AND success AND input IS NOT NULL AND octet_length(input) >= 36
"""

ALL_TIME_RANKING_SQL = f"""
WITH calls AS ({_CALLS_SQL})
SELECT '0x' || dest AS destination_contract, count(*) AS interaction_count,
       count(DISTINCT address) AS unique_safe_wallets,
       min(block_date) AS first_interaction_date, max(block_date) AS last_interaction_date
FROM calls
WHERE dest <> repeat('0', 40)
  AND dest NOT IN (SELECT hex(address) FROM system_contracts WHERE excluded)
GROUP BY dest
ORDER BY interaction_count DESC, destination_contract
"""

TOP_CONTRACTS_SQL = ALL_TIME_RANKING_SQL + "LIMIT 100\n"

RECENT_CONTRACTS_SQL = f"""
WITH calls AS ({_CALLS_SQL})
SELECT '0x' || dest AS destination_contract, count(*) AS interaction_count,
       count(DISTINCT address) AS unique_safe_wallets,
       min(block_date) AS first_interaction_date, max(block_date) AS last_interaction_date
FROM calls
WHERE dest <> repeat('0', 40) AND block_date >= DATE '2025-07-01' - INTERVAL 30 DAY
GROUP BY dest
ORDER BY interaction_count DESC, destination_contract
LIMIT 100
"""

RECENT_DIRECT_CONTRACTS_SQL = f"""
WITH calls AS ({_CALLS_SQL})
SELECT '0x' || dest AS destination_contract, count(*) AS interaction_count,
       count(DISTINCT address) AS unique_safe_wallets,
       min(block_date) AS first_interaction_date, max(block_date) AS last_interaction_date
FROM calls
WHERE dest <> repeat('0', 40) AND block_time >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 720 HOUR
  AND dest NOT IN (SELECT hex(address) FROM system_contracts WHERE batch_router)
GROUP BY dest
ORDER BY interaction_count DESC, destination_contract
"""

_SUCCESSFUL_SQL = """
  SELECT tx_hash, address, block_time, block_date, block_number, method, success, input, min(loaded_at) AS loaded_at
  FROM wallet_tx
  WHERE method = 'execTransaction' AND success AND input IS NOT NULL AND octet_length(input) >= 36
  GROUP BY ALL
"""

SUCCESSFUL_EXECUTIONS_SQL = _SUCCESSFUL_SQL

BATCH_TRANSACTIONS_SQL = f"""
SELECT * FROM ({_SUCCESSFUL_SQL}) s
WHERE substr(hex(input), 33, 40) IN (SELECT hex(address) FROM system_contracts WHERE batch_router)
"""

RECENT_BATCHES_SQL = BATCH_TRANSACTIONS_SQL + (
    "  AND block_time >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 720 HOUR\n"
)

NON_BATCH_TRANSACTIONS_SQL = f"""
SELECT tx_hash, address AS safe_wallet, block_time, unhex(substr(hex(input), 33, 40)) AS destination
FROM ({_SUCCESSFUL_SQL}) s
WHERE substr(hex(input), 33, 40) NOT IN (SELECT hex(address) FROM system_contracts WHERE batch_router)
"""

CALL_DESTINATIONS_SQL = f"""
SELECT DISTINCT tx_hash, address AS safe_wallet, block_date, unhex(substr(hex(input), 33, 40)) AS destination
FROM ({_SUCCESSFUL_SQL}) s
WHERE substr(hex(input), 33, 40) <> repeat('0', 40)
"""

DATE_WINDOW_TRANSACTIONS_SQL = f"""
SELECT DISTINCT tx_hash, block_date, block_time FROM ({_SUCCESSFUL_SQL}) s
WHERE block_date >= DATE '2025-07-01' - INTERVAL 30 DAY
"""

TIME_WINDOW_TRANSACTIONS_SQL = f"""
SELECT DISTINCT tx_hash, block_date, block_time FROM ({_SUCCESSFUL_SQL}) s
WHERE block_time >= TIMESTAMP '2025-07-01 00:00:00' - INTERVAL 720 HOUR
"""

WALLET_COUNT_SQL = """
SELECT count(*) AS num_safes, count(DISTINCT address) AS distinct_addresses FROM safe_wallets
"""


def _tx(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wallet_tx")


def _system(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "system_contracts")


# ---- DataFrame-level building blocks, reused by the other jobs -------------------------------------------

def all_time_stats_of(tx: DataFrame, system: DataFrame) -> DataFrame:
    """Per destination stats over all time, infrastructure left out (binary ``destination``)."""
    calls = X.call_destinations(tx).transform(lambda d: X.exclude_infrastructure(d, system))
    return S.destination_stats(calls)


def direct_stats_of(tx: DataFrame, system: DataFrame) -> DataFrame:
    """Per destination stats, batch routers left out."""
    calls = (
        X.successful_executions(tx)
        .select("tx_hash", F.col("address").alias("safe_wallet"), "block_date", X.destination().alias("destination"))
        .transform(X.non_zero_destination)
        .transform(lambda d: X.not_to_routers(d, system))
        .distinct()
    )
    return S.destination_stats(calls)


def recent_direct_stats_of(tx: DataFrame, system: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Per destination stats over the trailing ``days`` x 24 hours, batch routers left out."""
    return direct_stats_of(X.trailing_time(tx, as_of, days), system)


def sent_batches_of(tx: DataFrame, system: DataFrame) -> DataFrame:
    """Successful executions sent to a batch router, copies included, so that nothing is shuffled.

    Jobs with a short result decode these rows first and drop copies from the result.
    """
    return X.to_routers(X.successful_executions(tx).withColumn("destination", X.destination()), system).drop("destination")


def batch_transactions_of(tx: DataFrame, system: DataFrame) -> DataFrame:
    """Successful executions sent to a batch router, one row per transaction, all columns."""
    return sent_batches_of(tx, system).transform(X.one_row_per_tx)


def recent_batches_of(tx: DataFrame, system: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Batch-router transactions of the trailing ``days`` x 24 hours."""
    return batch_transactions_of(X.trailing_time(tx, as_of, days), system)


# ---- Jobs --------------------------------------------------------------------------------------------------

def top_contracts(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """All-time top ``k`` contracts that wallets call directly, without wallet infrastructure."""
    stats = all_time_stats_of(_tx(spark, data_dir), _system(spark, data_dir)).transform(S.format_stats)
    return S.top_k(stats, "interaction_count", "destination_contract", k)


def all_destination_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full all-time ranking of direct destinations, every destination, sorted by calls."""
    stats = all_time_stats_of(_tx(spark, data_dir), _system(spark, data_dir)).transform(S.format_stats)
    return S.sort_by_count(stats, "interaction_count", "destination_contract")


def recent_contracts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, k: int = 100) -> DataFrame:
    """Top ``k`` contracts of the last ``days`` calendar days (31 dates), batch routers included."""
    calls = X.call_destinations(X.trailing_dates(_tx(spark, data_dir), as_of, days))
    stats = S.destination_stats(calls).transform(S.format_stats)
    return S.top_k(stats, "interaction_count", "destination_contract", k)


def recent_direct_contracts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Every contract called directly in the last ``days`` x 24 hours, batch routers left out, sorted by calls."""
    stats = recent_direct_stats_of(_tx(spark, data_dir), _system(spark, data_dir), as_of, days)
    return S.sort_by_count(stats.transform(S.format_stats), "interaction_count", "destination_contract")


def recent_batches(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Raw batch-router transactions of the last ``days`` x 24 hours, as the batch decoder receives them."""
    return recent_batches_of(_tx(spark, data_dir), _system(spark, data_dir), as_of, days)


def batch_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time successful executions sent to a batch router, all columns."""
    return batch_transactions_of(_tx(spark, data_dir), _system(spark, data_dir))


def successful_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful execution calls with calldata long enough to hold a destination, one row per transaction."""
    return X.successful_executions(_tx(spark, data_dir)).transform(X.one_row_per_tx)


def call_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination, sender and date of every successful execution; null and zero destinations dropped."""
    return X.call_destinations(_tx(spark, data_dir))


def non_batch_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful executions whose destination is not a batch router; zero destinations stay."""
    sent = X.successful_executions(_tx(spark, data_dir)).select(
        "tx_hash", F.col("address").alias("safe_wallet"), "block_time", X.destination().alias("destination")
    )
    return X.not_to_routers(sent, _system(spark, data_dir)).distinct()


def date_window_transactions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Successful executions of the trailing ``days`` calendar days, lower bound inclusive, no upper bound."""
    tx = X.trailing_dates(X.successful_executions(_tx(spark, data_dir)), as_of, days)
    return tx.select("tx_hash", "block_date", "block_time").distinct()


def time_window_transactions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Successful executions of the trailing ``days`` x 24 hours, lower bound inclusive, no upper bound."""
    tx = X.trailing_time(X.successful_executions(_tx(spark, data_dir)), as_of, days)
    return tx.select("tx_hash", "block_date", "block_time").distinct()


def wallet_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the wallet table (copies included) and its distinct addresses."""
    wallets = read_table(spark, data_dir, "safe_wallets")
    return wallets.agg(
        F.count(F.lit(1)).alias("num_safes"),
        F.count_distinct("address").alias("distinct_addresses"),
    )
