"""Time series, per-wallet activity, data-quality audits and approximate aggregates.

All of them aggregate before they join, and every shuffle is keyed so that one
hot destination, wallet or router cannot gather its rows in a single task:
counts are combined map-side, distinct counts are planned in two levels, and
per-day rankings are cut in hash buckets before the final per-day top-k.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltally.functions.binary import hex_lower, hex_upper, zeros
from calltally.operators import calldata as C
from calltally.operators import stats as S
from calltally.operators import transactions as X
from calltally.operators.labels import ADDRESS_TEXT
from calltally.plans.batches import execution_outcomes
from calltally.plans.rankings import (ALL_TIME_RANKING_SQL, CALL_DESTINATIONS_SQL, SUCCESSFUL_EXECUTIONS_SQL,
                                      all_time_stats_of, sent_batches_of)
from calltally.sources.tables import read_table

WINDOW_DAYS = 30
RANK_BUCKETS = 64

# Reference SQL (DuckDB, over views named as the tables) for the audits and time series that need no decoding.
DAILY_DESTINATION_ACTIVITY_SQL = f"""
WITH calls AS ({CALL_DESTINATIONS_SQL})
SELECT block_date, '0x' || hex(destination) AS destination_contract, count(*) AS interaction_count,
       count(DISTINCT safe_wallet) AS unique_safe_wallets
FROM calls
WHERE hex(destination) NOT IN (SELECT hex(address) FROM system_contracts WHERE excluded)
GROUP BY block_date, destination
"""

NEW_CONTRACTS_BY_WEEK_SQL = f"""
WITH stats AS ({ALL_TIME_RANKING_SQL}),
weeks AS (
  SELECT CAST(date_trunc('week', first_interaction_date) AS DATE) AS week_start, count(*) AS new_contracts
  FROM stats GROUP BY 1
)
SELECT week_start, new_contracts, CAST(sum(new_contracts) OVER (ORDER BY week_start) AS BIGINT) AS total_contracts
FROM weeks
"""

DUPLICATE_TX_AUDIT_SQL = """
WITH variants AS (
  SELECT tx_hash, count(*) AS n FROM (
    SELECT DISTINCT tx_hash, address, block_time, block_date, block_number, method, success, input FROM wallet_tx
  ) d GROUP BY tx_hash
)
SELECT w.tx_hash, count(*) AS copies, count(DISTINCT loaded_at) AS distinct_loads,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at, max(v.n) > 1 AS differing
FROM wallet_tx w JOIN variants v ON w.tx_hash = v.tx_hash
GROUP BY w.tx_hash
HAVING count(*) > 1
"""

LATE_ARRIVALS_SQL = """
SELECT CAST(loaded_at AS DATE) AS load_date, count(*) AS loaded_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(block_time) > 86400000000) AS late_rows,
       CAST(max(floor((epoch_us(loaded_at) - epoch_us(block_time)) / 1000000.0)) AS BIGINT) AS max_delay_seconds
FROM wallet_tx
GROUP BY 1
"""

WALLET_VERSION_ACTIVITY_SQL = f"""
WITH wallets AS (SELECT address, min(version) AS version FROM safe_wallets GROUP BY address),
sent AS (SELECT address, count(DISTINCT tx_hash) AS n FROM ({SUCCESSFUL_EXECUTIONS_SQL}) s GROUP BY address)
SELECT version, count(*) AS wallets, count(n) AS active_wallets, CAST(coalesce(sum(n), 0) AS BIGINT) AS transactions
FROM wallets LEFT JOIN sent ON wallets.address = sent.address
GROUP BY version
"""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def _protocol_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The protocol map keyed by address bytes (well-formed addresses only); repeats count once."""
    pm = _t(spark, data_dir, "protocol_map").select(F.lower("address").alias("a"), "protocol")
    pm = pm.filter(F.col("a").rlike(ADDRESS_TEXT))
    return pm.groupBy(F.unhex(F.substring("a", 3, 40)).alias("_pk")).agg(F.min("protocol").alias("protocol"))


def daily_destination_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and direct destination, calls and distinct wallets, infrastructure left out."""
    calls = X.exclude_infrastructure(X.call_destinations(_t(spark, data_dir, "wallet_tx")), _t(spark, data_dir, "system_contracts"))
    return calls.groupBy("block_date", "destination").agg(
        F.count(F.lit(1)).alias("interaction_count"), F.count_distinct("safe_wallet").alias("unique_safe_wallets")
    ).select("block_date", hex_upper(F.col("destination")).alias("destination_contract"), "interaction_count",
             "unique_safe_wallets")


def protocol_calls(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Every call to a mapped protocol: ``tx_hash, address, block_date``, the columns ``more``, ``call_index, protocol``.

    ``call_index`` is the place of a forwarded call in its batch, and null for a direct call. Calls are matched to the
    protocol map, a fixed short list, before copies are dropped, so only calls to protocols are shuffled.
    """
    tx, system = _t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts")
    keep = ["tx_hash", "address", "block_date", *more]
    sent = X.successful_executions(tx).select(*keep, X.destination().alias("destination"))
    direct = sent.transform(X.non_zero_destination).transform(lambda d: X.not_to_routers(d, system)).withColumn(
        "call_index", F.lit(None).cast("int"))
    forwarded = C.forwarded_addresses(sent_batches_of(tx, system).select(*keep, "input"), keep=keep).withColumnRenamed("to", "destination")
    calls = direct.unionByName(forwarded).join(F.broadcast(_protocol_keys(spark, data_dir)), F.col("destination") == F.col("_pk"))
    return calls.select(*keep, "call_index", "protocol").distinct()


def monthly_protocol_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and mapped protocol: direct calls, calls forwarded inside batches, and their sum."""
    calls = protocol_calls(spark, data_dir)
    return calls.groupBy(F.trunc("block_date", "month").alias("month"), "protocol").agg(
        F.count_if(F.col("call_index").isNull()).alias("direct_calls"), F.count("call_index").alias("forwarded_calls")
    ).withColumn("total_calls", F.col("direct_calls") + F.col("forwarded_calls"))


def wallet_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sending wallet: executions, batches, forwarded calls, distinct destinations, active date range."""
    tx, system = _t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts")
    per_tx = execution_outcomes(tx, system)
    dest = F.when(F.col("destination") != zeros(20), F.col("destination"))
    return per_tx.groupBy("address").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if("is_batch").alias("batches"),
        F.sum("calls").cast("bigint").alias("forwarded_calls"),
        F.count_distinct(dest).alias("destinations"),
        F.min("block_date").alias("first_date"),
        F.max("block_date").alias("last_date"),
    ).select(hex_lower(F.col("address")).alias("safe_wallet"), "transactions", "batches", "forwarded_calls",
             "destinations", "first_date", "last_date")


def new_contracts_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations first called in each Monday-started week, and the running total seen.

    The running total is a window over one row per week, a table bounded by
    the calendar rather than by the data.
    """
    stats = all_time_stats_of(_t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts"))
    weeks = stats.groupBy(F.date_trunc("week", "first_interaction_date").cast("date").alias("week_start")).agg(
        F.count(F.lit(1)).alias("new_contracts")
    )
    running = Window.orderBy("week_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return weeks.withColumn("total_contracts", F.sum("new_contracts").over(running).cast("bigint"))


def duplicate_tx_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions delivered more than once, with copy counts, load times and whether copies differ.

    Calldata is compared by its SHA-256, taken in the scan, so only short rows are shuffled.
    """
    rows = _t(spark, data_dir, "wallet_tx").withColumn("digest", F.sha2("input", 256))
    body = F.struct("digest", *[c for c in X.TX_COLUMNS if c not in ("tx_hash", "input")])
    return rows.groupBy("tx_hash").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_distinct("loaded_at").alias("distinct_loads"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
        (F.min(body) != F.max(body)).alias("differing"),
    ).filter("copies > 1")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load day: rows loaded, rows loaded more than a day after their block time, and the largest delay."""
    tx = _t(spark, data_dir, "wallet_tx")
    delay = F.col("loaded_at") - F.col("block_time")  # an interval, which no time zone changes
    longest = F.max(delay)
    seconds = sum((F.extract(F.lit(part), longest) * n for part, n in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60))), F.extract(F.lit("SECOND"), longest))
    return tx.groupBy(F.to_date("loaded_at").alias("load_date")).agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_if(delay > F.expr("INTERVAL '1' DAY")).alias("late_rows"),
        F.floor(seconds).cast("bigint").alias("max_delay_seconds"),
    )


def wallet_version_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per wallet software version: wallets, wallets that sent a successful execution, and their executions."""
    wallets = _t(spark, data_dir, "safe_wallets").groupBy("address").agg(F.min("version").alias("version"))
    sent = (
        X.successful_executions(_t(spark, data_dir, "wallet_tx")).select("tx_hash", "address").distinct()
        .groupBy("address").agg(F.count(F.lit(1)).alias("n"))
    )
    j = wallets.join(sent, "address", "left")
    return j.groupBy("version").agg(
        F.count(F.lit(1)).alias("wallets"),
        F.count_if(F.col("n").isNotNull()).alias("active_wallets"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("transactions"),
    )


def system_contract_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often wallets call each fixed system address, directly and inside batches, zeros included."""
    tx, system = _t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts")
    keys = F.broadcast(system.select(F.col("address").alias("_s")))
    direct = (
        X.call_destinations(tx).join(keys, F.col("destination") == F.col("_s"), "left_semi")
        .groupBy("destination").agg(F.count(F.lit(1)).alias("direct_transactions"),
                                    F.count_distinct("safe_wallet").alias("wallets"))
    )
    fwd = (
        C.forwarded_addresses(sent_batches_of(tx, system).select("tx_hash", "input")).distinct()
        .join(keys, F.col("to") == F.col("_s"), "left_semi")
        .groupBy("to").agg(F.count(F.lit(1)).alias("inner_calls"))
    )
    out = system.join(direct, system["address"] == direct["destination"], "left").join(
        fwd, system["address"] == fwd["to"], "left")
    return out.select(
        hex_lower(system["address"]).alias("address"), "role",
        F.coalesce("direct_transactions", F.lit(0)).cast("bigint").alias("direct_transactions"),
        F.coalesce("wallets", F.lit(0)).cast("bigint").alias("wallets"),
        F.coalesce("inner_calls", F.lit(0)).cast("bigint").alias("inner_calls"),
    )


# ---- Approximate aggregates ------------------------------------------------------------------------------------

def approx_unique_wallets(spark: SparkSession, data_dir: str, precision: int = 14) -> DataFrame:
    """All-time ranking with exact calls and a HyperLogLog estimate of distinct wallets per destination.

    The sketch is merged map-side, so a destination holding a third of all
    calls costs one sketch per partition, not one row per wallet. It starts as a short list, so the many destinations
    of a few wallets cost a few bytes each, and grows to at most ``2 ** precision`` registers.
    """
    calls = X.exclude_infrastructure(X.call_destinations(_t(spark, data_dir, "wallet_tx")),
                                     _t(spark, data_dir, "system_contracts"))
    stats = calls.groupBy("destination").agg(
        F.count(F.lit(1)).alias("interaction_count"),
        F.hll_sketch_estimate(F.hll_sketch_agg("safe_wallet", precision)).cast("double").alias("approx_unique_wallets"),
    ).select(hex_upper(F.col("destination")).alias("destination_contract"), "interaction_count", "approx_unique_wallets")
    return S.sort_by_count(stats, "interaction_count", "destination_contract")


def approx_top_destinations(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The top ``k`` destinations by calls in one aggregation pass, counts combined map-side.

    Counts are exact, which meets any error bound; the plan is one scan, one
    shuffle by transaction hash to drop copies, and a partial count per
    destination whose per-partition top ``k`` is merged by take-ordered.
    """
    calls = X.exclude_infrastructure(X.call_destinations(_t(spark, data_dir, "wallet_tx")),
                                     _t(spark, data_dir, "system_contracts"))
    counts = calls.groupBy("destination").agg(F.count(F.lit(1)).alias("approx_count")).select(
        hex_upper(F.col("destination")).alias("destination_contract"), "approx_count"
    )
    return S.top_k(counts, "approx_count", "destination_contract", k)


def approx_daily_wallets(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per day: successful executions, exactly, and an estimate of distinct active wallets."""
    succ = X.successful_executions(_t(spark, data_dir, "wallet_tx")).select("tx_hash", "address", "block_date").distinct()
    return succ.groupBy("block_date").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.approx_count_distinct("address", rsd).cast("double").alias("approx_wallets"),
    )


# ---- Rolling ranking -------------------------------------------------------------------------------------------

def rolling_top(calls: DataFrame, last: dt.date | None = None, k: int = 10, days: int = WINDOW_DAYS) -> DataFrame:
    """For every date up to ``last``, the ``k`` destinations most called in the ``days + 1`` dates ending on it.

    ``last`` is the last date of ``calls``, which is looked up if not given.
    Window sums are built from change points rather than by copying each call
    into every window: a day's count enters at its date and leaves ``days + 1``
    dates later, and a wallet is counted from the first date of each run of its
    calls until ``days`` dates after the run's last call. Running sums of these
    deltas per destination (at most two rows per active date) give piecewise
    constant window values, expanded only over dates where the window is not
    empty. The per-date top ``k`` is cut first within hash buckets, so no date
    sends all of its destinations to one task.
    """
    spark = calls.sparkSession
    last = last or calls.agg(F.max("block_date")).first()[0]
    schema = "as_of_date date, rank int, destination_contract string, interaction_count bigint, unique_safe_wallets bigint"
    if last is None:
        return spark.createDataFrame([], schema)
    hi = F.lit(last)
    span = days + 1
    counts = calls.groupBy("destination", "block_date").agg(F.count(F.lit(1)).alias("n"))
    count_deltas = counts.select("destination", F.col("block_date").alias("t"), F.col("n").alias("dc"),
                                 F.lit(0).alias("dw")).unionByName(
        counts.select("destination", F.date_add("block_date", span).alias("t"), (-F.col("n")).alias("dc"),
                      F.lit(0).alias("dw")))
    pairs = calls.select("destination", "safe_wallet", "block_date").distinct()
    w = Window.partitionBy("destination", "safe_wallet").orderBy("block_date")
    runs = pairs.withColumn("_prev", F.lag("block_date").over(w)).withColumn("_next", F.lead("block_date").over(w))
    starts = runs.filter(F.col("_prev").isNull() | (F.datediff("block_date", "_prev") > span)).select(
        "destination", F.col("block_date").alias("t"), F.lit(0).alias("dc"), F.lit(1).alias("dw"))
    ends = runs.filter(F.col("_next").isNull() | (F.datediff("_next", "block_date") > span)).select(
        "destination", F.date_add("block_date", span).alias("t"), F.lit(0).alias("dc"), F.lit(-1).alias("dw"))
    deltas = count_deltas.unionByName(starts).unionByName(ends).groupBy("destination", "t").agg(
        F.sum("dc").alias("dc"), F.sum("dw").alias("dw"))
    by_dest = Window.partitionBy("destination").orderBy("t")
    levels = (
        deltas.withColumn("cnt", F.sum("dc").over(by_dest.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("wal", F.sum("dw").over(by_dest.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .withColumn("_until", F.coalesce(F.date_sub(F.lead("t").over(by_dest), 1), hi))
        .filter((F.col("cnt") > 0) & (F.col("t") <= hi))
    )
    daily = levels.select(
        "destination", "cnt", "wal",
        F.explode(F.sequence(F.col("t"), F.least(F.col("_until"), hi))).alias("as_of_date"),
    ).withColumn("destination_contract", hex_upper(F.col("destination")))
    order = [F.col("cnt").desc(), F.col("destination_contract").asc()]
    bucket = F.pmod(F.xxhash64("destination"), F.lit(RANK_BUCKETS))
    pre = daily.withColumn("_b", bucket).withColumn(
        "_r", F.row_number().over(Window.partitionBy("as_of_date", "_b").orderBy(*order))
    ).filter(F.col("_r") <= k)
    ranked = pre.withColumn("rank", F.row_number().over(Window.partitionBy("as_of_date").orderBy(*order)))
    return ranked.filter(F.col("rank") <= k).select(
        "as_of_date", F.col("rank").cast("int").alias("rank"), "destination_contract",
        F.col("cnt").cast("bigint").alias("interaction_count"), F.col("wal").cast("bigint").alias("unique_safe_wallets"),
    )


def rolling_30_day_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every day, the ten destinations most called in the 30 days up to it."""
    tx = _t(spark, data_dir, "wallet_tx")
    # Copies cannot change the last date, so it is read before they are dropped.
    sent = X.successful_executions(tx).select("block_date", X.destination().alias("destination")).transform(X.non_zero_destination)
    return rolling_top(X.call_destinations(tx), sent.agg(F.max("block_date")).first()[0])
