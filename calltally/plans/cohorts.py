"""How wallets start, stay active and send their calls, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltally.functions.binary import hex_lower
from calltally.operators import transactions as X
from calltally.plans.batches import execution_outcomes
from calltally.plans.rankings import SUCCESSFUL_EXECUTIONS_SQL
from calltally.sources.tables import read_table

# Reference SQL (DuckDB, over views named as the tables).
WALLET_COHORT_RETENTION_SQL = f"""
WITH active AS (SELECT DISTINCT address, CAST(date_trunc('month', block_date) AS DATE) AS m FROM ({SUCCESSFUL_EXECUTIONS_SQL}) s),
firsts AS (SELECT address, min(m) AS c FROM active GROUP BY address),
sizes AS (SELECT c, count(*) AS n FROM firsts GROUP BY c),
months AS (SELECT CAST(unnest(generate_series((SELECT min(m) FROM active), (SELECT max(m) FROM active), INTERVAL 1 MONTH)) AS DATE) AS m),
hits AS (SELECT c, m, count(*) AS k FROM active JOIN firsts USING (address) GROUP BY c, m)
SELECT c AS cohort_month, m AS activity_month, CAST(datediff('month', c, m) AS INT) AS months_since, n AS cohort_wallets,
       coalesce(k, 0) AS active_wallets, coalesce(k, 0) / n AS retention
FROM sizes JOIN months ON m >= c LEFT JOIN hits USING (c, m)
"""

FACTORY_ADOPTION_SQL = f"""
WITH wallets AS (SELECT DISTINCT address, factory, version, created_at FROM safe_wallets),
sent AS (SELECT DISTINCT address FROM ({SUCCESSFUL_EXECUTIONS_SQL}) s)
SELECT '0x' || lower(hex(factory)) AS factory, version, CAST(date_trunc('month', created_at) AS DATE) AS month,
       count(*) AS wallets, count(sent.address) AS active_wallets
FROM wallets LEFT JOIN sent ON wallets.address = sent.address
GROUP BY ALL
"""


def wallet_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of a wallet's first execution, how many of those wallets execute again in each later month.

    Each wallet is reduced to its set of active months in one shuffle; everything after that is bounded by the calendar.
    Months in which none of a cohort's wallets executes are listed with 0.
    """
    sent = X.successful_executions(read_table(spark, data_dir, "wallet_tx"))
    month = F.trunc("block_date", "month")
    wallets = sent.groupBy("address").agg(F.min(month).alias("cohort_month"), F.collect_set(month).alias("months"))
    active = wallets.select("cohort_month", F.explode("months").alias("m")).groupBy("cohort_month", "m").agg(F.count(F.lit(1)).alias("n"))
    cohorts = active.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("m", "n"))).alias("seen"), F.max("m").alias("last"))
    grid = cohorts.withColumn("last", F.max("last").over(Window.partitionBy())).select(
        "cohort_month", "seen", F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("activity_month"))
    counted = grid.withColumns({
        "months_since": F.months_between("activity_month", "cohort_month").cast("int"),
        "cohort_wallets": F.col("seen")[F.col("cohort_month")],
        "active_wallets": F.coalesce(F.try_element_at("seen", F.col("activity_month")), F.lit(0)).cast("bigint"),
    })
    return counted.drop("seen").withColumn("retention", F.col("active_wallets") / F.col("cohort_wallets")).select(
        "cohort_month", "activity_month", "months_since", "cohort_wallets", "active_wallets", "retention")


def batch_share_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: the share of executions sent through a batch router, and the mean inner calls of a decoded batch."""
    per_tx = execution_outcomes(read_table(spark, data_dir, "wallet_tx"), read_table(spark, data_dir, "system_contracts"))
    months = per_tx.groupBy(F.trunc("block_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("executions"), F.count_if("is_batch").alias("batches"),
        F.count_if("decoded").alias("decoded_batches"), F.sum("calls").alias("inner_calls"))
    return months.select(
        "month", "executions", "batches", (F.col("batches") / F.col("executions")).alias("batch_share"), "decoded_batches", "inner_calls",
        F.when(F.col("decoded_batches") > 0, F.col("inner_calls") / F.col("decoded_batches")).alias("mean_inner_calls"))


def factory_adoption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per proxy factory, wallet version and creation month: wallets created, and those that ever send an execution."""
    wallets = read_table(spark, data_dir, "safe_wallets").groupBy("address").agg(F.min(F.struct("factory", "version", "created_at")).alias("w"))
    senders = X.successful_executions(read_table(spark, data_dir, "wallet_tx")).select(F.col("address").alias("sender")).distinct()
    return wallets.join(senders, F.col("address") == F.col("sender"), "left").groupBy(
        hex_lower(F.col("w.factory")).alias("factory"), F.col("w.version").alias("version"),
        F.trunc("w.created_at", "month").alias("month"),
    ).agg(F.count(F.lit(1)).alias("wallets"), F.count("sender").alias("active_wallets"))
