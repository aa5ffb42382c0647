"""What single wallets do: their bursts of activity, and the spending rights they have left open."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from calltally.functions.binary import hex_lower, zeros
from calltally.operators import calldata as C
from calltally.operators import transactions as X
from calltally.operators.staging import seal
from calltally.plans.batches import executed_calls
from calltally.plans.rankings import sent_batches_of
from calltally.sources.tables import read_table

APPROVE = "approve(address,uint256)"


def wallet_sessions(spark: SparkSession, data_dir: str, gap_hours: int = 24) -> DataFrame:
    """Each wallet's bursts of activity: an execution less than ``gap_hours`` after the last one continues its session.

    Executions are first gathered in slots as long as the gap. All in one slot belong to one session, so sessions are put
    together from one short row a slot, however busy a wallet is.
    """
    gap = 3600 * gap_hours
    seconds = F.unix_micros(F.col("block_time").cast("timestamp")) / 1_000_000
    calls = seal(executed_calls(read_table(spark, data_dir, "wallet_tx"), read_table(spark, data_dir, "system_contracts"), "address", "block_time")
                 .withColumn("slot", F.floor(seconds / gap)))
    slots = calls.groupBy("address", "slot").agg(
        F.min("block_time").alias("first"), F.max("block_time").alias("last"), F.count(F.lit(1)).alias("transactions"), F.count_if("is_batch").alias("batches"))
    order = Window.partitionBy("address").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(order)
    opens = F.when(pause.isNull() | (pause >= F.make_dt_interval(hours=F.lit(gap_hours))), F.col("first"))
    slots = seal(slots.withColumn("opens", opens).withColumn("session_start", F.last("opens", ignorenulls=True).over(order)))
    sessions = slots.groupBy("address", "session_start").agg(
        F.max("last").alias("session_end"), F.sum("transactions").alias("transactions"), F.sum("batches").alias("batches"))
    called = calls.select("address", "slot", F.explode("called").alias("contract")).distinct()
    contracts = called.join(slots.select("address", "slot", "session_start"), ["address", "slot"]).groupBy("address", "session_start").agg(
        F.count_distinct("contract").alias("contracts"))
    return sessions.join(contracts, ["address", "session_start"], "left").select(
        hex_lower(F.col("address")).alias("safe_wallet"), "session_start", "session_end", "transactions", "batches",
        F.coalesce("contracts", F.lit(0)).alias("contracts"))


@F.pandas_udf(StringType())
def _decimal_digits(words: pd.Series) -> pd.Series:
    """Unsigned big-endian words in decimal digits; Spark's own numbers end at 38 digits, these have up to 78."""
    return words.map(lambda word: str(int.from_bytes(word, "big")))


def open_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rights to spend tokens that wallets have granted, directly or inside batches, and not withdrawn since.

    Spender and amount are cut out of the calldata in the scan; per wallet, token and spender the last approval counts.
    """
    tx, system = read_table(spark, data_dir, "wallet_tx"), read_table(spark, data_dir, "system_contracts")
    keep = ["tx_hash", "address", "block_time"]
    direct = C.decode_executions(X.successful_executions(tx), keep=keep).filter("status = 'ok'").transform(lambda d: X.not_to_routers(d, system, "to"))
    inner = C.inner_calls(sent_batches_of(tx, system).select(*keep, "input"), C.REJECT, keep)
    calls = direct.withColumn("call_index", F.lit(None).cast("int")).select(*keep, "call_index", "operation", "to", "data").unionByName(
        inner.select(*keep, "call_index", "operation", "to", "data"))
    named = read_table(spark, data_dir, "selectors").filter(F.col("function_name") == APPROVE).select(F.unhex(F.substring("selector", 3, 8)).alias("approve")).distinct()
    granted = calls.filter((F.col("operation") == 0) & (F.length("data") >= 68) & (F.substring("data", 5, 12) == zeros(12))).join(
        F.broadcast(named), F.substring("data", 1, 4) == F.col("approve"), "left_semi")
    last = granted.groupBy("address", F.col("to").alias("token"), F.substring("data", 17, 20).alias("spender")).agg(
        F.max(F.struct("block_time", "tx_hash", "call_index", F.substring("data", 37, 32).alias("amount"))).alias("last"))
    return last.filter(F.col("last.amount") != zeros(32)).select(
        hex_lower(F.col("address")).alias("safe_wallet"), hex_lower(F.col("token")).alias("token"), hex_lower(F.col("spender")).alias("spender"),
        _decimal_digits("last.amount").alias("amount"), F.col("last.block_time").alias("approved_at"))
