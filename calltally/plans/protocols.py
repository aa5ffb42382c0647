"""Protocols compared by the value they move and the wallets they share."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltally.functions.binary import hex_lower
from calltally.plans.analytics import protocol_calls
from calltally.plans.batches import executed_calls
from calltally.session import new_run_dir
from calltally.sources.tables import read_table


def _transfer_values(made: DataFrame, prices: DataFrame, group: str, result: list[str]) -> DataFrame:
    """Transfers, unpriced ones and dollar value per ``result``, of ``made``: token, block_date, amount and a column ``group``.

    Amounts are summed per ``group``, token and date before any price is looked up.
    """
    sums = made.groupBy(group, "token", F.col("block_date").alias("day")).agg(
        F.count(F.lit(1)).alias("transfers"), F.count("amount").alias("amounts"), F.sum("amount").alias("amount"))
    full = prices.select(
        "token", F.col("price_date").alias("day"), (F.col("usd_price") / F.pow(F.lit(10.0), "decimals")).alias("price")).filter("price IS NOT NULL")
    in_force = F.last("price", ignorenulls=True).over(Window.partitionBy("token").orderBy("day"))  # a day's rows see its own price
    priced = sums.unionByName(full, allowMissingColumns=True).withColumn("price", in_force).filter("transfers IS NOT NULL")
    return priced.groupBy(*result).agg(
        F.sum("transfers").alias("transfers"),
        F.sum(F.col("transfers") - F.when(F.col("price").isNull(), 0).otherwise(F.col("amounts"))).alias("unpriced_transfers"),
        F.sum(F.col("amount") * F.col("price")).alias("value_usd"))


def protocol_value_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protocols ranked by the dollar value of the token transfers their calls make, beside their rank by calls.

    A transfer is valued at its token's latest full price on or before the transaction's date. Amounts are summed per
    protocol, token and date before any price is looked up, so the search for the price in force sorts a few rows a
    token and day, however many transfers a token has. Transfers without an amount or a price count as unpriced.
    """
    calls = protocol_calls(spark, data_dir).withColumn("place", F.coalesce("call_index", F.lit(-1)))
    transfers = read_table(spark, data_dir, "token_transfers").distinct().select(
        F.col("tx_hash").alias("_tx"), F.coalesce("call_index", F.lit(-1)).alias("_place"), "token", F.expr("try_cast(amount AS double)").alias("amount"))
    made = calls.join(transfers, (F.col("tx_hash") == F.col("_tx")) & (F.col("place") == F.col("_place")))
    values = _transfer_values(made, read_table(spark, data_dir, "token_prices"), "protocol", ["protocol"])
    out = calls.groupBy("protocol").agg(F.count(F.lit(1)).alias("calls")).join(values, "protocol", "left").fillna(
        0, ["transfers", "unpriced_transfers", "value_usd"])
    return out.withColumns({  # one row a protocol
        name: F.row_number().over(Window.orderBy(F.desc(by), "protocol")) for name, by in (("value_rank", "value_usd"), ("call_rank", "calls"))})


def protocol_wallet_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two protocols with a wallet in common: the wallets of each, of both, and their share of all.

    Wallets are first counted per set of protocols they use, so pairs are formed once a set and not once a wallet.
    """
    users = protocol_calls(spark, data_dir).groupBy("address").agg(F.array_sort(F.collect_set("protocol")).alias("used"))
    sets = users.groupBy("used").agg(F.count(F.lit(1)).alias("n"))
    firsts = sets.select("n", "used", F.explode("used").alias("protocol_a"))
    pairs = firsts.select("n", "protocol_a", F.explode("used").alias("protocol_b")).filter("protocol_a <= protocol_b").groupBy(
        "protocol_a", "protocol_b").agg(F.sum("n").alias("shared_wallets"))
    own = F.when(F.col("protocol_a") == F.col("protocol_b"), F.col("shared_wallets"))  # a protocol paired with itself has all its wallets
    counted = pairs.withColumns({f"wallets_{x}": F.max(own).over(Window.partitionBy(f"protocol_{x}")) for x in "ab"})
    either = F.col("wallets_a") + F.col("wallets_b") - F.col("shared_wallets")
    return counted.filter("protocol_a < protocol_b").select(
        "protocol_a", "protocol_b", "wallets_a", "wallets_b", "shared_wallets", (F.col("shared_wallets") / either).alias("overlap"))


def monthly_token_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and token, the transfers that wallet calls make and their dollar value, with the share that has no price."""
    calls = executed_calls(read_table(spark, data_dir, "wallet_tx"), read_table(spark, data_dir, "system_contracts"), "block_date").select(
        F.col("tx_hash").alias("_tx"), "block_date", "is_batch", F.size("called").alias("calls"))
    transfers = read_table(spark, data_dir, "token_transfers").distinct().select(
        "tx_hash", "call_index", "token", F.expr("try_cast(amount AS double)").alias("amount"))
    by_call = F.when(F.col("is_batch"), F.col("call_index").between(0, F.col("calls") - 1)).otherwise(F.col("call_index").isNull() & (F.col("calls") > 0))
    made = transfers.join(calls, F.col("tx_hash") == F.col("_tx")).filter(by_call).withColumn("month", F.trunc("block_date", "month").cast("date"))
    values = _transfer_values(made, read_table(spark, data_dir, "token_prices"), "month", ["month", "token"])
    return values.select("month", hex_lower(F.col("token")).alias("token"), "transfers", "unpriced_transfers",
                         (F.col("unpriced_transfers") / F.col("transfers")).alias("unpriced_share"), F.coalesce("value_usd", F.lit(0.0)).alias("value_usd"))


def protocol_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month and pair of protocols, the wallets whose most used protocol changed from the first to the second.

    A tie goes to the protocol that was the wallet's favourite before, else to the first by name. A wallet's months are folded
    in order; they are as few as the calendar has.
    """
    used = protocol_calls(spark, data_dir).groupBy("address", F.trunc("block_date", "month").cast("date").alias("month"), "protocol").agg(F.count(F.lit(1)).alias("n"))
    months = used.groupBy("address", "month").agg(F.collect_list(F.struct("n", "protocol")).alias("used"), F.max("n").alias("most")).select(
        "address", "month", F.array_sort(F.transform(F.filter("used", lambda u: u["n"] == F.col("most")), lambda u: u["protocol"])).alias("tied"))
    ways = months.groupBy("address").agg(F.array_sort(F.collect_list(F.struct("month", "tied"))).alias("months"))
    none = F.lit(None).cast("string")
    start = F.struct(none.alias("last"), F.array().cast("array<struct<month:date,from_protocol:string,to_protocol:string>>").alias("moves"))

    def follow(done, month):
        favourite = F.when(F.array_contains(month["tied"], F.coalesce(done["last"], F.lit(""))), done["last"]).otherwise(month["tied"][0])
        move = F.struct(month["month"].alias("month"), done["last"].alias("from_protocol"), favourite.alias("to_protocol"))
        return F.struct(favourite.alias("last"), F.when(done["last"] != favourite, F.array_append(done["moves"], move)).otherwise(done["moves"]).alias("moves"))

    moves = ways.select(F.inline(F.aggregate("months", start, follow, lambda done: done["moves"])))
    return moves.groupBy("month", "from_protocol", "to_protocol").agg(F.count(F.lit(1)).alias("wallets"))


def frequent_paths(histories: DataFrame, least: float, root: str) -> DataFrame:
    """Paths of two or more protocols that at least ``least`` of the wallets of ``histories`` follow: path, wallets.

    ``histories`` has ``rest``, an array of (time, protocol), and ``wallets``, how many have it. A path is grown by one
    protocol a round: wallets that follow it keep only what they adopted later, and those with the same rest are counted as
    one row. Only paths that enough wallets follow grow on. Each round's table is written under ``root``.
    """
    spark, found, turn = histories.sparkSession, [], 0
    growing = histories.select(F.array().cast("array<string>").alias("path"), "rest", "wallets")
    while True:
        turn += 1
        steps = growing.select("path", "rest", "wallets", F.explode("rest").alias("next")).select(
            F.array_append("path", F.col("next.protocol")).alias("path"), F.filter("rest", lambda r: r["time"] > F.col("next.time")).alias("rest"), "wallets")
        steps.groupBy("path", "rest").agg(F.sum("wallets").alias("wallets")).write.parquet(f"{root}/{turn}")
        steps = spark.read.parquet(f"{root}/{turn}")
        enough = steps.groupBy("path").agg(F.sum("wallets").alias("wallets")).filter(F.col("wallets") >= least)
        if turn > 1:
            found.append(enough)
        growing = steps.join(enough.select("path"), "path", "left_semi").filter(F.size("rest") > 0)
        if growing.isEmpty():
            break
    return reduce(DataFrame.unionByName, found, enough.limit(0))


def protocol_paths(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Orders in which at least ``share`` of all wallets adopted protocols, each strictly later than the one before.

    Times are replaced by their rank in the wallet's history, so wallets with the same order are one row from the start.
    """
    root = new_run_dir(spark, "protocol_paths")
    adopted = protocol_calls(spark, data_dir, "block_time").groupBy("address", "protocol").agg(F.min("block_time").alias("time"))
    ranked = adopted.withColumn("time", F.dense_rank().over(Window.partitionBy("address").orderBy("time")))
    histories = ranked.groupBy("address").agg(F.array_sort(F.collect_list(F.struct("time", "protocol"))).alias("rest"))
    histories.groupBy("rest").agg(F.count(F.lit(1)).alias("wallets")).write.parquet(f"{root}/histories")
    histories = spark.read.parquet(f"{root}/histories")
    total = histories.agg(F.sum("wallets")).first()[0] or 0
    return frequent_paths(histories, share * total, root).select("path", "wallets", (F.col("wallets") / total).alias("share"))
