"""Contracts scored by who calls them: a damped random walk between wallets and the contracts they call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.functions.binary import hex_lower
from calltally.operators import transactions as X
from calltally.plans.batches import executed_calls
from calltally.session import new_run_dir
from calltally.sources.tables import read_table


def _stored(df: DataFrame, root: str, name: str) -> DataFrame:
    df.write.parquet(f"{root}/{name}")
    return df.sparkSession.read.schema(df.schema).parquet(f"{root}/{name}")


def visit_shares(links: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Long-run share of a visitor's contract visits that falls on each contract: contract, wallets, influence.

    ``links`` has one row for each wallet and contract linked. From a wallet the visitor moves to one of its contracts; from a
    contract, with probability ``damping``, to one of its wallets, otherwise to any wallet. Shares are refined in rounds until
    no wallet's changes by more than ``tolerance`` of itself. Each round also carries on the last round's change (Chebyshev's
    rule for a walk that can be reversed), which takes about a fifth of the rounds that plain repetition does.
    """
    root = new_run_dir(links.sparkSession, "influence")
    by_wallet = links.groupBy("wallet").agg(F.count("*").alias("contracts"))
    by_contract = links.groupBy("contract").agg(F.count("*").alias("wallets"))
    links = _stored(links.join(by_wallet, "wallet").join(by_contract, "contract"), root, "links")
    total = by_wallet.count()
    wallets = _stored(by_wallet.select("wallet", F.lit(1 / max(total, 1)).alias("share"), F.lit(0.0).alias("before")), root, "shares0")

    def visits(wallets: DataFrame) -> DataFrame:
        return links.join(wallets, "wallet").groupBy("contract").agg(F.first("wallets").alias("wallets"), F.sum(F.col("share") / F.col("contracts")).alias("influence"))

    middle, reach = 2 - damping, damping / (2 - damping)
    weight, turn, change = 1.0, 0, 1.0
    while total and change > tolerance:
        turn += 1
        moved = links.join(visits(wallets).drop("wallets"), "contract").groupBy("wallet").agg(F.sum(F.col("influence") / F.col("wallets")).alias("moved"))
        plain = damping * F.col("moved") + (1 - damping) / total
        carried = (2 * plain - damping * F.col("share")) / middle
        weight = 1.0 if turn == 1 else 1 / (1 - reach**2 * weight / (2 if turn == 2 else 4))
        following = weight * (carried - F.col("before")) + F.col("before")
        wallets = _stored(wallets.join(moved, "wallet").select("wallet", following.alias("share"), F.col("share").alias("before")), root, f"shares{turn}")
        change = wallets.agg(F.max(F.abs(F.col("share") - F.col("before")) / F.abs("share"))).first()[0]
    return visits(wallets)


def contract_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each called contract's influence, so that one its wallets depend on outweighs one they merely call among many others."""
    system = read_table(spark, data_dir, "system_contracts")
    calls = executed_calls(read_table(spark, data_dir, "wallet_tx"), system, "address")
    links = calls.select(F.col("address").alias("wallet"), F.explode("called").alias("contract")).distinct()
    shares = visit_shares(X.exclude_infrastructure(links, system, "contract"))
    return shares.select(hex_lower(F.col("contract")).alias("contract"), "wallets", "influence")
