"""Enrichment joins: contract info, token symbols, token removal."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltally.operators.explorer import API_REQUEST_ERROR, ERC20_TOKEN

SYMBOL_NOT_FOUND = "Symbol not found"
NOT_A_TOKEN = "N/A"


def attach_contract_info(df: DataFrame, key: str, catalog: DataFrame) -> DataFrame:
    """Add ``label`` and ``contract_type`` from the catalog; an address absent from it gets the request error."""
    cat = catalog.select(F.col("address").alias("_ck"), F.col("label").alias("_cl"), F.col("contract_type").alias("_ct"))
    j = df.join(cat, F.lower(F.col(key)) == F.col("_ck"), "left")
    missing = F.col("_ck").isNull()
    return j.withColumn("label", F.when(missing, F.lit(API_REQUEST_ERROR)).otherwise(F.col("_cl"))).withColumn(
        "contract_type", F.when(missing, F.lit(API_REQUEST_ERROR)).otherwise(F.col("_ct"))
    ).drop("_ck", "_cl", "_ct")


def latest_symbols(symbols: DataFrame) -> DataFrame:
    """The symbol of the latest ``symbol()`` call per lower-cased address (null if that call failed)."""
    return symbols.groupBy(F.lower("address").alias("address")).agg(
        F.max(F.struct("called_at", "symbol"))["symbol"].alias("symbol")
    )


def attach_symbols(df: DataFrame, key: str, symbols: DataFrame) -> DataFrame:
    """Add ``token_symbol``: tokens get their latest symbol or a not-found marker, others a placeholder."""
    sym = latest_symbols(symbols).select(F.col("address").alias("_sk"), F.col("symbol").alias("_sym"))
    j = df.join(sym, F.lower(F.col(key)) == F.col("_sk"), "left")
    token_symbol = F.when(
        F.col("contract_type") == ERC20_TOKEN, F.coalesce(F.col("_sym"), F.lit(SYMBOL_NOT_FOUND))
    ).otherwise(F.lit(NOT_A_TOKEN))
    return j.withColumn("token_symbol", token_symbol).drop("_sk", "_sym")


def drop_tokens(df: DataFrame) -> DataFrame:
    """Remove ERC20 token rows; null and error contract types stay."""
    return df.filter(~F.col("contract_type").eqNullSafe(ERC20_TOKEN))


def placeholder_to_null(df: DataFrame, column: str = "token_symbol") -> DataFrame:
    """Write the not-a-token placeholder as null, as the stored reports do."""
    return df.withColumn(column, F.when(F.col(column) != NOT_A_TOKEN, F.col(column)))
