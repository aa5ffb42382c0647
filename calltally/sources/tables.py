"""Explicit schemas for the raw tables and a typed scan for each.

Nothing is inferred: every scan names its schema, so a file with a drifted type
fails loudly instead of silently changing a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _B, _L, _D = T.StringType(), T.BinaryType(), T.LongType(), T.DateType()
_TS, _BOOL = T.TimestampNTZType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


WALLET_TX = _schema(
    ("tx_hash", _S), ("address", _B), ("block_time", _TS), ("block_date", _D), ("block_number", _L),
    ("method", _S), ("success", _BOOL), ("input", _B), ("loaded_at", _TS),
)
BATCH_EXPORT = _schema(
    ("tx_hash", _S), ("address", _S), ("block_time", _TS), ("method", _S), ("success", _BOOL), ("input", _S),
)
SAFE_WALLETS = _schema(
    ("address", _B), ("created_at", _TS), ("creation_tx", _S), ("factory", _B), ("version", _S),
)
LABELS = _schema(("line_no", _L), ("address", _S), ("label", _S))
EXPLORER_RESPONSES = _schema(("address", _S), ("fetched_at", _TS), ("request_ok", _BOOL), ("body", _S))
TOKEN_SYMBOLS = _schema(("address", _S), ("symbol", _S), ("called_at", _TS))
TOKEN_TRANSFERS = _schema(("tx_hash", _S), ("log_index", _L), ("call_index", T.IntegerType()), ("token", _B), ("amount", _S))
TOKEN_PRICES = _schema(("token", _B), ("price_date", _D), ("decimals", T.IntegerType()), ("usd_price", T.DoubleType()))
SELECTORS = _schema(("selector", _S), ("function_name", _S))
PROTOCOL_MAP = _schema(("address", _S), ("protocol", _S))
SYSTEM_CONTRACTS = _schema(
    ("address", _B), ("role", _S), ("version", _S), ("excluded", _BOOL), ("batch_router", _BOOL),
)

SCHEMAS: dict[str, T.StructType] = {
    "wallet_tx": WALLET_TX,
    "batch_export": BATCH_EXPORT,
    "safe_wallets": SAFE_WALLETS,
    "account_labels": LABELS,
    "token_labels": LABELS,
    "explorer_responses": EXPLORER_RESPONSES,
    "token_symbols": TOKEN_SYMBOLS,
    "token_transfers": TOKEN_TRANSFERS,
    "token_prices": TOKEN_PRICES,
    "selectors": SELECTORS,
    "protocol_map": PROTOCOL_MAP,
    "system_contracts": SYSTEM_CONTRACTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of a table inside a data folder: one Parquet file or folder per table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
