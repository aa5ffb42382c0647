"""The hex-text export of transactions, as a CSV-era decoder received it.

Hex text is validated with built-in expressions before ``unhex``: Spark's
``unhex`` pads odd lengths and skips nothing, so text that Python's
``bytes.fromhex`` would refuse is flagged instead of silently decoded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.sources.tables import SCHEMAS, table_path

HEX_DIGITS = r"^[0-9a-fA-F]*\z"  # \z: the very end; Java's $ also matches before a final line break
_WS = "\\s"  # ASCII white space: space, tab, line feed, carriage return, vertical tab, form feed


def read_export(spark: SparkSession, data_dir: str, name: str = "batch_export") -> DataFrame:
    """Scan the export with its declared text schema; no type inference."""
    return spark.read.schema(SCHEMAS["batch_export"]).parquet(table_path(data_dir, name))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing ASCII white space."""
    return F.regexp_replace(text, f"^{_WS}+|{_WS}+\\z", "")


def is_hex_text(text: Column) -> Column:
    """``0x`` (lower-case x) followed by an even number of hex digits of either case."""
    return F.startswith(text, F.lit("0x")) & (F.length(text) % 2 == 0) & F.substring(text, 3, 1 << 30).rlike(HEX_DIGITS)


def hex_text_bytes(text: Column) -> Column:
    """Bytes of valid hex text, null otherwise; ``0x`` alone gives empty bytes."""
    return F.when(is_hex_text(text), F.unhex(F.substring(text, 3, 1 << 30)))


def spaced_hex_ok(text: Column) -> Column:
    """Whether ``text`` is pairs of hex digits with white space allowed between pairs only.

    Each white-space separated token must have an even number of hex digits;
    checking tokens avoids a regular expression with a repeated group, whose
    backtracking depth would grow with the length of the calldata.
    """
    tokens = F.split(text, f"{_WS}+")
    return F.forall(tokens, lambda t: (F.length(t) % 2 == 0) & t.rlike(HEX_DIGITS))


def spaced_hex_bytes(text: Column) -> Column:
    """Bytes of hex pairs with white space between them removed."""
    return F.unhex(F.regexp_replace(text, _WS, ""))


def parse_tx_export(export: DataFrame) -> DataFrame:
    """Typed rows of the export: binary address and input, flagging input text that is not valid hex.

    One row per ``tx_hash`` (rows sharing one are copies). Address and input are
    stripped of surrounding white space; invalid address text gives null,
    invalid input text gives null input and ``bad_hex`` true, and a null input
    gives null with ``bad_hex`` false.
    """
    addr = strip_ws(F.col("address"))
    inp = strip_ws(F.col("input"))
    return export.distinct().select(
        "tx_hash",
        hex_text_bytes(addr).alias("address"),
        "block_time",
        "method",
        "success",
        hex_text_bytes(inp).alias("input"),
        (F.col("input").isNotNull() & ~F.coalesce(is_hex_text(inp), F.lit(False))).alias("bad_hex"),
    )
