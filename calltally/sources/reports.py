"""Report files: headed CSV in and out, and stage tables in Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

NULL_MARKERS = ("", "N/A")
#: Standard quoting, with white space and line breaks kept as they are.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def write_report_csv(df: DataFrame, path: str, single_file: bool = True) -> None:
    """Overwrite ``path`` with a headed CSV of ``df``.

    Reports are small (a top-k or a per-protocol table), so they are written as
    one sorted file by default; pass ``single_file=False`` for a full ranking so
    every partition writes its own part in parallel. Binary and array columns
    are rendered as ``0x`` hex and joined text.
    """
    out = df
    for field in df.schema.fields:
        name = field.dataType.typeName()
        if name == "binary":
            out = out.withColumn(field.name, F.concat(F.lit("0x"), F.lower(F.hex(field.name))))
        elif name == "array":
            out = out.withColumn(field.name, F.array_join(F.col(field.name).cast("array<string>"), ", "))
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "").csv(path)


def null_markers(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` with empty texts and ``N/A`` in ``columns`` as null."""
    return df.withColumns({c: F.when(~F.col(c).isin(*NULL_MARKERS), F.col(c)) for c in columns})


def read_headed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV as texts under the names in its header; records may hold line breaks, which stay as they are."""
    return spark.read.options(**CSV_OPTIONS, multiLine=True, lineSep="\n").csv(path)


def read_report_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a headed stage file with an explicit schema; empty fields and ``N/A`` become null."""
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("multiLine", True).option("enforceSchema", False).csv(path)
    return null_markers(df, *(field.name for field in schema.fields if field.dataType.typeName() == "string"))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite ``path`` with a Parquet table, optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
