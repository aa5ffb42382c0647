"""Jobs that start from headed CSV files: label lists, stored rankings and exports."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.operators import enrich as N
from calltally.operators import explorer as EX
from calltally.operators import labels as L
from calltally.operators import stats as S
from calltally.plans.batches import decode_export_rows
from calltally.sources.reports import null_markers, read_headed_csv, write_report_csv, write_table
from calltally.sources.tables import read_table


def _numbered(records: DataFrame) -> DataFrame:
    """Add ``line_no`` to headed CSV ``records``: their place from 1, over all part files in the order of their names."""
    placed = records.select("*", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("id"))
    # A file that may hold line breaks in records is read in one piece, so its ids follow each other.
    files = placed.groupBy("file").agg(F.min("id").alias("first"), F.count("*").alias("n")).orderBy("file").collect()
    before = accumulate((f["n"] for f in files), initial=0)
    shifts = records.sparkSession.createDataFrame([(f["file"], n + 1 - f["first"]) for f, n in zip(files, before, strict=False)], "file string, shift long")
    return placed.join(F.broadcast(shifts), "file").withColumn("line_no", F.col("id") + F.col("shift")).drop("file", "id", "shift")


def load_labels(spark: SparkSession, files: dict[str, str], path: str) -> DataFrame:
    """Load label files, given as source name and path, into one label table at ``path`` and return it.

    Each source is a headed CSV file, or a folder of such files that are read in parallel and follow each other by name,
    with columns ``address`` and ``label``. Records keep their place in the source as
    ``line_no``, from 1; a record may hold line breaks. Texts are unchanged, but empty fields and ``N/A`` become null.
    """
    parts = []
    for source, file in files.items():
        records = _numbered(read_headed_csv(spark, file)).select(F.lit(source).alias("source"), "line_no", "address", "label")
        parts.append(null_markers(records, "address", "label"))
    table = parts[0]
    for part in parts[1:]:
        table = table.unionByName(part)
    write_table(table, path)
    return spark.read.parquet(path)


def enrich_stored(spark: SparkSession, data_dir: str, reports: dict[str, str], out_dir: str) -> DataFrame:
    """Enrich rankings stored as headed CSV, given as report name and path, and write every stage under ``out_dir``.

    A report's addresses are in ``destination_contract`` if it has that column, else in ``address``; its counts are in
    ``interaction_count`` or ``amount_of_times_interacted_with``. Every record stays. The stages are written as headed
    CSV folders ``labelled``, ``contract_info``, ``symbols`` and, without tokens, ``final``. The rows returned have tokens.
    """
    parts = []
    for name, path in reports.items():
        stored = read_headed_csv(spark, path)
        key = "destination_contract" if "destination_contract" in stored.columns else "address"
        count = "interaction_count" if "interaction_count" in stored.columns else "amount_of_times_interacted_with"
        parts.append(stored.select(F.lit(name).alias("report"), F.col(key).alias("address"), F.col(count).cast("bigint").alias("interactions")))
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    labels = L.first_labels(L.normalized_label_addresses(read_table(spark, data_dir, "account_labels"), read_table(spark, data_dir, "token_labels")))
    rows = L.attach_custom_label(rows, "address", labels)
    rows = N.attach_contract_info(rows, "address", EX.contract_catalog(read_table(spark, data_dir, "explorer_responses")))
    rows = N.attach_symbols(rows, "address", read_table(spark, data_dir, "token_symbols"))
    write_table(rows.select("report", "address", "interactions", "custom_label", "label", "contract_type", "token_symbol"), f"{out_dir}/enriched")
    enriched = spark.read.parquet(f"{out_dir}/enriched")
    for stage, left_out in (("labelled", ["label", "contract_type", "token_symbol"]), ("contract_info", ["token_symbol"]), ("symbols", [])):
        write_report_csv(enriched.drop(*left_out), f"{out_dir}/{stage}", single_file=False)
    write_report_csv(N.drop_tokens(enriched), f"{out_dir}/final", single_file=False)
    return enriched


def combine_exports(spark: SparkSession, direct: str, batches: str, out_dir: str) -> DataFrame:
    """Add the inner calls of exported batch transactions to an exported direct ranking.

    ``direct`` and ``batches`` are headed CSV files: ``destination_contract, interaction_count``, and ``tx_hash, input``
    with hex text. Decoded calls, rejected hashes with reasons and the combined report are written under ``out_dir`` as
    headed CSV, also when nothing decodes. Counts are added per address, whatever its case.
    """
    export = read_headed_csv(spark, batches)
    forwarded, rejects = decode_export_rows(export)
    write_table(forwarded, f"{out_dir}/decoded")
    forwarded = spark.read.parquet(f"{out_dir}/decoded")
    write_report_csv(forwarded, f"{out_dir}/inner_calls", single_file=False)
    write_report_csv(rejects, f"{out_dir}/rejects", single_file=False)
    called = read_headed_csv(spark, direct).select(F.lower("destination_contract").alias("address"), F.col("interaction_count").cast("bigint").alias("n"))
    inner = forwarded.select(F.col("forwarded_to_address").alias("address"), F.lit(1).cast("bigint").alias("n"))
    counts = called.unionByName(inner).groupBy("address").agg(F.sum("n").alias("amount_of_times_interacted_with"))
    combined = S.sort_by_count(counts, "amount_of_times_interacted_with", "address")
    write_report_csv(combined, f"{out_dir}/combined", single_file=False)
    return combined
