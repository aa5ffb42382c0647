"""Cleans the documents table for training: stages that each filter or change documents, then encode them.

``STAGES`` lists each stage's name and its function of ``(spark, docs, data_dir)``. ``run`` applies them in turn, with
each result written and read again before the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally.llm.common import stored, table
from calltally.llm.decontamination import remove_contaminated
from calltally.llm.near_duplicates import drop_near_duplicates
from calltally.llm.pieces import encode_documents
from calltally.llm.secret_scan import redact_secrets
from calltally.llm.toxicity import drop_toxic


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that the toxicity classifier rejects."""
    return drop_toxic(docs, table(spark, data_dir, "labels"))


def drop_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without those that hold a passage of a benchmark item."""
    return remove_contaminated(docs, table(spark, data_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as vocabulary pieces, checked to decode to the exact text."""
    return encode_documents(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("near duplicates", drop_duplicates),
    ("benchmark decontamination", drop_benchmark_texts),
    ("secret scan", mask_secrets),
    ("piece encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, data_dir)
