"""Every operator and the whole pipeline on tables whose other columns have the names that the operators use themselves."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from calltally.llm import (
    decontamination, kd_shards, near_duplicates, packing, phrases, pieces, prefix_trie, quality_rules, secret_scan, toxicity, url_rules,
)
from calltally.llm.common import table

NAMES = ["score", "votes", "hits", "n_words", "spans", "items", "base", "tokens", "_n", "_id", "_text", "_place", "_spans", "pieces", "decoded",
         "shard", "slot", "_mined", "_fixed", "host", "path", "verdict", "page", "bits", "y", "n", "size", "a b", "odd.name", "lang", "turn", "length"]


@pytest.fixture(scope="module")
def docs(spark, sf001):
    rows = table(spark, sf001, "documents").select("doc_id", "text", "n_chars")
    return rows.select("*", *(F.concat(F.lit(f"{name} "), F.col("doc_id")).alias(name) for name in NAMES))


def unchanged(got, names=NAMES):
    rows = got.select("doc_id", *(f"`{n}`" for n in names)).limit(50).collect()
    return bool(rows) and all(row[n] == f"{n} {row.doc_id}" for row in rows for n in names)


def test_stages_keep_every_column(spark, sf001, docs):
    labels, benchmark = table(spark, sf001, "labels"), table(spark, sf001, "benchmark")
    for got in (toxicity.drop_toxic(docs, labels), near_duplicates.drop_near_duplicates(docs), decontamination.remove_contaminated(docs, benchmark),
                decontamination.remove_passages(docs, benchmark), secret_scan.redact_secrets(docs)):
        assert got.columns == docs.columns and unchanged(got)


def test_new_columns_replace_old_ones(spark, sf001, docs):
    def others(*new):
        return [n for n in NAMES if n not in new]

    assert unchanged(pieces.decode_pieces(pieces.encode_texts(docs)), others("pieces", "decoded"))
    assert unchanged(kd_shards.split_by_bytes(docs, F.octet_length("text"), {"id": F.col("doc_id")}, 4), others("shard", "slot"))
    urls = docs.withColumn("url", F.concat(F.lit("http://a.example.net/en/"), F.col("doc_id")))
    assert unchanged(url_rules.judge_urls(urls), others("host", "path", "rule", "verdict"))
    assert quality_rules.judge_quality(docs.withColumn("kept", F.lit("x"))).schema["kept"].dataType.simpleString() == "boolean"
    assert packing.pack_documents(docs).count() >= docs.count()
    assert phrases.collocations(docs).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert prefix_trie.prefix_trie(docs.withColumnsRenamed({"doc_id": "conv_id", "verdict": "role"})).count() > docs.select("text").distinct().count()


def test_pipeline_runs_on_such_tables(spark, sf001, docs, tmp_path):
    for name in ("labels", "benchmark"):
        table(spark, sf001, name).write.parquet(f"{tmp_path}/{name}.parquet")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    want = {r.doc_id: r.pieces for r in corpus_pipeline.run(spark, sf001).collect()}
    assert {r.doc_id: r.pieces for r in corpus_pipeline.run(spark, f"{tmp_path}").collect()} == want and want
