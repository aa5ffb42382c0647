"""Reports follow their tables, streams skip no file, and malformed replies and labels get their defined outcome."""

import csv
import datetime as dt
import os
import shutil

import pytest

from calltally.operators import explorer as EX
from calltally.plans import analytics, enrichment
from calltally.sources.reports import read_report_csv, write_report_csv


@pytest.mark.parametrize("report", ["enriched_all_time", "enriched_combined", "symbol_report"])
def test_report_follows_a_replaced_table(spark, sf001, tmp_path, report):
    for name in os.listdir(sf001):
        if name != "wallet_tx.parquet":
            os.symlink(f"{sf001}/{name}", tmp_path / name)
    rows = spark.read.parquet(f"{sf001}/wallet_tx.parquet")
    rows.write.parquet(f"{tmp_path}/wallet_tx.parquet")
    first = getattr(enrichment, report)(spark, str(tmp_path)).collect()
    rows.limit(0).write.mode("overwrite").parquet(f"{tmp_path}/wallet_tx.parquet")
    assert first and not getattr(enrichment, report)(spark, str(tmp_path)).collect()


def test_replies_with_trailing_text_or_odd_elements(spark):
    # Replies made up for the test.
    one = '{"status":"1","message":"OK","result":[{"ContractName":"A","ABI":"%s"}%s]}'
    bodies = {"plain": one % ("[]", ""), "trailing": one % ("[]", "") + "] junk", "second": one % ("[]", ",1"),
              "text": '{"status":"1","result":["{}"]}', "nulls": one % ("[null]", ""), "bracket": one % ("[]] junk", "")}
    rows = spark.createDataFrame([(k, dt.datetime(2025, 1, 1), True, v) for k, v in bodies.items()],
                                 "address string, fetched_at timestamp_ntz, request_ok boolean, body string")
    parsed = EX.parse_contract_responses(rows)
    assert {r.address: r.fetch_status for r in parsed.collect()} == {
        "plain": "ok", "trailing": "request_failed", "second": "ok", "text": "parse_error", "nulls": "ok", "bracket": "ok"}
    classes = {r.address: r.abi_class for r in EX.classify_abis(parsed).collect()}
    assert classes["plain"] == "Other Contract"
    assert classes["nulls"] == classes["bracket"] == "ABI Parse Error"


def test_report_text_survives_csv(spark, tmp_path):
    labels = ["  padded ", 'a "quoted", b', "two\nlines", "back\\slash"]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(labels)], "n int, label string")
    write_report_csv(rows, str(tmp_path / "out"))
    assert [r.label for r in read_report_csv(spark, str(tmp_path / "out"), rows.schema).orderBy("n").collect()] == labels
    with open(next((tmp_path / "out").glob("part-*")), newline="") as f:
        assert [r[1] for r in csv.reader(f)][1:] == labels


def test_late_arrivals_do_not_depend_on_the_session_zone(spark, sf001):
    want = sorted(analytics.late_arrivals(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert sorted(analytics.late_arrivals(spark, sf001).collect()) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


