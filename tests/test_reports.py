import datetime as dt

from calltally.plans import rankings as R
from calltally.plans import reports as W
from calltally.sources.tables import SCHEMAS


def _csv(spark, path):
    return spark.read.option("header", True).csv(path)


def test_rankings_written_as_headed_csv(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.001"
    W.write_rankings(spark, data, str(tmp_path))
    back = _csv(spark, str(tmp_path / "top_contracts")).collect()
    want = R.top_contracts(spark, data).collect()
    assert [tuple(r) for r in back] == [tuple(str(v) for v in r) for r in want]
    assert list(_csv(spark, str(tmp_path / "wallet_count")).columns) == R.wallet_count(spark, data).columns
    again = tmp_path / "again"
    W.write_rankings(spark, data, str(again))
    W.write_rankings(spark, data, str(again))
    assert _csv(spark, str(again / "top_contracts")).count() == len(want)


def test_export_decoding_writes_both_outputs_even_when_one_is_empty(spark, tmp_path):
    # Made-up export rows for the test: none is a valid execution call, so no call decodes.
    t = dt.datetime(2025, 1, 1)
    rows = [("0x" + "1" * 64, "0x" + "2" * 40, t, "execTransaction", True, "0xdeadbeef"),
            ("0x" + "3" * 64, "0x" + "2" * 40, t, "execTransaction", True, None)]
    data = tmp_path / "data"
    spark.createDataFrame(rows, SCHEMAS["batch_export"]).write.parquet(str(data / "batch_export.parquet"))
    W.write_export_decoding(spark, str(data), str(tmp_path / "out"))
    forwarded = spark.read.parquet(str(tmp_path / "out" / "export_forwarded"))
    rejects = spark.read.parquet(str(tmp_path / "out" / "export_rejects"))
    assert forwarded.count() == 0
    assert forwarded.columns == ["tx_hash", "call_index", "forwarded_to_address"]
    assert sorted(r["hash"] for r in rejects.collect()) == ["0x" + "1" * 64, "0x" + "3" * 64]
