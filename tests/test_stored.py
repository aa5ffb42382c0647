"""Jobs that start from CSV files."""

import csv

from calltally.plans import batches, enrichment, rankings, stored
from calltally.sources.reports import write_report_csv
from calltally.sources.tables import read_table

# Label texts made up for the test: white space, quotes, delimiters, line breaks, accents and null markers.
LABELS = ["  padded ", 'a "quoted" name', "one,two", "first\nsecond", "first\r\nsecond", "Żółw", "", "N/A", "n/a", "plain"]


def test_label_files_keep_order_and_text(spark, tmp_path):
    for name, header in (("a", ["address", "label"]), ("t", ["label", "address"])):
        with open(tmp_path / f"{name}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.writer(f, lineterminator="\n")
            out.writerow(header)
            out.writerows([label, f"0xAb{i}"][:: 1 if header[0] == "label" else -1] for i, label in enumerate(LABELS))
    files = {"account": str(tmp_path / "a.csv"), "token": str(tmp_path / "t.csv")}
    got = stored.load_labels(spark, files, str(tmp_path / "labels")).orderBy("source", "line_no").collect()
    want = [(i + 1, f"0xAb{i}", None if label in ("", "N/A") else label) for i, label in enumerate(LABELS)]
    assert [tuple(r) for r in got] == [(source, *row) for source in ("account", "token") for row in want]


def test_labels_in_part_files_are_numbered_through(spark, tmp_path):
    folder = tmp_path / "parts"
    folder.mkdir()
    for k, n in enumerate((3, 40, 1, 7)):
        (folder / f"part-{k}.csv").write_text("address,label\n" + "".join(f'0x{k}{i:02},"a\nb"\n' for i in range(n)))
    got = stored.load_labels(spark, {"account": str(folder)}, str(tmp_path / "table")).orderBy("line_no").collect()
    assert [r["line_no"] for r in got] == list(range(1, 52))
    assert [r["address"] for r in got] == [f"0x{k}{i:02}" for k, n in enumerate((3, 40, 1, 7)) for i in range(n)]


def test_stored_rankings_are_enriched_like_the_reports(spark, sf001, tmp_path):
    write_report_csv(rankings.all_destination_stats(spark, sf001), str(tmp_path / "a"), single_file=False)
    write_report_csv(batches.combined_interactions(spark, sf001), str(tmp_path / "c"), single_file=False)
    out = str(tmp_path / "out")
    rows = stored.enrich_stored(spark, sf001, {"all_time": str(tmp_path / "a"), "combined": str(tmp_path / "c")}, out).collect()
    assert len(rows) == rankings.all_destination_stats(spark, sf001).count() + batches.combined_interactions(spark, sf001).count()
    found = {r["address"]: r for r in rows if r["report"] == "combined"}
    for r in enrichment.symbol_report(spark, sf001).collect():
        f = found[r["address"]]
        assert (f["interactions"], f["custom_label"], f["label"], f["contract_type"], f["token_symbol"]) == tuple(r)[1:]
    final = spark.read.options(header=True, multiLine=True, escape='"').csv(f"{out}/final")
    assert final.count() == sum(r["contract_type"] != "ERC20 Token" for r in rows)


def test_exports_combine_to_direct_plus_decoded_calls(spark, odd, tmp_path):
    direct = rankings.all_destination_stats(spark, odd)
    write_report_csv(direct, str(tmp_path / "d"), single_file=False)
    write_report_csv(read_table(spark, odd, "batch_export"), str(tmp_path / "b"), single_file=False)
    got = stored.combine_exports(spark, str(tmp_path / "d"), str(tmp_path / "b"), str(tmp_path / "out"))
    want = {r["destination_contract"].lower(): r["interaction_count"] for r in direct.collect()}
    for r in batches.batch_export_decode(spark, odd).collect():
        want[r["forwarded_to_address"]] = want.get(r["forwarded_to_address"], 0) + 1
    assert {r[0]: r[1] for r in got.collect()} == want
    rejects = spark.read.option("header", True).csv(str(tmp_path / "out" / "rejects"))
    assert rejects.count() == batches.batch_export_rejects(spark, odd).count()


def test_an_export_without_calls_still_writes_all_files(spark, tmp_path):
    (tmp_path / "d.csv").write_text("destination_contract,interaction_count\n0xAB,3\n")
    (tmp_path / "b.csv").write_text("tx_hash,input\n")
    got = stored.combine_exports(spark, str(tmp_path / "d.csv"), str(tmp_path / "b.csv"), str(tmp_path / "out")).collect()
    assert [tuple(r) for r in got] == [("0xab", 3)]
    for name, columns in (("inner_calls", ["tx_hash", "call_index", "forwarded_to_address"]), ("rejects", ["hash", "outcome", "reason"])):
        assert spark.read.option("header", True).csv(str(tmp_path / "out" / name)).columns == columns
