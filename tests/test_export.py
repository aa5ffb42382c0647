from calltally.plans.batches import decode_export_rows
from calltally.sources.export import parse_tx_export
from tests.vectors import addr, batch_call, execution, record

SCHEMA = "tx_hash string, address string, block_time timestamp_ntz, method string, success boolean, input string"


def rows(spark, items):
    return spark.createDataFrame([(h, a, None, "execTransaction", True, i) for h, a, i in items], SCHEMA)


def test_parse_tx_export_hex_rules(spark):
    good = "0x" + execution(addr(1)).hex()
    df = rows(spark, [
        ("a", "0x" + addr(1).hex().upper(), "  " + good.upper().replace("0X", "0x") + "\n"),
        ("b", " 0xabc", "0xabc"),
        ("c", "0x" + addr(2).hex(), None),
        ("d", "0x", "0x"),
        ("e", "zz", "6a761202"),
        ("e", "zz", "6a761202"),
    ])
    out = {r["tx_hash"]: r for r in parse_tx_export(df).collect()}
    assert len(out) == 5
    assert out["a"]["address"] == addr(1) and out["a"]["input"] == bytes.fromhex(good[2:]) and not out["a"]["bad_hex"]
    assert out["b"]["address"] is None and out["b"]["input"] is None and out["b"]["bad_hex"]
    assert out["c"]["input"] is None and out["c"]["bad_hex"] is False
    assert out["d"]["input"] == b"" and out["d"]["bad_hex"] is False
    assert out["e"]["bad_hex"] and out["e"]["address"] is None


def test_export_decode_text_rules(spark):
    router = addr(9)
    body = execution(router, batch_call(record(addr(1)) + record(addr(2)))).hex()
    spaced = "0x6a761202 " + " ".join(body[8 + i:8 + i + 2] for i in range(0, len(body) - 8, 2)) + "  "
    df = rows(spark, [
        ("plain", "0x", "0x" + body),
        ("spaced", "0x", spaced),
        ("upper_selector", "0x", "0x6A761202" + body[8:]),
        ("lead_space", "0x", " 0x" + body),
        ("odd", "0x", "0x" + body + "a"),
        ("split_pair", "0x", "0x6a761202" + body[8:21] + " " + body[21:]),
        ("null", "0x", None),
    ])
    forwarded, rejects = decode_export_rows(df)
    fwd = sorted((r["tx_hash"], r["call_index"], r["forwarded_to_address"]) for r in forwarded.collect())
    assert fwd == [(h, i, "0x" + addr(i + 1).hex()) for h in ("plain", "spaced") for i in (0, 1)]
    rej = {r["hash"]: r["outcome"] for r in rejects.collect()}
    assert rej == {"upper_selector": "not_execution", "lead_space": "not_execution", "null": "not_execution",
                   "odd": "decode_error", "split_pair": "decode_error"}
