from pyspark.sql import functions as F

from calltally.operators import calldata as C
from tests.vectors import BATCH, addr, batch_call, execution, record, word

ROUTER = addr(99)


def frame(spark, rows):
    return spark.createDataFrame(rows, "tx_hash string, input binary")


def by_hash(df, *cols):
    return {r["tx_hash"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_decode_executions_fields_and_status(spark):
    good = execution(addr(1), data=b"\x01\x02\x03", operation=1, value=2**200, signatures=b"\x09" * 65, gas_price=7)
    bad_pad = bytearray(good)
    bad_pad[4 + 320 + 32 + 3] = 1  # non-zero padding after data
    rows = [("good", good), ("wrong_selector", b"\x00" * 400), ("short", good[:300]), ("bad_pad", bytes(bad_pad)),
            ("big_op", good[:4 + 96] + word(256) + good[4 + 128:])]
    out = by_hash(C.decode_executions(frame(spark, rows)), "status", "to", "operation", "data", "value", "signatures",
                  "operation_name")
    assert out["good"][0] == "ok"
    assert out["good"][1] == addr(1) and out["good"][2] == 1 and out["good"][3] == b"\x01\x02\x03"
    assert out["good"][4] == word(2**200) and out["good"][5] == b"\x09" * 65 and out["good"][6] == "DELEGATE_CALL"
    assert out["wrong_selector"][0] == "not_execution"
    assert out["short"][0] == "undecodable" and out["short"][1] is None
    assert out["bad_pad"][0] == "undecodable"
    assert out["big_op"][0] == "undecodable"


def test_roundtrip_match_and_mismatch(spark):
    good = execution(addr(1), data=b"\xaa" * 40, signatures=b"\x01" * 65)
    rows = [("good", good), ("trailing", good + bytes(32)), ("bad", b"\x00" * 50)]
    out = by_hash(C.roundtrip_audit(frame(spark, rows)), "status")
    assert out == {"good": ("match",), "trailing": ("mismatch",), "bad": ("undecodable",)}


def test_unwrap_statuses(spark):
    packed = record(addr(2), b"\x11\x22\x33\x44\x55") + record(addr(3))
    ok = execution(ROUTER, batch_call(packed))
    not_batch = execution(ROUTER, b"\xde\xad\xbe\xef" + bytes(10))
    huge_len = execution(ROUTER, BATCH + word(32) + word(2**256 - 1))
    bad_pointer = execution(ROUTER, BATCH + word(10**6) + word(0))
    rows = [("ok", ok), ("not_batch", not_batch), ("huge", huge_len), ("pointer", bad_pointer),
            ("not_exec", b"\x01" * 120)]
    out = by_hash(C.unwrap_batches(frame(spark, rows)), "status", "pointer", "packed_length", "packed")
    assert out["ok"] == ("ok", 32, len(packed), packed)
    assert out["not_batch"][0] == "not_batch"
    assert out["huge"][0] == "invalid" and out["pointer"][0] == "invalid"
    assert out["not_exec"][0] == "not_execution"


def _calls(spark, packed_by_hash, mode):
    rows = [(h, execution(ROUTER, batch_call(p))) for h, p in packed_by_hash.items()]
    df = C.inner_calls(frame(spark, rows), mode)
    return sorted((r["tx_hash"], r["call_index"], r["byte_offset"], r["to"], r["data_length"], r["data"])
                  for r in df.collect())


def test_truncation_modes(spark):
    whole = record(addr(1), b"\x01\x02\x03\x04\x05") + record(addr(2), b"")
    cut_in_address = whole + b"\x00" + addr(3)[:10]
    cut_after_address = whole + b"\x00" + addr(4) + b"\x00" * 5
    batches = {"whole": whole, "cut_in": cut_in_address, "cut_after": cut_after_address}
    reject = _calls(spark, batches, C.REJECT)
    salvage = _calls(spark, batches, C.SALVAGE)
    complete = _calls(spark, batches, C.COMPLETE)
    assert [c[0] for c in reject].count("cut_in") == 0
    assert [c[0] for c in reject].count("cut_after") == 3
    assert ("cut_after", 2, 175, addr(4), None, None) in reject
    assert [c[0] for c in salvage].count("cut_in") == 2
    assert set(reject) <= set(salvage)
    assert [c[0] for c in complete].count("cut_after") == 2
    assert all(c[5] is not None and len(c[5]) == c[4] for c in complete)
    assert ("whole", 1, 90, addr(2), 0, b"") in reject


def test_selector_and_operation_names(spark):
    packed = record(addr(1), b"\xa9\x05\x9c\xbb" + bytes(4), operation=1) + record(addr(2), b"\x01", operation=7)
    df = C.inner_calls(frame(spark, [("t", execution(ROUTER, batch_call(packed)))]))
    got = sorted((r["call_index"], r["operation_name"], r["selector"]) for r in df.collect())
    assert got == [(0, "DELEGATECALL", b"\xa9\x05\x9c\xbb"), (1, "UNKNOWN", None)]


def test_huge_data_length_ends_walk(spark):
    packed = record(addr(1)) + b"\x00" + addr(2) + word(0) + word(2**256 - 1) + b"\x01\x02"
    got = _calls(spark, {"t": packed}, C.REJECT)
    assert [(c[1], c[3], c[4]) for c in got] == [(0, addr(1), 0), (1, addr(2), None)]


def test_rejects_first_match_and_partition(spark):
    good = execution(ROUTER, batch_call(record(addr(1))))
    rows = [
        ("good", good),
        ("not_exec", b"\x00" * 100),
        ("exec_short", execution(ROUTER)[:90]),
        ("not_batch", execution(ROUTER, b"\xab\xcd")),
        ("invalid", execution(ROUTER, BATCH + word(64) + word(1))),
        ("short_last", execution(ROUTER, batch_call(record(addr(1)) + b"\x00\x01"))),
        ("empty", execution(ROUTER, batch_call(b""))),
    ]
    df = frame(spark, rows)
    rejects = by_hash(C.reject_outcomes(df), "outcome", "reason")
    forwarded = {r["tx_hash"] for r in C.forwarded_addresses(df).collect()}
    assert forwarded == {"good"}
    assert set(rejects) == {h for h, _ in rows} - {"good"}
    assert rejects["not_exec"] == ("not_execution", C.REASON_NOT_EXECUTION)
    assert rejects["exec_short"][0] == "decode_error" and rejects["exec_short"][1].startswith(C.REASON_PREFIX)
    assert rejects["not_batch"] == ("not_batch", C.REASON_NOT_BATCH + "abcd")
    assert rejects["invalid"][0] == "decode_error"
    assert rejects["short_last"][0] == "decode_error"
    assert rejects["empty"] == ("empty_batch", None)


def test_bad_signatures_do_not_stop_forwarding(spark):
    good = bytearray(execution(ROUTER, batch_call(record(addr(5))), signatures=b"\x01" * 65))
    good[4 + 9 * 32:4 + 10 * 32] = word(10**7)  # signatures offset far past the end
    df = frame(spark, [("t", bytes(good))])
    assert [r["to"] for r in C.forwarded_addresses(df).collect()] == [addr(5)]
    assert C.decode_executions(df).first()["status"] == "undecodable"


def test_build_batches_inverts_decoding(spark):
    packed = record(addr(1), b"\x01" * 70, value=5) + record(addr(2), b"", operation=1) + record(addr(3), b"\xff")
    calls = C.inner_calls(frame(spark, [("t", execution(ROUTER, batch_call(packed)))]), C.COMPLETE)
    built = C.build_batches(calls, ROUTER)
    row = built.first()
    assert row["input"] == execution(ROUTER, batch_call(packed), operation=1)
    again = C.inner_calls(built, C.COMPLETE).select(*C.CALL_COLUMNS)
    assert sorted(again.collect()) == sorted(calls.select(*C.CALL_COLUMNS).collect())


def test_nothing_raises_on_hostile_rows(spark):
    rows = [("a", None), ("b", b""), ("c", b"\x6a\x76\x12\x02" + b"\xff" * 400),
            ("d", execution(ROUTER, BATCH + word(2**255) + word(2**255)))]
    df = frame(spark, rows)
    assert C.forwarded_addresses(df).count() == 0
    assert C.reject_outcomes(df).count() == 4
    ok = [r["tx_hash"] for r in C.decode_executions(df).filter(F.col("status") == "ok").collect()]
    assert ok == ["d"]
