import datetime as dt

from calltally.operators import enrich as N
from calltally.operators import labels as L

LAB = "line_no bigint, address string, label string"


def test_first_labels_prefers_first_line_even_if_null(spark):
    acc = spark.createDataFrame([(1, "0xAB", None), (2, "0xab", "later"), (3, "0xcd", "acc")], LAB)
    tok = spark.createDataFrame([(1, "0xab", "tok"), (2, " 0xcd", "spaced"), (3, "0xEF", "tok-ef")], LAB)
    out = {r["address_key"]: (r["account_label"], r["token_label"], r["custom_label"])
           for r in L.first_labels(L.normalized_label_addresses(acc, tok)).collect()}
    assert out["0xab"] == (None, "tok", "tok")
    assert out["0xcd"] == ("acc", None, "acc")
    assert out[" 0xcd"] == (None, "spaced", "spaced")
    assert out["0xef"] == (None, "tok-ef", "tok-ef")


def test_normalized_keys_and_bytes(spark):
    acc = spark.createDataFrame([(1, "0x" + "AB" * 20, "x"), (2, "0x12", "y")], LAB)
    tok = spark.createDataFrame([], LAB)
    rows = {r["line_no"]: r for r in L.normalized_label_addresses(acc, tok).collect()}
    assert rows[1]["address_key"] == "0x" + "ab" * 20 and rows[1]["address_bytes"] == b"\xab" * 20
    assert rows[2]["address_bytes"] is None and rows[1]["source"] == "account"


def test_symbols_and_token_removal(spark):
    t0 = dt.datetime(2025, 1, 1)
    syms = spark.createDataFrame([
        ("0xAA", "OLD", t0), ("0xaa", " new ", t0 + dt.timedelta(days=1)), ("0xbb", None, t0),
    ], "address string, symbol string, called_at timestamp_ntz")
    rows = spark.createDataFrame([
        ("0xaa", "ERC20 Token"), ("0xbb", "ERC20 Token"), ("0xcc", "ERC20 Token"), ("0xdd", "Other Contract"),
        ("0xee", None),
    ], "address string, contract_type string")
    out = {r["address"]: r["token_symbol"] for r in N.attach_symbols(rows, "address", syms).collect()}
    assert out == {"0xaa": " new ", "0xbb": "Symbol not found", "0xcc": "Symbol not found", "0xdd": "N/A",
                   "0xee": "N/A"}
    kept = {r["address"] for r in N.drop_tokens(rows).collect()}
    assert kept == {"0xdd", "0xee"}
