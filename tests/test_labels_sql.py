import duckdb
import pytest

from calltally.operators import labels as L
from calltally.plans import enrichment as N

TABLES = ["account_labels", "token_labels"]
CASES = [
    (N.normalized_label_addresses, N.NORMALIZED_LABEL_ADDRESSES_SQL),
    (N.first_labels, N.FIRST_LABELS_SQL),
]


def _norm(rows):
    def v(x):
        return bytes(x) if isinstance(x, (bytes, bytearray, memoryview)) else x
    return sorted((tuple(v(x) for x in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    assert _norm(job(spark, data_dir).collect()) == _norm(con.sql(sql).fetchall())


def test_odd_spellings_keep_their_own_keys(spark):
    a = "0x" + "ab" * 20
    # Made-up label lines for the test: the same address in several spellings.
    accounts = spark.createDataFrame(
        [(1, a.upper().replace("0X", "0x"), None), (2, a, "Later"), (3, a + "\n", "Newline"), (4, " " + a, "Pad")],
        "line_no bigint, address string, label string",
    )
    tokens = spark.createDataFrame([(1, a, "Tok")], "line_no bigint, address string, label string")
    norm = {(r["line_no"], r["source"]): r for r in L.normalized_label_addresses(accounts, tokens).collect()}
    assert norm[(1, "account")]["address_bytes"] == bytes.fromhex("ab" * 20)
    assert norm[(3, "account")]["address_bytes"] is None
    assert norm[(4, "account")]["address_bytes"] is None
    first = {r["address_key"]: r for r in L.first_labels(L.normalized_label_addresses(accounts, tokens)).collect()}
    assert len(first) == 3
    assert (first[a]["account_label"], first[a]["token_label"], first[a]["custom_label"]) == (None, "Tok", "Tok")
    assert first[a + "\n"]["custom_label"] == "Newline"
