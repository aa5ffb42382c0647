"""The all-time enrichment and the protocol leaderboard, recomputed from SQL and plain-Python lookups."""

import duckdb
import pytest

from calltally.plans import enrichment as N
from calltally.plans import rankings as R
from tests.test_decode_brute import decode
from tests.test_explorer_brute import catalog, parse

TABLES = ["wallet_tx", "system_contracts", "account_labels", "token_labels", "explorer_responses", "token_symbols",
          "protocol_map"]


def _expected(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    top = con.sql(R.TOP_CONTRACTS_SQL).fetchall()
    cat = catalog({(a.lower(), t): parse(ok, body) for a, t, ok, body in
                   con.sql("SELECT address, fetched_at, request_ok, body FROM explorer_responses").fetchall()})
    labels = {k: custom for k, _, _, custom in con.sql(N.FIRST_LABELS_SQL).fetchall()}
    latest = {}
    for address, symbol, called_at in con.sql("SELECT address, symbol, called_at FROM token_symbols").fetchall():
        key = address.lower()
        if key not in latest or called_at > latest[key][0]:
            latest[key] = (called_at, symbol)
    protocols = {a.lower(): p for a, p in con.sql("SELECT address, protocol FROM protocol_map").fetchall()}
    rows = []
    for dest, calls, wallets, first, last in top:
        key = dest.lower()
        label, ctype, _ = cat.get(key, ("API Request Error", "API Request Error", None))
        if ctype == "ERC20 Token":
            continue
        rows.append((dest, calls, wallets, first, last, label, ctype, None, labels.get(key)))
    per = {}
    for row in rows:
        p = protocols.get(row[0].lower())
        if p is not None:
            total, names = per.get(p, (0, set()))
            per[p] = (total + row[1], names | ({row[5]} if row[5] is not None else set()))
    ranked = sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))[:10]
    board = [(i + 1, p, total, ", ".join(sorted(names))) for i, (p, (total, names)) in enumerate(ranked)]
    return rows, board


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enriched_all_time_and_leaderboard(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows, board = _expected(data_dir)
    assert sorted(tuple(r) for r in N.enriched_all_time(spark, data_dir).collect()) == sorted(rows)
    assert [tuple(r) for r in N.protocol_leaderboard(spark, data_dir).collect()] == board
    assert board


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_enriched_combined_chain(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    totals = {}
    for address, calls, *_ in con.sql(R.RECENT_DIRECT_CONTRACTS_SQL).fetchall():
        totals[address.lower()] = totals.get(address.lower(), 0) + calls
    for _, tx_input in con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.RECENT_BATCHES_SQL}) b").fetchall():
        outcome, targets = decode(bytes(tx_input))
        if outcome == "ok":
            for to in targets:
                totals["0x" + to.hex()] = totals.get("0x" + to.hex(), 0) + 1
    top = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))[:100]
    cat = catalog({(a.lower(), t): parse(ok, body) for a, t, ok, body in
                   con.sql("SELECT address, fetched_at, request_ok, body FROM explorer_responses").fetchall()})
    labels = {k: custom for k, _, _, custom in con.sql(N.FIRST_LABELS_SQL).fetchall()}
    latest = {}
    for address, symbol, called_at in con.sql("SELECT address, symbol, called_at FROM token_symbols").fetchall():
        if address.lower() not in latest or called_at > latest[address.lower()][0]:
            latest[address.lower()] = (called_at, symbol)
    symbols, kept = [], []
    for address, calls in top:
        label, ctype, _ = cat.get(address, ("API Request Error", "API Request Error", None))
        sym = (latest.get(address, (None, None))[1] or "Symbol not found") if ctype == "ERC20 Token" else "N/A"
        symbols.append((address, calls, labels.get(address), label, ctype, sym))
        if ctype != "ERC20 Token":
            kept.append((address, calls, labels.get(address), label, ctype, None))
    assert [tuple(r) for r in N.symbol_report(spark, data_dir).collect()] == symbols
    assert [tuple(r) for r in N.enriched_combined(spark, data_dir).collect()] == kept


def _lookups(con):
    cat = catalog({(a.lower(), t): parse(ok, body) for a, t, ok, body in
                   con.sql("SELECT address, fetched_at, request_ok, body FROM explorer_responses").fetchall()})
    labels = {k: custom for k, _, _, custom in con.sql(N.FIRST_LABELS_SQL).fetchall()}
    latest = {}
    for address, symbol, called_at in con.sql("SELECT address, symbol, called_at FROM token_symbols").fetchall():
        if address.lower() not in latest or called_at > latest[address.lower()][0]:
            latest[address.lower()] = (called_at, symbol)
    return cat, labels, latest


def _combined(con):
    totals = {}
    for address, calls, *_ in con.sql(R.RECENT_DIRECT_CONTRACTS_SQL).fetchall():
        totals[address.lower()] = totals.get(address.lower(), 0) + calls
    for _, tx_input in con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.RECENT_BATCHES_SQL}) b").fetchall():
        outcome, targets = decode(bytes(tx_input))
        if outcome == "ok":
            for to in targets:
                totals["0x" + to.hex()] = totals.get("0x" + to.hex(), 0) + 1
    return sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_remaining_enrichment_reports(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cat, labels, latest = _lookups(con)
    combined = _combined(con)
    absent = ("API Request Error", "API Request Error", None)

    def rows(df):
        return [tuple(r) for r in df.collect()]

    assert rows(N.label_report(spark, data_dir)) == [(a, n, labels.get(a)) for a, n in combined]
    info = [(a, n, labels.get(a), *cat.get(a, absent)[:2]) for a, n in combined[:100]]
    assert rows(N.contract_info_report(spark, data_dir)) == info

    per_type = {}
    for a, n in combined:
        t = cat.get(a, absent)[1]
        c = per_type.setdefault(t, [0, 0])
        c[0] += 1
        c[1] += n
    total = sum(n for _, n in combined)
    got = {r[0]: (r[1], r[2], r[3]) for r in N.contract_type_share(spark, data_dir).collect()}
    assert set(got) == set(per_type)
    for t, (addresses, interactions) in per_type.items():
        assert got[t][:2] == (addresses, interactions)
        assert got[t][2] == pytest.approx(interactions / total, rel=1e-12)

    impls = {}
    for a, n in combined:
        impl = cat.get(a, absent)[2]
        if impl is not None:
            c = impls.setdefault(impl, [0, 0])
            c[0] += 1
            c[1] += n
    assert set(rows(N.proxy_implementation_usage(spark, data_dir))) == {(i, p, n) for i, (p, n) in impls.items()}

    stats = con.sql(R.ALL_TIME_RANKING_SQL).fetchall()
    tokens = [s for s in stats if cat.get(s[0].lower(), absent)[1] == "ERC20 Token"][:100]
    assert rows(N.token_interactions(spark, data_dir)) == [
        (d, n, w, cat[d.lower()][0], latest.get(d.lower(), (None, None))[1] or "Symbol not found")
        for d, n, w, *_ in tokens]
    unlabeled = [s for s in stats if labels.get(s[0].lower()) is None][:100]
    assert rows(N.unlabeled_contracts(spark, data_dir)) == [
        (i + 1, d, n, w) for i, (d, n, w, *_) in enumerate(unlabeled)]

    symbols = rows(N.symbol_report(spark, data_dir))
    kept = rows(N.enriched_combined(spark, data_dir))
    decoded, skipped = 0, 0
    for _, tx_input in con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.RECENT_BATCHES_SQL}) b").fetchall():
        outcome, targets = decode(bytes(tx_input))
        decoded, skipped = (decoded + len(targets), skipped) if outcome == "ok" else (decoded, skipped + 1)
    removed = sum(1 for s in symbols if s[4] == "ERC20 Token")
    assert rows(N.stage_counts(spark, data_dir)) == [(decoded, skipped, removed, len(kept))]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_protocol_rollup(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows, _ = _expected(data_dir)
    protocols = {a.lower(): p for a, p in duckdb.sql(
        f"SELECT address, protocol FROM '{data_dir}/protocol_map.parquet'").fetchall()}
    per = {}
    for row in rows:
        p = protocols.get(row[0].lower())
        if p is not None:
            total, dests, names = per.get(p, (0, set(), set()))
            per[p] = (total + row[1], dests | {row[0]}, names | ({row[5]} if row[5] is not None else set()))
    want = [(p, t, len(d), sorted(n)) for p, (t, d, n) in sorted(per.items(), key=lambda kv: (-kv[1][0], kv[0]))]
    assert [(r[0], r[1], r[2], list(r[3])) for r in N.protocol_rollup(spark, data_dir).collect()] == want
