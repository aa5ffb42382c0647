"""Whole-table check of batch decoding against a plain-Python decoder written from the byte layout."""

import duckdb
import pytest

from calltally.plans import batches as B
from calltally.plans import rankings as R

EXEC = bytes.fromhex("6a761202")
BATCH = bytes.fromhex("8d80ff0a")
ERROR_PREFIX = "A decoding error occurred: "


def _bytes_arg(b: bytes, offset_at: int):
    """An ABI bytes value whose offset word sits at ``offset_at``, offsets counted from byte 4; None if out of range."""
    w = b[offset_at:offset_at + 32]
    if len(w) < 32:
        return None
    start = 4 + int.from_bytes(w, "big")
    lw = b[start:start + 32]
    if len(lw) < 32:
        return None
    n = int.from_bytes(lw, "big")
    body, padded = start + 32, (n + 31) // 32 * 32
    if body + padded > len(b) or any(b[body + n:body + padded]):
        return None
    return b[body:body + n]


def decode(tx_input: bytes):
    """``("ok", [to, ...])`` or ``(outcome, reason)`` for one batch-router transaction."""
    if not tx_input.startswith(EXEC):
        return "not_execution", "Input is not a valid execTransaction call."
    data = _bytes_arg(tx_input, 4 + 2 * 32)
    if len(tx_input) < 4 + 3 * 32 or any(tx_input[4:16]) or data is None:
        return "decode_error", None
    if not data.startswith(BATCH):
        return "not_batch", "Nested call is not a multiSend. Actual selector: 0x" + data[:4].hex()
    packed = _bytes_arg(data, 4)
    if packed is None:
        return "decode_error", None
    if not packed:
        return "empty_batch", None
    targets, pos = [], 0
    while pos < len(packed):
        if len(packed) - pos < 21:
            return "decode_error", None
        targets.append(packed[pos + 1:pos + 21])
        length = packed[pos + 53:pos + 85]
        if len(length) < 32:
            break
        pos += 85 + int.from_bytes(length, "big")
    return "ok", targets


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forwarded_and_rejects_match_a_plain_decoder(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    rows = con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.BATCH_TRANSACTIONS_SQL}) b").fetchall()
    want_fwd, want_rej = set(), {}
    for tx_hash, tx_input in rows:
        outcome, detail = decode(bytes(tx_input))
        if outcome == "ok":
            want_fwd |= {(tx_hash, i, "0x" + to.hex()) for i, to in enumerate(detail)}
        else:
            want_rej[tx_hash] = (outcome, detail)
    got_fwd = {tuple(r) for r in B.forwarded_addresses(spark, data_dir).collect()}
    got_rej = {r["hash"]: (r["outcome"], r["reason"]) for r in B.decode_rejects(spark, data_dir).collect()}
    assert got_fwd == want_fwd
    assert set(got_rej) == set(want_rej)
    for h, (outcome, reason) in want_rej.items():
        assert got_rej[h][0] == outcome, h
        if outcome == "decode_error":
            assert got_rej[h][1].startswith(ERROR_PREFIX), h
        else:
            assert got_rej[h][1] == reason, h
    assert len(want_fwd) > 0 and len(want_rej) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_combined_report_matches_sql_plus_plain_decoder(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    totals = {}
    for address, calls, *_ in con.sql(R.RECENT_DIRECT_CONTRACTS_SQL).fetchall():
        totals[address.lower()] = totals.get(address.lower(), 0) + calls
    for _, tx_input in con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.RECENT_BATCHES_SQL}) b").fetchall():
        outcome, targets = decode(bytes(tx_input))
        if outcome == "ok":
            for to in targets:
                key = "0x" + to.hex()
                totals[key] = totals.get(key, 0) + 1
    want = sorted(totals.items(), key=lambda kv: (-kv[1], kv[0]))
    got = [tuple(r) for r in B.combined_interactions(spark, data_dir).collect()]
    assert got == want


def execution_fields(b: bytes):
    """The ten execution fields and status of one input, decoded from the ten-word layout."""
    if not b.startswith(EXEC):
        return "not_execution", None
    words = [b[4 + 32 * i:36 + 32 * i] for i in range(10)]
    data, sig = _bytes_arg(b, 4 + 2 * 32), _bytes_arg(b, 4 + 9 * 32)
    ok = (len(b) >= 4 + 10 * 32 and not any(words[0][:12]) and not any(words[7][:12]) and not any(words[8][:12])
          and not any(words[3][:31]) and data is not None and sig is not None)
    if not ok:
        return "undecodable", None
    op = words[3][31]
    return "ok", (words[0][12:], words[1], data, op, "CALL" if op == 0 else "DELEGATE_CALL", words[4], words[5],
                  words[6], words[7][12:], words[8][12:], sig)


def _b(x):
    return bytes(x) if isinstance(x, (bytes, bytearray, memoryview)) else x


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_execution_fields_and_unwrapping_match_a_plain_decoder(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    want = {h: execution_fields(bytes(i)) for h, i in
            con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.SUCCESSFUL_EXECUTIONS_SQL}) s").fetchall()}
    got = {}
    for r in B.decode_executions(spark, data_dir).collect():
        fields = tuple(_b(r[c]) for c in ["to", "value", "data", "operation", "operation_name", "safe_tx_gas",
                                          "base_gas", "gas_price", "gas_token", "refund_receiver", "signatures"])
        got[r["tx_hash"]] = (r["status"], fields if r["status"] == "ok" else None)
    assert got == want
    statuses = {h: decode(bytes(i))[0] for h, i in
                con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.BATCH_TRANSACTIONS_SQL}) b").fetchall()}
    unwrapped = {r["tx_hash"]: (r["status"], _b(r["packed"])) for r in B.unwrap_batches(spark, data_dir).collect()}
    assert set(unwrapped) == set(statuses)
    for h, (status, packed) in unwrapped.items():
        if status == "ok":
            assert statuses[h] in ("ok", "empty_batch") or (statuses[h] == "decode_error" and packed), h
        elif status == "not_batch":
            assert statuses[h] == "not_batch", h
        elif status == "not_execution":
            assert statuses[h] == "not_execution", h
        else:
            assert statuses[h] == "decode_error", h


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_decoding_matches_fromhex_and_the_plain_decoder(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duckdb.sql(f"SELECT DISTINCT tx_hash, input FROM '{data_dir}/batch_export.parquet'").fetchall()
    want_fwd, want_rej = set(), {}
    for tx_hash, text in rows:
        if text is None or not text.startswith("0x6a761202"):
            want_rej[tx_hash] = ("not_execution", "Input is not a valid execTransaction call.")
            continue
        try:
            raw = bytes.fromhex(text[2:])
        except ValueError:
            want_rej[tx_hash] = ("decode_error", None)
            continue
        outcome, detail = decode(raw)
        if outcome == "ok":
            want_fwd |= {(tx_hash, i, "0x" + to.hex()) for i, to in enumerate(detail)}
        else:
            want_rej[tx_hash] = (outcome, detail)
    got_fwd = {tuple(r) for r in B.batch_export_decode(spark, data_dir).collect()}
    got_rej = {r["hash"]: (r["outcome"], r["reason"]) for r in B.batch_export_rejects(spark, data_dir).collect()}
    assert got_fwd == want_fwd
    assert set(got_rej) == set(want_rej)
    for h, (outcome, reason) in want_rej.items():
        assert got_rej[h][0] == outcome, h
        assert got_rej[h][1].startswith(ERROR_PREFIX) if outcome == "decode_error" else got_rej[h][1] == reason, h


def _packed(tx_input: bytes):
    """The packed records of a batch execution, or None unless unwrapping gives 'ok'."""
    if not tx_input.startswith(EXEC) or len(tx_input) < 4 + 3 * 32 or any(tx_input[4:16]):
        return None
    data = _bytes_arg(tx_input, 4 + 2 * 32)
    if data is None or not data.startswith(BATCH):
        return None
    return _bytes_arg(data, 4)


def records(packed: bytes, mode: str):
    """Inner-call rows of one packed batch; ``mode`` is 'reject', 'salvage' or 'complete'."""
    out, pos, index = [], 0, 0
    while pos < len(packed):
        rec = packed[pos:]
        if len(rec) < 21:
            if mode == "reject":
                return []
            break
        n = int.from_bytes(rec[53:85], "big") if len(rec) >= 85 else None
        whole = n is not None and 85 + n <= len(rec)
        if mode == "complete" and not whole:
            break
        data = rec[85:85 + n] if whole else None
        op = rec[0]
        out.append((index, pos, op, {0: "CALL", 1: "DELEGATECALL"}.get(op, "UNKNOWN"), rec[1:21],
                    rec[21:53] if len(rec) >= 53 else None, n if n is not None and n < 2 ** 63 else None, data,
                    data[:4] if data is not None and len(data) >= 4 else None))
        if n is None:
            break
        pos, index = pos + 85 + n, index + 1
    return out


@pytest.mark.parametrize("mode,job", [("reject", B.inner_calls), ("salvage", B.inner_calls_salvage),
                                      ("complete", B.inner_calls_complete)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_inner_call_fields_match_a_plain_walk(spark, data_root, folder, mode, job):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    want = set()
    for tx_hash, tx_input in con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.BATCH_TRANSACTIONS_SQL}) b").fetchall():
        packed = _packed(bytes(tx_input))
        if packed is not None:
            want |= {(tx_hash, *r) for r in records(packed, mode)}
    cols = ["tx_hash", "call_index", "byte_offset", "operation", "operation_name", "to", "value", "data_length",
            "data", "selector"]
    got = {tuple(_b(r[c]) for c in cols) for r in job(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_per_wallet_and_per_address_counts_match_plain_recount(spark, data_root, folder):
    from calltally.plans import analytics as A

    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    routers = {bytes(a) for (a,) in con.sql("SELECT address FROM system_contracts WHERE batch_router").fetchall()}
    system = con.sql("SELECT address, role FROM system_contracts").fetchall()
    txs = con.sql(f"SELECT DISTINCT tx_hash, address, block_date, input FROM ({R.SUCCESSFUL_EXECUTIONS_SQL}) s"
                  ).fetchall()
    fwd, wallets, direct = {}, {}, {}
    for tx_hash, wallet, day, tx_input in txs:
        tx_input, wallet = bytes(tx_input), bytes(wallet)
        dest = tx_input[16:36]
        w = wallets.setdefault(wallet, [0, 0, 0, set(), day, day])
        w[0] += 1
        w[4], w[5] = min(w[4], day), max(w[5], day)
        if dest != bytes(20):
            w[3].add(dest)
            d = direct.setdefault(dest, [0, set()])
            d[0] += 1
            d[1].add(wallet)
        if dest in routers:
            w[1] += 1
            outcome, targets = decode(tx_input)
            if outcome == "ok":
                w[2] += len(targets)
                for to in targets:
                    fwd[to] = fwd.get(to, 0) + 1
    got = {tuple(r) for r in B.forwarded_counts(spark, data_dir).collect()}
    assert got == {("0x" + to.hex(), n) for to, n in fwd.items()}
    want_w = {("0x" + a.hex(), n, b, f, len(d), lo, hi) for a, (n, b, f, d, lo, hi) in wallets.items()}
    assert {tuple(r) for r in A.wallet_activity(spark, data_dir).collect()} == want_w
    want_s = {("0x" + bytes(a).hex(), role, direct.get(bytes(a), [0])[0], len(direct.get(bytes(a), [0, set()])[1]),
               fwd.get(bytes(a), 0)) for a, role in system}
    assert {tuple(r) for r in A.system_contract_usage(spark, data_dir).collect()} == want_s


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_monthly_protocol_interactions_match_plain_recount(spark, data_root, folder):
    from calltally.plans import analytics as A

    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts", "protocol_map"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    routers = {bytes(a) for (a,) in con.sql("SELECT address FROM system_contracts WHERE batch_router").fetchall()}
    protocols = {a.lower(): p for a, p in con.sql("SELECT address, protocol FROM protocol_map").fetchall()}
    counts = {}

    def add(day, target, direct):
        p = protocols.get("0x" + target.hex())
        if p is not None:
            c = counts.setdefault((day.replace(day=1), p), [0, 0])
            c[0 if direct else 1] += 1

    txs = con.sql(f"SELECT DISTINCT tx_hash, block_date, input FROM ({R.SUCCESSFUL_EXECUTIONS_SQL}) s").fetchall()
    for _, day, tx_input in txs:
        tx_input = bytes(tx_input)
        dest = tx_input[16:36]
        if dest in routers:
            outcome, targets = decode(tx_input)
            for to in targets if outcome == "ok" else []:
                add(day, to, False)
        elif dest != bytes(20):
            add(day, dest, True)
    want = {(m, p, d, f, d + f) for (m, p), (d, f) in counts.items()}
    assert {tuple(r) for r in A.monthly_protocol_interactions(spark, data_dir).collect()} == want
    assert want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_top_ten_matches_window_by_window_recount(spark, data_root, folder):
    import datetime as dt

    from calltally.plans import analytics as A

    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    calls = con.sql(f"SELECT block_date, hex(destination), safe_wallet FROM ({R.CALL_DESTINATIONS_SQL}) c").fetchall()
    by_day = {}
    for day, dest, wallet in calls:
        by_day.setdefault(day, []).append(("0x" + dest, bytes(wallet)))
    lo, hi = min(by_day), max(by_day)
    want = set()
    day = lo
    while day <= hi:
        counts, wallets = {}, {}
        for back in range(31):
            for dest, wallet in by_day.get(day - dt.timedelta(days=back), []):
                counts[dest] = counts.get(dest, 0) + 1
                wallets.setdefault(dest, set()).add(wallet)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
        want |= {(day, i + 1, dest, n, len(wallets[dest])) for i, (dest, n) in enumerate(ranked)}
        day += dt.timedelta(days=1)
    got = {tuple(r) for r in A.rolling_30_day_top10(spark, data_dir).collect()}
    assert got == want


def _nested_packed(data, routers):
    """The packed bytes of a batch held in a call's data, directly or inside an execution sent to a router."""
    if data is None:
        return None
    if data.startswith(BATCH):
        return _bytes_arg(data, 4)
    if data.startswith(EXEC) and len(data) >= 4 + 3 * 32 and not any(data[4:16]) and data[16:36] in routers:
        inner = _bytes_arg(data, 4 + 2 * 32)
        if inner is not None and inner.startswith(BATCH):
            return _bytes_arg(inner, 4)
    return None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_nested_batches_match_a_recursive_unpacking(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    routers = {bytes(a) for (a,) in con.sql("SELECT address FROM system_contracts WHERE batch_router").fetchall()}
    want = set()

    def leaves(tx_hash, path, packed):
        for index, _, _, _, to, _, _, data, _ in records(packed, "reject"):
            inner = _nested_packed(data, routers)
            if inner is not None and records(inner, "reject"):
                leaves(tx_hash, path + (index,), inner)
            else:
                want.add((tx_hash, path + (index,), len(path) + 1, "0x" + to.hex()))

    for tx_hash, tx_input in con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.BATCH_TRANSACTIONS_SQL}) b").fetchall():
        packed = _packed(bytes(tx_input))
        if packed is not None:
            leaves(tx_hash, (), packed)
    got = {(r["tx_hash"], tuple(r["path"]), r["depth"], r["target"]) for r in B.deep_inner_calls(spark, data_dir).collect()}
    assert got == want
    assert any(depth > 1 for _, _, depth, _ in want)


def _word(n: int) -> bytes:
    return n.to_bytes(32, "big")


def _pad(b: bytes) -> bytes:
    return b + bytes((-len(b)) % 32)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_batch_reports_match_plain_recounts(spark, data_root, folder):
    from calltally.plans import batches as P

    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts", "selectors"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    names = {}
    for selector, name in con.sql("SELECT selector, function_name FROM selectors").fetchall():
        key = selector.lower()
        names[key] = min(names.get(key, name), name)
    txs = con.sql(f"SELECT DISTINCT tx_hash, address, block_date, input FROM ({R.BATCH_TRANSACTIONS_SQL}) b").fetchall()
    named, usage, delegate, routers, sizes, reasons = set(), {}, {}, {}, {}, {}
    for tx_hash, wallet, day, tx_input in txs:
        tx_input, wallet = bytes(tx_input), bytes(wallet)
        router = "0x" + tx_input[16:36].hex()
        outcome, _ = decode(tx_input)
        packed = _packed(tx_input)
        calls = records(packed, "reject") if packed is not None else []
        for index, _, op, _, to, _, _, data, selector in calls:
            sel = "0x" + selector.hex() if selector is not None else None
            named.add((tx_hash, index, sel, names.get(sel)))
            u = usage.setdefault(sel, [0, set(), set()])
            u[0] += 1
            u[1].add(to)
            u[2].add(tx_hash)
            if op == 1:
                d = delegate.setdefault("0x" + to.hex(), [0, set(), set()])
                d[0] += 1
                d[1].add(tx_hash)
                d[2].add(wallet)
        n = len(calls) if outcome == "ok" else 0
        r = routers.setdefault((router, day.replace(day=1)), [0, set(), 0])
        r[0] += 1
        r[1].add(wallet)
        r[2] += n
        s = sizes.setdefault(router, [0, 0, 0, 0, None])
        s[0] += 1
        if outcome == "ok":
            s[1] += 1
            s[3] += n
            s[4] = n if s[4] is None else max(s[4], n)
        else:
            s[2] += 1
            g = reasons.setdefault((router, outcome), [0, set()])
            g[0] += 1
            g[1].add(wallet)

    def rows(df):
        return {tuple(r) for r in df.collect()}

    assert rows(P.named_inner_calls(spark, data_dir)) == named
    assert rows(P.selector_usage(spark, data_dir)) == {
        (sel, names.get(sel), c, len(tos), len(hs)) for sel, (c, tos, hs) in usage.items()}
    assert rows(P.delegatecall_targets(spark, data_dir)) == {
        (t, c, len(hs), len(ws)) for t, (c, hs, ws) in delegate.items()}
    assert rows(P.router_usage(spark, data_dir)) == {
        (rt, m, b, len(ws), n) for (rt, m), (b, ws, n) in routers.items()}
    assert rows(P.batch_size_stats(spark, data_dir)) == {
        (rt, b, d, rj, n, mx, (n / d) if d else None) for rt, (b, d, rj, n, mx) in sizes.items()}
    assert rows(P.reject_reasons(spark, data_dir)) == {
        (rt, o, c, len(ws)) for (rt, o), (c, ws) in reasons.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roundtrip_audit_matches_plain_reencoding(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    con = duckdb.connect()
    con.sql(f"CREATE VIEW wallet_tx AS SELECT * FROM '{data_dir}/wallet_tx.parquet'")
    want = {}
    for tx_hash, tx_input in con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.SUCCESSFUL_EXECUTIONS_SQL}) s"
                                     ).fetchall():
        tx_input = bytes(tx_input)
        status, f = execution_fields(tx_input)
        if status != "ok":
            want[tx_hash] = "undecodable"
            continue
        to, value, data, op, _, safe_gas, base_gas, gas_price, gas_token, refund, sig = f
        head = [bytes(12) + to, value, _word(320), _word(op), safe_gas, base_gas, gas_price, bytes(12) + gas_token,
                bytes(12) + refund, _word(352 + len(_pad(data)))]
        encoded = EXEC + b"".join(head) + _word(len(data)) + _pad(data) + _word(len(sig)) + _pad(sig)
        want[tx_hash] = "match" if encoded == tx_input else "mismatch"
    got = {r["tx_hash"]: r["status"] for r in B.roundtrip_audit(spark, data_dir).collect()}
    assert got == want
    assert set(want.values()) >= {"match", "undecodable"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_build_batches_matches_plain_encoding(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    router = bytes.fromhex(B.DEFAULT_ROUTER[2:])
    con = duckdb.connect()
    for t in ["wallet_tx", "system_contracts"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    want = {}
    for tx_hash, tx_input in con.sql(f"SELECT DISTINCT tx_hash, input FROM ({R.BATCH_TRANSACTIONS_SQL}) b").fetchall():
        packed = _packed(bytes(tx_input))
        calls = records(packed, "complete") if packed is not None else []
        if not calls:
            continue
        body = b"".join(bytes([op]) + to + value + _word(n) + data for _, _, op, _, to, value, n, data, _ in calls)
        data = BATCH + _word(32) + _word(len(body)) + _pad(body)
        head = [bytes(12) + router, _word(0), _word(320), _word(1), _word(0), _word(0), _word(0), bytes(32),
                bytes(32), _word(352 + len(_pad(data)))]
        want[tx_hash] = EXEC + b"".join(head) + _word(len(data)) + _pad(data) + _word(0)
    got = {r["tx_hash"]: bytes(r["input"]) for r in B.build_batches(spark, data_dir).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_tx_export_matches_plain_parsing(spark, data_root, folder):
    import re

    data_dir = f"{data_root}/{folder}"

    def hex_bytes(text):
        if text is None:
            return None
        text = text.strip(" \t\n\r\x0b\x0c")
        if not re.fullmatch(r"0x(?:[0-9a-fA-F]{2})*", text):
            return None
        return bytes.fromhex(text[2:])

    rows = duckdb.sql(f"SELECT DISTINCT * FROM '{data_dir}/batch_export.parquet'").fetchall()
    want = {(h, hex_bytes(a), t, m, s, hex_bytes(i), i is not None and hex_bytes(i) is None)
            for h, a, t, m, s, i in rows}
    got = {tuple(bytes(v) if isinstance(v, (bytes, bytearray)) else v for v in r)
           for r in B.parse_tx_export(spark, data_dir).collect()}
    assert got == want
