"""Whole-table check of explorer reply parsing and ABI classes against Python's json module."""

import json

import duckdb
import pytest

from calltally.plans import enrichment as N

TOKEN_FUNCTIONS = {"totalSupply", "balanceOf", "transfer", "transferFrom", "approve", "allowance"}
TOKEN_EVENTS = {"Transfer", "Approval"}


def _text(v):
    """A JSON value as the text a string-valued map holds: strings as they are, others as JSON."""
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))


def parse(request_ok, body):
    """``(api_status, fetch_status, message, contract_name, implementation, abi, has_abi)`` for one reply."""
    try:
        obj = json.loads(body) if request_ok and body is not None else None
        strict = obj is not None or (request_ok and body is not None and body.strip() == "null")
    except ValueError:
        obj, strict = None, False
    api_status = _text(obj.get("status")) if isinstance(obj, dict) else None
    if not request_ok or body is None or not strict:
        return api_status, "request_failed", None, None, None, None, None
    if not isinstance(obj, dict) or "status" not in obj:
        return api_status, "parse_error", None, None, None, None, None
    if api_status == "0":
        msg = _text(obj["result"]) if "result" in obj else "API Error: No result"
        return api_status, "api_error", msg, None, None, None, None
    result = obj.get("result")
    if not isinstance(result, list) or not result or not isinstance(result[0], dict):
        return api_status, "parse_error", None, None, None, None, None
    first = result[0]
    name = _text(first.get("ContractName")) or None
    impl = (_text(first.get("Implementation")) or "").lower() or None
    return api_status, "ok", None, name, impl, _text(first.get("ABI")), "ABI" in first


def abi_class(abi):
    if abi is None or abi == "" or abi == "Contract source code not verified":
        return "Not a Verified Contract"
    try:
        items = json.loads(abi)
    except ValueError:
        return "ABI Parse Error"
    if not isinstance(items, list) or not all(isinstance(i, dict) for i in items):
        return "ABI Parse Error"
    if any("type" not in i or (i["type"] in ("function", "event") and "name" not in i) for i in items):
        return "Response Parse Error"
    functions = {i["name"] for i in items if i["type"] == "function"}
    events = {i["name"] for i in items if i["type"] == "event"}
    return "ERC20 Token" if TOKEN_FUNCTIONS <= functions and TOKEN_EVENTS <= events else "Other Contract"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_replies_and_abi_classes_match_python_json(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duckdb.sql(f"SELECT address, fetched_at, request_ok, body FROM '{data_dir}/explorer_responses.parquet'"
                      ).fetchall()
    want = {(a.lower(), t): parse(ok, body) for a, t, ok, body in rows}
    cols = ["api_status", "fetch_status", "message", "contract_name", "implementation", "abi", "has_abi"]
    got = {(r["address"], r["fetched_at"]): tuple(r[c] for c in cols)
           for r in N.parse_contract_responses(spark, data_dir).collect()}
    diff = [k for k in want if want[k] != got.get(k)]
    assert not diff, [(k, want[k], got.get(k)) for k in diff[:3]]
    assert set(got) == set(want)
    classes = {(r["address"], r["fetched_at"]): r["abi_class"] for r in N.classify_abis(spark, data_dir).collect()}
    want_classes = {k: abi_class(v[5]) for k, v in want.items() if v[1] == "ok"}
    bad = [k for k in want_classes if want_classes[k] != classes.get(k)]
    assert not bad, [(k, want_classes[k], classes.get(k)) for k in bad[:3]]
    assert set(classes) == set(want_classes)


def catalog(parsed):
    """``address -> (label, contract_type, implementation)`` from each address's latest parsed reply."""
    latest = {}
    for (address, fetched_at), fields in parsed.items():
        if address not in latest or fetched_at > latest[address][0]:
            latest[address] = (fetched_at, fields)
    out = {}
    for address, (_, own) in latest.items():
        api_status, fetch, msg, name, impl, abi, has_abi = own
        name = name or "Label not found"
        if fetch == "request_failed":
            row = ("API Request Error", "API Request Error")
        elif fetch == "parse_error":
            row = ("Response Parse Error", "Response Parse Error")
        elif fetch == "api_error":
            row = (msg, "API Error")
        elif impl is None:
            row = (name, abi_class(abi))
        else:
            target = latest.get(impl, (None, None))[1]
            if target is None or target[1] == "request_failed":
                row = ("API Request Error", "API Request Error")
            elif target[0] is None:
                row = ("Response Parse Error", "Response Parse Error")
            elif target[0] != "1":
                row = (name, "Proxy to Unverified Implementation")
            elif target[1] == "parse_error" or not target[6]:
                row = ("Response Parse Error", "Response Parse Error")
            else:
                row = (name, abi_class(target[5]))
        if row[1] == "Response Parse Error":
            row = ("Response Parse Error", row[1])
        out[address] = (*row, impl)
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_matches_plain_rules(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duckdb.sql(f"SELECT address, fetched_at, request_ok, body FROM '{data_dir}/explorer_responses.parquet'"
                      ).fetchall()
    want = catalog({(a.lower(), t): parse(ok, body) for a, t, ok, body in rows})
    got = {r["address"]: (r["label"], r["contract_type"], r["implementation"])
           for r in N.contract_catalog(spark, data_dir).collect()}
    bad = [k for k in want if want[k] != got.get(k)]
    assert not bad, [(k, want[k], got.get(k)) for k in bad[:3]]
    assert set(got) == set(want)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_proxy_chains_match_a_plain_walk(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    rows = duckdb.sql(f"SELECT address, fetched_at, request_ok, body FROM '{data_dir}/explorer_responses.parquet'"
                      ).fetchall()
    latest = {}
    for a, t, ok, body in rows:
        if a.lower() not in latest or t > latest[a.lower()][0]:
            latest[a.lower()] = (t, parse(ok, body))
    want = set()
    for address in latest:
        path, cur, hops = [address], address, 0
        while True:
            row = latest.get(cur, (None, None))[1]
            if row is None:
                end = "missing"
                break
            if row[1] != "ok":
                end = "error"
                break
            if row[4] is None:
                end = "resolved"
                break
            cur, hops = row[4], hops + 1
            if cur in path:
                end = "cycle"
                break
            path.append(cur)
        final_type = abi_class(latest[cur][1][5]) if end == "resolved" else None
        want.add((address, cur, hops, end, final_type))
    got = {tuple(r) for r in N.proxy_chain_resolution(spark, data_dir).collect()}
    assert got == want
    assert {w[3] for w in want} >= {"resolved", "cycle"}
