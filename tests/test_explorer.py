import datetime as dt
import json

from calltally.operators import explorer as EX

SCHEMA = "address string, fetched_at timestamp_ntz, request_ok boolean, body string"
T0 = dt.datetime(2025, 1, 1)

TOKEN_ABI = json.dumps(
    [{"type": "function", "name": n} for n in EX.ERC20_FUNCTIONS] + [{"type": "event", "name": n} for n in EX.ERC20_EVENTS]
)
OTHER_ABI = json.dumps([{"type": "function", "name": "swap"}, {"type": "constructor"}])


def reply(name="C", impl="", abi=OTHER_ABI, status="1"):
    return json.dumps({"status": status, "message": "OK", "result": [{"ContractName": name, "Implementation": impl, "ABI": abi}]})


def frame(spark, items):
    return spark.createDataFrame([(a, T0 + dt.timedelta(days=d), ok, b) for a, d, ok, b in items], SCHEMA)


def test_fetch_status_rules(spark):
    items = [
        ("0xA1", 0, True, reply()),
        ("0xa2", 0, False, reply()),
        ("0xa3", 0, True, None),
        ("0xa4", 0, True, "{'status': '1'}"),
        ("0xa5", 0, True, reply() + " trailing"),
        ("0xa6", 0, True, "[1, 2]"),
        ("0xa7", 0, True, json.dumps({"message": "x"})),
        ("0xa8", 0, True, json.dumps({"status": "0", "result": "Invalid address"})),
        ("0xa9", 0, True, json.dumps({"status": "0"})),
        ("0xaa", 0, True, json.dumps({"status": "1", "result": []})),
        ("0xab", 0, True, json.dumps({"status": "1", "result": "oops"})),
        ("0xac", 0, True, json.dumps({"status": "1", "result": [{"ContractName": "", "Implementation": "0xDD"}]})),
        ("0xad", 0, True, ""),
    ]
    out = {r["address"]: r for r in EX.parse_contract_responses(frame(spark, items)).collect()}
    status = {a: r["fetch_status"] for a, r in out.items()}
    assert status == {
        "0xa1": "ok", "0xa2": "request_failed", "0xa3": "request_failed", "0xa4": "request_failed",
        "0xa5": "request_failed", "0xa6": "parse_error", "0xa7": "parse_error", "0xa8": "api_error",
        "0xa9": "api_error", "0xaa": "parse_error", "0xab": "parse_error", "0xac": "ok", "0xad": "request_failed",
    }
    assert out["0xa8"]["message"] == "Invalid address" and out["0xa9"]["message"] == EX.NO_RESULT
    assert out["0xac"]["contract_name"] is None and out["0xac"]["implementation"] == "0xdd"
    assert out["0xac"]["has_abi"] is False and out["0xa1"]["has_abi"] is True
    assert out["0xa1"]["api_status"] == "1" and out["0xa6"]["api_status"] is None


def test_abi_classes(spark):
    abis = {
        "0x01": TOKEN_ABI, "0x02": OTHER_ABI, "0x03": "Contract source code not verified", "0x04": "",
        "0x05": "[{\"type\": \"function\"", "0x06": json.dumps([{"name": "x"}]),
        "0x07": json.dumps([{"type": "event"}]), "0x08": "[]", "0x09": json.dumps({"type": "function"}),
        "0x0a": TOKEN_ABI.replace('"Approval"', '"approval"'), "0x0b": json.dumps([1, 2]),
    }
    items = [(a, 0, True, reply(abi=abi)) for a, abi in abis.items()]
    got = {r["address"]: r["abi_class"] for r in EX.classify_abis(EX.parse_contract_responses(frame(spark, items))).collect()}
    assert got == {
        "0x01": "ERC20 Token", "0x02": "Other Contract", "0x03": "Not a Verified Contract",
        "0x04": "Not a Verified Contract", "0x05": "ABI Parse Error", "0x06": "Response Parse Error",
        "0x07": "Response Parse Error", "0x08": "Other Contract", "0x09": "ABI Parse Error",
        "0x0a": "Other Contract", "0x0b": "ABI Parse Error",
    }


def test_catalog_rules_and_latest_reply(spark):
    items = [
        ("0xp1", 0, True, reply(name="Proxy", impl="0xI1")),
        ("0xi1", 0, True, reply(name="Impl", abi=TOKEN_ABI)),
        ("0xp2", 0, True, reply(name="P2", impl="0xmissing")),
        ("0xp3", 0, True, reply(name="P3", impl="0xi3")),
        ("0xi3", 0, True, json.dumps({"status": "0", "result": "not verified"})),
        ("0xp4", 0, True, reply(name="", impl="0xp1")),
        ("0xself", 0, True, reply(name="Self", impl="0xself")),
        ("0xold", 0, True, reply(name="Old", abi=TOKEN_ABI)),
        ("0xold", 3, True, reply(name="New", abi=OTHER_ABI)),
        ("0xerr", 0, False, None),
        ("0xapi", 0, True, json.dumps({"status": "0", "result": "Max rate"})),
        ("0xbadabi", 0, True, reply(name="B", abi=json.dumps([{"name": "f"}]))),
    ]
    cat = {r["address"]: (r["label"], r["contract_type"]) for r in EX.contract_catalog(frame(spark, items)).collect()}
    assert cat["0xp1"] == ("Proxy", "ERC20 Token")
    assert cat["0xp2"] == ("API Request Error", "API Request Error")
    assert cat["0xp3"] == ("P3", "Proxy to Unverified Implementation")
    assert cat["0xp4"] == ("Label not found", "Other Contract")  # one hop only: 0xp1's own ABI
    assert cat["0xself"] == ("Self", "Other Contract")
    assert cat["0xold"] == ("New", "Other Contract")
    assert cat["0xerr"] == ("API Request Error", "API Request Error")
    assert cat["0xapi"] == ("Max rate", "API Error")
    assert cat["0xbadabi"] == ("Response Parse Error", "Response Parse Error")
    bounded = EX.contract_catalog(frame(spark, items), frame(spark, items).sparkSession.createDataFrame(
        [("0xp1",), ("0xp3",)], "address string"))
    assert {r["address"]: (r["label"], r["contract_type"]) for r in bounded.collect()} == {
        "0xp1": cat["0xp1"], "0xp3": cat["0xp3"]}


def test_a_text_that_looks_like_an_object_is_no_result(spark):
    deeper = '{"status":"1","result":["{\\"ABI\\":\\"x\\"}"],"more":{"result":[{"ABI":"y"}]}}'
    mixed = '{"status":"1","result":[{"ContractName":"A"},"text"],"more":{"result":["z"]}}'
    rows = EX.parse_contract_responses(frame(spark, [("0x1", 0, True, deeper), ("0x2", 0, True, mixed)])).collect()
    assert {r.address: (r.fetch_status, r.contract_name) for r in rows} == {"0x1": ("parse_error", None), "0x2": ("ok", "A")}
