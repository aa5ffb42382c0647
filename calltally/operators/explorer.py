"""Stored contract-source replies: parse them, classify ABIs, resolve proxies one hop.

Replies are JSON text. Spark's JSON reader is lenient (it accepts trailing text
after a value), so strictness is checked by parsing the text wrapped in
``[`` and ``]``: a strict value gives an array of exactly one element, while
trailing text or a second value fails or adds elements. Objects are read as
``map<string,string>`` so a missing key and a JSON null stay distinguishable
and nested values arrive as their raw JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from functools import lru_cache

from calltally.operators.staging import apply_steps, seal

STRICT = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "true"}

# Names a token's ABI must declare: ERC20 functions and events.
ERC20_FUNCTIONS = ["totalSupply", "balanceOf", "transfer", "transferFrom", "approve", "allowance"]
ERC20_EVENTS = ["Transfer", "Approval"]

NOT_VERIFIED_TEXT = "Contract source code not verified"

NOT_VERIFIED = "Not a Verified Contract"
ABI_PARSE_ERROR = "ABI Parse Error"
RESPONSE_PARSE_ERROR = "Response Parse Error"
ERC20_TOKEN = "ERC20 Token"
OTHER_CONTRACT = "Other Contract"
API_REQUEST_ERROR = "API Request Error"
API_ERROR = "API Error"
NO_RESULT = "API Error: No result"
LABEL_NOT_FOUND = "Label not found"
UNVERIFIED_PROXY = "Proxy to Unverified Implementation"

PARSED_COLUMNS = [
    "address", "fetched_at", "api_status", "fetch_status", "message", "contract_name", "implementation", "abi",
    "has_abi",
]


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def _wrapped(text: Column, element_type: str, mark: str = '"%s"') -> Column:
    """``text`` as the first element of an array, followed by a mark that the text itself can't hold.

    The parser stops where the array ends, so a stray bracket in ``text`` would hide what follows it; then the mark is
    missing.
    """
    before, after = mark.split("%s")
    return F.from_json(F.concat(F.lit("["), text, F.lit(f",{before}"), _mark(text), F.lit(f"{after}]")), f"array<{element_type}>", STRICT)


def is_strict_json(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value: no single quotes, no trailing text."""
    parsed = _wrapped(text, "string")
    return F.coalesce((F.size(parsed) == 2) & (F.try_element_at(parsed, F.lit(2)) == _mark(text)), F.lit(False))


def json_object(text: Column) -> Column:
    """``text`` as a ``map<string,string>`` when it is one strict JSON object, else null."""
    parsed = _wrapped(text, "map<string,string>", '{"%s":""}')
    return F.when(F.size(parsed) == 2, F.try_element_at(parsed, F.lit(1)))


def _first_is_object(body: Column) -> Column:
    """True when the first element of ``result`` is an object.

    Nearly every body shows it by what follows its only ``"result":[``; only others are parsed once more, with their types.
    """
    opens = r'"result"\s*:\s*\[\s*'
    first = F.try_variant_get(F.try_parse_json(body), "$.result[0]", "variant")
    return F.when(body.rlike(opens + r"\{") & ~body.rlike(opens + '"'), True).otherwise(F.startswith(F.schema_of_variant(first), F.lit("OBJECT")))


@lru_cache(maxsize=None)
def _parse_steps():
    body = F.col("body")
    steps = (
        ("_strict", is_strict_json(body)),
        ("_obj", F.when(F.col("_strict"), json_object(body))),
        ("_results", F.when(F.col("_obj").isNotNull(),
                            F.from_json(body, "struct<result:array<string>>", STRICT)["result"])),
        # Only the first element has to be an object; a text that looks like one is none.
        ("_one", F.when(_first_is_object(body), F.from_json(F.try_element_at(F.col("_results"), F.lit(1)), "map<string,string>", STRICT))),
    )
    obj, first = F.col("_obj"), F.col("_one")
    has_status = F.coalesce(F.map_contains_key(obj, "status"), F.lit(False))
    status = obj["status"]
    fetch_status = (
        F.when(~F.coalesce(F.col("request_ok"), F.lit(False)) | body.isNull() | ~F.col("_strict"), "request_failed")
        .when(obj.isNull() | ~has_status, "parse_error")
        .when(status == "0", "api_error")
        .when(first.isNull(), "parse_error")
        .otherwise("ok")
    )
    steps = steps + (("fetch_status", fetch_status), ("_first", first))
    ok = F.col("fetch_status") == "ok"
    f = F.col("_first")
    message = F.when(
        F.col("fetch_status") == "api_error",
        F.when(F.map_contains_key(obj, "result"), obj["result"]).otherwise(F.lit(NO_RESULT)),
    )
    fields = [
        F.lower("address").alias("address"),
        F.col("fetched_at"),
        status.alias("api_status"),
        F.col("fetch_status"),
        message.alias("message"),
        F.when(ok, F.nullif(f["ContractName"], F.lit(""))).alias("contract_name"),
        F.when(ok, F.lower(F.nullif(f["Implementation"], F.lit("")))).alias("implementation"),
        F.when(ok, f["ABI"]).alias("abi"),
        F.when(ok, F.map_contains_key(f, "ABI")).alias("has_abi"),
    ]
    return steps, fields


def parse_contract_responses(responses: DataFrame) -> DataFrame:
    """Flatten each stored reply into fetch status, message, name, implementation and ABI.

    ``fetch_status``, first match wins: ``request_failed`` (request failed, or
    the body is null or not strict JSON), ``parse_error`` (not an object, or no
    ``status``), ``api_error`` (status ``'0'``), ``parse_error`` (``result`` is
    not a non-empty array whose first element is an object), else ``ok``.
    """
    steps, fields = _parse_steps()
    return seal(apply_steps(responses, steps).select(*fields))


@lru_cache(maxsize=None)
def _abi_class_expr(abi_column: str) -> tuple[Column, Column]:
    abi = F.col(abi_column)
    wrapped = _wrapped(abi, "array<map<string,string>>", '[{"%s":""}]')
    parsed = F.when(is_strict_json(abi) & (F.size(wrapped) == 2), F.try_element_at(wrapped, F.lit(1)))
    items_expr = F.when(F.forall(parsed, lambda i: i.isNotNull()), parsed)
    items = F.col("_items")
    named = F.filter(items, lambda i: i["type"].isin("function", "event"))
    missing_key = F.exists(items, lambda i: ~F.map_contains_key(i, "type")) | F.exists(
        named, lambda i: ~F.map_contains_key(i, "name")
    )
    functions = F.transform(F.filter(items, lambda i: i["type"] == "function"), lambda i: i["name"])
    events = F.transform(F.filter(items, lambda i: i["type"] == "event"), lambda i: i["name"])
    required_f = F.array(*[F.lit(n) for n in ERC20_FUNCTIONS])
    required_e = F.array(*[F.lit(n) for n in ERC20_EVENTS])
    is_token = (F.size(F.array_except(required_f, functions)) == 0) & (F.size(F.array_except(required_e, events)) == 0)
    cls = (
        F.when(abi.isNull() | (abi == "") | (abi == NOT_VERIFIED_TEXT), NOT_VERIFIED)
        .when(items.isNull(), ABI_PARSE_ERROR)
        .when(missing_key, RESPONSE_PARSE_ERROR)
        .when(is_token, ERC20_TOKEN)
        .otherwise(OTHER_CONTRACT)
    )
    return items_expr, cls


def with_abi_class(df: DataFrame, abi_column: str = "abi", name: str = "abi_class") -> DataFrame:
    """Add the class of an ABI text, by the function and event names it declares.

    First match wins: not verified (null, empty or the not-verified text); ABI
    parse error (not strict JSON, or not an array of objects); response parse
    error (an item without ``type``, or a function or event without ``name``);
    ERC20 token (all required function and event names); other contract.
    """
    items, cls = _abi_class_expr(abi_column)
    return df.withColumn("_items", items).withColumn(name, cls).drop("_items")


def classify_abis(parsed: DataFrame) -> DataFrame:
    """``address, fetched_at, abi_class`` for every parsed reply with fetch status ``ok``."""
    ok = parsed.filter(F.col("fetch_status") == "ok").select("address", "fetched_at", "abi")
    return with_abi_class(ok).select("address", "fetched_at", "abi_class")


def latest_replies(parsed: DataFrame) -> DataFrame:
    """The latest parsed reply per lower-cased address, by ``fetched_at``, with its ABI class.

    Each ABI is classified on its own row, so its long text is never shuffled; an address has at most a few fetches.
    """
    ok = F.col("fetch_status") == "ok"
    classified = with_abi_class(parsed.withColumn("_abi_ok", F.when(ok, F.col("abi"))), "_abi_ok")
    short = classified.withColumn("abi_class", F.when(ok, F.col("abi_class")))
    cols = [c for c in PARSED_COLUMNS if c not in ("address", "abi")] + ["abi_class"]
    return short.groupBy("address").agg(F.max(F.struct(*cols)).alias("r")).select("address", "r.*")


def _both(value: str) -> tuple[Column, Column]:
    return F.lit(value), F.lit(value)


def resolve_catalog(own: DataFrame, implementations: DataFrame) -> DataFrame:
    """Label and contract type per address, following a proxy one hop to its implementation.

    ``own`` and ``implementations`` are outputs of :func:`latest_replies`; the
    second must cover the implementations the first points at.
    """
    impl = implementations.select(
        F.col("address").alias("_i_address"), F.col("api_status").alias("_i_api_status"),
        F.col("fetch_status").alias("_i_fetch_status"), F.col("has_abi").alias("_i_has_abi"),
        F.col("abi_class").alias("_i_abi_class"),
    )
    j = own.join(impl, F.col("implementation") == F.col("_i_address"), "left")
    name = F.coalesce(F.col("contract_name"), F.lit(LABEL_NOT_FOUND))
    fs, ifs = F.col("fetch_status"), F.col("_i_fetch_status")
    own_class, impl_class = F.col("abi_class"), F.col("_i_abi_class")
    rules = [
        (fs == "request_failed", *_both(API_REQUEST_ERROR)),
        (fs == "parse_error", *_both(RESPONSE_PARSE_ERROR)),
        (fs == "api_error", F.col("message"), F.lit(API_ERROR)),
        (F.col("implementation").isNull(),
         F.when(own_class == RESPONSE_PARSE_ERROR, own_class).otherwise(name), own_class),
        (F.col("_i_address").isNull() | (ifs == "request_failed"), *_both(API_REQUEST_ERROR)),
        (F.col("_i_api_status").isNull(), *_both(RESPONSE_PARSE_ERROR)),
        (F.col("_i_api_status") != "1", name, F.lit(UNVERIFIED_PROXY)),
        ((ifs == "parse_error") | ~F.coalesce(F.col("_i_has_abi"), F.lit(False)), *_both(RESPONSE_PARSE_ERROR)),
    ]
    label = F.when(rules[0][0], rules[0][1])
    ctype = F.when(rules[0][0], rules[0][2])
    for cond, lab, typ in rules[1:]:
        label, ctype = label.when(cond, lab), ctype.when(cond, typ)
    label = label.otherwise(F.when(impl_class == RESPONSE_PARSE_ERROR, impl_class).otherwise(name))
    ctype = ctype.otherwise(impl_class)
    return j.select("address", label.alias("label"), ctype.alias("contract_type"), "implementation")


def contract_catalog(responses: DataFrame, addresses: DataFrame | None = None) -> DataFrame:
    """Per address, display name and contract type from its latest reply, a proxy followed one hop.

    With ``addresses`` (one lower-case ``address`` column of bounded size, such
    as a top-k list) only those replies and their implementations' are parsed:
    the short list is broadcast to filter the reply table first.
    """
    parsed = parse_contract_responses(responses)
    if addresses is None:
        latest = seal(latest_replies(parsed))  # both sides of the join read one exchange, so replies are parsed once
        return resolve_catalog(latest, latest)
    keys = F.broadcast(addresses.select(F.col("address").alias("_k")).distinct())
    own = latest_replies(parsed.join(keys, F.col("address") == F.col("_k"), "left_semi"))
    impl_keys = F.broadcast(own.select(F.col("implementation").alias("_k")).filter(F.col("_k").isNotNull()).distinct())
    impl = latest_replies(parsed.join(impl_keys, F.col("address") == F.col("_k"), "left_semi"))
    return resolve_catalog(own, impl)
