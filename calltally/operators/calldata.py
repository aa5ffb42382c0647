"""Decoding of wallet execution calls and the batches they carry.

An execution call is ``6a761202`` and ten head words: to, value, data offset,
operation, safe_tx_gas, base_gas, gas_price, gas_token, refund_receiver,
signatures offset. Offsets count from byte 4; at ``4 + p`` is a length word and
then the bytes, zero-padded to a whole word.

A batch call (``8d80ff0a``) carries one ``bytes`` argument of packed records:
operation (1 byte), to (20), value (32), data_length (32), data. The next record
starts ``85 + data_length`` bytes on. Each offset depends on the previous
length, so the walk is an ``aggregate`` fold that carries a cursor; the
records are then sliced with ``transform`` and exploded, so the packed bytes
are never copied once per call.

Everything is row-local: no shuffle, no Python, no exception can escape a
hostile row because every variable position is guarded before it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from functools import lru_cache

from calltally.operators.staging import apply_steps, seal, with_bytes_arg
from calltally.functions.binary import (
    BATCH_SELECTOR,
    EXEC_SELECTOR,
    WORD,
    address_word,
    address_word_ok,
    at,
    byte_value,
    head_word,
    hex_lower,
    pad_right,
    padded,
    small_uint,
    starts_with,
    uint63,
    uint_word,
    word_address,
    zeros,
)

RECORD_HEAD = 85  # operation + to + value + data_length
MIN_RECORD = 21  # operation + a whole address

REJECT, SALVAGE, COMPLETE = "reject", "salvage", "complete"

REASON_NOT_EXECUTION = "Input is not a valid execTransaction call."
REASON_NOT_BATCH = "Nested call is not a multiSend. Actual selector: 0x"
REASON_PREFIX = "A decoding error occurred: "
REASON_EXEC_FIELDS = REASON_PREFIX + "execution fields to, value or data do not decode"
REASON_BATCH_BOUNDS = REASON_PREFIX + "batch pointer, length or padding out of range"
REASON_SHORT_RECORD = REASON_PREFIX + "last packed record shorter than an address"
REASON_BAD_HEX = REASON_PREFIX + "input is not valid hex text"


def _operation_name(op: Column) -> Column:
    return F.when(op.isNull(), F.lit(None).cast("string")).when(op == 0, "CALL").otherwise("DELEGATE_CALL")


@lru_cache(maxsize=None)
def _execution_fields() -> tuple[Column, list[Column]]:
    inp = F.col("_in")
    w = [head_word(inp, i) for i in range(10)]
    op_ok = F.substring(w[3], 1, WORD - 1) == zeros(WORD - 1)
    ok = (
        (F.length(inp) >= 4 + 10 * WORD)
        & address_word_ok(w[0]) & address_word_ok(w[7]) & address_word_ok(w[8])
        & op_ok & F.col("_data_ok") & F.col("_sig_ok")
    )
    status = (
        F.when(~F.coalesce(starts_with(inp, EXEC_SELECTOR), F.lit(False)), "not_execution")
        .when(F.coalesce(ok, F.lit(False)), "ok")
        .otherwise("undecodable")
    )
    is_ok = F.col("status") == "ok"
    operation = F.when(is_ok, byte_value(F.substring(w[3], WORD, 1)))
    fields = [
        F.when(is_ok, word_address(w[0])).alias("to"),
        F.when(is_ok, w[1]).alias("value"),
        F.when(is_ok, F.col("_data")).alias("data"),
        operation.alias("operation"),
        _operation_name(operation).alias("operation_name"),
        F.when(is_ok, w[4]).alias("safe_tx_gas"),
        F.when(is_ok, w[5]).alias("base_gas"),
        F.when(is_ok, w[6]).alias("gas_price"),
        F.when(is_ok, word_address(w[7])).alias("gas_token"),
        F.when(is_ok, word_address(w[8])).alias("refund_receiver"),
        F.when(is_ok, F.col("_sig")).alias("signatures"),
        F.col("status"),
    ]
    return status, fields


def decode_executions(tx: DataFrame, column: str = "input", keep: list[str] | None = None) -> DataFrame:
    """Split each execution call into its ten fields, with a status.

    ``status`` is ``not_execution`` when the selector is wrong, ``undecodable``
    when an address word has non-zero upper bytes, the operation exceeds 255, or
    an offset, length or padding falls outside the input or the padding is not
    zero, else ``ok``. Fields are null unless ``ok``.
    """
    keep = keep or ["tx_hash"]
    status, fields = _execution_fields()
    df = tx.select(*keep, F.col(column).alias("_in"))
    df = with_bytes_arg(df, "_in", 4 + 2 * WORD, "_data")
    df = with_bytes_arg(df, "_in", 4 + 9 * WORD, "_sig")
    return seal(df.withColumn("status", status).select(*keep, *fields))


@lru_cache(maxsize=None)
def _execution_target_steps(source: str, name: str):
    b = F.col(source)
    decodes = (F.length(b) >= 4 + 3 * WORD) & address_word_ok(head_word(b, 0)) & F.col(f"{name}_raw_ok")
    return (
        (f"{name}_is_exec", F.coalesce(starts_with(b, EXEC_SELECTOR), F.lit(False))),
        (f"{name}_decodes", F.coalesce(decodes, F.lit(False))),
        (f"{name}_to", F.when(F.col(f"{name}_decodes"), word_address(head_word(b, 0)))),
        (f"{name}_data", F.when(F.col(f"{name}_decodes"), F.col(f"{name}_raw"))),
    )


def with_execution_target(df: DataFrame, source: str, name: str) -> DataFrame:
    """Decode only to, value and data of the execution call in ``source``, as the batch decoder needs.

    Adds ``name_is_exec``, ``name_decodes``, ``name_to`` and ``name_data``. The
    signatures part is not read, and bytes after the whole call are ignored.
    """
    df = with_bytes_arg(df, source, 4 + 2 * WORD, f"{name}_raw")
    return apply_steps(df, _execution_target_steps(source, name)).drop(f"{name}_raw", f"{name}_raw_ok")


@lru_cache(maxsize=None)
def _pointer(source: str, name: str) -> Column:
    return F.when(F.col(f"{name}_ok"), small_uint(at(F.col(source), F.lit(4), WORD)).cast("int"))


def with_batch_payload(df: DataFrame, source: str, name: str) -> DataFrame:
    """Decode the ``bytes`` argument of the batch call held in ``source``.

    Adds ``name`` (the packed bytes), ``name_ok`` and ``name_pointer``. The
    pointer word after the selector counts from byte 4 of ``source``; the
    packed bytes and their zero padding must lie inside it.
    """
    df = with_bytes_arg(df, source, 4, name)
    return df.withColumn(f"{name}_pointer", _pointer(source, name))


@lru_cache(maxsize=None)
def _unwrap_exprs() -> tuple[Column, list[Column]]:
    d = F.col("_data")
    status = (
        F.when(~F.col("_x_is_exec"), "not_execution")
        .when(~F.col("_x_decodes"), "undecodable")
        .when(~F.coalesce(starts_with(d, BATCH_SELECTOR), F.lit(False)), "not_batch")
        .when(~F.col("_p_ok"), "invalid")
        .otherwise("ok")
    )
    is_ok = F.col("status") == "ok"
    fields = [
        F.col("_data"),
        F.when(is_ok, F.length(d)).alias("payload_length"),
        F.when(is_ok, F.col("_p_pointer")).alias("pointer"),
        F.when(is_ok, F.length("_p")).alias("packed_length"),
        F.when(is_ok, F.col("_p")).alias("packed"),
        F.col("status"),
    ]
    return status, fields


def unwrap(tx: DataFrame, column: str = "input") -> DataFrame:
    """Unwrap batch transactions, keeping internal columns for the reject rules.

    Adds ``status`` (``not_execution``, ``undecodable``, ``not_batch``,
    ``invalid`` or ``ok``), ``_data`` (the execution's data when it decodes),
    ``payload_length``, ``pointer``, ``packed_length`` and ``packed``.
    """
    keep = [c for c in tx.columns if c != column]
    df = with_execution_target(tx.select(*keep, F.col(column).alias("_in")), "_in", "_x")
    df = with_batch_payload(df.withColumnRenamed("_x_data", "_data"), "_data", "_p")
    status, fields = _unwrap_exprs()
    return seal(df.withColumn("status", status).select(*keep, *fields))


def unwrap_batches(tx: DataFrame, column: str = "input") -> DataFrame:
    """Public form of :func:`unwrap`: ``tx_hash, payload_length, pointer, packed_length, packed, status``."""
    return unwrap(tx, column).select("tx_hash", "payload_length", "pointer", "packed_length", "packed", "status")


@lru_cache(maxsize=None)
def record_offsets(packed_column: str = "packed") -> Column:
    """Start offsets of the packed records, found by folding a cursor over the bytes.

    Each step reads the data length word at ``cursor + 53``; a length that is
    missing or above 2^32 moves the cursor past the end, which ends the walk.
    The fold runs ``len div 85 + 1`` steps, enough for any walk.
    """
    packed = F.col(packed_column)
    plen = F.length(packed).cast("bigint")
    steps = F.array_repeat(F.lit(0), (F.floor(plen / RECORD_HEAD) + 1).cast("int"))
    init = F.struct(F.lit(0).cast("bigint").alias("cur"), F.array().cast("array<int>").alias("offs"))

    def step(acc: Column, _x: Column) -> Column:
        cur = acc["cur"]
        data_length = small_uint(at(packed, cur + RECORD_HEAD - WORD, WORD))
        nxt = F.coalesce(cur + RECORD_HEAD + data_length, plen + RECORD_HEAD)
        moved = F.struct(nxt.alias("cur"), F.array_append(acc["offs"], cur.cast("int")).alias("offs"))
        return F.when(cur < plen, moved).otherwise(acc)

    return F.aggregate(steps, init, step, lambda acc: acc["offs"])


@lru_cache(maxsize=None)
def _records(packed_column: str = "packed", offsets_column: str = "_offsets") -> Column:
    """One struct per record offset with the sliced fields and cut flags."""
    packed, offsets = F.col(packed_column), F.col(offsets_column)
    plen = F.length(packed).cast("bigint")

    def one(o: Column, i: Column) -> Column:
        o = o.cast("bigint")
        rem = plen - o
        op = byte_value(at(packed, o, 1))
        dlen = F.when(rem >= RECORD_HEAD, uint63(at(packed, o + 53, WORD)))
        whole = F.coalesce(dlen <= rem - RECORD_HEAD, F.lit(False))
        data = F.when(whole, at(packed, o + RECORD_HEAD, dlen))
        return F.struct(
            i.cast("int").alias("call_index"),
            o.cast("int").alias("byte_offset"),
            op.alias("operation"),
            F.when(rem >= MIN_RECORD, at(packed, o + 1, 20)).alias("to"),
            F.when(rem >= 53, at(packed, o + 21, WORD)).alias("value"),
            dlen.alias("data_length"),
            data.alias("data"),
            (rem >= MIN_RECORD).alias("_has_address"),
            whole.alias("_whole"),
        )

    return F.transform(offsets, one)


def _operation_kind(op: Column) -> Column:
    return F.when(op == 0, "CALL").when(op == 1, "DELEGATECALL").otherwise("UNKNOWN")


CALL_COLUMNS = [
    "tx_hash", "call_index", "byte_offset", "operation", "operation_name", "to", "value", "data_length", "data",
    "selector",
]


def walk(batches: DataFrame) -> DataFrame:
    """Add ``_offsets`` and ``_last_short`` to rows of :func:`unwrap` with status ``ok``."""
    return seal(batches.withColumn("_offsets", record_offsets()).withColumn("_last_short", _last_short()))


@lru_cache(maxsize=None)
def _last_short() -> Column:
    plen = F.length("packed")
    return F.coalesce((plen - F.try_element_at("_offsets", F.lit(-1))) < MIN_RECORD, F.lit(False))


def explode_calls(walked: DataFrame, on_truncated: str = REJECT, keep: list[str] | None = None) -> DataFrame:
    """One row per packed record of walked batches.

    ``on_truncated`` decides the fate of a cut last record: ``reject`` drops the
    whole batch when it lacks a whole address and keeps a record cut after its
    address; ``salvage`` keeps earlier records either way; ``complete`` keeps only
    records wholly inside the packed bytes.
    """
    keep = keep or ["tx_hash"]
    df = walked
    if on_truncated == REJECT:
        df = df.filter(~F.col("_last_short"))
    rows = df.select(*keep, F.inline(_records()))
    if on_truncated == SALVAGE:
        rows = rows.filter(F.col("_has_address"))
    elif on_truncated == COMPLETE:
        rows = rows.filter(F.col("_whole"))
    elif on_truncated != REJECT:
        raise ValueError(f"unknown truncation mode {on_truncated!r}")
    return rows.select(*keep, *_call_fields())


@lru_cache(maxsize=None)
def _call_fields() -> list[Column]:
    return [
        F.col("call_index"), F.col("byte_offset"), F.col("operation"),
        _operation_kind(F.col("operation")).alias("operation_name"),
        F.col("to"), F.col("value"), F.col("data_length"), F.col("data"),
        F.when(F.length("data") >= 4, F.substring("data", 1, 4)).alias("selector"),
    ]


def inner_calls(tx: DataFrame, on_truncated: str = REJECT, keep: list[str] | None = None) -> DataFrame:
    """Inner calls of every well-formed batch among ``tx`` (``tx_hash, input``)."""
    batches = unwrap(tx).filter(F.col("status") == "ok")
    return explode_calls(walk(batches), on_truncated, keep)


def forwarded_addresses(tx: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every destination a batch forwards a call to: ``tx_hash, call_index, to``.

    A batch yields rows only if it unwraps, is not empty and its last record
    holds a whole address; nested batches count once, for their own target.
    """
    keep = keep or ["tx_hash"]
    return inner_calls(tx, REJECT, keep).select(*keep, "call_index", "to")


def called_addresses(tx: DataFrame, is_batch: str = "is_batch", destination: str = "destination") -> DataFrame:
    """Replace ``input`` by ``called``, the addresses that each execution calls, in order and with repeats.

    A batch calls those it forwards to, none if it does not decode; any other execution its destination, unless that is zero.
    """
    batches = tx.withColumn("input", F.when(F.col(is_batch), F.col("input")))
    walked = walk(unwrap(batches))
    decodes = (F.col("status") == "ok") & ~F.col("_last_short")
    forwarded = F.when(decodes, F.transform("_offsets", lambda o: at(F.col("packed"), o + 1, 20)))
    direct = F.when(F.col(destination) != zeros(20), F.array(destination))
    called = F.coalesce(F.when(F.col(is_batch), forwarded).otherwise(direct), F.array().cast("array<binary>"))
    return walked.select(*(c for c in tx.columns if c != "input"), called.alias("called"))


def format_forwarded(forwarded: DataFrame) -> DataFrame:
    """``tx_hash, call_index, forwarded_to_address`` with lower-case hex addresses."""
    return forwarded.select("tx_hash", "call_index", hex_lower(F.col("to")).alias("forwarded_to_address"))


@lru_cache(maxsize=None)
def _reject_exprs() -> tuple[Column, Column]:
    plen = F.length("packed")
    last_short = F.col("_last_short")
    status = F.col("status")
    outcome = (
        F.when(status == "not_execution", "not_execution")
        .when(status == "undecodable", "decode_error")
        .when(status == "not_batch", "not_batch")
        .when(status == "invalid", "decode_error")
        .when(plen == 0, "empty_batch")
        .when(last_short, "decode_error")
    )
    reason = (
        F.when(status == "not_execution", REASON_NOT_EXECUTION)
        .when(status == "undecodable", REASON_EXEC_FIELDS)
        .when(status == "not_batch", F.concat(F.lit(REASON_NOT_BATCH), F.lower(F.hex(F.substring("_data", 1, 4)))))
        .when(status == "invalid", REASON_BATCH_BOUNDS)
        .when(plen == 0, F.lit(None).cast("string"))
        .when(last_short, REASON_SHORT_RECORD)
    )
    return outcome.alias("outcome"), reason.alias("reason")


def reject_outcomes(tx: DataFrame, column: str = "input") -> DataFrame:
    """Each batch transaction that yields no forwarded address, with outcome and reason.

    First match wins: not an execution call, execution fields that do not
    decode, data that is not a batch call, a batch pointer or length out of
    range, a last record shorter than an address, and an empty batch.
    """
    walked = walk(unwrap(tx, column))
    outcome, reason = _reject_exprs()
    keep = [c for c in tx.columns if c != column]
    return seal(walked.select(*keep, outcome, reason)).filter(F.col("outcome").isNotNull())


def format_rejects(rejects: DataFrame) -> DataFrame:
    """``hash, outcome, reason``."""
    return rejects.select(F.col("tx_hash").alias("hash"), "outcome", "reason")


def encode_execution(to: Column, value: Column, data: Column, operation: Column, safe_tx_gas: Column,
                     base_gas: Column, gas_price: Column, gas_token: Column, refund_receiver: Column,
                     signatures: Column) -> Column:
    """The standard layout of an execution call: head words, then data and signatures."""
    data_words = padded(F.length(data))
    return F.concat(
        F.lit(EXEC_SELECTOR),
        address_word(to), value, uint_word(F.lit(10 * WORD)), uint_word(operation),
        safe_tx_gas, base_gas, gas_price, address_word(gas_token), address_word(refund_receiver),
        uint_word(F.lit(11 * WORD) + data_words),
        uint_word(F.length(data)), pad_right(data),
        uint_word(F.length(signatures)), pad_right(signatures),
    )


def roundtrip_audit(tx: DataFrame) -> DataFrame:
    """Re-encode each decoded execution and compare it with its input, byte for byte.

    ``status`` is ``undecodable`` when decoding fails, else ``match`` or
    ``mismatch``; trailing bytes and non-standard offsets give ``mismatch``.
    """
    decoded = decode_executions(tx, keep=["tx_hash", "input"])
    encoded = encode_execution(
        F.col("to"), F.col("value"), F.col("data"), F.col("operation"), F.col("safe_tx_gas"), F.col("base_gas"),
        F.col("gas_price"), F.col("gas_token"), F.col("refund_receiver"), F.col("signatures"),
    )
    status = (
        F.when(F.col("status") != "ok", "undecodable")
        .when(encoded == F.col("input"), "match")
        .otherwise("mismatch")
    )
    return decoded.select("tx_hash", status.alias("status"))


def encode_record_hex(operation: Column, to: Column, value: Column, data: Column) -> Column:
    """Hex text of one packed record: operation, to, value, data length word, data."""
    return F.concat(
        F.lpad(F.hex(operation.cast("bigint")), 2, "0"), F.hex(to), F.hex(value),
        F.lpad(F.hex(F.length(data).cast("bigint")), 64, "0"), F.hex(data),
    )


def encode_batch_call(packed: Column) -> Column:
    """A batch call carrying ``packed``: selector, pointer 32, length word, padded bytes."""
    return F.concat(F.lit(BATCH_SELECTOR), uint_word(F.lit(WORD)), uint_word(F.length(packed)), pad_right(packed))


def build_batches(calls: DataFrame, router: bytes) -> DataFrame:
    """Re-encode the calls of each batch as one wrapped batch execution sent to ``router``.

    Calls are concatenated in ``call_index`` order. A group holds the calls of
    one transaction, so its size is bounded by that transaction's input.
    """
    per_tx = calls.groupBy("tx_hash").agg(
        F.array_sort(F.collect_list(F.struct(
            "call_index", encode_record_hex(F.col("operation"), F.col("to"), F.col("value"), F.col("data")).alias("h")
        ))).alias("recs")
    )
    packed = F.unhex(F.array_join(F.transform("recs", lambda r: r["h"]), ""))
    data = encode_batch_call(packed)
    zero_word = zeros(WORD)
    return per_tx.withColumn("_data", data).select(
        "tx_hash",
        encode_execution(
            F.lit(router), zero_word, F.col("_data"), F.lit(1), zero_word, zero_word, zero_word,
            zeros(20), zeros(20), F.lit(b""),
        ).alias("input"),
    )


__all__ = [
    "REJECT", "SALVAGE", "COMPLETE", "CALL_COLUMNS",
    "decode_executions", "with_execution_target", "with_batch_payload", "unwrap", "unwrap_batches", "record_offsets",
    "walk", "explode_calls", "inner_calls", "forwarded_addresses", "called_addresses", "format_forwarded", "reject_outcomes",
    "format_rejects", "encode_execution", "roundtrip_audit", "encode_record_hex", "encode_batch_call",
    "build_batches",
]
