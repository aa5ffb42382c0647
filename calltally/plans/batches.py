"""Batch decoding jobs: executions, batches, inner calls, forwarded destinations and rejects.

Decoding is row-local, so every job here is a narrow plan over the scan of
batch-router transactions until its final aggregate. Counts per batch come from
the size of the walked record list, so per-router statistics need no explode
and no regroup of inner calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally import DEFAULT_AS_OF
from calltally.functions.binary import BATCH_SELECTOR, hex_lower, starts_with
from calltally.operators import calldata as C
from calltally.operators import stats as S
from calltally.operators import transactions as X
from calltally.plans.rankings import sent_batches_of
from calltally.sources import export as E
from calltally.sources.tables import read_table

DEFAULT_ROUTER = "0xa238cbeb142c10ef7ad8442c6d1f9e89e07e7761"
"""Batch router that :func:`build_batches` addresses unless told otherwise."""


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "wallet_tx"), read_table(spark, data_dir, "system_contracts")


def _sent(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Hash, input and ``more`` columns of each batch transaction, copies included."""
    return sent_batches_of(*_inputs(spark, data_dir)).select("tx_hash", "input", *more)


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hash and input of each batch transaction, once."""
    return _sent(spark, data_dir).distinct()


def _forwarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded calls of all batches; copies go after decoding, so no calldata is shuffled."""
    return C.forwarded_addresses(_sent(spark, data_dir)).distinct()


def batch_outcomes(batches: DataFrame) -> DataFrame:
    """Per batch transaction: ``decoded`` flag and ``calls``, the number of forwarded rows it yields.

    A batch decodes when it unwraps, its packed bytes are not empty and its last
    record holds a whole address; ``calls`` is then the number of records.
    """
    walked = C.walk(C.unwrap(batches))
    n = F.size("_offsets")
    decoded = (F.col("status") == "ok") & ~F.col("_last_short") & (n > 0)
    keep = [c for c in batches.columns if c != "input"]
    return walked.select(
        *keep,
        F.coalesce(decoded, F.lit(False)).alias("decoded"),
        F.when(decoded, n).otherwise(F.lit(0)).cast("bigint").alias("calls"),
    )


def execution_outcomes(tx: DataFrame, system: DataFrame) -> DataFrame:
    """Per successful execution: ``tx_hash, address, block_date, destination, is_batch, decoded, calls``.

    Only batches are decoded, and copies are dropped from the short result.
    """
    routers = F.broadcast(X.router_addresses(system))
    sent = X.successful_executions(tx).withColumn("destination", X.destination()).join(
        routers, F.col("destination") == F.col("router"), "left")
    is_batch = F.col("router").isNotNull()
    return batch_outcomes(sent.select(
        "tx_hash", "address", "block_date", "destination", is_batch.alias("is_batch"), F.when(is_batch, F.col("input")).alias("input"),
    )).distinct()


# ---- Jobs --------------------------------------------------------------------------------------------------

def decode_executions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every successful execution split into its ten fields, with a decode status."""
    tx = X.successful_executions(read_table(spark, data_dir, "wallet_tx")).select("tx_hash", "input").distinct()
    return C.decode_executions(tx)


def unwrap_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each batch-router transaction with its batch selector checked and packed records extracted."""
    return C.unwrap_batches(_batches(spark, data_dir))


def inner_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per inner call of every well-formed batch; a batch with a cut address is rejected."""
    return C.inner_calls(_batches(spark, data_dir), C.REJECT)


def inner_calls_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner calls, keeping the earlier records of a batch whose last record is cut short."""
    return C.inner_calls(_batches(spark, data_dir), C.SALVAGE)


def inner_calls_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner calls wholly inside the packed bytes, and the records before a cut one."""
    return C.inner_calls(_batches(spark, data_dir), C.COMPLETE)


def forwarded_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every destination a batch forwards a call to, one row per inner call, repeats kept."""
    return _forwarded(spark, data_dir).transform(C.format_forwarded)


def decode_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch transaction that yields no forwarded address, with outcome and reason."""
    return C.reject_outcomes(_sent(spark, data_dir)).distinct().transform(C.format_rejects)


def forwarded_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forwarded inner calls per destination address over all batches."""
    counts = S.forwarded_counts(_forwarded(spark, data_dir))
    return counts.select(hex_lower(F.col("to")).alias("destination_contract"), "multisend_interaction_count")


def roundtrip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether re-encoding each successful execution's decoded fields gives back its input exactly."""
    tx = X.successful_executions(read_table(spark, data_dir, "wallet_tx")).select("tx_hash", "input")
    return C.roundtrip_audit(tx).distinct()


def build_batches(spark: SparkSession, data_dir: str, router: str = DEFAULT_ROUTER) -> DataFrame:
    """Re-encode each batch's complete inner calls as one wrapped batch execution sent to ``router``."""
    calls = C.inner_calls(_batches(spark, data_dir), C.COMPLETE)
    return C.build_batches(calls, bytes.fromhex(router[2:] if router.startswith("0x") else router))


def named_inner_calls_of(calls: DataFrame, selectors: DataFrame) -> DataFrame:
    """Name each inner call by its selector; the least name by code point when several match.

    The selector list is a fixed lookup table, so it is broadcast; grouping it
    first guarantees the lookup never repeats a call.
    """
    names = (
        selectors.select(F.lower("selector").alias("_sel"), "function_name")
        .groupBy("_sel").agg(F.min("function_name").alias("function_name"))
    )
    sel = F.when(F.col("selector").isNotNull(), hex_lower(F.col("selector")))
    return (
        calls.withColumn("selector", sel)
        .join(F.broadcast(names), F.col("selector") == F.col("_sel"), "left")
        .drop("_sel")
    )


def named_inner_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inner call of every batch named by the function its first four data bytes select."""
    calls = C.inner_calls(_sent(spark, data_dir), C.REJECT).select("tx_hash", "call_index", "selector").distinct()
    return named_inner_calls_of(calls, read_table(spark, data_dir, "selectors")).select(
        "tx_hash", "call_index", "selector", "function_name"
    )


def selector_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per selector of inner batch calls: its name, calls, distinct destinations and distinct batches."""
    calls = C.inner_calls(_sent(spark, data_dir), C.REJECT).select("tx_hash", "call_index", "selector", "to").distinct()
    named = named_inner_calls_of(calls, read_table(spark, data_dir, "selectors"))
    return named.groupBy("selector").agg(
        F.first("function_name", ignorenulls=True).alias("function_name"),
        F.count(F.lit(1)).alias("calls"),
        F.count_distinct("to").alias("destinations"),
        F.count_distinct("tx_hash").alias("batches"),
    )


def delegatecall_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contracts that batches delegate-call into, with call, batch and wallet counts."""
    calls = C.inner_calls(_sent(spark, data_dir, "address"), C.REJECT, keep=["tx_hash", "address"])
    return (
        calls.filter(F.col("operation") == 1).select("tx_hash", "address", "call_index", "to").distinct()
        .groupBy("to")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("tx_hash").alias("batches"),
            F.count_distinct("address").alias("wallets"),
        )
        .select(hex_lower(F.col("to")).alias("target"), "calls", "batches", "wallets")
    )


def _router_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return batch_outcomes(_sent(spark, data_dir, "address", "block_date").withColumn("router", X.destination())).distinct()


def batch_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch router: batches carried, decoded and rejected, inner calls in total, at most and on average."""
    per = _router_outcomes(spark, data_dir)
    decoded = F.col("decoded")
    return per.groupBy("router").agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_if(decoded).alias("decoded"),
        F.count_if(~decoded).alias("rejected"),
        F.sum("calls").alias("inner_calls"),
        F.max(F.when(decoded, F.col("calls"))).alias("max_calls"),
    ).select(
        hex_lower(F.col("router")).alias("router"), "batches", "decoded", "rejected", "inner_calls", "max_calls",
        F.when(F.col("decoded") > 0, F.col("inner_calls") / F.col("decoded")).alias("mean_calls"),
    )


def router_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch router and month: batches, distinct sending wallets and inner calls decoded."""
    per = _router_outcomes(spark, data_dir)
    return per.groupBy("router", F.trunc("block_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("batches"),
        F.count_distinct("address").alias("wallets"),
        F.sum("calls").alias("inner_calls"),
    ).select(hex_lower(F.col("router")).alias("router"), "month", "batches", "wallets", "inner_calls")


def approx_batch_size_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of inner calls per decoded batch, per router.

    ``percentile_approx`` keeps a mergeable quantile summary, so each partition
    summarises its own batches and only the summaries are shuffled.
    """
    per = _router_outcomes(spark, data_dir).filter("decoded")
    q = F.percentile_approx("calls", [0.5, 0.9, 0.99], accuracy)
    return per.groupBy("router").agg(F.count(F.lit(1)).alias("decoded"), q.alias("q")).select(
        hex_lower(F.col("router")).alias("router"), "decoded",
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def reject_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many batch transactions fail to decode, per batch router and failure outcome."""
    batches = _sent(spark, data_dir, "address").withColumn("router", X.destination())
    rejects = C.reject_outcomes(batches).distinct()
    return rejects.groupBy("router", "outcome").agg(
        F.count(F.lit(1)).alias("transactions"), F.count_distinct("address").alias("wallets")
    ).select(hex_lower(F.col("router")).alias("router"), "outcome", "transactions", "wallets")


def decoded_calls(tx: DataFrame, system: DataFrame, *more: str) -> DataFrame:
    """:func:`executed_calls` with copies kept, so that nothing is shuffled."""
    routers = F.broadcast(X.router_addresses(system))
    sent = X.successful_executions(tx).withColumn("destination", X.destination()).join(
        routers, F.col("destination") == F.col("router"), "left")
    rows = sent.select("tx_hash", *more, "destination", F.col("router").isNotNull().alias("is_batch"), "input")
    return C.called_addresses(rows).drop("destination")


def executed_calls(tx: DataFrame, system: DataFrame, *more: str) -> DataFrame:
    """Per successful execution: ``tx_hash``, the columns ``more``, ``is_batch`` and ``called``, the addresses it calls.

    One scan decodes batches and reads destinations, and copies are dropped from the short result.
    """
    return decoded_calls(tx, system, *more).distinct()


def combined_counts_of(tx: DataFrame, system: DataFrame, as_of, days: int = 30) -> DataFrame:
    """Direct plus forwarded calls per address over the trailing window, unsorted."""
    calls = executed_calls(X.trailing_time(tx, as_of, days), system).select(F.explode("called").alias("to")).filter("to IS NOT NULL")
    return calls.groupBy("to").agg(F.count(F.lit(1)).alias("n")).select(
        hex_lower(F.col("to")).alias("address"), F.col("n").alias("amount_of_times_interacted_with"))


def combined_interactions(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per contract, direct calls plus calls forwarded inside batches over the last ``days`` x 24 hours."""
    tx, system = _inputs(spark, data_dir)
    return S.sort_by_count(combined_counts_of(tx, system, as_of, days), "amount_of_times_interacted_with", "address")


# ---- The hex-text export -----------------------------------------------------------------------------------

EXEC_TEXT_PREFIX = "0x6a761202"


def decode_export_rows(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Decode the export's hex text: ``(forwarded, rejects)``.

    The text must begin with exactly ``0x6a761202``; the rest must be hex pairs,
    white space between pairs ignored. Text that fails the first test is not
    an execution call; text that fails the second is a decode error.
    """
    text = F.col("input")
    starts = F.coalesce(F.startswith(text, F.lit(EXEC_TEXT_PREFIX)), F.lit(False))
    rest = F.substring(text, len(EXEC_TEXT_PREFIX) + 1, 1 << 30)
    hex_ok = E.spaced_hex_ok(rest)
    rows = export.select("tx_hash", "input").distinct().select(
        "tx_hash",
        F.when(starts & hex_ok, F.concat(F.lit(bytes.fromhex(EXEC_TEXT_PREFIX[2:])), E.spaced_hex_bytes(rest)))
        .alias("input"),
        (starts & ~hex_ok).alias("_bad_hex"),
    )
    good = rows.filter(~F.col("_bad_hex")).drop("_bad_hex")
    forwarded = C.forwarded_addresses(good).transform(C.format_forwarded)
    bad = rows.filter("_bad_hex").select(
        F.col("tx_hash").alias("hash"), F.lit("decode_error").alias("outcome"), F.lit(C.REASON_BAD_HEX).alias("reason")
    )
    rejects = C.reject_outcomes(good).transform(C.format_rejects).unionByName(bad)
    return forwarded, rejects


def batch_export_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner call destinations decoded from the hex-text export of batch transactions."""
    forwarded, _ = decode_export_rows(E.read_export(spark, data_dir))
    return forwarded


def batch_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's transactions that give no destination, with their reasons."""
    _, rejects = decode_export_rows(E.read_export(spark, data_dir))
    return rejects


def parse_tx_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export as typed rows with binary address and input, flagging invalid hex."""
    return E.parse_tx_export(E.read_export(spark, data_dir))


def export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions that the export lacks, that the chain does not know, or whose fields differ between the two.

    Calldata is compared by the SHA-256 of its hex text, so only short rows are shuffled. White space, upper case or a lost
    digit in the export's calldata is a difference, as its decoder tells them apart.
    """
    tx, system = _inputs(spark, data_dir)
    fields = ["address", "block_time", "method", "success", "input"]
    routers = F.broadcast(X.router_addresses(system))
    sent = tx.join(routers, X.destination() == F.col("router"), "left").withColumn("expected", F.coalesce(
        X.is_successful() & F.col("router").isNotNull(), F.lit(False)))
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    chain = sent.select("tx_hash", "expected", F.struct(
        hex_lower(F.col("address")).alias("address"), "block_time", "method", "success", digest(hex_lower(F.col("input"))).alias("input")).alias("chain")).distinct()
    address = F.concat(F.substring("address", 1, 2), F.lower(F.substring("address", 3, 1 << 30)))
    export = E.read_export(spark, data_dir).select("tx_hash", F.struct(
        address.alias("address"), "block_time", "method", "success", digest(F.col("input")).alias("input")).alias("export")).distinct()
    both = chain.join(export, "tx_hash", "full")
    differing = F.array_compact(F.array(*(F.when(~F.col(f"chain.{f}").eqNullSafe(F.col(f"export.{f}")), F.lit(f)) for f in fields)))
    finding = (F.when(F.col("chain").isNull(), "unknown").when(F.col("export").isNull(), F.when(F.col("expected"), "missing"))
               .when(F.size(differing) > 0, "different"))
    return both.select("tx_hash", finding.alias("finding"), F.when(finding == "different", differing).alias("fields")).filter("finding IS NOT NULL")


# ---- Nested batches ----------------------------------------------------------------------------------------

def _nested_batches(calls: DataFrame, system: DataFrame) -> DataFrame:
    """Walk the batch inside each call, if any: directly in its data, or inside an execution sent to a router.

    Adds ``packed``, ``_offsets``, ``_last_short`` and ``_expands``, true when the
    call is a batch that decodes under the rules of the first level and holds at
    least one record.
    """
    staged = C.with_execution_target(calls, "data", "_x")
    routers = F.broadcast(X.router_addresses(system))
    staged = staged.join(routers, F.col("_x_to") == F.col("router"), "left")
    direct = F.coalesce(starts_with(F.col("data"), BATCH_SELECTOR), F.lit(False))
    via_exec = (
        F.col("_x_is_exec") & F.col("router").isNotNull()
        & F.coalesce(starts_with(F.col("_x_data"), BATCH_SELECTOR), F.lit(False))
    )
    staged = staged.withColumn("_batch", F.when(direct, F.col("data")).when(via_exec, F.col("_x_data")))
    staged = C.with_batch_payload(staged, "_batch", "_p")
    staged = staged.withColumn("packed", F.when(F.col("_p_ok"), F.col("_p")))
    keep = [c for c in calls.columns] + ["packed"]
    walked = C.walk(staged.select(*keep))
    expands = F.col("packed").isNotNull() & ~F.col("_last_short") & (F.size("_offsets") > 0)
    return walked.withColumn("_expands", F.coalesce(expands, F.lit(False)))


def deep_calls_of(calls: DataFrame, system: DataFrame) -> DataFrame:
    """Replace every call that is itself a decodable batch by its records, to any depth.

    ``calls`` are depth-1 inner calls (``tx_hash, call_index, to, data``). Each
    round expands only the calls the previous round produced, and stops when
    none is a batch; a nested batch that fails to decode, or holds no record,
    stays as a leaf. A record's data is a strict part of its batch's bytes, so
    every round shortens the data being unpacked and the loop always ends.
    Lineage is cut with ``checkpoint`` between rounds, which store bytes only for calls that expand.
    """
    frontier = calls.select(
        "tx_hash", F.array(F.col("call_index")).alias("path"), F.lit(1).alias("depth"), "to", "data"
    )
    leaves = []
    while True:
        walked = _nested_batches(frontier, system).drop("data")
        walked = walked.withColumns({c: F.when(F.col("_expands"), F.col(c)) for c in ("packed", "_offsets")}).checkpoint()
        leaves.append(walked.filter(~F.col("_expands")).select("tx_hash", "path", "depth", "to"))
        parents = walked.filter("_expands")
        if parents.isEmpty():
            break
        children = C.explode_calls(parents.drop("to"), C.REJECT, keep=["tx_hash", "path", "depth"])
        frontier = children.select(
            "tx_hash", F.concat("path", F.array("call_index")).alias("path"), (F.col("depth") + 1).alias("depth"),
            "to", "data",
        )
    out = leaves[0]
    for part in leaves[1:]:
        out = out.unionByName(part)
    return out.select("tx_hash", "path", F.col("depth").cast("int").alias("depth"), hex_lower(F.col("to")).alias("target"))


def deep_inner_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every leaf call a wallet's batch finally makes, unpacking nested batches to any depth."""
    calls = C.inner_calls(_batches(spark, data_dir), C.REJECT)
    return deep_calls_of(calls.select("tx_hash", "call_index", "to", "data"), read_table(spark, data_dir, "system_contracts"))

