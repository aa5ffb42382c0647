"""Enrichment jobs: labels, contract names and types, token symbols, protocol roll-ups.

The capped reports join a bounded list (the first 100 rows of a ranking) to
lookup tables that grow with the data. The short list is broadcast to filter
each lookup table first, so replies are parsed and labels reduced only for
the addresses a report shows, and no large table is shuffled to meet it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from calltally import DEFAULT_AS_OF
from calltally.operators import calldata as C
from calltally.operators import enrich as N
from calltally.operators import explorer as EX
from calltally.operators import labels as L
from calltally.operators import stats as S
from calltally.operators import transactions as X
from calltally.plans.batches import combined_counts_of
from calltally.plans.rankings import all_time_stats_of, sent_batches_of
from calltally.sources.tables import read_table

CAP = 100

# Reference SQL (DuckDB, over views named as the tables) for the label lookups.
NORMALIZED_LABEL_ADDRESSES_SQL = """
SELECT source, line_no, address_key,
       CASE WHEN regexp_full_match(address_key, '0x[0-9a-f]{40}') THEN unhex(substr(address_key, 3, 40)) END
         AS address_bytes,
       label
FROM (
  SELECT 'account' AS source, line_no, lower(address) AS address_key, label FROM account_labels
  UNION ALL
  SELECT 'token' AS source, line_no, lower(address) AS address_key, label FROM token_labels
) lines
"""

FIRST_LABELS_SQL = f"""
WITH lines AS ({NORMALIZED_LABEL_ADDRESSES_SQL}),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source, address_key ORDER BY line_no) AS r FROM lines)
SELECT k.address_key, a.label AS account_label, t.label AS token_label, coalesce(a.label, t.label) AS custom_label
FROM (SELECT DISTINCT address_key FROM lines) k
LEFT JOIN ranked a ON a.address_key = k.address_key AND a.source = 'account' AND a.r = 1
LEFT JOIN ranked t ON t.address_key = k.address_key AND t.source = 'token' AND t.r = 1
"""


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def pin(df: DataFrame) -> DataFrame:
    """Compute a short list (a top-k report of at most k rows) now, for use in several lookups.

    The ranking behind it runs once. Its rows become a local table, so nothing stays cached and every call reads the
    tables as they are then.
    """
    return df.sparkSession.createDataFrame(df.collect(), df.schema)


def _keys(df: DataFrame, column: str) -> DataFrame:
    """Lower-cased addresses of a bounded report, as a one-column ``address`` table."""
    return df.select(F.lower(F.col(column)).alias("address")).distinct()


def _labels_for(spark: SparkSession, data_dir: str, keys: DataFrame | None = None) -> DataFrame:
    normalized = L.normalized_label_addresses(_t(spark, data_dir, "account_labels"), _t(spark, data_dir, "token_labels"))
    if keys is not None:
        normalized = normalized.join(
            F.broadcast(keys.select(F.col("address").alias("_k"))), F.col("address_key") == F.col("_k"), "left_semi"
        )
    return L.first_labels(normalized)


def _symbols_for(spark: SparkSession, data_dir: str, keys: DataFrame) -> DataFrame:
    symbols = _t(spark, data_dir, "token_symbols")
    return symbols.join(F.broadcast(keys.select(F.col("address").alias("_k"))),
                        F.lower("address") == F.col("_k"), "left_semi")


def _protocols(spark: SparkSession, data_dir: str) -> DataFrame:
    """The protocol map keyed by lower-cased address; repeated rows count once."""
    pm = _t(spark, data_dir, "protocol_map")
    return pm.groupBy(F.lower("address").alias("_pk")).agg(F.min("protocol").alias("protocol"))


# ---- Lookup tables -------------------------------------------------------------------------------------------

def normalized_label_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-insensitive lookup keys for every line of both label files."""
    return L.normalized_label_addresses(_t(spark, data_dir, "account_labels"), _t(spark, data_dir, "token_labels"))


def first_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per address, the first account and token label in file order, and the custom label."""
    return _labels_for(spark, data_dir)


def parse_contract_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored explorer reply flattened to fetch status, message, name, implementation and ABI."""
    return EX.parse_contract_responses(_t(spark, data_dir, "explorer_responses"))


def classify_abis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed ABI classed as a token, another contract, unverified, or unparseable."""
    return EX.classify_abis(EX.parse_contract_responses(_t(spark, data_dir, "explorer_responses")))


def contract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per contract address, display name and contract type, a proxy followed one hop."""
    return EX.contract_catalog(_t(spark, data_dir, "explorer_responses"))


# ---- The combined-report chain -------------------------------------------------------------------------------

def _combined(spark: SparkSession, data_dir: str, as_of, days: int) -> DataFrame:
    return combined_counts_of(_t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts"), as_of, days)


def label_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Every row of the combined report with its custom label attached."""
    combined = _combined(spark, data_dir, as_of, days)
    labelled = L.attach_custom_label(combined, "address", _labels_for(spark, data_dir))
    return S.sort_by_count(labelled, "amount_of_times_interacted_with", "address")


def _capped_labelled(spark: SparkSession, data_dir: str, as_of, days: int, k: int) -> DataFrame:
    top = pin(S.top_k(_combined(spark, data_dir, as_of, days), "amount_of_times_interacted_with", "address", k))
    return L.attach_custom_label(top, "address", _labels_for(spark, data_dir, _keys(top, "address")))


def contract_info_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
                         k: int = CAP) -> DataFrame:
    """The first ``k`` rows of the labelled combined report with contract name and type attached."""
    top = _capped_labelled(spark, data_dir, as_of, days, k)
    catalog = EX.contract_catalog(_t(spark, data_dir, "explorer_responses"), _keys(top, "address"))
    out = N.attach_contract_info(top, "address", catalog)
    return S.sort_by_count(out, "amount_of_times_interacted_with", "address").select(
        "address", "amount_of_times_interacted_with", "custom_label", "label", "contract_type"
    )


def _pinned_info(spark: SparkSession, data_dir: str, as_of, days: int, k: int) -> DataFrame:
    return pin(contract_info_report(spark, data_dir, as_of, days, k))


def symbol_report(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30, k: int = CAP) -> DataFrame:
    """The contract-info report with token symbols: stored symbol or not-found for tokens, a placeholder else."""
    info = _pinned_info(spark, data_dir, as_of, days, k)
    out = N.attach_symbols(info, "address", _symbols_for(spark, data_dir, _keys(info, "address")))
    return S.sort_by_count(out, "amount_of_times_interacted_with", "address").select(
        "address", "amount_of_times_interacted_with", "custom_label", "label", "contract_type", "token_symbol"
    )


def enriched_combined(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
                      k: int = CAP) -> DataFrame:
    """The first ``k`` combined rows, enriched, with tokens then removed; the placeholder symbol is null."""
    return symbol_report(spark, data_dir, as_of, days, k).transform(N.drop_tokens).transform(N.placeholder_to_null)


# ---- The all-time chain ----------------------------------------------------------------------------------------

def enrich_top(spark: SparkSession, data_dir: str, top: DataFrame, key: str) -> DataFrame:
    """Attach label, contract type, token symbol and custom label to a bounded report keyed by ``key``."""
    top = pin(top)
    keys = _keys(top, key)
    catalog = EX.contract_catalog(_t(spark, data_dir, "explorer_responses"), keys)
    out = N.attach_contract_info(top, key, catalog)
    out = N.attach_symbols(out, key, _symbols_for(spark, data_dir, keys))
    return L.attach_custom_label(out, key, _labels_for(spark, data_dir, keys))


def top_all_time(spark: SparkSession, data_dir: str, k: int = CAP) -> DataFrame:
    """The all-time top ``k`` destinations, formatted for the report."""
    stats = all_time_stats_of(_t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts"))
    return S.top_k(stats.transform(S.format_stats), "interaction_count", "destination_contract", k)


def enriched_all_time(spark: SparkSession, data_dir: str, k: int = CAP) -> DataFrame:
    """The all-time top ``k`` with label, contract type, token symbol and custom label, tokens then removed."""
    out = enrich_top(spark, data_dir, top_all_time(spark, data_dir, k), "destination_contract")
    out = out.transform(N.drop_tokens).transform(N.placeholder_to_null)
    return S.sort_by_count(out, "interaction_count", "destination_contract").select(
        *S.STATS_COLUMNS, "label", "contract_type", "token_symbol", "custom_label"
    )


def _rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = enriched_all_time(spark, data_dir)
    mapped = enriched.join(F.broadcast(_protocols(spark, data_dir)),
                           F.lower("destination_contract") == F.col("_pk"), "inner")
    return mapped.groupBy("protocol").agg(
        F.sum("interaction_count").cast("bigint").alias("total_interactions"),
        F.count_distinct("destination_contract").alias("contracts"),
        F.array_sort(F.collect_set("label")).alias("key_contracts"),
    )


def protocol_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mapped protocol: total interactions, contracts and contract names over the enriched all-time rows."""
    return S.sort_by_count(_rollup(spark, data_dir), "total_interactions", "protocol")


def protocol_leaderboard(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The top ``k`` protocols by interactions, ranked, with their contract names joined."""
    top = S.top_k(_rollup(spark, data_dir), "total_interactions", "protocol", k)
    ranked = S.number_rows(top, "total_interactions", "protocol")
    return ranked.select(
        "rank", "protocol", "total_interactions", F.array_join("key_contracts", ", ").alias("key_contracts")
    ).orderBy("rank")


def stage_counts(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Counts a run reports: inner addresses decoded, batches skipped, token rows removed, rows kept."""
    tx, system = _t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts")
    batches = sent_batches_of(X.trailing_time(tx, as_of, days), system).select("tx_hash", "input")
    symbols = pin(symbol_report(spark, data_dir, as_of, days))
    parts = [
        # Copies are dropped after decoding, so no calldata is shuffled.
        C.forwarded_addresses(batches).distinct().select(F.lit("decoded_addresses").alias("k")),
        C.reject_outcomes(batches).distinct().select(F.lit("skipped_transactions").alias("k")),
        symbols.filter(F.col("contract_type") == EX.ERC20_TOKEN).select(F.lit("token_rows_removed").alias("k")),
        symbols.transform(N.drop_tokens).select(F.lit("kept_rows").alias("k")),
    ]
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    names = ["decoded_addresses", "skipped_transactions", "token_rows_removed", "kept_rows"]
    return rows.agg(*[F.count_if(F.col("k") == n).alias(n) for n in names])


# ---- Reports over the whole catalog ---------------------------------------------------------------------------

def contract_type_share(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Share of recent combined interactions per contract type, over every combined address."""
    combined = _combined(spark, data_dir, as_of, days)
    typed = N.attach_contract_info(combined, "address", EX.contract_catalog(_t(spark, data_dir, "explorer_responses")))
    per = typed.groupBy("contract_type").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.sum("amount_of_times_interacted_with").cast("bigint").alias("interactions"),
    )
    return per.withColumn("share", F.col("interactions") / F.sum("interactions").over(Window.partitionBy()))


def proxy_implementation_usage(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per implementation behind called proxies: how many proxies point at it and their recent interactions."""
    combined = _combined(spark, data_dir, as_of, days)
    catalog = EX.contract_catalog(_t(spark, data_dir, "explorer_responses")).filter(F.col("implementation").isNotNull())
    j = combined.join(catalog.select(F.col("address").alias("_ck"), "implementation"),
                      F.col("address") == F.col("_ck"), "inner")
    return j.groupBy("implementation").agg(
        F.count(F.lit(1)).alias("proxies"),
        F.sum("amount_of_times_interacted_with").cast("bigint").alias("interactions"),
    )


def explorer_lookup_backlog(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Contract lookups still to be made or repeated, those that hold up most recent interactions first.

    A called address waits for its own reply until its latest one is good, then for that of the implementation it
    names. Addresses are counted per awaited reply before its state is looked up, so a popular implementation is one row.
    """
    latest = EX.latest_replies(EX.parse_contract_responses(_t(spark, data_dir, "explorer_responses"))).select(
        F.col("address").alias("_r"), "fetch_status", "implementation")
    own = _combined(spark, data_dir, as_of, days).join(latest, F.col("address") == F.col("_r"), "left")
    awaited = F.when(F.col("fetch_status") == "ok", F.col("implementation")).otherwise(F.col("address"))
    waiting = own.groupBy(awaited.alias("address")).agg(
        F.count(F.lit(1)).alias("waiting_contracts"), F.sum("amount_of_times_interacted_with").alias("waiting_interactions"))
    reason = F.coalesce("fetch_status", F.lit("never_fetched"))
    backlog = waiting.filter("address IS NOT NULL").join(latest, F.col("address") == F.col("_r"), "left").filter(reason != "ok").select(
        "address", reason.alias("reason"), "waiting_contracts", "waiting_interactions")
    return S.sort_by_count(backlog, "waiting_interactions", "address")


def token_interactions(spark: SparkSession, data_dir: str, k: int = CAP) -> DataFrame:
    """The ``k`` most called all-time destinations that are tokens, with name and symbol."""
    stats = all_time_stats_of(_t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts"))
    typed = N.attach_contract_info(stats.transform(S.format_stats), "destination_contract",
                                   EX.contract_catalog(_t(spark, data_dir, "explorer_responses")))
    tokens = pin(S.top_k(typed.filter(F.col("contract_type") == EX.ERC20_TOKEN), "interaction_count",
                         "destination_contract", k))
    out = N.attach_symbols(tokens, "destination_contract", _symbols_for(spark, data_dir, _keys(tokens, "destination_contract")))
    return S.sort_by_count(out, "interaction_count", "destination_contract").select(
        "destination_contract", "interaction_count", "unique_safe_wallets", "label", "token_symbol"
    )


def unlabeled_contracts(spark: SparkSession, data_dir: str, k: int = CAP) -> DataFrame:
    """The ``k`` most called all-time destinations that neither label file names, ranked."""
    stats = all_time_stats_of(_t(spark, data_dir, "wallet_tx"), _t(spark, data_dir, "system_contracts"))
    labelled = _labels_for(spark, data_dir).filter(F.col("custom_label").isNotNull()).select(
        F.col("address_key").alias("_lk")
    )
    formatted = stats.transform(S.format_stats)
    missing = formatted.join(labelled, F.lower("destination_contract") == F.col("_lk"), "left_anti")
    top = S.top_k(missing, "interaction_count", "destination_contract", k)
    return S.number_rows(top, "interaction_count", "destination_contract").select(
        "rank", "destination_contract", "interaction_count", "unique_safe_wallets"
    ).orderBy("rank")


def proxy_chain_resolution(spark: SparkSession, data_dir: str, max_hops: int | None = None) -> DataFrame:
    """Follow proxy links through any number of hops to the contract that finally holds the code.

    Each round joins the unfinished chains to the latest replies and moves them
    one link; a chain ends at a missing reply, a failed reply, a contract with
    no implementation, or an address already on its path. Finished chains are
    set aside, lineage is cut with ``checkpoint`` every round, and the loop ends
    when no chain is left, which cycle detection guarantees. With ``max_hops``
    the chains still moving after that many rounds are returned as
    ``unfinished`` at the address they reached, so no address is dropped.
    """
    latest = EX.latest_replies(EX.parse_contract_responses(_t(spark, data_dir, "explorer_responses"))).select(
        F.col("address").alias("_r"), F.col("fetch_status").alias("_fs"), F.col("implementation").alias("_impl"),
        F.col("abi_class").alias("_cls"),
    ).checkpoint()
    state = latest.select(
        F.col("_r").alias("address"), F.col("_r").alias("cur"), F.array(F.col("_r")).alias("path"),
        F.lit(0).alias("hops"),
    )
    done = []
    rounds = 0
    while True:
        j = state.join(latest, F.col("cur") == F.col("_r"), "left")
        end = (
            F.when(F.col("_r").isNull(), "missing")
            .when(F.col("_fs") != "ok", "error")
            .when(F.col("_impl").isNull(), "resolved")
        )
        step = j.withColumn("end", end).withColumn("final_type", F.when(F.col("end") == "resolved", F.col("_cls")))
        step = step.checkpoint()
        done.append(step.filter(F.col("end").isNotNull()).select(
            "address", F.col("cur").alias("final_address"), "hops", "end", "final_type"))
        moving = step.filter(F.col("end").isNull())
        cycle = F.array_contains(F.col("path"), F.col("_impl"))
        done.append(moving.filter(cycle).select(
            "address", F.col("_impl").alias("final_address"), (F.col("hops") + 1).alias("hops"),
            F.lit("cycle").alias("end"), F.lit(None).cast("string").alias("final_type")))
        state = moving.filter(~cycle).select(
            "address", F.col("_impl").alias("cur"), F.array_append("path", F.col("_impl")).alias("path"),
            (F.col("hops") + 1).alias("hops"),
        )
        rounds += 1
        if state.isEmpty():
            break
        if max_hops is not None and rounds >= max_hops:
            done.append(state.select("address", F.col("cur").alias("final_address"), "hops",
                                     F.lit("unfinished").alias("end"), F.lit(None).cast("string").alias("final_type")))
            break
    out = done[0]
    for part in done[1:]:
        out = out.unionByName(part)
    return out.select("address", "final_address", F.col("hops").cast("int").alias("hops"), "end", "final_type")
