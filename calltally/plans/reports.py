"""Jobs that write the reports to storage.

Bounded reports (a top-k, a leaderboard, a count) go to one headed CSV file,
sorted. Unbounded ones (a full ranking, the labelled combined report) are
written in parallel, one headed part per partition in sort order, or as
Parquet tables where a later job reads them back. Every writer overwrites,
so a rerun gives the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from calltally import DEFAULT_AS_OF
from calltally.operators import calldata as C
from calltally.operators import enrich as N
from calltally.operators import stats as S
from calltally.operators import transactions as T
from calltally.plans import batches as B
from calltally.plans import enrichment as E
from calltally.plans import rankings as R
from calltally.sources import export as X
from calltally.sources.reports import write_report_csv, write_table
from calltally.sources.tables import read_table


def write_rankings(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> list[str]:
    """Write the direct-call rankings and the batch transactions the decoder reads; returns the paths written."""
    out = []

    def csv(name: str, df: DataFrame, single_file: bool = True) -> None:
        write_report_csv(df, f"{out_dir}/{name}", single_file)
        out.append(f"{out_dir}/{name}")

    def table(name: str, df: DataFrame) -> None:
        write_table(df, f"{out_dir}/{name}")
        out.append(f"{out_dir}/{name}")

    csv("top_contracts", R.top_contracts(spark, data_dir))
    csv("recent_contracts", R.recent_contracts(spark, data_dir, as_of, days))
    csv("recent_direct_contracts", R.recent_direct_contracts(spark, data_dir, as_of, days), single_file=False)
    csv("wallet_count", R.wallet_count(spark, data_dir))
    table("all_destination_stats", R.all_destination_stats(spark, data_dir))
    table("recent_batches", R.recent_batches(spark, data_dir, as_of, days))
    return out


def write_batch_decoding(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF,
                         days: int = 30) -> list[str]:
    """Decode the recent batches and write forwarded addresses, rejects and the combined report.

    Decoding and merging use one ``as_of``, so the direct and forwarded halves
    of the combined report cover the same window.
    """
    tx, system = read_table(spark, data_dir, "wallet_tx"), read_table(spark, data_dir, "system_contracts")
    batches = R.sent_batches_of(T.trailing_time(tx, as_of, days), system).select("tx_hash", "input")
    paths = {
        "forwarded_addresses": f"{out_dir}/forwarded_addresses",
        "decode_rejects": f"{out_dir}/decode_rejects",
        "combined_interactions": f"{out_dir}/combined_interactions",
    }
    write_table(C.forwarded_addresses(batches).distinct().transform(C.format_forwarded), paths["forwarded_addresses"])
    write_table(C.reject_outcomes(batches).distinct().transform(C.format_rejects), paths["decode_rejects"])
    write_report_csv(B.combined_interactions(spark, data_dir, as_of, days), paths["combined_interactions"],
                     single_file=False)
    return list(paths.values())


def write_export_decoding(spark: SparkSession, data_dir: str, out_dir: str) -> list[str]:
    """Decode the hex-text export and write both outputs, the decoded calls and the rejects.

    Both tables are always written, even when one is empty, so a reader of
    either never finds a missing folder.
    """
    forwarded, rejects = B.decode_export_rows(X.read_export(spark, data_dir))
    write_table(forwarded, f"{out_dir}/export_forwarded")
    write_table(rejects, f"{out_dir}/export_rejects")
    return [f"{out_dir}/export_forwarded", f"{out_dir}/export_rejects"]


def write_enrichment(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF, days: int = 30,
                     k: int = E.CAP) -> list[str]:
    """Write each enrichment stage as a headed CSV file, then the protocol leaderboard.

    The combined chain: labels on every combined row, then the first ``k``
    rows with contract info, then symbols, then tokens removed. The all-time
    chain: the top ``k`` enriched, then tokens removed.
    """
    out = []

    def csv(name: str, df: DataFrame, single_file: bool = True) -> None:
        write_report_csv(df, f"{out_dir}/{name}", single_file)
        out.append(f"{out_dir}/{name}")

    csv("combined_labelled", E.label_report(spark, data_dir, as_of, days), single_file=False)
    csv("combined_contract_info", E.contract_info_report(spark, data_dir, as_of, days, k))
    symbols = E.pin(E.symbol_report(spark, data_dir, as_of, days, k))
    csv("combined_symbols", symbols)
    csv("combined_filtered", S.sort_by_count(symbols.transform(N.drop_tokens).transform(N.placeholder_to_null),
                                             "amount_of_times_interacted_with", "address"))
    top = E.pin(E.top_all_time(spark, data_dir, k))
    enriched = E.pin(E.enrich_top(spark, data_dir, top, "destination_contract"))
    columns = [*S.STATS_COLUMNS, "label", "contract_type", "token_symbol", "custom_label"]
    csv("all_time_enriched", S.sort_by_count(enriched, "interaction_count", "destination_contract").select(*columns))
    csv("all_time_filtered", E.enriched_all_time(spark, data_dir, k))
    csv("protocol_leaderboard", E.protocol_leaderboard(spark, data_dir))
    return out


def write_all(spark: SparkSession, data_dir: str, out_dir: str, as_of=DEFAULT_AS_OF, days: int = 30) -> list[str]:
    """Write every report of a run under ``out_dir``; returns the paths written."""
    return (
        write_rankings(spark, data_dir, out_dir, as_of, days)
        + write_batch_decoding(spark, data_dir, out_dir, as_of, days)
        + write_export_decoding(spark, data_dir, out_dir)
        + write_enrichment(spark, data_dir, out_dir, as_of, days)
    )
