"""Month-by-month and protocol reports against DuckDB recounts over whole tables."""

import duckdb
import pytest

from calltally.plans import analytics, batches, cohorts, enrichment, protocols, rankings

TABLES = ["wallet_tx", "system_contracts", "safe_wallets", "protocol_map", "token_transfers", "token_prices"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def db(data, spark):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data}/{t}.parquet'")
    # Calls come from the decoding jobs, which have their own tests; protocols are matched here by text.
    forwarded = batches.forwarded_addresses(spark, data).toPandas()
    direct = rankings.non_batch_transactions(spark, data).selectExpr("tx_hash", "concat('0x', lower(hex(destination))) AS target").toPandas()
    con.sql("""CREATE TABLE calls AS
        WITH pm AS (SELECT lower(address) AS target, min(protocol) AS protocol FROM protocol_map GROUP BY 1),
        tx AS (SELECT DISTINCT tx_hash, address, block_date FROM wallet_tx),
        c AS (SELECT tx_hash, NULL::INT AS call_index, target FROM direct WHERE target <> '0x' || repeat('0', 40)
              UNION ALL SELECT tx_hash, call_index, forwarded_to_address FROM forwarded)
        SELECT tx_hash, address, block_date, call_index, protocol FROM c JOIN pm USING (target) JOIN tx USING (tx_hash)""")
    return con


def _same(df, rows):
    got = sorted((tuple(r) for r in df.collect()), key=repr)
    want = sorted(rows, key=repr)
    assert len(got) == len(want) > 0
    for g, w in zip(got, want, strict=True):
        assert [pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in w] == list(g)


def test_retention_matches_sql(spark, data, db):
    _same(cohorts.wallet_cohort_retention(spark, data), db.sql(cohorts.WALLET_COHORT_RETENTION_SQL).fetchall())


def test_factory_adoption_matches_sql(spark, data, db):
    _same(cohorts.factory_adoption(spark, data), db.sql(cohorts.FACTORY_ADOPTION_SQL).fetchall())


def test_batch_shares_add_up_to_the_router_totals(spark, data, db):
    months = cohorts.batch_share_by_month(spark, data).collect()
    routers = batches.batch_size_stats(spark, data).collect()
    for month, router in (("batches", "batches"), ("decoded_batches", "decoded"), ("inner_calls", "inner_calls")):
        assert sum(r[month] for r in months) == sum(r[router] for r in routers)
    executions = dict(db.sql(f"SELECT CAST(date_trunc('month', block_date) AS DATE), count(*) FROM ({rankings.SUCCESSFUL_EXECUTIONS_SQL}) s GROUP BY 1").fetchall())
    assert {r["month"]: r["executions"] for r in months} == executions


def test_monthly_protocol_calls_match_a_recount(spark, data, db):
    _same(analytics.monthly_protocol_interactions(spark, data), db.sql("""
        SELECT CAST(date_trunc('month', block_date) AS DATE), protocol, count(*) - count(call_index), count(call_index), count(*)
        FROM calls GROUP BY 1, 2""").fetchall())


def test_protocol_values_match_a_price_search_per_transfer(spark, data, db):
    _same(protocols.protocol_value_leaderboard(spark, data), db.sql("""
        WITH t AS (SELECT DISTINCT * FROM token_transfers), p AS (SELECT DISTINCT * FROM token_prices WHERE usd_price IS NOT NULL AND decimals IS NOT NULL),
        v AS (SELECT c.protocol, t.amount::DOUBLE * (SELECT max_by(usd_price / pow(10.0, decimals), price_date) FROM p
                                                    WHERE p.token = t.token AND p.price_date <= c.block_date) AS usd
              FROM t JOIN calls c ON c.tx_hash = t.tx_hash AND c.call_index IS NOT DISTINCT FROM t.call_index),
        s AS (SELECT protocol, count(*) AS n, count(*) - count(usd) AS unpriced, coalesce(sum(usd), 0) AS usd FROM v GROUP BY 1),
        k AS (SELECT protocol, count(*) AS calls FROM calls GROUP BY 1),
        j AS (SELECT protocol, calls, coalesce(n, 0) AS n, coalesce(unpriced, 0) AS unpriced, coalesce(usd, 0.0) AS usd FROM k LEFT JOIN s USING (protocol))
        SELECT *, row_number() OVER (ORDER BY usd DESC, protocol), row_number() OVER (ORDER BY calls DESC, protocol) FROM j""").fetchall())


def test_shared_wallets_match_a_self_join(spark, data, db):
    _same(protocols.protocol_wallet_overlap(spark, data), db.sql("""
        WITH u AS (SELECT DISTINCT protocol, address FROM calls), n AS (SELECT protocol, count(*) AS n FROM u GROUP BY 1),
        s AS (SELECT a.protocol AS a, b.protocol AS b, count(*) AS k FROM u a JOIN u b ON a.address = b.address AND a.protocol < b.protocol GROUP BY 1, 2)
        SELECT a, b, na.n, nb.n, k, k / (na.n + nb.n - k) FROM s JOIN n na ON na.protocol = a JOIN n nb ON nb.protocol = b""").fetchall())


def test_lookup_backlog_matches_a_walk_over_the_latest_replies(spark, data):
    latest = {}
    for r in enrichment.parse_contract_responses(spark, data).orderBy("fetched_at").collect():
        latest[r["address"]] = r
    want = {}
    for r in batches.combined_interactions(spark, data).collect():
        reply = latest.get(r["address"])
        awaited = r["address"] if reply is None or reply["fetch_status"] != "ok" else reply["implementation"]
        state = latest[awaited]["fetch_status"] if awaited in latest else "never_fetched"
        if awaited is not None and state != "ok":
            n, calls = want.get((awaited, state), (0, 0))
            want[awaited, state] = (n + 1, calls + r["amount_of_times_interacted_with"])
    got = enrichment.explorer_lookup_backlog(spark, data).collect()
    assert {(r["address"], r["reason"]): (r["waiting_contracts"], r["waiting_interactions"]) for r in got} == want
    assert [(-r["waiting_interactions"], r["address"]) for r in got] == sorted((-r["waiting_interactions"], r["address"]) for r in got)
