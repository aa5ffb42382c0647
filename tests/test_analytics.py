import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from calltally.plans import analytics as A
from calltally.plans import batches as B
from calltally.plans import enrichment as N
from calltally.plans import rankings as R


def test_rolling_top_matches_brute_force(spark):
    rng = random.Random(7)
    start = dt.date(2025, 1, 1)
    rows = []
    for i in range(400):
        day = start + dt.timedelta(days=rng.choice([0, 1, 2, 5, 9, 10, 11, 30, 31, 32, 45, 80]))
        dest = bytes([rng.choice([1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12])]) * 20
        wallet = bytes([rng.randrange(6)]) * 20
        rows.append((f"t{i}", wallet, day, dest))
    calls = spark.createDataFrame(rows, "tx_hash string, safe_wallet binary, block_date date, destination binary")
    for days, k in [(30, 10), (3, 4)]:
        got = {(r["as_of_date"], r["rank"]): (r["destination_contract"], r["interaction_count"], r["unique_safe_wallets"])
               for r in A.rolling_top(calls, k=k, days=days).collect()}
        want = {}
        lo, hi = min(r[2] for r in rows), max(r[2] for r in rows)
        d = lo
        while d <= hi:
            cnt, wal = defaultdict(int), defaultdict(set)
            for _, w, day, dest in rows:
                if d - dt.timedelta(days=days) <= day <= d:
                    key = "0x" + dest.hex().upper()
                    cnt[key] += 1
                    wal[key].add(w)
            ranked = sorted(cnt, key=lambda x: (-cnt[x], x))[:k]
            for i, key in enumerate(ranked, 1):
                want[(d, i)] = (key, cnt[key], len(wal[key]))
            d += dt.timedelta(days=1)
        assert got == want


def test_daily_activity_sums_to_ranking(spark, sf001):
    daily = A.daily_destination_activity(spark, sf001).groupBy("destination_contract").agg(
        F.sum("interaction_count").alias("n"), F.min("block_date").alias("lo"), F.max("block_date").alias("hi"))
    got = {r[0]: (r[1], r[2], r[3]) for r in daily.collect()}
    want = {r[0]: (r[1], r[3], r[4]) for r in R.all_destination_stats(spark, sf001).collect()}
    assert got == want


def test_weekly_new_contracts(spark, sf001):
    rows = A.new_contracts_by_week(spark, sf001).orderBy("week_start").collect()
    assert all(r["week_start"].weekday() == 0 for r in rows)
    assert rows[-1]["total_contracts"] == R.all_destination_stats(spark, sf001).count()


def test_batch_laws(spark, sf001):
    stats = B.batch_size_stats(spark, sf001).collect()
    assert all(r["decoded"] + r["rejected"] == r["batches"] for r in stats)
    forwarded = B.forwarded_addresses(spark, sf001).count()
    assert sum(r["inner_calls"] for r in stats) == forwarded
    assert B.forwarded_counts(spark, sf001).agg(F.sum("multisend_interaction_count")).first()[0] == forwarded
    assert sum(r["batches"] for r in stats) == R.batch_transactions(spark, sf001).count()
    salvage = B.inner_calls_salvage(spark, sf001)
    assert B.inner_calls(spark, sf001).exceptAll(salvage).count() == 0
    complete = B.inner_calls_complete(spark, sf001)
    assert complete.filter(F.col("data").isNull() | (F.length("data") != F.col("data_length"))).count() == 0


def test_approximate_bounds(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in R.all_destination_stats(spark, sf001).collect()}
    for r in A.approx_unique_wallets(spark, sf001).collect():
        n, w = exact[r[0]]
        assert r[1] == n and abs(r[2] - w) <= 0.05 * w
    total = sum(n for n, _ in exact.values())
    counts = sorted((n for n, _ in exact.values()), reverse=True)
    kth = counts[min(100, len(counts)) - 1]
    top = {r[0]: r[1] for r in A.approx_top_destinations(spark, sf001).collect()}
    assert len(top) == min(100, len(exact))
    assert all(abs(c - exact[d][0]) <= 0.001 * total for d, c in top.items())
    assert all(d in top for d, (n, _) in exact.items() if n > kth + 0.002 * total)
    daily = A.approx_daily_wallets(spark, sf001).collect()
    succ = R.successful_executions(spark, sf001).groupBy("block_date").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("address").alias("w"))
    want = {r[0]: (r[1], r[2]) for r in succ.collect()}
    assert all(r[1] == want[r[0]][0] and abs(r[2] - want[r[0]][1]) <= 0.05 * want[r[0]][1] for r in daily)


def test_quantiles_are_ranked_values(spark, sf001):
    calls = B._router_outcomes(spark, sf001).filter("decoded").collect()
    per = defaultdict(list)
    for r in calls:
        per["0x" + r["router"].hex()].append(r["calls"])
    for r in B.approx_batch_size_quantiles(spark, sf001).collect():
        values = sorted(per[r["router"]])
        assert r["decoded"] == len(values)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            slack = max(1, 0.01 * len(values))
            assert positions and any(abs(p - q * len(values)) <= slack for p in range(positions[0], positions[-1] + 1))


def test_report_laws(spark, sf001):
    counts = N.stage_counts(spark, sf001).first()
    assert counts["kept_rows"] + counts["token_rows_removed"] == N.symbol_report(spark, sf001).count()
    assert counts["kept_rows"] == N.enriched_combined(spark, sf001).count()
    rollup = [(r["protocol"], r["total_interactions"]) for r in N.protocol_rollup(spark, sf001).collect()][:10]
    board = [(r["protocol"], r["total_interactions"]) for r in N.protocol_leaderboard(spark, sf001).collect()]
    assert board == rollup
    assert [r["rank"] for r in N.protocol_leaderboard(spark, sf001).collect()] == list(range(1, len(board) + 1))
    shares = N.contract_type_share(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
    assert N.label_report(spark, sf001).count() == B.combined_interactions(spark, sf001).count()


def test_audit_laws(spark, sf001):
    from calltally.sources.tables import read_table
    tx = read_table(spark, sf001, "wallet_tx")
    n, distinct = tx.count(), tx.select("tx_hash").distinct().count()
    audit = A.duplicate_tx_audit(spark, sf001).agg(F.sum("copies"), F.count(F.lit(1))).first()
    assert audit[0] - audit[1] == n - distinct
    assert A.late_arrivals(spark, sf001).agg(F.sum("loaded_rows")).first()[0] == n
    assert A.system_contract_usage(spark, sf001).count() == 15
    wallets = read_table(spark, sf001, "safe_wallets").select("address").distinct().count()
    assert A.wallet_version_activity(spark, sf001).agg(F.sum("wallets")).first()[0] == wallets


def test_deep_calls_cover_first_level(spark, sf001):
    deep = B.deep_inner_calls(spark, sf001)
    first = B.inner_calls(spark, sf001)
    assert deep.filter("depth = 1").count() <= first.count()
    assert deep.groupBy("tx_hash", "path").count().filter("count > 1").count() == 0
    assert deep.filter("depth > 1").count() > 0
