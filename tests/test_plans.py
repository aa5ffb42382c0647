from calltally.plans import batches as B
from calltally.plans import enrichment as N
from calltally.plans import rankings as R

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_or_cartesian_nodes(spark, sf001):
    for df in [R.top_contracts(spark, sf001), B.forwarded_addresses(spark, sf001), B.combined_interactions(spark, sf001),
               N.contract_catalog(spark, sf001)]:
        text = plan_text(df)
        assert not any(node in text for node in FORBIDDEN), text


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan_text(R.top_contracts(spark, sf001))
    assert "PushedFilters: [IsNotNull(method), IsNotNull(success), EqualTo(method,execTransaction)" in text
    assert "loaded_at" not in text.split("ReadSchema:")[1].split("\n")[0]


def test_short_results_of_batches_shuffle_no_calldata(spark, odd):
    from calltally.plans import analytics, batches

    jobs = (batches.roundtrip_audit, batches.forwarded_counts, batches.decode_rejects, batches.batch_size_stats, analytics.wallet_activity,
            batches.combined_interactions, analytics.duplicate_tx_audit, N.stage_counts)
    for job in jobs:
        plan = job(spark, odd)._jdf.queryExecution().optimizedPlan().toString()
        # Copies are dropped by the first aggregate above the scan; what it groups is what is shuffled.
        keys = [line for line in plan.splitlines() if "Aggregate [" in line]
        assert keys and not any("input#" in line for line in keys), job.__name__


def test_catalog_parses_replies_once(spark, sf001):
    catalog = N.contract_catalog(spark, sf001)
    catalog.collect()
    final = plan_text(catalog).split("== Initial Plan ==")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final
