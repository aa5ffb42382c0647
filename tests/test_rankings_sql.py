import duckdb
import pytest

from calltally.plans import rankings as R

TABLES = ["wallet_tx", "system_contracts", "safe_wallets"]

CASES = [
    (R.top_contracts, R.TOP_CONTRACTS_SQL),
    (R.all_destination_stats, R.ALL_TIME_RANKING_SQL),
    (R.recent_contracts, R.RECENT_CONTRACTS_SQL),
    (R.recent_direct_contracts, R.RECENT_DIRECT_CONTRACTS_SQL),
    (R.recent_batches, R.RECENT_BATCHES_SQL),
    (R.batch_transactions, R.BATCH_TRANSACTIONS_SQL),
    (R.successful_executions, R.SUCCESSFUL_EXECUTIONS_SQL),
    (R.call_destinations, R.CALL_DESTINATIONS_SQL),
    (R.non_batch_transactions, R.NON_BATCH_TRANSACTIONS_SQL),
    (R.date_window_transactions, R.DATE_WINDOW_TRANSACTIONS_SQL),
    (R.time_window_transactions, R.TIME_WINDOW_TRANSACTIONS_SQL),
    (R.wallet_count, R.WALLET_COUNT_SQL),
]


def duck(data_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def norm(rows):
    return sorted(tuple(bytes(v) if isinstance(v, (bytes, bytearray, memoryview)) else v for v in r) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    got = norm(tuple(r) for r in job(spark, data_dir).collect())
    want = norm(duck(data_dir).sql(sql).fetchall())
    assert got == want


def test_top_k_is_prefix_of_full_ranking(spark, sf001):
    full = [tuple(r) for r in R.all_destination_stats(spark, sf001).collect()]
    top = [tuple(r) for r in R.top_contracts(spark, sf001).collect()]
    assert top == full[:100]


def test_window_bounds_are_inclusive(spark):
    import datetime as dt
    from pyspark.sql import functions as F
    from calltally.operators import transactions as X
    rows = [(dt.datetime(2025, 6, 1, 0, 0, 0), dt.date(2025, 6, 1)), (dt.datetime(2025, 5, 31, 23, 59, 59), dt.date(2025, 5, 31)),
            (dt.datetime(2025, 7, 2, 0, 0, 0), dt.date(2025, 7, 2)), (dt.datetime(2025, 5, 31, 0, 0, 0), dt.date(2025, 5, 31))]
    df = spark.createDataFrame(rows, "block_time timestamp_ntz, block_date date")
    by_time = sorted(r[0] for r in X.trailing_time(df, "2025-07-01 00:00:00", 30).collect())
    assert by_time == [dt.datetime(2025, 6, 1), dt.datetime(2025, 7, 2)]
    by_date = sorted(r[1] for r in X.trailing_dates(df, "2025-07-01 00:00:00", 30).collect())
    assert by_date == [dt.date(2025, 6, 1), dt.date(2025, 7, 2)]
    assert df.filter(F.lit(True)).count() == 4
