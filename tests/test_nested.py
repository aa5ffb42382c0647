from calltally.plans import batches as B
from tests.vectors import addr, batch_call, record


def test_nesting_deeper_than_any_fixed_round_count_keeps_every_leaf(spark, data_root):
    system = spark.read.parquet(f"{data_root}/sf0.01/system_contracts.parquet")
    depth = 70
    inner = batch_call(record(addr(1)) + record(addr(2)))
    for level in range(depth - 1, 1, -1):
        inner = batch_call(record(addr(100 + level)) + record(addr(50), inner))
    calls = spark.createDataFrame(
        [("t", 0, addr(7), inner), ("t", 1, addr(8), b"")],
        "tx_hash string, call_index int, to binary, data binary",
    )
    leaves = {(tuple(r["path"]), r["depth"], r["target"]) for r in B.deep_calls_of(calls, system).collect()}
    want = {((1,), 1, "0x" + addr(8).hex())}
    path = (0,)
    for level in range(2, depth):
        want.add((path + (0,), level, "0x" + addr(100 + level).hex()))
        path = path + (1,)
    want |= {(path + (0,), depth, "0x" + addr(1).hex()), (path + (1,), depth, "0x" + addr(2).hex())}
    assert leaves == want
