"""Reports on sessions, approvals, influence, paths, switches, token flow, breaks, summaries and alerts against plain recounts."""

import datetime as dt
import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from calltally.plans import analytics, batches, breaks, influence, protocols, rankings, summaries, wallets
from calltally.sources.tables import read_table
from calltally.streaming import alerts

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def calls(spark, folder):
    """Each successful execution's row and the addresses that it calls, from the single filters and decoders."""
    routers = {r.tx_hash for r in rankings.batch_transactions(spark, folder).select("tx_hash").collect()}
    inner = defaultdict(list)
    for r in batches.forwarded_addresses(spark, folder).orderBy("tx_hash", "call_index").collect():
        inner[r.tx_hash].append(r.forwarded_to_address)
    out = []
    for r in rankings.successful_executions(spark, folder).collect():
        direct = "0x" + bytes(r.input[16:36]).hex()
        called = inner[r.tx_hash] if r.tx_hash in routers else [direct] * (direct != "0x" + "0" * 40)
        out.append((r, r.tx_hash in routers, called))
    return out


def text(address):
    return "0x" + bytes(address).hex()


def test_sessions(spark, folder, calls):
    want, per_wallet = set(), defaultdict(list)
    for r, is_batch, called in calls:
        per_wallet[text(r.address)].append((r.block_time, is_batch, called))
    for wallet, rows in per_wallet.items():
        rows.sort(key=lambda x: x[0])
        starts = [i for i, x in enumerate(rows) if not i or x[0] - rows[i - 1][0] >= DAY]
        for a, b in zip(starts, [*starts[1:], len(rows)], strict=True):
            part = rows[a:b]
            want.add((wallet, part[0][0], part[-1][0], len(part), sum(x[1] for x in part), len({c for x in part for c in x[2]})))
    assert {tuple(r) for r in wallets.wallet_sessions(spark, folder).collect()} == want


def test_influence(spark, folder, calls):
    left_out = {text(r.address) for r in read_table(spark, folder, "system_contracts").collect() if r.excluded}
    links = sorted({(text(r.address), c) for r, _, called in calls for c in called if c not in left_out})
    senders, contracts = sorted({a for a, _ in links}), sorted({c for _, c in links})
    table = np.zeros((len(senders), len(contracts)))
    for a, c in links:
        table[senders.index(a), contracts.index(c)] = 1
    out, back = table / table.sum(1, keepdims=True), (table / table.sum(0)).T
    at = np.full(len(senders), 1 / len(senders))
    for _ in range(400):
        at = 0.85 * (at @ out @ back) + 0.15 / len(senders)
    want = dict(zip(contracts, at @ out, strict=True))
    got = influence.contract_influence(spark, folder).collect()
    assert {r.contract: r.wallets for r in got} == dict(zip(contracts, table.sum(0), strict=True))
    assert all(abs(r.influence - want[r.contract]) <= 0.0005 * want[r.contract] for r in got)


def called_protocols(spark, folder, calls):
    mapped = {r.address.lower(): r.protocol for r in read_table(spark, folder, "protocol_map").collect()}
    routers = {text(r.address) for r in read_table(spark, folder, "system_contracts").collect() if r.batch_router}
    return [(r, mapped[c]) for r, is_batch, called in calls for c in called if c in mapped and (is_batch or c not in routers)]


def test_paths(spark, folder, calls):
    adopted = defaultdict(dict)
    for r, protocol in called_protocols(spark, folder, calls):
        times = adopted[text(r.address)]
        times[protocol] = min(r.block_time, times.get(protocol, r.block_time))
    names, want = sorted({p for t in adopted.values() for p in t}), {}

    def grow(path):
        for name in names:
            longer = [*path, name]
            n = sum(all(p in t for p in longer) and all(t[a] < t[b] for a, b in zip(longer, longer[1:], strict=False)) for t in adopted.values())
            if name not in path and 100 * n >= len(adopted):
                if path:
                    want[tuple(longer)] = n
                grow(longer)

    grow([])
    got = protocols.protocol_paths(spark, folder).collect()
    assert {tuple(r.path): r.wallets for r in got} == want and len(got) == len(want)
    assert all(r.share == r.wallets / len(adopted) for r in got)


def test_switches(spark, folder, calls):
    used = defaultdict(lambda: defaultdict(Counter))
    for r, protocol in called_protocols(spark, folder, calls):
        used[text(r.address)][r.block_date.replace(day=1)][protocol] += 1
    want = Counter()
    for months in used.values():
        last = None
        for month, counts in sorted(months.items()):
            tied = sorted(p for p, n in counts.items() if n == max(counts.values()))
            favourite = last if last in tied else tied[0]
            if last not in (None, favourite):
                want[month, last, favourite] += 1
            last = favourite
    assert {tuple(r)[:3]: r.wallets for r in protocols.protocol_switches(spark, folder).collect()} == want


def test_token_flow(spark, folder, calls):
    by_hash = {r.tx_hash: (r.block_date, is_batch, len(called)) for r, is_batch, called in calls}
    prices = defaultdict(list)
    for r in read_table(spark, folder, "token_prices").distinct().collect():
        if r.usd_price is not None and r.decimals is not None:
            prices[bytes(r.token)].append((r.price_date, r.usd_price / 10**r.decimals))
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in read_table(spark, folder, "token_transfers").distinct().collect():
        date, is_batch, n = by_hash.get(r.tx_hash, (None, False, 0))
        if n and (r.call_index is not None and 0 <= r.call_index < n if is_batch else r.call_index is None):
            sums = want[date.replace(day=1), text(r.token)]
            price = max((p for p in prices[bytes(r.token)] if p[0] <= date), default=None)
            sums[0] += 1
            sums[1] += price is None or r.amount is None
            sums[2] += price[1] * int(r.amount) if price and r.amount is not None else 0
    got = protocols.monthly_token_flow(spark, folder).collect()
    assert len(got) == len(want) > 100
    for r in got:
        n, unpriced, value = want[r.month, r.token]
        assert (r.transfers, r.unpriced_transfers, r.unpriced_share) == (n, unpriced, unpriced / n)
        assert math.isclose(r.value_usd, value, rel_tol=1e-9)


def test_approvals(spark, folder):
    routers = {bytes(r.address) for r in read_table(spark, folder, "system_contracts").collect() if r.batch_router}
    selectors = {r.selector.lower()[2:] for r in read_table(spark, folder, "selectors").collect() if r.function_name == wallets.APPROVE}
    sent = {r.tx_hash: (r.address, r.block_time) for r in rankings.successful_executions(spark, folder).collect()}
    rows = [(r.tx_hash, -1, r.operation, r.to, r.data) for r in batches.decode_executions(spark, folder).filter("status = 'ok'").collect() if bytes(r.to) not in routers]
    rows += [(r.tx_hash, r.call_index, r.operation, r.to, r.data) for r in batches.inner_calls(spark, folder).collect()]
    last = {}
    for tx_hash, index, operation, to, data in rows:
        data = bytes(data or b"")
        if operation == 0 and data[:4].hex() in selectors and len(data) >= 68 and not any(data[4:16]):
            address, time = sent[tx_hash]
            key = text(address), text(to), text(data[16:36])
            last[key] = max(last.get(key, (time, "", 0, 0)), (time, tx_hash, index, int.from_bytes(data[36:68], "big")))
    want = {(*key, str(amount), time) for key, (time, _, _, amount) in last.items() if amount}
    assert {tuple(r) for r in wallets.open_approvals(spark, folder).collect()} == want and want


def test_reconciliation(spark, folder, calls):
    chain = {r.tx_hash: r for r in read_table(spark, folder, "wallet_tx").collect()}
    export = {r.tx_hash: r for r in read_table(spark, folder, "batch_export").collect()}
    want = {(r.tx_hash, "missing", None) for r, is_batch, _ in calls if is_batch and r.tx_hash not in export}
    for tx_hash, r in export.items():
        c = chain.get(tx_hash)
        if c is None:
            want.add((tx_hash, "unknown", None))
            continue
        same = {"address": r.address is not None and r.address[:2] == "0x" and r.address[2:].lower() == bytes(c.address).hex(),
                "input": r.input == (None if c.input is None else text(c.input)), **{f: r[f] == c[f] for f in ("block_time", "method", "success")}}
        fields = tuple(f for f in ("address", "block_time", "method", "success", "input") if not same[f])
        if fields:
            want.add((tx_hash, "different", fields))
    got = {(r.tx_hash, r.finding, r.fields and tuple(r.fields)) for r in batches.export_reconciliation(spark, folder).collect()}
    assert got == want


def plain_runs(series, penalty=20.0):
    """The best cutting of a daily series, every day tried: first days and exact means of its runs."""
    sums = np.append(0, np.cumsum(series))
    best = {len(series): (penalty, 0, ())}
    for i in range(len(series) - 1, -1, -1):
        ends = np.arange(i + 1, len(series) + 1)
        total = sums[ends] - sums[i]
        values = total * np.log(np.maximum(total, 1) / (ends - i)) + np.array([best[j][0] for j in ends]) - penalty
        near = [int(j) for j in ends[values >= values.max() - 1e-9]]
        j = min(near, key=lambda j: (best[j][1], [s for s, _ in ((j, 0), *best[j][2])]))
        best[i] = (float(values[j - i - 1]), best[j][1] + 1, ((i, Fraction(int(sums[j] - sums[i]), j - i)), *best[j][2]))
    return best[0][2]


def test_breaks(spark, folder):
    daily = defaultdict(dict)
    for r in analytics.daily_destination_activity(spark, folder).collect():
        daily[r.destination_contract][r.block_date] = r.interaction_count
    last = max(d for days in daily.values() for d in days)
    want = set()
    for contract, days in daily.items():
        if sum(days.values()) > 3:
            first = min(days)
            runs = plain_runs([days.get(first + i * DAY, 0) for i in range((last - first).days + 1)])
            want |= {(contract, first + b[0] * DAY, float(a[1]), float(b[1])) for a, b in zip(runs, runs[1:], strict=False)}
    assert {tuple(r) for r in breaks.activity_breaks(spark, folder).collect()} == want and want


def test_best_runs_of_made_up_series():
    rng = np.random.default_rng(1)
    for levels in ([0.1, 3], [5, 0, 5], [1, 4, 0.2, 9], [2]):
        series = np.concatenate([rng.poisson(level, 30) for level in levels])
        series[0] = 1
        days = np.flatnonzero(series)
        want = [(i, float(mean)) for i, mean in plain_runs(series, 4.0)]
        assert breaks.best_runs(days, series[days], len(series), 4.0) == want


def test_summaries(spark, folder, calls, tmp_path):
    ranges = [*summaries.RANGES, ("2024-02-10", "2024-09-03")]
    active, called = defaultdict(set), defaultdict(Counter)
    for r, _, _ in calls:
        active[r.block_date.isoformat()].add(bytes(r.address))
    for r in analytics.daily_destination_activity(spark, folder).collect():
        called[r.block_date.isoformat()][r.destination_contract] += r.interaction_count
    got = {(str(r.first_date), str(r.last_date)): r.approx_wallets for r in summaries.wallets_between_dates(spark, folder, ranges).collect()}
    assert got.keys() == set(ranges)
    top = defaultdict(dict)
    for r in summaries.heavy_destinations(spark, folder, ranges).collect():
        top[str(r.first_date), str(r.last_date)][r.destination_contract] = r.approx_count
    for first, end in ranges:
        exact = len(set().union(*(a for d, a in active.items() if first <= d <= end)))
        assert abs(got[first, end] - exact) <= 0.05 * exact
        counts = sum((c for d, c in called.items() if first <= d <= end), Counter())
        total, listed = sum(counts.values()), top[first, end]
        assert len(listed) == min(20, len(counts)) and all(abs(n - counts[c]) <= 0.001 * total for c, n in listed.items())
        least = counts.most_common(20)[-1][1] if counts else 0
        assert all(c in listed for c, n in counts.items() if n > least + 0.002 * total)
    # A transaction that arrives later only adds to its own day.
    tx = read_table(spark, folder, "wallet_tx")
    for part in (tx.filter("tx_hash < '0x8'"), tx.filter("tx_hash >= '0x7'")):
        summaries.add_wallet_days(part, f"{tmp_path}/days")
    again = summaries.wallets_in_ranges(spark.read.parquet(f"{tmp_path}/days"), ranges).collect()
    assert all(abs(r.approx_wallets - got[str(r.first_date), str(r.last_date)]) <= 1 for r in again)


def test_alerts_do_not_depend_on_triggers(spark, folder, calls, tmp_path):
    loads, arrivals = {}, defaultdict(dict)
    for r in read_table(spark, folder, "wallet_tx").collect():
        loads[r.tx_hash] = min(r.loaded_at, loads.get(r.tx_hash, r.loaded_at))
    for r, _, called in calls:
        first = arrivals[text(r.address)]
        for c in called:
            first[c] = min(loads[r.tx_hash], first.get(c, loads[r.tx_hash]))
    want = set()
    for wallet, first in arrivals.items():
        last = None
        for at in sorted(set(first.values())):
            n = sum(at - DAY < other <= at for other in first.values())
            if n >= 10 and (last is None or at - last >= DAY):
                last = at
                want.add((wallet, at, n))
    assert want
    tx, system = read_table(spark, folder, "wallet_tx"), read_table(spark, folder, "system_contracts")
    times = sorted(r.loaded_at for r in tx.select("loaded_at").distinct().collect())
    for n in (1, 3):
        edges = [times[i * len(times) // n] for i in range(n)] + [times[-1] + DAY]
        for start, end in zip(edges, edges[1:], strict=False):
            tx.filter(tx.loaded_at.between(start, end - dt.timedelta(microseconds=1))).write.mode("append").parquet(f"{tmp_path}/{n}/landing")
            alerts.run_wallet_alerts(spark, system, f"{tmp_path}/{n}/landing", f"{tmp_path}/{n}/job", files_per_trigger=None)
        got = [tuple(r) for r in alerts.read_alerts(spark, f"{tmp_path}/{n}/job").collect()]
        assert set(got) == want and len(got) == len(want)
