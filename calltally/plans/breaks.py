"""Days on which the use of a contract changes level, found in its whole daily series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltally.plans.analytics import daily_destination_activity

#: What each further run costs: a change must make the series this much likelier, in natural logarithms.
PENALTY = 20.0
_EPOCH = dt.date(1970, 1, 1)


def best_runs(days: np.ndarray, calls: np.ndarray, end: int, penalty: float = PENALTY) -> list[tuple[int, float]]:
    """Cut the days from ``days[0]`` up to ``end`` into runs of steady use: each run's first day and its calls a day.

    ``days`` are the days with calls, in order. A run of n days with S calls scores ``S * ln(S / n)``, and every run after the
    first costs ``penalty``. Of equal scores the one with fewer runs holds, then the one that changes earlier. Moving a cut
    through days without calls makes the score best at one of their ends, so only days with calls and the days after them
    are tried.
    """
    cuts = np.union1d(days, days + 1)
    cuts = np.append(cuts[cuts < end], end)
    sums = np.append(0, np.cumsum(calls))[np.searchsorted(days, cuts)]
    n = len(cuts) - 1
    score, runs, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    score[n] = penalty  # the last run is followed by none
    for i in range(n - 1, -1, -1):
        total, length = sums[i + 1 :] - sums[i], cuts[i + 1 :] - cuts[i]
        value = total * np.log(np.maximum(total, 1) / length) + score[i + 1 :] - penalty
        tied = np.flatnonzero(value >= value.max() - 1e-9 * max(1.0, abs(value.max())))
        best = tied[np.argmin(runs[i + 1 :][tied])]
        score[i], runs[i], following[i] = value[best], runs[i + 1 + best] + 1, i + 1 + best
    out, i = [], 0
    while i < n:
        j = following[i]
        out.append((int(cuts[i]), float((sums[j] - sums[i]) / (cuts[j] - cuts[i]))))
        i = j
    return out


def activity_breaks(spark: SparkSession, data_dir: str, penalty: float = PENALTY) -> DataFrame:
    """The days on which the use of a contract jumps to a new level or drops off, with calls a day before and after.

    A contract's series has at most one entry a day, so it fits into one row. Contracts with too few calls for any change to
    be worth its penalty are left out before their series are gathered.
    """
    daily = daily_destination_activity(spark, data_dir).select("destination_contract", "block_date", "interaction_count")
    last = daily.agg(F.max("block_date")).first()[0]
    if last is None:
        last = _EPOCH
    series = daily.groupBy("destination_contract").agg(
        F.array_sort(F.collect_list(F.struct(F.unix_date("block_date").alias("day"), F.col("interaction_count").alias("n")))).alias("days"),
        F.sum("interaction_count").alias("calls"), F.min("block_date").alias("first"))
    worth_it = F.col("calls") * F.log(F.datediff(F.lit(last), "first") + 1) > penalty
    end = (last - _EPOCH).days + 1

    @F.pandas_udf("array<struct<day:int,before:double,after:double>>")
    def changes(days: pd.Series) -> pd.Series:
        found = []
        for row in days:
            runs = best_runs(np.array([d["day"] for d in row]), np.array([d["n"] for d in row]), end, penalty)
            found.append([{"day": b[0], "before": a[1], "after": b[1]} for a, b in zip(runs, runs[1:], strict=False)])
        return pd.Series(found)

    return series.filter(worth_it).select("destination_contract", F.inline(changes("days"))).select(
        "destination_contract", F.date_from_unix_date("day").alias("break_date"), F.col("before").alias("calls_per_day_before"),
        F.col("after").alias("calls_per_day_after"))
