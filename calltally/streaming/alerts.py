"""Alerts, as transactions stream in, when a wallet suddenly calls many contracts that it never called before."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from calltally.functions.binary import hex_lower
from calltally.plans.batches import decoded_calls
from calltally.session import read_parquet_or_empty
from calltally.streaming.common import read_stream

#: State with keyed maps needs this kind of store.
STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
ALERTS = "address binary, alerted_at timestamp_ntz, new_contracts long"
_MICROSECOND = dt.timedelta(microseconds=1)
_EPOCH = dt.datetime(1970, 1, 1)


class NewContracts(StatefulProcessor):
    """Per wallet: the contracts it has called, when it called the latest new ones first, and its last alert.

    Times are microseconds since 1970. A trigger's calls are handled in the order in which they were loaded, so the alerts do
    not depend on how the stream is cut into triggers.
    """

    def __init__(self, least: int, span: dt.timedelta):
        self.least, self.span = least, span // _MICROSECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.known = handle.getMapState("known", "contract binary", "seen boolean")
        self.recent = handle.getListState("recent", "at long")
        self.alerted = handle.getValueState("alerted", "at long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        first: dict[bytes, int] = {}
        for frame in rows:
            for contract, at in zip(map(bytes, frame["contract"]), frame["loaded_micros"].tolist(), strict=True):
                first[contract] = min(at, first.get(contract, at))
        arrivals: dict[int, int] = {}
        for contract, at in first.items():
            if not self.known.containsKey((contract,)):
                self.known.updateValue((contract,), (True,))
                arrivals[at] = arrivals.get(at, 0) + 1
        if not arrivals:
            return
        recent = [at for (at,) in self.recent.get()] if self.recent.exists() else []
        last = self.alerted.get()[0] if self.alerted.exists() else None
        raised = []
        for at in sorted(arrivals):
            recent = [earlier for earlier in recent if earlier > at - self.span] + [at] * arrivals[at]
            if len(recent) >= self.least and (last is None or last <= at - self.span):
                last = at
                raised.append((key[0], _EPOCH + at * _MICROSECOND, len(recent)))
        self.recent.put([(at,) for at in recent])
        if raised:
            self.alerted.update((last,))
            yield pd.DataFrame(raised, columns=["address", "alerted_at", "new_contracts"])

    def close(self) -> None:
        pass


def run_wallet_alerts(spark: SparkSession, system: DataFrame, source_dir: str, root: str, least: int = 10, hours: int = 24,
                      files_per_trigger: int | None = 1, available_now: bool = True):
    """Append an alert to the table under ``root`` whenever a wallet has ``least`` new contracts within ``hours``.

    Reads the wallet_tx files that land in ``source_dir`` in load order; rows loaded at one time must land in one trigger. A
    wallet gets at most one alert in ``hours``. Offsets, state and output are committed together per trigger, so a restarted
    query neither loses nor repeats an alert.
    """
    calls = decoded_calls(read_stream(spark, source_dir, files_per_trigger), system, "address", "loaded_at").select(
        "address", F.unix_micros(F.col("loaded_at").cast("timestamp")).alias("loaded_micros"), F.explode("called").alias("contract"))
    alerts = calls.groupBy("address").transformWithStateInPandas(NewContracts(least, dt.timedelta(hours=hours)), ALERTS, "Append", "None")
    writer = alerts.writeStream.format("parquet").option("path", f"{root}/alerts").option("checkpointLocation", f"{root}/_checkpoint")
    before = spark.conf.get(STORE_SETTING)
    spark.conf.set(STORE_SETTING, STORE)
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        spark.conf.set(STORE_SETTING, before)  # the query keeps the setting that it was started with
    if available_now:
        query.awaitTermination()
    return query


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts raised so far: safe_wallet, alerted_at, new_contracts."""
    schema = spark.createDataFrame([], ALERTS).schema
    return read_parquet_or_empty(spark, f"{root}/alerts", schema).select(hex_lower(F.col("address")).alias("safe_wallet"), "alerted_at", "new_contracts")
