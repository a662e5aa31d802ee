"""Follow-ups by the clock: timers in processing time that survive restarts (``transformWithStateInPandas``)."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor, StatefulProcessorHandle, TimerValues

from tidemark.functions.timeexpr import micros
from tidemark.sources.tables import stream_table
from tidemark.streaming import sinks

_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FollowUps(StatefulProcessor):
    """Reports each click when it comes in, and again when its timer fires.

    A group's clicks that came in together share a timer; the state maps its time to their numbers.
    """

    def __init__(self, delay_ms: int):
        self.delay_ms = delay_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.due = handle.getMapState("due", "at long", "click_ids array<long>")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        clicks = [int(i) for frame in rows for i in frame["click_id"]]
        now = timerValues.getCurrentProcessingTimeInMs()
        if clicks:
            at = now + self.delay_ms
            waiting = self.due.getValue((at,))[0] if self.due.containsKey((at,)) else []
            self.due.updateValue((at,), ([*waiting, *clicks],))
            self.handle.registerTimer(at)
        yield self._rows("row", clicks, now)

    def handleExpiredTimer(self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo) -> Iterator[pd.DataFrame]:
        at = expiredTimerInfo.getExpiryTimeInMs()
        clicks = [int(i) for i in self.due.getValue((at,))[0]]
        self.due.removeKey((at,))
        yield self._rows("followup", clicks, timerValues.getCurrentProcessingTimeInMs())

    @staticmethod
    def _rows(kind: str, clicks: list[int], now: int) -> pd.DataFrame:
        return pd.DataFrame({"kind": [kind] * len(clicks), "click_id": pd.Series(clicks, dtype="int64"),
                             "ms": pd.Series([now] * len(clicks), dtype="int64")})


def click_followups_stream(spark: SparkSession, source: str, out: str, checkpoint: str, after: str = "10 seconds", groups: int = 64,
                           trigger: str = "1 second", drain: bool = False, max_files_per_trigger: int | None = None,
                           timeout_s: float | None = None) -> DataFrame:
    """Every click as it comes in and again ``after`` later by the clock, appended to ``<out>/followups``.

    Timers are kept in the checkpoint with the time at which they are due, whether the job runs or not. With ``drain`` the job
    ends by itself once all input is read and no follow-up is pending.
    """
    clicks = stream_table(spark, source, "click_events", max_files_per_trigger).select(
        F.pmod(F.xxhash64("click_id"), F.lit(groups)).alias("part"), "click_id")
    found = clicks.groupBy("part").transformWithStateInPandas(
        FollowUps(micros(after) // 1000), "kind string, click_id long, ms long", outputMode="append", timeMode="ProcessingTime")
    result = found.select("kind", "click_id", F.timestamp_millis("ms").alias("emitted_at"))
    writer = result.writeStream.format("parquet").option("path", f"{out}/followups").option("checkpointLocation", f"{checkpoint}/followups")
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKSDB)  # this kind of state needs it; a query keeps the setting it starts with
    try:
        query = sinks.with_trigger(writer.outputMode("append"), trigger).start()
    finally:
        spark.conf.set(_PROVIDER, before)

    def settled() -> bool:
        """The last batch found no input and left no timer; a first one may only repeat a batch that was cut short."""
        seen = query.recentProgress
        return bool(len(seen) > 1 and seen[-1]["batchId"] > seen[0]["batchId"] and not seen[-1]["numInputRows"]
                    and seen[-1]["stateOperators"] and not seen[-1]["stateOperators"][0]["numRowsTotal"])

    sinks.run([query], timeout_s, settled if drain else None)
    return spark.read.schema(result.schema).parquet(f"{out}/followups")
