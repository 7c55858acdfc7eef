"""Alerts for landed files that no successful load has taken up in time.

Landings and load attempts are two streams with clocks of their own. Both carry a watermark, and
Spark's common watermark follows the slower one: once it has passed a landing's deadline,
every attempt that could have met the deadline has been seen. A landing waits in the state of
its file id with a timer set to its deadline, and leaves it when it is judged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from feedwash.streaming.feed_streams import StreamPaths

ALERTS = "file_id bigint, source_file string, landed_at timestamp_ntz, deadline timestamp_ntz"
WAITING = "source_files array<string>, landed array<bigint>, loaded bigint"


def _micros(local_time: Column) -> Column:
    """Microseconds of a TIMESTAMP_NTZ, free of any time zone."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), local_time)


def _judge(allowed: int) -> Callable:
    """The state function for landings and successes of one file id; ``allowed`` is in microseconds."""

    def judge(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        source_files, landed, loaded = state.get if state.exists else ([], [], None)
        waiting = list(zip(source_files, landed, strict=True))
        for batch in () if state.hasTimedOut else batches:
            landings = batch[batch["is_landing"]]
            waiting += zip(landings["source_file"], landings["micros"].tolist(), strict=True)
            successes = batch.loc[~batch["is_landing"] & batch["succeeded"], "micros"]
            if len(successes):
                loaded = min(int(successes.min()), loaded if loaded is not None else int(successes.min()))

        seen = state.getCurrentWatermarkMs()  # a millisecond behind the slower stream
        missed = [w for w in waiting if (loaded is None or loaded > w[1] + allowed)]
        overdue = [w for w in missed if (w[1] + allowed) // 1000 <= seen]
        waiting = [w for w in missed if (w[1] + allowed) // 1000 > seen]
        # an early success is kept as long as a landing that it meets may still come in
        ends = [w[1] + allowed for w in waiting] or ([loaded + allowed] if loaded is not None and (loaded + allowed) // 1000 > seen else [])
        if ends:
            state.update(([w[0] for w in waiting], [w[1] for w in waiting], loaded))
            state.setTimeoutTimestamp(max(min(ends) // 1000 - 1, seen + 1))
        elif state.exists:
            state.remove()
        if overdue:
            at = pd.to_datetime([w[1] for w in overdue], unit="us")
            late = pd.DataFrame({"file_id": key[0], "source_file": [w[0] for w in overdue], "landed_at": at})
            yield late.assign(deadline=at + pd.Timedelta(allowed, "us"))

    return judge


def stream_missed_deadlines(
    landings: DataFrame, attempts: DataFrame, alerts: StreamPaths, hours: float = 24.0, available_now: bool = False
) -> StreamingQuery:
    """Write an alert for each landing without a successful attempt within ``hours``, exactly once.

    ``landings`` (``file_id``, ``source_file``, ``landed_at``) must come in the order of ``landed_at`` and
    ``attempts`` (``file_id``, ``status``, ``finished_at``) in that of ``finished_at``. An alert is written
    when both streams have passed its deadline; a later success does not take it back.
    Attempts that never finished tell nothing and are left out. Landings that repeat a file id
    are judged one by one.
    """
    nothing = F.lit(None).cast("string")
    landed = landings.select(
        "file_id", "source_file", _micros(F.col("landed_at")).alias("micros"), F.lit(True).alias("is_landing"), F.lit(False).alias("succeeded")
    )
    finished = attempts.where("finished_at is not null").select(
        "file_id", nothing.alias("source_file"), _micros(F.col("finished_at")).alias("micros"), F.lit(False).alias("is_landing"),
        F.coalesce(F.col("status") == "success", F.lit(False)).alias("succeeded"),
    )
    # rows no later than the watermark are dropped, so it stays a millisecond behind for rows of equal time
    timed = [df.withColumn("at", F.timestamp_micros("micros")).withWatermark("at", "1 millisecond") for df in (landed, finished)]
    judged = timed[0].unionByName(timed[1]).groupBy("file_id").applyInPandasWithState(
        _judge(int(hours * 3_600_000_000)), ALERTS, WAITING, "append", GroupStateTimeout.EventTimeTimeout
    )
    writer = judged.writeStream.format("parquet").option("checkpointLocation", alerts.checkpoint).option("path", alerts.output)
    return (writer.trigger(availableNow=True) if available_now else writer).start()
