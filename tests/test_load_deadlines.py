"""Alerts for landings not loaded in time, on made-up landings and attempts streamed with restarts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from feedwash.streaming.feed_streams import StreamPaths
from feedwash.streaming.load_deadlines import stream_missed_deadlines

LANDINGS = "file_id bigint, source_file string, landed_at timestamp_ntz"
ATTEMPTS = "file_id bigint, status string, finished_at timestamp_ntz"
START = dt.datetime(2022, 3, 26, 20, 0, 0)  # clocks change in many zones the night after


def _at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def _stream(spark, parts):
    """Alerts after each part of (landings, attempts), with a restart between parts."""
    base = tempfile.mkdtemp(prefix="deadlines-")
    folders, out = (os.path.join(base, "landings"), os.path.join(base, "attempts")), StreamPaths(os.path.join(base, "out"), os.path.join(base, "progress"))
    seen = []
    for rows in parts:
        for folder, schema, part in zip(folders, (LANDINGS, ATTEMPTS), rows, strict=True):
            spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(folder)
        streams = (spark.readStream.schema(schema).parquet(folder) for folder, schema in zip(folders, (LANDINGS, ATTEMPTS), strict=True))
        query = stream_missed_deadlines(*streams, out, available_now=True)
        query.awaitTermination()
        assert query.exception() is None
        seen.append(sorted(tuple(r) for r in spark.read.parquet(out.output).collect()))
    return seen


def test_each_missed_deadline_is_reported_once(spark):
    first = (
        [(1, "on-time.csv", _at(0)), (2, "late.csv", _at(0)), (3, "failed.csv", _at(0)), (4, "at-deadline.csv", _at(0)), (5, "never.csv", _at(1))],
        [(1, "success", _at(2)), (3, "failed", _at(3)), (3, "running", None), (4, "success", _at(24))],
    )
    second = ([(6, "new.csv", _at(30)), (6, "new.csv", _at(30)), (5, "never.csv", _at(30))], [(2, "success", _at(25)), (6, "success", _at(29.5))])
    third = ([(7, "open.csv", _at(60))], [(7, "success", _at(61)), (9, "success", _at(62))])
    alerts = _stream(spark, [first, second, third])
    day = dt.timedelta(hours=24)
    late = [(i, f, _at(h), _at(h) + day) for i, f, h in ((2, "late.csv", 0), (3, "failed.csv", 0), (5, "never.csv", 1))]
    assert alerts == [[], late, [*late, (5, "never.csv", _at(30), _at(54))]]


def test_alerts_match_brute_force_across_restarts(spark):
    rng = random.Random(8)
    landings = sorted(((i, f"f{i}.csv", _at(rng.randint(0, 300))) for i in range(60)), key=lambda r: r[2])
    attempts = [(i, rng.choice(["success", "success", "failed"]), at + dt.timedelta(hours=rng.randint(1, 60))) for i, _, at in landings for _ in range(rng.randint(0, 2))]
    attempts.sort(key=lambda r: r[2])
    cuts = [_at(h) for h in (0, 90, 200, 1000)]
    parts = [[[r for r in rows if a <= r[2] < b] for rows in (landings, attempts)] for a, b in zip(cuts, cuts[1:], strict=False)]
    passed = min(landings[-1][2], attempts[-1][2])
    day = dt.timedelta(hours=24)
    on_time = {i for i, _, at in landings if any(j == i and s == "success" and done <= at + day for j, s, done in attempts)}
    expected = sorted((i, f, at, at + day) for i, f, at in landings if i not in on_time and at + day < passed)
    assert _stream(spark, parts)[-1] == expected and expected
