"""Histories cut by time, against plain Python over each key's whole history. All rows are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cellsmith.operators.timelines import as_of, carry_last, count_recent, replay_cache
from cellsmith.plans import histories
from oracle import assert_same

START = datetime(2026, 1, 1, tzinfo=timezone.utc)
HOUR = timedelta(hours=1)


def replay(runs):
    """By id, the run whose stored result serves it; runs are (key, id, time, stores)."""
    held, served = {}, {}
    for key, run, time, stores in sorted(runs, key=lambda run: (run[2], run[1])):
        stored = held.get(key)
        served[run] = stored[0] if stored and time - stored[1] <= HOUR else None
        if served[run] is None and stores:
            held[key] = run, time
    return served


def test_cache_replay(spark):
    rng = random.Random(3)
    # A busy key, quiet ones, runs of one instant, and results that end exactly with the hour.
    runs = [(key, 0, START + timedelta(minutes=5 * rng.randrange(4000 if key else 900)), rng.random() < 0.7)
            for key in (0, 0, 0, 0, *range(12)) for _ in range(60)]
    ids = rng.sample(range(10_000), len(runs))
    runs = [(f"k{key}", run, *rest) for run, (key, _, *rest) in zip(ids, runs, strict=True)]
    found = replay_cache(spark.createDataFrame(runs, "key string, id long, time timestamp, stores boolean")).collect()
    assert {row.id: row.served_by for row in found} == replay(runs)
    assert all((row.outcome == "hit") == (row.served_by is not None) for row in found)
    assert replay_cache(spark.createDataFrame([], "key string, id long, time timestamp, stores boolean")).count() == 0


@pytest.fixture(scope="module")
def visits(spark):
    rng = random.Random(4)
    rows = [(rng.choice("aaab"), run, START + timedelta(minutes=30 * rng.randrange(400)), rng.choice([None, 1, 2])) for run in range(300)]
    return rows, spark.createDataFrame(rows, "key string, id long, time timestamp, mark int")


def test_last_values_and_recent_counts(visits):
    rows, frame = visits
    by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[1])):
        by_key[row[0]].append(row)
    last = {row.id: row.last for row in carry_last(frame, "key", "time", ["id"], F.col("mark"), "last").collect()}
    recent = {row.id: row.recent for row in count_recent(frame, "key", "time", "recent").collect()}
    for row in rows:
        own = by_key[row[0]]
        marks = [mark for _, _, _, mark in own[:own.index(row)] if mark is not None]
        assert last[row[1]] == (marks[-1] if marks else None)
        assert recent[row[1]] == sum(timedelta(0) <= row[2] - other[2] <= 24 * HOUR for other in own)


def test_state_in_force(spark, visits):
    rows, frame = visits
    rng = random.Random(5)
    states = [(rng.choice("ac"), START + timedelta(minutes=30 * rng.randrange(400)), number) for number in range(20)]
    given = spark.createDataFrame(states, "key string, since timestamp, number int")
    found = {row.id: row.number for row in as_of(frame, given, "key", "time", "since", ["number"], F.col("number"), "number").collect()}
    for key, run, time, _ in rows:
        held = [(since, number) for owner, since, number in states if owner == key and since <= time]
        assert found[run] == (max(held)[1] if held else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_impact_of_changed_specs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    if not os.path.isdir(root):
        pytest.skip("this folder of tables isn't there")
    assert_same(histories.spec_change_impact(spark, root), histories.SPEC_CHANGE_IMPACT_SQL, root)
