"""Periods of cover against their plain-SQL statement and a day-by-day count."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from quarry.plans import coverage as C
from quarry.plans import reference_sql
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_connection


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale):
    root = data_dir(scale)
    assert assert_same(C.insured_coverage_periods_job(spark, root), duck_connection(root), reference_sql("insured_coverage_periods"))


def test_periods_equal_covered_days(spark):
    """Made-up stretches of five people; every covered day lies in one period, and no other does."""
    rnd, start = random.Random(3), dt.date(2024, 1, 1)
    day = lambda n: start + dt.timedelta(days=n)
    rows = []
    for person in range(5):
        for _ in range(4 * person + 1):
            first = rnd.randint(0, 200)
            length = None if person == 3 and rnd.random() < 0.1 else rnd.randint(0, 15)
            rows.append((person, day(first), None if length is None else day(first + length), rnd.choice("abc")))
    found = C.coverage_periods(spark.createDataFrame(rows + rows[:5], "insured_id long, start date, end date, certificate string"))
    horizon = 400
    for person in range(5):
        own = [r for r in rows if r[0] == person]
        covered = {n for n in range(horizon) for _, s, e, _ in own if s <= day(n) and (e is None or day(n) <= e)}
        periods = sorted((r for r in found.collect() if r.insured_id == person), key=lambda r: r.period_start)
        listed = [n for r in periods for n in range(horizon) if r.period_start <= day(n) and (r.period_end is None or day(n) <= r.period_end)]
        assert listed == sorted(covered)
        assert [r.gap_days for r in periods] == [None] + [(b.period_start - a.period_end).days - 1 for a, b in zip(periods, periods[1:])]
        assert all(r.gap_days is None or r.gap_days > 0 for r in periods)
        for r in periods:
            inside = {c for _, s, _, c in own if s >= r.period_start and (r.period_end is None or s <= r.period_end)}
            assert r.certificate_count == len(inside)
