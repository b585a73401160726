"""Basket rules, buyer scores and forecasts, against brute force, SQL and simple baselines."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators.association import association_rules, least_count
from quarry.operators.forecast import forecast_months
from quarry.operators.propensity import cross_fitted_probability
from quarry.operators.sequences import cluster_sequences
from quarry.plans import mining as M
from quarry.plans import reference_sql
from quarry.plans import warehouse as W
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_connection


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_basket_rules_match_sql(spark, scale):
    root = data_dir(scale)
    assert assert_same(M.model_basket_rules_job(spark, root), duck_connection(root), reference_sql("model_basket_rules"))


def brute_force_rules(baskets, min_support, min_confidence):
    n, items = len(baskets), sorted({i for b in baskets for i in b})
    count = {
        s: sum(set(s) <= set(b) for b in baskets) for size in range(1, len(items) + 1) for s in itertools.combinations(items, size)
    }
    rules = {}
    for s in count:
        for c in s if len(s) > 1 and count[s] >= 2 and count[s] / n >= min_support else ():
            a = tuple(i for i in s if i != c)
            if count[s] / count[a] >= min_confidence:
                rules[a, c] = (count[s], count[s] / n, count[s] / count[a], count[s] / count[a] / (count[(c,)] / n))
    return rules


def test_basket_rules_equal_brute_force(spark):
    # Made-up baskets over seven items, with accents, a comma and two items that differ in case.
    rng = np.random.default_rng(5)
    items = ["a", "B", "b", "é", "z,1", "Z", "~"]
    baskets = [[i for i, p in zip(items, (0.9, 0.5, 0.5, 0.4, 0.3, 0.2, 0.05)) if rng.random() < p] or ["a"] for _ in range(60)]
    df = spark.createDataFrame([(b,) for b in baskets], "items array<string>")
    for min_support, min_confidence in [(0.0, 0.0), (0.1, 0.5), (7 / 60, 0.3)]:
        rules = association_rules(df, min_support=min_support, min_confidence=min_confidence).collect()
        found = {(tuple(r.antecedent), r.consequent): tuple(r)[2:] for r in rules}
        assert len(rules) == len(found) and found == brute_force_rules(baskets, min_support, min_confidence)
    assert association_rules(df.limit(0), min_support=0.1, min_confidence=0.1).count() == 0


def test_sequence_clusters_hold_their_laws(spark, sf001):
    """Log-probabilities follow from the returned clusters, and hardly any order fits another one better."""
    lines = {}
    for r in W.basket_line_items_job(spark, sf001).distinct().orderBy("line_number", "model").collect():
        lines.setdefault(r.order_number, []).append(r.model)
    found = {r.order_number: r for r in M.basket_sequence_clusters_job(spark, sf001).collect()}
    assert found.keys() == lines.keys() and {r.cluster for r in found.values()} <= {*range(1, 11)}
    n_models, pairs, totals = len({m for items in lines.values() for m in items}), Counter(), Counter()
    steps = {order: [*zip([None, *items], items)] for order, items in lines.items()}
    for order, of_order in steps.items():
        for a, b in of_order:
            pairs[found[order].cluster, a, b] += 1
            totals[found[order].cluster, a] += 1

    def log_probability(order, c):
        return sum(math.log((pairs[c, a, b] + 1) / (totals[c, a] + n_models)) for a, b in steps[order])

    best = 0
    for order, r in found.items():
        own = log_probability(order, r.cluster)
        assert math.isclose(own, r.log_probability, rel_tol=1e-9)
        best += all(own >= log_probability(order, c) - 1e-9 for c in range(1, 11))
    assert best >= 0.99 * len(found)


def test_sequences_of_two_kinds_part(spark):
    """Made-up sequences that run down an alphabet, or up it from its first letter, end up in two clusters."""
    rng, items = np.random.default_rng(6), "abcdefghij"
    rows = []
    for i in range(400):
        start = int(rng.integers(0, 6))
        rows.append((i, [*items[: start + 4]] if i % 2 else [*items[start : start + 5]][::-1]))
    found = cluster_sequences(spark.createDataFrame(rows, "id long, items array<string>"), "id", 2).collect()
    assert len(found) == 400
    kinds = Counter((r.id % 2, r.cluster) for r in found)
    assert max(kinds[0, 1] + kinds[1, 2], kinds[0, 2] + kinds[1, 1]) > 390
    assert cluster_sequences(spark.createDataFrame([], "id long, items array<string>"), "id", 2).count() == 0


def test_least_count_is_exact():
    for n in (1, 3, 200, 1400, 9102, 10**9):
        for share in (0.0, 0.005, 0.1, 1 / 3, 1.0):
            m = least_count(share, n, 2)
            assert m / n >= share and (m == 2 or (m - 1) / n < share)


def test_scores_cover_all_customers_within_the_error_bound(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/dim_customer.parquet")
    scores = M.bike_buyer_scores_job(spark, sf001).toPandas()
    assert len(scores) == customers.count() and scores.customer_key.is_unique
    assert scores.buy_probability.between(0, 1).all()
    known = scores.dropna()
    flags = W.target_mail_job(spark, sf001).select("customer_key", "bike_buyer").toPandas()
    assert dict(zip(known.customer_key, known.bike_buyer)) == dict(zip(flags.customer_key, flags.bike_buyer))
    share = known.bike_buyer.mean()
    assert ((known.buy_probability - known.bike_buyer) ** 2).mean() <= share * (1 - share) + 0.02


def test_probability_learns_from_others_only(spark):
    # Made-up people: those with a car mostly buy, some attributes and labels are missing.
    rng = np.random.default_rng(1)
    people = []
    for i in range(3000):
        car = [None, "yes", "no"][rng.integers(3)]
        buys = int(rng.random() < {"yes": 0.9, "no": 0.1, None: 0.5}[car])
        people.append((i, car, buys if i % 7 else None))
    flipped = [(i, car, 1 - buys if i == 8 else buys) for i, car, buys in people]
    schema = "id long, car string, buys int"
    first, second = (
        {r.id: r.probability for r in cross_fitted_probability(spark.createDataFrame(rows, schema), "id", "buys", {"car": F.col("car")}).collect()}
        for rows in (people, flipped)
    )
    assert len(first) == 3000 and first[8] == pytest.approx(second[8], abs=1e-9)
    assert first != second
    assert all(first[i] > 0.75 if car == "yes" else first[i] < 0.25 for i, car, _ in people if car)
    one_sided = spark.createDataFrame([(i, "yes", 1) for i in range(50)] + [(99, None, None)], schema)
    assert all(0.9 < r.probability < 1 for r in cross_fitted_probability(one_sided, "id", "buys", {"car": F.col("car")}).collect())
    nobody = cross_fitted_probability(one_sided.where("buys IS NULL"), "id", "buys", {"car": F.col("car")})
    assert [r.probability for r in nobody.collect()] == [0.5]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_forecast_rows_and_errors(spark, scale):
    root = data_dir(scale)
    series = W.model_region_series_job(spark, root).toPandas()
    found = M.model_region_forecast_job(spark, root).toPandas()
    month = M.month_number
    last = month(series.time_index.max())
    assert len(found) == 12 * series.model_region.nunique(dropna=False)
    assert (found.time_index == found.calendar_year * 100 + found.month).all()
    assert (found.is_backtest == (month(found.time_index) <= last)).all()
    for measure in ("quantity", "amount"):
        forecast = found[f"forecast_{measure}"]
        assert forecast.notna().all() and (forecast >= 0).all()
        actual = {(r.model_region, month(r.time_index)): float(getattr(r, measure)) for r in series.itertuples()}
        errors = plain_errors = 0.0
        for row, value in zip(found.itertuples(), forecast):
            if row.is_backtest:
                truth = actual.get((row.model_region, month(row.time_index)), 0)
                plain = sum(actual.get((row.model_region, m), 0) for m in range(last - 17, last - 5)) / 12
                errors, plain_errors = errors + abs(value - truth), plain_errors + abs(plain - truth)
        assert errors <= 1.25 * plain_errors


def test_forecast_sees_no_later_month(spark):
    rows = [("a", 202001 + i % 12 + i // 12 * 100, i + 1, 2.0 * i) for i in range(36)] + [(None, 202212, 5, 1.0)]
    df = spark.createDataFrame(rows, "model_region string, time_index int, quantity long, amount double")
    changed = df.withColumn("quantity", F.when(F.col("time_index") > 202206, 999).otherwise(F.col("quantity")))
    first, second = (
        {tuple(r)[:2]: r.forecast_quantity for r in M.model_region_forecast(d).where("is_backtest").collect()} for d in (df, changed)
    )
    assert first == second and len(first) == 12
    assert first[None, 202212] == 0
    assert M.model_region_forecast(df.limit(0)).count() == 0


def test_forecast_follows_trend_and_season():
    months = np.arange(72)
    assert np.allclose(forecast_months(2.0 * months + 5, 6), 2 * np.arange(72, 78) + 5, rtol=0.05)
    wave = 100 + 60 * np.sin(months * np.pi / 6)
    truth = 100 + 60 * np.sin(np.arange(72, 78) * np.pi / 6)
    assert np.abs(forecast_months(wave, 6) - truth).sum() < 0.8 * np.abs(wave[-12:].mean() - truth).sum()
    assert (forecast_months(np.zeros(40), 6) == 0).all() and (forecast_months(np.array([]), 3) == 0).all()
    assert (forecast_months(np.arange(40.0, 0, -1), 12) >= 0).all()
