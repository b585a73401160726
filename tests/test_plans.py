"""Physical plan checks: no Python evaluation, no Cartesian products, filters and pruning at the scan."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.plans import id_cards, maintenance, warehouse
from quarry.sources.tables import Tables


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        warehouse.model_region_series_job,
        warehouse.basket_orders_job,
        warehouse.customer_first_sale_job,
        warehouse.sale_product_version_job,
        id_cards.id_card_insureds_job,
        id_cards.id_cards_job,
        maintenance.check_unique_keys_job,
    ],
)
def test_no_python_or_cartesian(spark, sf001, job):
    plan = _final_plan(job(spark, sf001))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_first_per_key_is_a_partial_aggregate_not_a_window(spark, sf001):
    plan = _final_plan(warehouse.customer_first_sale_job(spark, sf001))
    assert "Window" not in plan and "partial_min" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _final_plan(warehouse.model_region_series_job(spark, sf001))
    sales_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "order_quantity" in line][0]
    assert "tax_amt" not in sales_scan and "carrier_tracking_number" not in sales_scan


def test_skew_split_join_equals_plain_join(spark):
    from quarry.operators.lookups import hot_keys, skew_split_join

    # Made-up fact where key 7 holds about a third of the rows, plus NULL keys and a key without a dimension row.
    fact = spark.range(3000).selectExpr("CASE WHEN id % 3 = 0 THEN 7 WHEN id % 100 = 1 THEN NULL ELSE id % 50 END AS k", "id")
    dim = spark.range(45).selectExpr("id AS k", "concat('name', id) AS name")
    assert 7 in [r.k for r in hot_keys(fact, "k").collect()]
    for how in ("inner", "left", "left_semi", "left_anti"):
        got = Counter(map(tuple, skew_split_join(fact, dim, "k", how).collect()))
        want = Counter(map(tuple, fact.join(dim, "k", how).collect()))
        assert got == want, how


@pytest.mark.parametrize("job", [warehouse.sale_product_version_job, warehouse.sale_product_started_or_open_job])
def test_version_lookup_shuffles_no_fact(spark, sf001, job):
    """Only the product lists are exchanged; sales lines choose their version where they are read."""
    plan = _final_plan(job(spark, sf001)).split("== Initial Plan ==")[0]
    sales_scan = next(i for i, line in enumerate(plan.splitlines()) if "FileScan parquet" in line and "sales_order_number" in line)
    above = "\n".join(plan.splitlines()[:sales_scan]).split("BroadcastExchange")[0]
    assert "Exchange" not in above and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [warehouse.basket_line_items, warehouse.basket_orders, warehouse.mining_base, warehouse.category_region_monthly_sales])
def test_marts_with_a_customer_that_holds_a_third_of_the_lines(spark, sf001, job, monkeypatch):
    t = warehouse.Tables(spark, sf001)
    hot = F.when(F.pmod(F.xxhash64("sales_order_number"), F.lit(3)) == 0, 7).otherwise(F.col("customer_key"))
    sales = t.internet_sales.withColumn("customer_key", hot.cast("bigint"))
    assert 7 in warehouse.hot_customers(sales)
    split = Counter(map(str, job(sales, t.dim_product, t.dim_customer).collect()))
    monkeypatch.setattr(warehouse, "hot_customers", lambda _: [])
    assert split == Counter(map(str, job(sales, t.dim_product, t.dim_customer).collect())) and split


@pytest.fixture
def large_tables(spark):
    """Plans as for tables that are too large to be broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_finished_cards_are_not_shuffled(spark, sf0001, large_tables):
    t = Tables(spark, sf0001)
    plan = _final_plan(id_cards.cards_and_rejects(t.id_card_request, t).rows)
    assert "SortMergeJoin" in plan and not re.search(r"hashpartitioning\([^)]*insured_party_id", plan)


def test_sales_are_loaded_without_shuffling_them_for_joins(spark, sf0001, large_tables):
    t = Tables(spark, sf0001)
    plan = _final_plan(maintenance.load_sales(t.internet_sales, t.dim_product, t.dim_customer).marked)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
