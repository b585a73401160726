"""Warehouse marts against their plain-SQL statements, on regular and deliberately dirty data."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions import expressions as X
from quarry.plans import warehouse as W

JOBS = {
    "sales_mining_base": W.sales_mining_base_job,
    "target_mail": W.target_mail_job,
    "model_region_series": W.model_region_series_job,
    "basket_orders": W.basket_orders_job,
    "basket_line_items": W.basket_line_items_job,
    "category_region_monthly_sales": W.category_region_monthly_sales_job,
    "customer_sales_summary": W.customer_sales_summary_job,
    "bike_buyer_rates": W.bike_buyer_rates_job,
    "sales_totals": W.sales_totals_job,
    "territory_geography": W.territory_geography_job,
    "customer_demographics": W.customer_demographics_job,
    "order_period_calendar": W.order_period_calendar_job,
    "order_ship_earliest": W.order_ship_earliest_job,
    "customer_first_sale": W.customer_first_sale_job,
    "sale_product_version": W.sale_product_version_job,
    "sale_product_started_or_open": W.sale_product_started_or_open_job,
}


def test_series_row_counts_are_stable_across_partitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = W.model_region_series_job(spark, sf001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    b = W.model_region_series_job(spark, sf001).collect()
    assert Counter(map(tuple, a)) == Counter(map(tuple, b))


def test_nested_baskets_hold_every_line(spark, sf001):
    nested = W.basket_orders_nested_job(spark, sf001)
    items = W.basket_line_items_job(spark, sf001)
    orders = W.basket_orders_job(spark, sf001)
    assert nested.count() == orders.count()
    per_order = items.groupBy("order_number").count()
    got = nested.select("order_number", F.size("items").alias("n")).distinct()
    assert got.join(per_order, "order_number").where("n != count").count() == 0


def test_nested_items_sort_null_model_last(spark):
    rows = [("SO1", 2, None), ("SO1", 1, "b"), ("SO1", 2, "a")]
    df = spark.createDataFrame(rows, "order_number string, line_number smallint, model string")
    out = df.groupBy("order_number").agg(
        F.sort_array(F.collect_list(F.struct("line_number", F.col("model").isNull().alias("n"), "model"))).alias("i")
    ).first()["i"]
    assert [(r.line_number, r.model) for r in out] == [(1, "b"), (2, "a"), (2, None)]


def test_age_and_income_edges(spark):
    df = spark.createDataFrame(
        [(dt.date(2000, 2, 29), "2001-02-28"), (dt.date(2000, 2, 29), "2001-03-01")], "b date, a string"
    )
    ages = [r[0] for r in df.select(X.age_years("b", F.col("a").cast("date"))).collect()]
    assert ages == [0, 1]
    inc = spark.createDataFrame([("39999.99",), ("40000",), ("60000",), ("60000.01",), (None,)], "v string")
    bands = [r[0] for r in inc.select(X.income_band(F.col("v").cast("decimal(19,4)"))).collect()]
    assert bands == ["Low", "Moderate", "Moderate", "High", "Moderate"]


def test_product_versions_with_open_bounds_and_missing_dates(spark):
    # Made-up versions of one product: open start, a closed range, open end, and one of another product.
    day = lambda n: dt.datetime(2020, 1, n)
    versions = [(3, "a", None, day(5)), (1, "a", day(5), day(9)), (2, "a", day(7), None), (9, "b", day(1), day(2)), (8, None, None, None)]
    product = spark.createDataFrame(
        versions, "product_key long, product_alternate_key string, start_date timestamp_ntz, end_date timestamp_ntz"
    )
    sales = [("s", i, 1, key, at) for i, (key, at) in enumerate([(3, day(1)), (2, day(5)), (1, day(8)), (1, day(9)), (1, None), (9, day(3)), (7, day(1))])]
    sales = spark.createDataFrame(
        sales, "sales_order_number string, sales_order_line_number int, revision_number int, product_key long, order_date timestamp_ntz"
    )
    found = W.sale_product_version(sales, product).orderBy("sales_order_line_number").collect()
    assert [r.valid_product_key for r in found] == [3, 1, 1, 2, None, None, None]
    found = W.sale_product_started_or_open(sales, product).orderBy("sales_order_line_number").collect()
    assert [r.started_product_key for r in found] == [2, 1, 1, 1, 2, 9, None]


def test_series_label_edges(spark):
    df = spark.createDataFrame([("M200", "Europe"), ("M200", None)], "l string, r string")
    assert [r[0] for r in df.select(X.model_region_label("l", "r")).collect()] == ["M200 Europe", None]


def test_minimum_date_one_sided_nulls(spark):
    d = dt.datetime(2020, 1, 1)
    df = spark.createDataFrame([(None, d), (d, None)], "x timestamp_ntz, y timestamp_ntz")
    assert [r[0] for r in df.select(X.minimum_date("x", "y")).collect()] == [d, None]


def test_two_digit_zero_fill(spark):
    df = spark.createDataFrame([(7,), (12,), (100,), (None,), (-1,)], "n int")
    assert [r[0] for r in df.select(X.two_digit_zero_fill("n")).collect()] == ["07", "12", None, None, None]


def test_mining_base_plan_prunes_and_pushes(spark, sf001):
    plan = W.basket_orders_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "order_date_key" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_views_and_sql_functions(spark, sf001):
    t = W.Tables(spark, sf001)
    names = W.register_views(spark, t.internet_sales, t.dim_product, t.dim_customer)
    assert "sales_mining_base" in names
    n_sql = spark.sql("SELECT count(*) FROM model_region_series").first()[0]
    assert n_sql == W.model_region_series_job(spark, sf001).count()
    row = spark.sql(
        "SELECT two_digit_zero_fill(7), two_digit_zero_fill(100), member_id(42, NULL), member_id(NULL, NULL),"
        " minimum_date(NULL, TIMESTAMP_NTZ'2020-01-01 00:00:00'), income_band(40000), card_date(TIMESTAMP_NTZ'2018-02-05 00:00:00'),"
        " build_date(2022, 3, 25)"
    ).first()
    assert tuple(row) == ("07", None, "00000000042", "00000000000", dt.datetime(2020, 1, 1), "Moderate", "05-FEB-2018",
                          dt.datetime(2022, 3, 25))
