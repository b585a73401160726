"""Upkeep jobs: clean fact, checked publication, loads, integrity checks, keys and totals."""

from __future__ import annotations

import pytest

from quarry.operators.keys import assign_surrogate_keys
from quarry.plans import maintenance as M
from quarry.plans import reference_sql
from quarry.session import fresh_workspace
from quarry.sources.tables import Tables
from tests.conftest import data_dir
from tests.oracle import assert_same, duck_connection

JOBS = {
    "sales_lines_current": M.sales_lines_current_job,
    "check_unique_keys": M.check_unique_keys_job,
    "check_foreign_keys": M.check_foreign_keys_job,
    "check_column_rules": M.check_column_rules_job,
    "warehouse_load": M.warehouse_load_job,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_publish_matches_sql(spark, scale):
    root = data_dir(scale)
    folder = fresh_workspace(spark, "test_publish")
    out = M.publish_checked_sales_job(spark, root, folder)
    assert_same(out, duck_connection(root), reference_sql("publish_checked_sales"))


@pytest.mark.parametrize("most", [0, 1000])
def test_loaded_sales_equal_a_check_in_python(spark, sf0001, monkeypatch, most):
    """Repeated rows and keys, with NULLs in the keys, whether or not the repeated keys are few."""
    monkeypatch.setattr(M, "DEFAULT_BROADCAST_ROWS", most)
    t = Tables(spark, sf0001)
    # Made-up order lines: (order, line, product, customer, quantity).
    lines = [("A", 1, 1, 1, 1), ("A", 1, 1, 1, 1), ("A", 2, 1, 1, 1), ("A", 2, 1, 1, 2), (None, 1, 1, 9, 1), (None, 1, 1, 9, 1)]
    lines += [(None, 2, 9, 1, 1), (None, 2, 9, None, 1), ("B", None, 1, None, 1), ("B", 1, None, 1, 1)]
    columns = ["sales_order_number", "sales_order_line_number", "product_key", "customer_key", "order_quantity"]
    sales = spark.createDataFrame([dict(zip(columns, x)) for x in lines], t.internet_sales.schema)
    one = {"product": spark.createDataFrame([(1,)], "product_key bigint"), "customer": spark.createDataFrame([(1,)], "customer_key bigint")}
    found = M.load_sales(sales, **one).marked.select(*columns, "broken_rules").collect()
    expected = []
    for row in set(lines):
        same_key = len({x for x in lines if x[:2] == row[:2]}) > 1
        rules = {"duplicate_sales_line": same_key, "unknown_product": row[2] != 1, "unknown_customer": row[3] != 1}
        expected.append((*row, [name for name, broken in rules.items() if broken]))
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_latest_revision_reports_conflicts(spark):
    # Made-up order lines: line 1 has a revision 2; line 2 has two different rows at revision 1.
    rows = [("SO1", 1, 1, 10), ("SO1", 1, 2, 11), ("SO1", 1, 2, 11), ("SO1", 2, 1, 5), ("SO1", 2, 1, 6)]
    df = spark.createDataFrame(rows, "sales_order_number string, sales_order_line_number int, revision_number int, q int")
    res = M.current_sales_lines(df)
    assert [tuple(r) for r in res.rows.collect()] == [("SO1", 1, 2, 11)]
    assert sorted(r.q for r in res.conflicts.collect()) == [5, 6]


def test_surrogate_keys_continue_without_gaps(spark):
    rows = [(k, f"AW{(k * 7919) % 1000:05d}") for k in range(1, 400)]
    df = spark.createDataFrame(rows, "customer_key long, customer_alternate_key string")
    keyed = assign_surrogate_keys(df, ["customer_alternate_key", "customer_key"], start_after=1000, partitions=5)
    got = sorted((r.customer_alternate_key, r.customer_key, r.new_key) for r in keyed.collect())
    assert [g[2] for g in got] == list(range(1001, 1400))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_conflicts_match_sql(spark, scale):
    root = data_dir(scale)
    assert_same(M.sales_line_conflicts_job(spark, root), duck_connection(root), reference_sql("sales_line_conflicts"))


def test_composite_and_self_references(spark):
    from quarry.operators.quality import composite_orphans

    # Made-up sales lines and sales reasons keyed by (order, line), and an employee hierarchy.
    lines = spark.createDataFrame([("SO1", 1), ("SO1", 2)], "sales_order_number string, sales_order_line_number int")
    reasons = spark.createDataFrame(
        [("SO1", 1, 5), ("SO1", 3, 5), ("SO1", 3, 6), ("SO2", None, 5)],
        "sales_order_number string, sales_order_line_number int, sales_reason_key int",
    )
    found = composite_orphans(
        reasons, lines, child_table="fact_sales_reason", fk_name="reason_line",
        child_cols=SALES_KEY, parent_cols=SALES_KEY,
    ).collect()
    assert [(list(r.orphan_value), r.row_count) for r in found] == [(["SO1", "3"], 2)]
    staff = spark.createDataFrame([(1, None), (2, 1), (3, 9)], "employee_key int, parent_employee_key int")
    boss = composite_orphans(
        staff, staff, child_table="dim_employee", fk_name="manager",
        child_cols=["parent_employee_key"], parent_cols=["employee_key"],
    ).collect()
    assert [(list(r.orphan_value), r.row_count) for r in boss] == [(["9"], 1)]


SALES_KEY = ["sales_order_number", "sales_order_line_number"]
