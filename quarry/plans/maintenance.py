"""Warehouse upkeep: clean fact versions, checked publication, loads with quarantine, integrity
checks, surrogate keys and incremental totals.

Parquet tables carry no constraints, identity columns or transactions, so each of those
guarantees is a job here: constraint checks are aggregates and anti joins that return their
findings as rows, publication writes a new version and switches to it only after checks on
what was written, and stored totals take signed batches instead of being recomputed.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import date_key_year, text_key
from quarry.operators.lookups import DEFAULT_BROADCAST_ROWS, bounded_broadcast, skew_split_join
from quarry.operators.keys import assign_surrogate_keys, current_max_key
from quarry.operators.quality import column_rule_violations, duplicate_keys, orphans, union_all
from quarry.operators.totals import refresh_totals, signed_delta
from quarry.operators.versions import Separated, keys_stored_again, latest_revision, repeated_keys
from quarry.plans import warehouse as W
from quarry.session import fresh_workspace, workspace, written
from quarry.sources.store import CheckFailed, VersionedTable
from quarry.sources.tables import COLUMN_RULES, Tables

SALES_LINE = ["sales_order_number", "sales_order_line_number"]


# ---------------------------------------------------------------- clean fact and publication


def current_sales_lines(sales: DataFrame) -> Separated:
    """One row per order line at its highest revision; identical copies count once.

    Lines with two different rows at the highest revision are left out and returned in
    ``conflicts``.
    """
    return latest_revision(sales, SALES_LINE, "revision_number")


PUBLISHED_COLUMNS = [
    "product_key",
    "order_date_key",
    "customer_key",
    "currency_key",
    "sales_order_number",
    "sales_order_line_number",
    "revision_number",
    "order_quantity",
    "extended_amount",
    "sales_amount",
    "order_date",
]


def publish_checked(table: VersionedTable, candidate: DataFrame, key: list[str]) -> DataFrame:
    """Write ``candidate`` as a new version; make it current only if its checks pass.

    The candidate's row count is observed while it is written, so the input is read once.
    Checks on the written version: the key is unique and the row count equals the
    candidate's. On failure the previous version stays current and ``CheckFailed`` is raised.
    Returns the published version read back.
    """
    seen = Observation("candidate")
    path = table.write_candidate(candidate.observe(seen, F.count(F.lit(1)).alias("rows")))
    expected_rows = seen.get["rows"]
    published = table.spark.read.parquet(path)
    stats = published.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct(*key)).alias("keys"),
    ).first()
    failures = []
    if stats["rows"] != stats["keys"]:
        failures.append(f"key {key} not unique: {stats['rows']} rows, {stats['keys']} keys")
    if stats["rows"] != expected_rows:
        failures.append(f"wrote {stats['rows']} rows, candidate had {expected_rows}")
    if failures:
        raise CheckFailed("; ".join(failures))
    table.commit(path, row_count=stats["rows"])
    return table.spark.read.parquet(path)


def retained_sales_versions(table: VersionedTable, keep: int = 3) -> DataFrame:
    """Remove all but the ``keep`` newest versions of the published sales fact; describe those that stay.

    One row for each version that can still be read: its number, order year, lines, exact sales
    amount and whether it is current. The figures are read from the version's own files. ``order_year``
    is the first one of its lines.
    """
    table.retain(keep)
    versions = table.versions()
    described = [
        table.spark.read.parquet(v.path).agg(
            F.lit(v.version).cast("int").alias("version"),
            F.min(date_key_year("order_date_key")).alias("order_year"),
            F.count(F.lit(1)).alias("line_count"),
            F.coalesce(F.sum("sales_amount"), F.lit(0)).cast("decimal(19,4)").alias("sales_amount"),
            F.lit(v is versions[-1]).alias("is_current"),
        )
        for v in versions
    ]
    schema = "version int, order_year int, line_count bigint, sales_amount decimal(19,4), is_current boolean"
    return union_all(described) if described else table.spark.createDataFrame([], schema)


# ---------------------------------------------------------------- integrity checks


def unique_key_violations(t: Tables) -> DataFrame:
    """Every declared primary or unique key value held by two or more stored rows."""
    checks = [
        (t.internet_sales, "internet_sales", "sales_line", SALES_LINE),
        (t.dim_customer, "dim_customer", "customer_key", ["customer_key"]),
        (t.dim_customer, "dim_customer", "alternate_key", ["customer_alternate_key"]),
        (t.dim_product, "dim_product", "product_key", ["product_key"]),
        (t.dim_product, "dim_product", "version", ["product_alternate_key", "start_date"]),
        (t.policy_version, "policy_version", "version", [text_key("cert_nbr"), "seq_nbr"]),
        (t.insured_master, "insured_master", "insrd_id", ["insrd_id"]),
    ]
    return union_all([duplicate_keys(df, table, name, cols) for df, table, name, cols in checks])


def foreign_key_violations(t: Tables) -> DataFrame:
    """Child values with no parent row, per declared or implied reference."""
    refs = [
        (t.internet_sales, "internet_sales", "sales_product", "product_key", t.dim_product, "product_key"),
        (t.internet_sales, "internet_sales", "sales_customer", "customer_key", t.dim_customer, "customer_key"),
        (t.policy_insured_detail, "policy_insured_detail", "insured_person", "insrd_id", t.insured_master, "insrd_id"),
        (t.policy_dependant_detail, "policy_dependant_detail", "dependant_person", "dpd_insrd_id", t.insured_master, "insrd_id"),
        (t.policy_dependant_detail, "policy_dependant_detail", "dependant_master", "mst_insrd_id", t.insured_master, "insrd_id"),
    ]
    return union_all(
        [
            orphans(child, parent, child_table=table, fk_name=fk, child_col=c, parent_col=p)
            for child, table, fk, c, parent, p in refs
        ]
    )


def column_rule_counts(t: Tables) -> DataFrame:
    """Violations of the declared column rules of the warehouse tables, zero counts included."""
    return union_all([column_rule_violations(getattr(t, name), name, rules) for name, rules in COLUMN_RULES.items()])


# ---------------------------------------------------------------- load with quarantine


class LoadedTable(NamedTuple):
    """Distinct rows of a table, each with the rules it breaks (empty when it loads)."""

    marked: DataFrame

    @property
    def loaded(self) -> DataFrame:
        return self.marked.where(F.size("broken_rules") == 0).drop("broken_rules")

    @property
    def quarantined(self) -> DataFrame:
        return self.marked.where(F.size("broken_rules") > 0)


def _with_rules(distinct: DataFrame, rules: dict[str, object]) -> LoadedTable:
    """Mark distinct rows with the names of the boolean rule columns they break."""
    broken = F.array_compact(F.array(*[F.when(F.col(name), F.lit(name)) for name in rules]))
    return LoadedTable(distinct.withColumns(rules).withColumn("broken_rules", broken).drop(*rules))


def _repeated(df: DataFrame, stored: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``df``, the distinct rows of ``stored``, with boolean ``name``: another row holds the same key value.

    The repeated key values come from a partial aggregate (see ``repeated_keys``) and are
    joined back NULL-safely, since NULL counts as a key value. They are few by nature, so they are
    found first and then brought to the rows; the rows stay where they are.
    """
    found = written(repeated_keys(stored, keys), "repeated_keys")
    dup = found.select(*[F.col(k).alias(f"_dup_{k}") for k in keys]).withColumn(name, F.lit(True))
    dup = bounded_broadcast(dup)
    cond = reduce(lambda a, b: a & b, [df[k].eqNullSafe(dup[f"_dup_{k}"]) for k in keys])
    marked = df.join(dup, cond, "left").drop(*[f"_dup_{k}" for k in keys])
    return marked.withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def _distinct_marked(stored: DataFrame, keys: list[str], name: str) -> DataFrame:
    """The distinct rows of ``stored`` with the boolean ``name`` of ``_repeated``.

    Copies of a row share its key, so a row whose key is stored once is distinct as it stands and isn't
    shuffled. Only the rows of the other keys are compared, unless there are too many such keys.
    """
    several = written(keys_stored_again(stored, keys, name), "keys_stored_again")
    if several.limit(DEFAULT_BROADCAST_ROWS + 1).count() > DEFAULT_BROADCAST_ROWS:
        return _repeated(stored.distinct(), stored, keys, name)
    several = F.broadcast(several.withColumnsRenamed({k: f"_again_{k}" for k in keys}))
    same_key = reduce(lambda a, b: a & b, [stored[k].eqNullSafe(several[f"_again_{k}"]) for k in keys])
    once = stored.join(several, same_key, "left_anti").withColumn(name, F.lit(False))
    return once.unionByName(stored.join(several, same_key).select(*stored.columns, name).distinct())


def load_sales(sales: DataFrame, product: DataFrame, customer: DataFrame) -> LoadedTable:
    """Distinct sales rows, quarantining repeated lines and unknown products or customers.

    Lines and customers are checked by key, and only the few keys that fail meet the rows.
    """
    d = _distinct_marked(sales, SALES_LINE, "duplicate_sales_line")
    products = product.select("product_key").distinct().withColumn("_known_product", F.lit(True))
    products = bounded_broadcast(products, W.PRODUCT_BROADCAST_ROWS)
    strangers = sales.select("customer_key").distinct().join(customer.select("customer_key"), "customer_key", "left_anti")
    strangers = bounded_broadcast(written(strangers, "unknown_customers").withColumn("_no_customer", F.lit(True)))
    d = skew_split_join(d.join(products, "product_key", "left"), strangers, "customer_key", "left", hot=W.hot_customers(sales))
    d = d.withColumns(
        {
            "unknown_product": F.col("_known_product").isNull(),
            "unknown_customer": F.col("customer_key").isNull() | F.col("_no_customer").isNotNull(),
        }
    ).drop("_known_product", "_no_customer")
    out = _with_rules(
        d,
        {name: F.col(name) for name in ("duplicate_sales_line", "unknown_product", "unknown_customer")},
    )
    return LoadedTable(out.marked.select(*sales.columns, "broken_rules"))


def load_customers(customer: DataFrame) -> LoadedTable:
    d = customer.distinct()
    d = _repeated(d, customer, ["customer_key"], "duplicate_customer_key")
    d = _repeated(d, customer, ["customer_alternate_key"], "duplicate_alternate_key")
    out = _with_rules(d, {n: F.col(n) for n in ("duplicate_customer_key", "duplicate_alternate_key")})
    return LoadedTable(out.marked.select(*customer.columns, "broken_rules"))


def load_products(product: DataFrame) -> LoadedTable:
    d = product.distinct()
    d = _repeated(d, product, ["product_key"], "duplicate_product_key")
    d = _repeated(d, product, ["product_alternate_key", "start_date"], "duplicate_version")
    out = _with_rules(d, {n: F.col(n) for n in ("duplicate_product_key", "duplicate_version")})
    return LoadedTable(out.marked.select(*product.columns, "broken_rules"))


def load_warehouse(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Load the fact and dimensions, write loaded and quarantined rows, register views.

    Returns one row per table: rows read, distinct rows, rows quarantined, rows loaded (counted
    from what was written). The loaded tables are registered under their table names, the
    mining marts over them under theirs, and the scalar functions for SQL.
    """
    sales, customer, product = t.internet_sales, t.dim_customer, t.dim_product
    loads = {
        "internet_sales": (sales, load_sales(sales, product, customer)),
        "dim_customer": (customer, load_customers(customer)),
        "dim_product": (product, load_products(product)),
    }
    summaries = []
    loaded_views = {}
    for name, (raw, load) in loads.items():
        # One pass writes every distinct row once, in an outcome=loaded or outcome=quarantined
        # folder; the two tables are then read back by partition.
        base = f"{folder.rstrip('/')}/{name}"
        outcome = F.when(F.size("broken_rules") == 0, "loaded").otherwise("quarantined")
        load.marked.withColumn("outcome", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(base)
        stored = spark.read.schema(load.marked.schema.add("outcome", "string")).parquet(base)
        loaded = stored.where(F.col("outcome") == "loaded").drop("outcome", "broken_rules")
        quarantined = stored.where(F.col("outcome") == "quarantined").drop("outcome")
        loaded_views[name] = loaded
        kinds = (
            raw.select(F.lit("read").alias("kind"))
            .unionByName(quarantined.select(F.lit("quarantined").alias("kind")))
            .unionByName(loaded.select(F.lit("loaded").alias("kind")))
        )
        counts = kinds.agg(
            F.count_if(F.col("kind") == "read").alias("rows_read"),
            F.count_if(F.col("kind") == "quarantined").alias("rows_quarantined"),
            F.count_if(F.col("kind") == "loaded").alias("rows_loaded"),
        )
        summaries.append(
            counts.select(
                F.lit(name).alias("table_name"),
                F.col("rows_read").cast("bigint"),
                (F.col("rows_quarantined") + F.col("rows_loaded")).cast("bigint").alias("distinct_rows"),
                F.col("rows_quarantined").cast("bigint"),
                F.col("rows_loaded").cast("bigint"),
            )
        )
    W.register_views(spark, loaded_views["internet_sales"], loaded_views["dim_product"], loaded_views["dim_customer"])
    return union_all(summaries)


# ---------------------------------------------------------------- surrogate keys and totals


def new_customer_keys(existing: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Keys for newly arrived customers, continuing from the largest existing key.

    Ordered by alternate key, then the row's own key, as an identity column would number
    them on insert.
    """
    start = current_max_key(existing, "customer_key")
    keyed = assign_surrogate_keys(
        new_rows.select("customer_key", "customer_alternate_key"),
        ["customer_alternate_key", "customer_key"],
        start_after=start,
    )
    return keyed.select("customer_key", "customer_alternate_key", "new_key")


def append_with_keys(existing: DataFrame, new_rows: DataFrame, folder: str) -> DataFrame:
    """Append ``new_rows`` to the dimension at ``folder`` with keys that are never reused."""
    keys = new_customer_keys(existing, new_rows)
    appended = new_rows.join(keys.select("customer_key", "new_key"), "customer_key").withColumn(
        "customer_key", F.col("new_key")
    ).drop("new_key")
    appended.select(*existing.columns).write.mode("append").parquet(folder)
    return keys


def refresh_sales_totals(
    table: VersionedTable,
    inserts: DataFrame | None,
    deletes: DataFrame | None,
    *,
    batch_id: int,
) -> DataFrame:
    """Apply a signed batch of inserted and deleted fact rows to the stored totals.

    The batch is aggregated first, merged with the current totals and published as a new
    version; groups whose count reaches zero disappear. A batch id already applied changes
    nothing. The previous totals stay readable until the new version is committed.
    """
    if not table.has_batch(batch_id):
        delta = signed_delta(
            inserts, deletes, W.TOTAL_KEYS, W.TOTAL_MEASURES, exact_floats=["total_discount_amount"]
        )
        delta = delta.select(*W.TOTAL_KEYS, *[F.col(m).cast(t).alias(m) for m, t in W.TOTAL_STORED_TYPES.items()], "record_count")
        current = table.read()
        if current is None:
            current = delta.limit(0)
        refreshed = refresh_totals(current, delta, W.TOTAL_KEYS, W.TOTAL_STORED_TYPES)
        table.publish(refreshed.sortWithinPartitions(*W.TOTAL_KEYS), batch_id=batch_id)
    return W.totals_view(table.read())


# ---------------------------------------------------------------- jobs over a data folder


def sales_lines_current_job(spark: SparkSession, root: str) -> DataFrame:
    return current_sales_lines(Tables(spark, root).internet_sales).rows


def sales_line_conflicts_job(spark: SparkSession, root: str) -> DataFrame:
    """Order lines with two different rows at their highest revision (all such rows)."""
    return current_sales_lines(Tables(spark, root).internet_sales).conflicts


def publish_checked_sales_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Publish the clean sales fact as a new checked version; return the current version.

    ``folder`` holds the versions. It defaults to a folder under the shared checkpoint folder
    named after the source folder, so successive runs over the same source publish successive
    versions of one table.
    """
    source_id = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:12]
    table = VersionedTable(spark, folder or workspace(spark, "published", "sales_lines", source_id))
    candidate = current_sales_lines(Tables(spark, root).internet_sales).rows
    return publish_checked(table, candidate, SALES_LINE).select(*PUBLISHED_COLUMNS)


def warehouse_load_job(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return load_warehouse(spark, Tables(spark, root), folder or fresh_workspace(spark, "warehouse"))


def check_unique_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return unique_key_violations(Tables(spark, root))


def check_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return foreign_key_violations(Tables(spark, root))


def check_column_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return column_rule_counts(Tables(spark, root))
