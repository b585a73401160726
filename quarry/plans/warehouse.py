"""Sales warehouse marts: the mining base and the marts built on it.

The mining base is one row per internet sales line with product category, model, the
customer's region, age and income group, calendar and fiscal dates. The marts derived from
it (mailing features, the model-region series, basket tables, category and customer
summaries) do not materialise the base. They aggregate the sales lines, joined to the small
product dimension, down to one row per customer and grouping key *before* joining the
customer dimension. The customer join is a many-to-one inner join that only filters and adds
attributes, so aggregating first gives the same result. It shuffles far fewer rows and
reduces a customer who holds a large share of the sales to a handful of rows before any
exchange.

Joins and drops follow the warehouse views: a sale needs a product with a subcategory and a
category, and a customer with a geography and a sales territory. The region is the
customer's territory group, not the sale's own territory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import (
    age_years,
    build_date,
    date_key_month,
    date_key_year,
    fiscal_year,
    income_band,
    minimum_date,
    model_region_label,
    period_index,
    recode,
    two_digit_zero_fill,
)
from quarry.functions.sql import register_sql_functions
from quarry.operators.lookups import (
    bounded_broadcast,
    first_per_key,
    first_version,
    hot_key_list,
    skew_split_join,
    version_lists,
)
from quarry.operators.totals import group_totals
from quarry.sources.store import VersionedTable
from quarry.sources.tables import Tables
from quarry.session import fresh_workspace

AS_OF = dt.date(2025, 2, 28)
FISCAL_YEAR = 2022
BIKES = "Bikes"

# Bike models kept in the monthly series and the label each is reported under: older models
# fold into their successors.
SERIES_MODELS = {
    "Mountain-100": "M200",
    "Mountain-200": "M200",
    "Road-150": "R250",
    "Road-250": "R250",
    "Road-650": "R750",
    "Road-750": "R750",
    "Touring-1000": "T1000",
}

# Largest product dimension that is broadcast; the dimension holds one row per product version.
PRODUCT_BROADCAST_ROWS = 1_000_000


# ---------------------------------------------------------------- building blocks


def sellable_products(product: DataFrame) -> DataFrame:
    """Products that the mining views can use: with subcategory and category; model resolved."""
    return product.where(
        F.col("product_subcategory_key").isNotNull() & F.col("product_category_key").isNotNull()
    ).select(
        "product_key",
        F.col("product_category_name").alias("english_product_category_name"),
        F.coalesce("model_name", "english_product_name").alias("model"),
    )


def located_customers(customer: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers with a geography and a territory, with region, age and income group."""
    return customer.where(
        F.col("geography_key").isNotNull() & F.col("sales_territory_key").isNotNull()
    ).select(
        "customer_key",
        F.col("sales_territory_group").alias("region"),
        age_years("birth_date", as_of).alias("age"),
        income_band("yearly_income").alias("income_group"),
    )


def _sales_with_product(sales: DataFrame, product: DataFrame, columns: list[str | Column]) -> DataFrame:
    """Sales lines joined to sellable products (broadcast behind a row-count check)."""
    products = bounded_broadcast(sellable_products(product), PRODUCT_BROADCAST_ROWS)
    return sales.join(products, "product_key", "inner").select(*columns)


def hot_customers(sales: DataFrame) -> list[int]:
    """Customers that may hold over a hundredth of the sales lines, about a hundred at most.

    Every join of lines or orders to customers splits them off, so none of them fills a task. The
    list can be found once and shared by all marts of one fact table.
    """
    return hot_key_list(sales, "customer_key")


def _join_customers(lines: DataFrame, customers: DataFrame, how: str, sales: DataFrame, hot: Sequence[int] | None) -> DataFrame:
    hot = hot_customers(sales) if hot is None else hot
    return skew_split_join(lines, customers, "customer_key", how, hot=hot)


def _calendar(key: str = "order_date_key") -> dict[str, Column]:
    y, m = date_key_year(key), date_key_month(key)
    return {"calendar_year": y, "month": m}


def fiscal_year_filter(year: int, key: str = "order_date_key", first_month: int = 7) -> Column:
    """Date-key range of one fiscal year, written so that it is pushed into the Parquet scan."""
    start = (year - 1) * 10000 + first_month * 100 + 1
    end = year * 10000 + (first_month - 1) * 100 + 31
    return F.col(key).between(start, end)


# ---------------------------------------------------------------- the mining base


def mining_base(
    sales: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    as_of: dt.date = AS_OF,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """One analysis row per sales line (repeats kept) with the 13 mining columns."""
    cal = _calendar()
    lines = _sales_with_product(
        sales,
        product,
        [
            "english_product_category_name",
            "model",
            "customer_key",
            cal["calendar_year"].alias("calendar_year"),
            cal["month"].alias("month"),
            F.col("sales_order_number").alias("order_number"),
            F.col("sales_order_line_number").alias("line_number"),
            F.col("order_quantity").alias("quantity"),
            F.col("extended_amount").alias("amount"),
        ],
    )
    # Row-level join of the fact to customers: a customer holding a large share of the lines is
    # joined against a broadcast of its own row instead of landing whole in one shuffle task.
    joined = _join_customers(lines, located_customers(customer, as_of), "inner", sales, hot)
    return joined.select(
        "english_product_category_name",
        "model",
        "customer_key",
        "region",
        "age",
        "income_group",
        "calendar_year",
        fiscal_year("calendar_year", "month").alias("fiscal_year"),
        "month",
        "order_number",
        "line_number",
        "quantity",
        "amount",
    )


def target_mail(
    sales: DataFrame, product: DataFrame, customer: DataFrame, category: str = BIKES, as_of: dt.date = AS_OF
) -> DataFrame:
    """Every column of each customer with mining rows, plus region, age and a 0/1 buyer flag.

    The flag is computed per customer from the sales first (a partial aggregate), then the
    customers are joined once.
    """
    flags = _sales_with_product(sales, product, ["customer_key", "english_product_category_name"])
    flags = flags.groupBy("customer_key").agg(
        F.max(F.when(F.col("english_product_category_name") == category, 1).otherwise(0)).alias("bike_buyer")
    )
    eligible = customer.where(
        F.col("geography_key").isNotNull() & F.col("sales_territory_key").isNotNull()
    )
    out = eligible.join(flags, "customer_key", "inner")
    return out.select(
        *[F.col(c) for c in customer.columns],
        F.col("sales_territory_group").alias("region"),
        age_years("birth_date", as_of).alias("age"),
        F.col("bike_buyer").cast("int").alias("bike_buyer"),
    )


def model_region_series(
    sales: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    models: Mapping[str, str] = SERIES_MODELS,
    day: int = 25,
) -> DataFrame:
    """Monthly quantity and amount per model label and region, with period index and report date.

    A NULL region makes the label NULL, and all such rows of a month form one group. Empty
    months are not filled.
    """
    products = sellable_products(product).where(F.col("model").isin(*models))
    products = products.select("product_key", recode("model", models).alias("label"))
    cal = _calendar()
    per_customer = (
        sales.join(bounded_broadcast(products, PRODUCT_BROADCAST_ROWS), "product_key", "inner")
        .groupBy("customer_key", "label", cal["calendar_year"].alias("calendar_year"), cal["month"].alias("month"))
        .agg(F.sum("order_quantity").alias("quantity"), F.sum("extended_amount").alias("amount"))
    )
    regions = located_customers(customer).select("customer_key", "region")
    series = (
        per_customer.join(regions, "customer_key", "inner")
        .groupBy(model_region_label("label", "region").alias("model_region"), "calendar_year", "month")
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    )
    return series.select(
        "model_region",
        period_index("calendar_year", "month").alias("time_index"),
        F.col("quantity").cast("bigint").alias("quantity"),
        F.col("amount").cast("decimal(19,4)").alias("amount"),
        "calendar_year",
        "month",
        build_date("calendar_year", "month", F.lit(day)).alias("reporting_date"),
    )


def basket_orders(
    sales: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    year: int = FISCAL_YEAR,
    as_of: dt.date = AS_OF,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Distinct (order, customer, region, income group) of one fiscal year."""
    cal = _calendar()
    lines = _sales_with_product(
        sales.where(fiscal_year_filter(year)),
        product,
        ["customer_key", F.col("sales_order_number").alias("order_number"), *[v.alias(k) for k, v in cal.items()]],
    )
    lines = lines.where(fiscal_year("calendar_year", "month") == year).select("order_number", "customer_key").distinct()
    custs = located_customers(customer, as_of).select("customer_key", "region", "income_group")
    return _join_customers(lines, custs, "inner", sales, hot).select(
        "order_number", "customer_key", "region", "income_group"
    ).distinct()


def basket_line_items(
    sales: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    year: int = FISCAL_YEAR,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """(order, line, model) of one fiscal year, not deduplicated."""
    cal = _calendar()
    lines = _sales_with_product(
        sales.where(fiscal_year_filter(year)),
        product,
        [
            "customer_key",
            F.col("sales_order_number").alias("order_number"),
            F.col("sales_order_line_number").alias("line_number"),
            "model",
            *[v.alias(k) for k, v in cal.items()],
        ],
    ).where(fiscal_year("calendar_year", "month") == year)
    custs = located_customers(customer).select("customer_key")
    return _join_customers(lines, custs, "left_semi", sales, hot).select("order_number", "line_number", "model")


def basket_orders_nested(
    sales: DataFrame, product: DataFrame, customer: DataFrame, year: int = FISCAL_YEAR
) -> DataFrame:
    """Each basket order with its line items as one list sorted by line, then model (NULL last).

    The list is gathered per order number, which is bounded by the lines of one order.
    """
    hot = hot_customers(sales)
    items = basket_line_items(sales, product, customer, year, hot)
    nested = items.groupBy("order_number").agg(
        F.sort_array(
            F.collect_list(F.struct("line_number", F.col("model").isNull().alias("_null_model"), "model"))
        ).alias("_items")
    )
    nested = nested.select(
        "order_number",
        F.transform("_items", lambda x: F.struct(x["line_number"].alias("line_number"), x["model"].alias("model"))).alias(
            "items"
        ),
    )
    orders = basket_orders(sales, product, customer, year, hot=hot)
    return orders.join(nested, "order_number", "inner").select(
        "order_number", "customer_key", "region", "income_group", "items"
    )


# ---------------------------------------------------------------- stored totals

TOTAL_KEYS = ["order_date", "customer_key", "currency_key"]
TOTAL_MEASURES = {
    "total_discount_amount": "discount_amount",
    "total_product_standard_cost": "product_standard_cost",
    "total_total_product_cost": "total_product_cost",
    "total_sales_amount": "sales_amount",
}
# Stored type of each total. The float discount is kept as an exact decimal and read as double.
TOTAL_STORED_TYPES = {
    "total_discount_amount": "decimal(38,12)",
    "total_product_standard_cost": "decimal(19,4)",
    "total_total_product_cost": "decimal(19,4)",
    "total_sales_amount": "decimal(19,4)",
}


def sales_totals_stored(sales: DataFrame) -> DataFrame:
    """The stored form of the totals: exact decimal sums and a row count per key."""
    totals = group_totals(sales, TOTAL_KEYS, TOTAL_MEASURES, exact_floats=["total_discount_amount"])
    return totals.select(
        *TOTAL_KEYS,
        *[F.col(m).cast(t).alias(m) for m, t in TOTAL_STORED_TYPES.items()],
        F.col("record_count").cast("bigint").alias("record_count"),
    )


def totals_view(stored: DataFrame) -> DataFrame:
    """Stored totals in their published shape (discount as double)."""
    return stored.select(
        *TOTAL_KEYS,
        F.col("total_discount_amount").cast("double").alias("total_discount_amount"),
        "total_product_standard_cost",
        "total_total_product_cost",
        "total_sales_amount",
        "record_count",
    )


def territory_geography(customer: DataFrame) -> DataFrame:
    """One row per geography with a territory, from the geography columns folded into customers."""
    cols = [
        "city",
        "state_province_code",
        "state_province_name",
        "country_region_code",
        "country_region_name",
        "sales_territory_group",
        "sales_territory_region",
    ]
    geos = customer.where(F.col("geography_key").isNotNull() & F.col("sales_territory_key").isNotNull())
    return first_per_key(geos, ["geography_key"], cols)


# ---------------------------------------------------------------- further marts


def customer_demographics(customer: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Age in completed years and income group of every customer."""
    return customer.select(
        "customer_key",
        age_years("birth_date", as_of).alias("age"),
        income_band("yearly_income").alias("income_group"),
    )


def order_period_calendar(sales: DataFrame, day: int = 25) -> DataFrame:
    """Each order year and month with a zero-filled label, its reporting date and line count."""
    cal = _calendar()
    periods = sales.groupBy(cal["calendar_year"].alias("calendar_year"), cal["month"].alias("month")).agg(
        F.count(F.lit(1)).alias("line_count")
    )
    return periods.select(
        "calendar_year",
        "month",
        F.concat(F.col("calendar_year").cast("string"), F.lit("-"), two_digit_zero_fill("month")).alias("month_label"),
        build_date("calendar_year", "month", F.lit(day)).alias("reporting_date"),
        "line_count",
    )


def order_ship_earliest(sales: DataFrame) -> DataFrame:
    """Earlier of order and ship date per line, with the one-sided NULL rule of ``minimum_date``."""
    return sales.select(
        "sales_order_number",
        "sales_order_line_number",
        "revision_number",
        "order_date",
        "ship_date",
        minimum_date("order_date", "ship_date").alias("earliest_date"),
    )


def customer_first_sale(sales: DataFrame) -> DataFrame:
    """Each customer's first sales line by order date (missing dates first), then line identity."""
    order = ["order_date", "sales_order_number", "sales_order_line_number", "revision_number", "product_key", "sales_amount"]
    return first_per_key(sales, ["customer_key"], order)


def _sales_with_versions(sales: DataFrame, product: DataFrame) -> DataFrame:
    """Sales lines with ``_versions``, all versions of their product, from one broadcast."""
    versions = version_lists(product, "product_alternate_key", "product_key", "start_date", "end_date")
    products = product.select("product_key", "product_alternate_key").join(versions, "product_alternate_key")
    lists = bounded_broadcast(products.select("product_key", "_versions"), PRODUCT_BROADCAST_ROWS)
    columns = ["sales_order_number", "sales_order_line_number", "revision_number", "product_key", "order_date"]
    return sales.select(columns).join(lists, "product_key", "left").select(*columns, "_versions")


def sale_product_version(sales: DataFrame, product: DataFrame) -> DataFrame:
    """The product version valid on each sale's order date: start <= date < end, NULL bounds open.

    The lowest key wins. A sale without a date, a known product or a valid version gets NULL.
    """
    at = F.col("order_date")

    def valid(v: Column) -> Column:
        started = v["start_date"].isNull() | (v["start_date"] <= at)
        return at.isNotNull() & started & (v["end_date"].isNull() | (at < v["end_date"]))

    lines = _sales_with_versions(sales, product)
    return lines.withColumn("valid_product_key", first_version(valid, "product_key")).drop("_versions")


def sale_product_started_or_open(sales: DataFrame, product: DataFrame) -> DataFrame:
    """A version that had started by the order date or never ends; lowest key wins."""
    lines = _sales_with_versions(sales, product)
    started = first_version(lambda v: (v["start_date"] <= F.col("order_date")) | v["end_date"].isNull(), "product_key")
    return lines.withColumn("started_product_key", started).drop("_versions")


def category_region_monthly_sales(sales: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Monthly quantity, amount, line count and distinct orders per category and region."""
    cal = _calendar()
    per_order = (
        _sales_with_product(
            sales,
            product,
            [
                "customer_key",
                "english_product_category_name",
                cal["calendar_year"].alias("calendar_year"),
                cal["month"].alias("month"),
                F.col("sales_order_number").alias("order_number"),
                "order_quantity",
                "extended_amount",
            ],
        )
        .groupBy("customer_key", "english_product_category_name", "calendar_year", "month", "order_number")
        .agg(
            F.sum("order_quantity").alias("quantity"),
            F.sum("extended_amount").alias("amount"),
            F.count(F.lit(1)).alias("line_count"),
        )
    )
    regions = located_customers(customer).select("customer_key", "region")
    keys = ["english_product_category_name", "region", "calendar_year", "month"]
    per_region_order = (
        _join_customers(per_order, regions, "inner", sales, None)
        .groupBy(*keys, "order_number")
        .agg(F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"), F.sum("line_count").alias("line_count"))
    )
    return per_region_order.groupBy(*keys).agg(
        F.sum("quantity").cast("bigint").alias("quantity"),
        F.sum("amount").cast("decimal(19,4)").alias("amount"),
        F.sum("line_count").cast("bigint").alias("line_count"),
        F.count(F.lit(1)).cast("bigint").alias("order_count"),
    )


def customer_sales_summary(sales: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Per-customer lines, orders, quantity, amount, first and last period and categories bought."""
    lines = _sales_with_product(
        sales,
        product,
        ["customer_key", "english_product_category_name", "sales_order_number", "order_quantity", "extended_amount",
         period_index(date_key_year("order_date_key"), date_key_month("order_date_key")).alias("period")],
    )
    summary = lines.groupBy("customer_key").agg(
        F.count(F.lit(1)).cast("bigint").alias("line_count"),
        F.countDistinct("sales_order_number").cast("bigint").alias("order_count"),
        F.sum("order_quantity").cast("bigint").alias("quantity"),
        F.sum("extended_amount").cast("decimal(19,4)").alias("amount"),
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.countDistinct("english_product_category_name").cast("bigint").alias("category_count"),
    )
    return summary.join(located_customers(customer).select("customer_key"), "customer_key", "left_semi")


def bike_buyer_rates(sales: DataFrame, product: DataFrame, customer: DataFrame) -> DataFrame:
    """Share of mailing-list customers who bought a bike, per region and income group."""
    mail = target_mail(sales, product, customer)
    rates = mail.groupBy("region", income_band("yearly_income").alias("income_group")).agg(
        F.count(F.lit(1)).cast("bigint").alias("customer_count"),
        F.sum("bike_buyer").cast("bigint").alias("buyer_count"),
    )
    return rates.withColumn("buyer_share", (F.col("buyer_count") / F.col("customer_count")).cast("double"))


def register_views(
    spark: SparkSession, sales: DataFrame, product: DataFrame, customer: DataFrame, as_of: dt.date = AS_OF
) -> list[str]:
    """Register the stored tables and the marts built on them as temporary views, plus the
    scalar SQL functions, so SQL can build on them by name. Returns the view names."""
    hot = hot_customers(sales)
    views = {
        "internet_sales": sales,
        "dim_product": product,
        "dim_customer": customer,
        "sales_mining_base": mining_base(sales, product, customer, as_of, hot),
        "target_mail": target_mail(sales, product, customer, as_of=as_of),
        "model_region_series": model_region_series(sales, product, customer),
        "basket_orders": basket_orders(sales, product, customer, as_of=as_of, hot=hot),
        "basket_line_items": basket_line_items(sales, product, customer, hot=hot),
        "territory_geography": territory_geography(customer),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    register_sql_functions(spark)
    return list(views)


# ---------------------------------------------------------------- jobs over a data folder


def _star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, root)
    return t.internet_sales, t.dim_product, t.dim_customer


def _named(df: DataFrame, name: str) -> DataFrame:
    df.createOrReplaceTempView(name)
    return df


def sales_mining_base_job(spark: SparkSession, root: str) -> DataFrame:
    """The mining base over the tables in ``root``, registered as view ``sales_mining_base``."""
    return _named(mining_base(*_star(spark, root)), "sales_mining_base")


def target_mail_job(spark: SparkSession, root: str) -> DataFrame:
    """Mailing features for bike buyers, registered as view ``target_mail``."""
    return _named(target_mail(*_star(spark, root)), "target_mail")


def model_region_series_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bike series by model and region, registered as view ``model_region_series``."""
    return _named(model_region_series(*_star(spark, root)), "model_region_series")


def basket_orders_job(spark: SparkSession, root: str) -> DataFrame:
    """Basket case table of fiscal year 2022, registered as view ``basket_orders``."""
    return _named(basket_orders(*_star(spark, root)), "basket_orders")


def basket_line_items_job(spark: SparkSession, root: str) -> DataFrame:
    """Basket nested table of fiscal year 2022, registered as view ``basket_line_items``."""
    return _named(basket_line_items(*_star(spark, root)), "basket_line_items")


def basket_orders_nested_job(spark: SparkSession, root: str) -> DataFrame:
    """Basket orders of fiscal year 2022 with their items as a list."""
    return basket_orders_nested(*_star(spark, root))


def sales_totals_job(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Compute the totals, store them as a new version of the totals table and read that version back.

    ``store`` is the versioned totals table; it defaults to a new folder under the shared
    checkpoint folder.
    """
    sales = Tables(spark, root).internet_sales
    table = VersionedTable(spark, store or fresh_workspace(spark, "sales_totals"))
    commit = table.publish(sales_totals_stored(sales).sortWithinPartitions(*TOTAL_KEYS))
    return totals_view(spark.read.parquet(commit.path))


def territory_geography_job(spark: SparkSession, root: str) -> DataFrame:
    return territory_geography(Tables(spark, root).dim_customer)


def customer_demographics_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_demographics(Tables(spark, root).dim_customer)


def order_period_calendar_job(spark: SparkSession, root: str) -> DataFrame:
    return order_period_calendar(Tables(spark, root).internet_sales)


def order_ship_earliest_job(spark: SparkSession, root: str) -> DataFrame:
    return order_ship_earliest(Tables(spark, root).internet_sales)


def customer_first_sale_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_first_sale(Tables(spark, root).internet_sales)


def sale_product_version_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sale_product_version(t.internet_sales, t.dim_product)


def sale_product_started_or_open_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sale_product_started_or_open(t.internet_sales, t.dim_product)


def category_region_monthly_sales_job(spark: SparkSession, root: str) -> DataFrame:
    return category_region_monthly_sales(*_star(spark, root))


def customer_sales_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return customer_sales_summary(*_star(spark, root))


def bike_buyer_rates_job(spark: SparkSession, root: str) -> DataFrame:
    return bike_buyer_rates(*_star(spark, root))
