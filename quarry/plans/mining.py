"""Mining of the sales marts: rules over baskets, buyer scores and forecasts of the bike series."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.expressions import age_years, build_date
from quarry.operators.association import association_rules
from quarry.operators.forecast import forecast_months
from quarry.operators.propensity import cross_fitted_probability
from quarry.operators.sequences import cluster_sequences
from quarry.plans import warehouse as W
from quarry.session import written
from quarry.sources.tables import Tables

# ---------------------------------------------------------------- baskets


def model_baskets(items: DataFrame) -> DataFrame:
    """The distinct models of each order; repeated lines of a model change nothing."""
    return items.groupBy("order_number").agg(F.collect_set("model").alias("items"))


def model_basket_rules(
    sales: DataFrame,
    product: DataFrame,
    customer: DataFrame,
    year: int = W.FISCAL_YEAR,
    min_support: float = 0.005,
    min_confidence: float = 0.1,
) -> DataFrame:
    """Which models sell together: rules over the orders of one fiscal year."""
    baskets = model_baskets(W.basket_line_items(sales, product, customer, year))
    return association_rules(baskets, min_support=min_support, min_confidence=min_confidence)


def basket_sequence_clusters(
    sales: DataFrame, product: DataFrame, customer: DataFrame, year: int = W.FISCAL_YEAR, clusters: int = 10
) -> DataFrame:
    """Orders of one fiscal year grouped by the sequence in which models were put into the basket."""
    lines = F.array_sort(F.collect_set(F.struct("line_number", "model")))
    orders = W.basket_line_items(sales, product, customer, year).groupBy("order_number").agg(lines.alias("lines"))
    sequences = orders.select("order_number", F.transform("lines", lambda x: x["model"]).alias("items"))
    return cluster_sequences(written(sequences, "order_sequences"), "order_number", clusters)


# ---------------------------------------------------------------- buyers


def bike_buyer_scores(sales: DataFrame, product: DataFrame, customer: DataFrame, category: str = W.BIKES) -> DataFrame:
    """Every customer's probability of being a bike buyer, with sales so far or without.

    It is learned from the customers of the mailing list and from what is known about a person and
    place: age, income, family, education, work, home, cars and region. Customers are scored by a
    model that never saw their own purchases.
    """
    flags = W.target_mail(sales, product, customer, category).select("customer_key", "bike_buyer")
    rows = customer.join(flags, "customer_key", "left")
    plain = [
        "marital_status", "gender", "total_children", "number_children_at_home", "english_education",
        "english_occupation", "house_owner_flag", "number_cars_owned", "commute_distance", "sales_territory_group",
        "country_region_code",
    ]
    attributes = {name: F.col(name) for name in plain}
    attributes["age"] = F.floor(age_years("birth_date", W.AS_OF) / 10)
    attributes["income"] = F.floor(F.col("yearly_income") / 20000)
    attributes["state"] = F.concat_ws("-", "country_region_code", "state_province_code")
    return cross_fitted_probability(rows, "customer_key", "bike_buyer", attributes, out="buy_probability")


# ---------------------------------------------------------------- forecast


def month_number(time_index: int) -> int:
    return time_index // 100 * 12 + time_index % 100 - 1


def model_region_forecast(series: DataFrame, months: int = 6, day: int = 25) -> DataFrame:
    """Quantity and amount of each bike series for the ``months`` after the latest one in any series.

    A back-test comes along: the last ``months`` of history, forecast from what came before them. A
    month without a row counts as 0. Each series is forecast on its own; it has one row a month at
    most, so it fits in a task at any volume of sales.
    """
    series = written(series.select("model_region", "time_index", "quantity", "amount"), "series")
    first, last = series.agg(F.min("time_index"), F.max("time_index")).first()
    schema = "model_region string, month_number int, is_backtest boolean, forecast_quantity double, forecast_amount double"

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        start, end = month_number(first), month_number(last) + 1
        places = rows["time_index"].map(month_number) - start
        found = {
            "model_region": rows["model_region"].iloc[0],
            "month_number": np.arange(end - months, end + months),
            "is_backtest": np.repeat([True, False], months),
        }
        for measure in ("quantity", "amount"):
            history = np.zeros(end - start)
            history[places] = rows[measure].astype(float)
            found[f"forecast_{measure}"] = np.concatenate(
                [forecast_months(history[:-months], months), forecast_months(history, months)]
            )
        return pd.DataFrame(found)

    year, month = F.floor(F.col("month_number") / 12).cast("int"), (F.col("month_number") % 12 + 1).cast("int")
    return series.groupBy("model_region").applyInPandas(forecast, schema).select(
        "model_region",
        (year * 100 + month).alias("time_index"),
        year.alias("calendar_year"),
        month.alias("month"),
        build_date(year, month, F.lit(day)).alias("reporting_date"),
        "is_backtest",
        "forecast_quantity",
        "forecast_amount",
    )


# ---------------------------------------------------------------- jobs over a data folder


def _star(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    t = Tables(spark, root)
    return t.internet_sales, t.dim_product, t.dim_customer


def model_basket_rules_job(spark: SparkSession, root: str) -> DataFrame:
    return model_basket_rules(*_star(spark, root))


def basket_sequence_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return basket_sequence_clusters(*_star(spark, root))


def bike_buyer_scores_job(spark: SparkSession, root: str) -> DataFrame:
    return bike_buyer_scores(*_star(spark, root))


def model_region_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    return model_region_forecast(W.model_region_series(*_star(spark, root)))
