"""Probabilities of a yes-or-no attribute, learned so that no row is judged by its own value."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_workspace

# Length of the feature vectors. Attribute values are placed by their hash, so the model's size
# doesn't grow with the number of values.
FEATURES = 1 << 12

# Weight of the assumption that attributes don't matter, in rows. Few rows barely move the model
# away from the overall share; many outweigh it.
PRIOR_ROWS = 50.0


def cross_fitted_probability(
    rows: DataFrame,
    key: str,
    label: str,
    attributes: dict[str, Column],
    *,
    folds: int = 5,
    out: str = "probability",
) -> DataFrame:
    """(key, label, ``out``): the probability that ``label`` is 1, for labelled and unlabelled rows.

    ``label`` is 1, 0 or NULL. ``attributes`` are treated as categories, with NULL as one of them.
    The rows are dealt into folds by their key. A fold's model is a logistic regression over the
    labelled rows of all other folds, so a row's own label never reaches its probability. If those
    hold only one of the two values, the probability is their share, with one row of each value added.

    The prepared rows are written once, in one folder a fold, so that each fold reads only its part.
    """
    spark = rows.sparkSession
    names = [f"attribute_{i}" for i in range(len(attributes))]
    texts = [F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in zip(names, attributes.values())]
    fold = F.pmod(F.xxhash64(key), F.lit(folds)).cast("int").alias("fold")
    path = fresh_workspace(spark, "propensity")
    rows.select(key, label, fold, *texts).write.partitionBy("fold").parquet(path)
    schema = rows.select(key, label, *texts, fold).schema
    prepared = FeatureHasher(inputCols=names, outputCol="features", numFeatures=FEATURES).transform(
        spark.read.schema(schema).parquet(path)
    )
    labelled = prepared.where(F.col(label).isNotNull()).withColumn("target", F.col(label).cast("double"))
    counts = {
        row.fold: (row.n, row.positive)
        for row in labelled.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("target").alias("positive")).collect()
    }
    scored = [
        _score(prepared.where(F.col("fold") == i), labelled.where(F.col("fold") != i), *_others(counts, i))
        for i in range(folds)
    ]
    result = scored[0]
    for part in scored[1:]:
        result = result.union(part)
    return result.select(key, label, F.col("_probability").alias(out))


def _others(counts: dict[int, tuple[int, float]], fold: int) -> Sequence[float]:
    """Labelled rows outside ``fold`` and how many of them are 1."""
    rest = [c for i, c in counts.items() if i != fold]
    return sum(n for n, _ in rest), sum(positive for _, positive in rest)


def _score(rows: DataFrame, training: DataFrame, n: float, positive: float) -> DataFrame:
    if not 0 < positive < n:
        return rows.withColumn("_probability", F.lit((positive + 1) / (n + 2)))
    model = LogisticRegression(
        labelCol="target", regParam=PRIOR_ROWS / n, standardization=False, maxIter=25, probabilityCol="_probabilities"
    ).fit(training)
    # The fitted model holds on to its session, which can't be sent to tasks; the stored one doesn't.
    path = fresh_workspace(rows.sparkSession, "propensity_models")
    model.write().save(path)
    model = LogisticRegressionModel.load(path)
    return model.transform(rows).withColumn("_probability", vector_to_array("_probabilities")[1]).select(
        *rows.columns, "_probability"
    )
