"""Store size bands predicted from the other survey fields."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import FeatureHasher, IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshape.plans.stores.jobs import latest_stores, parse_store_lines, store_lines
from lakeshape.session import materialize, run_dir

NUMERIC = ["AnnualSales", "AnnualRevenue", "NumberEmployees", "YearOpenedNum"]
CATEGORICAL = ["BusinessType", "Specialty", "Internet", "Brands"]
TEXT_WIDTH = 256


def _features(stores: DataFrame) -> DataFrame:
    return stores.withColumn("YearOpenedNum", F.col("YearOpened").try_cast("int")).fillna(0, subset=NUMERIC).fillna(
        "(none)", subset=CATEGORICAL
    )


def _pipeline(seed: int) -> Pipeline:
    """Text fields are hashed to a fixed width, so they may take any number of values."""
    return Pipeline(
        stages=[
            StringIndexer(inputCol="StoreSize", outputCol="label"),
            FeatureHasher(inputCols=CATEGORICAL, outputCol="text", numFeatures=TEXT_WIDTH),
            VectorAssembler(inputCols=[*NUMERIC, "text"], outputCol="features"),
            DecisionTreeClassifier(labelCol="label", featuresCol="features", maxDepth=6, seed=seed),
        ]
    )


def predict_sizes(stores: DataFrame, seed: int = 42, holdout: float = 0.2) -> DataFrame:
    """Size band for every store without one, from a decision tree trained on the stores that
    have one. ``holdout_accuracy`` is measured on a held-out share of those before the final
    tree is fitted on all of them."""
    stores = _features(stores)
    labelled = stores.filter(F.col("StoreSize").isNotNull())
    train, test = labelled.randomSplit([1 - holdout, holdout], seed)
    scored = _pipeline(seed).fit(train).transform(test)
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    model = _pipeline(seed).fit(labelled)
    labels = model.stages[0].labelsArray[0]
    unknown = stores.filter(F.col("StoreSize").isNull()).withColumn("StoreSize", F.lit(labels[0]))
    named = IndexToString(inputCol="prediction", outputCol="predicted_size", labels=labels)
    return named.transform(model.transform(unknown)).select(
        "BusinessEntityID", "SquareFeet", "predicted_size", F.lit(accuracy).cast("double").alias("holdout_accuracy")
    )


def store_size_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Size band predicted for every current store whose square footage is missing or
    outside all bands."""
    # Every pass of the fit reads the stores again: write them once instead of parsing the file each time.
    stores = latest_stores(parse_store_lines(store_lines(spark, base)))
    return predict_sizes(materialize(stores, run_dir(spark, "store_size_classifier")))
