"""Predict a treated sample's response from its population frequencies.

A logistic regression (Spark ML, distributed L-BFGS) over the five
population percentages and the log of the total count. Subjects are split into
training and held-out ones by a hash of (project, subject), since samples of a
subject resemble each other. Every treated line gets a prediction, marked by
whether its line took part in the fit; accuracy counts on the others.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellcohort.functions.counts import percentage, total_count
from cellcohort.schema import POPULATIONS
from cellcohort.sources.tables import sample_sheet

FEATURES = [f"{p}_pct" for p in POPULATIONS] + ["log_total"]


def response_features(sheet: DataFrame) -> DataFrame:
    """Treated lines with complete counts: ids, features and, with a y/n response, the label."""
    lines = sheet.dropDuplicates(["sheet", "line_no"])
    total = total_count(POPULATIONS)
    treated = lines.where(F.col("treatment").isNotNull() & (F.col("treatment") != "none"))
    featured = treated.select(
        "sheet",
        "line_no",
        "project",
        "subject",
        "sample",
        "treatment",
        "response",
        F.when(F.col("response") == "y", 1.0).when(F.col("response") == "n", 0.0).alias("label"),
        *[percentage(F.col(p), total).alias(f"{p}_pct") for p in POPULATIONS],
        F.log1p(total.cast("double")).alias("log_total"),
        F.pmod(F.xxhash64("project", "subject"), F.lit(100)).alias("_bucket"),
    )
    return featured.dropna(subset=FEATURES)


def train_and_score(features: DataFrame, holdout_percent: int = 20) -> DataFrame:
    """Fit on labelled lines of subjects outside the held-out hash buckets and score every line."""
    fitted = (F.col("_bucket") >= holdout_percent) & F.col("label").isNotNull()
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
        ]
    )
    model = pipeline.fit(features.where(fitted))
    scored = model.transform(features)
    return scored.select(
        "sheet",
        "line_no",
        "sample",
        "treatment",
        "response",
        F.when(F.col("prediction") == 1.0, "y").otherwise("n").alias("predicted_response"),
        vector_to_array("probability")[1].alias("probability_yes"),
        fitted.alias("used_in_fit"),
    )


def response_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted response of every treated sheet line with complete counts, and the probability of 'y'."""
    return train_and_score(response_features(sample_sheet(spark, tables_dir)))
