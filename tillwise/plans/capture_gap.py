"""Which till patterns predict a sale that lacks its quantity or price.

A logistic regression (Spark ML, trained across the cluster) over one-hot store,
channel, payment method, weekday and month predicts whether a fact row is
incomplete. The output pairs each feature value's observed incomplete rate and lift
with the model's coefficient, so the point-of-sale investigation can start where the
gap concentrates; ``heldout_auc`` measures the model on rows it was not trained on.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.operators.reports import incomplete_condition
from tillwise.plans.frames import RetailFrames
from tillwise.session import shared_root

FEATURES = ("store_id", "channel", "payment_method", "weekday", "month")


def gap_features(fact: DataFrame) -> DataFrame:
    """Fact rows as categorical features (NULL becomes the value 'unknown') and a 0/1 label."""
    return fact.select(
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in ("store_id", "channel", "payment_method")],
        F.date_format("txn_date", "E").alias("weekday"),
        F.date_format("txn_date", "yyyy-MM").alias("month"),
        incomplete_condition().cast("double").alias("label"),
    )


def gap_rates(features: DataFrame) -> DataFrame:
    """Per feature value: rows, incomplete rows, incomplete rate and lift over the overall rate."""
    parts = None
    for c in FEATURES:
        part = features.groupBy(F.col(c).alias("value")).agg(
            F.count(F.lit(1)).alias("rows"), F.sum("label").cast("bigint").alias("incomplete_rows")
        ).withColumn("feature", F.lit(c))
        parts = part if parts is None else parts.unionByName(part)
    # every feature's values cover all rows, so its per-value sums give the totals;
    # this window runs over the aggregated per-value rows, not over sales rows
    by_feature = Window.partitionBy("feature")
    overall = F.sum("incomplete_rows").over(by_feature) / F.sum("rows").over(by_feature)
    return parts.withColumn("_overall", overall).select(
        "feature",
        "value",
        "rows",
        "incomplete_rows",
        (F.col("incomplete_rows") / F.col("rows")).alias("incomplete_rate"),
        F.when(F.col("_overall") > 0, (F.col("incomplete_rows") / F.col("rows")) / F.col("_overall")).alias("lift"),
    )


def fit_gap_model(features: DataFrame, seed: int = 7):
    """Train on 80% of rows and score the other 20%; returns (pipeline model, held-out AUC)."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in FEATURES]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES], dropLast=False
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50)
    train, test = features.randomSplit([0.8, 0.2], seed=seed)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    return model, auc


def coefficients(spark: SparkSession, model) -> DataFrame:
    """(feature, value, coefficient) from the fitted pipeline's indexers and regression."""
    stages = model.stages
    lr = stages[-1]
    coef = lr.coefficients.toArray()
    rows, offset = [], 0
    for c, indexer in zip(FEATURES, stages[: len(FEATURES)]):
        labels = list(indexer.labels) + ["__unseen__"]
        for i, value in enumerate(labels):
            rows.append((c, value, float(coef[offset + i])))
        offset += len(labels)
    return spark.createDataFrame(rows, "feature string, value string, coefficient double")


def capture_gap_model(spark: SparkSession, folder: str) -> DataFrame:
    """Incomplete rate, lift and model coefficient per store, channel, payment, weekday and month."""
    shared_root(spark)  # makes sure a checkpoint folder is set
    # Training iterates over the features many times: cut the lineage once, reliably,
    # so iterations read materialised rows instead of recomputing the model build.
    features = gap_features(RetailFrames(spark, folder).fact).checkpoint(eager=True)
    model, auc = fit_gap_model(features)
    rates = gap_rates(features)
    out = rates.join(coefficients(spark, model), ["feature", "value"], "left").withColumn(
        "heldout_auc", F.lit(float(auc))
    )
    return out.orderBy(F.desc("lift"), "feature", "value")
