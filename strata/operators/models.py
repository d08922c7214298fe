"""Learned customer models with Spark ML: lapse risk and behavioural segments.

Features are per-customer aggregates computed by Spark; training and scoring
are Spark ML pipelines, so both scale with the number of customers rather
than with a single machine.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import exact_sum
from strata.operators.analytics import latest_by_id
from strata.operators.metrics import dated

LAPSE_FEATURES = (
    "orders_in_year", "revenue_in_year", "months_active", "orders_before", "revenue_before",
    "recency_days", "tenure_days", "avg_order_value", "signed_up_days",
)


def customer_attributes(customers: DataFrame, year: int) -> DataFrame:
    """Customer group and days since signing up, from the latest extract loaded by the end of ``year``."""
    known = customers.where(F.substring("ctrl_timestamp", 1, 4) <= str(year))
    latest = latest_by_id(known, "customer_id", ["segment", "signup_date"])
    signed_up = F.datediff(F.lit(dt.date(year, 12, 31)), "signup_date")
    return latest.select("customer_id", F.col("segment").alias("customer_group"), signed_up.alias("signed_up_days"))


def lapse_features(sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """Features of customers with a sale in ``year``, from sales and customer extracts up to its end only."""
    end = dt.date(year, 12, 31)
    d = dated(sales).where(F.col("order_date") <= F.lit(end))
    in_year = F.col("year") == year
    per = d.groupBy("customer_id").agg(
        F.count_distinct(F.when(in_year, F.col("order_id"))).alias("orders_in_year"),
        F.coalesce(exact_sum(F.when(in_year, F.col("revenue"))), F.lit(0)).cast("double").alias("revenue_in_year"),
        F.count_distinct(F.when(in_year, F.col("month"))).alias("months_active"),
        F.count_distinct(F.when(~in_year, F.col("order_id"))).alias("orders_before"),
        F.coalesce(exact_sum(F.when(~in_year, F.col("revenue"))), F.lit(0)).cast("double").alias("revenue_before"),
        F.datediff(F.lit(end), F.max("order_date")).alias("recency_days"),
        F.datediff(F.lit(end), F.min("order_date")).alias("tenure_days"),
    ).where(F.col("orders_in_year") > 0)
    per = per.withColumn("avg_order_value", F.col("revenue_in_year") / F.col("orders_in_year"))
    per = per.join(customer_attributes(customers, year), "customer_id", "left")
    logged = {c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0))) for c in LAPSE_FEATURES}
    group = F.coalesce("customer_group", F.lit("unknown")).alias("customer_group")
    return per.select("customer_id", group, *[v.alias(k) for k, v in logged.items()]).withColumn("year", F.lit(year))


def lapse_pipeline() -> Pipeline:
    index = StringIndexer(inputCol="customer_group", outputCol="group_index", handleInvalid="keep")
    one_hot = OneHotEncoder(inputCol="group_index", outputCol="group_vector")
    assembler = VectorAssembler(inputCols=[*LAPSE_FEATURES, "group_vector"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[index, one_hot, assembler, scaler, lr])


def training_set(sales: DataFrame, customers: DataFrame, years: list[int]) -> DataFrame:
    """Features of each year's customers, with ``label`` 1 for those without a sale in the year after."""
    buyers = dated(sales).select("customer_id", (F.col("year") - 1).alias("year"), F.lit(0.0).alias("label")).distinct()
    features = reduce(DataFrame.unionByName, [lapse_features(sales, customers, year) for year in years])
    return features.join(buyers, ["customer_id", "year"], "left").fillna(1.0, ["label"])


def fitted(examples: DataFrame) -> PipelineModel:
    """The lapse model for ``examples``, as read back from the checkpoint folder.

    A regression keeps the summary of its training, which refers to the Spark
    session. Tasks cannot receive such a model once the session has observed
    metrics; the stored form has no summary.
    """
    folder = f"{examples.sparkSession.sparkContext.getCheckpointDir()}/lapse-model-{uuid.uuid4().hex}"
    lapse_pipeline().fit(examples).save(folder)
    return PipelineModel.load(folder)


def fit_lapse_model(
    sales: DataFrame, customers: DataFrame, train_years: list[int], eval_year: int | None = None
) -> tuple[PipelineModel, float | None]:
    """Fit on ``train_years``; AUC on ``eval_year``, one of them, of a model fitted on the years before it."""
    examples, auc = training_set(sales, customers, train_years).checkpoint(), None
    if eval_year is not None:
        scored = fitted(examples.where(F.col("year") < eval_year)).transform(examples.where(F.col("year") == eval_year))
        if scored.select("label").distinct().count() == 2:
            auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    return fitted(examples), auc


def score_lapse(model: PipelineModel, sales: DataFrame, customers: DataFrame, year: int) -> DataFrame:
    """``(customer_id, p_lapse)`` for customers with a sale in ``year``."""
    scored = model.transform(lapse_features(sales, customers, year))
    return scored.select("customer_id", vector_to_array("probability")[1].alias("p_lapse"))


def rfm_frame(sales: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    per = dated(sales).groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count_distinct("order_id").alias("frequency"),
        exact_sum("revenue").cast("double").alias("monetary"),
    )
    return per.select(
        "customer_id", F.datediff(F.to_date(F.lit(as_of)), F.col("_last")).alias("recency_days"), "frequency", "monetary"
    )


def customer_segments(sales: DataFrame, k: int = 4, seed: int = 7, as_of: str = "2025-01-01") -> DataFrame:
    """K-means segments over log-scaled recency, frequency and money, iterated to convergence."""
    rfm = rfm_frame(sales, as_of)
    feats = rfm.select(
        "*",
        F.log1p(F.greatest(F.col("recency_days").cast("double"), F.lit(0.0))).alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("_m"),
    )
    assembler = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="raw_features")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=1e-6, featuresCol="features", predictionCol="segment")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(feats)
    return model.transform(feats).select(
        "customer_id", F.col("segment").cast("int").alias("segment"), "recency_days", "frequency",
        F.round("monetary", 2).alias("monetary"),
    )
