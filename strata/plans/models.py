"""Model jobs over the tables in ``source_dir``.

The lapse model is saved, with its evaluation AUC, below the session's
shared checkpoint folder (``spark.checkpoint.dir``), which every executor
and a restarted driver can reach.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.operators import forecast, models
from strata.plans.silver import silver_customers, silver_sales


def shared_folder(spark: SparkSession) -> str:
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return folder.rstrip("/")


def lapse_risk_model(spark: SparkSession, source_dir: str, model_dir: str | None = None,
                     train_years=(2021, 2022), score_year: int = 2023) -> DataFrame:
    """Probability that each customer active in ``score_year`` buys nothing the year after.

    Trained on customers of ``train_years`` with labels from the following
    year, so no sale dated after ``score_year`` is used. The AUC on the last
    training year, fitted on the years before it, is stored with the model.
    """
    sales = silver_sales(spark, source_dir).select("customer_id", "order_id", "order_date", "revenue").checkpoint()
    customers = silver_customers(spark, source_dir).select("customer_id", "segment", "signup_date", "ctrl_timestamp").checkpoint()
    model, auc = models.fit_lapse_model(sales, customers, list(train_years), eval_year=max(train_years))
    target = model_dir or f"{shared_folder(spark)}/models/lapse-{uuid.uuid4().hex[:12]}"
    model.write().overwrite().save(target)
    spark.createDataFrame([(json.dumps({"auc": auc, "train_years": list(train_years), "score_year": score_year}),)],
                          "metrics string").coalesce(1).write.mode("overwrite").text(f"{target}/evaluation")
    return models.score_lapse(model, sales, customers, score_year)


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Behavioural segments of buying customers from clustering recency, frequency and spend."""
    return models.customer_segments(silver_sales(spark, source_dir))


def demand_forecast(spark: SparkSession, source_dir: str, report_dir: str | None = None,
                    start: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Expected demand for each product in the half year from ``start`` on, from sales dated before.

    The errors of the forecast and of repeating the year before, against the
    demand that the sales show for those months, are stored as JSON.
    """
    demand = forecast.monthly_demand(silver_sales(spark, source_dir)).checkpoint()
    expected = forecast.forecast_demand(demand, start).checkpoint()
    errors = json.dumps({"start": str(start), **forecast.forecast_errors(expected, demand)})
    target = report_dir or f"{shared_folder(spark)}/forecasts/demand-{uuid.uuid4().hex[:12]}"
    spark.createDataFrame([(errors,)], "errors string").coalesce(1).write.text(target)
    return expected
