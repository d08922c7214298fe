"""Lapse risk ranks customers who stop buying above the others; segments cover every buyer; forecasts beat last year's demand."""

import datetime as dt
import json

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from strata.operators import forecast
from strata.plans import gold, models, silver
from tests.compare import data_dir


def test_lapse_risk_ranks_lapsed_customers_higher(spark, scratch):
    source = data_dir("sf0.1")
    scores = models.lapse_risk_model(spark, source, model_dir=f"{scratch}/model").cache()
    active = silver.silver_sales(spark, source).where(F.year("order_date") == 2023).select("customer_id").distinct()
    assert scores.count() == active.count() == scores.join(active, "customer_id").count()
    assert scores.where("p_lapse between 0 and 1").count() == scores.count()
    lapsed = gold.lapsed_customers(spark, source).select("customer_id", F.lit(1.0).alias("label"))
    judged = scores.join(lapsed, "customer_id", "left").fillna(0.0, ["label"])
    assert BinaryClassificationEvaluator(rawPredictionCol="p_lapse").evaluate(judged) >= 0.65
    assert spark.read.text(f"{scratch}/model/evaluation").where("value like '%auc%'").count() == 1


def test_lapse_risk_after_observed_metrics(spark, scratch):
    rows = Observation()
    spark.range(3).observe(rows, F.count("*").alias("n")).collect()
    assert rows.get == {"n": 3}
    scores = models.lapse_risk_model(spark, data_dir("sf0.01"), model_dir=f"{scratch}/model")
    assert scores.count() == scores.where("p_lapse between 0 and 1").count() > 0


def test_every_buyer_has_one_segment(spark):
    source = data_dir("sf0.01")
    segments = models.customer_segments(spark, source).cache()
    buyers = silver.silver_sales(spark, source).where("order_date is not null").select("customer_id").distinct()
    assert segments.count() == buyers.count() == segments.join(buyers, "customer_id").count()
    assert segments.select("segment").distinct().count() == 4


def test_forecast_beats_repeating_the_year(spark, scratch):
    source = data_dir("sf0.01")
    expected = models.demand_forecast(spark, source, report_dir=f"{scratch}/errors").cache()
    sold = silver.silver_sales(spark, source).where("order_date between '2023-07-01' and '2024-06-30'").select("product_id").distinct()
    assert expected.count() == 6 * sold.count() == expected.join(sold, "product_id").select("product_id", "month").distinct().count()
    assert expected.where("quantity >= 0 and quantity < 1e9").count() == expected.count()
    errors = json.loads(spark.read.text(f"{scratch}/errors").first()[0])
    assert errors["forecast"] <= 0.9 * errors["repeated_year"]


def test_forecast_uses_nothing_later_and_takes_short_histories(spark):
    """The demand is made up for the test."""
    start, month = dt.date(2024, 7, 1), "product_id string, month date, quantity double"
    rows = [("P1", dt.date(2024, 5, 1), 12.0), ("P2", dt.date(2024, 6, 1), -3.0)]
    later = [("P1", dt.date(2024, 7, 1), 1e6), ("P3", dt.date(2024, 8, 1), 5.0)]
    known, all_rows = (forecast.forecast_demand(spark.createDataFrame(r, month), start) for r in (rows, rows + later))
    assert sorted(known.collect()) == sorted(all_rows.collect()) and known.count() == 12
    assert known.where("quantity is null or quantity < 0").count() == 0
    assert forecast.forecast_demand(spark.createDataFrame([], month), start).count() == 0
