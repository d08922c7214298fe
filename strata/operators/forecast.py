"""Forecasting the monthly demand for each product by a regression learned on the year before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_AHEAD = 6
#: What a product's demand in a month is predicted from; all but the last follow the season.
FEATURES = ("recent", "earlier", "typical", "last_year")


def monthly_demand(sales: DataFrame) -> DataFrame:
    """``(product_id, month, quantity)`` of dated sales; months without sales have no row."""
    month = F.trunc("order_date", "month").alias("month")
    return sales.where(F.col("order_date").isNotNull()).groupBy("product_id", month).agg(F.sum("quantity").cast("double").alias("quantity"))


def demand_features(demand: DataFrame, start: dt.date, months: int = MONTHS_AHEAD) -> DataFrame:
    """A row for each product sold in the year before ``start`` and each month to come, from earlier months only.

    ``recent`` and ``earlier`` are the product's monthly means of the last and
    the last but one year, ``typical`` is the mean over all products, each times
    the season: the month's share of all demand in the last two years.
    """
    first = F.lit(start)
    past = demand.where(F.col("month") < first).withColumn("ago", F.months_between(first, "month"))
    year = F.col("ago") <= 12
    known = F.lit(0.0)
    products = past.where(F.col("ago") <= 24).groupBy("product_id").agg(
        F.count_if(year).alias("sold"), (F.coalesce(F.sum(F.when(year, F.col("quantity"))), known) / 12).alias("recent"),
        (F.coalesce(F.sum(F.when(~year, F.col("quantity"))), known) / 12).alias("earlier"),
    ).where("sold > 0").drop("sold")
    typical = products.agg(F.avg("recent").alias("typical"))
    # at most twelve rows: the demand of each month of the year against the mean month
    by_month = past.where(F.col("ago") <= 24).groupBy(F.month("month").alias("number")).agg(F.sum("quantity").alias("total"))
    mean = by_month.agg((F.sum("total") / 12).alias("mean"))
    season = by_month.join(F.broadcast(mean)).select("number", F.coalesce(F.try_divide("total", "mean"), F.lit(1.0)).alias("season"))

    ahead = F.explode(F.sequence(first, F.add_months(first, months - 1), F.expr("interval 1 month"))).alias("month")
    rows = products.join(F.broadcast(typical)).select("*", ahead).withColumn("number", F.month("month"))
    repeated = past.select("product_id", F.add_months("month", 12).alias("month"), F.col("quantity").alias("last_year"))
    rows = rows.join(F.broadcast(season), "number", "left").join(repeated, ["product_id", "month"], "left")
    rows = rows.fillna({"season": 0.0, "last_year": 0.0})
    return rows.select("product_id", "month", *[(F.col(x) * F.col("season")).alias(x) for x in FEATURES[:-1]], "last_year")


def forecast_demand(demand: DataFrame, start: dt.date, months: int = MONTHS_AHEAD) -> DataFrame:
    """``(product_id, month, quantity)`` expected for the months from ``start`` on, never negative.

    The regression is fitted to the same months of the year before, again from
    what was known then. Without any sales so early, the product's mean times
    the season is the forecast.
    """
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    before = demand.where(F.col("month") < F.lit(start))
    examples = demand_features(before, start.replace(year=start.year - 1), months).join(before, ["product_id", "month"], "left").fillna(0.0, ["quantity"])
    examples, rows = examples.checkpoint(), demand_features(before, start, months)
    if examples.isEmpty():
        expected = rows.withColumn("prediction", F.col("recent"))
    else:
        model = LinearRegression(labelCol="quantity", fitIntercept=False, regParam=0.1).fit(assembler.transform(examples))
        expected = model.transform(assembler.transform(rows))
    return expected.select("product_id", "month", F.greatest("prediction", F.lit(0.0)).alias("quantity"))


def forecast_errors(forecast: DataFrame, demand: DataFrame) -> dict[str, float]:
    """Root mean squared errors of a forecast and of repeating the year before, against the true demand."""
    true = demand.withColumnRenamed("quantity", "true")
    repeated = demand.select("product_id", F.add_months("month", 12).alias("month"), F.col("quantity").alias("repeated"))
    judged = forecast.join(true, ["product_id", "month"], "left").join(repeated, ["product_id", "month"], "left").fillna(0.0, ["true", "repeated"])
    return judged.agg(*[F.sqrt(F.avg(F.pow(F.col(x) - F.col("true"), 2))).alias(name)
                        for name, x in (("forecast", "quantity"), ("repeated_year", "repeated"))]).first().asDict()
