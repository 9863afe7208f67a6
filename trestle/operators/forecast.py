"""Average speed of each highway one minute ahead, from what was measured before that minute."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECENT_SECONDS = 300
TEST_SHARE = 0.2
FEATURES = ["usual_speed", "recent_change"]


def minute_history(readings: DataFrame) -> DataFrame:
    """One row per highway and minute with readings, with what was known when the minute began.

    ``usual_speed`` is the highway's mean of all earlier readings, and ``recent_change`` what the last five
    minutes differ from it (0 without readings in them). Both are null before a highway's first minute.
    The windows run over minutes, not over readings.
    """
    minutes = readings.groupBy(F.date_trunc("minute", "event_time").alias("minute_start"), "Highway_ID").agg(
        F.count(F.lit(1)).alias("readings"), F.sum("Speed_KMH").alias("_sum")
    )
    along = Window.partitionBy("Highway_ID").orderBy(F.unix_seconds("minute_start"))
    earlier, recent = along.rangeBetween(Window.unboundedPreceding, -60), along.rangeBetween(-RECENT_SECONDS, -60)
    usual = F.sum("_sum").over(earlier) / F.sum("readings").over(earlier)
    latest = F.sum("_sum").over(recent) / F.sum("readings").over(recent)
    known = minutes.select("*", usual.alias("usual_speed"), latest.alias("_latest"))
    return known.select(
        "minute_start",
        "Highway_ID",
        "readings",
        (F.col("_sum") / F.col("readings")).alias("actual_speed"),
        "usual_speed",
        F.when(F.col("usual_speed").isNotNull(), F.coalesce(F.col("_latest") - F.col("usual_speed"), F.lit(0.0))).alias("recent_change"),
    )


def split_minutes(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Minutes to learn from, and the last fifth of the time span to test on."""
    first, last = history.agg(F.min(F.unix_seconds("minute_start")), F.max(F.unix_seconds("minute_start"))).first()
    begin = F.lit(0 if first is None else first + (1 - TEST_SHARE) * (last - first))
    test = F.unix_seconds("minute_start") >= begin
    return history.where(~test), history.where(test)


def train_forecast(history: DataFrame) -> PipelineModel | None:
    """A linear regression in which each minute counts by its readings; None without a minute that has a history."""
    known = history.where("usual_speed is not null")
    if known.isEmpty():
        return None
    line = LinearRegression(labelCol="actual_speed", weightCol="readings", predictionCol="_forecast")
    return Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), line]).fit(known)


def forecast(model: PipelineModel | None, minutes: DataFrame, mean_speed: float) -> DataFrame:
    """``minutes`` with ``predicted_speed``: the model's, or ``mean_speed`` for a highway's first minute."""
    filled = minutes.withColumn("_known", F.col("usual_speed").isNotNull()).fillna(0.0, FEATURES)
    found = model.transform(filled) if model else filled.withColumn("_forecast", F.col("usual_speed"))
    predicted = F.when(F.col("_known"), F.col("_forecast")).otherwise(F.lit(mean_speed))
    return found.select("minute_start", "Highway_ID", "readings", "actual_speed", predicted.alias("predicted_speed"))


def forecast_error(forecasts: DataFrame, mean_speed: float) -> DataFrame:
    """One row: root mean squared error per reading of the forecasts, and of ``mean_speed`` as every forecast."""

    def rmse(value: F.Column) -> F.Column:
        return F.sqrt(F.sum(F.col("readings") * F.pow(value - F.col("actual_speed"), 2)) / F.sum("readings"))

    return forecasts.agg(
        F.count(F.lit(1)).alias("minutes"), rmse(F.col("predicted_speed")).alias("rmse"), rmse(F.lit(mean_speed)).alias("mean_rmse")
    )
