"""Forecast request scoring against the current per-city linear models.

A request is scored with its city's current model: intercept plus the sum
of coefficient × feature value over the model's coefficients (a missing or
null feature counts 0).  Everything is a map expression on the JVM side;
the model table holds one row per city, and the join with the requests is
left to adaptive execution (a broadcast when the table is small).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harbor.functions.columns import norm_key, utc_date


def current_models(models: DataFrame) -> DataFrame:
    """One row per normalised city: latest registered_at, ties to the greatest version."""
    order = F.struct("registered_at", "model_version")
    best = models.groupBy(norm_key("city").alias("city")).agg(
        F.max_by(F.struct("model_version", "intercept", "coefficients", "seasonal_weight",
                          "registered_at"), order).alias("m"))
    return best.select("city", "m.model_version", "m.intercept", "m.coefficients", "m.seasonal_weight",
                       "m.registered_at", F.col("m.seasonal_weight").isNotNull().alias("blend_ok"))


def arrival_order() -> Column:
    """Sort key of a request's rows: the smallest is the row that is kept.

    Earliest received_at, then ts, then city; a present value wins over a
    null at every level of the tie.
    """
    return F.struct(*_nulls_last("received_at", "ts", "city"))


def _nulls_last(*columns: str) -> list[Column]:
    return [x for c in columns for x in (F.col(c).isNull(), F.col(c))]


def request_city(c: Column | str) -> Column:
    """Trimmed, lower-cased city (inner spaces kept)."""
    return norm_key(c)


def linear_prediction(intercept: Column, coefficients: Column, features: Column) -> Column:
    return F.aggregate(
        F.map_entries(coefficients), intercept,
        lambda acc, e: acc + F.coalesce(e["value"], F.lit(0.0))
        * F.coalesce(F.element_at(features, e["key"]), F.lit(0.0)))


def decided_requests(requests: DataFrame, models: DataFrame) -> DataFrame:
    """One row per request_id: the row that decides, with its prediction.

    The earliest row wins (see :func:`arrival_order`), among equal ones the
    smallest prediction, NaN last.  ``model_version`` is null where the city has no
    current model.  Predictions are made before the choice, so the shuffle carries a
    number instead of the feature map.
    """
    cur = current_models(models).select(F.col("city").alias("model_city"), "model_version", "intercept",
                                        "coefficients")
    rows = requests.withColumn("model_city", request_city("city")).join(cur, "model_city", "left").select(
        "request_id", "ts", "received_at", "city", "model_city", "model_version",
        linear_prediction(F.col("intercept"), F.col("coefficients"), F.col("features")).alias("predicted_gmv"))
    kept = [c for c in rows.columns if c != "request_id"]
    order = F.struct(*_nulls_last("received_at", "ts", "city", "predicted_gmv"))
    return rows.groupBy("request_id").agg(F.min_by(F.struct(*kept), order).alias("r")).select(
        "request_id", "r.*")


def split_decisions(decided: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored, rejected) rows of :func:`decided_requests`.

    scored: request_id, ts, city, predicted_gmv, model_version,
    confidence_interval{lower, upper} (±5 %).  rejected: request_id, city (raw),
    reason ('missing city' or 'model not found').
    """
    predicted = F.col("predicted_gmv")
    scored = decided.where(F.col("model_version").isNotNull()).select(
        "request_id", "ts", F.col("model_city").alias("city"), "predicted_gmv", "model_version",
        F.struct((predicted * 0.95).alias("lower"), (predicted * 1.05).alias("upper")).alias("confidence_interval"))
    missing = F.col("model_city").isNull() | (F.col("model_city") == "")
    rejected = decided.where(F.col("model_version").isNull()).select(
        "request_id", "city", F.when(missing, "missing city").otherwise("model not found").alias("reason"))
    return scored, rejected


def score_requests(requests: DataFrame, models: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored, rejected) with each request_id once, retries and copies dropped."""
    return split_decisions(decided_requests(requests, models))


def latest_outcomes(outcomes: DataFrame) -> DataFrame:
    """(request_id, actual_gmv): the outcome observed last, at equal times the larger one;
    null where that isn't a number."""
    known = F.when(~F.isnan("actual_gmv"), F.col("actual_gmv"))
    order = F.struct("observed_at", known.isNotNull(), known)
    return outcomes.groupBy("request_id").agg(F.max_by(known, order).alias("actual_gmv"))


def served_accuracy(scored: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per city and month of the scored requests: errors over those with an outcome, and
    how many outcomes lie in the interval that was served."""
    f = F.col("predicted_gmv")
    y = F.when(~F.isnan(f), F.col("actual_gmv"))
    rows = scored.join(latest_outcomes(outcomes), "request_id", "left").select(
        "city", F.trunc(utc_date("ts"), "month").alias("month"), y.alias("y"), (y - f).alias("error"),
        F.col("confidence_interval.lower").alias("a"), F.col("confidence_interval.upper").alias("b"))
    error = F.abs("error")
    return rows.groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("requests"), F.count("y").alias("matched"), F.avg(error).alias("mae"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        (100 * F.avg(error / F.greatest(F.abs("y"), F.lit(1e-8)))).alias("mape"),
        F.count_if(F.col("y").between(F.least("a", "b"), F.greatest("a", "b"))).alias("inside_band"))


def latency_buckets(latency: Column) -> list[Column]:
    """Counts of latency (seconds) in ≤1, (1,5], (5,60] and >60."""
    return [F.count_if(latency <= 1).alias("latency_le_1s"),
            F.count_if((latency > 1) & (latency <= 5)).alias("latency_le_5s"),
            F.count_if((latency > 5) & (latency <= 60)).alias("latency_le_60s"),
            F.count_if(latency > 60).alias("latency_gt_60s")]
