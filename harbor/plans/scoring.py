"""Request scoring jobs and training-run reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harbor.operators import runs as R
from harbor.operators import scoring as S
from harbor.session import run_dir
from harbor.sources.tables import read_table


def current_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model version in force for each city."""
    return S.current_models(read_table(spark, data_dir, "city_models"))


def _decided(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.decided_requests(read_table(spark, data_dir, "gmv_requests"),
                              read_table(spark, data_dir, "city_models"))


def request_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every distinct request with its city's current model; rejects go to their own table."""
    out = run_dir(spark, "request_scoring")
    _decided(spark, data_dir).write.parquet(out + "/decided")
    scored, rejected = S.split_decisions(spark.read.parquet(out + "/decided"))
    rejected.write.parquet(out + "/rejected")
    return scored


def scoring_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that cannot be scored, with the reason."""
    return S.split_decisions(_decided(spark, data_dir))[1]


def best_epoch_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per training run, the first epoch reaching the lowest validation loss."""
    return R.best_epochs(read_table(spark, data_dir, "training_history"))


def run_metric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training history as one row per run and epoch, one column per metric."""
    return R.metric_pivot(read_table(spark, data_dir, "training_history"))


def early_stopping_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Epochs that early stopping would have saved each training run, and the improvement missed."""
    return R.replay_early_stopping(run_metric_pivot(spark, data_dir))


def served_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the GMV predicted for requests against the GMV measured later, per city and month."""
    scored = S.split_decisions(_decided(spark, data_dir))[0]
    return S.served_accuracy(scored, read_table(spark, data_dir, "gmv_outcomes"))


# Reference SQL (DuckDB).

CURRENT_CITY_MODELS_SQL = """
SELECT city, model_version, intercept, coefficients, seasonal_weight, registered_at,
       seasonal_weight IS NOT NULL AS blend_ok
FROM (SELECT * REPLACE (lower(trim(city)) AS city),
             row_number() OVER (PARTITION BY lower(trim(city))
                                ORDER BY registered_at DESC, model_version DESC) AS rn
      FROM city_models)
WHERE rn = 1
"""

_REQUESTS_SQL = f"""
  cur AS ({CURRENT_CITY_MODELS_SQL}),
  predicted AS (
    SELECT r.*, c.model_version,
           c.intercept + COALESCE((SELECT sum(COALESCE(e.value, 0) * COALESCE(r.features[e.key], 0))
                                   FROM (SELECT unnest(map_entries(c.coefficients)) AS e)), 0) AS predicted_gmv
    FROM gmv_requests r LEFT JOIN cur c ON lower(trim(r.city)) = c.city),
  req AS (
    SELECT * FROM (SELECT *, row_number() OVER (
                       PARTITION BY request_id
                       ORDER BY received_at NULLS LAST, ts NULLS LAST, city NULLS LAST, predicted_gmv NULLS LAST) AS rn
                   FROM predicted) WHERE rn = 1)"""

REQUEST_BATCH_SCORING_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT request_id, ts, lower(trim(city)) AS city, predicted_gmv, model_version,
       {{'lower': predicted_gmv * 0.95, 'upper': predicted_gmv * 1.05}} AS confidence_interval
FROM req WHERE model_version IS NOT NULL
"""

SCORING_REJECTS_SQL = f"""
WITH {_REQUESTS_SQL}
SELECT request_id, city,
       CASE WHEN city IS NULL OR trim(city) = '' THEN 'missing city' ELSE 'model not found' END AS reason
FROM req WHERE model_version IS NULL
"""

BEST_EPOCH_PER_RUN_SQL = """
WITH v AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY logged_at DESC, value DESC) AS rn
                 FROM training_history
                 WHERE metric = 'val_loss' AND value IS NOT NULL AND NOT isnan(value))
  WHERE rn = 1)
SELECT run_id, min(experiment) AS experiment,
       CAST(arg_min(epoch, (value, epoch)) AS INTEGER) AS best_epoch,
       min(value) AS best_val_loss, count(*) AS epochs
FROM v GROUP BY run_id
"""

SERVED_FORECAST_ACCURACY_SQL = f"""
WITH scored AS ({REQUEST_BATCH_SCORING_SQL}),
outcomes AS (SELECT request_id, actual_gmv AS y FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY observed_at DESC,
                               actual_gmv IS NOT NULL AND NOT isnan(actual_gmv) DESC, actual_gmv DESC) AS rn
  FROM gmv_outcomes) WHERE rn = 1 AND actual_gmv IS NOT NULL AND NOT isnan(actual_gmv)),
j AS (SELECT s.city, CAST(date_trunc('month', timezone('UTC', s.ts)) AS DATE) AS month, s.predicted_gmv AS f,
             CASE WHEN NOT isnan(s.predicted_gmv) THEN o.y END AS y
      FROM scored s LEFT JOIN outcomes o USING (request_id))
SELECT city, month, count(*) AS requests, count(y) AS matched, avg(abs(y - f)) AS mae, sqrt(avg((y - f) * (y - f))) AS rmse,
       100 * avg(abs(y - f) / greatest(abs(y), 1e-8)) AS mape,
       count(*) FILTER (WHERE y BETWEEN least(0.95 * f, 1.05 * f) AND greatest(0.95 * f, 1.05 * f)) AS inside_band
FROM j GROUP BY city, month
"""

RUN_METRIC_PIVOT_SQL = """
WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch, metric ORDER BY logged_at DESC) AS rn
                 FROM training_history) WHERE rn = 1)
SELECT run_id, epoch,
       max(value) FILTER (WHERE metric = 'train_loss') AS train_loss,
       max(value) FILTER (WHERE metric = 'val_loss') AS val_loss,
       max(value) FILTER (WHERE metric = 'train_accuracy') AS train_accuracy,
       max(value) FILTER (WHERE metric = 'val_accuracy') AS val_accuracy,
       max(value) FILTER (WHERE metric = 'learning_rate') AS learning_rate
FROM l GROUP BY run_id, epoch
"""
