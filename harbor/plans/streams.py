"""Streaming jobs: core orders, city GMV totals, request scoring and monitoring.

Each job reads a raw table as a file stream, runs the streaming query to
the end of the files present (available-now trigger) with its checkpoint
below the session workspace, and returns the table the stream keeps.  The
checkpoint folder is stable per source folder, so running a job again
resumes where the last run stopped: files already read are not read again
and nothing is applied, counted or scored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harbor.operators.orders import CORE_TABLE_COLUMNS, CoreOrderStore
from harbor.session import state_dir
from harbor.sources.tables import read_table, read_table_stream
from harbor.streaming.gmv import CityGmvStream
from harbor.streaming.monitoring import RequestMonitor
from harbor.streaming.orders import CoreOrderStream
from harbor.streaming.requests import RequestScoringStream


def core_orders_stream_upsert(spark: SparkSession, data_dir: str,
                              max_files_per_trigger: int | None = None,
                              source_complete: bool = False) -> DataFrame:
    """Core orders kept current from staged orders read as a stream.

    Same upsert rule and result as the batch load; rows failing the
    not-null checks go to the stream's quarantine folder.  A load batch is
    committed once a newer batch has arrived.  The rows that have come of the
    newest one are in the result, but it stays open for the next run unless
    ``source_complete`` says no more of its rows will come.
    """
    folder = state_dir(spark, "core_orders_stream", data_dir)
    job = CoreOrderStream(spark, CoreOrderStore(spark, folder + "/store"), folder)
    job.run(read_table_stream(spark, data_dir, "staging_orders", max_files_per_trigger),
            source_complete=source_complete)
    return job.current().select(*CORE_TABLE_COLUMNS)


def city_gmv_stream_totals(spark: SparkSession, data_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """City-day GMV totals from merchant reports read as a stream, corrections applied."""
    job = CityGmvStream(spark, state_dir(spark, "city_gmv_stream", data_dir))
    job.run(read_table_stream(spark, data_dir, "merchant_daily", max_files_per_trigger))
    return job.totals()


def _scoring_job(spark: SparkSession, data_dir: str,
                 max_files_per_trigger: int | None) -> RequestScoringStream:
    job = RequestScoringStream(spark, read_table(spark, data_dir, "city_models"),
                               state_dir(spark, "request_scoring_stream", data_dir))
    job.run(read_table_stream(spark, data_dir, "gmv_requests", max_files_per_trigger))
    return job


def request_stream_scoring(spark: SparkSession, data_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Scored requests from the request stream, each request once; rejects in a second sink."""
    return _scoring_job(spark, data_dir, max_files_per_trigger).scored()


def request_stream_rejects(spark: SparkSession, data_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """The reject sink of the request stream."""
    return _scoring_job(spark, data_dir, max_files_per_trigger).rejected()


def request_monitoring_windows(spark: SparkSession, data_dir: str, window: str = "1 hour",
                               lateness: str = "10 minutes",
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Per window and city: requests, predictions and a latency histogram.

    The stream writes a window once time has passed it and corrects it when a late row
    changes it.  The newest windows, still open when the input ends, are added with
    their counts so far.
    """
    job = RequestMonitor(spark, read_table(spark, data_dir, "city_models"),
                         state_dir(spark, "request_monitoring", data_dir), window, lateness)
    job.run(read_table_stream(spark, data_dir, "gmv_requests", max_files_per_trigger))
    return job.windows().unionByName(job.open_windows())


# Reference SQL (DuckDB).  The stream results restate the batch rules.

CITY_GMV_STREAM_TOTALS_SQL = """
WITH md AS (
  SELECT merchant_id, ds, lower(trim(city)) AS city, reported_at,
         gmv IS NOT NULL AND NOT isnan(gmv) AS ok,
         CASE WHEN gmv IS NULL OR isnan(gmv) THEN 0.0 ELSE gmv END AS g
  FROM merchant_daily WHERE city IS NOT NULL),
kept AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY merchant_id, ds
                                             ORDER BY reported_at DESC, ok DESC, g DESC) AS rn
                 FROM md) WHERE rn = 1)
SELECT city, ds, sum(g) AS gmv, count(*) AS merchants FROM kept GROUP BY city, ds
"""

REQUEST_MONITORING_WINDOWS_SQL = """
WITH cur AS (
  SELECT DISTINCT lower(trim(city)) AS city FROM city_models),
req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at NULLS LAST, ts NULLS LAST, city NULLS LAST) AS rn
                 FROM gmv_requests) WHERE rn = 1),
scored AS (
  SELECT request_id FROM req WHERE lower(trim(city)) IN (SELECT city FROM cur)),
r AS (
  SELECT date_trunc('hour', timezone('UTC', g.received_at)) AS window_start,
         COALESCE(lower(trim(g.city)), 'unknown') AS city,
         g.request_id IN (SELECT request_id FROM scored) AS predicted,
         (epoch_us(g.received_at) - epoch_us(g.ts)) / 1e6 AS latency
  FROM gmv_requests g)
SELECT window_start, city, count(*) AS requests,
       count(*) FILTER (WHERE predicted) AS predictions,
       count(*) FILTER (WHERE latency <= 1) AS latency_le_1s,
       count(*) FILTER (WHERE latency > 1 AND latency <= 5) AS latency_le_5s,
       count(*) FILTER (WHERE latency > 5 AND latency <= 60) AS latency_le_60s,
       count(*) FILTER (WHERE latency > 60) AS latency_gt_60s
FROM r GROUP BY window_start, city
"""
