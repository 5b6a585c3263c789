"""Warehouse jobs: staging to core orders, quarantine, upserts, key checks.

Each job takes the session and the folder holding the raw tables and
returns a DataFrame.  Tables a job persists go below the session's
workspace folder (see ``harbor.session``).
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbor.operators.orders import (CORE_COLUMNS, CORE_TABLE_COLUMNS, CoreOrderStore,
                                     clean_staged_orders, key_integrity, staging_rejects)
from harbor.operators.lifetime import retention_by_cohort
from harbor.operators.sqljob import SqlJobError, SqlJobRun, run_sql_script
from harbor.session import run_dir, state_dir
from harbor.sources.tables import read_table


def latest_load_time(staging: DataFrame) -> dt.datetime:
    """The default load time of a one-off load: the newest ingested_at."""
    return staging.agg(F.max("ingested_at")).first()[0]


def staging_to_core_load(spark: SparkSession, data_dir: str,
                         load_time: dt.datetime | None = None) -> DataFrame:
    """Clean one load of staged orders and write them to a core orders table.

    Rows with a null order_id, customer_id or order_date are left out;
    identical cleaned rows collapse.  ``dw_created_at`` is the load time
    (default: the newest ingested_at of the staged rows).
    """
    staging = read_table(spark, data_dir, "staging_orders")
    when = load_time or latest_load_time(staging)
    cleaned = clean_staged_orders(staging, load_time=F.lit(when).cast("timestamp"))
    out = run_dir(spark, "core_orders_load")
    cleaned.select(*CORE_COLUMNS).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


SQL_FOLDER = os.path.join(os.path.dirname(__file__), "sql")


def sql_file(name: str) -> str:
    """Text of a SQL script shipped with the package."""
    with open(os.path.join(SQL_FOLDER, name), encoding="utf-8") as f:
        return f.read()


def run_staging_to_core_script(spark: SparkSession, staging: DataFrame, out: str,
                               load_time: dt.datetime) -> SqlJobRun:
    """Run the staging-to-core SQL file over ``staging``, loading a table at ``out``.

    The run log (one row per statement: number, text, status, error, start
    and end time) is written next to the table as ``<out>_run_log``, also
    when a statement fails, before the failure is raised.
    """
    tag = uuid.uuid4().hex[:12]
    view, table = f"staged_orders_{tag}", f"core_orders_{tag}"
    staging.createOrReplaceTempView(view)
    args = {"staging_table": view, "core_table": table, "core_location": out,
            "load_time": load_time}
    try:
        run = run_sql_script(spark, sql_file("staging_to_core.sql"), "staging_to_core", args)
    except SqlJobError as err:
        SqlJobRun(err.job, err.records).log_frame(spark).coalesce(1) \
            .write.mode("overwrite").parquet(out + "_run_log")
        raise
    finally:
        spark.catalog.dropTempView(view)
    run.log_frame(spark).coalesce(1).write.mode("overwrite").parquet(out + "_run_log")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    return run


def sql_job_runner(spark: SparkSession, data_dir: str,
                   load_time: dt.datetime | None = None) -> DataFrame:
    """The staging-to-core load run as a SQL job, statement by statement.

    Same rules as :func:`staging_to_core_load`, stated in the packaged SQL
    file; each statement is logged when it starts and when it succeeds or
    fails, and the first failure fails the job.  Returns the loaded table.
    """
    staging = read_table(spark, data_dir, "staging_orders")
    out = run_dir(spark, "core_orders_sql_job")
    run_staging_to_core_script(spark, staging, out, load_time or latest_load_time(staging))
    return spark.read.parquet(out)


def staging_order_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged rows failing the not-null checks, with the reason."""
    staging = read_table(spark, data_dir, "staging_orders")
    out = run_dir(spark, "staging_quarantine")
    staging_rejects(staging).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def core_store(spark: SparkSession, data_dir: str) -> CoreOrderStore:
    return CoreOrderStore(spark, state_dir(spark, "core_orders", data_dir))


def core_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The core orders table with every staged batch applied.

    Batches already committed by an earlier run are skipped, so downstream
    jobs share one incremental load instead of replaying the staging table.
    """
    store = core_store(spark, data_dir)
    store.apply(read_table(spark, data_dir, "staging_orders"),
                quarantine_path=state_dir(spark, "core_orders_quarantine", data_dir))
    return store.current()


def core_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all staged batches in load order to core orders; the final table."""
    return core_orders(spark, data_dir).select(*CORE_TABLE_COLUMNS)


def customer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total spend and order count per customer over core orders."""
    return customer_totals(core_orders(spark, data_dir))


def customer_totals(core: DataFrame) -> DataFrame:
    return core.groupBy("customer_id").agg(
        F.sum("total_amount").cast("decimal(12,2)").alias("total_lifetime_value"),
        F.count(F.lit(1)).cast("int").alias("total_orders"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per monthly cohort of new customers: who orders again in later months, and for how much."""
    return retention_by_cohort(core_orders(spark, data_dir))


def key_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null and repeated natural keys in the raw inputs of the warehouse load."""
    def t(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    return key_integrity({
        "staging_orders": (t("staging_orders"), ["order_id"]),
        "order_lines": (t("order_lines"), ["order_id", "line_no"]),
        "customer_snapshots": (t("customer_snapshots"), ["customer_id", "snapshot_date"]),
        "product_catalog": (t("product_catalog"), ["product_id"]),
    })


# Reference SQL (DuckDB, tables as views under their names).  They restate
# the jobs independently: the first-order flag as the literal running count
# over a RANGE frame, the upsert as first/last load per order by row_number.

_KEPT_SQL = """
  SELECT * FROM staging_orders
  WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL"""

_CLEAN_COLUMNS_SQL = """
    trim(order_id) AS order_id, trim(customer_id) AS customer_id,
    CAST(timezone('UTC', order_date) AS DATE) AS order_date,
    upper(trim(order_status)) AS order_status,
    CAST(COALESCE(total_amount, 0.00) AS DECIMAL(12,2)) AS total_amount,
    trim(payment_method) AS payment_method, trim(shipping_address) AS shipping_address,
    trim(city) AS city, trim(province) AS province, trim(postal_code) AS postal_code,
    n_upto = 1 AS is_first_order,
    (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 AS order_processing_time_hours"""

STAGING_TO_CORE_LOAD_SQL = f"""
WITH kept AS ({_KEPT_SQL}),
flagged AS (
  SELECT *, COUNT(*) OVER (PARTITION BY customer_id ORDER BY order_date
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_upto
  FROM kept)
SELECT DISTINCT {_CLEAN_COLUMNS_SQL},
    timezone('UTC', (SELECT max(ingested_at) FROM staging_orders)) AS dw_created_at
FROM flagged
"""

STAGING_ORDER_REJECTS_SQL = """
SELECT *, CASE WHEN order_id IS NULL THEN 'missing order_id'
               WHEN customer_id IS NULL THEN 'missing customer_id'
               ELSE 'missing order_date' END AS reject_reason
FROM staging_orders
WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL
"""

CORE_ORDERS_UPSERT_SQL = f"""
WITH kept AS ({_KEPT_SQL}),
flagged AS (
  SELECT *, COUNT(*) OVER (PARTITION BY ingested_at, customer_id ORDER BY order_date
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n_upto
  FROM kept),
cleaned AS (
  SELECT DISTINCT {_CLEAN_COLUMNS_SQL}, ingested_at AS batch FROM flagged),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY batch) AS rn_first,
            row_number() OVER (PARTITION BY order_id ORDER BY batch DESC) AS rn_last,
            count(*) OVER (PARTITION BY order_id) AS loads
  FROM cleaned)
SELECT f.order_id, f.customer_id, f.order_date, l.order_status, l.total_amount,
       f.payment_method, f.shipping_address, f.city, f.province, f.postal_code,
       f.is_first_order, f.order_processing_time_hours,
       timezone('UTC', f.batch) AS dw_created_at,
       CASE WHEN f.loads > 1 THEN timezone('UTC', l.batch) END AS dw_updated_at
FROM ranked f JOIN ranked l ON f.order_id = l.order_id AND f.rn_first = 1 AND l.rn_last = 1
"""

CUSTOMER_ROLLUP_SQL = f"""
WITH core AS ({CORE_ORDERS_UPSERT_SQL})
SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(12,2)) AS total_lifetime_value,
       CAST(count(*) AS INTEGER) AS total_orders
FROM core GROUP BY customer_id
"""

COHORT_RETENTION_SQL = f"""
WITH o AS (SELECT customer_id, CAST(date_trunc('month', order_date) AS DATE) AS month, total_amount
           FROM ({CORE_ORDERS_UPSERT_SQL})),
c AS (SELECT customer_id, min(month) AS cohort FROM o GROUP BY customer_id),
size AS (SELECT cohort, count(*) AS customers FROM c GROUP BY cohort),
grid AS (SELECT cohort, customers, unnest(range(0, date_diff('month', cohort, (SELECT max(month) FROM o)) + 1)) AS month_no
         FROM size)
SELECT g.cohort, CAST(g.month_no AS INTEGER) AS month_no, g.customers, count(DISTINCT o.customer_id) AS active,
       count(DISTINCT o.customer_id) / g.customers AS retention,
       CAST(COALESCE(sum(o.total_amount), 0) AS DECIMAL(18,2)) AS revenue
FROM grid g LEFT JOIN (SELECT o.*, c.cohort FROM o JOIN c USING (customer_id)) o
  ON o.cohort = g.cohort AND date_diff('month', o.cohort, o.month) = g.month_no
GROUP BY g.cohort, g.month_no, g.customers
"""

KEY_INTEGRITY_CHECK_SQL = """
WITH k AS (
  SELECT 'staging_orders' AS table_name, 'order_id' AS key_columns,
         trim(order_id) AS k1, NULL::VARCHAR AS k2, order_id IS NULL AS has_null FROM staging_orders
  UNION ALL
  SELECT 'order_lines', 'order_id, line_no', trim(order_id), CAST(line_no AS VARCHAR),
         order_id IS NULL OR line_no IS NULL FROM order_lines
  UNION ALL
  SELECT 'customer_snapshots', 'customer_id, snapshot_date', trim(customer_id),
         CAST(snapshot_date AS VARCHAR), customer_id IS NULL OR snapshot_date IS NULL
  FROM customer_snapshots
  UNION ALL
  SELECT 'product_catalog', 'product_id', trim(product_id), NULL, product_id IS NULL
  FROM product_catalog),
per_key AS (
  SELECT table_name, key_columns, k1, k2, has_null, count(*) AS n FROM k
  GROUP BY ALL)
SELECT table_name, key_columns, sum(n)::BIGINT AS row_count,
       sum(CASE WHEN has_null THEN n ELSE 0 END)::BIGINT AS null_rows,
       count(*) FILTER (WHERE NOT has_null AND n > 1)::BIGINT AS duplicate_keys,
       COALESCE(sum(n - 1) FILTER (WHERE NOT has_null AND n > 1), 0)::BIGINT AS excess_rows
FROM per_key GROUP BY table_name, key_columns
"""

SQL_JOB_RUNNER_SQL = f"""
SELECT *, CAST(NULL AS TIMESTAMP) AS dw_updated_at FROM ({STAGING_TO_CORE_LOAD_SQL})
"""
