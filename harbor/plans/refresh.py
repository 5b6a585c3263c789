"""One consistent load of the whole warehouse.

All pending staged batches are applied to the core orders.  Every other table is built
from that one core state, and the tables become current together.  A table is built again
only if its sources have changed since, so the jobs that read the warehouse share one load.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harbor.functions.columns import utc_date
from harbor.functions.keys import has_repeated_values, hash_key, with_unique_keys
from harbor.operators.dimensions import (customer_dimension, date_dimension, distinct_lines, fact_key_columns,
                                         location_dimension, missing_references, order_line_facts,
                                         product_dimension)
from harbor.operators.orders import CORE_TABLE_COLUMNS, passes_checks, staging_rejects
from harbor.plans.warehouse import (CORE_ORDERS_UPSERT_SQL, core_orders, customer_totals,
                                    latest_load_time)
from harbor.published import PublishedTables, source_stamp
from harbor.session import state_dir
from harbor.sources.tables import read_table, table_path

#: Tables in the order they are built, with the raw tables that each depends on.
SOURCES = {
    "core_orders": ["staging_orders"],
    "order_rejects": ["staging_orders"],
    "dim_date": ["staging_orders"],
    "dim_products": ["product_catalog"],
    "dim_locations": ["staging_orders"],
    "dim_customers": ["customer_snapshots", "staging_orders"],
    "fact_orders": ["order_lines", "staging_orders", "product_catalog", "customer_snapshots"],
    "line_rejects": ["order_lines", "staging_orders"],
}
#: The tables that a table is built from, besides its sources.
NEEDS = {
    "fact_orders": ["dim_products", "dim_locations", "dim_customers"],
}
FACT_REFERENCES = {"customer_key": "dim_customers", "product_key": "dim_products",
                   "date_key": "dim_date", "location_key": "dim_locations"}
_RUN_LOG = "run_id string, status string, tables string, error string, logged_at timestamp"


class WarehouseLoad:
    """Builds warehouse tables of a data folder and publishes them together."""

    def __init__(self, spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.load_time = load_time
        self.tables = PublishedTables(spark, state_dir(spark, "warehouse", data_dir))
        #: Tables of this load by name: those just written, or still current.
        self.loaded: dict[str, DataFrame] = {}
        self._applied: DataFrame | None = None

    def _raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def core(self) -> DataFrame:
        """The core orders of this load, with all staged batches applied.

        That is the written table if the load has it.  Without it, whoever reads them folds only
        the columns that it needs.
        """
        if "core_orders" in self.loaded:
            return self.loaded["core_orders"]
        if self._applied is None:
            self._applied = core_orders(self.spark, self.data_dir).select(*CORE_TABLE_COLUMNS)
        return self._applied

    # -- one method per table --------------------------------------------
    def _core_orders(self) -> DataFrame:
        return self.core()

    def _order_rejects(self) -> DataFrame:
        return staging_rejects(self._raw("staging_orders"))

    def _dim_date(self) -> DataFrame:
        day = utc_date("order_date")
        return date_dimension(F.min(day), F.max(day), self._raw("staging_orders").where(passes_checks()))

    def _dim_products(self) -> DataFrame:
        return product_dimension(self._raw("product_catalog"), self.tables.read("dim_products"))

    def _dim_locations(self) -> DataFrame:
        return location_dimension(self._raw("staging_orders").where(passes_checks()),
                                  self.tables.read("dim_locations"))

    def _dim_customers(self) -> DataFrame:
        return customer_dimension(self._raw("customer_snapshots"), customer_totals(self.core()))

    def _facts(self) -> DataFrame:
        when = self.load_time or latest_load_time(self._raw("staging_orders"))
        return order_line_facts(self._raw("order_lines"), self.core(), *[self.loaded[t] for t in NEEDS["fact_orders"]],
                                F.lit(when).cast("timestamp"))

    def _fact_orders(self) -> DataFrame:
        return self._fact_columns(self._facts().withColumn("order_key", hash_key(fact_key_columns())))

    @staticmethod
    def _fact_columns(keyed: DataFrame) -> DataFrame:
        # rebalance on the partition column: adaptive execution splits a hot month over
        # several writers and packs small months together
        return keyed.select(
            "order_key", "order_id", "line_no", "customer_key", "product_key", "date_key",
            "location_key", "quantity", "unit_price", "discount_amount", "net_revenue",
            "profit_margin", "dw_created_at", "dw_updated_at",
            F.trunc("order_date", "month").alias("order_month")).hint("rebalance", "order_month")

    def _line_rejects(self) -> DataFrame:
        return distinct_lines(self._raw("order_lines")).join(self.core().select("order_id"), "order_id", "left_anti")

    # -- loading ------------------------------------------------------------
    def _build(self, name: str) -> str:
        layout = ["order_month"] if name == "fact_orders" else None
        path = self.tables.write(name, getattr(self, "_" + name)(), layout)
        # Facts are joined once, with hash keys; only the stored keys are read to prove
        # them unique.  A clash, rare with 63 bits, gives other keys.
        if name == "fact_orders" and has_repeated_values(self.spark.read.parquet(path), "order_key"):
            keyed = with_unique_keys(self._facts(), fact_key_columns(), "order_key")
            path = self.tables.write(name, self._fact_columns(keyed), layout)
        return path

    def _log(self, run: str, status: str, names: list[str], error: str | None = None) -> None:
        row = (run, status, ", ".join(names), error, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], _RUN_LOG).coalesce(1).write.mode("append").parquet(self.tables.folder + "/run_log")

    def run(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        """Bring the named tables (default: all) and those they need up to date.

        The start and the success or error of every run that has something to build are
        logged.  An error leaves the previous load in force and is raised.
        """
        wanted = set(names or SOURCES)
        for name in reversed(SOURCES):
            if name in wanted:
                wanted.update(NEEDS.get(name, []))
        manifest = self.tables.manifest()
        stamps = {name: source_stamp(self.spark, [table_path(self.data_dir, t) for t in SOURCES[name]],
                                     *([self.load_time] if name == "fact_orders" else []))
                  for name in SOURCES if name in wanted}
        stale = [name for name, stamp in stamps.items() if manifest.get(name, ("", ""))[1] != stamp]
        self.loaded = {name: self.spark.read.parquet(manifest[name][0]) for name in stamps if name not in stale}
        if not stale:
            return self.loaded
        run, written = uuid.uuid4().hex, {}
        self._log(run, "started", stale)
        try:
            for name in stale:
                written[name] = self._build(name), stamps[name]
                self.loaded[name] = self.spark.read.parquet(written[name][0])
            self.tables.publish(written)
        except Exception as error:
            self._log(run, "failed", stale, repr(error)[:2000])
            raise
        self._log(run, "succeeded", stale)
        return self.loaded


def fact_orphans(loaded: dict[str, DataFrame]) -> DataFrame:
    """Fact rows whose foreign keys are null or missing from their dimension."""
    return missing_references(loaded["fact_orders"], {key: (loaded[dim], key) for key, dim in FACT_REFERENCES.items()})


def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged orders through core into the whole star schema as one consistent load.

    Reports one row per table: its rows, a control total (order amounts or net revenue)
    and, for the facts, the foreign keys without a dimension row.
    """
    loaded = WarehouseLoad(spark, data_dir).run()
    totals = {"core_orders": "total_amount", "order_rejects": "total_amount", "fact_orders": "net_revenue"}
    report = None
    for name, rows in loaded.items():
        total = F.coalesce(F.sum(totals[name]), F.lit(0)) if name in totals else F.lit(None)
        row = rows.agg(F.count(F.lit(1)).alias("row_count"), total.cast("decimal(18,2)").alias("control_total"))
        orphans = F.lit(fact_orphans(loaded).count() if name == "fact_orders" else None).cast("long")
        row = row.select(F.lit(name).alias("table_name"), "row_count", "control_total",
                         orphans.alias("orphan_keys"))
        report = row if report is None else report.unionByName(row)
    return report


# Reference SQL (DuckDB), with the orphans counted from the raw tables.
WAREHOUSE_REFRESH_SQL = f"""
WITH core AS ({CORE_ORDERS_UPSERT_SQL}),
rejects AS (SELECT total_amount FROM staging_orders
            WHERE order_id IS NULL OR customer_id IS NULL OR order_date IS NULL),
kept AS (SELECT * FROM staging_orders
         WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL),
extracts AS (SELECT DISTINCT customer_id, snapshot_date, lower(trim(customer_name)) AS a, lower(trim(email)) AS b,
                    lower(trim(customer_segment)) AS c FROM customer_snapshots),
versions AS (SELECT * FROM extracts
             WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)
             QUALIFY row_number() OVER w = 1 OR a IS DISTINCT FROM lag(a) OVER w
                     OR b IS DISTINCT FROM lag(b) OVER w OR c IS DISTINCT FROM lag(c) OVER w),
lines AS (SELECT DISTINCT * FROM order_lines),
facts AS (SELECT l.*, o.customer_id, o.order_date,
                 round(l.unit_price * l.quantity * (1 - CAST(COALESCE(l.discount, 0) AS DECIMAL(12,6))), 2) AS net
          FROM lines l JOIN core o USING (order_id)),
orphans AS (
  SELECT count(*) FILTER (WHERE product_id NOT IN (SELECT product_id FROM product_catalog))
       + count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM versions v WHERE v.customer_id = facts.customer_id
                                            AND v.snapshot_date <= facts.order_date)) AS n FROM facts)
SELECT 'core_orders' AS table_name, count(*) AS row_count,
       CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(18,2)) AS control_total, CAST(NULL AS BIGINT) AS orphan_keys FROM core
UNION ALL SELECT 'order_rejects', count(*), CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(18,2)), NULL FROM rejects
UNION ALL SELECT 'dim_date', date_diff('day', min(CAST(timezone('UTC', order_date) AS DATE)),
                                       max(CAST(timezone('UTC', order_date) AS DATE))) + 1, NULL, NULL FROM kept
UNION ALL SELECT 'dim_products', count(*), NULL, NULL FROM product_catalog
UNION ALL SELECT 'dim_locations', count(*), NULL, NULL
          FROM (SELECT DISTINCT lower(trim(city)), lower(trim(province)) FROM kept)
UNION ALL SELECT 'dim_customers', count(*), NULL, NULL FROM versions
UNION ALL SELECT 'fact_orders', count(*), CAST(COALESCE(sum(net), 0) AS DECIMAL(18,2)), (SELECT n FROM orphans) FROM facts
UNION ALL SELECT 'line_rejects', count(*), NULL, NULL FROM lines WHERE order_id NOT IN (SELECT order_id FROM core)
"""
