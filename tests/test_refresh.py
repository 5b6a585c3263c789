"""The warehouse load: whole loads become current together, failed ones never do."""

import os
import shutil

import pytest

from harbor.plans import refresh as R
from harbor.plans import star as S
from harbor.published import PublishedTables
from tests.oracle import assert_matches_sql, normalise, spark_rows

RAW = ["staging_orders", "order_lines", "product_catalog", "customer_snapshots"]


def test_refresh_matches_sql_and_counts_every_line(spark, sf001):
    report = R.warehouse_refresh(spark, sf001)
    assert_matches_sql(report, R.WAREHOUSE_REFRESH_SQL, sf001)
    rows = {r.table_name: r.row_count for r in report.collect()}
    lines = spark.read.parquet(f"{sf001}/order_lines.parquet").distinct().count()
    assert rows["fact_orders"] + rows["line_rejects"] == lines


def test_failed_load_leaves_the_previous_one_in_force(spark, sf0001, tmp_path, monkeypatch):
    data = str(tmp_path)
    for name in RAW:
        shutil.copyfile(os.path.join(sf0001, f"{name}.parquet"), os.path.join(data, f"{name}.parquet"))
        os.chmod(os.path.join(data, f"{name}.parquet"), 0o644)  # the catalogue is written again below
    first = normalise(spark_rows(R.warehouse_refresh(spark, data)))
    held = S.dim_products_load(spark, data)
    count, before = held.count(), R.WarehouseLoad(spark, data).tables.manifest()
    assert normalise(spark_rows(R.warehouse_refresh(spark, data))) == first     # nothing new: same load
    assert R.WarehouseLoad(spark, data).tables.manifest() == before

    # a shorter catalogue arrives, and the load breaks after the products are written
    catalogue = spark.read.parquet(f"{data}/product_catalog.parquet").limit(5).toPandas()
    catalogue.to_parquet(f"{data}/product_catalog.parquet", coerce_timestamps="us")
    with monkeypatch.context() as broken:
        broken.setattr(R, "order_line_facts", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            R.warehouse_refresh(spark, data)
    load = R.WarehouseLoad(spark, data)
    assert load.tables.manifest() == before
    log = spark.read.parquet(load.tables.folder + "/run_log").orderBy("logged_at").collect()
    assert [r.status for r in log] == ["started", "succeeded", "started", "failed"] and "ZeroDivision" in log[-1].error

    report = {r.table_name: r for r in R.warehouse_refresh(spark, data).collect()}
    assert report["dim_products"].row_count == 5 and report["fact_orders"].orphan_keys > 0
    assert held.count() == count                     # what an earlier result reads is still there


def test_tables_change_together(spark, tmp_path):
    tables = PublishedTables(spark, str(tmp_path))
    assert tables.read("a") is None
    one, two = (tables.write(n, spark.range(3)) for n in "ab")
    assert tables.manifest() == {}
    tables.publish({"a": (one, "x"), "b": (two, "x")})
    assert tables.replace("a", spark.range(1), "y").count() == 1
    assert tables.read("b").count() == 3 and tables.manifest()["a"][1] == "y"
    assert tables.current_or("a", "y", lambda: 1 / 0).count() == 1
    assert tables.current_or("a", "z", lambda: spark.range(2)).count() == 2
