"""Explicit schemas of the raw retail tables and their readers.

Tables are Parquet files ``<folder>/<name>.parquet``.  Reading with a
declared schema keeps types fixed (no inference) and lets Catalyst prune
columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S, _D, _L, _I, _TS, _DT = (T.StringType(), T.DoubleType(), T.LongType(),
                            T.IntegerType(), T.TimestampType(), T.DateType())
_MONEY = T.DecimalType(12, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "staging_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("order_date", _TS), ("order_status", _S),
        ("total_amount", _MONEY), ("payment_method", _S), ("shipping_address", _S),
        ("city", _S), ("province", _S), ("postal_code", _S), ("created_at", _TS),
        ("updated_at", _TS), ("ingested_at", _TS)),
    "order_lines": _schema(
        ("order_id", _S), ("line_no", _I), ("product_id", _S), ("quantity", _I),
        ("unit_price", _MONEY), ("discount", _D)),
    "product_catalog": _schema(
        ("product_id", _S), ("product_name", _S), ("category", _S), ("brand", _S),
        ("list_price", _MONEY), ("unit_cost", _MONEY), ("created_at", _TS)),
    "customer_snapshots": _schema(
        ("customer_id", _S), ("snapshot_date", _DT), ("customer_name", _S), ("email", _S),
        ("customer_segment", _S), ("city", _S), ("province", _S), ("signup_date", _DT)),
    "merchant_daily": _schema(
        ("merchant_id", _L), ("city", _S), ("ds", _DT), ("gmv", _D), ("order_count", _I),
        ("reported_at", _TS)),
    "city_weather": _schema(
        ("city", _S), ("ds", _DT), ("temperature", _D), ("rainfall", _D), ("is_holiday", _I)),
    "city_models": _schema(
        ("city", _S), ("model_version", _S), ("intercept", _D),
        ("coefficients", T.MapType(_S, _D, True)), ("seasonal_weight", _D),
        ("registered_at", _TS)),
    "gmv_requests": _schema(
        ("request_id", _L), ("ts", _TS), ("received_at", _TS), ("city", _S),
        ("features", T.MapType(_S, _D, True))),
    "gmv_outcomes": _schema(("request_id", _L), ("actual_gmv", _D), ("observed_at", _TS)),
    "reviews": _schema(
        ("review_id", _L), ("product_id", _S), ("customer_id", _S), ("summary", _S),
        ("rate", _D), ("review_ts", _TS)),
    "songs": _schema(
        ("song_id", _S), ("name", _S), ("artists", _S), ("danceability", _D), ("energy", _D),
        ("loudness", _D), ("speechiness", _D), ("acousticness", _D), ("instrumentalness", _D),
        ("liveness", _D), ("valence", _D), ("tempo", _D), ("duration_ms", _L), ("year", _I),
        ("popularity", _I)),
    "embedding_vectors": _schema(
        ("entity_type", _S), ("entity_id", _S), ("model_version", _S),
        ("embedding", T.ArrayType(T.FloatType(), True)), ("trained_at", _TS)),
    "training_history": _schema(
        ("run_id", _S), ("experiment", _S), ("epoch", _I), ("metric", _S), ("value", _D),
        ("logged_at", _TS)),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table_stream(spark: SparkSession, data_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one raw table as a file stream with its declared schema.

    The stream source watches the folder that holds the table's files, so a
    table written as a folder of Parquet parts streams part by part; a single
    file is read through a glob on its name.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(data_dir, name)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir) \
        if _is_single_file(spark, path) else reader.parquet(path)


def _is_single_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
