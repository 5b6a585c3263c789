"""Staging-to-core order loading.

``clean_staged_orders`` turns raw staged rows into core order rows: ids and
text trimmed of spaces, UTC order date, upper-case status, missing amounts
as 0.00, a first-order flag and processing hours; identical results
collapse.  ``CoreOrderStore`` keeps the core table current from batches of
staged rows (one batch per ``ingested_at``) with the upsert rule: a new
order is inserted whole, a known order takes the batch's status and amount
and the batch's load time as ``dw_updated_at``.

The store is merge-on-read.  A run writes only the cleaned rows of the
batches it applies, stamped with their load time, and then one log entry per batch; the
current table folds all committed rows per ``order_id`` in one
aggregation (first batch gives the stored columns, last batch the status,
amount and update time).  Applying a batch therefore costs the size of the
batch, not of the table, and the fold gives exactly the table that applying
the batches one after another in load order would give.  Periodic
compaction folds the history into a base of one row per order, so reads
do not grow with the number of loads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from harbor.functions.columns import hours_between, utc_date

TEXT_COLUMNS = ["order_id", "customer_id", "payment_method", "shipping_address",
                "city", "province", "postal_code"]

CORE_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "total_amount",
                "payment_method", "shipping_address", "city", "province", "postal_code",
                "is_first_order", "order_processing_time_hours", "dw_created_at"]

CORE_TABLE_COLUMNS = CORE_COLUMNS + ["dw_updated_at"]

STAGING_COLUMNS = ["order_id", "customer_id", "order_date", "order_status", "total_amount",
                   "payment_method", "shipping_address", "city", "province", "postal_code",
                   "created_at", "updated_at", "ingested_at"]


def reject_reason() -> Column:
    """Why a staged row fails the load's not-null checks (null if it passes)."""
    return (F.when(F.col("order_id").isNull(), "missing order_id")
            .when(F.col("customer_id").isNull(), "missing customer_id")
            .when(F.col("order_date").isNull(), "missing order_date"))


def passes_checks() -> Column:
    return (F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
            & F.col("order_date").isNotNull())


def staging_rejects(staging: DataFrame) -> DataFrame:
    """Staged rows failing the not-null checks, unchanged, with the reason."""
    return (staging.select(*STAGING_COLUMNS)
            .withColumn("reject_reason", reject_reason())
            .where(F.col("reject_reason").isNotNull()))


def first_order_flags(kept: DataFrame, group: list[str]) -> DataFrame:
    """One row per ``_order`` (hashed order id) that holds first orders, with their
    (group…, customer_id, order_date) in the array ``_firsts``.

    A row is a first order iff no other row of its customer (untrimmed id,
    within the group) has an order time earlier than or equal to its own.
    That is: its time is the customer's earliest and no other row shares it.
    Two partial aggregations find the earliest time and how many rows hold
    it, so a customer with a huge share of the rows never lands in a single
    task as it would in a window partitioned by customer.
    """
    per_time = kept.groupBy(*group, "customer_id", "order_date").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_order").alias("_order"))
    firsts = (per_time.groupBy(*group, "customer_id")
              .agg(F.min("order_date").alias("order_date"),
                   F.min_by("_n", "order_date").alias("_n_first"),
                   F.min_by("_order", "order_date").alias("_order"))
              .where(F.col("_n_first") == 1))
    return firsts.groupBy("_order").agg(
        F.collect_list(F.struct(*group, "customer_id", "order_date")).alias("_firsts"))


def clean_staged_orders(staging: DataFrame, load_time: Column | None = None,
                        batch_col: str | None = None) -> DataFrame:
    """Core order rows from staged rows.

    ``load_time`` stamps ``dw_created_at``.  With ``batch_col`` every batch
    (rows sharing that column) is cleaned on its own: first orders are
    found within the batch, the batch value is the load time and is kept
    as ``_batch``.

    Whole rows are shuffled once, by order: flags find their rows there, and so do copies.
    """
    kept = staging.where(passes_checks()).withColumn("_order", F.xxhash64(F.trim("order_id")))
    group = [batch_col] if batch_col else []
    flagged = kept.join(first_order_flags(kept, group), on="_order", how="left")
    first = F.array_contains("_firsts", F.struct(*group, "customer_id", "order_date"))
    created = F.col(batch_col) if batch_col else load_time
    if created is None:
        raise ValueError("a load time or a batch column is needed")
    cols = [F.trim(F.col(c)).alias(c) for c in ("order_id", "customer_id")]
    cols += [
        utc_date("order_date").alias("order_date"),
        F.upper(F.trim(F.col("order_status"))).alias("order_status"),
        F.coalesce(F.col("total_amount"), F.lit(0).cast("decimal(12,2)")).alias("total_amount"),
    ]
    cols += [F.trim(F.col(c)).alias(c) for c in TEXT_COLUMNS[2:]]
    cols += [
        F.coalesce(first, F.lit(False)).alias("is_first_order"),
        hours_between("updated_at", "created_at").alias("order_processing_time_hours"),
        created.cast("timestamp").alias("dw_created_at"),
    ]
    if batch_col:
        cols.append(F.col(batch_col).alias("_batch"))
    return flagged.select("_order", *cols).distinct().drop("_order")


def fold_committed_rows(rows: DataFrame) -> DataFrame:
    """Committed rows folded to one row per order_id, in the committed-row layout.

    Stored columns come from the row with the earliest load (``_first``),
    status and amount from the latest (``_last``).  The fold is associative:
    folding already folded rows together with newer ones gives the same
    result as folding all rows, which is what makes compaction exact.
    Each batch holds an order at most once, so rows are brought together first:
    they are sorted once, in small partitions, and not before the shuffle too.
    """
    latest = ("order_status", "total_amount")
    # one aggregate per column, so that a job shuffles only the columns it reads
    return rows.repartition("order_id").groupBy("order_id").agg(
        *[F.max_by(c, "_last").alias(c) if c in latest else F.min_by(c, "_first").alias(c)
          for c in CORE_COLUMNS if c != "order_id"],
        F.min("_first").alias("_first"),
        F.max("_last").alias("_last"))


def fold_core_rows(rows: DataFrame) -> DataFrame:
    """The current core table from committed rows (``_first``/``_last`` load times).

    ``dw_updated_at`` is the latest load time when the order was loaded
    more than once.
    """
    folded = fold_committed_rows(rows)
    return folded.select(
        *CORE_COLUMNS,
        F.when(F.col("_last") > F.col("_first"), F.col("_last"))
        .cast("timestamp").alias("dw_updated_at"))


class DuplicateOrderError(ValueError):
    """One batch holds an order_id in two different cleaned rows."""


class CoreOrderStore:
    """Core orders kept current by committed batches of staged rows.

    Layout below ``path``: ``rows/load=N`` (cleaned rows of the batches that run N
    applied, with their load time) and ``log/load=N`` (one commit per batch, numbered in
    load order).  Rows count only once their batch is in the log, so a job that stops
    half way leaves no trace; the next run applies the batches after the last commit.
    Rerunning committed batches is a no-op.

    Compaction keeps reads proportional to the table rather than to its
    load history: ``base/upto=N`` holds the fold of every run up to N
    (one row per order_id), recorded in ``base_log/upto=N`` once written.
    Reads fold the newest recorded base with the runs after it.  With
    ``compact_every`` set, a run that leaves that many runs after the
    base writes a new base.
    """

    def __init__(self, spark: SparkSession, path: str, compact_every: int | None = 32):
        self.spark = spark
        self.path = path.rstrip("/")
        self.compact_every = compact_every

    # -- reading -------------------------------------------------------
    def log(self) -> DataFrame:
        """Commits: commit int, batch timestamp, rows long, load int."""
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self.path + "/log")
        except AnalysisException:
            return self.spark.createDataFrame([], _LOG_SCHEMA)

    def loads(self) -> list[int]:
        """Runs that committed something, a few per day: small by construction."""
        return sorted(r[0] for r in self.log().select("load").distinct().collect())

    def last_commit(self) -> int | None:
        return self.log().agg(F.max("commit")).first()[0]

    def base_upto(self) -> int | None:
        """The last run folded into the newest recorded base, if any."""
        try:
            return self.spark.read.schema("upto int").parquet(self.path + "/base_log") \
                .agg(F.max("upto")).first()[0]
        except AnalysisException:
            return None

    def _rows_of(self, loads: list[int]) -> DataFrame:
        if not loads:
            return self.spark.createDataFrame([], _ROWS_SCHEMA)
        return (self.spark.read.schema(_ROWS_SCHEMA).parquet(self.path + "/rows")
                .where(F.col("load").isin(loads)))

    def committed_rows(self) -> DataFrame:
        loads, upto = self.loads(), self.base_upto()
        if upto is None:
            return self._rows_of(loads)
        base = self.spark.read.schema(_ROWS_SCHEMA).parquet(f"{self.path}/base/upto={upto}")
        later = [n for n in loads if n > upto]
        return base.unionByName(self._rows_of(later)) if later else base

    def compact(self) -> int | None:
        """Fold all committed rows into a new base; returns the run it reaches.

        The base counts only once its ``base_log`` entry is written, so a job
        lost half way leaves the previous base in force.
        """
        loads = self.loads()
        if not loads:
            return None
        upto = loads[-1]
        if self.base_upto() == upto:
            return upto
        (fold_committed_rows(self.committed_rows()).withColumn("load", F.lit(upto))
         .write.mode("overwrite").parquet(f"{self.path}/base/upto={upto}"))
        self.spark.createDataFrame([(upto,)], "upto int").coalesce(1) \
            .write.mode("overwrite").parquet(f"{self.path}/base_log/upto={upto}")
        return upto

    def current(self) -> DataFrame:
        """The core orders table as of the last commit."""
        return fold_core_rows(self.committed_rows())

    def as_of(self, commit: int) -> DataFrame:
        """The core orders table as it was after a commit, from the full history."""
        batches = self.log().where(F.col("commit") <= commit).select(F.col("batch").alias("_first"))
        return fold_core_rows(self._rows_of(self.loads()).join(batches, "_first", "left_semi"))

    # -- writing -------------------------------------------------------
    def pending(self, staging: DataFrame, batch_col: str = "ingested_at") -> DataFrame:
        """The staged rows of batches not committed yet.

        The log has one row per batch.  It is sent to the staged rows, which would
        otherwise be shuffled whole, with every batch in one task.
        """
        log = self.log().select(F.col("batch").alias(batch_col))
        return staging.join(F.broadcast(log), on=batch_col, how="left_anti")

    def apply(self, staging: DataFrame, batch_col: str = "ingested_at",
              quarantine_path: str | None = None) -> int:
        """Apply every batch of ``staging`` not committed yet, one commit per batch.

        Returns the number of batches applied.  All pending batches are cleaned in one
        pass and committed in load order.  Rows failing the not-null checks go to
        ``quarantine_path`` when given.  If a batch holds an order_id in two different
        cleaned rows, the batches before it are committed and DuplicateOrderError is
        raised.
        """
        pending = self.pending(staging, batch_col)
        if pending.isEmpty():
            return 0
        load = max(self.loads(), default=-1) + 1
        if quarantine_path:
            (staging_rejects(pending).write.mode("overwrite")
             .parquet(f"{quarantine_path}/load={load}"))
        cleaned = clean_staged_orders(pending, batch_col=batch_col)
        written = self._write_rows(cleaned.withColumn("_first", F.col("_batch"))
                                   .withColumn("_last", F.col("_batch")).drop("_batch"), load)
        repeated = written.groupBy("_first", "order_id").count().where("count > 1")
        conflict = repeated.orderBy("_first", "order_id").first()
        batches = pending.groupBy(F.col(batch_col).alias("batch")).count()
        if conflict:
            batches = batches.where(F.col("batch") < F.lit(conflict["_first"]))
            load += 1  # the rows just written are never committed
            self._write_rows(written.where(F.col("_first") < F.lit(conflict["_first"])), load)
        applied = self._commit(batches, load)
        if conflict:
            raise DuplicateOrderError("order_id repeated with different values in a batch: "
                                      f"{conflict['order_id']} @ {conflict['_first']}")
        upto = self.base_upto()
        if self.compact_every and sum(upto is None or n > upto for n in self.loads()) >= self.compact_every:
            self.compact()
        return applied

    def _write_rows(self, rows: DataFrame, load: int) -> DataFrame:
        path = f"{self.path}/rows/load={load}"
        rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _commit(self, batches: DataFrame, load: int) -> int:
        """Log each batch as a commit of its own, in load order."""
        last = self.last_commit()
        entries = [(i, r["batch"], r["count"]) for i, r in enumerate(
            batches.orderBy("batch").collect(), 0 if last is None else last + 1)]  # one row per batch
        if entries:
            self.spark.createDataFrame(entries, "commit int, batch timestamp, rows long").coalesce(1) \
                .write.mode("overwrite").parquet(f"{self.path}/log/load={load}")
        return len(entries)


_LOG_SCHEMA = "commit int, batch timestamp, rows long, load int"
_ROWS_SCHEMA = (
    "order_id string, customer_id string, order_date date, order_status string, "
    "total_amount decimal(12,2), payment_method string, shipping_address string, city string, "
    "province string, postal_code string, is_first_order boolean, "
    "order_processing_time_hours double, dw_created_at timestamp, _first timestamp, "
    "_last timestamp, load int")


def key_integrity(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """Null and repeated natural keys per raw table.

    ``tables`` maps a table name to (DataFrame, key columns).  String keys
    are compared after trimming spaces; case matters.
    """
    out = None
    for name, (df, keys) in tables.items():
        cols = [F.trim(F.col(k)).alias(k) if dict(df.dtypes)[k] == "string" else F.col(k)
                for k in keys]
        k = df.select(*cols)
        any_null = F.greatest(*[F.col(c).isNull() for c in keys]) if len(keys) > 1 \
            else F.col(keys[0]).isNull()
        # one row per distinct key (nulls grouped), then one summary row
        per_key = k.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.max(any_null).alias("has_null"))
        dup = (~F.col("has_null")) & (F.col("n") > 1)
        row = per_key.agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(0)).alias("null_rows"),
            F.count_if(dup).alias("duplicate_keys"),
            F.sum(F.when(dup, F.col("n") - 1).otherwise(0)).alias("excess_rows"),
        ).select(
            F.lit(name).alias("table_name"), F.lit(", ".join(keys)).alias("key_columns"),
            *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
              for c in ("row_count", "null_rows", "duplicate_keys", "excess_rows")])
        out = row if out is None else out.unionByName(row)
    return out
