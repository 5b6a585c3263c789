"""Model training history reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRAINING_METRICS = ["train_loss", "val_loss", "train_accuracy", "val_accuracy", "learning_rate"]


def best_epochs(history: DataFrame, metric: str = "val_loss") -> DataFrame:
    """Per run: the least valid value of ``metric`` and the first epoch reaching it.

    Null and NaN values are left out; a repeated (run, epoch) keeps its
    latest logged row.
    """
    valid = history.where((F.col("metric") == metric) & F.col("value").isNotNull() & ~F.isnan("value"))
    per_epoch = valid.groupBy("run_id", "epoch").agg(
        F.max_by(F.struct("value", "experiment"), F.struct("logged_at", "value")).alias("v"))
    return per_epoch.groupBy("run_id").agg(
        F.min("v.experiment").alias("experiment"),
        F.min_by("epoch", F.struct("v.value", "epoch")).cast("int").alias("best_epoch"),
        F.min("v.value").alias("best_val_loss"),
        F.count(F.lit(1)).cast("long").alias("epochs"))


def metric_pivot(history: DataFrame, metrics=TRAINING_METRICS) -> DataFrame:
    """One row per (run, epoch) and one column per metric (latest logged value)."""
    aggs = [F.max_by(F.when(F.col("metric") == m, F.col("value")),
                     F.when(F.col("metric") == m, F.col("logged_at"))).alias(m) for m in metrics]
    return history.groupBy("run_id", "epoch").agg(*aggs)


def replay_early_stopping(losses: DataFrame, patience: int = 10, min_delta: float = 0.001) -> DataFrame:
    """When each run would have stopped, and what that would have saved and missed.

    ``losses`` has one row per run_id and epoch with ``val_loss``; nulls are left out.  A
    loss lower than the best by more than ``min_delta`` is an improvement; after
    ``patience`` epochs without one the run stops.  NaN is no improvement.  The rule is a
    fold over a run's losses in epoch order.
    """
    runs = losses.where(F.col("val_loss").isNotNull()).groupBy("run_id").agg(
        F.sort_array(F.collect_list(F.struct("epoch", F.col("val_loss").alias("loss")))).alias("losses"))
    start = F.struct(F.lit(float("inf")).alias("best"), F.lit(0).alias("wait"), F.lit(None).cast("int").alias("stop"))

    def step(state: Column, row: Column) -> Column:
        better = row.loss < state.best - min_delta
        wait = F.when(better, 0).otherwise(state.wait + 1)
        after = F.struct(F.when(better, row.loss).otherwise(state.best).alias("best"), wait.alias("wait"),
                         F.when(wait == patience, row.epoch).alias("stop"))
        return F.when(state.stop.isNotNull(), state).otherwise(after)

    def least(rows: Column) -> Column:
        return F.array_min(F.transform(F.filter(rows, lambda r: ~F.isnan(r.loss)), lambda r: r.loss))

    stop = F.col("stop_epoch")
    runs = runs.withColumn("stop_epoch", F.aggregate("losses", start, step, lambda state: state.stop))
    seen = F.filter("losses", lambda r: stop.isNull() | (r.epoch <= stop))
    epochs = F.size("losses").cast("long")
    return (runs.withColumn("best_at_stop", least(seen)).select(
        "run_id", epochs.alias("epochs"), "stop_epoch", (epochs - F.size(seen)).alias("epochs_saved"), "best_at_stop",
        (F.col("best_at_stop") - least(F.col("losses"))).alias("loss_missed")))
