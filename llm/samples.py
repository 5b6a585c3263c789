"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def positive_share(labels: DataFrame, label: str) -> float | None:
    """Share of 1 among all labels that are 0 or 1; None without any."""
    return labels.where(F.col(label).isin(0, 1)).agg(F.avg(F.col(label).cast("double"))).first()[0]


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, per_class: int,
                   most_chars: int = 50_000) -> list[tuple[str, int]]:
    """(text, 0 or 1) of at most ``per_class`` documents of each class, picked by a
    hash of ``doc_id``.  A text of more than ``most_chars`` characters is represented by
    100 pieces from all over it with as many together.  Rows without a text or label are
    left out."""
    piece = most_chars // 100
    step = (F.length("text") - piece) / 99
    spread = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(99)), lambda i: F.substr(
        "text", F.floor(i * step).cast("int") + 1, F.lit(piece))), "")
    text = F.when(F.length("text") <= most_chars, F.col("text")).otherwise(spread)
    order = F.xxhash64("doc_id")
    labels = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).alias("_label"))
    picked = [labels.where(F.col("_label") == c).orderBy(order, "doc_id").limit(per_class) for c in (0, 1)]
    # At most 2 * per_class ids are broadcast.
    rows = (documents.where(F.col("text").isNotNull()).select("doc_id", "text")
            .join(F.broadcast(picked[0].union(picked[1])), "doc_id")
            .select(order.alias("at"), text.alias("text"), "_label").collect())
    return [(r.text, r._label) for r in sorted(rows, key=lambda r: (r["at"], r["text"]))]
