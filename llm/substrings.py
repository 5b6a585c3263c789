"""Remove passages that an earlier document already has.

The words from each position on are a suffix of the corpus.  Suffixes are split
into groups by a prefix of one or more words: as many as it takes to reach a word
that isn't among the most frequent ones.  Each group is small enough for memory.
No suffix tree is built: passages of ``WINDOW`` words or more repeat exactly where
suffixes agree in their first ``WINDOW`` words.  So each suffix travels as an
eight-byte hash of those words, and equal hashes are the repeats.

Suffixes that repeat inside one batch of documents are settled there: only the
earliest document's go on to the group, so a passage that most documents share
adds at most one suffix per batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.words import Words, _run_hashes, hash_words, slices

WINDOW = 50
#: Suffixes per group, and characters of text looked at together.
GROUP_SUFFIXES = 1_000_000
BATCH_CHARS = 4_000_000
#: A word is frequent if it makes up this share of a batch; the most frequent such
#: words are sent to all tasks.
FREQUENT_SHARE, MOST_FREQUENT = 1 / 500, 1000


def _planes(values: np.ndarray) -> bytes:
    """Whole numbers byte plane by byte plane, which compresses well if sorted."""
    return values.view(np.uint8).reshape(-1, values.dtype.itemsize).T.tobytes()


def _values(planes: bytes, kind: str) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(planes, dtype=np.uint8).reshape(width, -1).T.copy().view(kind).ravel()


def _batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, Words]]:
    for batch in batches:
        texts = batch.column(1).to_pylist()
        for a, b in slices([len(t) for t in texts], BATCH_CHARS):
            yield batch.column(0)[a:b].to_numpy(), hash_words([t.encode() for t in texts[a:b]])


def frequent_words(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Hashes of the most frequent words, and the number of all words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _batches(batches):
            found, counts = np.unique(words.hashes, return_counts=True)
            often = counts > FREQUENT_SHARE * len(words.hashes)
            yield pa.record_batch(
                [pa.array(np.append(found[often].view("i8"), 0)),
                 pa.array(np.append(counts[often], counts[~often].sum()))], ["word", "n"])

    counts = texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    top = counts.where("word <> 0").orderBy(F.desc("n"), "word").limit(MOST_FREQUENT).collect()
    return np.sort(np.array([r.word for r in top], dtype=np.int64).view("u8")), total


def _prefix_ends(words: Words, starts: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """End of each suffix's prefix: behind its first word that isn't frequent, or
    where the window ends."""
    rare = np.where(np.isin(words.hashes, frequent), len(words.hashes), np.arange(len(words.hashes)))
    following = np.minimum.accumulate(rare[::-1])[::-1]
    return np.minimum(following[starts] + 1, starts + WINDOW)


def _earliest(labels: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """For each suffix the lowest document with the same label."""
    order = np.argsort(labels, kind="stable")
    nodes = np.flatnonzero(np.concatenate(([True], labels[order][1:] != labels[order][:-1])))
    lowest = np.minimum.reduceat(documents[order], nodes)
    out = np.empty_like(documents)
    out[order] = np.repeat(lowest, np.diff(np.append(nodes, len(labels))))
    return out


def suffix_groups(texts: DataFrame) -> DataFrame:
    """One row per batch and group: the labels of its suffixes with their places,
    and the places already known to repeat an earlier document."""
    frequent, total = frequent_words(texts)
    groups = max(1, -(-total // GROUP_SUFFIXES))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_ids, words in _batches(batches):
            starts, labels = words.runs(WINDOW)
            if not len(starts):
                continue
            row = np.searchsorted(words.first, starts, side="right") - 1
            repeat = _earliest(labels, doc_ids[row]) < doc_ids[row]
            prefix = _run_hashes(words.hashes, starts, _prefix_ends(words, starts, frequent))
            group = (prefix % np.uint64(groups)).astype(np.int32)
            order = np.lexsort((repeat, group))
            cuts = np.searchsorted(group[order], np.arange(groups + 1))
            ids, first = _planes(doc_ids), _planes(words.first[:-1].astype("<u4"))
            rows = []
            for g in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[g]:cuts[g + 1]]
                known = part[repeat[part]]
                fresh = part[~repeat[part]]
                rows.append((int(g), ids, first, labels[fresh].tobytes(),
                             _planes(starts[fresh].astype("<u4")), _planes(starts[known].astype("<u4"))))
            for a in range(0, len(rows), 16):
                yield pa.record_batch([list(c) for c in zip(*rows[a:a + 16])], schema=_GROUP_COLUMNS)

    return texts.mapInArrow(run, "part int, doc_ids binary, first binary, labels binary, "
                                 "places binary, known binary")


_GROUP_COLUMNS = pa.schema([("part", pa.int32()), *(
    (name, pa.binary()) for name in ("doc_ids", "first", "labels", "places", "known"))])


def _repeats_of_group(rows: pd.DataFrame) -> pd.DataFrame:
    """Places (words before them in their document) of the suffixes whose node has
    an earlier document."""
    documents, places, labels, known = [], [], [], []
    for r in rows.itertuples():
        ids, first = _values(r.doc_ids, "<i8"), _values(r.first, "<u4").astype(np.int64)
        for packed, done in ((r.places, False), (r.known, True)):
            at = _values(packed, "<u4").astype(np.int64)
            row = np.searchsorted(first, at, side="right") - 1
            documents.append(ids[row])
            places.append(at - first[row])
            known.append(np.full(len(at), done))
        labels += [np.frombuffer(r.labels, "<u8"), np.zeros(len(at), "<u8")]
    document, place, label, done = map(np.concatenate, (documents, places, labels, known))
    repeat = done.copy()
    if not done.all():
        repeat[~done] = _earliest(label[~done], document[~done]) < document[~done]
    return pd.DataFrame({"doc_id": document[repeat], "start": place[repeat].astype(np.int32)})


def without_repeats(documents: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Take out of every text each word covered by a run of ``WINDOW`` words that also
    starts in a document with a lower ``doc_id``.

    Returns the documents with ``text`` as the words left, joined by single spaces
    (a null text has none), ``n_words`` and ``n_removed``.  With ``keep_layout`` a
    text that loses nothing stays as it is.  Rows without a ``doc_id`` stay whole and
    aren't compared.
    """
    documents = documents.drop("n_words", "n_removed", "_starts")
    repeats = (suffix_groups(documents.select("doc_id", "text").dropna()).groupBy("part")
               .applyInPandas(_repeats_of_group, "doc_id bigint, start int")
               .groupBy("doc_id").agg(F.collect_list("start").alias("_starts")))

    def cut(text: str | None, starts: np.ndarray | None) -> tuple[str | None, int, int]:
        words = (text or "").encode().split()
        if starts is None:
            return text if keep_layout else b" ".join(words).decode(), len(words), 0
        change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
            starts + WINDOW, minlength=len(words) + 1)
        kept = list(compress(words, (np.cumsum(change[:-1]) == 0).tolist()))
        return b" ".join(kept).decode(), len(words), len(words) - len(kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            texts = columns["text"].to_pylist()
            starts = columns.pop("_starts").to_pandas()
            for a, b in slices([len(t or "") for t in texts], BATCH_CHARS):
                text, words, removed = zip(*map(cut, texts[a:b], starts[a:b]))
                part = {name: column[a:b] for name, column in columns.items()}
                yield pa.record_batch(part | {
                    "text": pa.array(text, pa.string()), "n_words": pa.array(words, pa.int64()),
                    "n_removed": pa.array(removed, pa.int64())})

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields)
    return (documents.join(repeats, "doc_id", "left").select(*documents.columns, "_starts")
            .mapInArrow(run, f"{fields}, n_words bigint, n_removed bigint"))


def repeat_report(documents: DataFrame) -> DataFrame:
    """Per document the words it has and loses, and a digest of the words kept."""
    return without_repeats(documents.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
