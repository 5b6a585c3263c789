"""Language identification with character language models.

For each language an interpolated Kneser-Ney model of four-character sequences
is estimated from the counts of all labelled texts.  Spark aggregates the counts
and sorts them; they are kept in files of sorted arrays that every machine maps
into memory, so no sequence is left out and neither the driver nor a worker holds
them all.  A text gets the language that codes its characters in the fewest bits
each; it is rejected where even those are far more than texts of that language need.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harbor.session import run_dir
from llm.memory import release_memory
from llm.words import slices

ORDER = 4
DISCOUNT = 0.75
NO_LANGUAGE = "und"

_LETTERS = np.array([chr(i).isalpha() for i in range(0x110000)])
_SPACE = np.uint64(32)


def packed_sequences(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences of four characters ending at each character, 16 bits each, and
    where the sequences of each text start.  Runs of other characters than letters
    count as one space; every text starts and ends with one."""
    joined = " ".join(t.lower() if t else "" for t in texts) + " "
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ends = np.cumsum([len(t.lower()) + 1 if t else 1 for t in texts])
    letter = _LETTERS[codes]
    keep = letter | np.concatenate(([False], letter[:-1]))
    x = np.where(letter, np.minimum(codes, 0xFFFF), 32).astype(np.uint64)[keep]
    starts = np.concatenate(([0], np.cumsum(keep)))[np.concatenate(([0], ends))]
    packed = x.copy()
    for back in range(1, ORDER):
        before = np.concatenate((np.full(back, _SPACE), x[:-back] if back < len(x) else x[:0]))[:len(x)]
        packed |= before << np.uint64(16 * back)
    # Sequences must not reach into the text before: a space ends each text, and
    # what stands before that space is blanked.
    for place in range(ORDER - 2):
        at = starts[:-1] + place
        at = at[at < starts[1:]]
        low = np.uint64((1 << 16 * (place + 1)) - 1)
        blank = np.uint64(sum(32 << 16 * i for i in range(place + 1, ORDER)))
        packed[at] = (packed[at] & low) | blank
    return packed, starts


@dataclass
class LanguageModel:
    """Counts of sequences and of their contexts, in files that Spark gives to every
    machine.

    The files hold one row per language and key: ``keys``, ``owners`` (index of the
    language) and two ``values``.  Table 2 * order has the sequences of order + 1
    characters with their discounted count; table 2 * order + 1 has their contexts
    with the share left to shorter sequences and one over the total.  ``bounds``
    says where each table starts; its rows are sorted by key.
    """

    languages: list[str]
    files: dict[str, str]
    bounds: np.ndarray
    symbols: int = 1
    limits: np.ndarray | None = None
    _maps: dict[str, np.ndarray] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_maps": {}}

    def column(self, name: str, table: int) -> np.ndarray:
        if name not in self._maps:
            data = np.memmap(SparkFiles.get(self.files[name]), dtype=_COLUMNS[name], mode="r")
            self._maps[name] = data.reshape(-1, 2) if name == "values" else data
        return self._maps[name][self.bounds[table]:self.bounds[table + 1]]

    def _rows(self, table: int, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index in ``wanted``, language and values of every row with a wanted key."""
        keys, wanted = self.column("keys", table), wanted.view("i8")
        first = np.searchsorted(keys, wanted)
        n = np.searchsorted(keys, wanted, "right") - first
        at = np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.repeat(np.arange(len(wanted)), n), self.column("owners", table)[at], self.column("values", table)[at]

    def chances(self, packed: np.ndarray, order: int = ORDER - 1) -> np.ndarray:
        """Probability of the last character of each distinct sequence after the
        others, per language."""
        if order < 0:
            return np.full((len(packed), len(self.languages)), 1 / self.symbols)
        shorter, place = np.unique(packed & np.uint64((1 << 16 * order) - 1), return_inverse=True)
        out = self.chances(shorter, order - 1)[place]
        contexts, place = np.unique(packed >> np.uint64(16), return_inverse=True)
        rest = np.ones((len(contexts), len(self.languages)))
        each = np.zeros_like(rest)
        at, owner, values = self._rows(2 * order + 1, contexts)
        rest[at, owner], each[at, owner] = values[:, 0], values[:, 1]
        out *= rest[place]
        at, owner, values = self._rows(2 * order, packed)
        out[at, owner] += values[:, 0] * each[place[at], owner]
        return out

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Per text ``language`` (``und`` without a letter), ``score`` (0 to 1) and
        ``rejected``."""
        names, scores, rejected = [], [], []
        if not self.languages:
            names, scores, rejected = [NO_LANGUAGE] * len(texts), [0.0] * len(texts), [True] * len(texts)
            texts = []
        for a, b in slices([len(t or "") for t in texts], 500_000):
            packed, starts = packed_sequences(texts[a:b])
            sizes = np.diff(starts)
            full = sizes > 0
            bits = np.full((b - a, len(self.languages)), np.inf)
            if full.any():
                known, place = np.unique(packed, return_inverse=True)
                logs = np.log(self.chances(known)).astype(np.float32)
                sums = np.add.reduceat(logs[place], starts[:-1][full], axis=0)
                bits[full] = -sums / sizes[full, None]
            best = bits.argmin(axis=1)
            least = bits[np.arange(b - a), best]
            gap = np.where(full[:, None], bits - np.where(full, least, 0)[:, None], 0)
            share = 1 / np.exp(-gap * np.sqrt(np.maximum(sizes, 1))[:, None]).sum(axis=1)
            names += [self.languages[i] if f else NO_LANGUAGE for i, f in zip(best, full)]
            scores += np.where(full, share, 0.0).tolist()
            # Short texts stray further from the mean.
            room = self.limits[best] + 4 / np.sqrt(np.maximum(sizes, 1))
            rejected += (~full | (least > room)).tolist()
        return pd.DataFrame({"language": names, "score": np.asarray(scores, dtype=float),
                             "rejected": np.asarray(rejected, dtype=bool)})


_COLUMNS = {"keys": "<i8", "owners": "<i4", "values": "<f4"}


def count_sequences(labelled: DataFrame, language: str = "lang") -> DataFrame:
    """How often each packed sequence occurs in all texts of each language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = batch.to_pandas()
            for name, texts in table.groupby("language").text:
                values = texts.tolist()
                for a, b in slices([len(t) for t in values], 1_500_000):
                    found, counts = np.unique(packed_sequences(values[a:b])[0], return_counts=True)
                    yield pa.record_batch([pa.array([name] * len(found)), pa.array(found.view("i8")),
                                           pa.array(counts)], ["language", "sequence", "n"])

    rows = labelled.select(F.col(language).alias("language"), "text").dropna()
    return (rows.mapInArrow(run, "language string, sequence bigint, n bigint")
            .groupBy("language", "sequence").agg(F.sum("n").alias("n")))


def _tables(counts: DataFrame) -> DataFrame:
    """The rows of all tables of a model."""
    out = None
    for order in range(ORDER - 1, -1, -1):
        if order < ORDER - 1:
            # Shorter sequences count the different characters seen before them.
            low = F.col("sequence").bitwiseAND(F.lit((1 << 16 * (order + 1)) - 1))
            counts = counts.groupBy("language", low.alias("sequence")).agg(F.count("*").alias("n"))
        own = counts.select(F.lit(2 * order).alias("table"), "language", F.col("sequence").alias("key"),
                            (F.col("n") - DISCOUNT).alias("a"), F.lit(0.0).alias("b"))
        contexts = (counts.groupBy("language", F.shiftrightunsigned("sequence", 16).alias("key"))
                    .agg(F.sum("n").alias("total"), F.count("*").alias("kinds"))
                    .select(F.lit(2 * order + 1).alias("table"), "language", "key",
                            (DISCOUNT * F.col("kinds") / F.col("total")).alias("a"), (1 / F.col("total")).alias("b")))
        rows = own.union(contexts)
        out = rows if out is None else out.union(rows)
    return out


def _store(tables: DataFrame, languages: list[str]) -> LanguageModel:
    """Write the sorted rows to files, a batch at a time, and hand the files out."""
    index = {name: i for i, name in enumerate(languages)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pandas()
            sizes = np.bincount(rows.table, minlength=2 * ORDER)
            yield pa.record_batch(
                [pa.array([sizes.tolist()], pa.list_(pa.int64())), pa.array([rows.key.to_numpy("<i8").tobytes()]),
                 pa.array([rows.language.map(index).to_numpy("<i4").tobytes()]),
                 pa.array([rows[["a", "b"]].to_numpy("<f4").tobytes(order="C")])], ["sizes", *_COLUMNS])

    packed = tables.orderBy("table", "key", "language").mapInArrow(
        run, "sizes array<bigint>, keys binary, owners binary, values binary")
    folder, tag = tempfile.mkdtemp(prefix="language-model-"), uuid.uuid4().hex
    files = {name: f"{tag}.{name}" for name in _COLUMNS}
    sizes = np.zeros(2 * ORDER, dtype=np.int64)
    out = {name: open(os.path.join(folder, file), "wb") for name, file in files.items()}
    for row in packed.toLocalIterator():
        sizes += row.sizes
        for name, file in out.items():
            file.write(row[name])
    for file in out.values():
        file.close()
        tables.sparkSession.sparkContext.addFile(file.name)
    return LanguageModel(languages, files, np.concatenate(([0], np.cumsum(sizes))))


def _usual_bits(counts: DataFrame, model: LanguageModel) -> dict[str, float]:
    """Per language the mean that its own texts need for a character."""
    shared = counts.sparkSession.sparkContext.broadcast(model)  # names of files only

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = {name: i for i, name in enumerate(shared.value.languages)}
        for batch in batches:
            rows = batch.to_pandas()
            known, place = np.unique(rows.sequence.to_numpy().view("u8"), return_inverse=True)
            rows["bits"] = -np.log(shared.value.chances(known)[place, rows.language.map(index)]) * rows.n
            sums = rows.groupby("language", as_index=False)[["bits", "n"]].sum()
            yield pa.RecordBatch.from_pandas(sums, preserve_index=False)

    rows = (counts.mapInArrow(run, "language string, bits double, n bigint")
            .groupBy("language").agg((F.sum("bits") / F.sum("n")).alias("bits")).collect())
    return {r.language: r.bits for r in rows}


def fit(labelled: DataFrame, language: str = "lang") -> LanguageModel:
    """Estimate the models from all rows with a text and a language.  Without any, every
    text is ``und``."""
    spark, folder = labelled.sparkSession, run_dir(labelled.sparkSession, "language-counts")
    count_sequences(labelled, language).write.parquet(folder)
    counts = spark.read.parquet(folder)
    languages = sorted(r.language for r in counts.select("language").distinct().collect())
    if not languages:
        return LanguageModel([], {}, np.zeros(1))
    model = _store(_tables(counts), languages)
    model.symbols = len(np.unique(model.column("keys", 0))) + 1
    usual = _usual_bits(counts, model)
    # Halfway from what the language's own texts need to knowing nothing.
    model.limits = np.array([(usual[name] + np.log(model.symbols)) / 2 for name in languages])
    return model


def identify(documents: DataFrame, model: LanguageModel, language: str = "language",
             score: str = "language_score", rejected: str = "language_rejected") -> DataFrame:
    """The documents with the language of each text, its score and whether the
    text resembles none.  Texts without a letter (null ones too) are ``und``."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # names of files only

    @F.pandas_udf("language string, score double, rejected boolean")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield shared.value.predict(texts.tolist())
        release_memory()

    # Not to be run again by a filter on the result.
    return (documents.withColumn("_found", found.asNondeterministic()("text"))
            .withColumns({language: F.col("_found.language"), score: F.col("_found.score"),
                          rejected: F.col("_found.rejected")}).drop("_found"))
