"""Text quality from how well good and bad example texts help to compress it.

Two zstandard dictionaries are made from labelled texts.  A text that resembles
good ones is smaller with the good dictionary.  The difference of the compressed
sizes over their sum, with the share of the text that compression leaves, is
calibrated to a probability on labelled texts that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.calibration import Calibration, calibrate
from llm.memory import release_memory
from llm.samples import labelled_texts, positive_share

DICTIONARY_BYTES = 400_000
#: A text is compressed in pieces, so that its own start doesn't replace the dictionary.
PIECE_BYTES = 1000


@dataclass
class QualityModel:
    dictionaries: tuple[bytes, bytes]
    calibration: Calibration | None = None

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        out = []
        for data in self.dictionaries:
            known = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(3)
            out.append(zstandard.ZstdCompressor(level=3, dict_data=known, write_checksum=False,
                                                write_content_size=False, write_dict_id=False))
        return out

    def measure(self, texts: list[str | None]) -> np.ndarray:
        """Per text the normalised size difference and the share left."""
        bad, good = self._compressors()
        rows = []
        for text in texts:
            data = (text or "").encode()
            pieces = [data[i:i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)] or [b""]
            with_bad = sum(len(bad.compress(p)) for p in pieces)
            with_good = sum(len(good.compress(p)) for p in pieces)
            rows.append(((with_bad - with_good) / (with_bad + with_good), with_good / (len(data) + 20)))
        return np.array(rows).reshape(-1, 2)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.calibration(self.measure(texts)) if texts else np.zeros(0)


def _spread(text: bytes, most: int, piece: int = 100) -> bytes:
    """About ``most`` bytes of a text, in pieces from all over it."""
    if len(text) <= most:
        return text
    count = max(1, most // piece)
    starts = np.linspace(0, len(text) - piece, count).astype(int).tolist()
    return b"".join(text[i:i + piece] for i in starts)


def fit(examples: list[tuple[str, int]], share: float | None = None) -> QualityModel:
    """A model from (text, 1 for good or 0 for bad) examples; every second one
    fills a dictionary, the others calibrate.  ``share`` is that of good texts
    where the examples have another one."""
    def dictionary(kind: int) -> bytes:
        texts = [t.encode() for t, label in examples[::2] if label == kind]
        share = max(200, DICTIONARY_BYTES // max(1, len(texts)))
        return b"".join(_spread(t, share) for t in texts)[:DICTIONARY_BYTES] or b"no example"

    model = QualityModel((dictionary(0), dictionary(1)))
    rest = examples[1::2]
    model.calibration = calibrate(model.measure([t for t, _ in rest]), np.array([y for _, y in rest]), share=share)
    return model


def score(documents: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """The documents with the probability that a reader would call them good.
    Null texts are scored as empty ones."""
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(model)  # two dictionaries of bounded size

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))
        release_memory()

    # Not to be run again by a filter on the score.
    return documents.withColumn(column, probability.asNondeterministic()("text"))


def fit_on(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> QualityModel:
    """Fit on at most ``per_class`` texts of each class of ``labels.quality``, for the
    share of good texts among all labels."""
    return fit(labelled_texts(documents, labels, "quality", per_class), positive_share(labels, "quality"))
