"""Toxicity from listed terms, their misspellings and the words around them.

The lexicon is learnt: word beginnings that mark toxic examples.  It is held in one
trie, over which a Levenshtein automaton is walked for each word: it accepts what
one edit, with any character, makes of an entry.  White space parts words, so an
edit doesn't bring it in.  A hit counts as quoted where quotation marks or words of
reporting stand near it.  Counts of hits are calibrated to a probability on other
labelled texts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from llm.calibration import Calibration, calibrate
from llm.samples import labelled_texts, positive_share

#: Characters on each side of a hit that may show a quotation.
WINDOW = 60
#: Misspellings of shorter entries are weighed apart: they resemble more other words.
LONG = 6
#: Words whose hits a worker remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 200_000, 40
REPORTING = regex.compile(
    r"[\"“”„«»‘’]|\b(?:said|says|quote[ds]?|called|wrote|reported|sagte|schrieb|dijo|escribió|dit|écrit)\b")
_WORD = regex.compile(r"\p{L}+")
_PIECE = regex.compile(r"\S+")
#: Where an entry may begin: not inside a word, and with a letter among the first two
#: characters, as one edit can't replace both.
_START = regex.compile(r"(?<!\p{L})(?=.?\p{L})", regex.DOTALL)
_ENDS = regex.compile(r"^\P{L}+|\P{L}+$")


def _beginnings(text: str, shortest: int = 3) -> set[str]:
    words = set(_WORD.findall(text.lower()))
    return {w[:n] for w in words for n in range(shortest, min(len(w), 16) + 1)}


def learn_lexicon(examples: list[tuple[str, int]], support: int = 3) -> list[str]:
    """Word beginnings that together cover the toxic examples and are rare in
    others, each as long as it can be while it still finds nearly as many."""
    toxic = [_beginnings(t) for t, label in examples if label]
    counts = Counter(b for found in toxic for b in found)
    least = max(support, len(toxic) // 100)
    places: dict[str, int] = {b: 0 for b, n in counts.items() if n >= least}
    for i, found in enumerate(toxic):
        for b in found & places.keys():
            places[b] |= 1 << i
    clean = Counter()
    others = 0
    for text, label in examples:
        if not label:
            others += 1
            clean.update(_beginnings(text) & places.keys())
    cost = {b: 2 * clean[b] * max(1, len(toxic)) / max(1, others) for b in places}
    places = {b: at for b, at in places.items() if cost[b] < 0.25 * at.bit_count()}
    lexicon: list[str] = []
    # First what explains most examples that are still open, then whatever is
    # telling in a tenth of all examples, open or not.
    for open_places, enough in (((1 << len(toxic)) - 1, least), (None, max(5, len(toxic) // 10))):
        while places:
            now = {b: at if open_places is None else at & open_places for b, at in places.items()}
            best = max(now, key=lambda b: (now[b].bit_count() - cost[b], b))
            if now[best].bit_count() < enough:
                break
            longer = [b for b in now if b.startswith(best)
                      and now[b].bit_count() >= 0.9 * now[best].bit_count()]
            entry = max(longer, key=lambda b: (len(b), b))
            lexicon.append(entry)
            if open_places is not None:
                open_places &= ~places[entry]
            places = {b: at for b, at in places.items()
                      if not (b.startswith(entry) or entry.startswith(b))}
    return sorted(lexicon)


def build_trie(lexicon: list[str]) -> dict:
    """Nested dicts by character; the empty string leads to the entry's length."""
    root: dict = {}
    for entry in lexicon:
        node = root
        for c in entry:
            node = node.setdefault(c, {})
        node[""] = len(entry)
    return root


def accepted(trie: dict, word: str, start: int) -> set[tuple[int, int, int]]:
    """(edits, end, length of the entry) of all entries that ``word`` has at ``start``
    with at most one character changed, added, left out or swapped with the next."""
    found = set()
    states = [(trie, start, 0)]
    while states:
        node, at, edits = states.pop()
        if "" in node:
            found.add((edits, at, node[""]))
        c = word[at:at + 1]
        if c and c in node:
            states.append((node[c], at + 1, edits))
        if edits:
            continue
        if c:
            states.append((node, at + 1, 1))
            after = word[at + 1:at + 2]
            if after and after != c and c in node.get(after, ()):
                states.append((node[after][c], at + 2, 1))
        for letter, child in node.items():
            if letter and letter != c:
                states.append((child, at, 1))
                if c:
                    states.append((child, at + 1, 1))
    return found


@dataclass
class ToxicityModel:
    lexicon: list[str]
    #: Spellings one edit away from an entry that begin words of other texts.
    ordinary: set[str] = field(default_factory=set)
    calibration: Calibration | None = None
    _trie: dict | None = None
    _known: dict[str, list] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_trie": None, "_known": {}}

    def _search(self, word: str) -> list[tuple[int, int, bool, bool]]:
        if self._trie is None:
            self._trie = build_trie(self.lexicon)
        found = []
        for match in _START.finditer(word):
            start = match.start()
            for edits, end, length in accepted(self._trie, word, start):
                if not edits or _ENDS.sub("", word[start:end]) not in self.ordinary:
                    found.append((edits, -length, start, end))
        taken: list[tuple[int, int, bool, bool]] = []
        # The lexicon's own spellings first; one hit for each place.
        for edits, length, start, end in sorted(found):
            if all(end <= a or b <= start for a, b, _, _ in taken):
                taken.append((start, end, not edits, -length >= LONG))
        return sorted(taken)

    def word_hits(self, word: str) -> list[tuple[int, int, bool, bool]]:
        """(start, end, exact, long) of each entry found in a word."""
        found = self._known.get(word)
        if found is None:
            found = self._search(word)
            if len(word) <= REMEMBERED_LENGTH:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[word] = found
        return found

    def _hits(self, text: str | None) -> list[tuple[int, int, bool, bool, bool]]:
        low = (text or "").lower()
        if not any(map(self.word_hits, set(low.split()))):
            return []
        return [(at + start, at + end, exact,
                 bool(REPORTING.search(low, max(0, at + start - WINDOW), at + end + WINDOW)), long)
                for piece in _PIECE.finditer(low) for at in (piece.start(),)
                for start, end, exact, long in self.word_hits(piece.group())]

    def hits(self, text: str | None) -> list[tuple[int, int, bool, bool]]:
        """(start, end, exact, quoted) of each word beginning found."""
        return [h[:4] for h in self._hits(text)]

    def measure(self, texts: list[str | None], misspelt: bool = False) -> np.ndarray:
        """Per text the hits that are exact, long and misspelt, short and misspelt, and
        quoted; with ``misspelt`` as if no term were spelt as in the lexicon."""
        rows = []
        for text in texts:
            kinds = Counter("quoted" if quoted else "exact" if exact and not misspelt else long
                            for _, _, exact, quoted, long in self._hits(text))
            rows.append([min(kinds[k], 3) for k in ("exact", True, False, "quoted")])
        return np.array(rows, dtype=float).reshape(-1, 4)

    def score(self, texts: list[str | None]) -> np.ndarray:
        return self.calibration(self.measure(texts)) if texts else np.zeros(0)


def _learn(examples: list[tuple[str, int]]) -> ToxicityModel:
    """The lexicon of these examples, and which of its misspellings are ordinary
    words of the other examples."""
    model = ToxicityModel(learn_lexicon(examples))
    trie = build_trie(model.lexicon)
    words = {w for text, label in examples if not label for w in _WORD.findall(text.lower())}
    model.ordinary = {w[:end] for w in words for edits, end, _ in accepted(trie, w, 0) if edits}
    return model


def fit(examples: list[tuple[str, int]], share: float | None = None) -> ToxicityModel:
    """A model from (text, 1 for toxic or 0) examples.  Hits are weighed with a
    lexicon of every second example on the others; the lexicon kept is that of all.
    ``share`` is that of toxic texts where the examples have another one."""
    rest = examples[1::2]
    texts, toxic = [t for t, _ in rest], np.array([y for _, y in rest])
    half, model = _learn(examples[::2]), _learn(examples)
    # Examples seldom hold misspelt terms, so each counts once more as if it did.
    measured = np.concatenate([half.measure(texts), half.measure(texts, misspelt=True)])
    model.calibration = calibrate(measured, np.concatenate([toxic, toxic]), share=share)
    return model


def score(documents: DataFrame, model: ToxicityModel, column: str = "toxicity_score") -> DataFrame:
    """The documents with the probability that they are toxic.  Null texts are
    scored as empty ones."""
    shared = documents.sparkSession.sparkContext.broadcast(model)  # bounded by the lexicon

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(shared.value.score(texts.tolist()))

    # Not to be run again by a filter on the score.
    return documents.withColumn(column, probability.asNondeterministic()("text"))


def fit_on(documents: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicityModel:
    """Fit on at most ``per_class`` texts of each class of ``labels.toxic``, for the
    share of toxic texts among all labels."""
    return fit(labelled_texts(documents, labels, "toxic", per_class), positive_share(labels, "toxic"))
