"""Encode texts piece by piece, keeping the ids of pieces already seen.

A byte-level or word-level BPE never merges across the border between a word
and the white space before it.  Texts are therefore cut there, each distinct
piece is encoded once per worker, and a text's ids are the joined ids of its
pieces.  Texts with runs of white space are given to the encoder whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np

from llm.words import slices

def cut_before_spaces(text: str) -> list[str]:
    """Pieces that start at a space, which stays with the word behind it, or are a
    line break."""
    if "\0" in text:
        return [text]
    pieces = text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")
    return pieces[not pieces[0]:len(pieces) - (not pieces[-1])]


def touches_white_space(piece: str) -> bool:
    """Whether a piece of ``cut_before_spaces`` may be part of a longer run of white
    space, which an encoder takes together."""
    return piece != "\n" and (not piece or piece[-1].isspace() or piece[:2].isspace()
                              or piece[0].isspace() and piece[0] != " ")


def cut_at_spaces(text: str) -> list[str]:
    """Pieces between spaces and line breaks, for encoders that drop them."""
    return text.replace("\n", " ").split(" ")


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids.

    ``encode`` maps a list of pieces to their ids (as bytes each).  The first
    ``keep`` short pieces are remembered, which takes in the frequent ones; the
    result does not depend on it.
    """

    def __init__(self, cut: Callable[[str], list[str]],
                 encode: Callable[[list[str]], list[bytes]],
                 unsafe: Callable[[str], bool] | None = None, keep: int = 400_000):
        self.cut, self.encode, self.unsafe, self.keep = cut, encode, unsafe, keep
        #: None for pieces that can't be encoded alone.
        self.known: dict[str, bytes | None] = {}

    def __call__(self, texts: list[str | None]) -> list[bytes]:
        cuts = [self.cut(t) if t else [] for t in texts]
        known = self.known
        missing = list(set().union(*cuts).difference(known))
        room = self.keep - len(known)
        known.update(zip(missing, self.encode(missing), strict=True))
        if self.unsafe:
            known.update(dict.fromkeys(filter(self.unsafe, missing)))
        out = [self._ids(t, c) for t, c in zip(texts, cuts, strict=True)]
        for piece in missing:
            if room > 0 and len(piece) <= 16:
                room -= 1
            else:
                del known[piece]
        return out

    def _ids(self, text: str | None, pieces: list[str]) -> bytes:
        found = list(map(self.known.__getitem__, pieces))
        return self.encode([text])[0] if None in found else b"".join(found)

    def batches(self, texts: list[str | None], most: int = 2_000_000) -> Iterator[bytes]:
        """The ids of each text, encoding about ``most`` characters at a time."""
        for a, b in slices([len(t or "") for t in texts], most):
            yield from self(texts[a:b])


_LOADED: dict[str, PieceEncoder] = {}


def _joined(encode_batch: Callable, separator: str,
            unsafe: Callable[[str], bool] | None) -> Callable[[list[str]], list[bytes]]:
    """Encode many short pieces as a few texts, cut again where the id of the
    separator stands.  Pieces that hold the separator or may merge with it are
    encoded alone."""
    (mark,) = encode_batch([separator])[0].ids

    def ids(text) -> np.ndarray:
        return np.array(text.ids, dtype="<u4")

    def encode(pieces: list[str]) -> list[bytes]:
        sign = separator.strip(" ")
        alone = [i for i, p in enumerate(pieces) if sign in p or len(p) > 1000
                 or unsafe and unsafe(p)]
        out: list[bytes] = list(pieces)
        for i, e in zip(alone, encode_batch([pieces[i] for i in alone]), strict=True):
            out[i] = ids(e).tobytes()
        skip = set(alone)
        rest = [i for i in range(len(pieces)) if i not in skip]
        groups = [rest[a:a + 100] for a in range(0, len(rest), 100)]
        for group in groups:
            (text,) = encode_batch([separator.join([pieces[i] for i in group])])
            found = ids(text)
            raw, ends = found.tobytes(), (np.flatnonzero(found == mark) * 4).tolist()
            start = 0
            for i, end in zip(group, [*ends, len(raw)], strict=True):
                out[i] = raw[start:end]
                start = end + 4
        return out

    return encode


def tokenizer_encoder(path: str, cut: Callable[[str], list[str]], separator: str,
                      unsafe: Callable[[str], bool] | None = None) -> PieceEncoder:
    """An encoder over a ``tokenizers`` file, loaded once per worker.  Special
    tokens in a text are ordinary text.

    ``separator`` is a text of one id that never merges with its neighbours.
    """
    if path not in _LOADED:
        import os

        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        _LOADED[path] = PieceEncoder(cut, _joined(
            partial(tokenizer.encode_batch_fast, add_special_tokens=False), separator, unsafe), unsafe)
    return _LOADED[path]


def byte_level_encoder(path: str) -> PieceEncoder:
    """For byte-level BPE files, where white space is kept."""
    return tokenizer_encoder(path, cut_before_spaces, "\n", touches_white_space)


def word_level_encoder(path: str, keep: int = 400_000) -> PieceEncoder:
    """For files whose tokenizer drops white space and marks word ends; ``keep``
    pieces are remembered at most."""
    encoder = tokenizer_encoder(path, cut_at_spaces, " \x01 ")
    encoder.keep = keep
    return encoder
