"""Words of whole texts: positions and 64-bit hashes, computed for many texts at once.

Texts are bytes (UTF-8). Words are split either at ASCII white space or at every
ASCII character that is neither a letter nor a digit. ``Words`` keeps the words of
many texts in one buffer, one space between words and one line feed after each
text, so that a run of words is a slice of the buffer.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Lower-cases A-Z and blanks every ASCII character that is no letter or digit.
PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32
    for c in range(256)
)

#: Text that numpy works on at a time; its arrays take about thirty times as much.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    x = values + np.uint64(_BASE)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = mixed(np.arange(256, dtype=np.uint64))


def _powers(base: int, size: int) -> np.ndarray:
    """base ** 0, base ** 1, ... modulo 2 ** 64."""
    table = np.full(size, base, np.uint64)
    table[:1] = 1
    return np.multiply.accumulate(table, out=table)


class Words(NamedTuple):
    """``first[d]`` to ``first[d + 1]`` are the words of text d; word w is ``buffer[start[w]:end[w]]``."""

    buffer: bytes
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def run_hashes(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """A hash of the text from word ``first[i]`` to word ``last[i]``, wherever it stands."""
        codes = _BYTE_CODES[np.frombuffer(self.buffer, np.uint8)]
        codes *= _powers(_BASE, len(codes))
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes, out=sums[1:])
        start = self.start[first]
        inverse = _powers(pow(_BASE, -1, 1 << 64), len(codes) + 1)
        return mixed((sums[self.end[last]] - sums[start]) * inverse[start])


def split_buffer(buffer: bytes) -> Words:
    """Words of texts that already stand in one buffer as ``Words`` keeps them."""
    codes = np.frombuffer(buffer, np.uint8)
    end = np.flatnonzero((codes == 32) | (codes == 10))
    start = np.concatenate((np.zeros(1, end.dtype), end[:-1] + 1))
    real = start < end
    first = np.concatenate((np.zeros(1, np.int64), np.cumsum(real)[codes[end] == 10]))
    return Words(buffer, start[real], end[real], first)


def split_texts(texts: Iterable[bytes | None]) -> Words:
    """Words between ASCII white space; no text is an empty one."""
    return split_buffer(b"".join([b" ".join((t or b"").split()) + b"\n" for t in texts]))


def plain_words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of letters, digits and characters beyond ASCII."""
    return (text or b"").translate(PLAIN).split()


def pieces(texts: list[bytes | None], limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts with at most ``limit`` bytes each, or one longer text alone."""
    begin = size = 0
    for i, text in enumerate(texts):
        length = len(text or b"") + 1
        if size and size + length > limit:
            yield begin, i
            begin, size = i, 0
        size += length
    if begin < len(texts):
        yield begin, len(texts)


def as_bytes(text: str | Column) -> Column:
    """A text column as UTF-8 bytes, the form in which the functions here take it."""
    return (F.col(text) if isinstance(text, str) else text).cast("binary")
