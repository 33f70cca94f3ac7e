"""Find and hash the words of many texts at once, with whole-array operations on their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from coalflow.llm.encoding import encoder, slices
from coalflow.llm.workers import give_back_memory

# Hashing needs some seventy bytes for each byte of text, so texts are taken in slices of about this size.
SCAN_BYTES = 1_000_000

SPACE, LETTER, DIGIT, MARK = 0, 1, 2, 3
_BYTES = np.arange(256)
_IS_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
#: Words are runs of anything but white space.
BY_SPACE = np.where(_IS_SPACE, SPACE, LETTER).astype(np.uint8)
#: Words are runs of letters (all non-ASCII characters count as such), of digits, or of other marks.
BY_KIND = np.select(
    [_IS_SPACE, (_BYTES >= 128) | ((_BYTES | 32) >= 97) & ((_BYTES | 32) <= 122), (_BYTES >= 48) & (_BYTES <= 57)],
    [SPACE, LETTER, DIGIT], MARK,
).astype(np.uint8)

_LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES)
# A random 64-bit weight per byte; capital letters have those of small letters.
_WEIGHTS = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, np.uint64)[_LOWER] | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count - 1``, modulo 2**64; kept for the next call."""
    held = _POWERS.get(base)
    if held is None or len(held) < count:
        factors = np.full(max(count, 1 << 20), base, np.uint64)
        factors[0] = 1
        held = _POWERS[base] = np.cumprod(factors)
    return held[:count]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words:
    """Words of a run of texts: ``hashes``, ``starts`` and ``ends`` (bytes of ``data``), and ``bounds`` of each
    text's words among them.  The hash ignores the case of A to Z."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> None:
        self.data = data
        size = len(data)
        kind = kinds[data]
        edge = np.ones(size + 1, bool)
        np.not_equal(kind[1:], kind[:-1], out=edge[1:size])
        edge[offsets] = True
        cuts = np.flatnonzero(edge)
        starts, ends = cuts[:-1], cuts[1:]
        words = kind[starts] != SPACE if size else np.zeros(0, bool)
        self.starts, self.ends = starts[words], ends[words]
        self.kinds = kind[self.starts]
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(_WEIGHTS[data] * _powers(_BASE, size), out=self._sums[1:])
        self._scales = _powers(_BASE_INVERSE, size + 1)
        self.hashes = self.span_hashes(self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, offsets)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, form: np.ndarray | int = 0) -> np.ndarray:
        """Hashes of any spans of the bytes; equal for equal bytes (but for case) and an equal ``form``."""
        return mix((self._sums[ends] - self._sums[starts]) * self._scales[starts] + np.uint64(form))

    def beginnings(self, length: int) -> np.ndarray:
        """Hashes of the words' first ``length`` bytes, apart from those of words; 0 for words not longer."""
        longer = (self.ends - self.starts > length) & (self.kinds == LETTER)
        return np.where(longer, self.span_hashes(self.starts, np.where(longer, self.starts + length, self.starts), length), 0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array and each text's bounds in them; a null text is empty."""
    texts = pa.compute.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return held[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan_words(batches: Iterator[pa.RecordBatch], kinds: np.ndarray) -> Iterator[tuple[pa.RecordBatch, Words]]:
    """Words of the column ``text``, for runs of rows with about a megabyte of text."""
    encoder.cache_clear()  # a reused worker may hold the tables of an earlier encoding stage
    for batch in batches:
        for part in slices(batch, "text", SCAN_BYTES):
            yield part, Words(*text_bytes(part["text"]), kinds)
    give_back_memory()
