"""Fast exact encoding with BPE tokenizers: every distinct word is encoded once per worker.

The tokenizers' split patterns never join a word with what follows it, so a text's ids are the concatenation
of its words' ids.  Words are looked up in a table and only unknown ones reach the tokenizer,
which makes encoding several times cheaper than passing whole texts.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute

# Beyond this many words a worker's table drops those met once only; results do not depend on it.
TABLE_WORDS = 600_000
# Batches are encoded in slices of about this many characters, so memory does not follow the batch size.
SLICE_BYTES = 2_000_000

# Plain words encoded in one call to the tokenizer.
GROUP = 256

_CODES = np.arange(256)
_IS_SPACE = (_CODES == 32) | ((_CODES >= 9) & (_CODES <= 13))
_IS_STOP = (_CODES == ord(",")) | (_CODES == ord("."))
_IS_ALNUM = np.array([chr(code).isalnum() and code < 128 for code in range(256)])
# ASCII marks, but for the apostrophe of short forms and the bar that closes a special token.
_IS_MARK = (_CODES > 32) & (_CODES < 127) & ~_IS_ALNUM & ~np.isin(_CODES, list(b"'|"))


class Words(dict):
    """Word to table row; an unknown word gets the next row and waits in ``pending`` to be encoded."""

    def __init__(self) -> None:
        self.pending: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        row = self[word] = len(self)
        self.pending.append(word)
        return row


class WordEncoder:
    """Encodes texts with the word-level tokenizer file at ``path``; special tokens are never added."""

    # Words that the split pattern leaves whole, and what stands between them.
    PLAIN, BETWEEN = re.compile(rb"[a-z]+").fullmatch, b" "

    @staticmethod
    def split(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
        """Words of all texts, and how many come before each text's start and after the last."""
        return _split(texts)

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark already runs a worker per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.words = Words()
        self.ids = np.empty(0, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)
        self.uses = np.empty(0, np.int64)

    def _drop_rare(self) -> None:
        """Keep the words met more than once, if they fill half the table at most."""
        kept = self.uses > 1
        if np.count_nonzero(kept) > TABLE_WORDS // 2:
            kept[:] = False
        words, self.words = compress(self.words, kept.tolist()), Words()
        self.words.update(zip(words, range(len(kept))))
        self.ids = self.ids[np.repeat(kept, self.counts)]
        self.counts = self.counts[kept]
        self.starts = np.cumsum(self.counts) - self.counts
        self.uses = np.zeros(len(self.counts), np.int64)

    def _encode_pending(self) -> None:
        pending, self.words.pending = self.words.pending, []
        if pending:
            ids, sizes = self.encode_words(pending)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.counts = np.concatenate([self.counts, sizes])
            self.ids = np.concatenate([self.ids, ids])

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, and how many each word has.

        Plain words go to the tokenizer in groups, which is faster: it parts a group at the spaces again, and says
        which word each id is of.
        """
        plain = np.fromiter((self.PLAIN(word) is not None for word in words), bool, len(words))
        grouped = list(compress(words, plain))
        texts = [self.BETWEEN.join(grouped[start : start + GROUP]).decode() for start in range(0, len(grouped), GROUP)]
        coded = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        sizes = np.empty(len(words), np.int64)
        sizes[plain] = np.concatenate([np.empty(0, np.int64), *(np.bincount(c.word_ids) for c in coded)])
        others = [c.ids for c in self.tokenizer.encode_batch_fast([word.decode() for word in compress(words, ~plain)], add_special_tokens=False)]
        sizes[~plain] = np.fromiter(map(len, others), np.int64, len(others))
        ids = np.empty(sizes.sum(), np.uint32)
        of_plain = np.repeat(plain, sizes)
        ids[of_plain] = np.fromiter(chain.from_iterable(c.ids for c in coded), np.uint32, np.count_nonzero(of_plain))
        ids[~of_plain] = np.fromiter(chain.from_iterable(others), np.uint32, len(ids) - np.count_nonzero(of_plain))
        return ids, sizes

    def encode(self, texts: list[str | None], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each followed by ``end_id``, and the bounds of each text within them."""
        if len(self.words) > TABLE_WORDS:
            self._drop_rare()
        words, words_before = self.split(texts)
        row = np.fromiter(map(self.words.__getitem__, words), np.int64, len(words))
        del words
        self._encode_pending()
        uses = np.bincount(row, minlength=len(self.words))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        sizes = self.counts[row]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        source = np.repeat(self.starts[row] - ends[:-1], sizes) + np.arange(ends[-1])
        bounds = ends[words_before] + np.arange(len(texts) + 1)
        ids = np.full(bounds[-1], end_id, np.uint32)
        body = np.ones(len(ids), bool)
        body[bounds[1:] - 1] = False
        ids[body] = self.ids[source]
        return ids, bounds


def _split(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
    """Words of all texts, and how many come before each text's start and after the last.

    ``word``, ``Word`` and ``word,`` share one table entry: the tokenizer ignores case, and a comma or full
    stop between an ASCII letter or digit and white space is always a token of its own.
    """
    coded = [(text or "").encode() for text in texts]
    data = b"\n".join(coded) + b"\n"
    # A combining accent can join differently after lowering, and only in small letters does a special token count.
    if not any(mark in data for mark in (b"\xcc", b"\xcd", b"<|")):
        data = data.lower()
    chars = np.frombuffer(data, np.uint8)
    stops = np.flatnonzero(_IS_STOP[chars])
    stops = stops[(stops > 0) & _IS_ALNUM[chars[stops - 1]] & _IS_SPACE[chars[np.minimum(stops + 1, len(chars) - 1)]]]
    text_starts = np.cumsum([0, *(len(c) + 1 for c in coded)])
    text_starts += np.searchsorted(stops, text_starts)
    chars = np.insert(chars, stops, 32)
    space = _IS_SPACE[chars]
    word_starts = np.flatnonzero(~space[1:] & space[:-1]) + 1
    if not space[0]:
        word_starts = np.concatenate([[0], word_starts])
    return chars.tobytes().split(), np.searchsorted(word_starts, text_starts)


# No byte of UTF-8 text.
_CUT = b"\xff"


class ByteEncoder(WordEncoder):
    """Encodes texts with a byte-level tokenizer file, which keeps white space and case."""

    PLAIN, BETWEEN = re.compile(rb" [A-Za-z]+").fullmatch, b""

    @staticmethod
    def split(texts: list[str | None]) -> tuple[list[bytes], np.ndarray]:
        """Words with the white space before them, cut where the split pattern always cuts: before white space
        that follows anything else, and before a mark that follows an ASCII letter or digit."""
        coded = [(text or "").encode() for text in texts]
        chars = np.frombuffer(b"".join(coded), np.uint8)
        text_starts = np.cumsum([0, *map(len, coded)])
        space = _IS_SPACE[chars]
        cut = np.zeros(len(chars) + 1, bool)
        cut[1:-1] = space[1:] & ~space[:-1] | _IS_MARK[chars[1:]] & _IS_ALNUM[chars[:-1]]
        # Characters led by these bytes may be white space themselves, which joins with what follows.
        cut[2:-1] &= chars[:-2] != 0xC2
        cut[3:-1] &= (chars[:-3] < 0xE1) | (chars[:-3] > 0xE3)
        cut[text_starts] = False
        cuts = np.flatnonzero(cut)
        words_before = np.searchsorted(cuts, text_starts) + np.arange(len(text_starts))
        data = np.insert(chars, np.concatenate([text_starts[:-1], cuts]), _CUT[0])
        return data.tobytes().split(_CUT)[1:], words_before


@lru_cache(maxsize=2)
def encoder(path: str, kind: type[WordEncoder] = WordEncoder) -> WordEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return kind(path)


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES):
    """Split a batch into runs of rows whose ``column`` holds about ``limit`` bytes; one row may hold more."""
    start, held = 0, 0
    for row, size in enumerate(pa.compute.binary_length(batch[column]).to_pylist()):
        if held and held + (size or 0) > limit:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)
