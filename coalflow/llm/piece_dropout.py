"""Varied segmentations with a merge-type piece model, and their lossless decoding.

Text is split into characters, and neighbours are merged best score first, as the model was trained.  Each
candidate merge is skipped with a given chance, anew for every place in every document.  The same seed gives
the same pieces on every machine; another seed gives others.

A hash keyed by seed, document and place gives the distance to the next skipped candidate.  All words of many texts
are looked up at once, then those with a skip in them again, skip by skip; only cuts that a worker has not met are
merged.  Long words are merged where they stand, in one pass.
"""

from __future__ import annotations

import hashlib
import heapq
import math
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coalflow.llm.encoding import Words, slices
from coalflow.llm.workers import ship_package

SPACE = "\u2581"
# Pieces hold letters and digits, or other marks, never both, and space marks only in front.
_CHUNKS = re.compile(rf"{SPACE}*[^\W_]+|{SPACE}*(?:[^\w{SPACE}\n]|_)+|{SPACE}+|\n")
_BYTE = re.compile("<0x([0-9A-F]{2})>")
# Stands for a space mark in the text itself; no chunk is like it.
_MARK = "\n\n"
# A worker's table starts anew beyond this many cuts or ids; results do not depend on it.
TABLE_CUTS, TABLE_IDS = 500_000, 8_000_000
# Chunks of more characters are merged with a heap, each time they occur.
SHORT = 32
# Short cuts merged at a time.
GROUP = 4096
# Beyond any number of candidates.
FAR = 2**32


def distances(states: np.ndarray, number: int | np.ndarray, chance: float) -> np.ndarray:
    """How many candidates are merged before the next one is skipped, by a hash of each place's state."""
    if not 0 < chance < 1:
        return np.full(np.broadcast(states, number).shape, 0 if chance else FAR, np.int64)
    mixed = states + np.asarray(number, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    drawn = ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
    return np.minimum(np.log1p(-drawn) / math.log1p(-chance), FAR).astype(np.int64)


class PieceModel:
    """Pieces and scores of the model file at ``path``, which must have pieces for single bytes."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        self.bytes_of = [b"" if model.is_control(i) or model.is_unknown(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)]
        self.byte_ids = [0] * 256
        self.pieces: dict[str, tuple[float, int]] = {}
        for i, name in enumerate(names):
            if model.is_byte(i):
                value = int(_BYTE.fullmatch(name)[1], 16)
                self.byte_ids[value], self.bytes_of[i] = i, bytes([value])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.pieces[name] = -model.get_score(i), i
        # A symbol is a piece's id, or stands for a character that is not a piece.
        self.first_char = len(names)
        self.nothing = self.first_char + 0x110000
        self.symbol_of_char = np.arange(self.first_char, self.nothing)
        for piece, (_, i) in self.pieces.items():
            if len(piece) == 1:
                self.symbol_of_char[ord(piece)] = i
        joins = sorted(
            (left << 32 | right, score, i) for piece, (score, i) in self.pieces.items() for at in range(1, len(piece))
            if (left := self._symbol(piece[:at])) is not None and (right := self._symbol(piece[at:])) is not None)
        # Two symbols that join, the score of their piece, and its id; the last entry is for those that don't.
        self.joins = np.array([*(join[0] for join in joins), 2**62])
        self.join_scores = np.array([*(join[1] for join in joins), np.inf])
        self.joined = np.array([*(join[2] for join in joins), self.nothing])
        self._clear()

    def _symbol(self, part: str) -> int | None:
        if part in self.pieces:
            return self.pieces[part][1]
        return self.first_char + ord(part) if len(part) == 1 else None

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Places of pairs of symbols in ``joins``."""
        pair = left << 32 | right
        at = np.searchsorted(self.joins, pair)
        return np.where(self.joins[at] == pair, at, len(self.joins) - 1)

    def _clear(self) -> None:
        """Forget all cuts.  A cut is a chunk and the numbers of its skipped candidates.

        ``rows`` finds it by the chunk, or by the row of the cut with one skip fewer and the last skip."""
        self.rows = Words()
        self.rows[_MARK], self.rows.pending = 0, []
        self.cuts: list[tuple[str, tuple[int, ...]]] = [(_MARK, ())]
        self.ids = array("I", [self.byte_ids[b] for b in SPACE.encode()])
        self.sizes, self.candidates = array("q", [len(self.ids)]), array("q", [0])

    def merge_all(self, cuts: list[tuple[str, tuple[int, ...]]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``merge`` for many short cuts at once: all ids, and each cut's number of ids and of candidates."""
        lengths = np.fromiter((len(chunk) for chunk, _ in cuts), np.int64, len(cuts))
        chars = self.symbol_of_char[np.frombuffer("".join(chunk for chunk, _ in cuts).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(lengths) - lengths
        skips = np.full((len(cuts), max((len(skipped) for _, skipped in cuts), default=0) + 1), -1)
        for row, (_, skipped) in enumerate(cuts):
            if skipped:
                skips[row, : len(skipped)] = skipped
        merged, candidates = np.full((len(cuts), SHORT), self.nothing), np.zeros(len(cuts), np.int64)
        order = np.argsort(lengths, kind="stable")
        for group in np.split(order, range(GROUP, len(order), GROUP)):
            columns = np.arange(lengths[group].max(initial=0) + 1)
            inside = columns < lengths[group, None]
            symbols = np.where(inside, chars[np.where(inside, starts[group, None] + columns, 0)], self.nothing)
            self._merge_group(group, symbols, skips, merged, candidates)
        whole = merged != self.nothing
        ids, widths = merged[whole], np.ones(np.count_nonzero(whole), np.int64)
        odd = ids >= self.first_char
        coded = [chr(char).encode() for char in (ids[odd] - self.first_char).tolist()]
        widths[odd] = np.fromiter(map(len, coded), np.int64, len(coded))
        sizes = np.bincount(np.nonzero(whole)[0], widths, len(cuts)).astype(np.int64)
        ids, odd = np.repeat(ids, widths), np.repeat(odd, widths)
        ids[odd] = np.array(self.byte_ids)[np.frombuffer(b"".join(coded), np.uint8)]
        return ids.astype(np.uint32), sizes, candidates

    def _merge_group(self, rows: np.ndarray, symbols: np.ndarray, skips: np.ndarray, merged: np.ndarray, candidates: np.ndarray) -> None:
        """Merge the best candidate of every row, again and again; a row without any is written to ``merged``."""
        columns, none = np.arange(symbols.shape[1]), len(self.joins) - 1
        pairs = self._join(symbols[:, :-1], symbols[:, 1:])
        pairs = np.hstack([pairs, np.full((len(rows), 1), none)])
        number, skipped = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
        while len(rows):
            best = self.join_scores[pairs].argmin(1)
            each = np.arange(len(rows))
            going = pairs[each, best] != none
            if not going.all():
                merged[rows[~going], : len(columns) - 1] = symbols[~going, :-1]
                candidates[rows[~going]] = number[~going]
                rows, symbols, pairs, best, number, skipped = (held[going] for held in (rows, symbols, pairs, best, number, skipped))
                each = np.arange(len(rows))
            skip = skips[rows, skipped] == number
            number += 1
            skipped += skip
            pairs[each[skip], best[skip]] = none
            each, best = each[~skip], best[~skip]
            joined = self.joined[pairs[each, best]]
            # What stands behind the merged pair moves up by one.
            source = np.minimum(columns + (columns > best[:, None]), columns[-1])
            symbols[each] = np.take_along_axis(symbols[each], source, 1)
            pairs[each] = np.take_along_axis(pairs[each], source, 1)
            symbols[each, best] = joined
            pairs[each, best] = self._join(joined, symbols[each, best + 1])
            each, best, joined = each[best > 0], best[best > 0], joined[best > 0]
            pairs[each, best - 1] = self._join(symbols[each, best - 1], joined)

    def merge(self, chunk: str, skips: set[int] | tuple[int, ...] = ()) -> tuple[list[int], int]:
        """Ids of one chunk, and its number of candidate merges; those numbered in ``skips`` are skipped."""
        parts: list[str | None] = list(chunk)
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        number = -1
        agenda: list[tuple[float, int, int, str]] = []

        def propose(left: int, right: int) -> None:
            if left >= 0 and right < len(parts):
                merged = parts[left] + parts[right]
                if merged in self.pieces:
                    heapq.heappush(agenda, (self.pieces[merged][0], left, right, merged))

        for left in range(len(parts) - 1):
            propose(left, left + 1)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if parts[left] is None or parts[right] is None or after[left] != right or parts[left] + parts[right] != merged:
                continue
            number += 1
            if number in skips:
                continue
            parts[left], parts[right] = merged, None
            after[left] = after[right]
            if after[right] < len(parts):
                before[after[right]] = left
            propose(before[left], left)
            propose(left, after[left])
        ids = []
        for part in parts:
            if part in self.pieces:
                ids.append(self.pieces[part][1])
            elif part:
                ids.extend(self.byte_ids[b] for b in part.encode())
        return ids, number + 1

    def _split(self, text: str) -> list[str]:
        """Chunks of a text, the space that every text starts with included."""
        if not text:
            return []
        first, *others = text.split(SPACE)
        chunks = _CHUNKS.findall(SPACE + first.replace(" ", SPACE))
        for part in others:
            chunks += _MARK, *_CHUNKS.findall(part.replace(" ", SPACE))
        return chunks

    def encode_all(self, texts: list[str], keys: list[int], chance: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, and the bounds of each text within them; the texts' ``keys`` decide what is skipped.
        A space mark in the text itself is written as bytes, so that it comes back as such."""
        if len(self.cuts) > TABLE_CUTS or len(self.ids) > TABLE_IDS:
            self._clear()
        split = [self._split(text) for text in texts]
        counts = np.fromiter(map(len, split), np.int64, len(split))
        before = np.concatenate([[0], np.cumsum(counts)])
        chunks = list(chain.from_iterable(split))
        del split
        place = np.arange(len(chunks)) - np.repeat(before[:-1], counts)
        states = np.repeat(np.array(keys, np.uint64), counts) + place.astype(np.uint64) * np.uint64(0xD1342543DE82EF95)
        long = {int(at): chunks[at] for at in np.flatnonzero(np.fromiter(map(len, chunks), np.int64, len(chunks)) > SHORT)}
        for at in long:
            chunks[at] = _MARK

        cuts = self._look_up(chunks, lambda chunk: (chunk, ()))
        del chunks
        skip = distances(states, 1, chance)
        at = np.flatnonzero(skip < np.array(self.candidates)[cuts])
        skip, number = skip[at], 1
        while len(at):
            cuts[at] = self._look_up((cuts[at] * FAR + skip).tolist(), self._with_skip)
            number += 1
            skip += 1 + distances(states[at], number, chance)
            more = skip < np.array(self.candidates)[cuts[at]]
            at, skip = at[more], skip[more]
        ids, sizes = [np.array(self.ids)], [np.array(self.sizes)]
        for number, (at, chunk) in enumerate(long.items(), len(self.cuts)):
            # A chunk has fewer than three candidates for each character.
            skips = np.cumsum(1 + distances(states[at], np.arange(1, 3 * len(chunk)), chance)) - 1
            cuts[at] = number
            ids.append(np.array(self.merge(chunk, set(skips[skips < 3 * len(chunk)].tolist()))[0], np.uint32))
            sizes.append([len(ids[-1])])
        sizes = np.concatenate(sizes)
        starts, sizes = (np.cumsum(sizes) - sizes)[cuts], sizes[cuts]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return np.concatenate(ids)[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])], ends[before]

    def _with_skip(self, key: int) -> tuple[str, tuple[int, ...]]:
        """The cut with one more skip: ``key`` holds the row of the cut so far and the candidate's number."""
        chunk, skips = self.cuts[key // FAR]
        return chunk, (*skips, key % FAR)

    def _look_up(self, names: list[str] | list[int], cut_of: Callable) -> np.ndarray:
        """Rows of cuts by their names; new ones are merged first."""
        found = np.fromiter(map(self.rows.__getitem__, names), np.int64, len(names))
        new, self.rows.pending = self.rows.pending, []
        if new:
            cuts = list(map(cut_of, new))
            self.cuts += cuts
            for held, more in zip((self.ids, self.sizes, self.candidates), self.merge_all(cuts)):
                held.frombytes(more.tobytes())
        return found

    def encode(self, text: str, key: int, chance: float) -> np.ndarray:
        """Ids of one text."""
        return self.encode_all([text], [key], chance)[0]

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space that every text starts with."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The worker's model for a file, kept between tasks."""
    return PieceModel(path)


def document_key(seed: int, doc_id: int | None, text: str) -> int:
    return int.from_bytes(hashlib.blake2b(f"{seed} {doc_id} {text}".encode(), digest_size=8).digest())


def encode_varied(docs: DataFrame, model_file: str, seed: int = 1, chance: float = 0.1) -> DataFrame:
    """Encode ``docs`` (``doc_id``, ``text``) with merge dropout: ``doc_id``, ``n_pieces``, ``ids``, ``text``.

    ``ids`` are little-endian unsigned 32-bit numbers, and ``text`` is decoded from them again.  Every
    place of a word in every document (``doc_id`` and text) is cut on its own; another ``seed`` (say, one per epoch)
    gives new cuts.  A chance of 0 gives the model's own segmentation.

    A null or empty text has no pieces and decodes to an empty text; repeated rows get equal pieces; other
    columns are ignored; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [text or "" for text in part["text"].to_pylist()]
                keys = [document_key(seed, i, text) for i, text in zip(part["doc_id"].to_pylist(), texts)]
                every, bounds = model.encode_all(texts, keys, chance)
                ids = np.split(every, bounds[1:-1])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(i) for i in ids], pa.int64()), pa.array([i.tobytes() for i in ids], pa.binary()),
                    pa.array([model.decode(i) for i in ids], pa.string()),
                ], names=["doc_id", "n_pieces", "ids", "text"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, "doc_id long, n_pieces long, ids binary, text string")
