"""Find stretches of text in which the same words repeat over and over, and keep one copy of each.

A run is a stretch of consecutive words with smallest period ``q`` (words ``q`` apart are the same) that its
neighbours do not extend.  Every run has a root that is a Lyndon word in the order of the words or in its
reverse.  A suffix tree of the text gives both orders, and with the tree of the reversed text it tells in constant
time how far two places agree in either direction, which extends each root to its run.  Trees are built only
over stretches whose word triples recur near by, which all long enough runs lie in.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coalflow.llm.encoding import slices
from coalflow.llm.workers import ship_package

# A run holds its period at least this often, and at least this many words.
REPEATS, LEAST = 4, 6
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])
FOUND_DDL = "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, collapsed string"


class SuffixTree:
    """The suffix tree of a sequence of positive codes, built from left to right by Ukkonen's algorithm.

    Nodes are numbered; an edge is labelled by the part of the sequence from its lower node's ``begin`` to
    ``end``.  A closing 0 makes every suffix end at a leaf.
    """

    def __init__(self, codes: list[int]) -> None:
        self.codes = codes = [*codes, 0]
        size = len(codes)
        begin, end, link = [0], [0], [0]
        children: list[dict[int, int] | None] = [{}]
        node = edge = length = waiting = 0
        for place, code in enumerate(codes):
            waiting += 1
            unlinked = 0
            while waiting:
                if not length:
                    edge = place
                below = children[node].get(codes[edge])
                if below is None:
                    children[node][codes[edge]] = len(begin)
                    inner = node
                else:
                    first = begin[below]
                    if length >= end[below] - first:
                        length -= end[below] - first
                        edge += end[below] - first
                        node = below
                        continue
                    if codes[first + length] == code:
                        length += 1
                        if unlinked:
                            link[unlinked] = node
                        break
                    inner = children[node][codes[edge]] = len(begin)
                    begin[below] = middle = first + length
                    begin.append(first)
                    end.append(middle)
                    link.append(0)
                    children.append({codes[middle]: below, code: inner + 1})
                begin.append(place)
                end.append(size)
                link.append(0)
                children.append(None)
                if unlinked:
                    link[unlinked] = inner
                unlinked = inner
                waiting -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = place - waiting + 1
        self.begin, self.end, self.children = begin, end, children

    def tour(self, falling: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Walk around the tree, children in the order of their codes (or reversed, but for the closing 0).

        Returns each suffix's number among the leaves, and for each leaf the depth of the highest node that
        the walk passes between the leaf before it and itself.
        """
        begin, end, children, size = self.begin, self.end, self.children, len(self.codes)
        suffixes, turns, stack, turn = [], [], [(0, 0, 0)], -1
        while stack:
            node, above, depth = stack.pop()
            if turn < 0:
                turn = above
            below = children[node]
            if below is None:
                suffixes.append(size - depth)
                turns.append(turn)
                turn = -1
                continue
            # The last one pushed is visited first.
            order = sorted(below, reverse=not falling)
            if falling and order[0] == 0:
                order.append(order.pop(0))
            for code in order:
                child = below[code]
                stack.append((child, depth, depth + end[child] - begin[child]))
        number = np.empty(size, np.int64)
        number[suffixes] = np.arange(size)
        return number, np.array(turns)


class Agreement:
    """How many codes agree from two places on: the depth of their leaves' lowest common ancestor, which is the
    least depth on the walk between them, found from two overlapping spans of a table of minima."""

    def __init__(self, number: np.ndarray, turns: np.ndarray) -> None:
        self.number, self.least = number, [turns.astype(np.int32)]
        span = 1
        while 2 * span <= len(turns):
            last = self.least[-1]
            self.least.append(np.minimum(last[:-span], last[span:]))
            span *= 2

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        low, high = np.sort([self.number[one], self.number[other]], axis=0)
        level = np.frexp(high - low)[1] - 1
        agreed = np.empty(len(one), np.int64)
        for step in np.unique(level):
            of = level == step
            table = self.least[step]
            agreed[of] = np.minimum(table[low[of] + 1], table[high[of] + 1 - (1 << int(step))])
        return agreed


def root_ends(number: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    ends, open_places = np.empty(len(number), np.int64), []
    for place, rank in enumerate(number.tolist()):
        while open_places and open_places[-1][0] > rank:
            ends[open_places.pop()[1]] = place
        open_places.append((rank, place))
    return ends[:-1]


def find_runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of positive codes: rows of start, length and period, by start and period."""
    size = len(codes)
    tree = SuffixTree(codes.tolist())
    rising, turns = tree.tour()
    falling, _ = tree.tour(falling=True)
    forward = Agreement(rising, turns)
    backward = Agreement(*SuffixTree(codes[::-1].tolist()).tour())
    start = np.tile(np.arange(size), 2)
    end = np.concatenate([root_ends(rising), root_ends(falling)])
    period = end - start
    # Suffix ``size - i`` of the reversed sequence reads backwards from place ``i - 1``.
    before = backward(size - start, size - end)
    length = before + period + forward(start, end)
    whole = length >= np.maximum(LEAST, REPEATS * period)
    return np.unique(np.stack([start - before, length, period], axis=1)[whole], axis=0)


def repeating_stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Disjoint stretches that hold all runs.

    In a run of period ``q`` every triple of words but the last recurs ``q`` words on; these triples make
    up ``3 * q - 2`` places in a row at least, and three at least.  Places are dropped whose triple recurs later than that allows.
    """
    if len(codes) < LEAST:
        return []
    width = int(codes.max()) + 1
    triples = (codes[:-2] * width + codes[1:-1]) * width + codes[2:]
    order = np.argsort(triples, kind="stable")
    recurs = np.full(len(triples), len(codes))
    same = triples[order[1:]] == triples[order[:-1]]
    recurs[order[:-1][same]] = np.diff(order)[same]
    near = recurs < len(codes)
    while True:
        edges = np.flatnonzero(np.diff(near, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        longest = np.where(ends - starts >= 3, (ends - starts + 2) // 3, 0)
        kept = near.copy()
        kept[near] = recurs[near] <= np.repeat(longest, ends - starts)
        if (kept == near).all():
            break
        near = kept
    stretches: list[tuple[int, int]] = []
    for start, end in zip(starts.tolist(), np.minimum(ends + 2 + longest, len(codes)).tolist()):
        if stretches and start < stretches[-1][1]:
            start, end = stretches[-1][0], max(end, stretches.pop()[1])
        stretches.append((start, end))
    return stretches


def collapse_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated words in ``docs`` (``doc_id``, ``text``), and the texts with each run cut to its first period.

    Words are separated by ASCII white space and compared exactly.  A run has at least six words and four
    periods.  Returns one row per document: ``doc_id``, ``n_words``, ``runs`` (``start`` as a word number from 0, ``length`` and
    ``period`` in words; by start, then period) and ``collapsed``, the words left, joined by single spaces.

    A null or empty text has no words and an empty ``collapsed``; texts of any length are searched whole;
    repeated rows are all returned; a null ``doc_id`` stays null; other columns are ignored; an empty table gives
    no rows.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield _search(part)

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(search, FOUND_DDL)


def _search(part: pa.RecordBatch) -> pa.RecordBatch:
    texts = [(text or "").encode().split() for text in part["text"].to_pylist()]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    # All texts in one sequence; the code after each text occurs nowhere else, so that no run crosses it.
    known = defaultdict(count(len(texts) + 1).__next__)
    firsts = np.cumsum(sizes + 1) - sizes - 1
    codes = np.empty(sizes.sum() + len(texts), np.int64)
    marks = firsts + sizes
    of_text = np.ones(len(codes), bool)
    of_text[marks] = False
    codes[marks] = np.arange(1, len(texts) + 1)
    codes[of_text] = np.fromiter(map(known.__getitem__, chain.from_iterable(texts)), np.int64, sizes.sum())
    found = [np.empty((0, 3), np.int64)]
    for start, end in repeating_stretches(codes):
        found.append(find_runs(codes[start:end]) + [start, 0, 0])
    start, length, period = np.concatenate(found).T
    text = np.searchsorted(firsts, start, "right") - 1
    repeated = np.zeros(len(codes) + 1, np.int64)
    np.add.at(repeated, start + period, 1)
    np.add.at(repeated, start + length, -1)
    kept = np.cumsum(repeated) == 0
    bounds = np.searchsorted(text, np.arange(len(texts) + 1))
    collapsed = [
        b" ".join(compress(words, kept[first : first + len(words)].tolist()) if some else words).decode()
        for words, first, some in zip(texts, firsts.tolist(), np.diff(bounds).tolist())
    ]
    runs = pa.StructArray.from_arrays([pa.array(start - firsts[text]), pa.array(length), pa.array(period)], fields=list(RUN))
    return pa.RecordBatch.from_arrays([
        part["doc_id"], pa.array(sizes), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), runs), pa.array(collapsed, pa.string()),
    ], schema=FOUND)
