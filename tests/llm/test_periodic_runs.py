"""Runs of repeated words against a brute-force search."""

from __future__ import annotations

import random

import numpy as np
import pytest

from coalflow.llm.periodic_runs import LEAST, REPEATS, SuffixTree, collapse_runs, find_runs, repeating_stretches

SCHEMA = "doc_id long, text string, runs string, length int"


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch of each period that no neighbour extends, without those of a smaller period."""
    found = set()
    for period in range(1, len(words) // REPEATS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            smaller = any(all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period))
            if end > start and length >= max(LEAST, REPEATS * period) and not smaller:
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def repetitive(draw: random.Random) -> list[str]:
    words: list[str] = []
    for _ in range(draw.randint(0, 12)):
        part = draw.choices(["a", "A", "b,", "ü"][: draw.randint(1, 4)], k=draw.randint(1, 7))
        words += part * draw.choice([1, 1, 2, 3, 4, 5, 9])
    return words


def made_rows() -> list[tuple[int | None, str | None]]:
    """Made-up texts: repetitive ones, and odd rows."""
    draw = random.Random(7)
    texts: list[str | None] = [draw.choice([" ", "\n", " \t "]).join(repetitive(draw)) for _ in range(300)]
    texts += [None, "", "  ", "a", "a a a a a", " a a a a a a ", "no break " * 6, "x y " * 9_000 + "z"]
    rows = list(enumerate(texts))
    return rows + rows[:5] + [(None, "a b " * 4), (None, None)]


def ascii_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def test_runs_equal_brute_force(spark):
    want = []
    for doc_id, text in made_rows():
        words = ascii_words(text)
        runs = all_runs(words) if len(words) < 1_000 else [(0, 18_000, 2)]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        want.append((doc_id, len(words), runs, " ".join(word for i, word in enumerate(words) if i not in dropped)))
    docs = spark.createDataFrame([(*row, "x", 1) for row in made_rows()], SCHEMA).repartition(3)
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_no_rows_without_documents(spark):
    assert collapse_runs(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("seed", range(5))
def test_stretches_hold_all_runs(seed):
    draw = random.Random(seed)
    for _ in range(200):
        codes = [ord(word[0]) for word in repetitive(draw)]
        stretches = repeating_stretches(np.array(codes, np.int64))
        for start, length, _ in all_runs(codes):
            assert any(low <= start and start + length <= high for low, high in stretches)


def test_suffix_tree_orders_suffixes():
    codes = [2, 1, 2, 1, 3, 1, 2, 1, 2, 1]
    number, depths = SuffixTree(codes).tour()
    order = np.argsort(number).tolist()
    suffixes = [[*codes, 0][i:] for i in order]
    assert suffixes == sorted(suffixes)
    shared = [next(k for k, (a, b) in enumerate(zip(one, two)) if a != b) for one, two in zip(suffixes, suffixes[1:])]
    assert depths[1:].tolist() == shared


def test_a_long_periodic_sequence_is_one_run():
    codes = np.tile(np.random.default_rng(1).integers(1, 900, 501), 40)
    assert find_runs(codes).tolist() == [[0, 501 * 40, 501]]
