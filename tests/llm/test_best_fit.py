"""Best-fit packing and the encoders against the tokenizer library."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from coalflow.llm.best_fit import Places, fill_sequences, pack_best_fit, plan_sequences
from coalflow.llm.encoding import ByteEncoder, WordEncoder
from coalflow.llm.jobs import byte_tokenizer, word_tokenizer

SCHEMA = "doc_id long, text string, length string, place string, part int"


@pytest.mark.parametrize("path,kind", [(byte_tokenizer, ByteEncoder), (word_tokenizer, WordEncoder)])
def test_encoders_equal_the_library(path, kind):
    from tokenizers import Tokenizer

    whole, fast, draw = Tokenizer.from_file(path()), kind(path()), random.Random(2)
    parts = ["a", "Foo", "don't", "'s", "1", "23", " ", "  ", "\n", "\t", "\r\n", " ", " ", "　", "\u0085", "é", "é", "。", "’", ",",
             ".", '."', "%%%", "<|endoftext|>", "<|ENDOFTEXT|>", "<|StartOfText|>", "\x1c", "\U0001f600", " word" * 9]
    for _ in range(100):
        texts = ["".join(draw.choices(parts, k=draw.randint(0, 20))) for _ in range(20)] + [None, ""]
        ids, bounds = fast.encode(texts, 2)
        got = [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])]
        assert got == [[*whole.encode(text or "", add_special_tokens=False).ids, 2] for text in texts]


@pytest.mark.parametrize("lengths", [[], [1024] * 3, [500, 524, 1, 1, 1024, 300], [600] * 50 + [212] * 100, list(range(1, 1025)), [3] * 5_000])
def test_plans_use_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=1025) if lengths else np.zeros(1025, np.int64)
    for plan in (plan_sequences(counts), list(fill_sequences(counts, True)), list(fill_sequences(counts, False))):
        used = np.zeros(1025, np.int64)
        for pattern, times in plan:
            assert sum(pattern) <= 1024 and times > 0
            np.add.at(used, pattern, times)
        assert (used == counts).all()
    # The least possible number of sequences is reached for all of these.
    assert sum(times for _, times in plan_sequences(counts)) == -(-sum(lengths) // 1024)
    places = Places(counts)
    length = np.repeat(np.arange(1025), counts)
    sequence, offset = places.find(length, np.arange(len(length)) - np.searchsorted(length, length))
    assert_gapless(zip(sequence.tolist(), offset.tolist(), length.tolist()))


def assert_gapless(pieces, capacity: int = 1024) -> int:
    held = defaultdict(list)
    for sequence, offset, length in pieces:
        held[sequence].append((offset, length))
    for parts in held.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity
    return len(held)


def best_fit_decreasing(lengths: list[int], capacity: int = 1024) -> int:
    """Sequences that plain best fit needs, one piece after another, the longest first."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        fitting = [gap for gap in gaps if gap >= length]
        gap = min(fitting, default=capacity)
        if fitting:
            gaps.remove(gap)
        gaps.append(gap - length)
    return len(gaps)


def test_pieces_give_back_every_document(spark):
    from tokenizers import Tokenizer

    draw = random.Random(4)
    texts = [" ".join(draw.choices(["one", "Two,", "drei\n", "quatrième", "5"], k=draw.choice([1, 9, 60, 200, 400]))) for _ in range(150)]
    texts += [None, "", "long " * 30_000]
    rows = [*enumerate(texts), (0, texts[0]), (None, "nameless")]
    docs = spark.createDataFrame([(*row, "x", "y", 1) for row in rows], SCHEMA).repartition(6)
    packed = pack_best_fit(docs, byte_tokenizer()).collect()
    tokenizer = Tokenizer.from_file(byte_tokenizer())
    want = sorted(([doc_id, *tokenizer.encode(text or "", add_special_tokens=False).ids, 2] for doc_id, text in rows), key=str)
    got, pieces = [], defaultdict(list)
    for row in packed:
        ids = np.frombuffer(row.ids, np.uint32).tolist()
        assert len(ids) == row.length
        pieces[row.doc_id].append((row.piece, row.start, ids))
    for doc_id, parts in pieces.items():
        if doc_id == 0:  # the repeated row
            got += [[doc_id, *ids] for _, _, ids in parts]
            continue
        parts.sort()
        assert [piece for piece, _, _ in parts] == list(range(len(parts)))
        assert all(len(ids) == 1024 for _, _, ids in parts[1:])
        joined: list[int] = []
        for _, start, ids in parts:
            assert start == len(joined)
            joined += ids
        got.append([doc_id, *joined])
    assert sorted(got, key=str) == want
    assert assert_gapless((r.sequence_id, r.offset, r.length) for r in packed) <= best_fit_decreasing([r.length for r in packed])


def test_no_sequences_without_documents(spark):
    assert pack_best_fit(spark.createDataFrame([], SCHEMA), byte_tokenizer()).collect() == []
