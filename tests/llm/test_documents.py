"""Document operators on small tables with odd rows, against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from coalflow.llm import exact_copies, repeated_lines, similar_documents
from coalflow.llm.exact_copies import mark_copies
from coalflow.llm.jobs import WORD_VOCABULARY, word_tokenizer
from coalflow.llm.packing import pack_documents
from coalflow.llm.repeated_lines import edit_distance, remove_repeated_lines
from coalflow.llm.similar_documents import group_similar
from coalflow.llm.token_files import pack_bits, read_token_files, unpack_bits, write_token_files
from coalflow.session import run_dir

SCHEMA = "doc_id long, text string, `set` string, n_removed string"


def made_texts() -> list[tuple[int | None, str | None]]:
    """Made-up documents: near and exact copies, short, empty, null, very long and repeated ones."""
    draw = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "delta", "épsilon", "zeta.", "eta", "theta", "iota", "kappa"]
    base = [" ".join(draw.choices(words, k=60)) for _ in range(12)]
    texts: list[str | None] = list(base)
    for text in base * 6:
        split = text.split()
        for _ in range(draw.randint(0, 4)):
            split[draw.randrange(len(split))] = draw.choice(words)
        texts.append(("\n" if draw.random() < 0.5 else "  ").join([" ".join(split[:30]), " ".join(split[30:])]))
    texts += ["", None, "   ", "one two", "ONE two", "one", "a b c d e", base[0].upper(), " ".join(draw.choices(words, k=30_000))]
    rows = list(enumerate(texts))
    return rows + rows[:3] + [(None, base[1]), (None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in made_texts()], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_similar_documents_equal_all_pairs(docs):
    rows = made_texts()
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(one & sets[j])
            if both and 100 * both >= 80 * (len(one) + len(sets[j]) - both) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted(((rows[i][0], len(sets[i]), least[g]) for i, g in enumerate(group)), key=str)
    assert sorted(map(tuple, group_similar(docs).collect()), key=str) == want


def test_one_document_of_a_group_stays_without_ids_too(spark):
    from corpus_pipeline import drop_similar

    one, two = (" ".join(f"{kind}{i}" for i in range(60)) for kind in "ab")
    rows = [(None, f"{one} {end}") for end in "xyz"] + [(None, f"{two} x"), (7, f"{two} y"), (3, f"{two} z"), (3, f"{two} z"), (9, "alone"), (None, "")]
    kept = drop_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((str(r.doc_id), r.text[:2]) for r in kept) == [("3", "b0"), ("9", "al"), ("None", ""), ("None", "a0")]


def test_large_groups_are_compared_in_blocks(docs, monkeypatch):
    want = sorted(map(tuple, group_similar(docs).collect()), key=str)
    monkeypatch.setattr(similar_documents, "BLOCK", 5)
    assert sorted(map(tuple, group_similar(docs).collect()), key=str) == want


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


@pytest.mark.parametrize("hash_text", [exact_copies.content_hash, lambda text: F.substring(exact_copies.content_hash(text), 1, 1)])
def test_exact_copies(docs, hash_text):
    """Also with a hash so short that unequal texts share it."""
    rows = made_texts()
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(plain(text), []).append((-len(text or ""), doc_id is None, doc_id))
    want = sorted(((i, min(groups[plain(t)])[2], len(groups[plain(t)]), hashlib.sha256(plain(t).encode()).hexdigest()) for i, t in rows), key=str)
    got = mark_copies(docs, hash_text).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == want
    assert sum(r.kept for r in got) == len(groups) == len({r.text_sha256 for r in got if r.kept})


def plain_distance(one: bytes, two: bytes) -> int:
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        last, row[0] = row[0], i
        for j, b in enumerate(two, 1):
            last, row[j] = row[j], min(last + (a != b), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def test_edit_distance():
    draw = random.Random(5)
    for _ in range(3000):
        one, two = (bytes(draw.choices(b"ab", k=draw.randint(0, 9))) for _ in range(2))
        for limit in (1, 2, 3):
            assert edit_distance(one, two, limit) == min(plain_distance(one, two), limit + 1)


def test_repeated_lines(spark):
    draw = random.Random(4)
    base = ["".join(draw.choices("abcdé ", k=draw.randint(20, 50))).strip() for _ in range(20)]
    texts = []
    for _ in range(40):  # made-up documents whose lines were damaged on purpose
        lines = []
        for line in draw.choices(base, k=3):
            at = draw.randrange(len(line))
            lines.append(draw.choice([line, line.upper(), line[:at] + "b" + line[at + 1 :], line[:at] + line[at + 1 :], "", line + "xyz"]))
        texts.append("\n".join(lines))
        lines.append(draw.choice(["Menu", "MENU", "Home | About", "  ", "\t", "}", f"page {len(texts)}"]))
        texts[-1:] = [texts[-1] + "\n" + lines[-1]]
    seen, want = [], []
    for text in texts:
        kept = []
        for line in text.split("\n"):
            known = re.sub("[A-Z]", lambda m: m[0].lower(), line).encode()
            near = len(known) >= 32 and any(len(other) >= 32 and plain_distance(known, other) <= 2 for other in seen)
            if not known.strip() or known not in seen and not near:
                kept.append(line)
            seen.append(known)
        want.append("\n".join(kept))
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(4)
    got = remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [r.text for r in got] == want
    lines = lambda text: sum(map(bool, text.split("\n")))
    assert [r.n_removed for r in got] == [lines(t) - lines(w) for t, w in zip(texts, want)]


def expected_ids(rows) -> list[tuple]:
    from tokenizers import Tokenizer

    coded = Tokenizer.from_file(word_tokenizer()).encode_batch([t or "" for _, t in rows], add_special_tokens=False)
    return sorted(((i, len(c.ids) + 1, zlib.crc32(np.array([*c.ids, 1], "<u4").tobytes())) for (i, _), c in zip(rows, coded)), key=str)


def test_token_files_hold_every_document_in_order(spark, docs):
    manifest = write_token_files(docs, run_dir(spark, "token-files"), word_tokenizer(), WORD_VOCABULARY)
    got = read_token_files(manifest).selectExpr("doc_id", "start", "n_tokens", "crc32(ids) crc").orderBy("start").collect()
    assert sorted(((r.doc_id, r.n_tokens, r.crc) for r in got), key=str) == expected_ids(made_texts())
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    named = [r.doc_id for r in got if r.doc_id is not None]
    assert named == sorted(named)


@pytest.mark.parametrize("bits", [1, 7, 13, 16, 17, 31, 32])
def test_bit_fields(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001, np.uint64).astype(np.uint32)
    data = pack_bits(ids, bits)
    assert len(data) == -(-1001 * bits // 8)
    assert (unpack_bits(data, bits, 0, 1001) == ids).all() and (unpack_bits(data, bits, 500, 17) == ids[500:517]).all()


def test_packing_covers_every_id_once(docs):
    pieces = pack_documents(docs, word_tokenizer(), capacity=256).toPandas()
    filled = pieces.groupby("sequence_id").length.sum()
    assert filled.max() <= 256 and pieces.length.sum() == sum(n for _, n, _ in expected_ids(made_texts()))
    ordered = pieces.sort_values(["sequence_id", "offset"])
    assert (ordered.groupby("sequence_id").length.cumsum() - ordered.length == ordered.offset).all()
    padding = sum(256 - n for n in filled if n & (n - 1))
    assert padding < 0.03 * filled.sum()
    whole = pieces[pieces.doc_id == 84].sort_values("start")
    assert (whole.start.to_numpy() == np.cumsum([0, *whole.length])[:-1]).all() and whole.length.sum() == whole.doc_tokens.iloc[0]


def test_empty_tables(spark, empty):
    assert group_similar(empty).count() == mark_copies(empty).count() == remove_repeated_lines(empty).count() == 0
    assert pack_documents(empty, word_tokenizer()).count() == 0
    assert read_token_files(write_token_files(empty, run_dir(spark, "token-files"), word_tokenizer(), WORD_VOCABULARY)).count() == 0


def test_segments_of_equal_lines_meet():
    lengths = np.arange(3, 60)
    starts, sizes = zip(*(repeated_lines.segment_bounds(lengths, n, 3) for n in range(3)))
    assert (sum(sizes) == lengths).all() and (starts[1] == sizes[0]).all() and (starts[2] == sizes[0] + sizes[1]).all()


def test_connected_components(spark):
    from coalflow.llm.components import connected_components

    edges = [(3, 1), (3, 2), (9, 8), (7, 8), (7, 6), (6, 5), (20, 20), (-4, 30)] + [(i, i + 1) for i in range(100, 140)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "one long, two long")).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 5: 5, 6: 5, 7: 5, 8: 5, 9: 5, -4: -4, 30: -4} | {i: 100 for i in range(100, 141)}
