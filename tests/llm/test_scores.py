"""Pseudonyms, classifiers, pieces and vectors on small tables with odd rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest

from coalflow.llm.jobs import quality_scores, toxicity_scores
from coalflow.llm.nearest_vectors import nearest
from coalflow.llm.piece_dropout import PieceModel, encode_varied
from coalflow.llm.pseudonyms import pseudonymize
from coalflow.llm.quality import score_quality
from coalflow.llm.toxicity import CLASSES, Restorer, count_trigrams, score_toxicity

# Personal data below is made up for the test.
TEXT = "Call +1 (017) 555-7713, card 4111 1111 1111 1111, born 29/02/1988, from 10.20.30.40, ann@mail.example"


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_pseudonyms_keep_form_and_links(spark):
    rows = [(1, TEXT, "a"), (2, "again 4111 1111 1111 1111", "b"), (3, "not valid: 4111111111111112, 300.1.1.1, 31/02/1988", "c"),
            (4, None, "d"), (5, "", "e"), (5, "", "e"), (6, "IBAN DE89370400440532013000", "f")]
    got = pseudonymize(spark.createDataFrame(rows, "doc_id long, text string, found string"), "key").orderBy("doc_id").collect()
    assert [r.n_pseudonyms for r in got] == [5, 1, 0, 0, 0, 0, 1] and [r.found for r in got] == list("abcdeef")
    card = got[1].text.removeprefix("again ")
    assert card != "4111 1111 1111 1111" and card in got[0].text and luhn(card.replace(" ", ""))
    assert got[2].text == rows[2][1] and got[3].text is None
    account = got[6].text.removeprefix("IBAN ")
    assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    other = pseudonymize(spark.createDataFrame(rows, "doc_id long, text string, found string"), "another").where("doc_id = 2").first()
    assert other.text != got[1].text


def pseudonyms_of(spark, texts: list[str]) -> list[tuple[str, int]]:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    return [(r.text, r.n_pseudonyms) for r in pseudonymize(docs, "key").orderBy("doc_id").collect()]


def test_accounts_end_where_their_country_says(spark):
    # Example accounts, made up for the test.
    accounts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947"]
    cases = [(account, after) for account in accounts for after in (" Please pay", " BIC", " 2024", "")]
    for (account, after), (text, number) in zip(cases, pseudonyms_of(spark, [f"to {a}{after}" for a, after in cases])):
        new = text.removeprefix("to ").removesuffix(after)
        assert number == 1 and new != account and text == f"to {new}{after}" and len(new) == len(account)
        plain = new.replace(" ", "")
        assert int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def test_neighbouring_numbers_hide_nothing(spark):
    # Phone and card numbers are made up for the test.
    cases = [("", "+44 7911 123456", " 24 hours"), ("", "+49 30 12345678", ""), ("", "+33 1 23 45 67 89", " 2024"), ("", "555-123-4567", " 24 hours"),
             ("call 24 ", "(555) 123-4567", " 24"), ("exp 12 ", "4111 1111 1111 1111", ""), ("in 2024 ", "4111 1111 1111 1111", " 2027"),
             ("+66 21234567 ", "4111 1111 1111 1111", "."), ("", "+442079460958", ", 12")]
    for (before, secret, after), (text, number) in zip(cases, pseudonyms_of(spark, ["".join(case) for case in cases])):
        new = text[len(before) : len(text) - len(after)]
        assert new != secret and text.endswith(after) and [c.isdigit() for c in new] == [c.isdigit() for c in secret]
        assert number == 1 + before.startswith("+") and (before.startswith("+") or text.startswith(before))
        assert not secret.startswith("4111") or luhn(new.replace(" ", ""))
    (text, number), kept = pseudonyms_of(spark, ["4111 1111 1111 1111 5500 0000 0000 0004", "1234 5678 9012 3456"])
    assert number == 2 and luhn(text[:19].replace(" ", "")) and luhn(text[20:].replace(" ", "")) and kept == ("1234 5678 9012 3456", 0)


def test_different_numbers_get_different_pseudonyms(spark):
    numbers = spark.range(256).selectExpr("id doc_id", "concat('10.0.0.', id) text")
    assert pseudonymize(numbers, "key").select("text").distinct().count() == 256


@pytest.mark.parametrize(("score", "label"), [(quality_scores, "quality"), (toxicity_scores, "toxic")])
def test_held_out_documents_are_told_apart(spark, data_dir, score, label):
    root = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", label)
    tested = score(spark, root).where("held_out").join(labels, "doc_id").toPandas()
    assert (tested.predicted == tested[label]).mean() > 0.95 and tested.score.between(0, 1).all()


@pytest.mark.parametrize("score", [score_quality, score_toxicity])
def test_scores_without_labels_or_rows(spark, score):
    docs = spark.createDataFrame([(1, None), (None, ""), (2, "some words"), (2, "some words")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert score(docs, labels).count() == 4 and score(docs.limit(0), labels).count() == 0


def test_disguised_words_are_restored():
    import pyarrow as pa

    # Insults and their disguises are made up for the test.
    plain = "you are an idiot and a moron in this silly town " * 50
    restorer = Restorer(count_trigrams(iter([pa.RecordBatch.from_pydict({"text": [plain, None, ""]})])))
    text = "an 1d10t, a m0r0n and an i d i o t, idiooooot\n".encode()
    data, bounds = restorer.restore(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert data.tobytes().decode() == "an idiot, a moron and an idiot, idiot\n" and bounds[-1] == len(data)
    assert restorer.model[0][0][1] < 0 and len(restorer.model) == CLASSES


@pytest.mark.parametrize(("disguised", "restored"), [
    ("a m o r o n", "a moron"), ("y o u i d i o t", "you idiot"), ("i.d.i.o.t", "idiot"), ("an i-d-i-o-t", "an idiot"), ("an id iot", "an idiot"),
    ("idio7", "idiot"), ("idi07", "idiot"), ("an idiot!", "an idiot!"), ("mor0n$", "morons"), ("you are in town", "you are in town"),
])
def test_spacing_and_endings_are_restored(disguised, restored):
    import pyarrow as pa

    # Insults and their disguises are made up for the test.
    plain = "you are an idiot and a moron in this silly town " * 50
    restorer = Restorer(count_trigrams(iter([pa.RecordBatch.from_pydict({"text": [plain, None, ""]})])))
    text = f"{disguised}\n".encode()
    data, bounds = restorer.restore(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
    assert data.tobytes().decode() == f"{restored}\n" and bounds[-1] == len(data)


def test_pieces_vary_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["The quick brown fox", "", None, "  two  spaces\n\ttab ▁ mark", "Ünïcode ﬁ 漢字 \U0001f600", "international understanding " * 40]
    model, library = PieceModel(file), SentencePieceProcessor(model_file=file)
    for text in (t for t in texts if t and "▁" not in t):
        assert model.encode(text, 1, 0.0).tolist() == library.encode(text)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    first, same, other = ({r.doc_id: r for r in encode_varied(docs, file, seed, 0.3).collect()} for seed in (1, 1, 2))
    assert [first[i].text for i in range(len(texts))] == [t or "" for t in texts]
    assert first == same and first[5].ids != other[5].ids


def test_a_word_is_cut_in_many_ways(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, word = PieceModel(file), " internationalization"
    ids = np.concatenate([model.encode(word * 50, key, 0.3) for key in range(20)])
    cuts = {tuple(model.bytes_of[i] for i in part) for part in np.split(ids, np.flatnonzero([model.bytes_of[i][:1] == b" " for i in ids]))}
    assert len(cuts) > 50
    docs = spark.createDataFrame([(1, word * 50), (2, word * 50), (2, word * 50)], "doc_id long, text string")
    one, two, again = (r.ids for r in encode_varied(docs, file, chance=0.3).orderBy("doc_id").collect())
    assert one != two == again


def test_pieces_are_dropped_at_the_given_rate():
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    # Without any merge, every character is a piece, and so is the space that a text starts with.
    whole = len(model.encode("of " * 4000, 1, 0.0))
    none, some, every = (len(model.encode("of " * 4000, 1, chance)) for chance in (1e-9, 0.1, 1.0))
    assert none == whole < some < every == 3 * 4000 + 1


def test_nearest_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = [v.tolist() for v in draw.normal(size=(400, 24))]
    vectors[7] = vectors[8] = vectors[9]
    rows = list(enumerate(vectors)) + [(400, None), (401, [0.0] * 24), (402, [float("nan")] * 24), (403, [None] * 24), (None, vectors[1]), (5, vectors[5]), (404, [1.0, 2.0])]
    got = nearest(spark.createDataFrame([(*row, "x") for row in rows], "vec_id long, embedding array<double>, rank string")).collect()
    matrix = np.array(vectors)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    want = set()
    for query in range(0, 400, 50):
        score = unit @ unit[query]
        score[query] = -2
        want |= {(query, rank, int(i)) for rank, i in enumerate(np.lexsort((np.arange(400), -score.round(12)))[:5], 1)}
    assert len(want & {(r.query_id, r.rank, r.vec_id) for r in got}) >= 0.9 * len(want) and len(got) == len(want)


def test_words_merged_together_equal_words_merged_alone():
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    draw = random.Random(3)
    words = ["▁international", "understanding", "▁▁", "漢字", "▁ünïcode", "\n", "...", "\U0001f600"]
    cuts = [(draw.choice(words) if draw.random() < 0.3 else "".join(draw.choices("▁etaoinshrdluü1漢", k=draw.randint(1, 32))),
             tuple(sorted(draw.sample(range(12), draw.choice([0, 0, 1, 2, 4]))))) for _ in range(5000)]
    ids, sizes, candidates = model.merge_all(cuts)
    got = zip(np.split(ids, np.cumsum(sizes)[:-1]), candidates)
    assert [(part.tolist(), count) for part, count in got] == [model.merge(*cut) for cut in cuts]


def test_a_very_long_word_is_cut_in_one_pass():
    model = PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "understanding" * 20_000
    once, again, other = (model.encode(text, key, 0.2) for key in (1, 1, 2))
    assert model.decode(once) == text == model.decode(other) and np.array_equal(once, again) and not np.array_equal(once, other)


def test_huge_and_tiny_vectors_are_compared_by_direction(spark):
    draw = np.random.default_rng(5)
    plain = draw.normal(size=(60, 8))
    scales = np.array([1e300, 1.0, 1e-300, 1e160, 1e-170])[np.arange(60) % 5, None]
    tables = [spark.createDataFrame(list(enumerate(v.tolist())), "vec_id long, embedding array<double>") for v in (plain, plain * scales)]
    want, got = ({(r.query_id, r.rank): (r.vec_id, round(r.score, 9)) for r in nearest(t, every=10).collect()} for t in tables)
    assert got == want and len(got) == 30


def test_nearest_vectors_send_no_query_copies_to_the_driver(spark):
    found = nearest(spark.createDataFrame([(i, [1.0, float(i)]) for i in range(100)], "vec_id long, embedding array<double>"))
    found.collect()
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
