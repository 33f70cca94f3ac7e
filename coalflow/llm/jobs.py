"""One function of ``(spark, root)`` per query; ``root`` holds the tables ``<name>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coalflow.llm.best_fit import pack_best_fit
from coalflow.llm.exact_copies import mark_copies
from coalflow.llm.nearest_vectors import nearest
from coalflow.llm.packing import pack_documents
from coalflow.llm.periodic_runs import collapse_runs
from coalflow.llm.piece_dropout import encode_varied
from coalflow.llm.pseudonyms import pseudonymize
from coalflow.llm.quality import score_quality
from coalflow.llm.repeated_lines import remove_repeated_lines
from coalflow.llm.similar_documents import group_similar
from coalflow.llm.token_files import read_token_files, write_token_files
from coalflow.llm.toxicity import score_toxicity
from coalflow.llm.whitening import whiten
from coalflow.session import run_dir


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


# Ids of the word-level tokenizer, special tokens included.
WORD_VOCABULARY = 49_408


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return mark_copies(_table(spark, root, "documents"))


def token_files(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents as bit-packed token files, read them back, and digest each document's ids."""
    documents = _table(spark, root, "documents")
    manifest = write_token_files(documents, run_dir(spark, "token-files"), word_tokenizer(), WORD_VOCABULARY)
    return read_token_files(manifest).selectExpr("doc_id", "start", "n_tokens", "crc32(ids) ids_crc32")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, with a digest of each piece."""
    return pack_documents(_table(spark, root, "documents"), word_tokenizer()).selectExpr(
        "doc_id", "start", "length", "crc32(ids) ids_crc32", "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document."""
    return score_quality(_table(spark, root, "documents"), _table(spark, root, "labels"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document."""
    return score_toxicity(_table(spark, root, "documents"), _table(spark, root, "labels"))


# Keep the real key in a secret store; this one makes runs over test data repeatable.
PSEUDONYM_KEY = "coalflow-example-key"


def pseudonymized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by linked pseudonyms."""
    return pseudonymize(_table(spark, root, "documents"), PSEUDONYM_KEY)


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without lines that repeat an earlier line exactly or nearly."""
    return remove_repeated_lines(_table(spark, root, "documents"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of documents that share four fifths of their word shingles."""
    return group_similar(_table(spark, root, "documents"))


def varied_pieces(spark: SparkSession, root: str) -> DataFrame:
    """All documents in varied pieces, with digests of the ids and of the text decoded from them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_varied(_table(spark, root, "documents"), model).selectExpr(
        "doc_id", "n_pieces", "crc32(ids) ids_crc32", "sha2(text, 256) text_sha256")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    return nearest(_table(spark, root, "embeddings"))


def byte_tokenizer() -> str:
    """The byte-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def best_fit_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into few sequences of at most 1024 tokens, with a digest of each piece."""
    return pack_best_fit(_table(spark, root, "documents"), byte_tokenizer()).selectExpr(
        "doc_id", "piece", "start", "cast(length as long) length", "crc32(ids) ids_crc32", "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The four leading whitened components of every vector; ``deviation`` is null where a long can't hold it."""
    return whiten(_table(spark, root, "embeddings")).withColumn("deviation", F.expr("try_cast(deviation as long)"))


def repetition_report(docs: DataFrame) -> DataFrame:
    """The longest run of repeated words in each document, and digests of all runs and of the collapsed text."""
    found = collapse_runs(docs).withColumn(
        "longest", F.expr("array_min(transform(runs, r -> struct(-r.length as less, r.start as start, r.period as period)))"))
    return found.selectExpr(
        "doc_id", "cast(size(runs) as long) n_runs", "longest.start", "-longest.less length", "longest.period",
        "-1000 * longest.less div longest.period exponent_milli",
        "sha2(array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), ''), 256) runs_sha256",
        "sha2(collapsed, 256) collapsed_sha256")
