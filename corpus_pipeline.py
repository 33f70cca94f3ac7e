"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote.  Documents of poor quality go first, so that no later stage
works on them; repeated lines and similar documents follow; personal data is replaced in what stays, and the
rest is tokenized and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coalflow.llm.jobs import PSEUDONYM_KEY, word_tokenizer
from coalflow.llm.packing import pack_documents
from coalflow.llm.pseudonyms import free_name, pseudonymize
from coalflow.llm.quality import keep_good
from coalflow.llm.repeated_lines import remove_repeated_lines
from coalflow.llm.similar_documents import group_similar
from coalflow.session import run_dir


def _with_lengths(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with ``n_chars`` of the changed texts."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, spark.read.parquet(f"{root}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    cleaned = remove_repeated_lines(docs)
    return _with_lengths(cleaned.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")), docs)


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of similar ones (null ``doc_id`` last); of repeated rows, one stays."""
    row = free_name(docs, "row")
    rows = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    groups = group_similar(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", row)
    first = groups.distinct().join(rows.select(row, "doc_id").distinct(), row).groupBy("component_id").agg(F.min(place)[row].alias(row))
    return rows.join(first.select(row), row, "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Put pseudonyms in place of personal numbers, dates and addresses."""
    return _with_lengths(pseudonymize(docs, PSEUDONYM_KEY), docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    return pack_documents(docs, word_tokenizer())


STAGES = [
    ("quality", drop_poor),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", drop_similar),
    ("personal data", replace_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed pieces."""
    folder = run_dir(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, 1):
        target = f"{folder}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, root).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
