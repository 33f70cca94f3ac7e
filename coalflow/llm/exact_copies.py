"""Find documents with equal texts: group by a 128-bit content hash and compare bytes inside the groups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coalflow.session import materialize

# Space and the control characters from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
# Repeated rows are spread out again in runs of this many.
RUN = 100_000


def content_hash(text: Column) -> Column:
    """128 bits of a text's content, as hexadecimal digits."""
    return F.md5(F.encode(text, "utf-8"))


def mark_copies(docs: DataFrame, hash_text=content_hash) -> DataFrame:
    """Mark the one document that stays of every group of equal texts.

    Texts are equal when they are identical without white space.  The row with the most code points stays,
    then the one with the smallest ``doc_id``.  One row per document: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept`` and ``text_sha256`` of the text without white space.

    Documents are grouped by hash.  A second grouping by hash and bytes shows whether every hash stands for
    one text; texts that share a hash without being equal are then kept apart by their bytes.  Both group
    within each task first, so thousands of copies of one text cross the network as one row per task.

    A null text counts as empty.  A null ``doc_id`` sorts after all others.  Of repeated rows with one
    ``doc_id``, exactly one is kept.  Other columns are ignored, and an empty table gives no rows.
    """
    body = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.length(F.coalesce("text", F.lit(""))).alias("points"),
        body.alias("body"),
    ).withColumn("hash", hash_text(F.col("body")))

    # One small row per distinct (document, hash); repeated rows are counted.
    rows = materialize(
        texts.groupBy("doc_id", "points", "hash", F.sha2("body", 256).alias("text_sha256"))
        .agg(F.count("*").alias("copies"))
    )
    # Grouping by hash and bytes compares equal-hash texts; each task sends one copy of a text.
    collided = (
        texts.groupBy("hash", "body").agg(F.count("*").alias("n"))
        .groupBy("hash").agg(F.count("*").alias("texts")).where("texts > 1").select("hash")
    )
    return _assign(rows, texts, materialize(collided))


def _assign(rows: DataFrame, texts: DataFrame, collided: DataFrame) -> DataFrame:
    best = F.min(F.struct((-F.col("points")).alias("less"), F.col("doc_id").isNull().alias("unnamed"), "doc_id"))
    alone = rows.join(collided, "hash", "left_anti").withColumn("body", F.lit(None).cast("string"))
    mixed = (
        texts.join(collided, "hash", "left_semi")
        .groupBy("doc_id", "points", "hash", F.sha2("body", 256).alias("text_sha256"), "body")
        .agg(F.count("*").alias("copies"))
    )
    members = alone.unionByName(mixed)
    groups = members.groupBy("hash", "body").agg(F.sum("copies").alias("group_size"), best.alias("best"))
    same = (F.col("m.hash") == F.col("g.hash")) & F.col("m.body").eqNullSafe(F.col("g.body"))
    is_best = F.col("m.doc_id").eqNullSafe(F.col("best.doc_id")) & (F.col("m.points") == -F.col("best.less"))
    return (
        members.alias("m").join(groups.alias("g"), same)
        .select("m.doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", is_best.alias("is_best"),
                "text_sha256", "copies")
        .withColumn("run", F.explode(F.expr(f"sequence(0, (copies - 1) div {RUN})")))
        .withColumn("place", F.explode(F.expr(f"sequence(run * {RUN}, least(copies, (run + 1) * {RUN}) - 1)")))
        .select("doc_id", "keep_id", "group_size", (F.col("is_best") & (F.col("place") == 0)).alias("kept"),
                "text_sha256")
    )
