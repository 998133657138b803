"""Exact duplicate removal by a 128-bit content hash, with the bytes compared.

The text never enters an aggregate. Rows meet on the hash alone, and only the text of one
sample per repeated hash travels to the other rows of its group, where the two are compared
byte by byte. Rows that merely collide form classes of their own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetstat.session import checkpointed


def content_hash(text: Column) -> Column:
    """128-bit hash of a text as 16 bytes."""
    return F.unhex(F.md5(text))


def duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    hash_of: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """One row per input row: its class of equal texts and the id that stays.

    Returns ``(id, keep_id, group_size, kept, text_sha256)``. ``keep`` is ``"smallest"`` or
    ``"largest"``: which id of a class stays. A null text counts as empty. A null id never
    stays unless its whole class has null ids. Rows that repeat both id and text all count in
    ``group_size`` and share ``kept``. Other columns of ``docs`` are ignored, whatever their
    names. An empty table gives an empty result.
    """
    pick = {"smallest": F.min, "largest": F.max}[keep]
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), hash_of(text).alias("hash"))

    repeated = checkpointed(
        rows.groupBy("hash").agg(F.count("*").alias("n"), pick("id").alias("sample")).where("n > 1").drop("n")
    )
    samples = (
        rows.join(repeated.withColumnRenamed("hash", "h"), F.expr("hash = h AND id <=> sample"))
        .select("hash", F.col("text").alias("sample_text"))
        .dropDuplicates(["hash"])
    )
    samples = checkpointed(samples).withColumnRenamed("hash", "h")
    # A text that differs from its group's sample is a hash collision: the text itself tells
    # such rows apart.
    compared = checkpointed(
        rows.join(samples, F.col("hash") == F.col("h"), "left").select(
            "id",
            "hash",
            F.when(F.col("text") != F.col("sample_text"), F.col("text")).alias("other"),
            F.sha2("text", 256).alias("text_sha256"),
        )
    )
    classes = checkpointed(
        compared.groupBy("hash", "other").agg(F.count("*").alias("group_size"), pick("id").alias("keep_id"))
        .where("group_size > 1")
        .withColumnsRenamed({"hash": "h", "other": "o"})
    )
    # A class of one keeps itself, so only larger classes are looked up.
    return compared.join(classes, F.expr("hash = h AND other <=> o"), "left").select(
        "id",
        F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256",
    )


def one_row_each(docs: DataFrame, chosen: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The row of ``docs`` for each ``(id, text_sha256)`` of ``chosen``; one of them if it is repeated."""
    # One column as the key, so that the join's partitioning also serves the numbering.
    key = lambda sha, number: F.concat_ws("/", sha, number.cast("string"))
    wanted = checkpointed(chosen.select(key(F.col("text_sha256"), F.col("id")).alias("__wanted")).distinct())
    sha = F.sha2(F.coalesce(docs[text_col], F.lit("")), 256)
    joined = docs.withColumn("__key", key(sha, docs[id_col])).join(wanted, F.col("__key") == F.col("__wanted"))
    place = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    return joined.withColumn("__place", place).where("__place = 1").select(*[docs[c] for c in docs.columns])


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest"
) -> DataFrame:
    """``docs`` with exactly one row for each distinct text, all columns kept.

    Where several rows repeat the id that stays, one of them stays.
    """
    return one_row_each(docs, duplicate_classes(docs, id_col, text_col, keep).where("kept"), id_col, text_col)
