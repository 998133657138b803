"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, root)``, where ``root`` is the folder of tables that ``docs``
came from, and returns a DataFrame. ``run`` writes each stage's result to the shared work
folder and reads it again, so a lost executor never sends the work back past the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstat.llm import exact_dedup, queries, repeated_passages, sequence_packing, simhash_dedup, toxicity
from fleetstat.session import new_work_dir


def renamed(docs: DataFrame, *taken: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns called like ``taken`` under other names, and how to name them back."""
    names = {f"__own_{c}": c for c in taken if c in docs.columns}
    return docs.withColumnsRenamed({c: own for own, c in names.items()}), names


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that are more likely clean than toxic."""
    model = queries.toxicity_model(docs, queries.table(spark, root, "labels"))
    own, names = renamed(docs, "toxicity")
    clean = toxicity.score(own, model).where("toxicity < 0.5").drop("toxicity")
    return clean.withColumnsRenamed(names).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document for each distinct text."""
    return exact_dedup.drop_exact_duplicates(docs, keep="largest")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash_dedup.drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 200 bytes or more that stand more than once."""
    own, names = renamed(docs, "removed_spans", "kept_bytes")
    cleaned = repeated_passages.remove_repeated(own, length=200)
    text = F.when(F.size("removed_spans") > 0, repeated_passages.whole_characters("kept_bytes")).otherwise(F.col("text"))
    changed = cleaned.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long"))
    return changed.drop("removed_spans", "kept_bytes").withColumnsRenamed(names).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token pieces of all documents with their places in training sequences; ``ids`` are unsigned 32-bit."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = sequence_packing.token_pieces(docs, tokenizer, queries.PACK_WINDOW, queries.PACK_END_ID)
    return sequence_packing.pack(pieces, queries.PACK_WINDOW).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents in ``root`` that pass all stages."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
