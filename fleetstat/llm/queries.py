"""Named corpus queries over a folder of tables, ``(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetstat.llm import (
    chunked_bpe,
    exact_dedup,
    language_id,
    line_quality,
    page_text,
    ppm_scoring,
    sequence_packing,
    simhash_dedup,
    tokenizer_alignment,
    toxicity,
    vector_dedup,
)
from fleetstat.llm import repeated_passages as passages
from fleetstat.llm.counting import held_out

#: Window and end-of-document id of the packed training sequences.
PACK_WINDOW, PACK_END_ID = 2048, 1


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id that stays for its text (the largest)."""
    return exact_dedup.duplicate_classes(table(spark, root, "documents"), keep="largest").withColumnRenamed("id", "doc_id")


def bpe_round_trip(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of their decoding."""
    coded = chunked_bpe.encode_decode(table(spark, root, "documents"), tokenizer or tokenizer_file("word_bpe_49k.json"))
    return coded.select(
        F.col("id").alias("doc_id"),
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def aligned_tokens(spark: SparkSession, root: str, first: str | None = None, second: str | None = None) -> DataFrame:
    """How every document's tokens under two tokenizers line up, and how usual their links are."""
    aligned = tokenizer_alignment.alignments(
        table(spark, root, "documents"), first or tokenizer_file("byte_bpe_50k.json"), second or tokenizer_file("piece_bpe_32k.model")
    )
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    scored = tokenizer_alignment.link_scores(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return scored.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash_dedup.near_duplicate_groups(table(spark, root, "documents"), shingle_words=4, max_bits=4)
    return groups.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """The place of every document's token pieces in packed training sequences."""
    pieces = sequence_packing.token_pieces(
        table(spark, root, "documents"), tokenizer or tokenizer_file("byte_bpe_50k.json"), PACK_WINDOW, PACK_END_ID
    )
    packed = sequence_packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), PACK_WINDOW)
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The classifier fitted to the labelled rows of four folds out of five."""
    return toxicity.train(docs, labels.where(~held_out("doc_id", 0)))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs = table(spark, root, "documents")
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity_model(docs, table(spark, root, "labels")))
    return scored.select(
        "doc_id",
        held_out("doc_id", 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being good, learned from two folds out of three."""
    docs = table(spark, root, "documents")
    model = line_quality.train(docs, table(spark, root, "labels").where(~held_out("doc_id", 1, 3)))
    return line_quality.score(docs.select("doc_id", "text"), model, score_col="score").select(
        "doc_id", held_out("doc_id", 1, 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every document's predicted language, learned from four folds out of five."""
    docs = table(spark, root, "documents")
    model = language_id.train(docs.where(~held_out("doc_id", 0)).select("text", "lang"))
    predicted = language_id.predict(docs, model).withColumnRenamed("id", "doc_id")
    return predicted.select("doc_id", held_out("doc_id", 0).alias("held_out"), "lang_pred", "score")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log probability under models learned from four folds out of five."""
    docs = table(spark, root, "documents")
    scored = ppm_scoring.score(docs, ~held_out("doc_id", 1)).withColumnRenamed("id", "doc_id")
    return scored.select("doc_id", held_out("doc_id", 1).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    texts = page_text.extract(table(spark, root, "pages")).withColumnRenamed("id", "page_id")
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def vector_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's links and group among the vectors of its label."""
    return vector_dedup.near_duplicate_vectors(table(spark, root, "embeddings")).withColumnRenamed("id", "vec_id")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 200 bytes that stand elsewhere too."""
    cleaned = passages.remove_repeated(table(spark, root, "documents").select("doc_id", "text"), length=200)
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    return cleaned.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )
