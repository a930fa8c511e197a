"""Corpus jobs: each takes ``(spark, base)``, the folder of the stored tables, and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasight.llm import alignment, bpe, decontaminate, language, lines, neighbours, pii, quality, resampling, secrets, simhash, substrings, toxicity
from seasight.llm import spans as sp


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicate_components(spark: SparkSession, base: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near duplicates."""
    return simhash.near_duplicates(_table(spark, base, "documents"), shingle=4, max_bits=4)


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold 80 % or more of a benchmark item's five-word shingles."""
    return decontaminate.find_items(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Assigned passwords and tokens, access keys, long hexadecimal strings and other credentials in every document."""
    found, base_found = F.col("found"), secrets.base_spans(F.col("found"))
    return secrets.find_secrets(_table(spark, base, "documents")).select(
        "doc_id",
        *(sp.count_of(found, kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(sp.joined(base_found), 256).alias("base_sha256"),
        sp.joined(found).alias("spans"),
    )


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """Words removed from every document because a 20-word run around them also starts earlier."""
    return substrings.remove_repeated_passages(_table(spark, base, "documents"), block=20).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"), "factors"
    )


def toxicity_severity(spark: SparkSession, base: str) -> DataFrame:
    """Every document's expected toxicity grade, and whether it lies nearer to a toxic grade than to none."""
    docs = _table(spark, base, "documents")
    return toxicity.score_toxicity(docs, docs, _table(spark, base, "labels")).select(
        "doc_id", "severity", (F.col("severity") >= 0.5).alias("toxic")
    )


def repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the runs of lines that also stand earlier in the corpus."""
    return lines.remove_repeated_lines(_table(spark, base, "documents")).select("doc_id", "lines_removed", "text")


def _id_hash(parts: int) -> Column:
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def default_vocabulary() -> str:
    """The text of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def default_piece_model() -> bytes:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def token_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return bpe.encode_and_decode(docs, default_vocabulary()).select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones; ``held_out`` marks the rest."""
    docs = _table(spark, base, "documents")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2, F.lit(False))
    references = language.reference_texts(docs.where(~held_out))
    return language.identify_languages(docs, references).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five most similar vectors to every fiftieth one."""
    return neighbours.nearest_neighbours(_table(spark, base, "embeddings"), F.col("vec_id") % 50 == 0, k=5)


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers and other personal data in every document."""
    found, base_found = F.col("found"), pii.base_spans(F.col("found"))
    return pii.find_personal_data(_table(spark, base, "documents")).select(
        "doc_id",
        *(sp.count_of(found, kind).alias(f"n_{kind}") for kind in ("email", "ip", "card", "phone")),
        F.sha2(sp.joined(base_found), 256).alias("base_sha256"),
        sp.joined(found).alias("spans"),
    )


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Chance that each document is a good one, learned from two thirds of the labels; ``held_out`` marks the other documents."""
    docs, labels = _table(spark, base, "documents"), _table(spark, base, "labels")
    held_out = F.coalesce(_id_hash(3) == 1, F.lit(False))
    model = quality.learn_quality(docs, docs.where(~held_out), labels.where(~held_out))
    return quality.score_quality(docs.select("doc_id", "text"), model, "score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def tokenizer_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary cover each document, and how common their linked pairs are."""
    aligned = alignment.align_tokens(_table(spark, base, "documents"), default_vocabulary(), default_piece_model())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    return alignment.with_pair_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", digest, "pairs", "times")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def benchmark_like_sample(spark: SparkSession, base: str) -> DataFrame:
    """Every document's weight as text like the benchmark's, and the rank of those drawn: a twentieth of the longer ones."""
    return resampling.importance_resample(_table(spark, base, "documents"), _table(spark, base, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank"
    )
