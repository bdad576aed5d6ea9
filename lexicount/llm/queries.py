"""Queries of the text-corpus operators over a folder of parquet tables.

``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic)
and ``benchmark`` (item_id, text) are read whole.  Each query takes the
operator's real output and reduces it to ids, counts and digests.  Models are
learned from part of the labels, so that the rest can test them: a checksum of
the document id decides which.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm import (
    benchmark_overlap,
    byte_tokens,
    exact_copies,
    language_id,
    license_notices,
    ngram_jaccard,
    piece_tokens,
    surrogates,
    text_quality,
    token_alignment,
    toxicity,
)
from lexicount.sources.locations import written_table


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by a similarity of 0.85 or more of their 4-word shingles."""
    return ngram_jaccard.similar_documents(_table(spark, tables_dir, "documents"), words=4, percent=85)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a third of the documents never teaches the model."""
    docs, labels = _table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "labels")
    scored = toxicity.ToxicityModel(docs, labels.where(_fold(3) != 1)).score(docs)
    score = F.col("__score")
    return scored.select(
        "doc_id", (_fold(3) == 1).alias("held_out"), score.alias("score"), F.when(score >= 0.7, 1).otherwise(0).alias("predicted")
    )


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items in every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.with_matches(docs, _table(spark, tables_dir, "benchmark"))
    items = F.array_sort(F.array_distinct("__matches.item"))
    return found.select(
        "doc_id",
        F.col("__n_words").alias("n_words"),
        F.col("__n_hit").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        benchmark_overlap.is_contaminated().alias("contaminated"),
    )


def documents_with_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices of every document."""
    return license_notices.license_notices(_table(spark, tables_dir, "documents"))


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of identical texts and the document of each that stays."""
    marks = exact_copies.mark_copies(_table(spark, tables_dir, "documents"))
    return marks.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def text_quality_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good."""
    trusted = _table(spark, tables_dir, "labels").where("quality = 1").select("doc_id")
    return text_quality.rate_quality(_table(spark, tables_dir, "documents"), trusted)


def documents_with_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, one to one; the key comes from SURROGATE_KEY."""
    key = os.environ.get("SURROGATE_KEY", "set SURROGATE_KEY to a secret").encode()
    return surrogates.checked(written_table(surrogates.with_surrogates(_table(spark, tables_dir, "documents"), key), "surrogates"))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a fifth of the documents never teaches the model."""
    docs = _table(spark, tables_dir, "documents")
    found = language_id.LanguageModel(docs.where(_fold(5) != 0)).predict(docs.select("doc_id", "text"))
    return found.select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def token_digests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """SentencePiece ids of every document and the text they decode to, as digests.

    The model is the 32,000-piece BPE model in the folder that TOKENIZER_DIR
    names, unless a path is given.
    """
    model = piece_tokens.PieceModel(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = piece_tokens.encode_documents(_table(spark, tables_dir, "documents"), model, decode=True)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def byte_token_digests(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Byte-level BPE ids of every document and the text they decode to, as digests.

    The model is the 50,000-token vocabulary in the folder that TOKENIZER_DIR
    names, unless a path is given.
    """
    model = byte_tokens.ByteModel(model_path or _tokenizer("byte_bpe_50k.json"))
    found = byte_tokens.encode_documents(_table(spark, tables_dir, "documents"), model, decode=True)
    return found.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_alignments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alignment of byte-level and SentencePiece tokens in every document, weighed by the corpus-wide links.

    The models are those in the folder that TOKENIZER_DIR names.
    """
    first, second = byte_tokens.ByteModel(_tokenizer("byte_bpe_50k.json")), piece_tokens.PieceModel(_tokenizer("piece_bpe_32k.model"))
    aligned = token_alignment.align_documents(_table(spark, tables_dir, "documents"), first, second)
    digest = F.when(F.col("n_groups") > 0, F.sha2("token_groups", 256)).otherwise("").alias("groups_sha256")
    return token_alignment.with_link_counts(aligned.select("doc_id", "n_a", "n_b", "n_groups", digest, "links", "times"), second.size).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
