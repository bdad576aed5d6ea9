"""From raw documents to training tokens, in five stages.

Each stage takes ``(spark, docs, tables_dir)``.  All but the last return the
documents they keep, with unchanged columns; the last returns token ids.
``run`` writes each stage's result as parquet under the checkpoint folder and
reads it again for the next one, so a lost executor never reaches back further
than its own stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lexicount.llm.benchmark_overlap import remove_contaminated
from lexicount.llm.exact_copies import drop_copies
from lexicount.llm.ngram_jaccard import keep_one_of_each
from lexicount.llm.piece_tokens import PieceModel, encode_documents
from lexicount.llm.toxicity import remove_toxic
from lexicount.sources.locations import written_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that a model learned from ``labels`` does not call toxic."""
    return remove_toxic(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each set of identical texts."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares 0.8 or more of its 5-word shingles."""
    return keep_one_of_each(docs, words=5, percent=80)


def without_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not hold passages of ``benchmark``."""
    return remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def as_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of each document, by the model in the folder that TOKENIZER_DIR names."""
    return encode_documents(docs, PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmark),
    ("tokens", as_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written_table(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
