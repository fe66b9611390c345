"""Turns a table of raw documents into packed training sequences.

Each stage works on all documents that the one before it kept.  Between stages the documents are
written as Parquet and read again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.llm import decontamination, exact_dedup, language_id, near_duplicates, packing
from leadfunnel.llm.queries import tokenizer_file
from leadfunnel.llm.texts import bound_batches
from leadfunnel.session import store


def kept(docs: DataFrame, decisions: DataFrame, condition: str) -> DataFrame:
    """The rows of ``docs`` whose document meets ``condition`` in ``decisions``.

    There is a decision for each document, so they are never broadcast, however small their file.
    """
    ids = decisions.where(condition).select("doc_id").hint("merge")
    return docs.join(ids, "doc_id", "left_semi").select(docs.columns)


def identify_language(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop texts without any letter; the profiles are learned on the documents that name a language."""
    bound_batches(spark)
    profiles = language_id.train_profiles(docs)
    found = language_id.identify_languages(docs, profiles)
    return kept(docs, found, f"lang_pred != '{language_id.UNKNOWN}'") if profiles else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of each group of equal texts, and one row of each document."""
    bound_batches(spark)
    return kept(docs, exact_dedup.exact_duplicates(docs), "kept").dropDuplicates(["doc_id"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    bound_batches(spark)
    return kept(docs, near_duplicates.near_duplicates(docs), "kept")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of which at least a twentieth is benchmark text."""
    bound_batches(spark)
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return kept(docs, decontamination.contamination(docs, benchmark), "not contaminated")


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Every piece of every document with its token ids and its place in a training sequence."""
    bound_batches(spark)
    pieces, places = packing.pack_documents(docs, tokenizer_file())
    return pieces.join(places, "piece_id").select(
        "sequence_id", "offset", "doc_id", "start", "length", "doc_tokens", "ids"
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the whole documents table under ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, base_dir), f"stage-{name.replace(' ', '-')}")
    return docs
