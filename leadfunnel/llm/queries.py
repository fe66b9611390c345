"""One function per corpus query: ``query(spark, base_dir)`` reads the tables under ``base_dir``."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.llm import decontamination, exact_dedup, language_id, language_model, licences, packing, personal_data, secrets, sharding, warc
from leadfunnel.llm import near_duplicates as near_duplicate_sets
from leadfunnel.llm.spans import summarise_spans
from leadfunnel.llm.texts import as_bytes, documents, map_rows
from leadfunnel.session import checkpoint_dir


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the one of its equal texts that stays, and a digest of its text."""
    docs = documents(spark, base_dir)
    return exact_dedup.exact_duplicates(docs).join(text_digests(docs), "doc_id").select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def text_digests(docs: DataFrame) -> DataFrame:
    """(doc_id, text_sha256): SHA-256 of each text after lower-casing A-Z; null counts as empty."""
    digest = lambda batch: {
        "doc_id": batch["doc_id"],
        "text_sha256": [hashlib.sha256(text.lower()).hexdigest() for text in as_bytes(batch["text"])],
    }
    return map_rows(docs.select("doc_id", "text"), lambda: digest, "doc_id long, text_sha256 string")


def secret_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in each document; n_live and n_example tell owner-specific values from copied ones."""
    docs = documents(spark, base_dir)
    count = lambda status: F.count(F.when(F.col("status") == status, 1)).alias(f"n_{status}")
    return summarise_spans(docs, secrets.secret_findings(docs), secrets.KINDS[:3], False, count("live"), count("example"))


def share(modulus: int) -> Column:
    """A stable share number of each document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each document; the profiles are learned on three quarters of the documents."""
    docs = documents(spark, base_dir)
    profiles = language_id.train_profiles(docs.where(share(4) != 2))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", (share(4) == 2).alias("held_out"), "lang_pred", "score"
    )


def tokenizer_file() -> str:
    """The word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every piece of every tokenised document, with its place in a training sequence."""
    pieces, places = packing.pack_documents(documents(spark, base_dir), tokenizer_file())
    digested = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return digested.join(places, "piece_id").select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def web_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """The records read back from an archive of all pages, with revisits of repeated payloads."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/archive-{uuid.uuid4().hex}"
    warc.write_archives(warc.resolve_revisits(documents(spark, base_dir, "pages")), path, "2024-01-01T00:00:00Z")
    return warc.read_archives(spark, path)


def licence_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """The licences that each document names or quotes."""
    return licences.scan_licences(documents(spark, base_dir))


def personal_data_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in each document."""
    docs = documents(spark, base_dir)
    return summarise_spans(docs, personal_data.personal_data(docs), personal_data.STRICT, True)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is text of benchmark items."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return decontamination.contamination(documents(spark, base_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        F.concat_ws(",", "near_items").alias("near_items"),
    )


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other."""
    return near_duplicate_sets.near_duplicates(documents(spark, base_dir))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of each document; the model learns from nine tenths of them."""
    docs = documents(spark, base_dir).withColumn("held_out", share(10) == 0)
    found = language_model.score_texts(docs).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
    return found.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def shard_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in one of 24 shards that hold equally many documents."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, F.col("doc_id"), 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
