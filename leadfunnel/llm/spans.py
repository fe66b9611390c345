"""Findings per document: counts by kind, and spans written as ``kind:start:end``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def joined(spans: Column) -> Column:
    """An array of (.., kind, start, end) structs as comma-joined ``kind:start:end``."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def summarise_spans(documents: DataFrame, findings: DataFrame, kinds: Sequence[str], by_kind: bool, *more: Column) -> DataFrame:
    """One row per document: n_<kind> for the base ``kinds``, base_sha256 and spans.

    Spans are ordered by kind and then start if ``by_kind``, else by start and then kind; kinds
    beyond the base ones come last.  Documents without findings have zeros and empty lists.
    ``more`` are further aggregates over the findings of a document.
    """
    rank = F.coalesce(F.array_position(F.array(*map(F.lit, kinds)), F.col("kind")).cast("int"), F.lit(0))
    rank = F.when(rank == 0, len(kinds) + 1).otherwise(rank)
    order = [rank.alias("rank"), F.col("start")] if by_kind else [F.col("start"), rank.alias("rank")]
    span = F.struct(*order, "kind", "end")
    counts = [F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}") for kind in kinds]
    found = findings.groupBy("doc_id").agg(*counts, F.sort_array(F.collect_list(span)).alias("found"), *more)
    base = F.filter("found", lambda s: s["rank"] <= len(kinds))
    rest = [name for name in found.columns if name not in ("doc_id", "found")]
    return documents.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        *[F.coalesce(name, F.lit(0)).alias(name) for name in rest if name in {f"n_{kind}" for kind in kinds}],
        F.sha2(F.coalesce(joined(base), F.lit("")), 256).alias("base_sha256"),
        F.coalesce(joined(F.col("found")), F.lit("")).alias("spans"),
        *[F.coalesce(name, F.lit(0)).alias(name) for name in rest if name not in {f"n_{kind}" for kind in kinds}],
    )
