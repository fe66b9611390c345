"""A current-state table of leads, merged from daily snapshots.

The state keeps, per lead, the greatest well-formed snapshot row under one total order:
the day first, then the milestones from the order back to the touch, NULLs lowest.  Taking
a greatest element is commutative, associative and idempotent, so days may be merged one
at a time in any order, or twice, and the table equals a merge of all days at once.

The stream job in ``leadfunnel.streaming`` feeds :class:`LeadStateTable` and remembers which files
it has merged, so a run that was stopped goes on where it left off.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadfunnel.plans.quality import split_by_day_shape
from leadfunnel.sources.schemas import SCHEMAS
from leadfunnel.sources.tables import read_grown

STATE_COLUMNS = [f.name for f in SCHEMAS["lead_snapshots"].fields]

# Order in which a lead's candidate rows compete; all columns but the key, so it is total.
PRECEDENCE = [
    "data_dt",
    "first_order_time",
    "first_valid_finish_time",
    "first_attend_time",
    "first_appointed_time",
    "first_connected_time",
    "is_cc_touch_time",
]


def latest_state(rows: DataFrame) -> DataFrame:
    """Per lead, its greatest row by :data:`PRECEDENCE`; exact repeats collapse.

    ``max`` over a struct compares field by field with NULL lowest, and aggregates
    partially before the shuffle, so a lead's many rows never meet in one buffer.
    """
    best = rows.groupBy("leads_id").agg(F.max(F.struct(*PRECEDENCE)).alias("_s"))
    return best.select("leads_id", *[F.col(f"_s.{c}").alias(c) for c in PRECEDENCE]).select(*STATE_COLUMNS)


def lead_state_upsert(lead_snapshots: DataFrame) -> DataFrame:
    """The current state from a whole history: each lead's latest well-formed snapshot."""
    good, _ = split_by_day_shape(lead_snapshots)
    return latest_state(good)


class LeadStateTable:
    """A lead current-state table stored under ``path`` (any Hadoop file system).

    Each batch is reduced to one row per lead and appended, so its cost does not depend on what the
    table holds.  Readers take each lead's greatest row.  To shorten a table after many batches,
    write ``current()`` as the first batch of a new one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _rows(self, part: str) -> DataFrame:
        return read_grown(self.spark, f"{self.path}/{part}", SCHEMAS["lead_snapshots"])

    def merge(self, batch: DataFrame) -> None:
        """Merge every well-formed row of a batch and set the malformed ones aside.

        Merging a batch again, in whole or in part, changes nothing.
        """
        good, bad = split_by_day_shape(batch)
        latest_state(good).write.mode("append").parquet(f"{self.path}/leads")
        bad.select(*STATE_COLUMNS).distinct().write.mode("append").parquet(f"{self.path}/quarantine")

    def current(self) -> DataFrame:
        """Each lead's greatest row so far; empty before the first merge."""
        return latest_state(self._rows("leads"))

    def quarantine(self) -> DataFrame:
        """The distinct malformed rows of all batches."""
        return self._rows("quarantine").distinct()
