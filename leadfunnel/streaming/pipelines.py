"""Structured Streaming versions of the ledger, coin, lead-state and participation jobs.

Each ``start_*`` function takes a streaming DataFrame (any source: files landing in a
folder, a message bus) with the input table's columns, starts the query and returns its
:class:`StreamingQuery`.  Progress lives in ``checkpoint``: a query restarted with the
same checkpoint resumes after the last committed micro-batch.  Every batch is merged into a
table in a way that gives the same table when it is applied again.  So a stop in the middle
of a batch, a new checkpoint, and rows that come late or twice all do no harm.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.plans import campaign as cp
from leadfunnel.plans import sessions
from leadfunnel.plans.lead_state import LeadStateTable
from leadfunnel.session import prepare
from leadfunnel.sources.schemas import SCHEMAS
from leadfunnel.sources.tables import read_table
from leadfunnel.streaming.distinct_table import DistinctTable
from leadfunnel.streaming.grown_table import GrownTable

DISK_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet files landing in ``folder``, with ``table``'s declared schema."""
    prepare(spark)
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _start(
    rows: DataFrame,
    apply: Callable[[DataFrame], None],
    checkpoint: str,
    available_now: bool,
    interval: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Call ``apply`` with every micro-batch, which is kept in memory or on disk meanwhile."""

    def each(batch: DataFrame, _: int) -> None:
        batch.persist()
        try:
            apply(batch)
        finally:
            batch.unpersist()

    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(each)
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=interval or "1 minute").start()


def _each_once(ledger: DataFrame) -> DataFrame:
    """The operations of a ledger stream without later copies.

    Copies may come at any time, so the numbers of all operations stay in the state.  It is kept on
    the executors' disks, and a checkpoint saves only what has changed.
    """
    ledger.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", DISK_STATE)
    ledger.sparkSession.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    return ledger.select("op_id", "user_id", "op_type", "op_amount", "created_time").dropDuplicates(["op_id"])


def clean_ledger(spark: SparkSession, path: str) -> DistinctTable:
    """The table of distinct ledger operations under ``path``."""
    return DistinctTable(spark, path, SCHEMAS["coin_ledger"], "created_time", ["op_id"])


def start_ledger_dedup(
    ledger: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True, interval: str | None = None
) -> StreamingQuery:
    """Add each new operation once to the clean ledger under ``out_dir``."""
    return _start(ledger, clean_ledger(ledger.sparkSession, out_dir).add, checkpoint, available_now, interval)


def coin_flow_table(spark: SparkSession, path: str, cfg: CampaignConfig = DEFAULT) -> GrownTable:
    """The table of coins issued and exchanged per user and month under ``path``."""
    no_rows = spark.createDataFrame([], SCHEMAS["coin_ledger"])
    return GrownTable(spark, path, cp.coin_flow_sums(no_rows, cfg).schema, ["user_id", "mon"])


def start_coin_flow(
    ledger: DataFrame,
    out_dir: str,
    checkpoint: str,
    cfg: CampaignConfig = DEFAULT,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep ``coin_flow_table`` equal to the monthly coin flow of every operation seen so far.

    A new checkpoint must start from the ledger's beginning.
    """
    table = coin_flow_table(ledger.sparkSession, out_dir, cfg)
    return _start(cp.coin_flow_sums(_each_once(ledger), cfg), table.add, checkpoint, available_now, interval, "update")


def _span_table(spark: SparkSession, path: str) -> GrownTable:
    no_rows = spark.createDataFrame([], SCHEMAS["coin_ledger"])
    return GrownTable(spark, path, sessions.activity_spans(no_rows).schema, ["user_id", "span"])


def read_coin_sessions(spark: SparkSession, path: str, gap: dt.timedelta = sessions.GAP) -> DataFrame:
    """The sessions that ``start_coin_sessions`` has kept under ``path`` with the same ``gap``."""
    return sessions.join_spans(_span_table(spark, path).read(), gap)


def start_coin_sessions(
    ledger: DataFrame,
    out_dir: str,
    checkpoint: str,
    gap: dt.timedelta = sessions.GAP,
    cfg: CampaignConfig = DEFAULT,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Keep the sessions of coin activity up to date; late operations may extend or join them.

    A new checkpoint must start from the ledger's beginning.
    """
    spans = sessions.activity_spans(_each_once(ledger), gap, cfg)
    return _start(spans, _span_table(ledger.sparkSession, out_dir).add, checkpoint, available_now, interval, "update")


def start_lead_state(
    snapshots: DataFrame,
    table: LeadStateTable,
    checkpoint: str,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge every micro-batch of snapshot rows into ``table``; malformed rows are quarantined.

    Rows may come from any day in any order: the merge keeps each lead's greatest row, so
    the arrival order does not change the result.
    """
    return _start(snapshots, table.merge, checkpoint, available_now, interval)


def participation_table(spark: SparkSession, path: str, cfg: CampaignConfig = DEFAULT) -> DistinctTable:
    """The table of distinct paid participations under ``path``."""
    inputs = [spark.createDataFrame([], SCHEMAS[name]) for name in ("group_buy", "group_orders", "products")]
    return DistinctTable(spark, path, cp.paid_participation_rows(*inputs, cfg).schema, "created_time")


def start_participations(
    group_buy: DataFrame,
    base_dir: str,
    out_dir: str,
    checkpoint: str,
    cfg: CampaignConfig = DEFAULT,
    available_now: bool = True,
    interval: str | None = None,
) -> StreamingQuery:
    """Add new distinct paid participations to the table under ``out_dir``.

    Orders and products are read anew for every batch.  Campaign participations without a paid
    order wait in a table beside the output.  They are tried again at each start, so an order may
    land after its participation; restart a stream that runs for long now and then.
    """
    spark = group_buy.sparkSession
    out = participation_table(spark, out_dir, cfg)
    waiting = DistinctTable(spark, f"{out_dir.rstrip('/')}-waiting", SCHEMAS["group_buy"], "created_time", ["gb_id"])

    tables = lambda: [read_table(spark, base_dir, name) for name in ("group_orders", "products")]

    def apply(batch: DataFrame) -> None:
        orders, products = tables()
        campaign = cp.campaign_products(products, cfg).select("sku_code")
        other = products.select("sku_code").join(campaign, "sku_code", "left_anti")
        unpaid = batch.join(cp.paid_orders(orders, cfg).select("order_id"), "order_id", "left_anti")
        waiting.add(unpaid.join(other, "sku_code", "left_anti"))
        out.add(cp.paid_participation_rows(batch, orders, products, cfg))

    out.add(cp.paid_participation_rows(waiting.read(), *tables(), cfg))
    return _start(group_buy, apply, checkpoint, available_now, interval)
