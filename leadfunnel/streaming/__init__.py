"""Streaming jobs: the clean ledger, coin flow and sessions, the lead state and participations."""

from leadfunnel.streaming.distinct_table import DistinctTable
from leadfunnel.streaming.grown_table import GrownTable
from leadfunnel.streaming.pipelines import (
    clean_ledger,
    coin_flow_table,
    participation_table,
    read_coin_sessions,
    read_stream,
    start_coin_flow,
    start_coin_sessions,
    start_lead_state,
    start_ledger_dedup,
    start_participations,
)

__all__ = [
    "DistinctTable",
    "GrownTable",
    "clean_ledger",
    "coin_flow_table",
    "participation_table",
    "read_coin_sessions",
    "read_stream",
    "start_coin_flow",
    "start_coin_sessions",
    "start_lead_state",
    "start_ledger_dedup",
    "start_participations",
]
