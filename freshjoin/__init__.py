"""Incrementally maintain materialized joins on plain Parquet using change data capture (CDC)."""

from freshjoin.plans.chain import Chain, maintain
from freshjoin.plans.jobs import bootstrap, increment, read_key_range, refresh
from freshjoin.plans.source import Source
from freshjoin.plans.spec import JoinSpec, Side
from freshjoin.plans.view import JoinView
from freshjoin.session import build_session
from freshjoin.sources.folder import Folder
from freshjoin.sources.subtotals import Summary

__all__ = [
    "Chain",
    "Folder",
    "JoinSpec",
    "JoinView",
    "Side",
    "Source",
    "Summary",
    "bootstrap",
    "build_session",
    "increment",
    "maintain",
    "read_key_range",
    "refresh",
]
