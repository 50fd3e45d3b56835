"""Collect, deduplicate, analyse and publish vehicle-safety records with Spark."""

from roadledger.config import FetchPolicy, RunConfig
from roadledger.session import build_session
from roadledger.sources.store import Store

__all__ = ["FetchPolicy", "RunConfig", "Store", "build_session"]
