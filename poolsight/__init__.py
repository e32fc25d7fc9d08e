"""Spark-based capacity planning for a shared pool of licence keys, using usage logs."""

from poolsight.session import build_session
from poolsight.settings import Feed, Period, Rules, Settings, Sizing
from poolsight.sources.store import Store
from poolsight.sources.tables import TableFolder

__all__ = [
    "Feed",
    "Period",
    "Rules",
    "Settings",
    "Sizing",
    "Store",
    "TableFolder",
    "build_session",
]
