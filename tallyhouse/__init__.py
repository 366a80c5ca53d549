"""Batch and streaming jobs for an online store whose orders are paid through escrow contracts."""

from tallyhouse.session import build_session
from tallyhouse.sources.store import Store, open_store

__all__ = ["Store", "build_session", "open_store"]
