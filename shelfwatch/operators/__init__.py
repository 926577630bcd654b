"""Reusable DataFrame operators the reports are composed of."""

from . import audit, broadcast, novelty, share

__all__ = ["audit", "broadcast", "novelty", "share"]
