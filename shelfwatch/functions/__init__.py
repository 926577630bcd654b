"""Run-date periods and column expressions used across reports."""

from . import columns, periods
from .periods import Period

__all__ = ["Period", "columns", "periods"]
