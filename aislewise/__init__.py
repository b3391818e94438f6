"""Promotion, stock and loyalty analytics for a supermarket chain, on Spark."""

from aislewise.functions.dates import Month
from aislewise.session import build_session
from aislewise.sources.warehouse import Warehouse

__all__ = ["Month", "Warehouse", "build_session"]
__version__ = "0.1.0"
