"""Readers and writers for the payment tables."""
from rarebalance.sources.tables import read_table, require_columns

__all__ = ["read_table", "require_columns"]
