"""Retail settlement on Spark: transform POS lines into ERP deliveries, invoices and payments."""

from tillbook.settings import Settings
from tillbook.sources.books import Books

__all__ = ["Books", "Settings"]
