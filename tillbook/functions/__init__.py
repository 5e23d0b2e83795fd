"""Shared column expressions for business logic, using only built-in Spark functions."""
