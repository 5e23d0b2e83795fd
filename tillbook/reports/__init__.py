"""Read-only reports for finance, audit and operations."""
