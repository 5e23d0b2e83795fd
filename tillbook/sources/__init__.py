"""Data I/O: declared schemas, persisted state, ERP payloads, extracts and databases."""
