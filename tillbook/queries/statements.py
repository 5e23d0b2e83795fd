"""Reference SQL that defines each query's expected result independently of the Spark code.

The statements target DuckDB, read from views named after the source tables, and favor clarity over
performance. A `${name}` placeholder expands to the statement in `name.sql`. The `terms/` directory
holds the shared definitions used by the other statements.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def render_sql(name: str) -> str:
    """Load the SQL statement `name` and recursively expand its placeholders."""
    (path,) = _SQL_DIR.glob(f"*/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda match: f"(\n{render_sql(match[1])})", template)
