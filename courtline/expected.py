"""DuckDB reference queries that define expected job output, stored in each package's ``sql`` directory.

They favor obvious correctness over performance, and the tests compare job output against them.
A ``$name`` placeholder expands to the query of that name as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def find_sql_files() -> dict[str, Path]:
    """Map each query name to its SQL file."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_expected_sql(name: str) -> str:
    """Load a query and expand its placeholders. Running it requires a same-named view for each table and feed."""
    sql = find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$([a-z]\w+)", lambda match: f"(\n{load_expected_sql(match[1])})", sql
    )
