"""DuckDB reference statements that define the expected query results.

They require a view for each table in a data directory and return times as naive UTC timestamps.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent / "sql"

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str, folder: Path = SQL_FOLDER) -> str:
    """Read ``<name>.sql``, recursively expanding each ``{{part}}`` include from ``sql/shared``."""
    template = (folder / f"{name}.sql").read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: statement(match[1], SQL_FOLDER / "shared"), template
    )
