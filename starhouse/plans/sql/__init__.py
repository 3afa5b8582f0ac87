"""Reference SQL (DuckDB dialect) stating what the jobs compute.

Each file is a single SELECT over the raw tables registered as views under
their own names.  ``{name}`` placeholders are replaced by the text of the
file ``name.sql``, so shared steps such as the linked sales rows are written
once.  Tests run these with DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PLACEHOLDER = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str) -> str:
    """The SQL of ``name.sql`` with its ``{part}`` placeholders expanded."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")

    def expand(match: re.Match[str]) -> str:
        return reference_sql(match.group(1))

    return _PLACEHOLDER.sub(expand, text)


def available() -> list[str]:
    """Names of all reference SQL files."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))
