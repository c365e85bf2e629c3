"""Reference SQL for the queries whose result plain SQL can state, used to test
the Spark jobs against an independent engine (DuckDB) over the same tables.

Each query's SQL is the ``<name>.sql`` file beside this module. A file may use
``{{other}}`` to include another file's query as a parenthesised subquery, so
shared steps (trusted details, for one) are written once.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql(name: str) -> str:
    """The complete SQL of ``name`` with its includes expanded."""
    text = (_HERE / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: "(" + load_sql(m.group(1)) + ")", text)


def reference_sql() -> dict[str, str]:
    """SQL per query name, for every ``.sql`` file that states a query result."""
    return {p.stem: load_sql(p.stem) for p in sorted(_HERE.glob("*.sql")) if not p.stem.startswith("_")}
