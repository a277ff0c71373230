"""Reference SQL queries that specify each job's expected output, in DuckDB's dialect.

They are written for clarity rather than scale, and share no code with the jobs. The tests compare the two outputs.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

SHARED_SQL_DIR = Path(__file__).parent / "plans"


def load_sql_spec(query: Callable) -> str | None:
    """Load ``<function name>.sql`` from the directory that defines ``query``, or return None if it does not exist.

    Each ``{{name}}`` placeholder expands to the shared subquery in ``plans/<name>.sql``.
    """
    path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return _expand_subqueries(path) if path.exists() else None


def _expand_subqueries(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{_expand_subqueries(SHARED_SQL_DIR / f'{match[1]}.sql')}\n)",
        sql,
    )
