"""DuckDB reference queries that define job results, as an independent check of the Spark plans.

A job's SQL file is named after the job and stored next to its module. It queries the input tables
by name, or the shared views in this folder.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

# In dependency order: a view may reference only the views listed before it.
_SHARED_VIEWS = (
    "message_objects",
    "message_members",
    "message_fields",
    "typed_messages",
    "typed_payments",
    "last_deliveries",
    "typed_audit",
    "context_members",
)

# Expansion of the ``instant(x)`` macro, which parses ISO-8601 text in column x to a UTC timestamp.
_PARSE_TIMESTAMP_SQL = r"""CASE WHEN regexp_full_match({0},
        '\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?'
        || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))') AND {0} >= '0001'
    THEN make_timestamp(epoch_us(try_cast({0} AS TIMESTAMPTZ))) END"""


def sql_file(job: Callable) -> Path:
    """Return the path of a job's SQL file, which exists only if SQL can express its result."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def sql_for(job: Callable) -> str:
    """Build a job's full query, prepending the shared views it depends on as CTEs."""
    body = _read_sql(sql_file(job))
    ctes: list[str] = []
    for name in reversed(_SHARED_VIEWS):
        if any(name in text for text in (body, *ctes)):
            ctes.insert(
                0, f"{name} AS (\n{_read_sql(Path(__file__).with_name(f'{name}.sql'))})"
            )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{body})" if ctes else body


def _read_sql(path: Path) -> str:
    text = path.read_text(encoding="utf-8")
    return re.sub(
        r"\binstant\((\w+)\)", lambda match: _PARSE_TIMESTAMP_SQL.format(match[1]), text
    )
