"""Independent statements of what many queries return, as DuckDB SQL.

Each file in ``sql/`` is named after its query.  It reads the raw extracts under
their own names, the cleaned tables as ``s_...`` and the business tables as
``g_...``.  Tests run both sides over the same tables and compare the results.
"""

from __future__ import annotations

import datetime as dt
import re
from importlib import resources

from salesmart.plans.layers import DEFAULT_AS_OF

_FOLDER = resources.files("salesmart.plans").joinpath("sql")


def query_names() -> list[str]:
    return sorted(p.name[:-4] for p in _FOLDER.iterdir() if p.name.endswith(".sql"))


def statement(name: str, as_of: dt.date = DEFAULT_AS_OF) -> str:
    """The DuckDB statement of one query for reporting date ``as_of``."""
    return _FOLDER.joinpath(f"{name}.sql").read_text().strip().replace("{as_of}", as_of.isoformat())


def statements(as_of: dt.date = DEFAULT_AS_OF) -> dict[str, str]:
    """The statements that need nothing but the raw extracts."""
    found = {name: statement(name, as_of) for name in query_names()}
    return {name: sql for name, sql in found.items() if not re.search(r"\b[sg]_[a-z]", sql)}
