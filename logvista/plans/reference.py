"""Reference SQL for the reports, kept beside them as ``<name>.sql`` files.

Each file states in plain SQL (DuckDB dialect, over the input tables as views
under their own names) what one report returns. ``typed_inputs.sql`` holds
the shared WITH list (typed log rows, parsed blocks, first location rows) that
every statement starts with. The tests compare each Spark job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_PRELUDE = "typed_inputs"


def reference_sql(name: str) -> str:
    """The complete reference statement of a report: shared WITH list, then its SELECT."""
    prelude = (_HERE / f"{_PRELUDE}.sql").read_text(encoding="utf-8").rstrip()
    body = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return f"{prelude}\n{body}"


def reference_names() -> list[str]:
    """Reports that have reference SQL."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != _PRELUDE)
