"""Reference SQL of the jobs, stored as ``<job>.sql`` beside the operator code.

Each file states in DuckDB SQL, over the stored tables registered as views
under their own names, what the job of the same name returns.  Tests run
both and compare.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent.parent
_FOLDERS = ("operators", "sources", "streaming")


def reference_sql(name: str) -> str:
    """The SQL text stating what job ``name`` returns."""
    for folder in _FOLDERS:
        path = _PACKAGE / folder / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise KeyError(f"no reference SQL for {name!r}")


def jobs_with_reference_sql() -> list[str]:
    """Names of all jobs that have reference SQL."""
    return sorted(p.stem for folder in _FOLDERS for p in (_PACKAGE / folder).glob("*.sql"))
