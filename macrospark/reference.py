"""Reference SQL kept beside the code it describes.

Each ``<name>.sql`` file in the package states, in plain SQL over the input
tables, what the query of the same name returns. Tests run it on an embedded
SQL engine and compare the results with the Spark query.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(_ROOT.rglob("*.sql"))}


def reference_sql(name: str) -> str:
    return reference_sql_files()[name].read_text(encoding="utf-8")
