"""Reference SQL for DuckDB, one ``<query>.sql`` file beside the jobs in this folder.

Each file states in plain SQL what the job of the same name returns, over the
same tables registered as views under their names. Tests run both and compare.
Jobs whose rules DuckDB cannot state exactly (JSON lines with repeated keys,
map coordinates, clusters) have no file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    folder = resources.files(__package__)
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in folder.iterdir()
        if entry.name.endswith(".sql")
    }
