"""Statements of the jobs' results in DuckDB's SQL, to compare the jobs with.

A job's file in ``sql`` holds what is its own; the stages of the weekly job are common
tables that every statement starts with.  ``@name@`` stands for another job's statement.
"""

from __future__ import annotations

import re
from pathlib import Path

FOLDER = Path(__file__).resolve().parent / "sql"


def job_names() -> list[str]:
    """The jobs that have a statement."""
    return sorted(file.stem for file in FOLDER.glob("*.sql"))


def statement(name: str) -> str:
    """The statement of one job."""
    own = re.sub("@([a-z_]+)@", lambda other: statement(other[1]), (FOLDER / f"{name}.sql").read_text())
    return f"{(FOLDER / 'shared' / 'stages.sql').read_text()}SELECT * FROM (\n{own})\n"
