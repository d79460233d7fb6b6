"""Plain-SQL statements of what some jobs return, for checking them with another engine.

Each statement reads the input tables by name (``ledger_postings``,
``treasuries``, ``rule_book``, ...) and returns the job's rows. Allocation
statements share an opening that flattens the rule terms and matches postings.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent
_LOCATIONS = {"revenue_report": _HERE / "plans" / "revenue_report.sql"}
# Folders of statements and the shared opening each statement in them continues.
_FOLDERS = (
    (_HERE / "operators" / "sql", "_matches.sql"),
    (_HERE / "sources" / "sql", "_names.sql"),
    (_HERE / "plans" / "sql", "_report.sql"),
)


def names() -> list[str]:
    """Every job with a statement."""
    own = [p.stem for folder, _ in _FOLDERS for p in folder.glob("*.sql") if not p.stem.startswith("_")]
    return sorted(set(own) | set(_LOCATIONS))


def statement(name: str) -> str:
    """The SQL text for job ``name``."""
    if name in _LOCATIONS:
        return _LOCATIONS[name].read_text()
    for folder, opening in _FOLDERS:
        body = folder / f"{name}.sql"
        if body.exists():
            return (folder / opening).read_text() + "\n" + body.read_text()
    raise KeyError(name)
