"""SQL (DuckDB dialect) stating what several jobs return, used as test oracles.

Each ``<job>.sql`` file computes the result of the job of the same name
from the stored tables registered as views under their own names; the
test suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_LP = (_HERE / "_labelled_predictions.sql").read_text()


def statement(name: str) -> str:
    """The SQL of job ``name``, with the shared labelled-predictions CTE
    inlined where the file refers to it."""
    text = (_HERE / f"{name}.sql").read_text()
    return text.replace("{{labelled_predictions}}", _LP)


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
