"""Reference SQL of the deterministic jobs, for checking them with DuckDB.

Each ``returnrisk/operators/sql/<job>.sql`` states, in plain SQL over the
input tables (registered as views under their own names), what the job of
that name returns.  Shared definitions live in ``_<part>.sql`` files and are
inserted where a query names them as ``{{_part}}``.  The history features
are written there as a self-join over each customer's returns: quadratic,
but a method independent of the windowed Spark plan.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parents[1] / "operators" / "sql"


def reference_sql() -> dict[str, str]:
    """{job name: DuckDB SQL}."""
    parts = {p.stem: p.read_text().strip() for p in SQL_DIR.glob("_*.sql")}
    out = {}
    for p in sorted(SQL_DIR.glob("*.sql")):
        if p.stem.startswith("_"):
            continue
        text = p.read_text()
        for name, body in parts.items():
            text = text.replace("{{" + name + "}}", body)
        out[p.stem] = text
    return out
