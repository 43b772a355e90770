"""Reference SQL (DuckDB dialect) stating what some queries return.

The statements live as ``.sql`` files in ``asset_insights/sql``, one per
query, named after it. Each is written from the query's definition, not
from its Spark plan, so the two can disagree. They run over views named
after the source tables and share the prefix ``_requests.sql`` (current
requests, the pending queue and the account bridges).
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _load() -> dict[str, str]:
    prefix = (SQL_DIR / "_requests.sql").read_text()
    out = {}
    for path in sorted(SQL_DIR.glob("*.sql")):
        if path.name.startswith("_"):
            continue
        body = path.read_text().strip()
        out[path.stem] = f"{prefix.rstrip()}\n{body}"
    return out


ORACLES: dict[str, str] = _load()
