"""Reference SQL (DuckDB dialect) stating what several jobs return, used to test them.

Each ``<name>.sql`` file is one self-contained query over views named after the input
tables; ``<name>`` is the job it describes.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(_HERE.glob("*.sql"))}
