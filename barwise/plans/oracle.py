"""Reference SQL for the jobs whose result SQL can state.

Each ``<job>.sql`` file beside the job code is DuckDB SQL over the input
tables registered as views under their own names, with the session time
zone set to UTC. The tests run the job on Spark and compare.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
