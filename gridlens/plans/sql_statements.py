"""DuckDB SQL stating what each report returns, used to test the Spark jobs.

``sql/stages.sql`` defines the stage tables (parsed, clean, hourly, weather,
enriched) as common table expressions over the raw tables; ``sql/<name>.sql``
is the final SELECT of one report. Run the result with the raw tables
registered as views under their own names.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def runner(name: str):
    """The library function a statement describes (reports and streaming jobs)."""
    from gridlens.plans import jobs
    from gridlens.streaming import hourly

    return getattr(jobs, name, None) or getattr(hourly, name)


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "stages")


def sql_for(name: str) -> str:
    """Full DuckDB statement for report ``name``."""
    stages = (SQL_DIR / "stages.sql").read_text()
    body = "\n".join(l for l in stages.splitlines() if not l.lstrip().startswith("--"))
    query = (SQL_DIR / f"{name}.sql").read_text().strip()
    if query[:4].upper() == "WITH":
        return f"WITH {body.strip()},\n{query[4:].strip()}"
    return f"WITH {body.strip()}\n{query}"
