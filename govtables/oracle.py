"""Reference SQL kept beside the jobs.

Several jobs have a plain SQL statement of what they return, kept as
``<job>.sql`` next to the job's module.  It is written for DuckDB with each
raw table registered as a view under its own name, and serves as an
independent check of the Spark plans (different engine, joins written the
direct way).
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ["govtables.plans", "govtables.streaming"]


def sql_names() -> list[str]:
    out = []
    for pkg in _PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out.append(entry.name[:-4])
    return sorted(out)


def load_sql(name: str) -> str:
    for pkg in _PACKAGES:
        f = resources.files(pkg).joinpath(f"{name}.sql")
        if f.is_file():
            return f.read_text()
    raise KeyError(name)
