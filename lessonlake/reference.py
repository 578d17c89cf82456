"""Reference SQL kept beside the query code.

Many queries come with reference SQL (``<package>/sql/<query>.sql``): an
independent statement of the same result in plain SQL over the raw tables, used
to check the Spark plans with a second engine.
"""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("lessonlake.plans", "lessonlake.streaming")


def reference_sql(name: str) -> str | None:
    """Reference SQL of query ``name``, or None when the query has none."""
    for package in _PACKAGES:
        path = resources.files(package).joinpath("sql", f"{name}.sql")
        if path.is_file():
            return path.read_text()
    return None


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    names = []
    for package in _PACKAGES:
        folder = resources.files(package).joinpath("sql")
        names += [p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql")]
    return sorted(names)
