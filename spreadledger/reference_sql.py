"""DuckDB SQL stating what a query returns, kept beside the operators as
``<query>.sql`` files. Each runs over the input tables registered as views
under their own names and serves as an independent check of the query."""

from __future__ import annotations

from importlib import resources

_PACKAGES = ("spreadledger.operators",)


def all_sql() -> dict[str, str]:
    """Query name to SQL text, for every query that has one."""
    out: dict[str, str] = {}
    for package in _PACKAGES:
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return dict(sorted(out.items()))


def sql_for(name: str) -> str:
    """The SQL of one query; KeyError when it has none."""
    return all_sql()[name]
