"""Reference SQL of the queries, as complete DuckDB statements.

Each query with an exactly stated result has a ``<query>.sql`` file beside
its code (in ``plans`` or ``streaming``). A file may select from the input tables by name and from other
queries by name; ``statement`` inlines those as CTEs, dependencies first, so
the result runs over the six input tables registered as views. The tests run
the statements in DuckDB and compare them with the Spark plans.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

SQL_DIRS = (Path(__file__).parent, Path(__file__).parent.parent / "streaming")


@lru_cache(maxsize=None)
def _texts() -> dict[str, str]:
    return {p.stem: p.read_text() for d in SQL_DIRS for p in sorted(d.glob("*.sql"))}


def names() -> list[str]:
    """Queries that have reference SQL."""
    return sorted(_texts())


def _body(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")


def _deps(name: str) -> list[str]:
    texts = _texts()
    body = _body(texts[name])
    found = [other for other in texts if other != name and re.search(rf"\b{re.escape(other)}\b", body)]
    return found


def _order(name: str, seen: list[str]) -> None:
    for dep in _deps(name):
        if dep not in seen:
            _order(dep, seen)
            if dep not in seen:
                seen.append(dep)


def statement(name: str) -> str:
    """The self-contained statement of query ``name``."""
    texts = _texts()
    if name not in texts:
        raise KeyError(name)
    deps: list[str] = []
    _order(name, deps)
    body = _body(texts[name])
    if not deps:
        return body
    return _prefixed(deps, body)


def _prefixed(deps: list[str], body: str) -> str:
    """``body`` with the named queries as leading CTEs (merged with its own WITH)."""
    texts = _texts()
    ctes = ",\n".join(f"{d} AS (\n{_body(texts[d])}\n)" for d in deps)
    if re.match(r"(?is)^\s*with\s", body):
        return f"WITH {ctes},\n" + re.sub(r"(?is)^\s*with\s", "", body, count=1)
    return f"WITH {ctes}\n{body}"


def with_queries(sql: str) -> str:
    """A statement over the input tables and named queries, made self-contained."""
    texts = _texts()
    body = _body(sql)
    deps: list[str] = []
    for name in texts:
        if re.search(rf"\b{re.escape(name)}\b", body) and name not in deps:
            _order(name, deps)
            if name not in deps:
                deps.append(name)
    if not deps:
        return body
    return _prefixed(deps, body)


def all_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
