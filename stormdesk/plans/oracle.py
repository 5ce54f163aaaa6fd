"""Reference SQL (DuckDB dialect) stating what the queries return.

Each `sql/<query>.sql` file holds the final SELECT of one query (those
returning arrays of readings are in `sql/nested/`); shared
inputs (typed calls, daily reading lists, stored documents) are common table
expressions in `sql/inputs.sql`, prepended to every query.  Views named after
the landed tables must exist.  Used by the tests to check the Spark plans.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("stormdesk.plans") / "sql"


def _read(name: str) -> str:
    path = _SQL / f"{name}.sql"
    if not path.is_file():
        path = _SQL / "nested" / f"{name}.sql"
    return path.read_text()


def query_sql(name: str) -> str:
    return with_inputs(_read(name))


def with_inputs(body: str) -> str:
    """Prepend the shared inputs to a final SELECT (or WITH ... SELECT)."""
    inputs, body = _read("inputs").rstrip(), body.strip()
    if body.upper().startswith("WITH "):
        return inputs + "\n" + body[5:]
    return inputs.rstrip(",") + "\n" + body


def names(nested: bool = False) -> list[str]:
    """Queries with reference SQL; with `nested`, also those returning arrays
    of readings (kept in `sql/nested/`)."""
    found = [p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql") and p.name != "inputs.sql"]
    if nested:
        found += [p.name[:-4] for p in (_SQL / "nested").iterdir() if p.name.endswith(".sql")]
    return sorted(found)


def all_sql() -> dict[str, str]:
    """SQL of the queries whose results are plain columns or lists of text."""
    return {n: query_sql(n) for n in names()}
