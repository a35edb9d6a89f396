"""Load the DuckDB reference SQL that defines query results independently of the Spark code.

Each statement is a `.sql` file next to the code it describes. Shared definitions also have their
own files: a first line of `-- uses: a, b` includes `a.sql` and `b.sql` as CTEs with those names.
"""

from functools import cache
from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return name in _files()


def _read_sql_file(name: str) -> str:
    return _files()[name].read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    header = _read_sql_file(name).partition("\n")[0]
    direct_deps = (
        header.removeprefix(_USES_DIRECTIVE).replace(",", " ").split()
        if header.startswith(_USES_DIRECTIVE)
        else []
    )
    return list(
        dict.fromkeys(
            resolved
            for dep in direct_deps
            for resolved in (*_resolve_dependencies(dep), dep)
        )
    )


def load_sql(name: str) -> str:
    """Load a statement with its dependencies as CTEs. It expects views named after the tables."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_read_sql_file(dep)})" for dep in _resolve_dependencies(name)
    )
    return (
        f"WITH {ctes}\nSELECT * FROM (\n{_read_sql_file(name)})"
        if ctes
        else _read_sql_file(name)
    )
