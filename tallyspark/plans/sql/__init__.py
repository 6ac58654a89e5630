"""Reference implementations of the queries, in plain DuckDB SQL over the input tables.

The SQL is written for clarity rather than scale, and the tests compare every query with its
reference. A file can declare dependencies on its first line: `-- uses: query_a, query_b`.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_DEPENDENCY_PREFIX = "-- uses:"


def names() -> list[str]:
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement that includes all dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    if sql.startswith(_DEPENDENCY_PREFIX):
        for dependency in (
            sql.splitlines()[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
        ):
            _collect_dependencies(dependency.strip(), ctes)
    ctes.setdefault(name, sql)
