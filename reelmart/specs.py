"""Plain-SQL specifications of the queries, used to validate results with DuckDB.

Each package stores its specs in a `sql` directory, one SELECT per file. They define the expected
output and are not optimized for scale. A spec declares its dependencies on a `-- uses:` line.
"""

from pathlib import Path

USES_DIRECTIVE = "-- uses:"


def build_spec_sql(name: str) -> str:
    """Build a self-contained query over the input tables, with the spec's dependencies as CTEs."""
    ctes: dict[str, str] = {}
    _collect_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _collect_dependencies(name: str, ctes: dict[str, str]) -> None:
    if name in ctes:
        return
    path = next(Path(__file__).parent.glob(f"*/sql/{name}.sql"), None)
    if path is None:
        raise KeyError(f"No SQL specification is named {name!r}")
    sql = path.read_text(encoding="utf-8")
    for line in sql.splitlines():
        if line.startswith(USES_DIRECTIVE):
            for dependency in line.removeprefix(USES_DIRECTIVE).split(","):
                _collect_dependencies(dependency.strip(), ctes)
    ctes[name] = sql
