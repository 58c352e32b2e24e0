"""Independent reference implementations of the jobs, in DuckDB SQL over the same tables.

``NAME.sql``, in the ``sql`` directory of the batch or streaming package, defines the query NAME.
Lines such as ``-- uses: a, b`` declare its dependencies on other queries. The tests compare the
output of the Spark jobs with these queries.
"""

from importlib.resources import files

_USES_PREFIX = "-- uses:"
_SQL_FILES = {
    entry.name.removesuffix(".sql"): entry
    for package in ["scoreloom.plans", "scoreloom.streaming"]
    for entry in files(package).joinpath("sql").iterdir()
    if entry.name.endswith(".sql")
}


def names() -> list[str]:
    """Return the names of all queries, including shared CTEs."""
    return sorted(_SQL_FILES)


def build_statement(name: str) -> str:
    """Build a runnable statement for the named query, with its dependencies in a ``WITH`` clause."""
    return prepend_ctes(f"SELECT * FROM {name}", [name])


def prepend_ctes(query: str, cte_names: list[str]) -> str:
    """Prepend the named queries and their transitive dependencies to ``query`` as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str) -> None:
        if name not in ctes:
            sql = _SQL_FILES[name].read_text(encoding="utf-8")
            for dependency in _parse_dependencies(sql):
                add_cte(dependency)
            ctes[name] = sql

    for name in cte_names:
        add_cte(name)
    clauses = ",\n".join(f"{name} AS (\n{sql})" for name, sql in ctes.items())
    return f"WITH {clauses}\n{query}"


def _parse_dependencies(sql: str) -> list[str]:
    directives = [
        line.removeprefix(_USES_PREFIX)
        for line in sql.splitlines()
        if line.startswith(_USES_PREFIX)
    ]
    return [name.strip() for directive in directives for name in directive.split(",")]
