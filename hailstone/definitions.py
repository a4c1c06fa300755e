"""Reference SQL (DuckDB dialect) that defines the expected output of each job.

Each package's ``sql`` folder has one file per result. The library never runs them; they are an
independent reference implementation that the tests compare the Spark jobs against.

A file declares its dependencies with directives like ``-- uses: fct_trips, dim_dates``.
``fct_trips over republished`` evaluates that definition with ``republished`` as its raw trips, and
exposes it as ``fct_trips_over_republished``.
"""

from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_USES_DIRECTIVE = "-- uses:"


def list_definition_names() -> list[str]:
    return sorted(_SQL_FILES)


def build_sql_definition(name: str, **overrides: str) -> str:
    """Build a self-contained query over the source tables for the definition ``name``."""
    return with_definitions(_SQL_FILES[name].read_text(), **overrides)


def with_definitions(statement: str, **overrides: str) -> str:
    """Prepend the definitions that ``statement`` depends on as CTEs.

    ``overrides`` replaces the SQL of individual definitions, such as ``raw_trips``.
    """
    ctes: dict[str, str] = {}

    def resolve_dependencies(sql: str) -> None:
        lines = [
            line.removeprefix(_USES_DIRECTIVE)
            for line in sql.splitlines()
            if line.startswith(_USES_DIRECTIVE)
        ]
        for dependency in (item.strip() for line in lines for item in line.split(",")):
            name, _, source = dependency.partition(" over ")
            if source:
                ctes[f"{name}_over_{source}"] = build_sql_definition(
                    name, raw_trips=_SQL_FILES[source].read_text()
                )
            elif name not in ctes:
                body = overrides.get(name) or _SQL_FILES[name].read_text()
                resolve_dependencies(body)
                ctes[name] = body

    resolve_dependencies(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(f"{name} AS (\n{body}\n)" for name, body in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement}\n)"
