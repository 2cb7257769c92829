"""DuckDB SQL reference implementations of the queries, used to validate the Spark jobs.

``sql/<query>.sql`` runs against views named after the input tables. The SQL favours readability
over performance. A ``-- uses: a, b`` directive includes the matching files from ``sql/shared``
as CTEs, and ``name=file`` includes one under an alias.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def has_definition(query_name: str) -> bool:
    """Return whether the query has reference SQL. Sketches and ML models have no SQL equivalent."""
    return (_SQL_DIR / f"{query_name}.sql").is_file()


def build_sql_definition(query_name: str) -> str:
    """Build a self-contained SQL statement for the query, including its shared CTEs."""
    sql = (_SQL_DIR / f"{query_name}.sql").read_text()
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_relations(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_relations(sql: str) -> dict[str, str]:
    """Recursively resolve a statement's shared CTEs and return them in dependency order."""
    ctes = {}
    for directive in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for dependency in directive.split(", "):
            name, _, file = dependency.partition("=")
            body = (_SQL_DIR / "shared" / f"{file or name}.sql").read_text()
            ctes |= _resolve_relations(body) | {name: body}
    return ctes
