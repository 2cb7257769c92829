"""Reference implementations, in plain DuckDB SQL, of the corpus queries that have exact results.

``sql/<query>.sql`` runs against views named after the input tables. The statements use brute-force
all-pairs comparisons with no index, so they are only suitable for small tables.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def load_sql_definitions() -> dict[str, str]:
    """Return the SQL statements, keyed by the name of the equivalent function in ``queries``."""
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in _SQL_DIR.iterdir()
    }
