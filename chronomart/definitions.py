"""Reference DuckDB SQL definitions for each run, audit and report with exact results.

The statements favour clarity over scalability. They document the expected results, and the tests
check the Spark code against them. Surrogate keys with unspecified values are omitted.
"""

from collections.abc import Callable
from importlib.resources import files
from importlib.resources.abc import Traversable


def _get_sql_path(query: Callable) -> Traversable:
    package = query.__module__.rpartition(".")[0]
    return files(package) / "sql" / f"{query.__name__}.sql"


def has_definition(query: Callable) -> bool:
    return _get_sql_path(query).is_file()


def load_sql_definition(query: Callable) -> str:
    """Read `sql/<name>.sql` from the package of `query` and prepend the shared CTEs."""
    return prepend_shared_ctes(_get_sql_path(query).read_text())


def prepend_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs in `definitions.sql`, such as `sales`, to a statement."""
    return f"{(files(__package__) / 'definitions.sql').read_text()}SELECT * FROM (\n{statement})"
