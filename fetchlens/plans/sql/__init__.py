"""Reference DuckDB SQL for each query that has an exact result.

The statements favour readability over performance, and the tests use them to verify query results.
They read the input tables as views and cover the default reporting period.
"""

import re
from importlib.resources import files

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def has_sql(name: str) -> bool:
    return files(__name__).joinpath(f"{name}.sql").is_file()


def load_sql(name: str) -> str:
    """Load ``NAME.sql``, recursively inlining each ``${OTHER}`` file as a subquery."""
    template = files(__name__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_sql(match[1])})", template)
