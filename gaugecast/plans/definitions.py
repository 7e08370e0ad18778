"""Reference implementations of the jobs in plain DuckDB SQL over the input tables.

``sql/<job>.sql`` defines a job's expected output, and the tests compare the job against it. A ``{{name}}`` placeholder
expands to the subquery in ``sql/shared/<name>.sql``.
"""

import re
from importlib.resources import files

_FOLDER = files(__package__) / "sql"


def all_definitions() -> dict[str, str]:
    """Return the expanded reference query for every job that has one, keyed by job name."""
    paths = sorted(
        (path for path in _FOLDER.iterdir() if path.name.endswith(".sql")),
        key=lambda path: path.name,
    )
    return {path.name.removesuffix(".sql"): expand(path.read_text()) for path in paths}


def expand(sql: str) -> str:
    """Recursively replace ``{{name}}`` placeholders with their shared subqueries."""

    def load_subquery(match: re.Match) -> str:
        return f"({expand((_FOLDER / 'shared' / f'{match[1]}.sql').read_text())})"

    return re.sub(r"\{\{(\w+)}}", load_subquery, sql)
