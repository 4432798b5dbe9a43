"""Reference implementations of the jobs in plain DuckDB SQL.

The queries live in the ``sql`` folder next to each job's code. They define the expected results
that tests compare the jobs against and are not designed to scale. ``${name}`` includes another file.
"""

import re
from pathlib import Path


def sql_names() -> list[str]:
    """List the names of all SQL files, including shared fragments."""
    return sorted(path.stem for path in Path(__file__).parent.glob("*/sql/*.sql"))


def read_sql(name: str) -> str:
    """Read the SQL file ``name`` and recursively expand its includes."""
    [path] = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: read_sql(match[1]),
        path.read_text(encoding="utf-8").strip(),
    )
