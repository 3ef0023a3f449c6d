"""What the plans compute, stated independently in DuckDB SQL so that tests can compare the two.

Each file holds one query over the input tables and is named after it. ``${name}`` stands for the
query of another file.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__name__)


def names() -> list[str]:
    """The names of all stated queries."""
    found = (file.name for file in _SQL_DIR.iterdir())
    return sorted(name.removesuffix(".sql") for name in found if name.endswith(".sql"))


def statement(name: str) -> str:
    """A self-contained statement for a query, with those it builds on written out."""
    text = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)}", lambda use: f"({statement(use[1])})", text)
