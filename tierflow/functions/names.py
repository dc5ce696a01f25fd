"""Sanitise column names so they are safe to store and query."""

from collections import Counter
from collections.abc import Sequence

from tierflow.errors import ColumnClash

_SAFE_CHARACTERS = str.maketrans(" ", "_", "()")


def sanitise(name: str) -> str:
    """Replace spaces with underscores and remove parentheses: ``lat (avg)`` becomes ``lat_avg``."""
    return name.translate(_SAFE_CHARACTERS)


def sanitise_sql(name_expr: str) -> str:
    """Return the SQL equivalent of :func:`sanitise`, for names stored as column values."""
    return f"translate({name_expr}, ' ()', '_')"


def check_name_collisions(names: Sequence[str]) -> None:
    """Raise ``ColumnClash`` if sanitised names collide. The check is case-insensitive, like Spark."""
    name_counts = Counter(sanitise(name).lower() for name in names)
    collisions = [name for name in names if name_counts[sanitise(name).lower()] > 1]
    if collisions:
        raise ColumnClash(f"These columns would share a name: {collisions}")
