"""SQL expressions that normalise text for comparison."""

from string import ascii_lowercase, ascii_uppercase


def ascii_lower(text_expr: str) -> str:
    """Lowercase only A to Z, so the result is independent of locale and Unicode version."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def collapse_separators(text_expr: str) -> str:
    """Replace each run of spaces, commas, tabs and line breaks with one space, then trim."""
    return rf"trim(regexp_replace({text_expr}, '[ ,\\t\\r\\n]+', ' '))"


def trigrams(text_expr: str) -> str:
    """Extract the distinct trigrams (three consecutive code points) of a string."""
    return f"array_distinct(regexp_extract_all({text_expr}, '(?s)(?=(...)).', 1))"
