"""Reference SQL for the queries, in DuckDB's dialect.

Each statement is stored in the ``sql`` folder of its query's package, and the tests check the
query's results against it. Statements can be composed in two ways:

* ``-- uses: a, b`` includes other statements as CTEs.
* ``{{a}}`` inlines one as a subquery, so it reads any tables that the enclosing query redefines.
  ``{{a given b}}`` also resolves its CTE ``b`` from the enclosing query.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)(?: given (\w+))?\}\}")


def render_statement(name: str, outer_cte: str | None = None) -> str:
    """Render a template and its dependencies as one statement over a recording's tables."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        template = _load_sql_templates()[cte_name]
        for line in _USES_PATTERN.findall(template):
            for dependency in line.split(", "):
                if dependency != outer_cte:
                    add_cte(dependency)
        ctes[cte_name] = _PLACEHOLDER_PATTERN.sub(
            lambda match: f"({render_statement(*match.groups())})", template
        )

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def has_statement(name: str) -> bool:
    return name in _load_sql_templates()


@cache
def _load_sql_templates() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8") for file in files}
