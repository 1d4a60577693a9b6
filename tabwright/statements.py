"""Reference implementations of the jobs in DuckDB SQL, which the tests use to verify results.

Each statement is stored in the ``sql`` directory next to its job. A ``{{name}}`` or
``{{name table}}`` placeholder expands to the subquery in ``plans/sql/parts/<name>.sql``, with
``$table`` substituted.
"""

import re
from importlib.resources import files

PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+) ?(\w*)\}\}")


def load_sql_statements() -> dict[str, str]:
    """Return the expanded SQL by job name. Queries read each input table as a same-named view."""
    sql_dirs = (
        files("tabwright") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): _expand_placeholders(
            file.read_text(encoding="utf-8")
        )
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.iterdir(), key=str)
        if file.name.endswith(".sql")
    }


def _expand_placeholders(sql: str) -> str:
    def render_subquery(match: re.Match) -> str:
        file = files("tabwright") / "plans" / "sql" / "parts" / f"{match[1]}.sql"
        return f"({_expand_placeholders(file.read_text(encoding='utf-8').replace('$table', match[2]))})"

    return PLACEHOLDER_PATTERN.sub(render_subquery, sql)
