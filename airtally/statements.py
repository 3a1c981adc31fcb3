"""Reference SQL that defines each query's expected result, used as an independent check.

Statements are written in DuckDB's dialect against the raw tables, one per file in the ``sql`` folder next to the
query's code. They favour obvious correctness over speed. A ``-- uses:`` line lists the statements to include as CTEs,
and ``recomputed(name)`` inlines a statement as a subquery, resolving raw table names in the enclosing scope.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?"

# Macros shared by several statements, invoked like functions on column names. Ratios use integer division because
# DuckDB divides decimals as doubles.
SQL_MACROS = {
    "parse_time": (
        f"TRY_CAST(CASE WHEN regexp_full_match($1, ' *{_TIMESTAMP_PATTERN} *') THEN trim($1, ' ') || 'Z'"
        rf" WHEN regexp_full_match($1, ' *{_TIMESTAMP_PATTERN}(Z|[+-]\d\d:\d\d) *') THEN trim($1, ' ') END AS TIMESTAMPTZ)"
    ),
    "utc_date": "timezone('UTC', $1)::DATE",
    "utc_month": "date_trunc('month', timezone('UTC', $1))::DATE",
    "title_case": (
        "if($1 = '', '', array_to_string([upper(piece[1]) || lower(piece[2:])"
        r" FOR piece IN regexp_extract_all($1, '[\pL\pN]+|[^\pL\pN]+')], ''))"
    ),
    "ratio": (
        "coalesce(sign($1) * (((200 * abs($1))::HUGEINT + $2) // nullif(2 * $2, 0))::BIGINT * 0.01, 0)::DECIMAL(18, 2)"
    ),
    "precise_ratio": (
        "coalesce((sign($1) * (((200 * abs($1))::HUGEINT * 10000000 + $2) // nullif(2 * $2, 0)))::DECIMAL(28, 0)"
        " * 0.000000001, 0)::DECIMAL(38, 9)"
    ),
    "json_text": """'"$1":' || coalesce(to_json($1)::VARCHAR, 'null')""",
    "json_number": """'"$1":' || coalesce($1::VARCHAR, 'null')""",
}

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_RECOMPUTED_PATTERN = re.compile(r"\brecomputed\((\w+)\)")
_MACRO_PATTERN = re.compile(rf"\b({'|'.join(SQL_MACROS)})\((\w+)(?:, (\w+))?\)")


def render_statement(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Render the named statement as a single query, with its dependencies as CTEs."""
    files = {
        path.stem: path
        for folder in (Path(__file__).parent, *extra_folders)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        body = files[cte_name].read_text(encoding="utf-8")
        for line in _USES_PATTERN.findall(body):
            for dependency in line.split(", "):
                add_cte(dependency)
        body = _MACRO_PATTERN.sub(_expand_macro, body)
        ctes[cte_name] = _RECOMPUTED_PATTERN.sub(
            lambda call: f"({render_statement(call[1], extra_folders)})", body
        )

    add_cte(name)
    return (
        "WITH "
        + ",\n".join(f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items())
        + f"\nSELECT * FROM {name}"
    )


def _expand_macro(call: re.Match) -> str:
    name, first_arg, second_arg = call.groups("")
    return SQL_MACROS[name].replace("$1", first_arg).replace("$2", second_arg)
