"""Shared fragments for the DuckDB reference SQL kept beside each job.

The fragments restate, in DuckDB's dialect, the cleaning rules of
``trestle.functions.text`` so that the reference queries apply the same definitions.
"""

from trestle.functions.text import WHITE_SPACE

WS = WHITE_SPACE.replace("'", "''")


def strip(expr: str) -> str:
    """DuckDB expression removing leading and trailing white space from ``expr``."""
    return f"trim({expr}, '{WS}')"


def decimal(expr: str) -> str:
    """DuckDB expression: ``expr`` parsed as a finite decimal number, else NULL."""
    s = strip(expr)
    return (
        f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') "
        f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)"
    )


def has_text(expr: str) -> str:
    """DuckDB predicate: ``expr`` is not null and not white space only."""
    return f"({expr} IS NOT NULL AND {strip(expr)} <> '')"
