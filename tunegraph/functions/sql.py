"""SQL text shared by the reference queries that check the jobs in a second engine.

The reference queries are written in a portable SQL dialect (they run in DuckDB over views
named like the tables) and state what a job returns independently of how Spark computes it.
"""

from __future__ import annotations

# A text field parsed to DOUBLE: NULL unless the trimmed text is a finite decimal number.
VALID_DOUBLE_SQL = (
    "CASE WHEN regexp_full_match(regexp_replace({col}, '^\\s+|\\s+$', '', 'g'), "
    "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE)) "
    "THEN CAST(regexp_replace({col}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END"
)


def valid_double_sql(col: str) -> str:
    return VALID_DOUBLE_SQL.format(col=col)
