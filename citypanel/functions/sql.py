"""SQL access to the name-key rule for users who write Spark SQL.

``register_sql_functions`` creates the temporary SQL function
``normalize_key(s STRING)``; its body is the same Spark SQL expression as
``citypanel.functions.text.normalize_key``, and Spark inlines it into the
query, so it is no slower than the DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from citypanel.functions.text import ACCENTED_LETTERS, BASE_LETTERS, COMBINING_MARKS, EDGE_SPACE_CHARS


def _literal(text: str) -> str:
    """A Spark SQL string literal with every non-printable or non-ASCII character escaped."""
    out = []
    for ch in text:
        if ch == "'" or ch == "\\":
            out.append("\\" + ch)
        elif 32 <= ord(ch) < 127:
            out.append(ch)
        else:
            out.append(f"\\u{ord(ch):04x}")
    return "'" + "".join(out) + "'"


def normalize_key_sql(column: str) -> str:
    """The name-key rule as a Spark SQL expression over ``column``."""
    return (f"lower(translate(trim(BOTH {_literal(EDGE_SPACE_CHARS)} FROM {column}), "
            f"{_literal(ACCENTED_LETTERS + COMBINING_MARKS)}, {_literal(BASE_LETTERS)}))")


def register_sql_functions(spark: SparkSession) -> None:
    """Create the temporary SQL function ``normalize_key`` in the session."""
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION normalize_key(s STRING) RETURNS STRING "
              f"RETURN {normalize_key_sql('s')}")
