"""The number rule for measure text, as Spark column expressions.

A measure is a number when its trimmed text is a decimal with optional sign,
fraction and exponent, optionally followed by one ``d``, ``D``, ``f`` or ``F``
suffix, or ``NaN``, ``Inf`` or ``Infinity`` in any case, signed or not.
Empty, white-space-only, NULL and the null token count as missing, never as
bad.  Everything stays inside Spark's generated code: no Python UDF.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellscope.functions.text import strip_ws
from cellscope.schema import NULL_TOKEN

# A number: decimal text with optional sign, fraction, exponent and one type
# suffix, or a signed or unsigned NaN, Inf or Infinity in any case.
NUMBER_PATTERN = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?|(?i:nan|inf|infinity))$"
NAN_PATTERN = r"(?i)^[+-]?nan$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing_measure(c) -> Column:
    """NULL, the null token, empty or white-space-only text."""
    c = _col(c)
    return c.isNull() | (c == F.lit(NULL_TOKEN)) | (F.length(strip_ws(c)) == 0)


def is_number_text(c) -> Column:
    """True when the trimmed text reads as a number under the rule above."""
    return strip_ws(_col(c)).rlike(NUMBER_PATTERN)


def is_bad_number(c) -> Column:
    """Present (not missing) text that is not a number."""
    return ~is_missing_measure(c) & ~F.coalesce(is_number_text(c), F.lit(False))


def parse_number(c) -> Column:
    """Double value of a measure text; NULL when missing or not a number.

    Text that passes the pattern is read by Spark's own cast, which takes the
    type suffix and the case-insensitive infinities; only a signed NaN, which
    the cast refuses, is mapped by hand.
    """
    t = strip_ws(_col(c))
    return F.when(
        t.rlike(NUMBER_PATTERN),
        F.when(t.rlike(NAN_PATTERN), F.lit(float("nan"))).otherwise(t.try_cast("double")),
    )


def finite_or_null(c) -> Column:
    """The value, or NULL when it is NULL, NaN or infinite."""
    c = _col(c)
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c)


def nan_to_null(c) -> Column:
    """The value, or NULL when it is NaN (infinities are kept)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


# The same number rule as DuckDB SQL text, for reference queries over text columns.
NUMBER_RULE_SQL = """
CASE WHEN {x} IS NULL OR {x} = 'empty_values' OR regexp_replace({x}, '^\\s+|\\s+$', '', 'g') = '' THEN NULL
     WHEN regexp_full_match(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'),
          '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?')
       THEN CAST(regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE)
     WHEN regexp_full_match(lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')), '[+-]?nan') THEN CAST('NaN' AS DOUBLE)
     WHEN regexp_full_match(lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')), '[+-]?(inf|infinity)')
       THEN CASE WHEN starts_with(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), '-')
                 THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END
END"""


def number_rule_sql(x: str) -> str:
    return NUMBER_RULE_SQL.format(x=x)
