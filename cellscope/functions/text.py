"""Text tests and normalisations used by cleaning and profiling."""

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cellscope.schema import NULL_TOKEN

# White space as Python's ``str.isspace`` sees it: the ASCII controls TAB, LF, VT,
# FF, CR and the information separators U+001C to U+001F, SPACE, NEL, NO-BREAK
# SPACE, OGHAM SPACE MARK, EN QUAD to HAIR SPACE, LINE and PARAGRAPH SEPARATOR,
# NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space at both ends (a character-set trim, no regular expression)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def has_non_blank(c) -> Column:
    """True when the text holds at least one character that is not white space."""
    return F.length(strip_ws(c)) > 0


def is_blank(c) -> Column:
    """Non-NULL text made only of white space, the empty text included."""
    c = _col(c)
    return c.isNotNull() & ~has_non_blank(c)


def space_trimmed_length(c) -> Column:
    """Length after removing U+0020 spaces at both ends (tabs are kept)."""
    return F.length(F.btrim(_col(c), F.lit(" ")))


def null_token_to_null(c) -> Column:
    """The value, or NULL where it is the export's null token."""
    return F.nullif(_col(c), F.lit(NULL_TOKEN))


def canonical_name_py(value):
    """Canonical spelling of a name: trimmed of white space, NFC, lower case."""
    if value is None:
        return None
    return unicodedata.normalize("NFC", value.strip()).lower()


@F.pandas_udf(T.StringType())
def canonical_name(names: pd.Series) -> pd.Series:
    """Vectorised ``canonical_name_py``; apply it to pre-aggregated rows."""
    return names.map(canonical_name_py)


def table_name_from_key(key, root: str) -> Column:
    """First path segment of an object key after the lake root."""
    return F.split_part(F.substring(_col(key), len(root) + 1, 1 << 30), F.lit("/"), F.lit(1))
