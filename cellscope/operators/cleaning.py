"""Cleaning of decoded measurements, as the streaming job cleans each batch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellscope.functions.text import space_trimmed_length
from cellscope.schema import REQUIRED_KPI_FIELDS


def is_clean(prefix: str = "") -> Column:
    """A measurement is clean when it carries every KPI field.

    operator, postal_code, signal, precision and status are non-NULL, the two
    measures are not NaN, and the postal code is non-empty once U+0020 spaces
    are removed at both ends.  Tabs, blank operators, the text ``"NaN"`` as
    status and infinite measures all pass.
    """
    c = {f: F.col(prefix + f) for f in REQUIRED_KPI_FIELDS}
    cond = None
    for f in REQUIRED_KPI_FIELDS:
        cond = c[f].isNotNull() if cond is None else cond & c[f].isNotNull()
    return (
        cond
        & ~F.isnan(c["signal"])
        & ~F.isnan(c["precision"])
        & (space_trimmed_length(c["postal_code"]) > 0)
    )


def clean_measurements(decoded: DataFrame) -> DataFrame:
    """Keep the decoded measurements that are clean; kept rows are unchanged."""
    return decoded.filter(F.coalesce(is_clean(), F.lit(False)))


def dropped_measurements(decoded: DataFrame) -> DataFrame:
    """The complement of ``clean_measurements`` (kept plus dropped is the input)."""
    return decoded.filter(~F.coalesce(is_clean(), F.lit(False)))
