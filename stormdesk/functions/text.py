"""Text normalisation as Column expressions (JVM-side, codegen friendly)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space in the feed is any that Unicode knows, such as the no-break space.
_WS_RUN = r"(?U)\s+"
_WS_EDGES = r"(?U)\A\s+|\s+\z"


def empty_to_null(c: Column) -> Column:
    """Empty text becomes NULL; everything else, spaces included, is kept."""
    return F.nullif(c, F.lit(""))


def _collapse(c: Column) -> Column:
    trimmed = F.regexp_replace(c, _WS_EDGES, "")
    return F.regexp_replace(trimmed, _WS_RUN, " ")


def canonical_type(c: Column) -> Column:
    """Canonical call type: trim, fold white-space runs to one space, upper-case.

    An empty result is NULL, so case and spacing variants of one type share a
    value and blank types drop out.
    """
    return F.nullif(F.upper(_collapse(c)), F.lit(""))


def fold_condition(c: Column) -> Column:
    """Canonical sky condition: trim, fold white-space runs, lower-case."""
    return F.nullif(F.lower(_collapse(c)), F.lit(""))
