"""String helpers shared by jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def strip(s) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_c(s), r"^\s+|\s+$", "")


def norm_key(s) -> Column:
    """Trimmed, lower-cased form used to compare names; NULL stays NULL."""
    return F.lower(strip(s))


def norm_code(s) -> Column:
    """Trimmed, upper-cased form used to compare codes; NULL stays NULL."""
    return F.upper(strip(s))
