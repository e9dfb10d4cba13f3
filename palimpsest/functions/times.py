"""Revision timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Revision timestamps are stored as 'yyyy-MM-ddTHH:mm:ssZ' strings.  The
# trailing zone designator is parsed as an offset, so the instant does not
# depend on the session time zone; bad strings give null.
_FORMAT = "yyyy-MM-dd'T'HH:mm:ssXXX"


def revision_time(ts) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.try_to_timestamp(ts, F.lit(_FORMAT))


def month(ts) -> Column:
    """'yyyy-MM': the first seven characters of the stored timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(ts, 1, 7)


def day(ts) -> Column:
    """'yyyy-MM-dd': the first ten characters of the stored timestamp."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.substring(ts, 1, 10)
