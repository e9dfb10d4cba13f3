"""Wiki and dump date from a dump file name such as
``frwiki-20200201-pagelinks.sql`` (``<wiki>-<yyyymmdd>-<kind>``)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NAME = r"^([^-/]+)-(\d{8})-"


def wiki_of(file) -> Column:
    file = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(file, _NAME, 1)


def dump_of(file) -> Column:
    file = F.col(file) if isinstance(file, str) else file
    return F.regexp_extract(file, _NAME, 2)
