"""Title matching and repair.

Two readings of titles exist:

* literal -- titles compared exactly as stored, and a keyword matched with
  SQL ``LIKE`` semantics (``%`` and ``_`` in the keyword are wildcards);
* resolved -- link titles repaired to what the page title really is, and a
  keyword matched as plain text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def like_keyword(title, keyword: str) -> Column:
    """lower(title) LIKE '%' || lower(keyword) || '%'.

    The keyword is bound as a value, never pasted into SQL text.  Both sides
    are lower-cased by Spark, which keeps accents.  With a constant keyword
    Catalyst folds the pattern and plans a plain ``Contains`` when the
    keyword holds no wildcard.
    """
    # Only % and _ are wildcards: a backslash stands for itself.
    keyword = keyword.replace("\\", "\\\\")
    pattern = F.concat(F.lit("%"), F.lower(F.lit(keyword)), F.lit("%"))
    return F.like(F.lower(_col(title)), pattern)


def contains_keyword(title, keyword: str) -> Column:
    """lower(title) contains lower(keyword) as plain text."""
    return F.contains(F.lower(_col(title)), F.lower(F.lit(keyword)))


# Characters of a stored link title are the bytes of the UTF-8 title read
# one byte per character (Latin-1).  Titles holding any character above
# U+00FF were not stored that way and are left as they are.
_LATIN1_ONLY = r"^[\x{0}-\x{FF}]*$"


def repaired_link_title(pl_title) -> Column:
    """The page title a stored link title names.

    Latin-1 characters are turned back into bytes and read as UTF-8 (invalid
    sequences become U+FFFD), each backslash escape ``\\x`` becomes ``x``
    and underscores become spaces.
    """
    t = _col(pl_title)
    utf8 = F.make_valid_utf8(F.encode(t, "ISO-8859-1").cast("string"))
    fixed = F.when(t.rlike(_LATIN1_ONLY), utf8).otherwise(t)
    unescaped = F.regexp_replace(fixed, r"(?s)\\(.)", "$1")
    return F.translate(unescaped, "_", " ")


def page_key_title(p_namespace, p_title) -> Column:
    """A page title without its namespace prefix.

    Outside namespace 0 the text up to and including the first colon is
    removed, so ``Discussion:Jazz`` in namespace 1 becomes ``Jazz``, which is
    how links name it.
    """
    ns, title = _col(p_namespace), _col(p_title)
    return F.when(ns != 0, F.regexp_replace(title, r"(?s)^[^:]*:", "")).otherwise(title)
