"""Accent- and punctuation-insensitive text normalisation."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def _make_normalizer():
    # Built in a closure so that Spark ships the function by value: Python
    # workers need not import this package.
    import re
    import unicodedata

    non_word = re.compile(r"[\W_]+")

    def normalize(s):
        """Compatibility decomposition, combining marks removed,
        lower-cased, every run of characters that are not letters or digits
        turned into one space, trimmed."""
        if s is None:
            return None
        decomposed = unicodedata.normalize("NFKD", s)
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        return non_word.sub(" ", stripped.lower()).strip()

    return normalize


normalize_text = _make_normalizer()


def normalized(col) -> Column:
    """:func:`normalize_text` on a column, in Arrow batches.  Spark has no
    built-in Unicode decomposition, so this small helper runs in Python."""
    norm = normalize_text

    @F.pandas_udf("string")
    def _normalized(s: pd.Series) -> pd.Series:
        return s.map(norm)

    return _normalized(F.col(col) if isinstance(col, str) else col)
