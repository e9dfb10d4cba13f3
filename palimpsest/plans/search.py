"""Finding pages by title words, to seed a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from palimpsest.functions.text import normalize_text, normalized
from palimpsest.operators.links import distinct_pages
from palimpsest.sources import tables

WIKI, DUMP = "qywiki", "20260201"


def title_search(spark: SparkSession, base_dir: str, query: str = "cinema surrealiste",
                 wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Pages whose title holds every word of ``query``, ignoring case,
    accents, underscores and punctuation; word order does not matter."""
    pages = distinct_pages(tables.history(spark, base_dir, wiki, dump))
    words = sorted(set((normalize_text(query) or "").split()))
    if not words:
        return pages.select("p_id", "p_namespace", "p_title").where(F.lit(False))
    title_words = F.split(normalized(F.col("p_title")), " ")
    wanted = F.array(*[F.lit(w) for w in words])
    return (pages.where(F.size(F.array_except(wanted, title_words)) == 0)
            .select("p_id", "p_namespace", "p_title"))


# Plain SQL (DuckDB dialect).  strip_accents removes combining marks;
# the titles hold no compatibility characters, so NFKD adds nothing there.
TITLE_SEARCH_SQL = r"""
WITH pg AS (SELECT DISTINCT p_id, p_namespace, p_title FROM page_history
            WHERE wiki = 'qywiki' AND dump = '20260201'),
n AS (SELECT *, string_split(trim(regexp_replace(lower(strip_accents(p_title)),
                 '[^\p{L}\p{N}]+', ' ', 'g')), ' ') AS words FROM pg)
SELECT p_id, p_namespace, p_title FROM n WHERE list_has_all(words, ['cinema', 'surrealiste'])
"""
