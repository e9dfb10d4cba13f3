"""How much content a wiki holds over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palimpsest.functions.times import month, revision_time
from palimpsest.operators.revisions import unique_pages
from palimpsest.sources import tables

WIKI, DUMP = "qywiki", "20260201"


def content_growth(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                   dump: str = DUMP) -> DataFrame:
    """Per namespace and month-end: pages that exist and their total size.

    A page exists from the month of its first revision; its size at the end
    of a month is that of its latest revision up to then (revisions ordered
    by timestamp, then r_id; revisions whose time does not parse are left
    out), where a revision without a known size (null or -911) keeps the
    previous known size, and a page with no known size yet counts 0.  Every month from the dump's first to its last revision month
    is listed for every namespace.

    An as-of join of every page with every month would grow as pages x
    months.  Instead each revision contributes its size change in its own
    month (computed on the page's array, no shuffle), the changes are summed
    per (namespace, month), and a running sum over the small months grid
    gives the totals.
    """
    history = tables.history(spark, base_dir, wiki, dump)
    pages = unique_pages(history, "p_id", "p_namespace",
                         F.array_sort(F.filter(F.arrays_zip(
                             F.col("p_revisions.r_timestamp").alias("ts"),
                             F.col("p_revisions.r_id").alias("r_id"),
                             F.col("p_revisions.r_text.r_text_bytes").alias("b")),
                             lambda r: revision_time(r["ts"]).isNotNull())).alias("revs"))
    known = F.filter("revs", lambda r: r["b"].isNotNull() & (r["b"] >= 0))
    per_page = pages.select("p_namespace", "revs", known.alias("known"))

    def size_change(x, i):
        before = F.when(i > 0, F.element_at("known", i)["b"]).otherwise(F.lit(0).cast("long"))
        return F.struct(month(x["ts"]).alias("month"), (x["b"] - before).alias("delta"),
                        F.lit(0).cast("long").alias("born"))

    births = per_page.where(F.size("revs") > 0).select(
        "p_namespace", F.struct(month(F.element_at("revs", 1)["ts"]).alias("month"),
                                F.lit(0).cast("long").alias("delta"),
                                F.lit(1).cast("long").alias("born")).alias("e"))
    changes = per_page.select("p_namespace", F.explode(F.transform("known", size_change)).alias("e"))
    events = (births.unionByName(changes).select("p_namespace", "e.*")
              .groupBy("p_namespace", "month")
              .agg(F.sum("delta").alias("delta"), F.sum("born").alias("born")))

    # The first and last month are two scalars; each namespace row then
    # lists the months between them.
    lo, hi = events.agg(F.min("month"), F.max("month")).first()
    if lo is None:
        return events.select("month", "p_namespace", F.col("born").alias("pages"),
                             F.col("delta").alias("total_bytes")).limit(0)
    months = F.sequence(F.to_date(F.lit(lo + "-01")), F.to_date(F.lit(hi + "-01")),
                        F.expr("INTERVAL 1 MONTH"))
    grid = (events.select("p_namespace").distinct()
            .select("p_namespace", F.explode(F.transform(months, lambda d: F.date_format(d, "yyyy-MM")))
                    .alias("month")))
    running = Window.partitionBy("p_namespace").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (grid.join(events, ["p_namespace", "month"], "left")
            .select("month", "p_namespace",
                    F.sum(F.coalesce("born", F.lit(0))).over(running).cast("long").alias("pages"),
                    F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("total_bytes")))


# Plain SQL (DuckDB dialect) by the direct route: every page at every
# month-end, its latest known size then.
CONTENT_GROWTH_SQL = """
WITH p AS (SELECT DISTINCT ON (p_id) * FROM page_history WHERE wiki = 'qywiki' AND dump = '20260201'),
r AS (SELECT p_id, p_namespace, r.r_timestamp AS ts, r.r_id AS r_id, r.r_text.r_text_bytes AS b
      FROM (SELECT p_id, p_namespace, unnest(p_revisions) AS r FROM p)
      WHERE try_strptime(r.r_timestamp, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL),
span AS (SELECT min(substr(ts, 1, 7)) AS lo, max(substr(ts, 1, 7)) AS hi FROM r),
months AS (SELECT strftime(d, '%Y-%m') AS month FROM span,
           unnest(generate_series(strptime(lo || '-01', '%Y-%m-%d'), strptime(hi || '-01', '%Y-%m-%d'),
                                  INTERVAL 1 MONTH)) t(d)),
ns AS (SELECT DISTINCT p_namespace FROM r),
pm AS (SELECT DISTINCT r.p_id, r.p_namespace, m.month FROM r JOIN months m ON substr(r.ts, 1, 7) <= m.month),
sized AS (SELECT pm.p_namespace, pm.month,
                 coalesce((SELECT k.b FROM r k WHERE k.p_id = pm.p_id AND k.b IS NOT NULL AND k.b >= 0
                             AND substr(k.ts, 1, 7) <= pm.month ORDER BY k.ts DESC, k.r_id DESC LIMIT 1), 0) AS b
          FROM pm)
SELECT m.month, ns.p_namespace,
       (SELECT count(*) FROM sized s WHERE s.p_namespace = ns.p_namespace AND s.month = m.month) AS pages,
       CAST(coalesce((SELECT sum(b) FROM sized s WHERE s.p_namespace = ns.p_namespace AND s.month = m.month), 0)
            AS BIGINT) AS total_bytes
FROM months m, ns
"""
