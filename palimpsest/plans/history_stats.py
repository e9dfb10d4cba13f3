"""Analytics over the revision history of one wiki dump.

Every job reads the history master of one wiki and dump (defaults: wiki
``qywiki``, dump ``20260201``) and collapses copies of a page first.
Per-page sequences (previous revision, size deltas, gaps) are computed with
array functions on the page's own row, so they need no shuffle and no
window over a heavily edited page; per-contributor results are hash
aggregates with map-side combining, so a contributor making a large share
of all edits does not overload one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palimpsest.functions.contributors import KEY, contributor_fields, ip_prefix, rank_order
from palimpsest.functions.times import day, month, revision_time
from palimpsest.operators.revisions import revision_count, revisions, unique_pages, zipped_revisions
from palimpsest.operators.sizing import broadcast_if_small, checkpointed
from palimpsest.plans.common import active_bots
from palimpsest.sources import tables

WIKI, DUMP = "qywiki", "20260201"


def _history(spark, base_dir, wiki=WIKI, dump=DUMP) -> DataFrame:
    return tables.history(spark, base_dir, wiki, dump)


def _who(struct_col: str = "c") -> Column:
    """The contributor triple as one never-null struct (nulls compare equal)."""
    return F.struct(*contributor_fields(struct_col))


def contributor_totals(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                       dump: str = DUMP) -> DataFrame:
    """Revisions, pages and first/last edit time of every contributor."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["c", "r_timestamp"])
    return (revs.select("p_id", "r_timestamp", *contributor_fields("c"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.countDistinct("p_id").alias("pages"),
                 F.min("r_timestamp").alias("first_edit"),
                 F.max("r_timestamp").alias("last_edit")))


def page_edit_stats(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                    dump: str = DUMP) -> DataFrame:
    """Per page: revisions, editors, anonymous revisions, active period and
    largest size.  Computed on each page's arrays; no revision is exploded."""
    pages = unique_pages(
        _history(spark, base_dir, wiki, dump), "p_id", "p_title", "p_namespace",
        F.col("p_revisions.r_contributor.r_contributor_id").alias("ids"),
        F.col("p_revisions.r_contributor.r_contributor_ip").alias("ips"),
        F.col("p_revisions.r_timestamp").alias("ts"),
        F.col("p_revisions.r_text.r_text_bytes").alias("bytes"))
    sizes = F.filter("bytes", lambda b: b.isNotNull() & (b != -911))
    return pages.select(
        "p_id", "p_title", "p_namespace",
        F.size("ts").cast("long").alias("revisions"),
        F.size(F.array_distinct(F.filter("ids", lambda x: x.isNotNull()))).cast("long").alias("editors"),
        F.size(F.filter("ips", lambda x: x.isNotNull())).cast("long").alias("anonymous"),
        F.array_min("ts").alias("first_edit"),
        F.array_max("ts").alias("last_edit"),
        F.array_max(sizes).alias("max_bytes"))


def edits_per_month(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                    dump: str = DUMP) -> DataFrame:
    """Monthly revisions, distinct contributors and anonymous revisions per namespace."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["r_timestamp", "c"],
                     page_cols=("p_id", "p_namespace"))
    return (revs.select(month("r_timestamp").alias("month"), "p_namespace",
                        _who().alias("who"), F.col("c.r_contributor_ip").alias("ip"))
            .groupBy("month", "p_namespace")
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.countDistinct("who").alias("contributors"),
                 F.count("ip").alias("anonymous")))


def namespace_summary(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                      dump: str = DUMP) -> DataFrame:
    """Pages, empty pages, revisions and distinct contributors per namespace."""
    pages = unique_pages(_history(spark, base_dir, wiki, dump), "p_id", "p_namespace",
                         F.col("p_revisions.r_contributor").alias("cs"))
    sizes = (pages.groupBy("p_namespace")
             .agg(F.count(F.lit(1)).alias("pages"),
                  F.sum((F.size("cs") == 0).cast("long")).alias("empty_pages"),
                  F.sum(F.size("cs").cast("long")).alias("revisions")))
    people = (pages.select("p_namespace", F.explode("cs").alias("c"))
              .groupBy("p_namespace")
              .agg(F.countDistinct(_who()).alias("contributors")))
    return (sizes.join(people, "p_namespace", "left")
            .select("p_namespace", "pages", "empty_pages", "revisions",
                    F.coalesce("contributors", F.lit(0).cast("long")).alias("contributors")))


def page_creators(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                  dump: str = DUMP) -> DataFrame:
    """Pages created (first revision by r_id) per contributor."""
    pages = unique_pages(_history(spark, base_dir, wiki, dump), "p_id", "p_namespace",
                         zipped_revisions(["r_id", "c"], sort_by_r_id=True).alias("revs"))
    first = (pages.where(F.size("revs") > 0)
             .select("p_namespace", F.element_at("revs", 1)["c"].alias("c")))
    return (first.select("p_namespace", *contributor_fields("c"))
            .groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("created"),
                 F.sum((F.col("p_namespace") == 0).cast("long")).alias("articles")))


def _ordered_revisions(history: DataFrame, fields: list[str]) -> DataFrame:
    """Revisions with their 1-based ``position`` in r_id order."""
    return revisions(history, fields, position=True, sort_by_r_id=True)


def _reverts(history: DataFrame) -> DataFrame:
    """Identity reverts: (p_id, position, r_id, reverted_to, undone, c, r_timestamp).

    Revision i is a revert when its hash is not null, differs from the hash
    of i-1, and equals the hash of an earlier j < i-1.  The latest earlier
    revision with the same hash is found by a window partitioned by
    (page, hash): if it is i-1 the hashes of i-1 and i are equal and i is not
    a revert.  Partitioning by hash spreads even a very long history over
    many small windows.
    """
    revs = _ordered_revisions(history, ["r_id", "r_sha1", "c", "r_timestamp"])
    same = Window.partitionBy("p_id", "r_sha1").orderBy("position")
    return (revs.where(F.col("r_sha1").isNotNull())
            .withColumn("prev_pos", F.lag("position").over(same))
            .withColumn("prev_id", F.lag("r_id").over(same))
            .where(F.col("prev_pos") < F.col("position") - 1)
            .select("p_id", "position", "r_id",
                    F.col("prev_id").alias("reverted_to"),
                    (F.col("position") - 1 - F.col("prev_pos")).cast("long").alias("undone"),
                    "c", "r_timestamp"))


def revert_detection(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                     dump: str = DUMP) -> DataFrame:
    """Revisions that restore an earlier version exactly, and how many they undo."""
    reverts = _reverts(_history(spark, base_dir, wiki, dump))
    return reverts.select("p_id", "r_id", "reverted_to", "undone", *contributor_fields("c"))


def edit_war_detection(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                       dump: str = DUMP, min_reverts: int = 3,
                       min_reverters: int = 2) -> DataFrame:
    """Page-days with at least 3 reverts by at least 2 contributors."""
    reverts = _reverts(_history(spark, base_dir, wiki, dump))
    return (reverts.select("p_id", day("r_timestamp").alias("day"), _who().alias("who"))
            .groupBy("p_id", "day")
            .agg(F.count(F.lit(1)).alias("reverts"),
                 F.countDistinct("who").alias("reverters"))
            .where((F.col("reverts") >= min_reverts) & (F.col("reverters") >= min_reverters)))


def bot_edit_share(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                   as_of: str = "2026-02-01 00:00:00") -> DataFrame:
    """Share of each namespace's revisions made by accounts flagged as bots."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["user_id"],
                     page_cols=("p_id", "p_namespace"))
    bots = broadcast_if_small(active_bots(tables.user_groups(spark, base_dir), as_of)
                              .withColumn("is_bot", F.lit(1)))
    counted = (revs.join(bots, "user_id", "left")
               .groupBy("p_namespace")
               .agg(F.count(F.lit(1)).alias("revisions"),
                    F.count("is_bot").alias("bot_revisions")))
    return counted.withColumn(
        "share", F.col("bot_revisions").cast("double") / F.col("revisions").cast("double"))


def top_pages_by_revisions(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                           dump: str = DUMP, k: int = 100) -> DataFrame:
    """The k most edited pages (array length), ties by p_id."""
    pages = unique_pages(_history(spark, base_dir, wiki, dump), "p_id", "p_title", "p_namespace",
                         revision_count().alias("revisions"))
    top = pages.orderBy(F.col("revisions").desc(), F.col("p_id").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("revisions").desc(), F.col("p_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"),
                      "p_id", "p_title", "p_namespace", "revisions")


def ip_range_activity(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                      dump: str = DUMP) -> DataFrame:
    """Anonymous revisions, addresses and pages per network range."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["ip"])
    return (revs.where(F.col("ip").isNotNull())
            .select(ip_prefix("ip").alias("prefix"), "ip", "p_id")
            .groupBy("prefix")
            .agg(F.count(F.lit(1)).alias("revisions"),
                 F.countDistinct("ip").alias("ips"),
                 F.countDistinct("p_id").alias("pages")))


def contributor_top_pages(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                          dump: str = DUMP, k: int = 5) -> DataFrame:
    """Each registered contributor's k most edited pages."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["user_id"])
    per_page = (revs.where(F.col("user_id").isNotNull())
                .groupBy("user_id", "p_id").agg(F.count(F.lit(1)).alias("revisions")))
    # row_number() <= k is planned with a per-partition group limit before
    # the shuffle, so a contributor with very many pages sends only k rows.
    w = Window.partitionBy("user_id").orderBy(F.col("revisions").desc(), F.col("p_id").asc())
    return (per_page.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("user_id", "rank", "p_id", "revisions"))


def latest_revision_per_page(spark: SparkSession, base_dir: str) -> DataFrame:
    """The revision with the greatest r_id of every page of every dump."""
    hist = tables.read_table(spark, base_dir, tables.HISTORY)
    pages = unique_pages(hist, "wiki", "dump", "p_id",
                         zipped_revisions(["r_id", "r_timestamp", "c", "r_text_bytes"],
                                          sort_by_r_id=True).alias("revs"))
    last = pages.where(F.size("revs") > 0).select("wiki", "dump", "p_id",
                                                  F.element_at("revs", -1).alias("r"))
    return last.select("wiki", "dump", "p_id", "r.r_id", "r.r_timestamp",
                       F.col("r.c.r_username").alias("name"),
                       F.col("r.c.r_contributor_id").alias("id"),
                       F.col("r.c.r_contributor_ip").alias("ip"),
                       F.col("r.r_text_bytes").alias("bytes"))


def parent_chain_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revisions whose parent is not the element just before them."""
    hist = tables.read_table(spark, base_dir, tables.HISTORY)
    pages = unique_pages(hist, "wiki", "dump", "p_id",
                         zipped_revisions(["r_id", "r_parent_id"]).alias("revs"))
    checked = pages.select("wiki", "dump", "p_id", F.inline(F.transform(
        "revs",
        lambda x, i: F.struct(
            x["r_id"].alias("r_id"), x["r_parent_id"].alias("r_parent_id"),
            F.when(i > 0, F.element_at("revs", i)["r_id"]).alias("expected")))))
    return (checked.where(~F.col("r_parent_id").eqNullSafe(F.col("expected")))
            .withColumn("reason", F.when(F.col("r_parent_id") == -911, "sentinel")
                        .otherwise("mismatch"))
            .select("wiki", "dump", "p_id", "r_id", "r_parent_id", "expected", "reason"))


def edit_sessions(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                  gap_seconds: int = 3600) -> DataFrame:
    """Editing sessions of registered contributors (gaps over an hour split).

    Two levels keep a very active account from landing in one task: first
    segments are cut within (user, day) windows, then the few segments of a
    user are chained across day boundaries, where a gap of at most an hour
    joins them into one session.
    """
    revs = revisions(_history(spark, base_dir, wiki, dump), ["user_id", "r_timestamp"])
    timed = (revs.where(F.col("user_id").isNotNull())
             .select("user_id", "p_id", revision_time("r_timestamp").alias("t"))
             .where(F.col("t").isNotNull())
             .withColumn("secs", F.unix_seconds("t"))
             .withColumn("bucket", F.floor(F.col("secs") / 86400)))
    in_day = Window.partitionBy("user_id", "bucket").orderBy("secs")
    starts = (F.lag("secs").over(in_day).isNull()
              | (F.col("secs") - F.lag("secs").over(in_day) > gap_seconds)).cast("int")
    segmented = (timed.withColumn("starts", starts)
                 .withColumn("seg", F.sum("starts").over(
                     in_day.rowsBetween(Window.unboundedPreceding, 0))))
    segments = (segmented.groupBy("user_id", "bucket", "seg")
                .agg(F.min("secs").alias("s_start"), F.max("secs").alias("s_end"),
                     F.count(F.lit(1)).alias("n")))
    by_user = Window.partitionBy("user_id").orderBy("s_start", "bucket", "seg")
    new_session = (F.lag("s_end").over(by_user).isNull()
                   | (F.col("s_start") - F.lag("s_end").over(by_user) > gap_seconds)).cast("int")
    chained = (segments.withColumn("new_session", new_session)
               .withColumn("session_no", F.sum("new_session").over(
                   by_user.rowsBetween(Window.unboundedPreceding, 0))))
    sessions = (chained.groupBy("user_id", "session_no")
                .agg(F.min("s_start").alias("s_start"), F.max("s_end").alias("s_end"),
                     F.sum("n").alias("revisions")))
    pages = (segmented.join(chained.select("user_id", "bucket", "seg", "session_no"),
                            ["user_id", "bucket", "seg"])
             .groupBy("user_id", "session_no")
             .agg(F.countDistinct("p_id").alias("pages")))
    return (sessions.join(pages, ["user_id", "session_no"])
            .select("user_id", F.col("session_no").cast("int"),
                    F.timestamp_seconds("s_start").alias("start"),
                    F.timestamp_seconds("s_end").alias("end"),
                    F.col("revisions").cast("long"), "pages"))


def monthly_contributor_rank(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                             dump: str = DUMP, k: int = 10) -> DataFrame:
    """The k busiest contributors of every month."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["r_timestamp", "c"])
    counts = (revs.select(month("r_timestamp").alias("month"), *contributor_fields("c"))
              .groupBy("month", *KEY).agg(F.count(F.lit(1)).alias("revisions")))
    w = Window.partitionBy("month").orderBy(*rank_order("revisions"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k)
            .select("month", "rank", *KEY, "revisions"))


def contributor_namespace_profile(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                                  dump: str = DUMP) -> DataFrame:
    """How each registered contributor's revisions spread over namespaces."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["user_id"],
                     page_cols=("p_id", "p_namespace"))
    counts = (revs.where(F.col("user_id").isNotNull())
              .groupBy("user_id", "p_namespace").agg(F.count(F.lit(1)).alias("revisions")))
    total = F.sum("revisions").over(Window.partitionBy("user_id"))
    return counts.withColumn("share", F.col("revisions").cast("double") / total.cast("double"))


def co_editor_pairs(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                    m: int = 5) -> DataFrame:
    """Pairs of registered contributors with at least m pages in common.

    Exact prefix filtering: order each user's pages from the rarest (fewest
    editors) to the most common.  Two users sharing at least m pages must
    share a page among the first |P(u)| - m + 1 pages of each, so candidate
    pairs come only from those prefixes, where heavily edited pages rarely
    appear.  Every candidate is then verified with its exact overlap; no
    pair with m common pages can be missed.
    """
    revs = revisions(_history(spark, base_dir, wiki, dump), ["user_id"])
    edited = revs.where(F.col("user_id").isNotNull()).select("user_id", "p_id").distinct()
    edited = checkpointed(edited)
    degree = edited.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_pages"))
    freq = edited.groupBy("p_id").agg(F.count(F.lit(1)).alias("df"))
    ordered = (edited.join(degree.where(F.col("n_pages") >= m), "user_id", "left_semi")
               .join(freq, "p_id"))
    # The prefix is everything but a user's last m - 1 pages in that order.
    # Those are a top-k per user, which Spark limits on each task before the
    # shuffle, so even an account editing most pages is never sorted whole.
    last = Window.partitionBy("user_id").orderBy(F.col("df").desc(), F.col("p_id").desc())
    suffix = (ordered.withColumn("r", F.row_number().over(last))
              .where(F.col("r") <= m - 1).select("user_id", "p_id"))
    prefix = ordered.select("user_id", "p_id").join(suffix, ["user_id", "p_id"], "left_anti")
    a, b = prefix.alias("a"), prefix.alias("b")
    candidates = (a.join(b, (F.col("a.p_id") == F.col("b.p_id"))
                         & (F.col("a.user_id") < F.col("b.user_id")))
                  .select(F.col("a.user_id").alias("a"), F.col("b.user_id").alias("b"))
                  .distinct())
    # Exact overlap: the pages of the user with fewer of them that the other also edited,
    # so an account editing most pages isn't listed again for everyone it met.
    for side in ("a", "b"):
        candidates = candidates.join(degree.select(F.col("user_id").alias(side), F.col("n_pages").alias(f"n_{side}")), side)
    a_fewer = F.col("n_a") <= F.col("n_b")
    few = candidates.select("a", "b", F.when(a_fewer, F.col("a")).otherwise(F.col("b")).alias("few"),
                            F.when(a_fewer, F.col("b")).otherwise(F.col("a")).alias("many"))
    shared = (few.join(edited.withColumnRenamed("user_id", "few"), "few")
              .join(edited.withColumnRenamed("user_id", "many"), ["many", "p_id"])
              .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    return shared.where(F.col("shared") >= m).select("a", "b", "shared")


def talk_article_activity(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                          dump: str = DUMP) -> DataFrame:
    """Each article beside its talk page: revisions and shared editors."""
    pages = unique_pages(_history(spark, base_dir, wiki, dump), "p_id", "p_namespace", "p_title",
                         F.col("p_revisions.r_contributor.r_contributor_id").alias("ids"))
    pages = pages.select("p_id", "p_namespace", "p_title",
                         F.size("ids").cast("long").alias("revisions"),
                         F.array_distinct(F.filter("ids", lambda x: x.isNotNull())).alias("editors"))
    articles = pages.where(F.col("p_namespace") == 0).select(
        F.col("p_id").alias("article_id"), F.concat(F.lit("Discussion:"), "p_title").alias("talk_title"),
        F.col("revisions").alias("article_revisions"), F.col("editors").alias("a_editors"))
    talks = pages.where(F.col("p_namespace") == 1)
    first_talk = talks.groupBy(F.col("p_title").alias("talk_title")).agg(F.min("p_id").alias("talk_id"))
    talk_data = talks.select(F.col("p_id").alias("talk_id"), F.col("revisions").alias("talk_revisions"),
                             F.col("editors").alias("t_editors"))
    return (articles.join(first_talk, "talk_title").join(talk_data, "talk_id")
            .select("article_id", "talk_id", "article_revisions", "talk_revisions",
                    F.size(F.array_intersect("a_editors", "t_editors")).cast("long").alias("shared_editors")))


def comment_search(spark: SparkSession, base_dir: str, phrase: str = "révocation",
                   wiki: str = WIKI, dump: str = DUMP) -> DataFrame:
    """Revisions whose edit summary contains ``phrase`` (case-insensitive)."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["r_id", "r_timestamp", "c", "r_comment"])
    return (revs.where(F.contains(F.lower("r_comment"), F.lower(F.lit(phrase))))
            .select("p_id", "r_id", "r_timestamp", *contributor_fields("c"), "r_comment"))


def contributor_retention(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                          dump: str = DUMP, horizon: int = 12) -> DataFrame:
    """Monthly cohorts of new registered contributors and how many stay active.

    Revisions whose timestamp names no month don't count.
    """
    revs = revisions(_history(spark, base_dir, wiki, dump), ["user_id", "r_timestamp"])
    active = (revs.where(F.col("user_id").isNotNull())
              .select("user_id", month("r_timestamp").alias("month"))
              .where(F.concat("month", F.lit("-01")).try_cast("date").isNotNull()).distinct())
    first = active.groupBy("user_id").agg(F.min("month").alias("cohort"))

    def month_start(c):
        return F.concat(c, F.lit("-01")).try_cast("date")

    offsets = (active.join(first, "user_id")
               .select("cohort", "user_id",
                       F.months_between(month_start(F.col("month")),
                                        month_start(F.col("cohort"))).cast("int").alias("m"))
               .where(F.col("m").between(0, horizon))
               .groupBy("cohort", "m").agg(F.count(F.lit(1)).alias("active")))
    sizes = first.groupBy("cohort").agg(F.count(F.lit(1)).alias("users"))
    grid = sizes.select("cohort", "users", F.explode(F.sequence(F.lit(0), F.lit(horizon))).alias("m"))
    return (grid.join(offsets, ["cohort", "m"], "left")
            .select("cohort", F.col("m").cast("int"), "users",
                    F.coalesce("active", F.lit(0).cast("long")).alias("active")))


def largest_edits(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                  k: int = 100) -> DataFrame:
    """The k revisions with the largest size change against the previous one."""
    pages = unique_pages(_history(spark, base_dir, wiki, dump), "p_id",
                         zipped_revisions(["r_id", "r_text_bytes", "c"], sort_by_r_id=True).alias("revs"))

    def delta(x, i):
        prev = F.element_at("revs", i)["r_text_bytes"]
        cur = x["r_text_bytes"]
        ok = (i > 0) & cur.isNotNull() & prev.isNotNull() & (cur != -911) & (prev != -911)
        return F.struct(x["r_id"].alias("r_id"), F.when(ok, cur - prev).alias("delta"),
                        x["c"].alias("c"))

    deltas = (pages.select("p_id", F.inline(F.transform("revs", delta)))
              .where(F.col("delta").isNotNull()))
    order = [F.abs("delta").desc(), F.col("r_id").asc()]
    top = deltas.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "p_id", "r_id",
                      "delta", *contributor_fields("c"))


def revision_gaps(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                  dump: str = DUMP) -> DataFrame:
    """Number, median and longest gap in seconds between consecutive revisions."""
    pages = unique_pages(_history(spark, base_dir, wiki, dump), "p_id",
                         zipped_revisions(["r_id", "r_timestamp"], sort_by_r_id=True).alias("revs"))
    secs = F.transform("revs", lambda x: F.unix_seconds(revision_time(x["r_timestamp"])))
    with_secs = pages.select("p_id", secs.alias("s")).where(F.size("s") >= 2)
    gaps = with_secs.select("p_id", F.sort_array(F.filter(
        # Not by place in s: Spark may compute all of s again for every element that asks for it.
        F.zip_with(F.slice("s", 2, F.size("s")), "s", lambda later, earlier: later - earlier),
        lambda g: g.isNotNull())).alias("g"))
    n = F.size("g")
    lower_mid = F.element_at("g", F.floor((n + 1) / 2).cast("int"))
    upper_mid = F.element_at("g", F.floor(n / 2).cast("int") + 1)
    return (gaps.where(n > 0)
            .select("p_id", n.cast("long").alias("gaps"),
                    ((lower_mid + upper_mid) / F.lit(2.0)).alias("median_gap"),
                    F.element_at("g", -1).alias("max_gap")))


def active_editors_per_month(spark: SparkSession, base_dir: str, wiki: str = WIKI,
                             dump: str = DUMP) -> DataFrame:
    """Editors per month and how many reached 5 and 100 revisions."""
    revs = revisions(_history(spark, base_dir, wiki, dump), ["r_timestamp", "c"])
    per_editor = (revs.select(month("r_timestamp").alias("month"), *contributor_fields("c"))
                  .groupBy("month", *KEY).agg(F.count(F.lit(1)).alias("n")))
    return (per_editor.groupBy("month")
            .agg(F.count(F.lit(1)).alias("editors"),
                 F.sum((F.col("n") >= 5).cast("long")).alias("active_5"),
                 F.sum((F.col("n") >= 100).cast("long")).alias("active_100"),
                 F.countDistinct("ip").alias("anonymous_ips")))


# Plain SQL (DuckDB dialect) for the jobs above with default
# parameters, written directly from the definitions over unnested rows.
_REVS = """
WITH p AS (SELECT DISTINCT ON (p_id) * FROM page_history
           WHERE wiki = 'qywiki' AND dump = '20260201'),
r AS (SELECT p_id, p_namespace, p_title, unnest(p_revisions) AS r FROM p),
v AS (SELECT p_id, p_namespace, p_title, r.r_id AS r_id, r.r_parent_id AS r_parent_id,
             r.r_timestamp AS ts, r.r_contributor.r_username AS name,
             r.r_contributor.r_contributor_id AS id, r.r_contributor.r_contributor_ip AS ip,
             r.r_comment AS r_comment, r.r_text.r_text_bytes AS bytes, r.r_sha1 AS sha1
      FROM r)
"""

CONTRIBUTOR_TOTALS_SQL = _REVS + """
SELECT name, id, ip, count(*) AS revisions, count(DISTINCT p_id) AS pages,
       min(ts) AS first_edit, max(ts) AS last_edit
FROM v GROUP BY name, id, ip
"""

PAGE_EDIT_STATS_SQL = _REVS + """
SELECT p.p_id, p.p_title, p.p_namespace, CAST(len(p.p_revisions) AS BIGINT) AS revisions,
       count(DISTINCT v.id) AS editors, count(v.ip) AS anonymous,
       min(v.ts) AS first_edit, max(v.ts) AS last_edit,
       max(CASE WHEN v.bytes <> -911 THEN v.bytes END) AS max_bytes
FROM p LEFT JOIN v ON v.p_id = p.p_id
GROUP BY p.p_id, p.p_title, p.p_namespace, len(p.p_revisions)
"""

EDITS_PER_MONTH_SQL = _REVS + """
SELECT substr(ts, 1, 7) AS month, p_namespace, count(*) AS revisions,
       count(DISTINCT (name, id, ip)) AS contributors, count(ip) AS anonymous
FROM v GROUP BY 1, 2
"""

NAMESPACE_SUMMARY_SQL = _REVS + """,
a AS (SELECT p_namespace, count(*) AS pages,
             count(*) FILTER (WHERE len(p_revisions) = 0) AS empty_pages,
             CAST(sum(len(p_revisions)) AS BIGINT) AS revisions
      FROM p GROUP BY 1),
b AS (SELECT p_namespace, count(DISTINCT (name, id, ip)) AS contributors FROM v GROUP BY 1)
SELECT a.p_namespace, a.pages, a.empty_pages, a.revisions,
       coalesce(b.contributors, 0) AS contributors
FROM a LEFT JOIN b ON a.p_namespace = b.p_namespace
"""

PAGE_CREATORS_SQL = _REVS + """,
f AS (SELECT p_namespace, name, id, ip,
             row_number() OVER (PARTITION BY p_id ORDER BY r_id) AS rn FROM v)
SELECT name, id, ip, count(*) AS created, count(*) FILTER (WHERE p_namespace = 0) AS articles
FROM f WHERE rn = 1 GROUP BY name, id, ip
"""

_REVERTS = _REVS + """,
o AS (SELECT *, row_number() OVER (PARTITION BY p_id ORDER BY r_id) AS pos FROM v),
o2 AS (SELECT *, lag(sha1) OVER (PARTITION BY p_id ORDER BY pos) AS prev_sha FROM o),
m AS (SELECT i.p_id, i.pos, max(j.pos) AS jpos
      FROM o2 i JOIN o j ON i.p_id = j.p_id AND j.sha1 = i.sha1 AND j.pos < i.pos - 1
      WHERE i.sha1 IS NOT NULL AND (i.prev_sha IS NULL OR i.prev_sha <> i.sha1)
      GROUP BY i.p_id, i.pos),
rv AS (SELECT m.p_id, i.r_id, j.r_id AS reverted_to, CAST(m.pos - 1 - m.jpos AS BIGINT) AS undone,
              i.name, i.id, i.ip, i.ts
       FROM m JOIN o j ON j.p_id = m.p_id AND j.pos = m.jpos
              JOIN o i ON i.p_id = m.p_id AND i.pos = m.pos)
"""

REVERT_DETECTION_SQL = _REVERTS + """
SELECT p_id, r_id, reverted_to, undone, name, id, ip FROM rv
"""

EDIT_WAR_DETECTION_SQL = _REVERTS + """
SELECT p_id, substr(ts, 1, 10) AS day, count(*) AS reverts,
       count(DISTINCT (name, id, ip)) AS reverters
FROM rv GROUP BY 1, 2
HAVING count(*) >= 3 AND count(DISTINCT (name, id, ip)) >= 2
"""

BOT_EDIT_SHARE_SQL = _REVS + """,
bots AS (SELECT DISTINCT ug_user FROM user_groups WHERE ug_group = 'bot'
         AND (ug_expiry IS NULL OR ug_expiry > TIMESTAMP '2026-02-01 00:00:00'))
SELECT p_namespace, count(*) AS revisions, count(b.ug_user) AS bot_revisions,
       CAST(count(b.ug_user) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS share
FROM v LEFT JOIN bots b ON v.id = b.ug_user GROUP BY 1
"""

TOP_PAGES_BY_REVISIONS_SQL = _REVS + """
SELECT CAST(row_number() OVER (ORDER BY len(p_revisions) DESC, p_id) AS INTEGER) AS rank,
       p_id, p_title, p_namespace, CAST(len(p_revisions) AS BIGINT) AS revisions
FROM p QUALIFY rank <= 100
"""

IP_RANGE_ACTIVITY_SQL = _REVS + r"""
SELECT CASE WHEN regexp_matches(ip, '^\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}$')
              THEN regexp_extract(ip, '^(\d+\.\d+\.\d+)\.', 1)
            WHEN contains(ip, ':') THEN array_to_string(string_split(upper(ip), ':')[1:4], ':')
            ELSE ip END AS prefix,
       count(*) AS revisions, count(DISTINCT ip) AS ips, count(DISTINCT p_id) AS pages
FROM v WHERE ip IS NOT NULL GROUP BY 1
"""

CONTRIBUTOR_TOP_PAGES_SQL = _REVS + """,
c AS (SELECT id AS user_id, p_id, count(*) AS revisions FROM v WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT user_id,
       CAST(row_number() OVER (PARTITION BY user_id ORDER BY revisions DESC, p_id) AS INTEGER) AS rank,
       p_id, revisions
FROM c QUALIFY rank <= 5
"""

LATEST_REVISION_PER_PAGE_SQL = """
WITH p AS (SELECT DISTINCT ON (wiki, dump, p_id) * FROM page_history),
r AS (SELECT wiki, dump, p_id, unnest(p_revisions) AS r FROM p)
SELECT wiki, dump, p_id, r.r_id AS r_id, r.r_timestamp AS r_timestamp,
       r.r_contributor.r_username AS name, r.r_contributor.r_contributor_id AS id,
       r.r_contributor.r_contributor_ip AS ip, r.r_text.r_text_bytes AS bytes
FROM r QUALIFY row_number() OVER (PARTITION BY wiki, dump, p_id ORDER BY r.r_id DESC) = 1
"""

PARENT_CHAIN_CHECK_SQL = """
WITH p AS (SELECT DISTINCT ON (wiki, dump, p_id) * FROM page_history),
r AS (SELECT wiki, dump, p_id, unnest(range(1, len(p_revisions) + 1)) AS pos,
             unnest(p_revisions) AS r FROM p),
e AS (SELECT wiki, dump, p_id, r.r_id AS r_id, r.r_parent_id AS r_parent_id,
             lag(r.r_id) OVER (PARTITION BY wiki, dump, p_id ORDER BY pos) AS expected FROM r)
SELECT wiki, dump, p_id, r_id, r_parent_id, expected,
       CASE WHEN r_parent_id = -911 THEN 'sentinel' ELSE 'mismatch' END AS reason
FROM e WHERE r_parent_id IS DISTINCT FROM expected
"""

EDIT_SESSIONS_SQL = _REVS + """,
t AS (SELECT id AS user_id, p_id, try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ') AS t
      FROM v WHERE id IS NOT NULL),
t2 AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch(t) - epoch(lag(t) OVER w) > 3600
                      THEN 1 ELSE 0 END AS st
       FROM t WHERE t IS NOT NULL WINDOW w AS (PARTITION BY user_id ORDER BY t)),
t3 AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS s_no
       FROM t2)
SELECT user_id, CAST(s_no AS INTEGER) AS session_no, min(t) AS start, max(t) AS "end",
       count(*) AS revisions, count(DISTINCT p_id) AS pages
FROM t3 GROUP BY user_id, s_no
"""

MONTHLY_CONTRIBUTOR_RANK_SQL = _REVS + """,
c AS (SELECT substr(ts, 1, 7) AS month, name, id, ip, count(*) AS revisions FROM v GROUP BY ALL)
SELECT month,
       CAST(row_number() OVER (PARTITION BY month ORDER BY revisions DESC, name NULLS LAST,
                               id NULLS LAST, ip NULLS LAST) AS INTEGER) AS rank,
       name, id, ip, revisions
FROM c QUALIFY rank <= 10
"""

CONTRIBUTOR_NAMESPACE_PROFILE_SQL = _REVS + """,
c AS (SELECT id AS user_id, p_namespace, count(*) AS revisions FROM v
      WHERE id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, p_namespace, revisions,
       CAST(revisions AS DOUBLE) / CAST(sum(revisions) OVER (PARTITION BY user_id) AS DOUBLE) AS share
FROM c
"""

CO_EDITOR_PAIRS_SQL = _REVS + """,
e AS (SELECT DISTINCT id AS user_id, p_id FROM v WHERE id IS NOT NULL)
SELECT x.user_id AS a, y.user_id AS b, count(*) AS shared
FROM e x JOIN e y ON x.p_id = y.p_id AND x.user_id < y.user_id
GROUP BY 1, 2 HAVING count(*) >= 5
"""

TALK_ARTICLE_ACTIVITY_SQL = _REVS + """,
ed AS (SELECT DISTINCT p_id, id FROM v WHERE id IS NOT NULL),
art AS (SELECT p_id, p_title, len(p_revisions) AS n FROM p WHERE p_namespace = 0),
talk AS (SELECT p_id, p_title, len(p_revisions) AS n FROM p WHERE p_namespace = 1),
pair AS (SELECT a.p_id AS article_id, min(t.p_id) AS talk_id
         FROM art a JOIN talk t ON t.p_title = 'Discussion:' || a.p_title GROUP BY a.p_id),
sh AS (SELECT pair.article_id, count(*) AS shared FROM pair
       JOIN ed x ON x.p_id = pair.article_id JOIN ed y ON y.p_id = pair.talk_id AND y.id = x.id
       GROUP BY 1)
SELECT pair.article_id, pair.talk_id, CAST(a.n AS BIGINT) AS article_revisions,
       CAST(t.n AS BIGINT) AS talk_revisions, coalesce(sh.shared, 0) AS shared_editors
FROM pair JOIN art a ON a.p_id = pair.article_id JOIN talk t ON t.p_id = pair.talk_id
LEFT JOIN sh ON sh.article_id = pair.article_id
"""

COMMENT_SEARCH_SQL = _REVS + """
SELECT p_id, r_id, ts AS r_timestamp, name, id, ip, r_comment FROM v
WHERE contains(lower(r_comment), lower('révocation'))
"""

CONTRIBUTOR_RETENTION_SQL = _REVS + """,
a AS (SELECT DISTINCT id AS user_id, substr(ts, 1, 7) AS month FROM v WHERE id IS NOT NULL),
f AS (SELECT user_id, min(month) AS cohort FROM a GROUP BY 1),
sz AS (SELECT cohort, count(*) AS users FROM f GROUP BY 1),
g AS (SELECT cohort, users, unnest(range(0, 13)) AS m FROM sz),
act AS (SELECT f.cohort, datediff('month', strptime(f.cohort || '-01', '%Y-%m-%d'),
                                  strptime(a.month || '-01', '%Y-%m-%d')) AS m, count(*) AS active
        FROM a JOIN f ON a.user_id = f.user_id GROUP BY 1, 2)
SELECT g.cohort, CAST(g.m AS INTEGER) AS m, g.users, coalesce(act.active, 0) AS active
FROM g LEFT JOIN act ON act.cohort = g.cohort AND act.m = g.m
"""

LARGEST_EDITS_SQL = _REVS + """,
o AS (SELECT *, lag(bytes) OVER (PARTITION BY p_id ORDER BY r_id) AS prev FROM v),
d AS (SELECT p_id, r_id, bytes - prev AS delta, name, id, ip FROM o
      WHERE bytes IS NOT NULL AND prev IS NOT NULL AND bytes <> -911 AND prev <> -911)
SELECT CAST(row_number() OVER (ORDER BY abs(delta) DESC, r_id) AS INTEGER) AS rank,
       p_id, r_id, delta, name, id, ip
FROM d QUALIFY rank <= 100
"""

REVISION_GAPS_SQL = _REVS + """,
o AS (SELECT p_id, r_id, epoch(try_strptime(ts, '%Y-%m-%dT%H:%M:%SZ')) AS s FROM v),
g AS (SELECT p_id, CAST(s - lag(s) OVER (PARTITION BY p_id ORDER BY r_id) AS BIGINT) AS gap FROM o)
SELECT p_id, count(gap) AS gaps, CAST(quantile_cont(gap, 0.5) AS DOUBLE) AS median_gap,
       max(gap) AS max_gap
FROM g WHERE gap IS NOT NULL GROUP BY p_id
"""

ACTIVE_EDITORS_PER_MONTH_SQL = _REVS + """,
c AS (SELECT substr(ts, 1, 7) AS month, name, id, ip, count(*) AS n FROM v GROUP BY ALL)
SELECT month, count(*) AS editors, count(*) FILTER (WHERE n >= 5) AS active_5,
       count(*) FILTER (WHERE n >= 100) AS active_100, count(DISTINCT ip) AS anonymous_ips
FROM c GROUP BY month
"""
