"""Suggestions from the link graph: related pages, and pages that red links may mean.

Defaults: wiki ``qywiki``, dump ``20260201``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from palimpsest.functions.text import normalized
from palimpsest.functions.titles import page_key_title
from palimpsest.operators.links import distinct_pages, resolve, resolved_edges
from palimpsest.operators.sizing import checkpointed
from palimpsest.sources import tables

WIKI, DUMP = "qywiki", "20260201"
PLACE_BITS = 16  # for a place in a title
BLOCK = 512  # links of one source that a task pairs with each other


def with_last_item(members: DataFrame, at_least: int) -> DataFrame:
    """``members`` that can lead to each other, with what is known of their owner.

    Two owners with two items in common also meet at one that is the largest of
    neither, so each owner's largest item (the one with most owners) is left out,
    unless one common item is enough.  It is kept as ``last``; ``seen`` has a bit for
    each of the owner's items, so that most others can be ruled out in place.
    """
    place = F.struct("n", "item")
    sized = members.join(members.groupBy("item").agg(F.count("*").alias("n")), "item")
    owners = sized.groupBy("owner").agg(F.max(place).alias("last"), F.bit_or(_bit("item")).alias("seen"))
    if at_least < 2:
        return sized.join(owners.withColumn("last", F.when(F.lit(False), F.col("last"))), "owner")
    return sized.join(owners, "owner").where(place < F.col("last"))


def _bit(item) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(item), F.lit(64)).cast("int"))


def shared_items(members: DataFrame, at_least: int) -> DataFrame:
    """(a, b, shared): owners a < b that have ``at_least`` items in common.

    ``members`` has distinct (item, owner) rows.  The owners of an item are
    dealt into blocks of about 512, and each two blocks meet under a key of their
    own, so an item that everybody has is spread over many tasks.  Pairs are
    counted before they are shuffled.  They don't meet at the largest item of
    either (see :func:`with_last_item`), where most pairs have nothing else in
    common; only the smaller of these two can be common without being counted, and
    it is looked up.
    """
    dealt = (with_last_item(members, at_least).withColumn("blocks", F.ceil(F.col("n") / BLOCK))
             .select("item", F.pmod(F.xxhash64("owner"), "blocks").alias("own"), "blocks",
                     F.struct("last", "owner", "seen").alias("member")))
    last = F.col("blocks") - 1
    left = dealt.select("item", F.col("member").alias("x"), F.col("own").alias("i"),
                        F.explode(F.sequence("own", last)).alias("j"))
    right = dealt.select("item", F.col("member").alias("y"), F.col("own").alias("j"),
                         F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("i"))
    # Within a block each pair would come twice; across two blocks it comes once, in either order.
    once = (F.col("i") != F.col("j")) | (F.col("x.owner") < F.col("y.owner"))
    pairs = (left.join(right, ["item", "i", "j"]).where(once)
             .select(F.least("x.owner", "y.owner").alias("a"), F.greatest("x.owner", "y.owner").alias("b"),
                     F.least("x", "y").alias("x"), F.greatest("x", "y").alias("y")))
    maybe = F.col("y.seen").bitwiseAND(_bit("x.last.item")) != 0
    counted = (pairs.select("a", "b", F.col("y.owner").alias("owner"), F.when(maybe, F.col("x.last.item")).alias("item"))
               .groupBy("a", "b", "owner", "item").agg(F.count("*").alias("shared"))
               .where(F.col("shared") + F.col("item").isNotNull().cast("int") >= at_least))
    return (counted.join(members.select("item", "owner", F.lit(1).alias("more")), ["item", "owner"], "left")
            .select("a", "b", (F.col("shared") + F.coalesce("more", F.lit(0))).alias("shared"))
            .where(F.col("shared") >= at_least))


def related_pages(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                  at_least: int = 2, k: int = 10) -> DataFrame:
    """The ``k`` pages most related to each page, by the pages that link to both.

    Two pages are related when ``at_least`` pages link to both; similarity is the
    share of these among the pages that link to either.  Pages linked from
    everywhere count like any other.  The work grows with the square of the links
    on a page, without those to pages that no page with more links links to.
    """
    _, edges = resolved_edges(tables.history(spark, base_dir, wiki, dump), tables.links(spark, base_dir, wiki, dump))
    edges = checkpointed(edges)
    pairs = shared_items(edges.select(F.col("src").alias("item"), F.col("dst").alias("owner")), at_least)
    linked = edges.groupBy("dst").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        pairs = pairs.join(linked.select(F.col("dst").alias(side), F.col("n").alias(f"n_{side}")), side)
    similar = pairs.withColumn("similarity", F.col("shared") / (F.col("n_a") + F.col("n_b") - F.col("shared")))
    both = F.explode(F.array(F.struct(F.col("a").alias("p_id"), F.col("b").alias("related_id")),
                             F.struct(F.col("b").alias("p_id"), F.col("a").alias("related_id")))).alias("pair")
    best = Window.partitionBy("p_id").orderBy(F.desc("similarity"), "related_id")
    return (similar.select(both, "shared", "similarity").select("pair.*", "shared", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("p_id", "rank", "related_id", "shared", "similarity"))


def remainders(text: str, most: int) -> set[str]:
    """``text`` with up to ``most`` characters left out.

    Two strings within ``most`` insertions, deletions and replacements of each
    other have at least one remainder in common.  This is for single strings,
    :func:`shortened` does the same for a table.
    """
    found = shorter = {text}
    for _ in range(most):
        shorter = {t[:i] + t[i + 1:] for t in shorter for i in range(len(t))}
        found = found | shorter
    return found


def shortened(titles: DataFrame, text: str, most: int) -> DataFrame:
    """``titles`` with each of the :func:`remainders` of column ``text``, and where characters are missing.

    ``text`` becomes the remainder.  ``cuts`` holds the places in it that lack a
    character, for :func:`distance_at`.  All is done row by row, without a shuffle.
    """
    rows = titles.withColumns({"cuts": F.lit(0).cast("long"), "_at": F.lit(1)})
    for _ in range(most):
        # Characters go from left to right; the place after the last one stands for none.
        size = F.length(text)
        rows = rows.withColumn("_at", F.explode(F.sequence("_at", size + 1)))
        rows = rows.withColumn("cuts", F.when(F.col("_at") > size, F.col("cuts")).otherwise(F.shiftleft("cuts", PLACE_BITS) + F.col("_at")))
        rows = rows.withColumn(text, F.concat(F.substring(text, F.lit(1), F.col("_at") - 1),
                                              F.substring(text, F.col("_at") + 1, size)))
    return rows.drop("_at")


def distance_at(cuts: str, others: str, most: int) -> Column:
    """The edits between two titles with the same remainder, which lack characters at ``cuts`` and ``others``.

    A character missing from both in the same place is replaced, any other inserted or deleted.
    """
    def places(packed):
        found = [F.shiftright(packed, PLACE_BITS * i).bitwiseAND(2 ** PLACE_BITS - 1) for i in range(most)]
        # Several in one place are told apart by their number.
        return [p * most + sum(((q == p).cast("int") for q in found[:i]), F.lit(0)) for i, p in enumerate(found)]

    one, other = places(cuts), places(others)
    missing = [sum(((p >= most).cast("int") for p in side), F.lit(0)) for side in (one, other)]
    return missing[0] + missing[1] - sum((((p == q) & (p >= most)).cast("int") for p in one for q in other), F.lit(0))


def redirect_suggestions(spark: SparkSession, base_dir: str, wiki: str = WIKI, dump: str = DUMP,
                         distance: int = 2) -> DataFrame:
    """For each missing page that pages link to, the page with nearly the same title.

    Titles are compared without case, accents and punctuation; up to
    ``distance`` characters may be inserted, deleted or replaced.  The nearest page of the
    namespace is taken, the smallest p_id of equally near ones.  Titles meet at
    the :func:`remainders` they share.  Characters missing in the same place of both
    are replaced, others inserted or deleted, so the places give the distance where
    the titles meet.  Only the best page so far moves on from there, so what is
    shuffled grows with the titles, not with the pairs of similar ones.
    """
    pages = distinct_pages(tables.history(spark, base_dir, wiki, dump))
    links = tables.links(spark, base_dir, wiki, dump).select("pl_from", "pl_namespace", "pl_title").distinct()
    sources = pages.select(F.col("p_id").alias("pl_from")).distinct()
    red = (resolve(links, pages).where(F.col("target_id").isNull()).join(sources, "pl_from", "left_semi")
           .groupBy("pl_namespace", "title").agg(F.count_distinct("pl_from").alias("linking")))
    red = checkpointed(red.withColumn("norm", normalized("title")).withColumn("red", F.monotonically_increasing_id()))
    named = (pages.withColumn("norm", normalized(page_key_title("p_namespace", "p_title")))
             .groupBy(F.col("p_namespace").alias("pl_namespace"), F.col("norm").alias("target"))
             .agg(F.min(F.struct(F.col("p_id").alias("id"), F.col("p_title").alias("title"))).alias("page")))
    named = checkpointed(named)

    def index(titles, text, *kept):
        return shortened(titles, text, distance).select(F.xxhash64("pl_namespace", text).alias("rest"), *kept)

    targets = index(named.select("pl_namespace", "target", F.col("page.id").alias("id")), "target",
                    "id", F.col("cuts").alias("others"))
    near = (index(red, "norm", "red", "cuts").join(targets, "rest")
            .select("red", distance_at("cuts", "others", distance).alias("distance"), "id")
            .where(F.col("distance") <= distance)
            .groupBy("red").agg(F.min(F.struct("distance", "id")).alias("best")).select("red", "best.*"))
    return (red.join(near, "red")
            .join(named.withColumn("id", F.col("page.id")), ["pl_namespace", "id"])
            .where(F.levenshtein("norm", "target") == F.col("distance"))
            .groupBy("pl_namespace", "title", "linking", F.col("id").alias("target_id"), "distance")
            .agg(F.min("page.title").alias("target_title"))
            .select("pl_namespace", "title", "linking", "target_id", "target_title", "distance"))
