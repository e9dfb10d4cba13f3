"""Quality rules with cutoffs whose false rejections are bounded.

Every document gets a few signals (symbols per word, share of repeated
lines, share of repeated words, word length); a high value means a worse
text.  For each language and signal the cutoff comes from labelled
documents: a cutoff may be used only if an exact binomial test shows that it
rejects at most a stated share of the good documents of that language.

The tests hold together: each signal gets an equal part of the allowed share,
the error probability is divided by the number of languages and signals
(Bonferroni), and the cutoffs of one signal are tested from the mildest to
the strictest, stopping at the first that fails (fixed sequence).  Among the
cutoffs that pass, the one that parts good from bad documents best is taken.
A language with too few labels gets no cutoff, and only the fixed rules apply.

All of it is built from Spark SQL functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.llm.storage import stored
from palimpsest.operators.sizing import broadcast_if_small, checkpointed

SPACE = r"[\x20\x09-\x0D]"
# Cutoffs of each signal, from the mildest to the strictest: a document
# above the cutoff is rejected.
CUTOFFS = {
    "symbol_ratio": (2.0, 1.0, 0.5, 0.3, 0.2, 0.1),
    "dup_line_ratio": (0.9, 0.8, 0.7, 0.6, 0.5, 0.4),
    "repeat_ratio": (0.5, 0.45, 0.4, 0.35, 0.3, 0.25, 0.2),
    "mean_word_chars": (20.0, 15.0, 12.0, 10.0, 9.0, 8.0, 7.0),
}
ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
         "base_failed", *CUTOFFS)


def _bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice.

    Windows are compared by a 64-bit hash within one document.
    """
    def covered(pairs: Column) -> Column:
        same = lambda e, i: F.get(pairs, i)["h"] == e["h"]
        found = F.filter(pairs, lambda e, i: F.coalesce(same(e, i - 1), F.lit(False))
                         | F.coalesce(same(e, i + 1), F.lit(False)))
        spots = F.flatten(F.transform(found, lambda e: F.array(e["i"], e["i"] + 1, e["i"] + 2)))
        return F.size(F.array_distinct(spots))

    def count(hashes: Column) -> Column:
        pairs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            _bind(pairs, covered))

    hashes = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(
        F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)))
    return F.when(F.size(words) < 3, 0).otherwise(_bind(hashes, count))


def with_signals(docs: DataFrame, text: str = "text", min_words: int = 50,
                 max_repeat_percent: int = 50) -> DataFrame:
    """``docs`` with the counts, the fixed rules' verdict and the signals.

    A null or empty text has no words and fails the fixed rules.  Columns of
    ``docs`` named like an added one are replaced.
    """
    docs = docs.drop(*[c for c in ADDED if c != text])
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    out = (docs.withColumn("_words", F.filter(F.split(body, SPACE + "+"), lambda w: w != ""))
           .withColumn("_lines", lines)
           .withColumn("_joined", F.array_join("_words", "")))
    n = F.size("_words")
    plain = F.regexp_replace("_joined", r"[#*$%&|<>]+", "")
    out = out.select(
        *docs.columns, n.cast("long").alias("n_words"),
        F.char_length("_joined").cast("long").alias("word_chars"),
        (F.octet_length("_joined") - F.octet_length(plain)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeat_words(F.col("_words")).cast("long").alias("n_repeat_words"),
        F.size("_lines").alias("_n_lines"))
    per_word = lambda c: F.coalesce(F.try_divide(F.col(c), F.col("n_words")), F.lit(0.0))
    return out.withColumns({
        "base_failed": (F.col("n_words") < min_words)
        | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")),
        "symbol_ratio": per_word("n_symbols"),
        "dup_line_ratio": F.coalesce(F.try_divide(F.col("n_dup_lines"), F.col("_n_lines")), F.lit(0.0)),
        "repeat_ratio": per_word("n_repeat_words"),
        "mean_word_chars": per_word("word_chars")}).drop("_n_lines")


def _log_factorial(x: Column) -> Column:
    x = x.cast("double")
    series = (x * F.ln(x) - x + F.ln(2 * math.pi * x) / 2 + 1 / (12 * x)
              - 1 / (360 * x * x * x) + 1 / (1260 * F.pow(x, F.lit(5.0))))
    return F.when(x <= 20, F.ln(F.factorial(F.least(x, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p), exact to double precision for k <= np.

    Terms further below k than ten standard deviations add nothing.
    """
    reach = F.ceil(10 * F.sqrt(n * p * (1 - p)) + 60)
    term = lambda i: F.exp(_log_factorial(n) - _log_factorial(i) - _log_factorial(n - i)
                           + i * math.log(p) + (n - i) * math.log1p(-p))
    return F.aggregate(F.sequence(F.greatest(F.lit(0).cast("long"), k - reach), k),
                       F.lit(0.0), lambda total, i: total + term(i))


def certified_cutoffs(labelled: DataFrame, stratum: str = "lang", max_false: float = 0.05,
                      error: float = 0.05) -> DataFrame:
    """(stratum, one cutoff per signal) from labelled documents with signals.

    ``labelled`` has a column ``good`` (boolean; rows where it is null are
    left out).  A null cutoff means that none passed.
    """
    rows = labelled.where(F.col("good").isNotNull() & ~F.col("base_failed"))
    tried = [F.struct(F.lit(name).alias("signal"), F.lit(i).alias("step"), F.lit(c).alias("cutoff"),
                      (F.col(name) > c).alias("hit"))
             for name, cuts in CUTOFFS.items() for i, c in enumerate(cuts)]
    counts = checkpointed(rows.select(F.col(stratum).alias("stratum"), "good", F.inline(F.array(*tried)))
              .groupBy("stratum", "signal", "step", "cutoff")
              .agg(F.count_if("good").alias("n"), F.count_if(F.col("good") & F.col("hit")).alias("k"),
                   F.count_if(~F.col("good")).alias("bad"),
                   F.count_if(~F.col("good") & F.col("hit")).alias("caught")))
    strata = max(1, counts.select("stratum").distinct().count())
    share = max_false / len(CUTOFFS)
    passes = (F.col("k") <= F.col("n") * share) & (
        binomial_tail(F.col("k"), F.col("n"), share) <= error / (len(CUTOFFS) * strata))
    order = Window.partitionBy("stratum", "signal").orderBy("step")
    gain = F.col("caught") / F.greatest("bad", F.lit(1)) - F.col("k") / F.greatest("n", F.lit(1))
    return (counts.withColumn("ok", F.min(passes).over(order))
            .where("ok").withColumn("gain", gain).where("gain > 0")
            .groupBy("stratum").pivot("signal", list(CUTOFFS))
            .agg(F.max(F.struct("gain", -F.col("step"), "cutoff"))["cutoff"])
            .select("stratum", *[F.col(c).alias(f"max_{c}") for c in CUTOFFS]))


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` with counts, signals and ``kept``.

    ``labels`` has doc_id and quality (1 good, 0 bad).  A document without a
    label, id or language is judged like any other; documents without a
    language form one stratum.  Repeated rows are judged alike.  For the cutoffs a
    labelled doc_id counts once, and so do copies of one text.
    """
    scored = stored(with_signals(docs), "quality")
    known = labels.groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    row = F.struct(F.xxhash64("text").alias("copy"), F.col(stratum), "base_failed", *CUTOFFS)
    labelled = (scored.select("doc_id", row.alias("row")).join(known, "doc_id")
                .groupBy("doc_id").agg(F.min("row").alias("row"), F.min("good").alias("good"))
                .groupBy("row").agg(F.min("good").alias("good")).select("row.*", "good"))
    cutoffs = certified_cutoffs(labelled, stratum)
    above = F.lit(False)
    for name in CUTOFFS:
        above = above | F.coalesce(F.col(name) > F.col(f"max_{name}"), F.lit(False))
    return (scored.join(broadcast_if_small(cutoffs), F.col(stratum).eqNullSafe(F.col("stratum")), "left")
            .withColumn("kept", ~F.col("base_failed") & ~above)
            .select(*scored.columns, "kept"))
