"""Personal data in texts: strict patterns first, then boosted trees.

Strict patterns with checks (digit counts, checksums, number ranges) find
e-mail addresses, IP addresses, card and phone numbers; these spans are always
kept.  Generators with high recall also propose looser spans, which may
overlap: numbers with other separators, phone numbers without the plus sign,
numbers next to each other, addresses with a spelled-out at sign.  Gradient-boosted trees score them by
format and context.

The trees learn from the corpus itself.  Strict finds are positive examples,
once as they are and once with their tell-tale mark taken away; proposals
that fail the strict checks are negative.  A part of the examples is held out
to set, for each kind, the lowest probability at which enough selected spans
are right.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from palimpsest.llm.storage import stored
from palimpsest.operators.sizing import checkpointed

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
# The trees are fitted on at most this many examples, drawn by hash.
MAX_EXAMPLES = 20_000
PIECE = 50_000  # described spans that a task holds at once

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"\+?\(?[0-9][ ()./0-9-]{5,}[0-9]")
_GROUP = re.compile(r"\+?\(?([0-9]+)")
_AT = re.compile(r" ?[\[(]at[\])] ?| @ ")
_NAME_END = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_SPELLED = re.compile(r"[A-Za-z0-9-]+(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]+)+")
_HINTS = (re.compile(r"(?i)\b(?:e-?mail|mail|contact|write)\b"), re.compile(r"(?i)\b(?:ip|host|server|login)\b"),
          re.compile(r"(?i)\b(?:card|visa|credit|payment)\b"), re.compile(r"(?i)\b(?:tel|phone|call|fax|mobile)\b"))


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all strict finds, in order.

    Each kind takes its leftmost matches one after another; a match that
    fails its check is dropped and the search goes on behind it.  Every step
    is linear in the length of the text.
    """
    out, end, at = [], 0, text.find("@")
    while at >= 0:
        name = text[end:at]
        start = end + len(name.rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        end = domain.end() if domain else at + 1
        if domain:
            out.append((start, EMAIL, end))
        at = text.find("@", end)
    if not _DIGIT.search(text):
        return out
    for chain in _DOTTED.finditer(text):
        if chain[0].count(".") >= 3:
            runs = list(_CHAIN_PART.finditer(text, *chain.span()))
            for i in range(0, len(runs) - 3, 4):
                if all(len(r[0].lstrip("0")) <= 3 and int(r[0][-3:]) <= 255 for r in runs[i:i + 4]):
                    out.append((runs[i].start(), IP, runs[i + 3].end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), CARD, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= sum(map(str.isdigit, m[0])) <= 15:
            out.append((m.start(), PHONE, m.end()))
    return sorted(out)


_CHAIN_PART = re.compile(r"[0-9]+")


def inner_spans(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """(start, kind, end) of possible numbers inside longer runs of digits and separators.

    They begin and end with a group of digits and touch no strict find.  No
    number has more than 19 digits, so every group ends at most 19 of them.
    """
    at = 0
    for run in _NUMBER.finditer(text):
        groups: list[tuple[int, str]] = []
        for g in _GROUP.finditer(text, *run.span()):
            while at < len(strict) and strict[at][2] <= g.start():
                at += 1
            if g.end(1) - g.start(1) > 19 or at < len(strict) and strict[at][0] < g.end():
                groups = []
                continue
            groups = [*groups[-18:], (g.start(), g[1])]
            digits = ""
            for n, (start, group) in enumerate(reversed(groups), 1):
                digits = group + digits
                if len(digits) > 19:
                    break
                if (start, g.end()) == run.span():
                    continue
                if n == 4 and all(len(d) <= 3 and int(d) <= 255 for _, d in groups[-4:]):
                    yield start, IP, g.end()
                if len(digits) >= 13 and luhn(digits):
                    yield start, CARD, g.end()
                if 7 <= len(digits) <= 15:
                    yield start, PHONE, g.end()


def loose_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of addresses and whole runs that might be personal data."""
    out = []
    for m in _AT.finditer(text):
        name = _NAME_END.search(text[max(0, m.start() - 64):m.start()])
        domain = _SPELLED.match(text, m.end())
        if name and domain:
            out.append((m.start() - len(name[0]), EMAIL, domain.end()))
    if _DIGIT.search(text):
        for m in _NUMBER.finditer(text):
            digits = sum(map(str.isdigit, m[0]))
            out += [(m.start(), kind, m.end()) for kind, low, high in ((IP, 4, 12), (CARD, 13, 19), (PHONE, 7, 15))
                    if low <= digits <= high and (kind != IP or len(re.findall("[0-9]+", m[0])) == 4)]
    return out


@lru_cache(1000)
def _hints(before: str) -> tuple[float, ...]:
    return tuple(float(bool(h.search(before))) for h in _HINTS)


def features(kind: int, span: str, before: str, after: str) -> list[float]:
    """Format of the span and its context, as numbers."""
    runs = re.findall("[0-9]+", span)
    digits = "".join(runs)
    marks = re.sub("[0-9A-Za-z]", "", span)
    return [*(float(kind == k) for k in range(4)), len(span), len(digits), len(runs),
            max(map(len, runs), default=0), min(map(len, runs), default=0), len(runs[0]) if runs else 0,
            len(runs[-1]) if runs else 0, marks.count("."), marks.count("-"), marks.count(" "), marks.count("("),
            float(len(digits) >= 13 and luhn(digits)), float(all(len(r) <= 3 and int(r) <= 255 for r in runs)),
            float(not before or before[-1].isspace()), float(not after or after[0] in " \n\t,.;:)!?"),
            *_hints(before)]


_EXAMPLE = pa.struct({"at": pa.int32(), "label": pa.float64(), "kind": pa.int32(), "features": pa.list_(pa.float64())})
_FOUND = pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32()})
_PROPOSED = pa.struct({"start": pa.int32(), "kind": pa.int32(), "end": pa.int32(), "features": pa.list_(pa.float64())})


def scan_text(text: str) -> tuple[list[tuple[int, int, int]], Iterator[tuple[dict | None, dict | None]]]:
    """Strict finds, and one by one (proposal, example to learn from), either may be None.

    Proposals overlap no strict find.  A list of numbers can have millions of them.
    """
    strict = strict_spans(text)
    return strict, _described(text, strict)


def _described(text: str, strict: list[tuple[int, int, int]]) -> Iterator[tuple[dict | None, dict | None]]:
    # Lists of numbers repeat a few formats; each is kept once.
    formats: dict[tuple, tuple] = {}

    def describe(kind, start, end, span=None):
        known = tuple(features(kind, span or text[start:end], text[max(0, start - 30):start], text[end:end + 1]))
        if len(formats) >= PIECE:
            formats.clear()
        return formats.setdefault(known, known)

    for start, kind, end in strict:
        bare = {EMAIL: lambda s: s.replace("@", " [at] "), PHONE: lambda s: s[1:],
                CARD: lambda s: re.sub("[ -]", ".", s), IP: lambda s: s}[kind](text[start:end])
        for s in (text[start:end], bare):
            yield None, {"at": start, "label": 1.0, "kind": kind, "features": describe(kind, start, end, s)}
    ends = list(accumulate((end for _, _, end in strict), max))
    spans = chain(((s, False) for s in loose_spans(text)), ((s, True) for s in inner_spans(text, strict)))
    for (start, kind, end), inner in spans:
        near = strict[bisect_right(ends, start):bisect_left(strict, (end,))]
        known = describe(kind, start, end)
        example = {"at": start, "label": 0.0, "kind": kind, "features": known}
        if not any(s < end and start < e for s, _, e in near):
            # Lists of numbers are full of spans with as many digits as a phone number.
            listed = inner and text[start] not in "+("
            valid = (kind == PHONE and 10 <= known[5] <= 15 and known[6] >= 3 and not listed
                     or kind == CARD and known[5] >= 14 and luhn(re.sub("[^0-9]", "", text[start:end])))
            yield ({"start": start, "kind": kind, "end": end, "features": known},
                   example if kind != EMAIL and not valid else None)
        elif not any(k == kind and s < end and start < e for s, k, e in near):
            yield None, example


def _scanned(batch: pa.RecordBatch, found: list[tuple]) -> pa.RecordBatch:
    places, strict, proposed, examples = zip(*found)
    strict = [s and [dict(zip(("start", "kind", "end"), x)) for x in s] for s in strict]
    ids = batch.select(["row", "doc_id"]).take(pa.array(places, pa.int64()))
    return pa.RecordBatch.from_arrays(
        [*ids.columns, pa.array(strict, pa.list_(_FOUND)), pa.array(proposed, pa.list_(_PROPOSED)),
         pa.array(examples, pa.list_(_EXAMPLE))], ["row", "doc_id", "strict", "proposed", "examples"])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scans of the texts.  One with very many spans takes several rows; ``strict`` is null after its first."""
    for batch in batches:
        found, size = [], 0
        for place, text in enumerate(batch["text"]):
            strict, spans = scan_text(text.as_py() or "")
            found.append((place, strict, [], []))
            for proposal, example in spans:
                if size >= PIECE:
                    yield _scanned(batch, found)
                    found, size = [(place, None, [], [])], 0
                if proposal:
                    found[-1][2].append(proposal)
                if example:
                    found[-1][3].append(example)
                size += 1
        if found:
            yield _scanned(batch, found)


def _score(model, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows.withColumn("features", array_to_vector("features")))
    return scored.withColumn("p", vector_to_array("probability")[1])


def fit(examples: DataFrame, min_precision: float = 0.99, seed: int = 3):
    """(model, cutoffs by kind) from rows of (label, kind, features)
    and columns that tell them apart.

    A fifth of all examples, drawn by hash, sets the cutoffs; the trees are
    fitted on a bounded part of the others.  (None, {}) where these have only one label.
    """
    examples = examples.withColumn("draw", F.xxhash64(F.lit(seed), *examples.columns))
    held = F.pmod("draw", F.lit(5)) == 0
    drawn = checkpointed(examples.where(~held).orderBy("draw", "label").limit(MAX_EXAMPLES))
    if drawn.select("label").distinct().count() < 2:
        return None, {}
    model = GBTClassifier(maxIter=12, maxDepth=3, stepSize=0.3, seed=seed).fit(
        drawn.withColumn("features", array_to_vector("features")).coalesce(1))
    scored = (_score(model, examples.where(held)).groupBy("kind", "p")
              .agg(F.sum("label").alias("right"), F.count("*").alias("n")))
    down = Window.partitionBy("kind").orderBy(F.desc("p"))
    cutoffs = (scored.select("kind", "p", (F.sum("right").over(down) / F.sum("n").over(down)).alias("right"))
               .where(F.col("right") >= min_precision).groupBy("kind").agg(F.min("p").alias("p")).collect())
    return model, {r["kind"]: max(0.5, r["p"]) for r in cutoffs}


def apart(found: list) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the spans that overlap no earlier one of ``found``, in order."""
    kept: list[tuple[int, int, int]] = []
    for s in found:
        i = bisect_left(kept, (s["start"],))
        if (i == 0 or kept[i - 1][2] <= s["start"]) and (i == len(kept) or s["end"] <= kept[i][0]):
            kept.insert(i, (s["start"], s["kind"], s["end"]))
    return kept


def find(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, strict, spans) of every row of ``docs``.

    Both are arrays of (start, kind, end) in order, in code points, end
    exclusive; ``kind`` counts from 0 in ``KINDS``.  ``spans`` holds the
    strict ones and those that the trees add.  A null text has none.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col(text).alias("text"))
    span = "array<struct<start:int,kind:int,end:int>>"
    kind = docs.schema["doc_id"].dataType.simpleString()
    scans = stored(docs.mapInArrow(_scan, f"""row long, doc_id {kind}, strict {span},
        proposed array<struct<start:int,kind:int,end:int,features:array<double>>>,
        examples array<struct<at:int,label:double,kind:int,features:array<double>>>"""), "personal_data")
    texts = scans.where(F.col("strict").isNotNull())
    model, cutoffs = fit(scans.select("doc_id", F.inline("examples")))
    if not cutoffs:
        return texts.select("doc_id", "strict", F.col("strict").alias("spans"))
    enough = F.lit(False)
    for k, p in cutoffs.items():
        enough = enough | ((F.col("kind") == k) & (F.col("p") >= p))
    # Of added spans that overlap, the likeliest stays, and the longest of equally likely ones.
    likeliest = F.struct("p", (F.col("end") - F.col("start")).alias("size"), "start", "kind", "end")
    added = (_score(model, scans.select("row", F.inline("proposed"))).where(enough).groupBy("row")
             .agg(F.sort_array(F.collect_list(likeliest), asc=False).alias("found"))
             .select("row", F.udf(apart, span, useArrow=False)("found").alias("added")))
    return texts.join(added, "row", "left").select(
        "doc_id", "strict", F.when(F.col("added").isNull(), F.col("strict"))
        .otherwise(F.sort_array(F.concat("strict", "added"))).alias("spans"))


def written(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
