"""Scan for secrets: known formats, and strings that pass for random.

Three patterns find assignments, access keys and hexadecimal keys. Beyond them,
every long run of key characters that mixes letters and digits is tested for
randomness in the encoding it seems to use: chi-squared for an even
alphabet and for the share of capitals or digits, runs of digits, and
correlation between neighbours. A string
is dismissed as ordinary when the tests reject randomness. Long strings give
the tests more power than short ones, so false dismissals are controlled within
each class of length (Benjamini-Hochberg over all candidates of the corpus).

Defined results: null text counts as empty and has no span. Repeated rows and
null ids are scanned like all others.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.llm.common import let, stage_rows

ASSIGN = (
    r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
# Kind, pattern, its group to measure, and the least length of that group.
FORMATS = (("assign", ASSIGN, 2, 6), ("access", r"AKIA[A-Z0-9]+", 0, 20), ("hex", r"[0-9a-f]{24,}", 0, 24))
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"

# Symbols in order, by the encoding they belong to: digits, capitals, small letters, signs.
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
ENCODINGS = (
    (r"^[0-9a-f]+$", DIGITS + "abcdef"),
    (r"^[0-9A-F]+$", DIGITS + "ABCDEF"),
    (r"^[A-Z2-7]+=*$", "234567" + UPPER),
    (r"^[0-9a-z]+$", DIGITS + LOWER),
    (r"^[0-9A-Z]+$", DIGITS + UPPER),
    (r"^[0-9A-Za-z]+$", DIGITS + UPPER + LOWER),
    (r"^[0-9A-Za-z+/]+=*$", DIGITS + UPPER + LOWER + "+/"),
    (r"^[0-9A-Za-z_-]+=*$", DIGITS + UPPER + LOWER + "-_"),
)
ANY = DIGITS + UPPER + LOWER + "+/-_"
BLOCK = 128  # values that a running total adds up together


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """Running total of an array of numbers under ``add``, such as a sum or maximum.

    Totals grow within blocks and over the blocks, so long arrays are not
    copied for every value.
    """

    def totals(xs: Column) -> Column:
        grow = lambda done, x: F.concat(done, F.array(F.when(F.size(done) == 0, x).otherwise(add(F.element_at(done, F.size(done)), x))))
        return F.aggregate(xs, F.array().cast("array<int>"), grow)

    starts = F.sequence(F.lit(1), F.greatest(F.size(values), F.lit(1)), F.lit(BLOCK))
    blocks = F.transform(starts, lambda i: totals(F.slice(values, i, BLOCK)))

    def joined(parts: Column) -> Column:
        before = totals(F.transform(parts, lambda part: F.element_at(part, -1)))
        shift = lambda b: F.transform(parts, lambda part, i: F.when(i == 0, part).otherwise(F.transform(part, lambda x: add(x, F.get(b, i - 1)))))
        return F.flatten(let(before, shift))

    return F.when(F.size(values) == 0, F.array().cast("array<int>")).otherwise(let(blocks, joined))


def spans_of(text: Column, pattern: str) -> Column:
    """Structs of start, end (code points) and the match, left to right."""
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def place(found: Column) -> Column:
        steps = lambda gaps: F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda f, g: F.length(g) + F.length(f))
        ends = let(F.split(text, pattern, -1), lambda gaps: let(steps(gaps), lambda s: running(s, lambda a, b: a + b)))
        span = lambda f, end: F.struct((end - F.length(f)).alias("start"), end.alias("end"), f.alias("found"))
        return F.when(F.size(found) == 0, none).otherwise(F.zip_with(found, ends, span))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def apart(spans: Column, known: Column) -> Column:
    """Those of ``spans``, none of which overlap each other, that touch no ``known`` one.

    In order of their starts, a span is touched by a known one before it that
    ends later than it starts, or by the very next one if that starts inside it.
    """
    entry = lambda s, found: F.struct(s["start"].alias("start"), s["end"].alias("end"), found.alias("found"))
    mixed = F.sort_array(F.concat(F.transform(known, lambda s: entry(s, F.lit(None).cast("string"))), F.transform(spans, lambda s: entry(s, s["found"]))))

    def free(all_spans: Column) -> Column:
        reach = running(F.transform(all_spans, lambda s: F.when(s["found"].isNull(), s["end"]).otherwise(0)), F.greatest)
        follows = F.slice(all_spans, 2, F.size(all_spans))
        near = F.zip_with(all_spans, follows, lambda s, after: F.struct(s.alias("span"), after["start"].alias("next")))
        rows = F.zip_with(near, reach, lambda s, r: F.struct(s["span"].alias("span"), (r <= s["span"]["start"]).alias("before"), (F.coalesce(s["next"], s["span"]["end"]) >= s["span"]["end"]).alias("after")))
        return F.transform(F.filter(rows, lambda r: r["span"]["found"].isNotNull() & r["before"] & r["after"]), lambda r: r["span"])

    return F.when((F.size(known) == 0) | (F.size(spans) == 0), spans).otherwise(let(mixed, free))


def known_formats(text: Column) -> Column:
    """Spans of the three formats as structs of start, order and end."""

    def of_kind(order: int, pattern: str, group: int, least: int) -> Column:
        measured = lambda s: F.length(F.regexp_extract(s["found"], pattern, group) if group else s["found"]) >= least
        place = lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("kind"), s["end"].alias("end"))
        return F.transform(F.filter(spans_of(text, pattern), measured), place)

    return F.sort_array(F.concat(*[of_kind(order, *rule[1:]) for order, rule in enumerate(FORMATS)]))


def _upper_tail(z: Column) -> Column:
    """Chance of a standard normal value over ``z``, to about 0.0002."""
    bounded = F.greatest(F.lit(-8.0), F.least(F.lit(8.0), z))
    return 1 / (1 + F.exp(1.5976 * bounded + 0.07056 * F.pow(bounded, F.lit(3))))


def randomness(token: Column) -> Column:
    """Chance that a random string of the token's encoding looks less random."""
    alphabet = F.coalesce(*[F.when(token.rlike(p), F.lit(a)) for p, a in ENCODINGS], F.lit(ANY))

    def tests(x: Column, k: Column) -> Column:
        n = F.size(x).cast("double")
        ordered = lambda s: F.aggregate(
            s, F.struct(F.lit(-1).alias("last"), F.lit(0).alias("run"), F.lit(0.0).alias("squares")),
            lambda a, v: let(
                F.when(v == a["last"], a["run"] + 1).otherwise(1),
                lambda run: F.struct(v.alias("last"), run.alias("run"), (a["squares"] + 2 * run - 1).alias("squares")),
            ),
            lambda a: a["squares"],
        )
        uneven = (k / n * ordered(F.array_sort(x)) - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
        # Names keep their digits together and mostly use one case.
        digits = F.when(k == 32, 6).otherwise(10)
        first = F.when(k >= 62, 36).otherwise(digits)
        among = lambda limit: F.transform(x, lambda v: (v < limit).cast("int"))
        follow = lambda a, f: F.aggregate(F.zip_with(a, F.slice(a, 2, F.size(a)), f), F.lit(0.0), lambda t, v: t + F.coalesce(v, F.lit(0)))
        total = lambda a: F.aggregate(a, F.lit(0.0), lambda t, v: t + v)

        def runs(h: Column) -> Column:
            up = total(h)
            expected = 1 + 2 * up * (n - up) / n
            spread = F.sqrt(F.greatest((expected - 1) * (expected - 2) / (n - 1), F.lit(0.25)))
            return (1 + follow(h, lambda a, b: (a != b).cast("int")) - expected) / spread

        def serial(centred: Column) -> Column:
            return follow(centred, lambda a, b: a * b) / F.greatest(total(F.transform(centred, lambda v: v * v)), F.lit(1e-9)) * F.sqrt(n)

        middle, share = total(x) / n, first / k
        part = (total(among(first)) - n * share) / F.sqrt(n * share * (1 - share))
        squares = lambda z: F.pow(F.greatest(z["u"], F.lit(0.0)), F.lit(2)) + z["p"] * z["p"] + z["r"] * z["r"] + z["s"] * z["s"]
        z = F.struct(
            uneven.alias("u"), part.alias("p"), let(among(digits), runs).alias("r"), let(F.transform(x, lambda v: v - middle), serial).alias("s")
        )
        # Wilson and Hilferty: the cube root of chi-squared over its degrees is nearly normal.
        return let(z, lambda v: _upper_tail((F.pow(squares(v) / 4, F.lit(1 / 3)) - (1 - 2 / 36)) / math.sqrt(2 / 36)))

    places = lambda a: F.filter(F.transform(F.split(token, ""), lambda c: F.when(c != "", F.instr(a, c) - 1)), lambda i: i >= 0)
    return let(alphabet, lambda a: let(places(a), lambda x: tests(x, F.length(a))))


def random_strings(text: Column, known: Column) -> Column:
    """Candidates outside the known spans: start, end, class of length, p step."""
    mixed = lambda s: s["found"].rlike("[0-9]") & s["found"].rlike("[A-Za-z]")
    step = lambda p: F.floor(-100 * F.log10(p)).cast("int")
    return F.transform(
        let(F.filter(spans_of(text, CANDIDATE), mixed), lambda s: apart(s, known)),
        lambda s: F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.floor(F.log2(s["end"] - s["start"])).cast("int").alias("size"),
            step(randomness(s["found"])).alias("step"),
        ),
    )


def dismissal_steps(candidates: DataFrame, rate: float) -> dict[int, int]:
    """Per class of length, the p step from which strings count as ordinary.

    Benjamini-Hochberg on counts by step, 10^(-step/100): p-values stay over
    1e-22, so a class has at most 2,200 rows. There is one per power of two of length.
    """
    counts: dict[int, dict[int, int]] = {}
    for r in candidates.groupBy("size", "step").count().collect():
        counts.setdefault(r["size"], {})[r["step"]] = r["count"]
    limits = {}
    for size, steps in counts.items():
        total, seen = sum(steps.values()), 0
        for step in sorted(steps, reverse=True):
            seen += steps[step]
            if 10 ** (-step / 100) * total <= rate * seen:
                limits[size] = step
    return limits


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text: str = "text", rate: float = 0.01) -> DataFrame:
    """``doc_id``, ``known`` (spans of the formats) and ``random`` (spans of
    strings that pass for random) of every document.

    ``rate`` is the share of dismissed strings that may have been random.
    """
    body = F.coalesce(docs[text], F.lit(""))
    scan = let(body, lambda t: let(known_formats(t), lambda k: F.struct(k.alias("known"), random_strings(t, k).alias("maybe"))))
    found = stage_rows(docs.select(docs[id_column].alias("doc_id"), scan.alias("s")).select("doc_id", "s.*"), "secret-candidates")
    limits = dismissal_steps(found.select(F.explode("maybe").alias("m")).select("m.*"), rate)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair]) if limits else F.create_map().cast("map<int,int>")
    passes = lambda s: F.coalesce(s["step"] < F.try_element_at(limit, s["size"]), F.lit(True))
    return found.select("doc_id", "known", F.filter("maybe", passes).alias("random"))
