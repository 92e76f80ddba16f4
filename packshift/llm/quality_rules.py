"""Quality rules kept as a ledger of failure bits.

``quality_ledger`` evaluates every rule once per document and stores the
measurements and one bit per failed rule. Policies are sets of bits, so a new
policy version, or the question what one rule alone rejects, needs no second
look at the texts.

Defined results: a null or empty text has no words and fails ``too_few_words``.
Rows are judged one by one, so repeated rows and null ids change nothing, and
an empty table gives an empty ledger.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from packshift.llm.common import SPACE, let, words_of

SYMBOLS = r"[#*$%&|<>]+"

# Bit positions never change; new rules take new bits.
RULES = {
    "too_few_words": 0,
    "repeated_words": 1,
    "symbol_noise": 2,
    "repeated_lines": 3,
    "long_words": 4,
}

# Policy versions: the rules whose failure rejects a document.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "v1": ("too_few_words", "repeated_words", "symbol_noise", "repeated_lines", "long_words"),
}


def policy_mask(policy: str) -> int:
    return sum(1 << RULES[rule] for rule in POLICIES[policy])


def repeated_word_count(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Sorting the bare window hashes tells whether any window repeats; most texts
    end there. For the others, windows are sorted with their start positions,
    equal ones become neighbours, and the words they cover are counted.
    """

    def hashes(ws: Column) -> Column:
        starts = F.slice(ws, 1, F.greatest(F.size(ws) - 2, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))

    def covered(starts: Column) -> Column:
        new_words = lambda n, s: F.struct((n["words"] + F.least(F.lit(3), s - n["last"])).alias("words"), s.alias("last"))
        none = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        return F.aggregate(starts, none, new_words, lambda n: n["words"].cast("long"))

    def repeats(windows: Column) -> Column:
        equal = lambda w, i: (i >= 0) & F.coalesce(w["hash"] == F.get(windows, i)["hash"], F.lit(False))
        kept = F.filter(windows, lambda w, i: equal(w, i - 1) | equal(w, i + 1))
        return covered(F.sort_array(F.transform(kept, lambda w: w["start"])))

    def count(hs: Column) -> Column:
        in_order = lambda ordered: F.exists(F.zip_with(ordered, F.slice(ordered, 2, F.size(ordered)), lambda a, b: a == b), lambda x: x)
        placed = F.transform(hs, lambda h, i: F.struct(h.alias("hash"), i.alias("start")))
        return F.when(~F.coalesce(let(F.sort_array(hs), in_order), F.lit(False)), F.lit(0).cast("long")).otherwise(
            let(F.sort_array(placed), repeats)
        )

    return let(let(words, hashes), count)


def measurements(text: Column) -> Column:
    """Struct of the numbers the rules look at, for one text (null: empty)."""

    def measure(t: Column) -> Column:
        lines = F.filter(F.split(t, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
        by_words = lambda ws: F.struct(F.size(ws).cast("long").alias("n"), repeated_word_count(ws).alias("repeated"))
        by_lines = lambda ls: F.struct(F.size(ls).cast("long").alias("n"), F.size(F.array_distinct(ls)).cast("long").alias("distinct"))

        def numbers(words: Column, lines: Column) -> Column:
            return F.struct(
                words["n"].alias("n_words"),
                F.length(F.regexp_replace(t, SPACE, "")).cast("long").alias("word_chars"),
                (F.length(t) - F.length(F.regexp_replace(t, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (lines["n"] - lines["distinct"]).alias("n_dup_lines"),
                lines["n"].alias("n_lines"),
                words["repeated"].alias("n_repeat_words"),
            )

        return let(let(words_of(t), by_words), lambda w: let(let(lines, by_lines), lambda l: numbers(w, l)))

    return let(F.coalesce(text, F.lit("")), measure)


def failure_bits(m: Column) -> Column:
    """One bit per failed rule, from the struct that ``measurements`` gives."""
    fails = {
        "too_few_words": m["n_words"] < 50,
        "repeated_words": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbol_noise": 100 * m["n_symbols"] > 10 * m["word_chars"],
        "repeated_lines": (m["n_lines"] >= 4) & (100 * m["n_dup_lines"] > 40 * m["n_lines"]),
        "long_words": m["word_chars"] > 40 * m["n_words"],
    }
    bits = F.lit(0).cast("long")
    for rule, failed in fails.items():
        bits = bits.bitwiseOR(F.when(failed, F.lit(1 << RULES[rule])).otherwise(0).cast("long"))
    return bits


def quality_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``quality`` (measurements) and ``failed_bits``."""
    measured = docs.withColumn("quality", measurements(docs[text]))
    return measured.withColumn("failed_bits", let(F.col("quality"), failure_bits))


def passes(policy: str, bits: str = "failed_bits") -> Column:
    """True where no rule of the policy failed."""
    return F.col(bits).bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents failing it, and failing it alone.

    ``rejected_alone`` is what leaving the rule out would let through. The
    ledger is first counted by bit pattern, at most one row per pattern.
    """
    mask = policy_mask(policy)
    patterns = ledger.groupBy(F.col("failed_bits").bitwiseAND(F.lit(mask)).alias("bits")).count()
    rules = F.explode(F.create_map(*[F.lit(x) for rule in POLICIES[policy] for x in (rule, 1 << RULES[rule])]))
    failed = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return (
        patterns.select("bits", "count", rules.alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(failed, F.col("count"))), F.lit(0)).alias("rejected"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("bit"), F.col("count"))), F.lit(0)).alias("rejected_alone"),
        )
    )
