"""A ledger of document quality rules: measure once, decide many times.

Every rule is evaluated once per document and leaves one bit in ``failures``
beside the measurements. Policies are named sets of rules applied to those
bits, so changing a policy, or asking what a single rule costs, never reads
the texts again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldscope.llm.line_dedup import WHITE_SPACE

# Name and failing condition of each rule, over the measurements; the position is the rule's bit.
RULES: list[tuple[str, str]] = [
    ("too_few_words", "n_words < 50"),
    ("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_full_lines >= 10 and 10 * n_dup_lines > 5 * n_full_lines"),
    ("word_length", "word_chars > 20 * n_words or word_chars < 2 * n_words"),
    ("shouting", "n_capitals >= 50 and 2 * n_capitals > word_chars"),
]

MEASUREMENTS = ["n_words", "word_chars", "n_symbols", "n_capitals", "n_full_lines", "n_dup_lines", "n_repeat_words"]

# Versioned policies: the rules a document must pass.
POLICIES: dict[str, list[str]] = {
    "base": ["too_few_words", "repeated_phrases"],
    "v1": [name for name, _ in RULES],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_window_words(words: Column, width: int = 3) -> Column:
    """How many words lie in windows of ``width`` words that occur twice or more in the text."""
    def covered(ranked: Column) -> Column:
        again = F.filter(ranked, lambda x, i: (x["hash"] == F.get(ranked, i - 1)["hash"])
                         | (x["hash"] == F.get(ranked, i + 1)["hash"]))
        places = F.flatten(F.transform(again, lambda x: F.sequence(x["at"], x["at"] + (width - 1))))
        return F.size(F.array_distinct(places))

    def count(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(_let(ranked, covered))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - width), lambda i: F.xxhash64(*[w[i + k] for k in range(width)]))

    return _let(words, lambda w: F.when(F.size(w) < width, 0).otherwise(_let(windows(w), count)))


def evaluate_rules(docs: DataFrame) -> DataFrame:
    """``docs`` plus the measurements and ``failures``, the bits of the rules each document fails.

    A null text counts as empty: it has no words and fails ``too_few_words``
    only. Existing columns with the names of measurements are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    full_lines = F.filter(F.split(text, "\n", -1), lambda x: F.trim(x, F.lit(WHITE_SPACE)) != "")
    measured = (docs.select(F.struct("*").alias("row"), text.alias("text"), full_lines.alias("lines"),
                            F.array_remove(F.split(text, "[ \\t-\\r]+", -1), "").alias("words"))
                .withColumns({
                    "n_words": F.size("words").cast("long"),
                    "word_chars": F.char_length(F.array_join("words", "")).cast("long"),
                    "n_symbols": (F.char_length("text") - F.char_length(F.translate("text", "#*$%&|<>", ""))).cast("long"),
                    "n_capitals": (F.char_length("text") - F.char_length(F.regexp_replace("text", "[A-Z]+", ""))).cast("long"),
                    "n_full_lines": F.size("lines").cast("long"),
                    "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
                    "n_repeat_words": repeated_window_words(F.col("words")).cast("long"),
                }))
    bits = [F.when(F.expr(fails), F.lit(1 << k)).otherwise(0) for k, (_, fails) in enumerate(RULES)]
    added = [*MEASUREMENTS, "failures"]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long")).select(
        *[F.col("row")[c].alias(c) for c in docs.columns if c not in added], *added)


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << k for k, (name, _) in enumerate(RULES) if name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a document of the ledger passes a policy."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def rule_ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of the policy: documents that fail it (``failed``) and those that only it rejects (``only``)."""
    patterns = (ledger.select(F.col("failures").bitwiseAND(F.lit(policy_mask(policy))).alias("bits"))
                .groupBy("bits").agg(F.count("*").alias("n")))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << k).cast("long").alias("bit"))
                      for k, (name, _) in enumerate(RULES) if name in POLICIES[policy]])
    each = patterns.select("bits", "n", F.explode(rules).alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("only"))


def keep_good_documents(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The rows of ``docs`` that pass the policy, unchanged."""
    return evaluate_rules(docs.select(F.struct("*").alias("document"), "text")).where(passes(policy)).select("document.*")
