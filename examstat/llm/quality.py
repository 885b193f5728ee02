"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger holds the measurements
and one bit per failed rule; a policy is a named set of rules, so applying a
new version of it, or asking what one rule alone removes, reads the ledger and
never the texts again.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from examstat.llm.text import SPACES, words

# The rules in the order of their bits.  Only append: stored ledgers keep their bits.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
    "exclamations": "2 * n_exclamations > n_words",
    "word_length": "word_chars > 15 * n_words OR word_chars < 2 * n_words",
}

# Policies by version: the rules that a kept document passes.
POLICIES: dict[str, tuple[str, ...]] = {
    "basic-1": ("few_words", "repeated_windows"),
    "web-1": ("few_words", "repeated_windows", "symbols", "repeated_lines", "exclamations", "word_length"),
}


def mask(rules: Iterable[str]) -> int:
    """The bits of ``rules``."""
    names = list(RULES)
    return sum(1 << names.index(rule) for rule in rules)


def _in_repeats(places: Column) -> Column:
    """Words covered by three-word windows that start at ``places`` (ascending)."""
    start = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(
        places, start,
        lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")),
        lambda a: a["n"])


def measure(docs: DataFrame) -> DataFrame:
    """Measurements of every text: ``doc_id`` and the columns the rules read.

    A repeat is found inside the row: the hashes of the text's windows are
    sorted with their places, and equal neighbours are repeats, so no window
    leaves its document.  A null text counts as empty; an empty text has no
    words and one blank line, which counts as no line.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", text.alias("text"), words(text).alias("w"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    n = F.size("w")
    windows = F.when(n >= 3, F.transform(
        F.sequence(F.lit(0), F.greatest(n - 3, F.lit(0))),
        lambda i: F.struct(F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2)).alias("h"), i.alias("at"))))
    found = split.select(
        "doc_id", n.cast("long").alias("n_words"),
        F.length(F.regexp_replace("text", SPACES, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(F.translate("text", "!", ""))).cast("long").alias("n_exclamations"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.coalesce(F.sort_array(windows), F.array().cast("array<struct<h:bigint,at:int>>")).alias("s"))
    repeats = F.filter("s", lambda x, i: (x["h"] == F.get("s", i - 1)["h"]) | (x["h"] == F.get("s", i + 1)["h"]))
    placed = found.withColumn("_at", F.sort_array(F.transform(repeats, lambda x: x["at"]))).drop("s")
    return placed.withColumn("n_repeat_words", _in_repeats(F.col("_at"))).drop("_at")


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements and ``failed``: bit ``i`` is set when rule ``i`` fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measure(docs).withColumn("failed", failed.cast("long"))


def apply_policy(rows: DataFrame, policy: str) -> DataFrame:
    """``rows`` of a ledger with ``kept``: no rule of the policy failed."""
    return rows.withColumn("kept", F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0)


def ablations(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of the policy: documents that fail it, and that only it removes."""
    rules = POLICIES[policy]
    failed = F.col("failed").bitwiseAND(F.lit(mask(rules)))
    counts = rows.groupBy(failed.alias("failed")).count()
    per_rule = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in rules])
    return (counts.select("failed", "count", F.explode(per_rule).alias("r"))
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("only_this")))


def judge_documents(docs: DataFrame, policy: str = "web-1") -> DataFrame:
    """Measurements and verdict of every document under ``policy``."""
    rows = apply_policy(ledger(docs), policy)
    base = F.col("failed").bitwiseAND(F.lit(mask(POLICIES["basic-1"]))) != 0
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                       base.alias("base_failed"), (F.col("kept") & ~base).alias("kept"), "failed")
