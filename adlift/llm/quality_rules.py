"""Quality filtering by a decision list that is learned from labelled documents.

Sequential covering grows conjunctions of thresholds on document statistics, prunes
each on held-out rows and removes what it covers. The result is an ordered list of
readable rules that becomes one conditional Spark expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlift.llm.text import SPACE_CHARS, bind, whole_text, words

#: Words in a window that counts as repeated when the text holds it twice.
WINDOW = 5
#: Labelled documents that the rules are learned from; of more, those with the smallest hashes.
MAX_LABELLED = 20_000
#: Shares of a document's characters, words or lines. They mean the same in short and long
#: texts and in any language, unlike word lengths or capitals.
FEATURES = {
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "shout_share": "n_shouted / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def _repeated_words(hashes: Column) -> Column:
    """Words covered by windows that occur more than once, given the windows' hashes in order."""
    placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(p: Column) -> Column:
        same = lambda i, j: F.try_element_at(p, j)["h"].eqNullSafe(p[i]["h"])
        # try_element_at counts from 1 and takes -1 as the last, hence the test of i.
        twins = F.filter(F.sequence(F.lit(0), F.size(p) - 1), lambda i: same(i, i + 2) | ((i > 0) & same(i, F.greatest(i, F.lit(1)))))
        return F.sort_array(F.transform(twins, lambda i: p[i]["i"]))

    covered = F.aggregate(
        bind(placed, starts),
        F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, i: F.struct((a["n"] + F.least(F.lit(WINDOW), i - a["last"])).alias("n"), i.alias("last")),
        lambda a: a["n"],
    )
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(covered)


def document_statistics(docs: DataFrame) -> DataFrame:
    """``document``, the input row as a struct, and the counts that quality rules use.

    A null text has no words. Repeated rows and null doc_ids stay as they are.
    """
    text = whole_text()
    only = lambda chars: F.length(F.regexp_replace("text", f"[^{chars}]+", "")).cast("long")
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.btrim(x, F.lit(SPACE_CHARS)) != "")
    window = lambda w: F.transform(
        F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[w[i + k] for k in range(WINDOW)])
    )
    found = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        F.when(F.size(w) <= WINDOW, 0).otherwise(bind(window(w), _repeated_words)).cast("long").alias("n_repeat_words"),
    )
    repeated = lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    return (
        docs.select(F.struct(*docs.columns).alias("document"), text.alias("text"))
        .select(
            "document",
            bind(words(F.col("text")), found).alias("words"),
            bind(lines, repeated).alias("lines"),
            only("#*$%&|<>").alias("n_symbols"),
            only("!?").alias("n_shouted"),
        )
        .select("document", "words.*", "lines.*", "n_symbols", "n_shouted")
    )


@dataclass(frozen=True)
class Condition:
    """``feature`` at least (or else below) ``threshold``."""

    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.6g}"

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def learn_rules(
    rows: list[tuple[bool, dict[str, float]]],
    max_rules: int = 16,
    max_conditions: int = 4,
    min_precision: float = 0.95,
    min_covered: int = 5,
) -> list[Rule]:
    """An ordered list of rules for low quality from (is low quality, features) rows.

    Every third row is held out: it prunes a grown rule and decides whether the rule stays.
    A rule stays if at least ``min_precision`` of the rows it covers are of low quality, in
    both parts. So without clear evidence the list is empty and rejects nothing. Thresholds
    are tried between all neighbouring values where the label changes.
    """
    bad, held = np.array([r[0] for r in rows], bool), np.arange(len(rows)) % 3 == 2
    values = {f: np.array([r[1][f] for r in rows], float) for f in FEATURES}
    # For each feature the rows in order, and the places in that order where a threshold is tried.
    orders: dict[str, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
    for feature, column in values.items():
        distinct, at, sizes = np.unique(column, return_inverse=True, return_counts=True)
        share = np.bincount(at, bad, len(distinct)) / sizes
        k = 1 + np.flatnonzero((share[1:] != share[:-1]) | ((share[1:] > 0) & (share[1:] < 1)))
        # Half-way between neighbours, so the threshold isn't tied to one document.
        middle = (distinct[k - 1] + distinct[k]) / 2
        thresholds = np.where(middle > distinct[k - 1], middle, distinct[k])
        orders[feature] = np.argsort(column, kind="stable"), np.cumsum(sizes)[k - 1], thresholds

    def precision(rows_of: np.ndarray) -> float:
        return float((rows_of & bad).sum() / max(1, rows_of.sum()))

    def covered(rule: Rule, among: np.ndarray) -> np.ndarray:
        for c in rule:
            among = among & ((values[c.feature] >= c.threshold) == c.at_least)
        return among

    def best_condition(grow: np.ndarray) -> Condition | None:
        """The condition that gains most information on the low-quality rows among ``grow``."""
        before, best, found = math.log2(max(precision(grow), 1e-9)), 0.0, None
        for feature, (order, places, thresholds) in orders.items():
            if not len(places):
                continue
            below, bad_below = (np.cumsum(x[order])[places - 1] for x in (grow, grow & bad))
            for at_least in (True, False):
                n, n_bad = (grow.sum() - below, (grow & bad).sum() - bad_below) if at_least else (below, bad_below)
                gains = n_bad * (np.log2(np.maximum(n_bad / np.maximum(n, 1), 1e-9)) - before)
                if gains.max() > best:
                    best, found = gains.max(), Condition(feature, at_least, float(thresholds[gains.argmax()]))
        return found

    rules: list[Rule] = []
    left = np.ones(len(rows), bool)
    while len(rules) < max_rules:
        grow, rule = left & ~held, ()
        while len(rule) < max_conditions and precision(grow) < 1 and (best := best_condition(grow)):
            rule, grow = (*rule, best), covered((best,), grow)
        # The shortest prefix that does best on the held-out rows.
        worth = lambda r: 2 * (covered(r, left & held) & bad).sum() - covered(r, left & held).sum()
        rule = max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda r: (precision(covered(r, left & held)) >= min_precision, worth(r)), default=())
        taken = covered(rule, left)
        sure = min(precision(taken & held), precision(taken & ~held)) >= min_precision
        if not rule or not sure or taken.sum() < min_covered:
            break
        rules.append(rule)
        left &= ~taken
    return rules


def learn_quality_rules(docs: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> list[Rule]:
    """Rules from ``labels`` (doc_id, quality 0 or 1) over the statistics of their documents.

    At most ``max_labelled`` labels are used, those whose doc_id hashes lowest. That bounds
    what is broadcast and what reaches the driver: one row of numbers for each. Documents
    with several rows or labels count once, as low quality if any label says so. Null
    labels are skipped.
    """
    chosen = (
        labels.where(F.col("quality").isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("low"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    statistics = document_statistics(known.select("doc_id", "text")).select("document.doc_id", *[F.expr(e).alias(f) for f, e in FEATURES.items()])
    once = statistics.groupBy("doc_id").agg(*[F.max(f).alias(f) for f in FEATURES])
    rows = once.join(F.broadcast(chosen), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    return learn_rules([(r["low"], {f: r[f] for f in FEATURES}) for r in rows])


def first_rule(rules: list[Rule]) -> Column:
    """The text of the first rule that covers a row of document statistics, else null."""
    decision = F.lit(None).cast("string")
    for rule in reversed(rules):
        test = rule[0].column()
        for condition in rule[1:]:
            test = test & condition.column()
        decision = F.when(test, " and ".join(map(str, rule))).otherwise(decision)
    return decision


def judge_quality(docs: DataFrame, rules: list[Rule], min_words: int = 10, max_repeat_percent: int = 20) -> DataFrame:
    """doc_id and the statistics of each row, with base_failed, the rule that rejects it and ``kept``.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated windows, whatever was learned.
    """
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        document_statistics(docs.select("doc_id", "text"))
        .select("document.doc_id", "*")
        .drop("document")
        .withColumn("base_failed", failed)
        .withColumn("rule", first_rule(rules))
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def keep_good_documents(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` that no learned rule rejects, with all their columns."""
    # Spark moves no filter below a row number. Below the statistics, it would compute them
    # again for every condition of every rule.
    numbered = document_statistics(docs).withColumn("row", F.monotonically_increasing_id())
    return numbered.where(first_rule(rules).isNull() & (F.col("row") >= 0)).select("document.*")
