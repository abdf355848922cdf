"""Readable quality rules, learned from labelled statistics of texts.

Every text is described by counts and shares that a person can check. From
labelled rows, sequential covering grows conjunctions of thresholds that
separate rejected texts from kept ones, prunes each on rows it was not grown
on, and stops when a rule no longer pays. The rules form an ordered list that
becomes one conditional expression, so a corpus is judged by built-in
functions inside a single scan.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from controlscope.llm.columns import numbered

SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "[#*$%&|<>]+"
FEATURES = ("symbol_share", "shout_share", "word_length", "distinct_share", "stutter_share", "repeat_share", "dup_line_share")

# Bits of a packed window that hold neither its start nor its hash. More of them
# make short texts behave like very long ones.
UNUSED_BITS = 0


@dataclass(frozen=True)
class RuleConfig:
    """``sample`` bounds the labelled rows whose statistics are brought to the
    driver, drawn by a hash of their id. ``least_words`` and
    ``most_repeated_percent`` are the base rules, which hold before any learned
    one."""

    sample: int = 4000
    least_words: int = 50
    most_repeated_percent: int = 50
    conditions: int = 3
    rules: int = 12
    least_precision: float = 0.8
    seed: int = 11


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        return F.col(self.feature) > self.threshold if self.above else F.col(self.feature) <= self.threshold

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        return values[self.feature] > self.threshold if self.above else values[self.feature] <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once for the row, though lambdas
    inside ``body`` use it for every element."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _equal_neighbours(ordered: Column, same: Callable[[Column, Column], Column], start: Callable[[Column], Column]) -> Column:
    """Starts of the windows that equal the one before or after them in a sorted
    array, in order."""
    equal_before = F.filter(F.sequence(F.lit(1), F.size(ordered) - 1), lambda i: same(F.get(ordered, i), F.get(ordered, i - 1)))
    both = F.flatten(F.transform(equal_before, lambda i: F.array(start(F.get(ordered, i - 1)), start(F.get(ordered, i)))))
    return F.when(F.size(ordered) > 1, F.sort_array(F.array_distinct(both)))


def _repeated_words(words: Column) -> Column:
    """Words inside three-word windows that occur more than once.

    A window is first a 64-bit number: its start in the low bits, as many as the
    text needs, and a hash in the others. Sorting brings equal windows together.
    In a long text different windows may agree in the few bits left of the hash,
    so those found are sorted once more by their whole hash. With the starts of
    repeated windows in order, each covers the words up to the next start, three
    at most."""
    low = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.ceil(F.log2(F.size(words) + 1)) + UNUSED_BITS).cast("int")) - 1

    def packed(low: Column, high: Column) -> Column:
        windows = F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(high).bitwiseOR(i),
        )
        return _let(F.sort_array(windows), lambda ordered: _equal_neighbours(ordered, lambda a, b: a.bitwiseOR(low) == b.bitwiseOR(low), lambda window: window.bitwiseAND(low)))

    def confirmed(starts: Column) -> Column:
        whole = F.transform(starts, lambda start: F.struct(F.xxhash64(*[F.get(words, (start + k).cast("int")) for k in range(3)]).alias("hash"), start.alias("start")))
        return _let(F.sort_array(whole), lambda ordered: _equal_neighbours(ordered, lambda a, b: a["hash"] == b["hash"], lambda window: window["start"]))

    covered = _let(
        _let(_let(low, lambda low: _let(F.bitwise_not(low), lambda high: packed(low, high))), confirmed),
        lambda starts: F.transform(starts, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - start, F.lit(3)))),
    )
    return F.coalesce(F.aggregate(covered, F.lit(0).cast("bigint"), lambda total, n: total + n), F.lit(0))


def with_statistics(documents: DataFrame, carried: str | Column = "doc_id") -> DataFrame:
    """One column of ``documents`` and the statistics of every text; a null
    text has no words.

    A word is a run of characters other than space, tab, line feed, vertical
    tab, form feed and carriage return. Counts: n_words, word_chars (code
    points in words), n_symbols, n_dup_lines (lines with a word that equal an
    earlier line), n_repeat_words. Shares are those in ``FEATURES``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    without = lambda pattern: F.char_length(F.regexp_replace("text", pattern, "")).cast("bigint")
    trimmed = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    split = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
    own = documents.select(carried, text.alias("text"))
    carried = own.columns[0]
    measured = own.select(
        carried,
        _let(
            split,
            lambda words: F.struct(
                F.size(words).cast("bigint").alias("n_words"),
                _repeated_words(words).alias("n_repeat_words"),
                F.char_length(F.array_join(words, "")).cast("bigint").alias("chars"),
                F.size(F.array_distinct(words)).alias("distinct"),
                F.size(F.filter(words, lambda word, i: word == F.get(words, i - 1))).alias("stutters"),
            ),
        ).alias("words"),
        _let(lines, lambda own: F.struct(F.size(own).alias("all"), (F.size(own) - F.size(F.array_distinct(own))).cast("bigint").alias("repeated"))).alias("lines"),
        F.char_length("text").cast("bigint").alias("chars"),
        without(SYMBOLS).alias("no_symbols"),
        without("[\\p{Lu}!?]+").alias("not_shouted"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    n = F.col("words.n_words")
    return measured.select(
        carried, n.alias("n_words"), F.col("words.chars").alias("word_chars"), (F.col("chars") - F.col("no_symbols")).alias("n_symbols"), F.col("lines.repeated").alias("n_dup_lines"), "words.n_repeat_words",
        share(F.col("chars") - F.col("no_symbols"), F.col("words.chars")).alias("symbol_share"),
        share(F.col("chars") - F.col("not_shouted"), F.col("words.chars")).alias("shout_share"),
        share(F.col("words.chars"), n).alias("word_length"),
        share(F.col("words.distinct"), n).alias("distinct_share"),
        share(F.col("words.stutters"), n).alias("stutter_share"),
        share(F.col("words.n_repeat_words"), n).alias("repeat_share"),
        share(F.col("lines.repeated"), F.col("lines.all")).alias("dup_line_share"),
    )


def base_failed(config: RuleConfig = RuleConfig()) -> Column:
    return (F.col("n_words") < config.least_words) | (100 * F.col("n_repeat_words") > config.most_repeated_percent * F.col("n_words"))


def _holds(rule: Rule, values: dict[str, np.ndarray], size: int) -> np.ndarray:
    out = np.ones(size, dtype=bool)
    for condition in rule:
        out &= condition.holds(values)
    return out


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, conditions: int) -> Rule:
    """Add the condition that gains most information until no kept text is
    covered or nothing helps."""
    rule: Rule = ()
    covered = np.ones(len(bad), dtype=bool)
    while len(rule) < conditions and (~bad & covered).any() and (bad & covered).any():
        before, best = np.log2(bad[covered].mean()), (0.0, None)
        for feature, column in values.items():
            own, wrong = column[covered], bad[covered]
            order = np.argsort(own, kind="stable")
            ordered, hits = own[order], np.cumsum(wrong[order])
            cuts = np.flatnonzero(ordered[1:] > ordered[:-1])
            if not len(cuts):
                continue
            for above, found, rows in ((False, hits[cuts], cuts + 1), (True, hits[-1] - hits[cuts], len(own) - cuts - 1)):
                gains = found * (np.log2(np.maximum(found, 1e-9) / rows) - before)
                at = int(gains.argmax())
                if gains[at] > best[0]:
                    best = (gains[at], Condition(feature, above, float((ordered[cuts[at]] + ordered[cuts[at] + 1]) / 2)))
        if best[1] is None:
            break
        rule += (best[1],)
        covered &= best[1].holds(values)
    return rule


def _prune(rule: Rule, values: dict[str, np.ndarray], bad: np.ndarray) -> Rule:
    """The shortest head of the rule that is as good as any on rows it was not
    grown on."""
    def worth(head: Rule) -> float:
        covered = _holds(head, values, len(bad))
        return (bad[covered].sum() - (~bad[covered]).sum()) / max(covered.sum(), 1)

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=worth, default=())


def learn(values: dict[str, np.ndarray], quality: np.ndarray, config: RuleConfig = RuleConfig()) -> list[Rule]:
    """Ordered rules that reject texts of quality 0. Without labelled texts of
    both kinds there are none."""
    bad, random, rules = quality == 0, np.random.default_rng(config.seed), []
    left = np.ones(len(bad), dtype=bool)
    while len(rules) < config.rules and (bad & left).sum() >= 3 and (~bad).any():
        growing = left & (random.random(len(bad)) < 2 / 3)
        testing = left & ~growing
        pick = lambda rows: {name: column[rows] for name, column in values.items()}
        rule = _prune(_grow(pick(growing), bad[growing], config.conditions), pick(testing), bad[testing])
        covered = _holds(rule, values, len(bad)) & left
        if not rule or not covered.any() or bad[covered].mean() < config.least_precision:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The list as a conditional expression: false for the first rule that
    holds, true when none does."""
    out = F.lit(True)
    for rule in reversed(rules):
        holds = rule[0].column()
        for condition in rule[1:]:
            holds &= condition.column()
        out = F.when(holds, F.lit(False)).otherwise(out)
    return out


def learn_rules(documents: DataFrame, labels: DataFrame, config: RuleConfig = RuleConfig()) -> list[Rule]:
    """Learn from ``labels`` (doc_id, quality 0 or 1) and the statistics of the
    labelled texts that pass the base rules. Null ids and labels are passed
    over; an id with several labels counts with its lowest."""
    sample = (
        labels.where(F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(config.sample)
    )
    labelled = documents.select("doc_id", "text").join(F.broadcast(sample.select("doc_id")), "doc_id", "left_semi")
    measured = with_statistics(labelled).withColumn("base_failed", base_failed(config)).join(F.broadcast(sample), "doc_id")
    rows = sorted(row for row in measured.select("doc_id", "quality", "base_failed", *FEATURES).limit(2 * config.sample).collect() if not row.base_failed)
    return learn({name: np.array([row[name] for row in rows]) for name in FEATURES}, np.array([row.quality for row in rows]), config)


def judge(documents: DataFrame, rules: list[Rule], config: RuleConfig = RuleConfig()) -> DataFrame:
    """``with_statistics`` of every document, with base_failed and kept."""
    return with_statistics(documents).withColumn("base_failed", base_failed(config)).withColumn("kept", ~F.col("base_failed") & verdict(rules))


def keep(documents: DataFrame, rules: list[Rule], config: RuleConfig = RuleConfig()) -> DataFrame:
    """The documents that pass, with all their columns. Rows are dropped by an
    explode of an empty array: a filter would be moved below the statistics
    and compute them once for every condition."""
    plain = numbered(documents, "text")
    judged = with_statistics(plain, F.struct(*plain.columns).alias("__document")).withColumn("kept", ~base_failed(config) & verdict(rules))
    return judged.select(F.inline(F.when(F.col("kept"), F.array("__document")))).toDF(*documents.columns)
