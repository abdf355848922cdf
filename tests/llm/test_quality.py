import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from controlscope.llm import quality_classifier, quality_rules


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = f"{data_root}/sf0.01"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


HELD_OUT = "coalesce(pmod(xxhash64(doc_id), 4) = 2, false)"


def test_classifier_on_held_out_labels(tables):
    documents, labels = tables
    model = quality_classifier.train(documents, labels, usable=F.expr(f"not {HELD_OUT}"))
    rows = quality_classifier.score(documents, model).join(labels.where(HELD_OUT), "doc_id").collect()
    assert sum((r.score >= 0.7) == bool(r.quality) for r in rows) > 0.95 * len(rows)


def test_scores_of_odd_rows(odd, nothing, spark):
    labels = spark.createDataFrame([(0, 1), (16, 0), (None, 1), (3, None), (0, 1)], "doc_id long, quality int")
    model = quality_classifier.train(odd, labels)
    rows = quality_classifier.score(odd, model).collect()
    assert len(rows) == odd.count() and all(0 <= r.score <= 1 for r in rows)
    assert len({r.score for r in rows if not r.text}) == 1
    assert quality_classifier.score(nothing, quality_classifier.train(nothing, labels)).count() == 0


def test_a_score_depends_on_its_own_text_only():
    texts = ["one", "", "two words", "é", None, "a b c d", "ab", "one", "x", "", "longer text with some more words"]
    size = quality_classifier.FAMILIES << quality_classifier.TABLE_BITS
    model = quality_classifier.QualityModel(np.random.default_rng(1).normal(0, 1, size).astype(np.float32), 0.1)
    score = lambda texts: quality_classifier.score_texts(pa.array(texts, pa.string()), model).tolist()
    alone = [score([text])[0] for text in texts]
    assert score(texts) == alone and score(texts[::-1]) == alone[::-1]
    assert score(texts[:4]) + score(texts[4:]) == alone
    learned = [quality_classifier._averages(pa.array(own, pa.string())) for own in (texts, texts[:1])]
    assert all(np.array_equal(a, b) for a, b in zip(learned[0][0], learned[1][0], strict=True))


def test_rules_on_held_out_labels(tables):
    documents, labels = tables
    rules = quality_rules.learn_rules(documents, labels.where(f"not {HELD_OUT}"))
    rows = quality_rules.judge(documents, rules).where("not base_failed").join(labels.where(HELD_OUT), "doc_id").collect()
    assert rules and sum(r.kept == bool(r.quality) for r in rows) > 0.95 * len(rows)


def test_statistics_equal_brute_force(odd, nothing):
    rows = quality_rules.with_statistics(odd, F.struct("doc_id", "text").alias("own")).collect()
    for r in rows:
        text = r.own.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {i + k for i, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))
    assert quality_rules.judge(nothing, []).count() == 0


def test_kept_rows_have_all_their_columns(odd):
    kept = quality_rules.keep(odd, [(quality_rules.Condition("word_length", True, 100.0),)])
    assert kept.columns == odd.columns
    assert {r.doc_id for r in kept.collect()} == {None, 0, 1, 2, 3, 13, 16}


def test_windows_of_few_hash_bits_are_told_apart(spark, monkeypatch):
    # As in a text of billions of words, six bits of each window's hash are left.
    monkeypatch.setattr(quality_rules, "UNUSED_BITS", 46)
    distinct = " ".join(map(str, range(3000)))
    texts = spark.createDataFrame([(1, distinct), (2, f"{distinct} 7 8 9 10"), (3, "a b c a b c")], "doc_id long, text string")
    rows = quality_rules.with_statistics(texts).orderBy("doc_id").select("n_repeat_words").collect()
    assert [r.n_repeat_words for r in rows] == [0, 8, 6]
