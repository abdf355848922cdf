"""Columns whose names Spark would read as syntax pass through every operator."""

import pytest

from controlscope.llm import line_dedup, ngram_join, quality_classifier, quality_rules, sharding


def scored(rows):
    return quality_classifier.score(rows, quality_classifier.fit(["good text", "bad words"], [1, 0]), "quality")


OPERATORS = [
    scored,
    lambda rows: quality_rules.keep(rows, [(quality_rules.Condition("word_length", True, 100.0),)]),
    line_dedup.drop_repeated_lines,
    lambda rows: sharding.shuffle_into_shards(rows, 3),
    ngram_join.one_of_each_group,
]


@pytest.mark.parametrize("operator", OPERATORS, ids=["score", "rules", "lines", "shards", "near"])
def test_names_with_dots_and_backticks(spark, operator):
    text = " ".join(f"word{i}" for i in range(80))
    rows = spark.createDataFrame([(1, text, 7, "a"), (2, "short", 8, None)], "doc_id long, text string, x long, y string").toDF("doc_id", "text", "x.y", "a`b")
    result = operator(rows)
    assert result.columns[:4] == ["doc_id", "text", "x.y", "a`b"]
    assert (1, text, 7, "a") in {tuple(row)[:4] for row in result.collect()}
