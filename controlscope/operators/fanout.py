"""Rule fan-out: one input row yields zero or more findings.

Each rule is data: a label, a predicate, a severity and two message
templates, all Spark ``Column`` expressions. The rules are evaluated together
in one projection: ``explode`` over an array holding one struct per rule
(null where the rule does not fire), then a null filter. There is no shuffle,
and the whole step stays inside one whole-stage-codegen span, so it also
runs unchanged on a streaming DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One audit rule.

    ``predicate`` must be a non-null boolean (coalesce flags before negating
    them); a null predicate is treated as false. ``severity`` is a label or a
    Column computing one.
    """

    label: str
    predicate: Column
    severity: Column | str
    detail: Column
    recommendation: Column


def _lit(v: Column | str) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def fan_out(
    df: DataFrame,
    rules: Sequence[Rule],
    keep: Sequence[str | Column],
    type_col: str = "finding_type",
    severity_col: str = "risk_rating",
    detail_col: str = "detail",
    recommendation_col: str = "recommendation",
) -> DataFrame:
    """One output row per (input row, firing rule), in rule order per row.

    ``keep`` lists the input columns carried onto every finding; the four
    finding columns are appended after them.
    """
    findings = F.array(
        *[
            F.when(
                F.coalesce(r.predicate, F.lit(False)),
                F.struct(
                    F.lit(r.label).alias(type_col),
                    _lit(r.severity).cast("string").alias(severity_col),
                    F.coalesce(r.detail.cast("string"), F.lit("")).alias(detail_col),
                    F.coalesce(r.recommendation.cast("string"), F.lit("")).alias(recommendation_col),
                ),
            )
            for r in rules
        ]
    )
    exploded = df.select(*keep, F.explode(findings).alias("_finding"))
    kept = [c for c in exploded.columns if c != "_finding"]
    return exploded.where(F.col("_finding").isNotNull()).select(
        *kept,
        F.col(f"_finding.{type_col}").alias(type_col),
        F.col(f"_finding.{severity_col}").alias(severity_col),
        F.col(f"_finding.{detail_col}").alias(detail_col),
        F.col(f"_finding.{recommendation_col}").alias(recommendation_col),
    )


def text(*parts: Column | str) -> Column:
    """Concatenate message parts (literal strings or string Columns), treating
    null parts as empty text."""
    return F.concat_ws("", *[_lit(p) for p in parts])
