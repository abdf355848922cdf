"""Data-quality profiles and severity counts.

A profile is one aggregate pass (``count_if`` per check, partial aggregation
on every partition) unpivoted into ``(column_name, issue, n)`` rows; zero
counts are kept so a clean export still reports every check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_row(one_row: DataFrame, checks: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Turn a one-row table of counts into ``(column_name, issue, n)`` rows.

    ``checks`` lists ``(metric_column, column_name, issue)`` in output order.
    """
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(issue).alias("issue"),
                F.col(metric).cast("bigint").alias("n"),
            )
            for metric, name, issue in checks
        ]
    )
    return one_row.select(F.inline(entries))


def quality_profile(df: DataFrame, checks: Sequence[tuple[str, str, Column]]) -> DataFrame:
    """Count rows failing each check in one pass.

    ``checks`` lists ``(column_name, issue, failing_predicate)``.
    """
    aggs = [
        F.count_if(F.coalesce(pred, F.lit(False))).alias(f"_m{i}")
        for i, (_, _, pred) in enumerate(checks)
    ]
    counts = df.agg(*aggs)
    return unpivot_row(counts, [(f"_m{i}", name, issue) for i, (name, issue, _) in enumerate(checks)])


def severity_counts(findings: DataFrame, severity_col: str = "risk_rating") -> DataFrame:
    """Findings per severity; severities with no finding have no row."""
    return findings.groupBy(F.col(severity_col).alias("severity")).agg(F.count("*").alias("n"))
