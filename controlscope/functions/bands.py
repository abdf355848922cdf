"""Banding of scores and ages into labels, built as ``when`` chains from band
lists so thresholds stay configurable."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from controlscope.functions.sqltext import ident, lit
from controlscope.functions.text import _col

# Risk rating bands on a likelihood x impact score; inclusive bounds.
# Scores in the gaps (0, 4.5, 9.6, ...) rate Unknown.
RISK_BANDS: tuple[tuple[float, float, str], ...] = (
    (1, 4, "Low"),
    (5, 9, "Medium"),
    (10, 19, "High"),
    (20, 25, "Critical"),
)
UNKNOWN = "Unknown"

# Aging buckets on days past due; inclusive bounds, None is open-ended.
AGING_BANDS: tuple[tuple[int | None, int | None, str], ...] = (
    (None, 0, "Current"),
    (1, 30, "1-30"),
    (31, 60, "31-60"),
    (61, 90, "61-90"),
    (91, 120, "91-120"),
    (121, None, "120+"),
)
AGING_LABELS: tuple[str, ...] = tuple(b[2] for b in AGING_BANDS) + (UNKNOWN,)


def band_label(c: Column | str, bands: Sequence[tuple], otherwise: str = UNKNOWN) -> Column:
    """Label of the first inclusive band holding the value; ``otherwise`` for
    null and for values in no band."""
    if isinstance(c, str):
        v = ident(c)
        arms = []
        for lo, hi, label in bands:
            conds = [f"{v} IS NOT NULL"]
            if lo is not None:
                conds.append(f"{v} >= {lo}")
            if hi is not None:
                conds.append(f"{v} <= {hi}")
            arms.append(f"WHEN {' AND '.join(conds)} THEN {lit(label)}")
        return F.expr(f"CASE {' '.join(arms)} ELSE {lit(otherwise)} END")
    v = _col(c)
    expr = None
    for lo, hi, label in bands:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (v >= F.lit(lo))
        if hi is not None:
            cond = cond & (v <= F.lit(hi))
        cond = v.isNotNull() & cond
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def risk_rating(c: Column | str, bands: Sequence[tuple] = RISK_BANDS) -> Column:
    """Low / Medium / High / Critical / Unknown for a risk score."""
    return band_label(c, bands)


def aging_bucket(c: Column | str, bands: Sequence[tuple] = AGING_BANDS) -> Column:
    """Aging bucket of a signed days-past-due value; null is Unknown."""
    return band_label(c, bands)
