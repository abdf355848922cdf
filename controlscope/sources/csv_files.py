"""Export CSV files on storage, read as the audit jobs expect them.

Every column is read as text (no type inference, so ``007`` stays ``007``),
quoted fields may hold commas, doubled quotes and line breaks, and values are
not trimmed. Missing-value tokens become null, except ``None`` in a
``control_effectiveness`` column, where it is a valid level. A ``row_id`` in
file order is added for tie-breaks.

``multiLine`` parsing keeps quoted line breaks but makes each file a single
split; pass ``multi_line=False`` for very large files known to hold none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from controlscope.sources.tokens import NONE_KEPT_UNDER, NULL_TOKENS


def read_export_csv(spark: SparkSession, path: str, multi_line: bool = True,
                    null_tokens: bool = True) -> DataFrame:
    """Read one export (a file or a folder of files with the same header)."""
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true" if multi_line else "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", None)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(path)
    )
    # Splits are read in file order and each keeps its line order, so the id
    # increases along the file (it is unique, not consecutive).
    cols = [F.col(f"`{c}`") for c in df.columns]
    if null_tokens:
        tokens = list(NULL_TOKENS)
        cols = [
            F.when(c.isin(*[t for t in tokens if not (name == NONE_KEPT_UNDER and t == "None")]),
                   F.lit(None).cast("string")).otherwise(c).alias(name)
            for c, name in zip(cols, df.columns)
        ]
    return df.select((F.monotonically_increasing_id() + 1).alias("row_id"), *cols)
