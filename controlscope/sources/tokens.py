"""Missing-value tokens of exported CSV files."""

# Field texts read as null (the usual CSV reader defaults).
NULL_TOKENS = (
    "", "NA", "N/A", "n/a", "null", "NULL", "None", "nan", "NaN", "-nan", "-NaN", "#N/A",
    "#N/A N/A", "#NA", "<NA>", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
# 'None' is a valid control-effectiveness level, so it is kept under that header.
NONE_KEPT_UNDER = "control_effectiveness"
