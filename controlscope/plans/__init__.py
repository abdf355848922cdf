"""The audit jobs: access review, receivables aging, change audit and risk
assessment, plus cross-area roll-ups. Each area module exposes
DataFrame-to-DataFrame steps, a whole-job function returning a report bundle,
and table-level entry points taking ``(spark, folder)``."""
