"""controlscope: whole-population audit analytics on Spark.

Four audit areas run as Spark jobs over raw exports whose business columns are
all strings: user-access review, receivables aging, change-management audit
with sampling, and risk-register scoring. Every job is a function from
DataFrame to DataFrame built from native Spark expressions, so Catalyst can
prune, push down and fuse the work, and every result can be written as a
report bundle.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
