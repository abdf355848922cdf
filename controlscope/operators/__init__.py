"""Table-level operators shared by the audit jobs: rule fan-out, data-quality
profiles, severity counts, exact global ranking, seeded exact-size sampling
and first-row-per-key de-duplication."""

from controlscope.operators.fanout import Rule, fan_out
from controlscope.operators.profile import quality_profile, severity_counts, unpivot_row
from controlscope.operators.ranking import global_rank
from controlscope.operators.sampling import sample_target, hash_sample
from controlscope.operators.dedupe import first_per_key

__all__ = [
    "Rule",
    "fan_out",
    "quality_profile",
    "severity_counts",
    "unpivot_row",
    "global_rank",
    "sample_target",
    "hash_sample",
    "first_per_key",
]
