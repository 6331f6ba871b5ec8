"""Column expressions: built-in Spark functions only, so they stay inside codegen."""

from cellcohort.functions.counts import percentage, total_count
from cellcohort.functions.stats import (
    format_p_label,
    pooled_t_test,
    round_half_even,
    significant,
    two_sided_p,
)
from cellcohort.functions.sketches import approx_distinct

__all__ = [
    "approx_distinct",
    "format_p_label",
    "percentage",
    "pooled_t_test",
    "round_half_even",
    "significant",
    "total_count",
    "two_sided_p",
]
