"""Generic DataFrame operators: keys, lookups, quality checks, profiles, aggregates."""

from sheaf.operators.aggregates import (
    change_from_previous,
    competition_rank,
    distinct_rows,
    top_k,
    top_k_per_group,
    totals,
)
from sheaf.operators.joins import lookup_join, replicate
from sheaf.operators.keys import with_ordered_ids
from sheaf.operators.profile import null_profile, repeated_keys, text_variants
from sheaf.operators.quality import (
    QualityGateError,
    foreign_keys,
    gate,
    not_null,
    row_count,
    union_reports,
    unique_key,
)

__all__ = [
    "QualityGateError",
    "change_from_previous",
    "competition_rank",
    "distinct_rows",
    "foreign_keys",
    "gate",
    "lookup_join",
    "not_null",
    "null_profile",
    "repeated_keys",
    "replicate",
    "row_count",
    "text_variants",
    "top_k",
    "top_k_per_group",
    "totals",
    "union_reports",
    "unique_key",
    "with_ordered_ids",
]
