"""General DataFrame operators the campaign jobs are assembled from.

They take column names and DataFrames and know nothing about the campaign itself.
"""

from leadfunnel.operators.spine import month_spine, spread_over_months
from leadfunnel.operators.ranking import first_per_key, sequence_within
from leadfunnel.operators.panels import running_counts_from_first_month, trailing_mean
from leadfunnel.operators.quantiles import nearest_rank_percentiles
from leadfunnel.operators.counting import distinct_counts

__all__ = [
    "month_spine",
    "spread_over_months",
    "first_per_key",
    "sequence_within",
    "running_counts_from_first_month",
    "trailing_mean",
    "nearest_rank_percentiles",
    "distinct_counts",
]
