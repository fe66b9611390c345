"""Column expressions shared by the campaign jobs; all are built-in Spark expressions."""

from leadfunnel.functions.codes import channel_class, grade_level, group_outcome, role_label
from leadfunnel.functions.time import (
    hour_diff,
    month_diff,
    month_first_day,
    month_index,
    month_label,
    day_label,
)

__all__ = [
    "channel_class",
    "grade_level",
    "group_outcome",
    "role_label",
    "hour_diff",
    "month_diff",
    "month_first_day",
    "month_index",
    "month_label",
    "day_label",
]
