"""Decoding of the campaign's integer codes and channel text into report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadfunnel.config import DEFAULT, CampaignConfig


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def role_label(identity: str | Column, cfg: CampaignConfig = DEFAULT) -> Column:
    """Participation role: 0 founder, 1 member, anything else (NULL included) other."""
    c = _c(identity)
    return F.when(c == 0, cfg.founder_label).when(c == 1, cfg.member_label).otherwise(cfg.other_label)


def group_outcome(group_status: str | Column) -> Column:
    """Group outcome: forming (0) is -1, succeeded (1) is 1, failed (2) is 0, else NULL."""
    c = _c(group_status)
    return (
        F.when(c == 0, F.lit(-1))
        .when(c == 1, F.lit(1))
        .when(c == 2, F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def grade_level(grade: str | Column) -> Column:
    """Class level of a school grade: 0-6 keep their value, 7 is 1, 8 is 7, 9 and 10 are 8.

    Anything else, NULL included, is -999.  Apply it to the highest grade, not per plan.
    """
    c = _c(grade)
    return (
        F.when(c.between(0, 6), c)
        .when(c == 7, F.lit(1))
        .when(c == 8, F.lit(7))
        .when(c.isin(9, 10), F.lit(8))
        .otherwise(F.lit(-999))
        .cast("int")
    )


def channel_class(five_value: str | Column, cfg: CampaignConfig = DEFAULT) -> Column:
    """Ordered, unanchored rules on the upper-cased five-level channel value.

    ``CC`` or ``H5`` anywhere is a direct link, else ``PUSH`` is a push message, else (NULL
    included) the parent app.  Order matters: ``success_push`` contains ``CC``.
    """
    up = F.upper(_c(five_value))
    return (
        F.when(up.rlike("CC|H5"), cfg.direct_link_label)
        .when(up.rlike("PUSH"), cfg.push_label)
        .otherwise(cfg.parent_app_label)
    )
