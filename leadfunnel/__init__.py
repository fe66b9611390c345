"""Lead-conversion analytics for referral and group-buy course campaigns on Spark.

The package turns the raw warehouse tables of a group-buy campaign (participations,
orders, leads and their daily funnel snapshots, enrolment plans, loyalty coins, users,
cities and trial bookings) into monthly founder panels and a per-lead conversion
feature table, using DataFrame operations that Catalyst can optimise end to end.
"""

from leadfunnel.config import CampaignConfig

__all__ = ["CampaignConfig"]
