"""Parameters of the campaign jobs, with the defaults of the reporting period."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass


def _months(first: str, last: str) -> tuple[str, ...]:
    year, month = int(first[:4]), int(first[5:7])
    end = (int(last[:4]), int(last[5:7]))
    out = []
    while (year, month) <= end:
        out.append(f"{year:04d}-{month:02d}")
        year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return tuple(out)


@dataclass(frozen=True)
class CampaignConfig:
    """Everything the campaign jobs take as a parameter.

    ``start_month``/``end_month`` bound the report months.  Leads and lifecycle rows stop one
    month earlier unless ``include_end_month`` is set.
    """

    start_month: str = "2021-07"
    end_month: str = "2022-02"
    include_end_month: bool = False
    as_of: str = "2022-05-01"
    coin_lookback_months: int = 12
    # Data values of the campaign: the channel and the product name fragment.
    campaign_channel: str = "主课时拼团"
    campaign_product: str = "15节思维训练课"
    # Test accounts left out of course purchases.
    excluded_user_ids: tuple[int, ...] = (8, 602040)
    # Order statuses that mean cancelled (0) and refunded (850).
    excluded_order_statuses: tuple[int, ...] = (0, 850)
    # Participation roles: founder and member labels.
    founder_label: str = "团长"
    member_label: str = "团员"
    other_label: str = "others"
    # Channel classes: direct link, push message, parent app.
    direct_link_label: str = "直链"
    push_label: str = "push"
    parent_app_label: str = "家长端"
    # City tier and province reported for overseas customers.
    overseas_city_level: int = 99
    overseas_province: str = "海外"
    # Coin operation types that issue coins, and the one that exchanges them.
    coin_issue_types: tuple[int, ...] = (1, 3, 6, 9)
    coin_exchange_types: tuple[int, ...] = (2,)

    @property
    def report_months(self) -> tuple[str, ...]:
        """Months of the founder panels, ``yyyy-MM``, end month included."""
        return _months(self.start_month, self.end_month)

    @property
    def lead_months(self) -> tuple[str, ...]:
        """Months of leads and lifecycle rows; the end month only when included."""
        months = self.report_months
        return months if self.include_end_month else months[:-1]

    @property
    def lead_window(self) -> tuple[dt.datetime, dt.datetime]:
        """Half-open wall-clock range of touch times that fall in ``lead_months``."""
        months = self.lead_months
        lo = dt.datetime(int(months[0][:4]), int(months[0][5:7]), 1)
        y, m = int(months[-1][:4]), int(months[-1][5:7])
        hi = dt.datetime(y + 1, 1, 1) if m == 12 else dt.datetime(y, m + 1, 1)
        return lo, hi

    @property
    def coin_floor(self) -> dt.datetime:
        """First instant of the coin ledger that can reach any trailing window."""
        y, m = int(self.start_month[:4]), int(self.start_month[5:7])
        idx = y * 12 + (m - 1) - self.coin_lookback_months
        return dt.datetime(idx // 12, idx % 12 + 1, 1)

    @property
    def month_start_days(self) -> tuple[str, ...]:
        """First days, ``yyyy-MM-01``, of the report months."""
        return tuple(f"{m}-01" for m in self.report_months)


DEFAULT = CampaignConfig()
