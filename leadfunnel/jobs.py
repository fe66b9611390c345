"""Runnable jobs: each reads the input tables under a folder and returns a result DataFrame.

Every job has the signature ``job(spark, base_dir, cfg=DEFAULT)``.  Callers write or count the
result.  Jobs that read a relation in several branches, number rows within keys, walk graphs or
fit models run Spark jobs and store intermediate tables before they return.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from leadfunnel.config import DEFAULT, CampaignConfig
from leadfunnel.plans import campaign as cp
from leadfunnel.plans import coins, drivers, feature_table, graphs, histories, lead_state, models, purchases, quality, reports, sessions, sketches, steps, touches
from leadfunnel.session import checkpoint_dir, materialize, prepare, store
from leadfunnel.sources.tables import read_table


class Inputs:
    """Lazily read input tables of one folder, each once per job."""

    def __init__(self, spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT):
        self.spark = prepare(spark)
        self.base_dir = base_dir
        self.cfg = cfg
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    # Derived relations, built once per job and reused by later steps.
    def participations(self) -> DataFrame:
        return self._derived("participations", lambda: cp.paid_participations(
            self.group_buy, self.group_orders, self.products, self.cfg))

    def shared_participations(self) -> DataFrame:
        """Participations stored once per job: founders and the roster read them in up to
        seven branches, which would otherwise each re-run the three-table join."""
        return self._derived("shared_participations", lambda: materialize(self.participations()))

    def founder_ids(self) -> DataFrame:
        return self._derived("founder_ids", lambda: cp.founders(self.shared_participations(), self.cfg))

    def roster(self) -> DataFrame:
        return self._derived("roster", lambda: cp.group_roster(self.shared_participations(), self.cfg))

    def heads(self) -> DataFrame:
        return self._derived("heads", lambda: cp.group_heads(self.shared_participations(), self.cfg))

    def members(self) -> DataFrame:
        return self._derived("members", lambda: cp.group_members(self.shared_participations(), self.cfg))

    def funnel(self) -> DataFrame:
        return self._derived("funnel", lambda: cp.funnel_latency(
            self.leads, self.channels, self.lead_snapshots, self.cfg))

    def edge_facts(self) -> DataFrame:
        return self._derived("edge_facts", lambda: cp.referral_edge_facts(
            self.leads, self.lead_snapshots, self.channels, self.cfg))

    def first_orders(self) -> DataFrame:
        return self._derived("first_orders", lambda: cp.first_paid_order(self.course_orders, self.cfg))

    def lifecycle(self) -> DataFrame:
        return self._derived("lifecycle", lambda: cp.lifecycle_by_month(self.first_orders(), self.cfg))

    def referrals(self) -> DataFrame:
        return self._derived("referrals", lambda: cp.cumulative_referrals(
            self.founder_ids(), self.edge_facts(), self.cfg))

    def enrolment(self) -> DataFrame:
        return self._derived("enrolment", lambda: cp.enrolment_level(self.service_plans, self.cfg))

    def coin_flow(self) -> DataFrame:
        return self._derived("coin_flow", lambda: cp.monthly_coin_flow(self.coin_ledger, self.cfg))

    def coin_average(self) -> DataFrame:
        return self._derived("coin_average", lambda: cp.trailing_coin_average(
            self.founder_ids(), self.coin_flow(), self.cfg))

    def geo(self) -> DataFrame:
        return self._derived("geo", lambda: cp.user_geo_profile(self.app_users, self.cities))

    def trials(self) -> DataFrame:
        return self._derived("trials", lambda: cp.trial_summary(self.class_bookings, self.cfg))

    def panel(self) -> DataFrame:
        return self._derived("panel", lambda: cp.founder_monthly_panel(
            self.founder_ids(), self.geo(), self.enrolment(), self.lifecycle(), self.referrals(),
            self.coin_average(), self.cfg))

    def outcomes(self) -> DataFrame:
        """Funnel rows with their matched groups: the rows of the feature table before its
        enrichment.  The panel, profile and trial joins that follow are left joins that only
        add columns, so leads, months, group outcomes and order latencies read here equal
        those of the feature table, without building the founder panel."""
        return self._derived("outcomes", lambda: cp.attribute_to_groups(self.funnel(), self.heads(), self.members()))

    def features(self) -> DataFrame:
        return self._derived("features", lambda: cp.conversion_features(
            self.funnel(), self.heads(), self.members(), self.panel(), self.geo(), self.trials(), self.cfg))

    def _derived(self, name: str, build) -> DataFrame:
        key = f"_{name}"
        if key not in self._cache:
            self._cache[key] = build()
        return self._cache[key]


def paid_participations(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Paid campaign participations with decoded role and group outcome."""
    return Inputs(spark, base_dir, cfg).participations()


def group_roster(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Founder rows with running group count and member list."""
    return Inputs(spark, base_dir, cfg).roster()


def channel_class(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Class of every sales channel."""
    return cp.channel_class(Inputs(spark, base_dir, cfg).channels, cfg)


def funnel_latency(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Campaign leads of the window with hours to each funnel milestone."""
    return Inputs(spark, base_dir, cfg).funnel()


def invite_attribution(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Campaign leads matched to the groups their user joined in the touch month."""
    inp = Inputs(spark, base_dir, cfg)
    return cp.invite_attribution(inp.funnel(), inp.heads(), inp.members())


def first_paid_order(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each user's first qualifying full-course purchase."""
    return Inputs(spark, base_dir, cfg).first_orders()


def lifecycle_by_month(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Lifecycle bucket per paying user and report month."""
    return Inputs(spark, base_dir, cfg).lifecycle()


def referral_edges(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Referred leads with milestone months, repeated per report month."""
    return cp.referral_edges(Inputs(spark, base_dir, cfg).edge_facts(), cfg)


def cumulative_referrals(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Founders' referred leads and orders to date per report month."""
    return Inputs(spark, base_dir, cfg).referrals()


def enrolment_level(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Class level of enrolled users at each month start."""
    return Inputs(spark, base_dir, cfg).enrolment()


def monthly_coin_flow(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Coins issued and exchanged per user and month."""
    return Inputs(spark, base_dir, cfg).coin_flow()


def trailing_coin_average(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Founders' 13-month trailing mean coin flow per report month."""
    return Inputs(spark, base_dir, cfg).coin_average()


def user_geo_profile(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Users with registration and city tier and province."""
    return Inputs(spark, base_dir, cfg).geo()


def trial_summary(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Per-lead trial-class summary from the as-of booking snapshot."""
    return Inputs(spark, base_dir, cfg).trials()


def founder_monthly_panel(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Founder features per report month."""
    return Inputs(spark, base_dir, cfg).panel()


def conversion_features(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """The 34-column conversion feature table."""
    return Inputs(spark, base_dir, cfg).features()


def touch_time_features(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """What was known about each campaign lead's user and referrer right before the touch."""
    inp = Inputs(spark, base_dir, cfg)
    return touches.touch_time_features(
        inp.funnel(), inp.participations(), inp.leads, inp.lead_snapshots, inp.coin_ledger, inp.course_orders, cfg
    )


def enrolment_history(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Periods of unchanged state of every enrolment plan."""
    return histories.enrolment_history(Inputs(spark, base_dir, cfg).service_plans)


def write_conversion_features(spark: SparkSession, base_dir: str, path: str, cfg: CampaignConfig = DEFAULT) -> None:
    """Write the conversion feature table for the as-of day; stops if that day has no lead snapshot."""
    inp = Inputs(spark, base_dir, cfg)
    quality.require_snapshot_day(inp.lead_snapshots, cfg.as_of)
    feature_table.write_features(inp.features(), inp.lead_snapshots, path, cfg)


def feature_refresh(
    spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, prev: str | None = None, path: str | None = None
) -> DataFrame:
    """Leads whose features changed since ``prev``, by default the day before the as-of day.

    The feature table of the as-of day is published under ``path``, or in a new folder beside the
    checkpoints.  Without a lead snapshot of that day, nothing is published and no lead is listed.
    """
    inp = Inputs(spark, base_dir, cfg)
    try:
        quality.require_snapshot_day(inp.lead_snapshots, cfg.as_of)
    except quality.MissingSnapshotError:
        return spark.createDataFrame([], "leads_id long, change string, changed_columns array<string>")
    prev = prev or str(dt.date.fromisoformat(cfg.as_of) - dt.timedelta(days=1))
    path = path or f"{checkpoint_dir(spark).rstrip('/')}/features-{uuid.uuid4().hex}"
    earlier = store(Inputs(spark, base_dir, dataclasses.replace(cfg, as_of=prev)).features(), "earlier-features")
    return feature_table.refresh_features(inp.features(), earlier, inp.lead_snapshots, path, cfg)


# ---------------------------------------------------------------------------------------
# Single steps of the report
# ---------------------------------------------------------------------------------------


def scan_snapshot_as_of(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Lead snapshot rows of the as-of day."""
    return steps.scan_snapshot_as_of(Inputs(spark, base_dir, cfg).lead_snapshots, cfg)


def scan_month_start_snapshots(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Enrolment plan rows of report-month first days."""
    return steps.scan_month_start_snapshots(Inputs(spark, base_dir, cfg).service_plans, cfg)


def distinct_rows(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Distinct participation rows."""
    return steps.distinct_rows(Inputs(spark, base_dir, cfg).group_buy)


def case_simple(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Decoded role and group outcome per distinct participation row."""
    return steps.case_simple(Inputs(spark, base_dir, cfg).group_buy, cfg)


def filter_not_in_list(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Group orders neither cancelled nor refunded."""
    return steps.filter_not_in_list(Inputs(spark, base_dir, cfg).group_orders, cfg)


def filter_like(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Campaign products by product-name substring."""
    return steps.filter_like(Inputs(spark, base_dir, cfg).products, cfg)


def filter_between(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """As-of snapshot rows touched in the lead window."""
    return steps.filter_between(Inputs(spark, base_dir, cfg).lead_snapshots, cfg)


def window_sequence(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each user's founder rows numbered in time order."""
    return steps.window_sequence(Inputs(spark, base_dir, cfg).group_buy)


def window_first_last(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Trial bookings ranked from both ends within each user."""
    return steps.window_first_last(Inputs(spark, base_dir, cfg).class_bookings, cfg)


def top1_per_key(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each lead's earliest trial booking."""
    return steps.top1_per_key(Inputs(spark, base_dir, cfg).class_bookings, cfg)


def agg_array(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Member lists per group and SKU."""
    inp = Inputs(spark, base_dir, cfg)
    return steps.agg_array(inp.participations(), cfg)


def fn_hour_diff(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Hours from touch to each milestone in the as-of snapshot."""
    return steps.fn_hour_diff(Inputs(spark, base_dir, cfg).lead_snapshots, cfg)


# ---------------------------------------------------------------------------------------
# Monthly reports
# ---------------------------------------------------------------------------------------


def funnel_rates_by_month(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Leads reaching each funnel milestone per touch month and channel class."""
    return reports.funnel_rates_by_month(Inputs(spark, base_dir, cfg).funnel())


def latency_percentiles(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Exact median and 90th percentile of hours to connection and to order."""
    return reports.latency_percentiles(Inputs(spark, base_dir, cfg).funnel())


def invite_conversion(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Conversion by founder invitation and group outcome per touch month."""
    return reports.invite_conversion(Inputs(spark, base_dir, cfg).outcomes())


def campaign_monthly_kpis(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Monthly campaign scorecard."""
    inp = Inputs(spark, base_dir, cfg)
    return reports.campaign_monthly_kpis(inp.heads(), inp.outcomes(), cfg)


def group_outcomes_by_month(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Groups by founding month and outcome."""
    inp = Inputs(spark, base_dir, cfg)
    return reports.group_outcomes_by_month(inp.heads(), inp.members())


def top_referring_founders(
    spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, k: int = 10
) -> DataFrame:
    """The top ``k`` founders by referred orders to date per report month."""
    return reports.top_referring_founders(Inputs(spark, base_dir, cfg).referrals(), k)


def lifecycle_mix(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Paying users per lifecycle bucket per report month."""
    return reports.lifecycle_mix(Inputs(spark, base_dir, cfg).lifecycle())


def referral_outcomes_by_touch_month(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Referred leads per touch month and how many ordered."""
    return reports.referral_outcomes_by_touch_month(Inputs(spark, base_dir, cfg).edge_facts())


def time_to_order_curves(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Campaign leads still without an order per day after the touch and channel class."""
    return reports.time_to_order_curves(Inputs(spark, base_dir, cfg).funnel(), cfg)


def order_attribution(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Every full-course purchase with the sales contact that preceded it."""
    inp = Inputs(spark, base_dir, cfg)
    return purchases.order_attribution(inp.course_orders, inp.leads, inp.lead_snapshots, inp.channels, cfg)


def purchase_paths(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Users and buyers per order of steps before the first full-course purchase."""
    inp = Inputs(spark, base_dir, cfg)
    return purchases.purchase_paths(
        inp.app_users, inp.participations(), inp.leads, inp.lead_snapshots, inp.class_bookings, inp.coin_ledger, inp.course_orders, cfg
    )


def invitation_effect(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Conversion of founder-invited leads against comparable leads of other group members."""
    return purchases.invitation_effect(Inputs(spark, base_dir, cfg).features())


def coin_balances(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each user's unspent coins at the start of the as-of day, and those about to expire."""
    return coins.coin_balances(Inputs(spark, base_dir, cfg).coin_ledger, cfg)


def coin_sessions(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Bursts of coin activity per user, from the whole ledger at once."""
    return sessions.coin_sessions(Inputs(spark, base_dir, cfg).coin_ledger, cfg=cfg)


def campaign_revenue(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Orders, buyers and money per payment month and sales channel."""
    inp = Inputs(spark, base_dir, cfg)
    return reports.campaign_revenue(inp.group_buy, inp.group_orders, inp.products, inp.channels, cfg)


def coin_totals_by_month(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Total coins issued and exchanged per month."""
    return reports.coin_totals_by_month(Inputs(spark, base_dir, cfg).coin_flow())


def trial_level_path(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Leads per first and last trial level."""
    return reports.trial_level_path(Inputs(spark, base_dir, cfg).trials())


def enrolment_level_mix(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Enrolled users per class level per report month."""
    return reports.enrolment_level_mix(Inputs(spark, base_dir, cfg).enrolment())


def founder_cohorts(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Founders per first-founding month still founding in later report months."""
    return reports.founder_cohorts(Inputs(spark, base_dir, cfg).heads(), cfg)


# ---------------------------------------------------------------------------------------
# Input checks and the lead current-state table
# ---------------------------------------------------------------------------------------


def _histories(inp: Inputs) -> dict[str, DataFrame]:
    return {name: inp.table(name) for name in quality.SNAPSHOT_KEYS}


def snapshot_quarantine(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Snapshot rows whose day string is malformed."""
    return quality.snapshot_quarantine(_histories(Inputs(spark, base_dir, cfg)))


def snapshot_inventory(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Rows, keys and repeats per snapshot table and well-formed day."""
    return quality.snapshot_inventory(_histories(Inputs(spark, base_dir, cfg)))


def repeated_rows_report(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Rows, distinct rows and distinct keys of every input table."""
    inp = Inputs(spark, base_dir, cfg)
    return quality.repeated_rows_report({name: inp.table(name) for name in quality.INPUT_TABLES})


def orphan_participations(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Participations whose order or product is missing."""
    inp = Inputs(spark, base_dir, cfg)
    return quality.orphan_participations(inp.group_buy, inp.group_orders, inp.products)


def late_coin_rows(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Coin operations logged in a later month than created."""
    return quality.late_coin_rows(Inputs(spark, base_dir, cfg).coin_ledger)


def unmatched_city_names(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Users whose phone city finds no city row, with a suggested match."""
    inp = Inputs(spark, base_dir, cfg)
    return quality.unmatched_city_names(inp.app_users, inp.cities)


def city_name_collisions(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """City names under several provinces and the users they affect."""
    inp = Inputs(spark, base_dir, cfg)
    return quality.city_name_collisions(inp.cities, inp.app_users)


def lead_snapshot_diff(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Leads new, removed or changed since the day before the as-of day."""
    return quality.lead_snapshot_diff(Inputs(spark, base_dir, cfg).lead_snapshots, cfg)


def lead_state_upsert(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Each lead's latest well-formed snapshot."""
    return lead_state.lead_state_upsert(Inputs(spark, base_dir, cfg).lead_snapshots)


# ---------------------------------------------------------------------------------------
# Approximate counts and quantiles
# ---------------------------------------------------------------------------------------


def referral_reach_approx(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Approximate distinct leads per referrer."""
    return sketches.referral_reach_approx(Inputs(spark, base_dir, cfg).leads)


def latency_quantiles_approx(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Approximate median and 90th percentile of hours to order."""
    return sketches.latency_quantiles_approx(Inputs(spark, base_dir, cfg).funnel())


def coin_users_approx(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Approximate distinct coin users per month."""
    return sketches.coin_users_approx(Inputs(spark, base_dir, cfg).coin_ledger)


# ---------------------------------------------------------------------------------------
# Referral chains and group-buy communities
# ---------------------------------------------------------------------------------------


def referral_chain_root(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Who started each user's referral chain, and how many links away."""
    return graphs.referral_chain_root(Inputs(spark, base_dir, cfg).leads)


def group_buy_communities(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Connected communities of users sharing paid campaign groups."""
    return graphs.group_buy_communities(Inputs(spark, base_dir, cfg).participations())


def referrer_influence(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Referrers scored by how far their referrals reach."""
    inp = Inputs(spark, base_dir, cfg)
    return graphs.referrer_influence(graphs.referral_links(inp.edge_facts(), inp.leads))


# ---------------------------------------------------------------------------------------
# Models
# ---------------------------------------------------------------------------------------


def conversion_propensity(
    spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, model_dir: str | None = None
) -> DataFrame:
    """Conversion scores of the last lead month from a model fitted on the earlier months.

    The model is saved to ``model_dir``, by default a new folder in the session's
    checkpoint folder.
    """
    inp = Inputs(spark, base_dir, cfg)
    target = model_dir or f"{checkpoint_dir(spark).rstrip('/')}/propensity-model-{uuid.uuid4().hex}"
    return models.conversion_propensity(inp.features(), target, cfg).scores


def propensity_backtest(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Ranking quality of the propensity model per lead month, refitted on the months before it."""
    return models.propensity_backtest(Inputs(spark, base_dir, cfg).features(), cfg)


def conversion_drivers(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """How strongly each feature, and each of its values, separates converting leads."""
    return drivers.conversion_drivers(Inputs(spark, base_dir, cfg).features())


def founder_segments(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, k: int = 4) -> DataFrame:
    """Behavioural segments of founders from their monthly panels."""
    return models.founder_segments(Inputs(spark, base_dir, cfg).panel(), k)


# ---------------------------------------------------------------------------------------
# Reports over segments, referral chains and communities
# ---------------------------------------------------------------------------------------


def founder_segment_profiles(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT, k: int = 4) -> DataFrame:
    """Founders and mean profile features per founder segment."""
    segments = founder_segments(spark, base_dir, cfg, k)
    return reports.founder_segment_profiles(segments, models.SEGMENT_FEATURES)


def referral_depth_mix(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Users per referral-chain depth and root kind."""
    inp = Inputs(spark, base_dir, cfg)
    chains = graphs.referral_chain_root(inp.leads)
    return reports.referral_depth_mix(chains, inp.founder_ids(), inp.first_orders())


def community_conversion(spark: SparkSession, base_dir: str, cfg: CampaignConfig = DEFAULT) -> DataFrame:
    """Lead conversion by the size of the lead user's group-buy community."""
    inp = Inputs(spark, base_dir, cfg)
    return reports.community_conversion(inp.funnel(), graphs.group_buy_communities(inp.participations()))
