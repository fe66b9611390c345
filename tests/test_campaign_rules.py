"""The report's rules on small made-up rows, with results worked out by hand."""

import datetime as dt

from leadfunnel.config import DEFAULT
from leadfunnel.plans import campaign as cp
from leadfunnel.sources.schemas import SCHEMAS
from tests.oracle import rows_of_spark

AS_OF = DEFAULT.as_of


def at(day, hour=0, minute=0):
    return dt.datetime.fromisoformat(day) + dt.timedelta(hours=hour, minutes=minute)


def table(spark, name, *rows):
    """An input table; columns that a row doesn't name are NULL."""
    columns = SCHEMAS[name].names
    return spark.createDataFrame([tuple(row.get(c) for c in columns) for row in rows], SCHEMAS[name])


def bought(spark, *rows):
    """Paid participations of (user, group, role, time), and SKU and group status if they matter."""
    rows = [row if len(row) == 6 else (*row, "A", 1) for row in rows]
    names = ("user_id", "group_id", "identity", "created_time", "sku_code", "group_status")
    buys = [dict(zip(names, row)) | {"gb_id": n, "order_id": n} for n, row in enumerate(rows)]
    orders = [{"id": n, "status": 1, "channel_id": 1, "pay_time": at("2021-01-01")} for n in range(len(rows))]
    products = [{"sku_code": sku, "spu_name": f"a {DEFAULT.campaign_product} b"} for sku in "AB"]
    return cp.paid_participations(table(spark, "group_buy", *buys), table(spark, "group_orders", *orders), table(spark, "products", *products))


def result(df, *columns):
    return sorted(rows_of_spark(df.select(*columns)), key=repr)


def test_only_paid_campaign_participations_count(spark):
    buy = {"user_id": 1, "group_id": 1, "identity": 5, "group_status": 3, "created_time": at("2021-08-01"), "sku_code": "A"}
    buys = [buy | {"order_id": n} for n in (1, 1, 2, 3, 4, 5, None)] + [buy | {"order_id": 1, "sku_code": "other"}]
    paid = {"status": 1, "pay_time": at("2021-08-01")}
    orders = [{"id": 1} | paid, {"id": 2} | paid | {"status": None}, {"id": 3} | paid | {"status": 850}, {"id": 4, "status": 1}, {"id": 5} | paid | {"status": 0}]
    products = [{"sku_code": "A", "spu_name": DEFAULT.campaign_product}, {"sku_code": "other", "spu_name": "other"}]
    got = cp.paid_participations(table(spark, "group_buy", *buys), table(spark, "group_orders", *orders), table(spark, "products", *products))
    # Unknown roles are "others", and an unknown status has no outcome.
    assert result(got, "user_id", "mon", "identity", "sku_code", "group_success") == [(1, "2021-08", "others", "A", None)]


def test_roster_has_a_row_per_member_list_and_counts_all_groups(spark):
    rows = bought(
        spark,
        (1, 30, 0, at("2020-01-01"), "A", 2),  # failed, and before the report's months
        (1, 41, 0, at("2021-08-01"), "A", 1),
        (1, 40, 0, at("2021-08-01"), "A", 1),
        (7, 40, 1, at("2021-08-02"), "A", 1),
        (3, 40, 1, at("2021-09-02"), "A", 1),
        (4, 40, 1, at("2021-08-02"), "B", 1),
    )
    got = result(cp.group_roster(rows), "group_id", "found_rnn", "group_success", "member_id")
    assert got == [(30, 1, 0, None), (40, 2, 1, (3, 7)), (40, 2, 1, (4,)), (41, 3, 1, None)]


def test_leads_meet_groups_founded_in_their_touch_month(spark):
    rows = bought(
        spark,
        (1, 10, 0, at("2021-08-05")),
        (2, 20, 0, at("2021-08-10")),
        (5, 10, 1, at("2021-09-01")),  # joined a month after the founder
        (5, 20, 1, at("2021-08-11")),
        (6, 20, 3, at("2021-08-11")),  # neither founder nor member
    )
    leads = [(100, 5, 1, "2021-08"), (101, 5, None, "2021-08"), (102, 5, 1, "2021-09"), (103, 6, 2, "2021-08")]
    funnel = spark.createDataFrame(leads, "leads_id long, user_id long, leads_from_user_id long, mon string")
    got = cp.attribute_to_groups(funnel, cp.group_heads(rows), cp.group_members(rows))
    assert result(got, "leads_id", "group_id", "invited_by") == [
        (100, 10, 1), (100, 20, 0), (101, 10, 0), (101, 20, 0), (102, None, None), (103, None, None),
    ]


def test_funnel_keeps_campaign_leads_of_the_window_and_truncates_hours(spark):
    channels = table(
        spark, "channels",
        {"channel_id": 1, "channel_third": DEFAULT.campaign_channel, "channel_five_value": "success_push"},
        {"channel_id": 2, "channel_third": "other", "channel_five_value": "push"},
    )
    lead = {"user_id": 1, "init_channel_id": 1, "is_overseas": 0, "subject": 1}
    leads = [lead | {"leads_id": n} for n in range(1, 6)]
    leads += [lead | {"leads_id": 6, "subject": None}, lead | {"leads_id": 7, "init_channel_id": 2}, lead | {"leads_id": 8, "init_channel_id": None}]
    touch = at("2022-01-31", 10, 50)
    seen = {"data_dt": AS_OF, "is_cc_touch_time": touch}
    snapshots = [
        {"leads_id": 1, "first_connected_time": at("2022-01-31", 12, 10), "first_appointed_time": at("2022-01-31", 9), "first_attend_time": at("2022-01-31", 10)} | seen,
        {"leads_id": 2} | seen | {"is_cc_touch_time": at("2022-02-01")},
        {"leads_id": 3} | seen | {"data_dt": "2022-04-30"},
        {"leads_id": 4} | seen | {"is_cc_touch_time": None},
        *[{"leads_id": n} | seen for n in (6, 7, 8)],
    ]
    got = cp.funnel_latency(table(spark, "leads", *leads), channels, table(spark, "lead_snapshots", *snapshots))
    # The channel's value holds "cc", which comes before "push".
    assert result(got, "leads_id", "mon", "channel_fifth", "fst_net_diff", "fst_apt_diff", "fst_atd_diff", "fst_ord_diff") == [
        (1, "2022-01", DEFAULT.direct_link_label, 1, -1, 0, None)
    ]


def test_first_purchase_and_its_months(spark):
    order = {
        "pay_time": at("2021-12-20"), "course_package_type": "1", "is_short_course": 0, "course_package_teaching_method": 2,
        "is_mistake_order": 0, "is_test_order": 0, "order_type": 1, "subject_type": 0,
    }
    rows = [order | {"user_id": 1, "refund_time": at("2021-12-21")}, order | {"user_id": 1, "pay_time": at("2022-01-02")}]
    unknown = [c for c in order if c != "pay_time"]
    rows += [order | {"user_id": 10 + n, c: None} for n, c in enumerate(unknown)]
    rows += [order | {"user_id": 30, "course_package_type": "1 "}, order | {"user_id": DEFAULT.excluded_user_ids[0]}, order]
    first = cp.first_paid_order(table(spark, "course_orders", *rows))
    assert result(first, "user_id", "pay_mon", "pay_date") == [(1, "2021-12-01", "2021-12-20")]
    # None before the purchase, and none for the end month of the report.
    assert result(cp.lifecycle_by_month(first), "mon", "lifetime", "lifecycle") == [("2021-12", "M0", 0), ("2022-01", "M1-M2", 1)]


def test_referrals_count_from_the_beginning_of_history(spark):
    edges = [(1, 100, 1, "2020-01", "2021-08"), (1, 100, None, "2020-01", "2021-08"), (2, 200, None, "2022-04", None)]
    edges = spark.createDataFrame(edges, "leads_from_user_id long, leads_id long, chi int, touch_mon string, order_mon string")
    founders = spark.createDataFrame([(1,), (2,), (3,)], "user_id long")
    counts = ("referral_leads", "referral_orders", "referral_group_leads", "referral_group_orders")
    got = {row[:2]: row[2:] for row in result(cp.cumulative_referrals(founders, edges), "user_id", "mon", *counts)}
    assert set(got) == {(user, mon) for user in (1, 2) for mon in DEFAULT.report_months}
    assert got[1, "2021-07"] == (1, 0, 1, 0) and got[1, "2021-08"] == got[1, "2022-02"] == (1, 1, 1, 1)
    assert got[2, "2022-02"] == (0, 0, 0, 0)


def test_level_comes_from_the_highest_grade_on_the_first_of_the_month(spark):
    plan = {"data_dt": "2021-07-01", "deleted": 0, "la_id": 5, "status": 1, "subject": 1}
    rows = [plan | {"user_id": 1, "grade": 6}, plan | {"user_id": 1, "grade": 7}, plan | {"user_id": 2}]
    rows += [plan | {"user_id": 3, "grade": 3, "la_id": 0}, plan | {"user_id": 4, "grade": 3, "data_dt": "2021-07-15"}, plan | {"user_id": 5, "grade": 3, "subject": None}]
    got = cp.enrolment_level(table(spark, "service_plans", *rows))
    assert result(got, "mon", "user_id", "level") == [("2021-07", 1, 1), ("2021-07", 2, -999)]


def test_coin_means_cover_thirteen_months_and_skip_empty_ones(spark):
    op = {"user_id": 1, "op_type": 1, "created_time": at("2020-07-31", 23), "op_amount": 100, "op_id": 1}
    rows = [op, op, op | {"op_id": 2, "created_time": at("2021-07-01"), "op_amount": 50}]
    rows += [op | {"op_id": 3, "created_time": at("2020-06-30")}, op | {"op_id": 4, "op_type": 5}, op | {"op_id": 5, "user_id": 9}]
    founders = spark.createDataFrame([(1,), (2,)], "user_id long")
    got = result(cp.trailing_coin_average(founders, cp.monthly_coin_flow(table(spark, "coin_ledger", *rows))), "user_id", "mon", "issued", "exchanged")
    assert got == [(1, mon, 75.0 if mon == "2021-07" else 50.0, None) for mon in DEFAULT.report_months]


def test_trials_are_ranked_per_user_and_summed_up_per_lead(spark):
    trial = {"user_id": 1, "data_dt": AS_OF, "course_type": 4, "student_classroom_status": 1, "student_appointed_time": at("2021-08-01")}
    rows = [
        trial | {"booking_id": 1, "leads_id": 100, "levels": 3, "created_time": at("2021-08-01"), "attend_time": at("2021-08-02")},
        trial | {"booking_id": 2, "leads_id": 200, "levels": 4, "created_time": at("2021-08-03"), "attend_time": at("2021-08-05")},
        trial | {"booking_id": 3, "leads_id": 200, "levels": 5, "created_time": at("2021-08-04"), "attend_time": at("2021-08-05")},
        trial | {"booking_id": 4, "leads_id": 200, "levels": 6, "created_time": at("2021-08-09"), "student_appointed_time": None},
        trial | {"booking_id": 5, "leads_id": 200, "levels": 6, "created_time": at("2021-08-09"), "data_dt": "2022-04-30"},
    ]
    got = cp.trial_summary(table(spark, "class_bookings", *rows))
    assert result(got, "leads_id", "fst_apt_level", "lst_apt_level", "apt_times", "fin_times", "atd_times") == [
        (100, 3, None, 1, 0, 1), (200, None, 5, 3, 0, 1),
    ]


def test_a_city_of_two_provinces_gives_two_profiles(spark):
    users = table(spark, "app_users", {"user_id": 1, "phone_city_name": "Twin"}, {"user_id": 2, "phone_city_name": "twin", "overseas_customers": 1})
    cities = table(spark, "cities", *[{"city_name_new": "Twin", "city_level_new": 2, "province_name": p} for p in "PQP"])
    geo = cp.user_geo_profile(users, cities)
    assert result(geo, "user_id", *cp.overseas_override(geo, "")) == [
        (1, 2, "P"), (1, 2, "Q"), (2, DEFAULT.overseas_city_level, DEFAULT.overseas_province),
    ]
