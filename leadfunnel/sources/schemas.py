"""One declared ``StructType`` per input table; every field is nullable.

Declaring the schema keeps reads independent of how a file happens to encode its types, so
ids stay 64-bit, codes 32-bit and timestamps wall-clock values without a zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {"long": LongType(), "int": IntegerType(), "string": StringType(), "ts": TimestampNTZType()}


def _schema(spec: str) -> StructType:
    fields = []
    for item in spec.split(","):
        name, kind = item.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


SCHEMAS: dict[str, StructType] = {
    "group_buy": _schema(
        "gb_id long, user_id long, group_id long, identity int, sku_code string,"
        " group_status int, order_id long, created_time ts"
    ),
    "group_orders": _schema(
        "id long, user_id long, channel_id long, status int, pay_amount_cents long,"
        " created_time ts, pay_time ts"
    ),
    "channels": _schema(
        "channel_id long, channel_name string, channel_third string, channel_five_value string"
    ),
    "products": _schema("sku_code string, spu_name string, list_price_cents long"),
    "course_orders": _schema(
        "package_order_id long, user_id long, pay_time ts, course_package_type string,"
        " is_short_course int, course_package_teaching_method int, is_mistake_order int,"
        " is_test_order int, order_type int, subject_type int, refund_time ts"
    ),
    "leads": _schema(
        "leads_id long, user_id long, leads_from_user_id long, init_channel_id long,"
        " is_overseas int, subject int, created_time ts"
    ),
    "lead_snapshots": _schema(
        "leads_id long, data_dt string, is_cc_touch_time ts, first_connected_time ts,"
        " first_appointed_time ts, first_attend_time ts, first_valid_finish_time ts,"
        " first_order_time ts"
    ),
    "class_bookings": _schema(
        "booking_id long, leads_id long, user_id long, levels int, created_time ts,"
        " student_appointed_time ts, attend_time ts, valid_finish_time ts, course_type int,"
        " student_classroom_status int, data_dt string"
    ),
    "service_plans": _schema(
        "plan_id long, user_id long, data_dt string, grade int, deleted int, la_id long,"
        " status int, subject int"
    ),
    "coin_ledger": _schema(
        "op_id long, user_id long, op_type int, op_amount long, created_time ts,"
        " logged_time ts, remark string"
    ),
    "app_users": _schema(
        "user_id long, regist_time ts, channel_id long, phone_city_name string,"
        " overseas_customers int"
    ),
    "cities": _schema("city_name_new string, city_level_new int, province_name string"),
}

# Snapshot tables and the column that identifies a row within one day.
SNAPSHOT_KEYS: dict[str, str] = {
    "lead_snapshots": "leads_id",
    "class_bookings": "booking_id",
    "service_plans": "plan_id",
}
