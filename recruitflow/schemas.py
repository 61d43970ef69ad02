"""Declared schemas of the tables and messages the jobs read and write.

Schemas are declared rather than inferred so that a scan never samples data and
a changed upstream column fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The hourly grain of the fact: one row per job, date, hour, publisher, campaign and group.
GRAIN = ["job_id", "dates", "hours", "publisher_id", "campaign_id", "group_id"]

# Dimension ids carried by every event; null ids count as 0.
EVENT_IDS = ["job_id", "publisher_id", "campaign_id", "group_id"]

# The four actions that feed the fact, matched exactly (case and spaces matter).
COUNTED_ACTIONS = ("click", "conversion", "qualified", "unqualified")

# Actions the tracker is known to send; "alive" is a heartbeat that the fact ignores.
KNOWN_ACTIONS = ("click", "conversion", "qualified", "unqualified", "alive")

# The eight keys of a wire message, in wire order.
MESSAGE_KEYS = (
    "create_time", "bid", "campaign_id", "custom_track",
    "group_id", "job_id", "publisher_id", "ts",
)

TRACKING = T.StructType([
    T.StructField("create_time", T.StringType(), False),
    T.StructField("bid", T.IntegerType()),
    T.StructField("bn", T.StringType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("cd", T.IntegerType()),
    T.StructField("custom_track", T.StringType()),
    T.StructField("de", T.StringType()),
    T.StructField("dl", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("ed", T.MapType(T.StringType(), T.StringType())),
    T.StructField("ev", T.IntegerType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("job_id", T.LongType()),
    T.StructField("md", T.StringType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("rl", T.StringType()),
    T.StructField("sr", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("tz", T.IntegerType()),
    T.StructField("ua", T.StringType()),
    T.StructField("uid", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("utm_content", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_term", T.StringType()),
    T.StructField("v", T.StringType()),
    T.StructField("vp", T.StringType()),
])

TRACKING_COLUMNS = [f.name for f in TRACKING.fields]

# Partition column of a stored event table: the UTC date of ts.
EVENT_DATE = "event_date"
TRACKING_WITH_DATE = T.StructType(list(TRACKING.fields) + [T.StructField(EVENT_DATE, T.DateType())])

TOPIC = T.StructType([
    T.StructField("partition_id", T.IntegerType(), False),
    T.StructField("msg_offset", T.LongType(), False),
    T.StructField("broker_time", T.TimestampType(), False),
    T.StructField("value", T.BinaryType()),
])

JOB = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("company_id", T.LongType()),
    T.StructField("group_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("created_date", T.TimestampType()),
])

FACT = T.StructType([
    T.StructField("job_id", T.LongType(), False),
    T.StructField("dates", T.DateType(), False),
    T.StructField("hours", T.IntegerType(), False),
    T.StructField("publisher_id", T.LongType(), False),
    T.StructField("company_id", T.LongType()),
    T.StructField("campaign_id", T.LongType(), False),
    T.StructField("group_id", T.LongType(), False),
    T.StructField("disqualified_application", T.LongType()),
    T.StructField("qualified_application", T.LongType()),
    T.StructField("conversion", T.LongType()),
    T.StructField("clicks", T.LongType()),
    T.StructField("bid_set", T.DoubleType()),
    T.StructField("spend_hour", T.LongType()),
    T.StructField("sources", T.StringType(), False),
    T.StructField("lastest_update_time", T.TimestampType(), False),
])

FACT_COLUMNS = [f.name for f in FACT.fields]

# The six metric columns of a fact row, in fact column order.
FACT_METRICS = [
    "disqualified_application", "qualified_application", "conversion",
    "clicks", "bid_set", "spend_hour",
]

# Audit columns leading every dimension export; date-times arrive as text.
_AUDIT_RAW = [
    T.StructField("id", T.LongType(), False),
    T.StructField("created_by", T.StringType()),
    T.StructField("created_date", T.StringType()),
    T.StructField("last_modified_by", T.StringType()),
    T.StructField("last_modified_date", T.StringType()),
    T.StructField("is_active", T.IntegerType()),
]


def _raw(*fields: T.StructField) -> T.StructType:
    return T.StructType(list(_AUDIT_RAW) + list(fields))


PUBLISHER_RAW = _raw(
    T.StructField("publisher_name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("access_token", T.StringType()),
    T.StructField("publisher_type", T.IntegerType()),
    T.StructField("publisher_status", T.IntegerType()),
    T.StructField("publisher_frequency", T.IntegerType()),
    T.StructField("curency", T.IntegerType()),
    T.StructField("time_zone", T.StringType()),
    T.StructField("cpc_increment", T.DoubleType()),
    T.StructField("bid_reading", T.IntegerType()),
    T.StructField("min_bid", T.DoubleType()),
    T.StructField("max_bid", T.DoubleType()),
    T.StructField("countries", T.StringType()),
    T.StructField("data_sharing", T.StringType()),
)

COMPANY_RAW = _raw(
    T.StructField("name", T.StringType()),
    T.StructField("is_agree_conditon", T.IntegerType()),
    T.StructField("is_agree_sign_deal", T.IntegerType()),
    T.StructField("sign_deal_user", T.StringType()),
    T.StructField("billing_id", T.LongType()),
    T.StructField("manage_type", T.IntegerType()),
    T.StructField("customer_type", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("publisher_id", T.LongType()),
    T.StructField("flat_rate", T.DoubleType()),
    T.StructField("percentage_of_click", T.DoubleType()),
    T.StructField("logo", T.StringType()),
)

CAMPAIGN_RAW = _raw(
    T.StructField("campaign_name", T.StringType()),
    T.StructField("budget_total", T.LongType()),
    T.StructField("unit_budget", T.StringType()),
    T.StructField("start_date", T.StringType()),
    T.StructField("end_date", T.StringType()),
    T.StructField("close_date", T.StringType()),
    T.StructField("campaign_status", T.IntegerType()),
    T.StructField("background_status", T.IntegerType()),
    T.StructField("pacing_unit", T.StringType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("number_of_pacing", T.IntegerType()),
    T.StructField("recommend_budget", T.LongType()),
    T.StructField("import_xml_url", T.StringType()),
    T.StructField("bid_set", T.DoubleType()),
    T.StructField("ats_type", T.IntegerType()),
    T.StructField("ats_data", T.StringType()),
)

JOB_GROUP_RAW = _raw(
    T.StructField("name", T.StringType()),
    T.StructField("budget_group", T.LongType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("number_of_pacing", T.IntegerType()),
)

# Date-time text columns of each dimension export, parsed when loading.
DIMENSION_DATETIME_COLUMNS = {
    "publisher": ("created_date", "last_modified_date"),
    "company": ("created_date", "last_modified_date"),
    "campaign": ("created_date", "last_modified_date", "start_date", "end_date", "close_date"),
    "job_group": ("created_date", "last_modified_date"),
}

DIMENSION_RAW = {
    "publisher": PUBLISHER_RAW,
    "company": COMPANY_RAW,
    "campaign": CAMPAIGN_RAW,
    "job_group": JOB_GROUP_RAW,
}


def typed_dimension(name: str) -> T.StructType:
    """Schema of a dimension after loading: its date-time text columns become timestamps."""
    stamps = set(DIMENSION_DATETIME_COLUMNS[name])
    return T.StructType([
        T.StructField(f.name, T.TimestampType(), True) if f.name in stamps else f
        for f in DIMENSION_RAW[name].fields
    ])
