"""Normalizing CRM API records into flat, typed entity rows.

Records arrive nested as the API delivers them (custom-field arrays, structs
for call details).  Each entity job compiles its field mapping into one
projection of built-in expressions plus broadcast joins to bounded lookups
(area tree, agent roster), so normalizing is a narrow map over the records:
no shuffle and no Python per row.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quayline.context import RunContext
from quayline.functions import custom_fields as cf
from quayline.functions import lookups as lk
from quayline.functions.text import canonical_int_text, parse_datetime, url_extension
from quayline.operators import dedup
from quayline.sinks import lake
from quayline.sources import attachments, rest
from quayline.sources.tables import read_table

DEFAULT_RUN_INSTANT = "2025-01-01T00:00:00Z"
# corp_id given to contacts without a company, and how widely such contacts
# are spread when joined to companies.
NO_COMPANY = "0"
NO_COMPANY_SALTS = 64
BUSINESS_ZONE = "Asia/Shanghai"


def local_time_text(instant_utc: str = DEFAULT_RUN_INSTANT, zone: str = BUSINESS_ZONE) -> str:
    """A UTC instant as ``yyyy-MM-dd HH:mm:ss`` wall-clock text in ``zone``."""
    t = dt.datetime.fromisoformat(instant_utc.replace("Z", "+00:00"))
    return t.astimezone(ZoneInfo(zone)).strftime("%Y-%m-%d %H:%M:%S")


def text_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; anything else is NULL rather than an error."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, "yyyy-MM-dd"))


# --- contacts ---------------------------------------------------------------

def normalize_contacts_df(contacts: DataFrame) -> DataFrame:
    """One flat row per contact record (repeats kept)."""
    fields = F.col("customFields")
    c101 = cf.last_field(fields, "C101")
    c102 = cf.last_field(fields, "C102")
    c103 = cf.last_field(fields, "C103")
    c106 = cf.last_field(fields, "C106")
    c103_keys = F.transform(F.coalesce(cf.content_keys(c103["content"]),
                                       F.array(c103["content"])),
                            lambda k: canonical_int_text(k))

    def flag(key: str) -> Column:
        held = F.coalesce(F.array_contains(c103_keys, key), F.lit(False))
        return F.when(held, F.lit("Y")).otherwise(F.lit("N"))

    tags = F.transform("externalTags", lambda t: F.coalesce(t["tagName"], F.lit("")))
    latest_add = F.array_max(F.transform("flowUsers", lambda u: u["addTime"]))
    followers = F.transform(F.filter("flowUsers", lambda u: u["addTime"] == latest_add),
                            lambda u: u["userId"])
    return contacts.select(
        F.col("externalUserId").alias("external_user_id"),
        F.col("name"),
        F.when(F.col("corpId").isNull() | (F.col("corpId") == ""), F.lit(NO_COMPANY))
        .otherwise(F.col("corpId")).alias("corp_id"),
        F.col("gender"),
        lk.value_label("gender", lk.GENDER_LABELS).alias("gender_label"),
        cf.content_or_blank(c101).alias("customer_level"),
        cf.scalar_label(c101).alias("customer_level_label"),
        cf.content_or_blank(c106).alias("source_channel"),
        cf.scalar_label(c106).alias("source_channel_label"),
        cf.empty_to_null(cf.decoded_labels(c102, strip_whitespace=True)).alias("interests"),
        flag("1").alias("is_potential"),
        flag("2").alias("is_important"),
        cf.empty_to_null(tags).alias("tags"),
        cf.empty_to_null(followers).alias("follow_users"),
        F.col("updateTime").alias("update_time"),
        F.col("load_id"))


def contacts_latest_df(contacts: DataFrame) -> DataFrame:
    """The newest version of each contact: greatest updateTime, then load_id."""
    return dedup.latest_per_key(contacts, ["externalUserId"], ["updateTime", "load_id"])


def normalize_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts flattened: custom fields pivoted and decoded, gender, tags, followers."""
    return normalize_contacts_df(read_table(spark, tables_dir, "contacts"))


def contacts_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per contact at its newest delivered version."""
    return contacts_latest_df(read_table(spark, tables_dir, "contacts"))


def contact_periods(contacts: DataFrame) -> DataFrame:
    """Validity periods of each contact's name, company and gender.

    Versions are ordered by ``updateTime``; of several at one time the greatest
    load counts, then the greatest values.  Repeated deliveries are folded before the shuffle.  Versions in
    a row with equal values are one period, open-ended for the last one.
    """
    tracked = ["name", "corpId", "gender"]
    versions = contacts.groupBy("externalUserId", "updateTime") \
        .agg(F.max(F.struct("load_id", *tracked)).alias("v")) \
        .select("externalUserId", "updateTime", F.struct(*(f"v.{c}" for c in tracked)).alias("v"))
    by_time = Window.partitionBy("externalUserId").orderBy("updateTime")
    first = F.row_number().over(by_time) == 1
    changed = first | ~F.col("v").eqNullSafe(F.lag("v").over(by_time))
    periods = versions.withColumn("changed", changed.cast("int")) \
        .withColumn("period", F.sum("changed").over(by_time)) \
        .groupBy("externalUserId", "period") \
        .agg(F.min("updateTime").alias("valid_from"), F.max("v").alias("v"), F.count("*").alias("versions"))
    following = Window.partitionBy("externalUserId").orderBy("period")
    return periods.select(
        F.col("externalUserId").alias("external_user_id"), "v.name", F.col("v.corpId").alias("corp_id"), "v.gender",
        "valid_from", F.lead("valid_from").over(following).alias("valid_to"), "versions")


def contact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each contact had which name, company and gender."""
    return contact_periods(read_table(spark, tables_dir, "contacts"))


CONTACT_HISTORY_SQL = """
WITH v AS (SELECT externalUserId AS id, updateTime AS t, arg_max(
               {'n': name, 'c': corpId, 'g': gender},
               {'l': load_id, 'n0': name IS NOT NULL, 'n': name, 'c0': corpId IS NOT NULL, 'c': corpId,
                'g0': gender IS NOT NULL, 'g': gender}) AS v
           FROM contacts GROUP BY ALL),
c AS (SELECT *, CASE WHEN row_number() OVER w = 1 OR v IS DISTINCT FROM lag(v) OVER w THEN 1 ELSE 0 END AS new
      FROM v WINDOW w AS (PARTITION BY id ORDER BY t)),
p AS (SELECT *, sum(new) OVER (PARTITION BY id ORDER BY t) AS period FROM c),
g AS (SELECT id, period, any_value(v) AS v, min(t) AS valid_from, count(*) AS versions FROM p GROUP BY id, period)
SELECT id AS external_user_id, v.n AS name, v.c AS corp_id, v.g AS gender, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY period) AS valid_to, versions
FROM g
"""


def custom_fields_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One decoded row per contact record and custom-field element."""
    contacts = read_table(spark, tables_dir, "contacts")
    long = contacts.select("externalUserId", "load_id",
                           F.posexplode("customFields").alias("pos", "f"))
    f = F.col("f")
    has_options = F.coalesce(F.size(f["optionList"]) > 0, F.lit(False))
    return long.select(
        F.col("externalUserId").alias("external_user_id"), "load_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        f["fieldCode"].alias("field_code"), f["fieldName"].alias("field_name"),
        f["contentType"].alias("content_type"), f["content"].alias("content"),
        F.when(has_options, cf.decoded_labels(f)).alias("labels"))


# --- organizations ----------------------------------------------------------

def normalize_organizations_df(orgs: DataFrame, area_tree: DataFrame) -> DataFrame:
    """One flat row per organization record, with province and city resolved."""
    codes = F.coalesce(cf.content_keys(F.col("corpCity")),
                       F.when(F.col("corpCity").isNotNull() & (F.col("corpCity") != ""),
                              F.array(F.col("corpCity"))))
    o201 = cf.last_field("customField", "O201")
    base = orgs.select(
        "id", "corpName", "corpSize", "industryTypeId", "corpCity", "updateTime", "load_id",
        F.when(F.col("corpCity").isNull(), F.lit(None).cast("string"))
        .when(codes.isNull(), F.col("corpCity"))
        .otherwise(F.array_join(codes, ", ")).alias("corp_city"),
        F.try_element_at(codes, F.lit(1)).alias("_p"),
        F.when(F.size(codes) >= 2, F.try_element_at(codes, F.lit(2))).alias("_c"),
        F.when(o201.isNull(), F.lit("")).otherwise(canonical_int_text(o201["content"]))
        .alias("decile"),
        F.when(o201.isNull(), F.lit("")).otherwise(cf.scalar_label(o201)).alias("decile_label"))
    prov = lk.bounded_broadcast(lk.province_dim(area_tree))
    city = lk.bounded_broadcast(lk.city_dim(area_tree))
    joined = (base.join(prov, base["_p"] == prov["province_code"], "left")
              .join(city, (F.col("_p") == city["province_code"])
                    & (F.col("_c") == city["city_code"]), "left"))
    province = F.col("province_label")
    city_label = (F.when(province.isNull(), F.lit(None).cast("string"))
                  .when(F.col("_p").isin(lk.MUNICIPALITIES), province)
                  .otherwise(F.coalesce(F.col("city_label"), province)))
    size = F.coalesce(F.col("corpSize"), F.lit(0))
    return joined.select(
        "id", F.col("corpName").alias("corp_name"), size.alias("corp_size"),
        lk.range_label(size, lk.SIZE_BANDS).alias("size_band"),
        F.col("industryTypeId").alias("industry_type_id"),
        lk.industry_label("industryTypeId").alias("industry_label"),
        "corp_city", province.alias("province"), city_label.alias("city"),
        "decile", "decile_label", F.col("updateTime").alias("update_time"), "load_id")


def normalize_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organizations flattened: size band, industry, province and city, decile."""
    return normalize_organizations_df(read_table(spark, tables_dir, "organizations"),
                                      read_table(spark, tables_dir, "area_tree"))


def area_tree_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area tree as one dimension row per district path."""
    return lk.flatten_area_tree(read_table(spark, tables_dir, "area_tree"))


def contact_company_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each contact's newest version with its company's size, industry and region."""
    contacts = normalize_contacts_df(contacts_latest_df(read_table(spark, tables_dir, "contacts")))
    orgs = normalize_organizations(spark, tables_dir)
    latest_orgs = dedup.latest_per_key(orgs, ["id"], ["update_time", "load_id"])
    company = latest_orgs.select(F.col("id").alias("corp_id"), "corp_name", "size_band",
                                 "industry_label", "province", "city")
    # Contacts without a company all carry corp_id '0', which names no company.
    # Their join key is salted over many values that no company has (companies
    # use salt 0), so they spread over tasks instead of forming one hot key.
    salt = F.when(F.col("corp_id") == NO_COMPANY,
                  F.pmod(F.xxhash64("external_user_id"), F.lit(NO_COMPANY_SALTS)) + 1) \
        .otherwise(F.lit(0)).cast("int")
    def join_key(corp: Column, salt_value: Column) -> Column:
        # One derived key on both sides, so the shuffle partitions on the salt too.
        return F.concat(corp, F.lit("\u0000"), salt_value.cast("string"))

    keyed = contacts.select("external_user_id", "corp_id",
                            join_key(F.col("corp_id"), salt).alias("_key"))
    companies = (company.where(F.col("corp_id") != NO_COMPANY)
                 .withColumn("_key", join_key(F.col("corp_id"), F.lit(0)))
                 .drop("corp_id"))
    return (keyed.join(companies, "_key", "left")
            .select("external_user_id", "corp_id", "corp_name", "size_band", "industry_label",
                    "province", "city"))


# --- visits -----------------------------------------------------------------

def clean_time_text(c: Column) -> Column:
    """Full-width colons to ``:``, AM/PM removed (hour unchanged), trimmed; '' -> NULL."""
    t = F.trim(F.regexp_replace(F.regexp_replace(c, "：", ":"), "(?i)[AP]M", ""))
    return F.when(t != "", t)


def duration_minutes(c: Column) -> Column:
    """``H:M:S`` or ``M:S`` text to whole minutes rounded up; other shapes NULL."""
    parts = F.split(c, ":")
    n = F.size(parts)
    h = F.when(n == 3, parts[0].try_cast("long")).otherwise(F.lit(0))
    m = F.when(n == 3, parts[1]).otherwise(parts[0]).try_cast("long")
    s = F.when(n == 3, parts[2]).otherwise(parts[1]).try_cast("long")
    seconds = h * 3600 + m * 60 + s
    ok = c.rlike(r"^[0-9]+:[0-9]+(:[0-9]+)?$")
    return F.when(ok, F.ceil(seconds / 60)).cast("int")


def _visits(spark: SparkSession, tables_dir: str, visit_type: str) -> DataFrame:
    return read_table(spark, tables_dir, "visits").where(F.col("visitType") == visit_type)


def normalize_meetings_df(visits: DataFrame, ctx: RunContext | None = None) -> DataFrame:
    etl = local_time_text(zone=ctx.zone) if ctx else local_time_text()
    biz = F.col("bizField")
    return visits.select(
        "id", F.col("wxworkUserId").alias("user_id"), F.col("createTime").alias("create_time"),
        cf.last_field(biz, "V322")["content"].alias("topic"),
        clean_time_text(cf.last_field(biz, "V320")["content"]).alias("start_time"),
        duration_minutes(cf.last_field(biz, "V321")["content"]).alias("duration_minutes"),
        F.lit(etl).alias("etl_time"), "load_id")


def normalize_meetings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting visits: cleaned start-time text and duration in whole minutes."""
    return normalize_meetings_df(_visits(spark, tables_dir, "meeting"))


STAGE_RESULT_CODES = {"1": "V311", "2": "V312", "3": "V313", "4": "V314"}


def normalize_chat_visits_df(visits: DataFrame) -> DataFrame:
    biz = F.col("bizField")
    v301 = cf.last_field(biz, "V301")
    stage = F.when(v301.isNull(), F.lit("")).otherwise(canonical_int_text(v301["content"]))
    result = None
    for s, code in STAGE_RESULT_CODES.items():
        label = cf.scalar_label(cf.last_field(biz, code))
        result = (F.when(stage == s, label) if result is None else result.when(stage == s, label))
    v340 = cf.last_field(biz, "V340")
    products = cf.list_labels(v340, cf.content_keys(v340["content"]))
    return visits.select(
        "id", F.col("wxworkUserId").alias("user_id"), F.col("createTime").alias("create_time"),
        stage.alias("stage"), cf.scalar_label(v301).alias("stage_label"),
        result.alias("stage_result"), products.alias("products"),
        F.lit(local_time_text()).alias("etl_time"), "load_id")


def normalize_chat_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat visits: the stage picks which stage-result field is decoded."""
    return normalize_chat_visits_df(_visits(spark, tables_dir, "chat"))


def _stamp(c: Column) -> Column:
    """``yyyyMMdd-HHmmss`` from valid ``yyyy-MM-dd HH:mm:ss`` text, else NULL.

    Built from the text's fixed positions, so no session time zone can shift it.
    """
    parts = [F.substring(c, p, n) for p, n in ((1, 4), (6, 2), (9, 2))]
    clock = [F.substring(c, p, 2) for p in (12, 15, 18)]
    return F.when(parse_datetime(c).isNotNull(), F.concat(*parts, F.lit("-"), *clock))


def _day_folder(c: Column) -> Column:
    """``yyyy/MM/dd/`` from valid ``yyyy-MM-dd HH:mm:ss`` text, else NULL."""
    return F.when(parse_datetime(c).isNotNull(),
                  F.concat(F.substring(c, 1, 4), F.lit("/"), F.substring(c, 6, 2), F.lit("/"),
                           F.substring(c, 9, 2), F.lit("/")))


def normalize_phone_visits_df(visits: DataFrame) -> DataFrame:
    biz = F.col("bizField")
    purposes = F.transform(
        F.filter(biz, lambda e: e["fieldCode"].isin("V330", "V331")),
        lambda e: cf.scalar_label(e))
    nonempty = F.filter(purposes, lambda v: v.isNotNull() & (v != ""))
    rec = F.col("ccpsRecord")
    recfile = rec["recfile"]
    path = F.concat(F.lit("visits/"), _stamp(rec["startTime"]), F.lit("-"),
                    F.col("wxworkUserId"), F.lit("-"), rec["calledNumber"], url_extension(recfile))
    return visits.select(
        "id", F.col("wxworkUserId").alias("user_id"), F.col("createTime").alias("create_time"),
        F.try_element_at(nonempty, F.lit(-1)).alias("call_purpose"),
        rec["calledNumber"].alias("called_number"), rec["callResult"].alias("call_result"),
        rec["startTime"].alias("start_time"), rec["answeredTime"].alias("answered_time"),
        rec["hangupTime"].alias("hangup_time"),
        F.when(rec["callDuration"] != 0, F.floor(rec["callDuration"] / 1000))
        .cast("bigint").alias("call_seconds"),
        F.when(recfile.isNotNull() & (recfile != ""), path).alias("recording_path"),
        "load_id")


def normalize_phone_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone visits: call purpose, call record fields, seconds and recording path."""
    return normalize_phone_visits_df(_visits(spark, tables_dir, "phone"))


VISIT_UNION_COLUMNS = ["visit_type", "id", "user_id", "create_time", "load_id", "topic",
                       "start_time", "duration_minutes", "stage", "stage_label", "stage_result",
                       "products", "call_purpose", "called_number", "call_result",
                       "call_seconds", "recording_path"]


def visit_feed_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting, chat and phone feeds as one visit entity, matched by column name."""
    visits = read_table(spark, tables_dir, "visits")
    m = normalize_meetings_df(visits.where(F.col("visitType") == "meeting")) \
        .withColumn("visit_type", F.lit("meeting"))
    c = normalize_chat_visits_df(visits.where(F.col("visitType") == "chat")) \
        .withColumn("visit_type", F.lit("chat"))
    p = normalize_phone_visits_df(visits.where(F.col("visitType") == "phone")) \
        .withColumn("visit_type", F.lit("phone"))
    p = p.drop("answered_time", "hangup_time")
    m = m.drop("etl_time")
    c = c.drop("etl_time")
    u = m.unionByName(c, allowMissingColumns=True).unionByName(p, allowMissingColumns=True)
    return u.select(*VISIT_UNION_COLUMNS)


def meeting_minutes_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Meeting minutes and meetings per user and month, newest version per meeting."""
    meetings = normalize_meetings(spark, tables_dir)
    latest = dedup.latest_per_key(meetings, ["id"], ["load_id"])
    return (latest.withColumn("month", F.substring("create_time", 1, 7))
            .groupBy("user_id", "month")
            .agg(F.count(F.lit(1)).alias("meetings"),
                 F.coalesce(F.sum("duration_minutes"), F.lit(0)).cast("bigint").alias("minutes"),
                 F.count(F.when(F.col("duration_minutes").isNull(), 1)).alias("unknown_duration")))


# --- call centre ------------------------------------------------------------

def normalize_call_records_df(calls: DataFrame, roster: DataFrame,
                              role: str = "call_center") -> DataFrame:
    names = lk.bounded_broadcast(lk.roster_dim(roster, role))
    talk = F.col("talkRecord")
    path = F.concat(F.lit("calls/"), _day_folder(F.col("beginAt")),
                    _stamp(F.col("beginAt")), F.lit("-"), F.col("agentName"),
                    F.lit("-"), F.col("customerNumber"), url_extension(talk))
    joined = calls.join(names, calls["agentName"] == names["name"], "left")
    return joined.select(
        F.col("callId").alias("call_id"), F.col("agentName").alias("agent_name"),
        F.col("user_id").alias("agent_user_id"),
        F.col("agentInfo.id").alias("agent_id"),
        F.col("agentInfo.employeeId").alias("agent_employee_id"),
        F.col("customerNumber").alias("customer_number"), F.col("beginAt").alias("begin_at"),
        F.col("phoneInfo.Province").alias("phone_province"),
        F.col("phoneInfo.City").alias("phone_city"),
        F.col("phoneInfo.Operator").alias("phone_operator"),
        F.nullif(talk, F.lit("")).alias("recording_url"),
        F.when(talk.isNotNull() & (talk != ""), path).alias("recording_path"),
        "load_id")


def normalize_call_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call-centre records: agent and phone details, roster user id, recording path."""
    return normalize_call_records_df(read_table(spark, tables_dir, "call_records"),
                                     read_table(spark, tables_dir, "agent_roster"))


def recording_fetch_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each call recording to download once, with the key it is stored under."""
    return (normalize_call_records(spark, tables_dir)
            .where(F.col("recording_url").isNotNull() & F.col("recording_path").isNotNull())
            .select("recording_path", "recording_url").distinct())


def fetch_recordings(spark: SparkSession, tables_dir: str, fetcher: attachments.Fetcher, store_root: str,
                     status_path: str) -> DataFrame:
    """Fetch all listed recordings into the store; status and size of each."""
    return attachments.fetch_attachments(recording_fetch_manifest(spark, tables_dir), fetcher, store_root, status_path,
                                         "recording_path", "recording_url") \
        .select("recording_path", "recording_url", "status", "bytes")


def call_agent_daily_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calls, customers and recorded calls per agent and day, repeats removed."""
    calls = normalize_call_records(spark, tables_dir).dropDuplicates(["call_id"])
    return (calls.withColumn("day", text_date(F.substring("begin_at", 1, 10)))
            .groupBy("agent_user_id", "day")
            .agg(F.count(F.lit(1)).alias("calls"),
                 F.countDistinct("customer_number").alias("customers"),
                 F.count("recording_url").alias("recorded"),
                 F.when(F.col("agent_user_id").isNull(),
                        F.countDistinct("agent_name")).otherwise(F.lit(0))
                 .cast("bigint").alias("unknown_agent_names")))


def rolling_window_bounds(as_of: str, days: int = 3) -> tuple[str, str]:
    """Midnight ``days`` before and after ``as_of`` as business-time text."""
    t = dt.datetime.fromisoformat(as_of)
    midnight = dt.datetime(t.year, t.month, t.day)
    lo = midnight - dt.timedelta(days=days)
    hi = midnight + dt.timedelta(days=days)
    return lo.strftime("%Y-%m-%d %H:%M:%S"), hi.strftime("%Y-%m-%d %H:%M:%S")


def rolling_window_calls(spark: SparkSession, tables_dir: str,
                         as_of: str = "2024-06-15 13:45:00") -> DataFrame:
    """Calls from midnight three days before ``as_of`` to midnight three days after.

    The text range reaches the Parquet scan as a pushed filter; the parsed
    time check keeps the bounds exact for well-formed text.
    """
    lo, hi = rolling_window_bounds(as_of)
    calls = read_table(spark, tables_dir, "call_records")
    t = parse_datetime(F.col("beginAt"))
    return calls.where((F.col("beginAt") >= lo) & (F.col("beginAt") < hi)
                       & (t >= F.lit(lo).cast("timestamp_ntz"))
                       & (t < F.lit(hi).cast("timestamp_ntz")))


def backfill_windows(spark: SparkSession, tables_dir: str, start: str | None = None,
                     end: str | None = None, step_days: int = 6) -> DataFrame:
    """Consecutive half-open request windows of ``step_days``, clipped at the end.

    Only the two range bounds reach the driver (one aggregate row).  Each call
    is assigned its window index arithmetically, so counting is a grouped
    aggregate joined to the window list on the index, not a range join.
    """
    calls = read_table(spark, tables_dir, "call_records")
    day = text_date(F.substring("beginAt", 1, 10))
    if start is None or end is None:
        bounds = calls.agg(F.min(day).alias("s"), F.max(day).alias("e")).first()
        start = start or (bounds.s.isoformat() if bounds.s else None)
        end = end or ((bounds.e + dt.timedelta(days=1)).isoformat() if bounds.e else None)
    if start is None or end is None:
        return spark.createDataFrame([], "window_no int, window_start date, window_end date, "
                                         "calls bigint")
    s = F.to_date(F.lit(start))
    e = F.to_date(F.lit(end))
    n_windows = -(-(dt.date.fromisoformat(end) - dt.date.fromisoformat(start)).days // step_days)
    windows = (spark.range(0, max(n_windows, 0))
               .select((F.col("id") + 1).cast("int").alias("window_no"),
                       F.date_add(s, (F.col("id") * step_days).cast("int")).alias("window_start"))
               .withColumn("window_end", F.least(F.date_add("window_start", step_days), e)))
    counts = (calls.where((day >= s) & (day < e))
              .groupBy((F.floor(F.datediff(day, s) / step_days) + 1).cast("int").alias("window_no"))
              .agg(F.count(F.lit(1)).alias("calls")))
    return (windows.join(counts, "window_no", "left")
            .select("window_no", "window_start", "window_end",
                    F.coalesce(F.col("calls"), F.lit(0)).cast("bigint").alias("calls")))


def call_history(spark: SparkSession, windows: DataFrame, transport, schema: T.StructType, audit_path: str,
                 paging: rest.PagingSpec = rest.PagingSpec()) -> DataFrame:
    """Land the calls of every request window, each with its ``window_no``.

    ``windows`` has ``window_no``, ``window_start`` and ``window_end``, as
    :func:`backfill_windows` lists them.  Calls are fetched once and read from where
    they were landed.  The audit log gets one row per window with its calls.
    """
    started = lake.now_text()
    windows = windows.select("window_no", "window_start", "window_end")
    landed = rest.keyed_paged_scan(spark, windows, transport, schema, paging)
    counts = windows.join(landed.groupBy("window_no").agg(F.count("*").alias("calls")), "window_no", "left") \
        .select(F.date_format("window_start", "yyyyMMdd").alias("load_id"),
                F.coalesce("calls", F.lit(0)).alias("row_count"))
    lake.append_audit(spark, audit_path, lake.audit_rows_from_counts(
        counts, "landing", "call_history", "succeeded", started, lake.now_text(), "call_history", "1"))
    return landed.select(*schema.fieldNames(), "window_no")


def organizations_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest normalized version of each organization (update time, then load)."""
    return dedup.latest_per_key(normalize_organizations(spark, tables_dir), ["id"],
                                ["update_time", "load_id"])


ROLLING_WINDOW_CALLS_SQL = """
SELECT * FROM call_records
WHERE try_strptime(beginAt, '%Y-%m-%d %H:%M:%S') >= TIMESTAMP '2024-06-12 00:00:00'
  AND try_strptime(beginAt, '%Y-%m-%d %H:%M:%S') < TIMESTAMP '2024-06-18 00:00:00'
"""

AREA_TREE_FLATTEN_SQL = """
WITH c AS (SELECT value AS province_code, label AS province_label,
                  unnest(CASE WHEN len(children) > 0 THEN children ELSE [NULL] END) AS c
           FROM area_tree),
d AS (SELECT province_code, province_label, c.value AS city_code, c.label AS city_label,
             unnest(CASE WHEN len(c.children) > 0 THEN c.children ELSE [NULL] END) AS d
      FROM c)
SELECT province_code, province_label, city_code, city_label, d.value AS district_code,
       d.label AS district_label,
       province_code IN ('110000', '120000', '310000', '500000') AS is_municipality
FROM d
"""

BACKFILL_WINDOWS_SQL = """
WITH d AS (SELECT CAST(try_strptime(substr(beginAt, 1, 10), '%Y-%m-%d') AS DATE) AS day
           FROM call_records),
b AS (SELECT min(day) AS s, max(day) + 1 AS e FROM d),
w AS (SELECT k, s + CAST(6 * k AS INTEGER) AS ws, e FROM b, range(0, CAST(ceil((e - s) / 6.0) AS BIGINT)) t(k))
SELECT CAST(k + 1 AS INTEGER) AS window_no, ws AS window_start,
       least(ws + 6, e) AS window_end,
       (SELECT count(*) FROM d WHERE d.day >= ws AND d.day < least(ws + 6, e)) AS calls
FROM w
"""
