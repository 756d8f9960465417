"""Entity normalization compiled from declarative field specs.

A spec is an ordered list of output columns, each saying where its value
comes from: a record path, a custom-field code (raw, label or label list),
the last element of a nested list, a plucked list, feed tags, a constant or
the run's local time.  ``normalize_records`` compiles the spec into a single
``select`` of built-in expressions, so every entity normalizes as a narrow
map over its records.  Later entries of the same name replace earlier ones,
so defaults can override mapped fields.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions import custom_fields as cf
from quayline.functions import text


@dataclass(frozen=True)
class Out:
    """One output column of an entity spec."""

    name: str
    kind: str = "path"
    source: str | None = None
    code: str | None = None
    value: object = None


def path(name: str, source: str | None = None) -> Out:
    return Out(name, "path", source or name)


def custom(name: str, fields: str, code: str) -> Out:
    """Canonical content of the last element with ``code``; '' when absent."""
    return Out(name, "custom", fields, code)


def custom_label(name: str, fields: str, code: str) -> Out:
    return Out(name, "custom_label", fields, code)


def custom_labels(name: str, fields: str, code: str) -> Out:
    return Out(name, "custom_labels", fields, code)


def first_label(name: str, fields: str, code: str) -> Out:
    return Out(name, "first_label", fields, code)


def last(name: str, source: str, field: str) -> Out:
    """``field`` of the last element of the list at ``source``."""
    return Out(name, "last", source, value=field)


def pluck(name: str, source: str, field: str) -> Out:
    """``field`` of every element of the list at ``source`` (NULL as '')."""
    return Out(name, "pluck", source, value=field)


def constant(name: str, value) -> Out:
    return Out(name, "constant", value=value)


def feed_url(name: str, source: str) -> Out:
    return Out(name, "feed_url", source)


def feed_type(name: str, source: str, markers: tuple[str, str]) -> Out:
    return Out(name, "feed_type", source, value=markers)


def run_time(name: str) -> Out:
    return Out(name, "run_time")


def compile_out(o: Out, local_time: str) -> Column:
    if o.kind == "path":
        return F.col(o.source)
    if o.kind == "custom":
        return cf.content_or_blank(cf.last_field(o.source, o.code))
    if o.kind == "custom_label":
        return cf.scalar_label(cf.last_field(o.source, o.code))
    if o.kind == "custom_labels":
        return cf.empty_to_null(cf.decoded_labels(cf.last_field(o.source, o.code), strip_whitespace=True))
    if o.kind == "first_label":
        return cf.first_label(cf.last_field(o.source, o.code))
    if o.kind == "last":
        return cf.last_element(o.source)[o.value]
    if o.kind == "pluck":
        return F.transform(o.source, lambda e: F.coalesce(e[o.value].cast("string"), F.lit("")))
    if o.kind == "constant":
        return F.lit(None).cast("string") if o.value is None else F.lit(o.value)
    if o.kind == "feed_url":
        return text.feed_url(o.source)
    if o.kind == "feed_type":
        return text.feed_type(o.source, o.value)
    if o.kind == "run_time":
        return F.lit(local_time)
    raise ValueError(f"unknown field kind {o.kind!r}")


def normalize_records(records: DataFrame, spec: Sequence[Out],
                      local_time: str = "2025-01-01 08:00:00") -> DataFrame:
    """One flat row per record, columns in spec order (later names win)."""
    cols: dict[str, Column] = {}
    for o in spec:
        cols.pop(o.name, None)
        cols[o.name] = compile_out(o, local_time)
    return records.select(*[c.alias(n) for n, c in cols.items()])


# Entity specs for record shapes that have no table in the sample data.

OPPORTUNITY = [
    path("name"), path("business_category_name", "businessCategoryName"),
    path("product_name", "productName"), path("sale_process_name", "saleProcessName"),
    path("external_user_name", "externalUserName"), path("external_user_id", "externalUserId"),
    path("union_id", "unionId"), path("corp_id", "corpId"), path("corp_name", "corpName"),
    path("corp_his_code", "corpHisCode"), path("create_time", "createTime"),
    path("wxwork_user_id", "wxworkUserId"), path("master_user_name", "masterUserName"),
    path("flow_user_id", "flowUserId"), path("flow_user_name", "flowUserName"),
    path("pre_sale_amount", "preSaleAmount"), path("pre_sign_date", "preSignDate"),
    constant("feed_type", "2"),
]

# Whether the customer of an opportunity handed in the application form.
OPPORTUNITY_FORM = [
    path("name"), path("corp_id", "corpId"), path("create_time", "createTime"),
    custom("is_submit_application_form", "customField", "O202"), constant("feed_type", "2"),
    run_time("etl_time"), path("load_id"),
]

# Devices of a hospital.
EQUIPMENT = [
    path("id"), custom("devices_num", "bizField", "C108"), custom_label("host_brand_1", "bizField", "C101"),
    custom("host_brand_2", "bizField", "C105"), custom_label("injector_brand", "bizField", "C106"),
    first_label("injector_model", "bizField", "C107"), custom_labels("host_model", "bizField", "C102"),
    run_time("etl_time"), path("load_id"),
]

# The follower that a chat customer's record lists last.
CHAT_FOLLOWER = [
    path("user_id", "externalUserId"), last("agent_user_id", "flowUsers", "userId"),
    last("follow_time", "flowUsers", "addTime"), feed_url("feed", "requestUrl"), run_time("etl_time"),
    path("load_id"),
]

# Messages share a table with visits, whose other columns they leave empty.
SMS = [
    path("scrm_id", "id"), path("ucode", "externalUserId"), path("created", "createTime"),
    path("msg_content", "textContent"), path("operator", "creator"), path("cwid", "createWxworkUserId"),
    *(constant(name, None) for name in (
        "remarks", "last_follow_time", "communication_stage", "stage_detail", "is_recruit", "follow_up", "follow_type",
        "send_email", "follow_state", "complete_time", "manner", "merit", "product", "name", "mobile")),
    run_time("last_updt_time"), constant("feed_type", "2"), path("load_id"),
]

COURSE_SUBMISSION = [
    path("submit_id", "submitId"), path("course_id", "courseId"), path("course_title", "courseTitle"), path("avatar"),
    path("calendar_id", "calendarId"), path("calendar_title", "calendarTitle"), path("user_id", "userId"),
    path("user_name", "userName"), path("user_mobile", "userMobile"), path("unionid"),
    path("external_user_id", "externalUserId"), path("duration"), path("study_duration", "studyDuration"),
    path("answer_score", "answerScore"), path("question_count", "questionCount"), path("choice_count", "choiceCount"),
    path("choice_correct_count", "choiceCorrectCount"), path("created_at", "createdAt"), path("updated_at", "updatedAt"),
    path("load_id"),
]

# Which agent follows a customer, and since when.
ASSIGNMENT = [
    path("external_user_id", "externalUserId"), path("user_id", "wxworkUserId"), path("user_name", "wxworkUserName"),
    path("begin_time", "beginTime"), run_time("etl_time"), path("load_id"),
]

BROWSING = [
    path("id"), path("desc"),
    last("customer_name", "dataRadarResponse.material4DataRadarResponseList", "customerName"),
    last("view_count", "dataRadarResponse.material4DataRadarResponseList", "count"),
    last("material_title", "dataRadarResponse.material4DataRadarResponseList", "materialTitle"),
    last("material_type", "dataRadarResponse.material4DataRadarResponseList", "materialType"),
    last("duration", "dataRadarResponse.material4DataRadarResponseList", "duration"),
    run_time("etl_time"),
]

CHAT_CUSTOMER = [
    path("external_user_id", "externalUserId"), path("type"),
    last("ext_id", "followUser", "extId"), last("remark", "followUser", "remark"),
    last("remark_mobiles", "followUser", "remarkMobiles"),
    last("remark_corp_name", "followUser", "remarkCorpName"),
    last("follow_create_time", "followUser", "createTime"),
    run_time("etl_time"),
]


def material_feed(url_field: str, markers: tuple[str, str]) -> list[Out]:
    """A material feed: the link without its query and its feed type."""
    return [path("id"), feed_url("feed", url_field), feed_type("feed_type", url_field, markers),
            run_time("etl_time")]
