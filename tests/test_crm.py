"""CRM normalizers: edge cases on hand-built records and brute-force checks."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from quayline.functions import custom_fields as cf
from quayline.functions.text import canonical_int_text, url_extension
from quayline.plans import crm
from tests.oracle import duck

FIELD = ("struct<id:bigint,fieldCode:string,fieldName:string,contentType:string,content:string,"
         "optionList:array<struct<key:string,value:string,"
         "subOptionList:array<struct<key:string,value:string>>>>>")


def _opts(*pairs):
    return [(k, v, None) for k, v in pairs]


def test_canonical_text(spark):
    df = spark.createDataFrame([("007",), (" 2",), ("3.0",), ("-0",), ("abc",), (None,)], "x string")
    got = [r[0] for r in df.select(canonical_int_text("x")).collect()]
    assert got == ["7", "2", "3.0", "0", "abc", None]


def test_field_decoding(spark):
    opts = _opts(("1", "One"), ("2", "Two\xa0 X"), ("007", "Seven"))
    rows = [([(1, "A", "a", "droplist", "1", opts), (2, "A", "a", "droplist", "7", opts)],),
            ([(1, "B", "b", "checkbox", "[2,1,99]", opts)],),
            ([],), (None,)]
    df = spark.createDataFrame(rows, f"f array<{FIELD}>")
    out = df.select(
        cf.scalar_label(cf.last_field("f", "A")).alias("a"),
        cf.decoded_labels(cf.last_field("f", "B"), strip_whitespace=True).alias("b"),
        cf.last_field("f", "Z").alias("z")).collect()
    assert out[0].a == "Seven"            # last duplicate wins, '007' matches '7'
    assert out[1].b == ["TwoX", "One"]    # content order, unknown dropped, blanks removed
    assert out[2].a is None and out[2].z is None
    assert out[3].a is None and out[3].b is None


def test_option_flags_exact_membership(spark):
    rows = [("u1", [(103, "C103", "w", "checkbox", "[12]", _opts(("1", "a"), ("2", "b")))]),
            ("u2", [(103, "C103", "w", "checkbox", '["2"]', _opts(("1", "a"), ("2", "b")))])]
    df = spark.createDataFrame(rows, f"externalUserId string, customFields array<{FIELD}>") \
        .withColumns({"name": F.lit("n"), "corpId": F.lit(None).cast("string"),
                      "gender": F.lit(3),
                      "externalTags": F.lit(None).cast("array<struct<tagName:string>>"),
                      "flowUsers": F.array(
                          F.struct(F.lit("a").alias("userId"), F.lit("2024-01-02").alias("addTime")),
                          F.struct(F.lit("b").alias("userId"), F.lit("2024-01-02").alias("addTime")),
                          F.struct(F.lit("c").alias("userId"), F.lit("2024-01-01").alias("addTime"))),
                      "updateTime": F.lit("t"), "load_id": F.lit("l")})
    out = {r.external_user_id: r for r in crm.normalize_contacts_df(df).collect()}
    assert (out["u1"].is_potential, out["u1"].is_important) == ("N", "N")
    assert (out["u2"].is_potential, out["u2"].is_important) == ("N", "Y")
    assert out["u1"].follow_users == ["a", "b"] and out["u1"].tags is None
    assert out["u1"].corp_id == "0" and out["u1"].gender_label is None


def test_text_helpers(spark):
    df = spark.createDataFrame([("1:02:00",), ("1:02:01",), ("5:30",), ("12:00",), ("90",), ("",)],
                               "d string")
    assert [r[0] for r in df.select(crm.duration_minutes(F.col("d"))).collect()] == \
        [62, 63, 6, 12, None, None]
    t = spark.createDataFrame([("09：30 AM",), ("2:15 PM",), ("",), (None,)], "t string")
    assert [r[0] for r in t.select(crm.clean_time_text(F.col("t"))).collect()] == \
        ["09:30", "2:15", None, None]
    u = spark.createDataFrame([("https://h.x/a/b.mp3?sig=1.2",), ("https://h.x/a/c.wav",)], "u string")
    assert [r[0] for r in u.select(url_extension("u")).collect()] == [".mp3", ".wav"]


def test_backfill_windows_tile(spark, scratch):
    dates = ["2024-01-01 10:00:00", "2024-01-06 23:00:00", "2024-01-07 00:00:00",
             "2024-01-13 08:00:00"]
    df = spark.createDataFrame([(d,) for d in dates], "beginAt string")
    df.write.parquet(f"{scratch}/call_records.parquet")
    out = crm.backfill_windows(spark, scratch).orderBy("window_no").collect()
    assert [(r.window_no, str(r.window_start), str(r.window_end), r.calls) for r in out] == [
        (1, "2024-01-01", "2024-01-07", 2), (2, "2024-01-07", "2024-01-13", 1),
        (3, "2024-01-13", "2024-01-14", 1)]


def test_rolling_bounds():
    assert crm.rolling_window_bounds("2024-06-15 13:45:00") == \
        ("2024-06-12 00:00:00", "2024-06-18 00:00:00")


def test_call_records_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    con = duck(tables)
    roster = con.execute("SELECT user_ids, user_names FROM agent_roster "
                         "WHERE role = 'call_center'").fetchone()
    first = {}
    for uid, name in zip(*roster):
        first.setdefault(name, uid)
    calls = con.execute("SELECT callId, agentName FROM call_records").fetchall()
    got = sorted((r.call_id, r.agent_user_id) for r in
                 crm.normalize_call_records(spark, tables).select("call_id", "agent_user_id")
                 .collect())
    want = sorted((c, first.get(a)) for c, a in calls)
    assert got == want


def test_contacts_latest_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    con = duck(tables)
    want = dict(con.execute(
        "SELECT externalUserId, max((updateTime, load_id)) FROM contacts GROUP BY 1").fetchall())
    got = crm.contacts_latest(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.updateTime, r.load_id) == tuple(want[r.externalUserId])


def test_meeting_minutes_and_daily_stats_totals(spark, data_root):
    tables = f"{data_root}/sf0.01"
    con = duck(tables)
    n_meet_ids = con.execute("SELECT count(DISTINCT id) FROM visits "
                             "WHERE visitType = 'meeting'").fetchone()[0]
    agg = crm.meeting_minutes_by_user(spark, tables).agg(F.sum("meetings")).first()[0]
    assert agg == n_meet_ids
    n_calls = con.execute("SELECT count(DISTINCT callId) FROM call_records").fetchone()[0]
    assert crm.call_agent_daily_stats(spark, tables).agg(F.sum("calls")).first()[0] == n_calls


def test_visit_union_counts(spark, data_root):
    tables = f"{data_root}/odd"
    n = duck(tables).execute("SELECT count(*) FROM visits WHERE visitType IN "
                             "('meeting', 'chat', 'phone')").fetchone()[0]
    u = crm.visit_feed_union(spark, tables)
    assert u.count() == n and u.columns == crm.VISIT_UNION_COLUMNS


def test_organizations_latest_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    want = dict(duck(tables).execute(
        "SELECT id, max((updateTime, load_id)) FROM organizations GROUP BY 1").fetchall())
    got = crm.organizations_latest(spark, tables).collect()
    assert len(got) == len(want)
    for r in got:
        assert (r.update_time, r.load_id) == tuple(want[r.id])


def test_company_profile_brute_force(spark, data_root):
    tables = f"{data_root}/odd"
    latest_contacts = {r.externalUserId: (r.corpId if r.corpId not in (None, "") else "0")
                       for r in crm.contacts_latest(spark, tables).collect()}
    orgs = {r.id: r for r in crm.organizations_latest(spark, tables).collect()}
    got = {r.external_user_id: r for r in crm.contact_company_profile(spark, tables).collect()}
    assert set(got) == set(latest_contacts)
    for uid, corp in latest_contacts.items():
        org = orgs.get(corp) if corp != "0" else None
        assert got[uid].corp_id == corp
        assert got[uid].corp_name == (org.corp_name if org else None)
        assert got[uid].size_band == (org.size_band if org else None)


def test_sql_statements(spark, data_root):
    from tests.oracle import assert_same_rows
    for folder in ("sf0.01", "odd"):
        tables = f"{data_root}/{folder}"
        con = duck(tables)
        assert_same_rows(crm.rolling_window_calls(spark, tables), con, crm.ROLLING_WINDOW_CALLS_SQL)
        assert_same_rows(crm.area_tree_flatten(spark, tables), con, crm.AREA_TREE_FLATTEN_SQL)
        assert_same_rows(crm.backfill_windows(spark, tables), con, crm.BACKFILL_WINDOWS_SQL)
        assert_same_rows(crm.contact_history(spark, tables), con, crm.CONTACT_HISTORY_SQL)


def test_contact_periods(spark):
    # Made-up versions: a value that returns later starts a new period.
    rows = [("c1", "A", None, 1, "t1", "1"), ("c1", "A", None, 1, "t1", "1"), ("c1", "A", None, 1, "t2", "2"),
            ("c1", "B", None, 1, "t3", "2"), ("c1", "C", None, 1, "t3", "3"), ("c1", "A", None, 1, "t4", "4")]
    contacts = spark.createDataFrame(rows, "externalUserId string, name string, corpId string, gender int, "
                                           "updateTime string, load_id string")
    got = sorted((r.valid_from, r.valid_to, r.name, r.versions) for r in crm.contact_periods(contacts).collect())
    assert got == [("t1", "t3", "A", 2), ("t3", "t4", "C", 1), ("t4", None, "A", 1)]
