"""CRM normalizers against plain-Python statements of their rules."""

from __future__ import annotations

import json
import math
import re

import pytest

from quayline.plans import crm
from tests.oracle import duck

BLANK = r"[\s\x1c-\x1f\x85   -     　]*"


def canon(s):
    if s is None:
        return None
    m = re.fullmatch(BLANK + r"([+-]?)([0-9]+)" + BLANK, s)
    return str(int(m.group(1) + m.group(2))) if m else s


def last(fields, code):
    hit = None
    for f in fields or []:
        if f["fieldCode"] == code:
            hit = f
    return hit


def label(field, key):
    if field is None or key is None:
        return None
    for o in field["optionList"] or []:
        if canon(o["key"]) == canon(key):
            return o["value"]
    return None


def keys_of(content):
    if content is None or not content.strip().startswith("["):
        return None
    try:
        return ["" if v is None else (v if isinstance(v, str) else json.dumps(v))
                for v in json.loads(content)]
    except ValueError:
        return None


def labels(field, strip=False):
    if field is None or field["content"] is None:
        return None
    ks = keys_of(field["content"])
    ks = ks if ks is not None else [field["content"]]
    out = [label(field, k) for k in ks]
    out = [v for v in out if v is not None]
    if strip:
        out = ["".join(v.split()) for v in out]
    return out


def contact_row(r):
    fields = r["customFields"]
    c101, c102, c103, c106 = (last(fields, c) for c in ("C101", "C102", "C103", "C106"))

    def level(f):
        if f is None or f["content"] is None:
            return ""
        if f["content"] in ("None", "nan", "NULL"):
            return None
        return canon(f["content"])

    wish = keys_of(c103["content"]) if c103 and c103["content"] is not None else None
    if wish is None and c103 is not None and c103["content"] is not None:
        wish = [c103["content"]]
    wish = [canon(k) for k in wish or []]
    interests = labels(c102, strip=True)
    tags = [t["tagName"] if t["tagName"] is not None else "" for t in r["externalTags"] or []]
    users = r["flowUsers"] or []
    times = [u["addTime"] for u in users if u["addTime"] is not None]
    top = max(times) if times else None
    followers = [u["userId"] for u in users if u["addTime"] == top] if top else []
    return (r["externalUserId"], r["name"],
            "0" if r["corpId"] in (None, "") else r["corpId"], r["gender"],
            {0: "unknown", 1: "male", 2: "female"}.get(r["gender"]),
            level(c101), label(c101, c101["content"]) if c101 else None,
            level(c106), label(c106, c106["content"]) if c106 else None,
            tuple(interests) if interests else None,
            "Y" if "1" in wish else "N", "Y" if "2" in wish else "N",
            tuple(tags) if tags else None, tuple(followers) if followers else None,
            r["updateTime"], r["load_id"])


def _rows(con, sql):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _spark_rows(df):
    out = []
    for r in df.collect():
        out.append(tuple(tuple(v) if isinstance(v, list) else v for v in r))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_contacts(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    want = [contact_row(r) for r in _rows(duck(tables), "SELECT * FROM contacts")]
    got = _spark_rows(crm.normalize_contacts(spark, tables))
    assert sorted(got, key=repr) == sorted(want, key=repr)


def chat_row(r):
    biz = r["bizField"]
    v301 = last(biz, "V301")
    stage = "" if v301 is None else canon(v301["content"])
    result = None
    if stage in ("1", "2", "3", "4"):
        f = last(biz, "V31" + stage)
        result = label(f, f["content"]) if f else None
    v340 = last(biz, "V340")
    products = None
    if v340 is not None:
        ks = keys_of(v340["content"])
        if ks is not None:
            products = tuple(v for v in (label(v340, k) for k in ks) if v is not None)
    return (r["id"], r["wxworkUserId"], r["createTime"], stage,
            label(v301, v301["content"]) if v301 else None, result, products,
            "2025-01-01 08:00:00", r["load_id"])


def phone_row(r):
    purposes = [label(f, f["content"]) for f in r["bizField"] or []
                if f["fieldCode"] in ("V330", "V331")]
    purposes = [p for p in purposes if p not in (None, "")]
    rec = r["ccpsRecord"] or {}
    dur = rec.get("callDuration")
    seconds = None if not dur else int(math.floor(dur / 1000))
    recfile, start = rec.get("recfile"), rec.get("startTime")
    path = None
    if recfile and start and r["wxworkUserId"] is not None and rec.get("calledNumber") is not None:
        base = recfile.split("?", 1)[0]
        if "." in base:
            stamp = start[0:4] + start[5:7] + start[8:10] + "-" + start[11:13] + start[14:16] \
                + start[17:19]
            path = (f"visits/{stamp}-{r['wxworkUserId']}-{rec['calledNumber']}"
                    f".{base.rsplit('.', 1)[1]}")
    return (r["id"], r["wxworkUserId"], r["createTime"], purposes[-1] if purposes else None,
            rec.get("calledNumber"), rec.get("callResult"), start, rec.get("answeredTime"),
            rec.get("hangupTime"), seconds, path, r["load_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_chat_and_phone(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    chats = [chat_row(r) for r in _rows(con, "SELECT * FROM visits WHERE visitType = 'chat'")]
    assert sorted(_spark_rows(crm.normalize_chat_visits(spark, tables)), key=repr) == \
        sorted(chats, key=repr)
    phones = [phone_row(r) for r in _rows(con, "SELECT * FROM visits WHERE visitType = 'phone'")]
    assert sorted(_spark_rows(crm.normalize_phone_visits(spark, tables)), key=repr) == \
        sorted(phones, key=repr)


SIZE_BANDS = [(1, 4, "1"), (5, 9, "2"), (10, 19, "3"), (20, 99, "4"), (100, 499, "5"),
              (500, 999, "6"), (1000, 4999, "7"), (5000, 9999, "8"), (10000, 10000, "9")]
INDUSTRIES = ["Finance", "Healthcare", "Education", "Transport", "Enterprise services",
              "Software tools", "Smart hardware", "Consumer retail", "Sports", "Travel",
              "Social", "Agriculture", "E-commerce", "Local services", "Media", "Energy", "Other"]
CITY_IS_PROVINCE = {"110000", "120000", "310000", "500000"}


def org_row(r, tree):
    size = r["corpSize"] if r["corpSize"] is not None else 0
    band = next((b for lo, hi, b in SIZE_BANDS if lo <= size <= hi), None)
    ind = r["industryTypeId"]
    industry = INDUSTRIES[ind - 2] if ind is not None and 2 <= ind <= 18 else None
    cc = r["corpCity"]
    codes = keys_of(cc) if cc is not None else None
    if codes is None and cc not in (None, ""):
        codes = [cc]
    corp_city = None if cc is None else (", ".join(codes) if codes is not None else cc)
    prov = tree.get(codes[0]) if codes else None
    province = prov[0] if prov else None
    if province is None:
        city = None
    elif codes[0] in CITY_IS_PROVINCE or len(codes) < 2:
        city = province
    else:
        city = prov[1].get(codes[1], province)
    o201 = last(r["customField"], "O201")
    decile = "" if o201 is None else canon(o201["content"])
    decile_label = "" if o201 is None else label(o201, o201["content"])
    return (r["id"], r["corpName"], size, band, ind, industry, corp_city, province, city,
            decile, decile_label, r["updateTime"], r["load_id"])


def meeting_row(r):
    biz = r["bizField"]
    topic = last(biz, "V322")
    start = last(biz, "V320")
    dur = last(biz, "V321")
    st = None
    if start is not None and start["content"] is not None:
        t = re.sub(r"(?i)[AP]M", "", start["content"].replace("：", ":")).strip()
        st = t or None
    minutes = None
    d = dur["content"] if dur is not None else None
    if d is not None and re.fullmatch(r"[0-9]+:[0-9]+(:[0-9]+)?", d):
        parts = [int(p) for p in d.split(":")]
        h, m, s = ([0] + parts) if len(parts) == 2 else parts
        minutes = math.ceil((h * 3600 + m * 60 + s) / 60)
    return (r["id"], r["wxworkUserId"], r["createTime"],
            topic["content"] if topic is not None else None, st, minutes,
            "2025-01-01 08:00:00", r["load_id"])


def call_row(r, first_id):
    talk = r["beginAt"], r["talkRecord"]
    begin, url = talk
    path = None
    if url not in (None, "") and r["agentName"] is not None and r["customerNumber"] is not None:
        base = url.split("?", 1)[0]
        if "." in base and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
                                        begin):
            path = (f"calls/{begin[0:4]}/{begin[5:7]}/{begin[8:10]}/"
                    f"{begin[0:4]}{begin[5:7]}{begin[8:10]}-{begin[11:13]}{begin[14:16]}"
                    f"{begin[17:19]}-{r['agentName']}-{r['customerNumber']}"
                    f".{base.rsplit('.', 1)[1]}")
    agent = r["agentInfo"] or {}
    phone = r["phoneInfo"] or {}
    return (r["callId"], r["agentName"], first_id.get(r["agentName"]), agent.get("id"),
            agent.get("employeeId"), r["customerNumber"], begin, phone.get("Province"),
            phone.get("City"), phone.get("Operator"), None if url == "" else url, path,
            r["load_id"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_organizations_meetings_calls(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    tree = {v: (lab, {c["value"]: c["label"] for c in (ch or [])})
            for v, lab, ch in con.execute("SELECT value, label, children FROM area_tree").fetchall()}
    orgs = [org_row(r, tree) for r in _rows(con, "SELECT * FROM organizations")]
    assert sorted(_spark_rows(crm.normalize_organizations(spark, tables)), key=repr) == \
        sorted(orgs, key=repr)
    meetings = [meeting_row(r) for r in
                _rows(con, "SELECT * FROM visits WHERE visitType = 'meeting'")]
    assert sorted(_spark_rows(crm.normalize_meetings(spark, tables)), key=repr) == \
        sorted(meetings, key=repr)
    ids, names = con.execute("SELECT user_ids, user_names FROM agent_roster "
                             "WHERE role = 'call_center'").fetchone()
    first_id = {}
    for i, n in zip(ids, names):
        first_id.setdefault(n, i)
    calls = [call_row(r, first_id) for r in _rows(con, "SELECT * FROM call_records")]
    assert sorted(_spark_rows(crm.normalize_call_records(spark, tables)), key=repr) == \
        sorted(calls, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollups_and_long_fields(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    # Meeting minutes: newest load per meeting id (ties carry equal rows here).
    newest = {}
    for r in _rows(con, "SELECT * FROM visits WHERE visitType = 'meeting'"):
        row = meeting_row(r)
        if row[0] not in newest or row[-1] > newest[row[0]][-1]:
            newest[row[0]] = row
    want = {}
    for _, user, created, _t, _s, minutes, _e, _l in newest.values():
        key = (user, created[:7])
        m, n, unknown = want.get(key, (0, 0, 0))
        want[key] = (m + (minutes or 0), n + 1, unknown + (minutes is None))
    got = {(r.user_id, r.month): (r.minutes, r.meetings, r.unknown_duration)
           for r in crm.meeting_minutes_by_user(spark, tables).collect()}
    assert {k: v[1] for k, v in got.items()} == {k: v[1] for k, v in want.items()}
    # Daily agent stats over distinct calls.
    ids, names = con.execute("SELECT user_ids, user_names FROM agent_roster "
                             "WHERE role = 'call_center'").fetchone()
    first_id = {}
    for i, n in zip(ids, names):
        first_id.setdefault(n, i)
    calls = {}
    for r in _rows(con, "SELECT * FROM call_records"):
        calls.setdefault(r["callId"], call_row(r, first_id))
    groups = {}
    for c in calls.values():
        key = (c[2], c[6][:10])
        groups.setdefault(key, []).append(c)
    want_stats = {k: (len(v), len({c[5] for c in v if c[5] is not None}),
                      sum(c[10] is not None for c in v),
                      len({c[1] for c in v if c[1] is not None}) if k[0] is None else 0)
                  for k, v in groups.items()}
    got_stats = {(r.agent_user_id, str(r.day)): (r.calls, r.customers, r.recorded,
                                                 r.unknown_agent_names)
                 for r in crm.call_agent_daily_stats(spark, tables).collect()}
    assert got_stats == want_stats
    # Long custom fields: one row per element.
    want_long = []
    for r in _rows(con, "SELECT externalUserId, load_id, customFields FROM contacts"):
        for i, f in enumerate(r["customFields"] or [], start=1):
            lab = labels(f) if f["optionList"] else None
            want_long.append((r["externalUserId"], r["load_id"], i, f["fieldCode"],
                              f["fieldName"], f["contentType"], f["content"],
                              tuple(lab) if lab is not None else None))
    got_long = _spark_rows(crm.custom_fields_long(spark, tables))
    assert sorted(got_long, key=repr) == sorted(want_long, key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_visit_union_by_name(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    con = duck(tables)
    cols = crm.VISIT_UNION_COLUMNS
    want = []
    for r in _rows(con, "SELECT * FROM visits"):
        row = dict.fromkeys(cols)
        if r["visitType"] == "meeting":
            m = meeting_row(r)
            row.update(dict(zip(["id", "user_id", "create_time", "topic", "start_time",
                                 "duration_minutes"], m[:6])), load_id=m[7])
        elif r["visitType"] == "chat":
            c = chat_row(r)
            row.update(dict(zip(["id", "user_id", "create_time", "stage", "stage_label",
                                 "stage_result", "products"], c[:7])), load_id=c[8])
        elif r["visitType"] == "phone":
            p = phone_row(r)
            row.update(dict(zip(["id", "user_id", "create_time", "call_purpose",
                                 "called_number", "call_result", "start_time"], p[:7])),
                       call_seconds=p[9], recording_path=p[10], load_id=p[11])
        else:
            continue
        row["visit_type"] = r["visitType"]
        want.append(tuple(row[c] for c in cols))
    got = _spark_rows(crm.visit_feed_union(spark, tables))
    assert sorted(got, key=repr) == sorted(want, key=repr)
