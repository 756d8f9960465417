"""Property tests: Column helpers agree with plain statements of their rules."""

from __future__ import annotations

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayline.functions.text import canonical_int_text
from quayline.plans import crm


def canonical(s):
    if s is None:
        return None
    m = re.fullmatch(r"\s*([+-]?)([0-9]+)\s*", s)
    if not m:
        return s
    return str(int(m.group(1) + m.group(2)))


def minutes(s):
    if s is None or not re.fullmatch(r"[0-9]+:[0-9]+(:[0-9]+)?", s):
        return None
    parts = [int(p) for p in s.split(":")]
    h, m, sec = ([0] + parts) if len(parts) == 2 else parts
    return math.ceil((h * 3600 + m * 60 + sec) / 60)


texts = st.one_of(st.none(), st.from_regex(r"\s{0,2}[+-]?[0-9]{1,6}\s{0,2}", fullmatch=True),
                  st.text(alphabet="0123456789.:- abc", max_size=8))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(texts, min_size=1, max_size=200))
def test_canonical_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(canonical_int_text("v")).collect()]
    assert got == [canonical(v) for v in values]


durations = st.one_of(st.none(), st.from_regex(r"[0-9]{1,2}(:[0-9]{1,2}){1,2}", fullmatch=True),
                      st.text(alphabet="0123456789:", max_size=8))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(durations, min_size=1, max_size=200))
def test_duration_matches_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(crm.duration_minutes(F.col("v"))).collect()]
    assert got == [minutes(v) for v in values]
