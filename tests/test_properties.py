"""Property tests: dense ids against a brute-force ranking, time parsing against a strict parser."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starforge.functions.timestamps import parse_trip_time
from starforge.operators.keys import dense_ids

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

values = st.one_of(st.none(), st.sampled_from([-1.5, -0.0, 0.0, 0.5, 2.0, 40.7, 1e9]))
pairs = st.lists(st.tuples(values, values), min_size=0, max_size=40)


def _rank(rows):
    def norm(v):
        return None if v is None else v + 0.0

    distinct = sorted({(norm(a), norm(b)) for a, b in rows}, key=lambda p: tuple((0, 0.0) if v is None else (1, v) for v in p))
    return {p: i for i, p in enumerate(distinct)}


@SETTINGS
@given(rows=pairs, parts=st.integers(min_value=1, max_value=6), adaptive=st.booleans())
def test_dense_ids_equal_brute_force(spark, rows, parts, adaptive):
    spark.conf.set("spark.sql.adaptive.enabled", str(adaptive).lower())
    try:
        df = spark.createDataFrame(rows, "a double, b double").repartition(parts).distinct()
        keyed = dense_ids(df, ["a", "b"], "id")
        got = {(r["a"], r["b"]): r["id"] for r in keyed.df.collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert got == _rank(rows)
    assert keyed.rows == len(got)


STRICT = re.compile(r"\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(\.\d{1,6})?\s*")


def _strict(text):
    if text is None:
        return None
    m = STRICT.fullmatch(text)
    if not m:
        return None
    try:
        base = dt.datetime.strptime(m.group(1), "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return None
    if base.year < 1:
        return None
    frac = m.group(2) or ""
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    return base.replace(microsecond=micros)


moments = st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 12, 31))


@st.composite
def trip_texts(draw):
    moment = draw(moments)
    digits = draw(st.integers(min_value=0, max_value=7))
    text = moment.strftime("%Y-%m-%d %H:%M:%S")
    if digits:
        text += "." + f"{moment.microsecond:06d}"[:digits].ljust(digits, "0")
    text = draw(st.sampled_from(["", " ", "  "])) + text + draw(st.sampled_from(["", " ", "\t"]))
    mangle = draw(st.sampled_from(["none", "none", "T", "day32", "hour24", "drop_seconds", "junk"]))
    if mangle == "T":
        text = text.replace(" ", "T", 1) if text.strip() == text else text.replace(":", "-", 1)
    elif mangle == "day32":
        text = text.replace(moment.strftime("-%d "), "-32 ", 1)
    elif mangle == "hour24":
        text = text.replace(moment.strftime(" %H:"), " 24:", 1)
    elif mangle == "drop_seconds":
        text = text.strip()[:16]
    elif mangle == "junk":
        text = text + "x"
    return text


@SETTINGS
@given(texts=st.lists(st.one_of(st.none(), trip_texts()), min_size=1, max_size=30))
def test_time_parsing_equals_strict_parser(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_trip_time("s")).collect()]
    assert got == [_strict(t) for t in texts]
