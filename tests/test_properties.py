"""Generated inputs: minute rounding and user-date parsing agree with plain Python versions."""

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spokehouse.functions import parse_user_date, whole_minutes

BASE = dt.datetime(2024, 3, 10, 1, 0, 0)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.integers(min_value=-3 * 86400, max_value=3 * 86400), min_size=1, max_size=200))
def test_minutes_round_like_decimal_half_up(spark, seconds):
    rows = [(BASE, BASE + dt.timedelta(seconds=s)) for s in seconds]
    got = [r[0] for r in spark.createDataFrame(rows, "s timestamp_ntz, e timestamp_ntz")
           .select(whole_minutes("s", "e")).collect()]
    want = [int((Decimal(s) / 60).quantize(Decimal(1), rounding=ROUND_HALF_UP)) for s in seconds]
    assert got == want


def _python_parse(text):
    if text is None:
        return None
    t = text.strip()
    try:
        if re.fullmatch(r"[0-9]{2}/[0-9]{2}/[0-9]{4}", t):
            return dt.datetime.strptime(t, "%m/%d/%Y").date()
        if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", t):
            return dt.date.fromisoformat(t)
    except ValueError:
        return None
    return None


date_texts = st.one_of(
    st.none(),
    st.builds(lambda m, d, y, pad: pad + f"{m:02d}/{d:02d}/{y:04d}" + pad,
              st.integers(0, 13), st.integers(0, 32), st.integers(1900, 2030), st.sampled_from(["", " ", "\t"])),
    st.builds(lambda m, d, y: f"{y:04d}-{m:02d}-{d:02d}", st.integers(0, 13), st.integers(0, 32),
              st.integers(1900, 2030)),
    st.builds(lambda m, d, y: f"{m}/{d}/{y}", st.integers(1, 12), st.integers(1, 9), st.integers(1900, 2030)),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(date_texts, min_size=1, max_size=200))
def test_user_dates_parse_like_python(spark, texts):
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string")
           .select(parse_user_date(F.col("t"))).collect()]
    assert got == [_python_parse(t) for t in texts]
