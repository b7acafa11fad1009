"""The lenient reading against a direct Python statement of its rule, on
generated texts (well-formed, overflowing, padded, truncated and junk)."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from coldbrew.functions import lenient_timestamp

_RULE = re.compile(r"^[ \t]*(\d+)-[ \t]*(\d+)-[ \t]*(\d+) [ \t]*(\d+):[ \t]*(\d+):[ \t]*(\d+)")
_FIRST = datetime.date(1, 1, 1).toordinal()
_LAST = datetime.date(9999, 12, 31).toordinal()


def expected(text: str | None) -> datetime.datetime | None:
    """1 January of Y, plus M-1 months, D-1 days, h hours, m minutes, s seconds."""
    if text is None:
        return None
    m = _RULE.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups())
    year, month0 = divmod(y * 12 + mo - 1, 12)
    if year > 10000:
        return None  # every offset is at least -1 day, so this ends after 9999
    if year < 1:
        first = datetime.date(year + 400, month0 + 1, 1).toordinal() - 146097
    elif year > 9999:
        first = datetime.date(year - 400, month0 + 1, 1).toordinal() + 146097
    else:
        first = datetime.date(year, month0 + 1, 1).toordinal()
    seconds = (first + d - 1) * 86400 + h * 3600 + mi * 60 + s
    if not _FIRST * 86400 <= seconds <= _LAST * 86400 + 86399:
        return None
    day, rest = divmod(seconds, 86400)
    return datetime.datetime.combine(datetime.date.fromordinal(day), datetime.time()) + datetime.timedelta(seconds=rest)


def number(width_max: int):
    return st.integers(min_value=0, max_value=10**width_max - 1).flatmap(
        lambda n: st.integers(min_value=0, max_value=3).map(lambda pad: "0" * pad + str(n))
    )


space = st.sampled_from(["", "", "", " ", "\t", "  "])
texts = st.one_of(
    st.builds(
        lambda lead, y, mo, d, h, mi, s, gaps, seps, tail: lead
        + y + seps[0] + gaps[0] + mo + seps[1] + gaps[1] + d + seps[2] + gaps[2] + h
        + seps[3] + gaps[3] + mi + seps[4] + gaps[4] + s + tail,
        space,
        st.one_of(st.sampled_from(["2022", "2021", "0000", "9999", "10000"]), number(5)),
        number(3), number(4), number(3), number(4), number(5),
        st.lists(space, min_size=5, max_size=5),
        st.one_of(
            st.just(["-", "-", " ", ":", ":"]),
            st.lists(st.sampled_from(["-", " ", ":", "T", "/"]), min_size=5, max_size=5),
        ),
        st.sampled_from(["", "", " UTC", ".000", "  ", "x", "7"]),
    ),
    st.text(alphabet="0123456789-: T/\tn/a?", max_size=25),
    st.none(),
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(texts, min_size=50, max_size=150))
def test_lenient_reading_follows_the_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: r.ts for r in df.select("t", lenient_timestamp("t").alias("ts")).collect()}
    for value in values:
        assert got[value] == expected(value), value
