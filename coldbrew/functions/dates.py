"""Date and time expressions.

Receipts carry their business time as raw text, meant for a *lenient*
``yyyy-MM-dd HH:mm:ss`` parser (as ``java.text.SimpleDateFormat`` in lenient
mode): six numbers of any digit
count, out-of-range fields rolling over into the next unit (30 February is
2 March, hour 25 is the next day) and trailing text ignored.  A strict
``to_timestamp`` rejects all of that, so the lenient reading is rebuilt here
from built-in expressions: well-formed values are read from fixed positions,
the rest by a regular expression that extracts the six numbers and interval
arithmetic that rolls overflowing fields over.  No Python runs per row.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldbrew.schemas import RECEIPT_TIME_FORMAT, WEATHER_DATE_FORMAT

# Six numbers separated by '-', '-', ' ', ':', ':', captured with their
# separators as one group; spaces or tabs may precede each number; anything
# after the seconds is ignored.
LENIENT_TIME_PATTERN_CORE = r"^[ \t]*(\d+-[ \t]*\d+-[ \t]*\d+ [ \t]*\d+:[ \t]*\d+:[ \t]*\d+)"
# A well-formed business time at the start of the text.
STRICT_PREFIX_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(?!\d)"
# A strict business time: exactly 19 characters, two-digit fields.
STRICT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"

# A field above its bound always lands beyond year 9999 (each bound is a bit
# more than 10,000 years); capping the fields keeps the interval in range.
_MAX_YEAR = 10_001
_MAX_MONTHS = 120_013
_MAX_DAYS = 3_700_000
_MAX_HOURS = 88_000_000
_MAX_MINUTES = 5_300_000_000
_MAX_SECONDS = 320_000_000_000


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    ``body`` may use its argument many times without the expression being
    copied: Catalyst inlines projections into filters it pushes down, and a
    value used several times would otherwise be copied into every use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def _from_fields(a: Column) -> Column:
    """The lenient instant from the array of six numbers ``a``.

    Year and month are first normalised to a calendar month (month 0 is
    December of the year before, month 13 January after).  That month's
    first day is built directly when its year lies in 1..9999; years 0, -1
    and 10000, which days or times can still carry into range, are built
    one 400-year Gregorian cycle (4800 months) away and shifted back.
    """
    y, mo, d, h, mi, s = [F.element_at(a, i) for i in range(1, 7)]
    in_range = (
        (y <= _MAX_YEAR)
        & (mo <= _MAX_MONTHS)
        & (d <= _MAX_DAYS)
        & (h <= _MAX_HOURS)
        & (mi <= _MAX_MINUTES)
        & (s <= _MAX_SECONDS)
    )
    months = y * 12 + (mo - 1)
    year = ((months - F.pmod(months, F.lit(12))) / 12).cast("long")
    cycles = F.when(year < 1, F.lit(1)).when(year > 9999, F.lit(-1)).otherwise(F.lit(0))
    base = F.make_timestamp_ntz(
        (year + cycles * 400).cast("int"),
        (F.pmod(months, F.lit(12)) + 1).cast("int"),
        F.lit(1), F.lit(0), F.lit(0), F.lit(0),
    )
    shift = F.make_interval(
        F.lit(0),
        (cycles * -4800).cast("int"),
        F.lit(0),
        (d - 1).cast("int"),
        h.cast("int"),
        F.lit(0),
        (mi * 60 + s).cast("decimal(18,6)"),
    )
    return F.when(in_range & (year <= 10000), base + shift)


def _strict_prefix_time(text: Column) -> Column:
    """Fast path: text that starts with a well-formed ``yyyy-MM-dd HH:mm:ss``
    naming a real instant, read from fixed positions; NULL otherwise."""

    def field(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("int")

    return F.when(
        text.rlike(STRICT_PREFIX_PATTERN) & (field(18, 2) < 60) & (field(1, 4) >= 1),
        F.try_make_timestamp_ntz(
            field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2)
        ),
    )


def _rolled_over_time(text: Column) -> Column:
    """General path: any lenient text, with month, day and time roll-over."""
    core = F.regexp_extract(text, LENIENT_TIME_PATTERN_CORE, 1)
    numbers = F.when(
        core != "", F.transform(F.split(core, "[^0-9]+", -1), lambda x: x.try_cast("bigint"))
    )
    return _within_years(_let(numbers, _from_fields))


def _within_years(instant: Column) -> Column:
    low = F.make_timestamp_ntz(F.lit(1), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    high = F.make_timestamp_ntz(
        F.lit(9999), F.lit(12), F.lit(31), F.lit(23), F.lit(59), F.lit(59.999999).cast("decimal(8,6)")
    )
    return _let(instant, lambda t: F.when(t.between(low, high), t))


def lenient_timestamp(text: Column | str) -> Column:
    """Business time read leniently, as a TIMESTAMP_NTZ; NULL when unreadable.

    ``'2022-02-30 10:00:00'`` gives 2022-03-02 10:00:00 and
    ``'2022-01-02 25:00:00'`` gives 2022-01-03 01:00:00.  Text that does not
    match from its start (``'2022-01-02T03:04:05'``, ``'2022-01-02'``,
    ``'n/a'``, empty, NULL) and results outside years 1..9999 give NULL.
    Never raises, whatever the session's ANSI setting.

    Well-formed values (the vast majority) are read from fixed positions in
    generated code.  Only the rest go through the general path: one
    regular-expression pass isolates the six numbers and interval arithmetic
    rolls month, day and time overflow over (months first, from the first
    of January, so no day is clamped).
    """
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(_strict_prefix_time(text), _rolled_over_time(text))


#: Letters of a date format: their place among the six numbers of an instant,
#: and the number that stands for a field which the format lacks.
FORMAT_LETTERS = {"y": 1970, "M": 1, "d": 1, "H": 0, "m": 0, "s": 0}


def lenient_timestamp_as(text: Column | str, pattern: str) -> Column:
    """Text read leniently under any format of years to seconds, such as
    ``dd/MM/yyyy`` or ``yyyy-MM-dd'T'HH:mm``; NULL when it does not match.

    As in :func:`lenient_timestamp`, numbers may have any digit count, roll
    over, and follow spaces or tabs; text after the last field is ignored.  A
    number that directly follows another has the width that the format gives.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = re.findall(r"'((?:[^']|'')*)'|(([A-Za-z])\3*)|([^A-Za-z'])", pattern)
    regex, groups = "^", {}
    for number, (quoted, field, letter, literal) in enumerate(parts):
        if not field:
            regex += re.escape(quoted.replace("''", "'") or literal or "'")
            continue
        if letter not in FORMAT_LETTERS or letter in groups or field == "yy":
            raise ValueError(f"unsupported field {field} in date format {pattern}")
        groups[letter] = len(groups) + 1
        joined = number + 1 < len(parts) and parts[number + 1][1]
        regex += r"[ \t]*(\d" + (f"{{{len(field)}}})" if joined else "+)")
    numbers = [
        F.regexp_extract(text, regex, groups[letter]).try_cast("bigint") if letter in groups else F.lit(missing).cast("bigint")
        for letter, missing in FORMAT_LETTERS.items()
    ]
    return _within_years(_let(F.when(text.rlike(regex), F.array(*numbers)), _from_fields))


def lenient_date(text: Column | str) -> Column:
    """Calendar day of :func:`lenient_timestamp`; NULL when unreadable."""
    return F.to_date(lenient_timestamp(text))


def with_lenient_time(
    df: DataFrame,
    source: str = "date_time",
    timestamp: str | None = None,
    date: str | None = None,
) -> DataFrame:
    """Add :func:`lenient_timestamp` of ``source`` as column ``timestamp``
    and/or its day as column ``date``; works on batch and streaming frames."""
    if timestamp:
        df = df.withColumn(timestamp, lenient_timestamp(source))
    if date:
        df = df.withColumn(date, F.to_date(F.col(timestamp)) if timestamp else lenient_date(source))
    return df


def strict_receipt_time(text: Column | str) -> Column:
    """True when the text is, as a whole, a valid ``yyyy-MM-dd HH:mm:ss`` value.

    Exactly 19 characters with two-digit fields, a real calendar date, hours
    00-23 and minutes and seconds 00-59.  NULL text gives false.
    """
    text = F.col(text) if isinstance(text, str) else text
    parsed = F.try_to_timestamp(text, F.lit(RECEIPT_TIME_FORMAT))
    return F.coalesce(text.rlike(STRICT_TIME_PATTERN) & parsed.isNotNull(), F.lit(False))


def weather_date(wthr_date: Column | str) -> Column:
    """The day named by a ``yyyyMMdd`` number; NULL unless it is exactly
    eight digits naming a valid date (20221340, 2022023, 20220231 give NULL)."""
    w = F.col(wthr_date) if isinstance(wthr_date, str) else wthr_date
    text = w.cast("string")
    return F.when(
        text.rlike(r"^\d{8}$"), F.try_to_date(text, WEATHER_DATE_FORMAT)
    )


def year_prefix_filter(number: Column | str, year: int, max_value: int = 2**31 - 1) -> Column:
    """True when a non-negative integer, written in decimal, begins with ``year``.

    Equivalent to ``cast(number as string) LIKE 'year%'`` but written as a
    disjunction of ranges, so the predicate reaches the Parquet scan and
    prunes row groups by their min/max statistics.
    """
    n = F.col(number) if isinstance(number, str) else number
    ranges = []
    low, high = year, year + 1
    while low <= max_value:
        ranges.append((n >= low) & (n < min(high, max_value + 1)))
        low, high = low * 10, high * 10
    return reduce(lambda a, b: a | b, ranges)


def format_timestamp(ts: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Timestamp written with ``pattern`` as local time; NULL-safe.

    Fractions are truncated, never rounded: 23:59:59.9 stays on its day.
    ``date_format`` would move local times that the session's zone skips when
    clocks change; the JSON writer formats them as they are.
    """
    ts = F.col(ts) if isinstance(ts, str) else ts
    written = F.to_json(F.struct(ts.cast("timestamp_ntz").alias("t")), {"timestampNTZFormat": pattern})
    return F.get_json_object(written, "$.t")


def parse_timestamp(text: Column | str, pattern: str) -> Column:
    """Text read with ``pattern`` as a TIMESTAMP_NTZ, without zone conversion;
    NULL when it does not match."""
    text = F.col(text) if isinstance(text, str) else text
    return F.from_json(
        F.to_json(F.struct(text.alias("t"))), "t timestamp_ntz", {"timestampNTZFormat": pattern}
    )["t"]


def normalize_date_text(
    df: DataFrame,
    source: str,
    output: str,
    out_pattern: str = "yyyy-MM-dd",
    in_pattern: str | None = None,
) -> DataFrame:
    """Re-format a date column of any type as day text, the way a lenient
    date converter does: a timestamp is formatted, a string is read and
    formatted, and any other type (DATE included) gives NULL.  Strings are read
    leniently as business times, or with ``in_pattern`` if one is given."""
    dtype = df.schema[source].dataType
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return df.withColumn(output, format_timestamp(source, out_pattern))
    if isinstance(dtype, T.StringType):
        read = parse_timestamp(source, in_pattern) if in_pattern else lenient_timestamp(source)
        return df.withColumn(output, format_timestamp(read, out_pattern))
    return df.withColumn(output, F.lit(None).cast("string"))


def local_floor(local_time: Column | str, unit: str) -> Column:
    """A TIMESTAMP_NTZ truncated to the whole ``second`` or ``hour``.  Unlike
    ``date_trunc``, it never passes through the session's time zone."""
    local_time = (F.col(local_time) if isinstance(local_time, str) else local_time).cast("timestamp_ntz")
    seconds = F.date_part(F.lit("SECOND"), local_time)
    if unit == "second":
        return local_time - F.make_dt_interval(secs=seconds % 1)
    return local_time - F.make_dt_interval(mins=F.minute(local_time), secs=seconds)


def event_time(local_time: Column | str) -> Column:
    """A TIMESTAMP_NTZ as a TIMESTAMP (the instant with the same wall-clock
    reading in UTC), for watermarks and event-time windows, which need a
    TIMESTAMP.  Independent of the session time zone, so one-hour windows
    line up with the local hours of the original value."""
    local_time = F.col(local_time) if isinstance(local_time, str) else local_time
    epoch = F.make_timestamp_ntz(F.lit(1970), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, local_time))
