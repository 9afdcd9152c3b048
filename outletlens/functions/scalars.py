"""Null-safe arithmetic, duration and wait-time parsing, dates and text normalisation as Columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _c(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- arithmetic -------------------------------------------------------------------------------

def div(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b as double; null when b is 0 or either side is null (never raises under ANSI)."""
    a, b = _c(a), _c(b)
    return F.when(b != 0, a.cast("double") / b.cast("double"))


def div_or(a: ColumnOrName, b: ColumnOrName, default: float) -> Column:
    """a / b, or ``default`` when b is 0 or null."""
    return F.coalesce(div(a, b), F.lit(default).cast("double"))


def pct(a: ColumnOrName, b: ColumnOrName) -> Column:
    """a / b × 100, null on a zero divisor."""
    return div(a, b) * F.lit(100.0)


def pct_change(new: ColumnOrName, base: ColumnOrName) -> Column:
    """(new − base) / base × 100, null when base is 0 or null."""
    new, base = _c(new), _c(base)
    return div(new - base, base) * F.lit(100.0)


def z(c: ColumnOrName) -> Column:
    """Null as 0 (for sums that must never be null)."""
    return F.coalesce(_c(c), F.lit(0))


def sum0(c: ColumnOrName) -> Column:
    """Sum with nulls as 0 and 0 for an empty or all-null group, as a bigint."""
    return F.coalesce(F.sum(_c(c)), F.lit(0)).cast("bigint")


def mean_of(*cols: ColumnOrName) -> Column:
    """Row-wise mean of the non-null columns, null if all are null."""
    cs = [_c(c) for c in cols]
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cs), F.lit(0.0))
    n = sum((F.when(c.isNotNull(), 1).otherwise(0) for c in cs), F.lit(0))
    return F.when(n > 0, total / n)


def sum_of(*cols: ColumnOrName) -> Column:
    """Row-wise sum with nulls as 0 (so never null)."""
    return sum((F.coalesce(_c(c).cast("double"), F.lit(0.0)) for c in cols), F.lit(0.0))


# --- durations --------------------------------------------------------------------------------

_HMS = r"^\s*(\d+):(\d+):(\d+)\s*$"
_HM = r"^\s*(\d+):(\d+)\s*$"
_DECIMAL = r"^\s*-?\d+(\.\d+)?\s*$"


def clock_minutes(c: ColumnOrName, keep_seconds: bool = True) -> Column:
    """Clock or number text to minutes.

    'H:M:S' gives H×60 + M (+ S/60 when ``keep_seconds``), 'H:M' gives H×60 + M, a plain decimal
    number is taken as minutes, anything else (junk, blank, null) gives null.
    """
    c = _c(c)
    h3 = F.regexp_extract(c, _HMS, 1).try_cast("double")
    m3 = F.regexp_extract(c, _HMS, 2).try_cast("double")
    s3 = F.regexp_extract(c, _HMS, 3).try_cast("double")
    hms = h3 * 60 + m3 + (s3 / 60 if keep_seconds else F.lit(0.0))
    h2 = F.regexp_extract(c, _HM, 1).try_cast("double")
    m2 = F.regexp_extract(c, _HM, 2).try_cast("double")
    return (F.when(c.rlike(_HMS), hms)
            .when(c.rlike(_HM), h2 * 60 + m2)
            .when(c.rlike(_DECIMAL), F.trim(c).cast("double")))


def clock_seconds(c: ColumnOrName) -> Column:
    """'H:M:S' text to seconds; any other text gives null."""
    c = _c(c)
    return F.when(c.rlike(_HMS), F.regexp_extract(c, _HMS, 1).try_cast("bigint") * 3600
                  + F.regexp_extract(c, _HMS, 2).try_cast("bigint") * 60
                  + F.regexp_extract(c, _HMS, 3).try_cast("bigint"))


def digits_clock_minutes(c: ColumnOrName) -> Column:
    """Payload time text: digits:digits:digits gives H×60 + M (seconds dropped), else a number, else null."""
    c = _c(c)
    pat = r"^(\d+):(\d+):(\d+)$"
    return (F.when(c.rlike(pat), F.regexp_extract(c, pat, 1).try_cast("double") * 60
                   + F.regexp_extract(c, pat, 2).try_cast("double"))
            .otherwise(try_double(c)))


def try_double(c: ColumnOrName) -> Column:
    """Text read as a number, null when unreadable (never raises)."""
    return _c(c).try_cast("double")


# --- JSON wait times ------------------------------------------------------------------------

WAIT_KEYS = ("avg", "average", "minutes", "mean")  # keys that may carry the delivery driver waiting time, in priority order


def json_wait_minutes(c: ColumnOrName, seconds_above: float | None = None) -> Column:
    """Driver wait from JSON text: the first present key among avg, average, minutes, mean, as a number.

    Text that is not a JSON object, or has none of the keys, gives null. With ``seconds_above`` a value
    above it is read as seconds and divided by 60.
    """
    c = _c(c)
    is_obj = F.trim(c).startswith("{")
    parsed = F.from_json(c, "map<string,string>")
    pick = F.lit(None).cast("string")
    for key in reversed(WAIT_KEYS):
        pick = F.when(F.map_contains_key(parsed, key), F.element_at(parsed, key)).otherwise(pick)
    value = F.when(is_obj, pick.try_cast("double"))
    if seconds_above is not None:
        value = F.when(value > seconds_above, value / 60).otherwise(value)
    return value


# --- dates --------------------------------------------------------------------------------------

_ISO = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(c: ColumnOrName) -> Column:
    """Strict 'YYYY-MM-DD' text to a date; other shapes and impossible days give null."""
    c = _c(c)
    return F.when(c.rlike(_ISO), F.try_to_date(c, "yyyy-MM-dd"))


# English month names in calendar order; a month is also matched by its first three letters.
MONTH_NAMES = ("january", "february", "march", "april", "may", "june", "july", "august", "september",
               "october", "november", "december")


def month_number(c: ColumnOrName) -> Column:
    """Month text to 1..12: a number (leading zero allowed), an English name or its first three letters."""
    t = F.lower(F.trim(_c(c)))
    out = F.when(t.rlike(r"^\d{1,2}$") & t.try_cast("int").between(1, 12), t.try_cast("int"))
    for i, name in enumerate(MONTH_NAMES, start=1):
        out = out.when((t == name) | (t == name[:3]), F.lit(i))
    return out


def make_date_safe(y: ColumnOrName, m: ColumnOrName, d: ColumnOrName) -> Column:
    """Year, month, day to a date; an impossible day (31 February) gives null instead of raising."""
    text = F.format_string("%04d-%02d-%02d", _c(y).try_cast("int"), _c(m).try_cast("int"), _c(d).try_cast("int"))
    return F.try_to_date(text, "yyyy-MM-dd")


def year_month(c: ColumnOrName) -> Column:
    """Date to its 'yyyy-MM' key."""
    return F.date_format(_c(c), "yyyy-MM")


def weekday_mon0(c: ColumnOrName) -> Column:
    """Monday 0 … Sunday 6."""
    return F.weekday(_c(c))


def is_weekend(c: ColumnOrName) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(F.weekday(_c(c)) >= 5, 1).otherwise(0)


# --- text ---------------------------------------------------------------------------------------

def norm_platform(c: ColumnOrName) -> Column:
    """Ordering channel text trimmed and lower-cased, 'grabfood' read as 'grab', null as ''."""
    t = F.lower(F.trim(_c(c)))
    return F.coalesce(F.when(t == "grabfood", F.lit("grab")).otherwise(t), F.lit(""))


# --- periods ------------------------------------------------------------------------------------

def parse_period(text: str) -> tuple[str, str]:
    """'YYYY-MM-DD_YYYY-MM-DD' → (start, end), both inclusive; checked at plan time."""
    import datetime as _dt
    start, end = text.split("_", 1)
    s, e = _dt.date.fromisoformat(start), _dt.date.fromisoformat(end)
    if e < s:
        raise ValueError(f"period ends before it starts: {text}")
    return s.isoformat(), e.isoformat()


def period_bounds(c: ColumnOrName) -> Column:
    """Column version: a struct (start, end) of dates from 'YYYY-MM-DD_YYYY-MM-DD' text (null when invalid)."""
    c = _c(c)
    return F.struct(iso_date(F.split_part(c, F.lit("_"), F.lit(1))).alias("start"),
                    iso_date(F.split_part(c, F.lit("_"), F.lit(2))).alias("end"))
