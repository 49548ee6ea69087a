"""Column expressions: names, numbers, release dates, prices and month ages.

Everything here is a built-in Spark expression, so it runs inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January to December, used to read month labels and
# release dates.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june", "july",
               "august", "september", "october", "november", "december"]

# White space as Python's str.strip() sees it (Unicode white space plus the
# ASCII separators 0x1c-0x1f).
_WS = r"[\s\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode included.

    ``trim`` only removes the space character, so tabs, newlines and
    no-break spaces need a regular expression.
    """
    return F.regexp_replace(_col(c), rf"^{_WS}+|{_WS}+$", "")


def join_name_list(arr: Column | str) -> Column:
    """Strip every name of a list and join them with ';'.

    A null or empty list gives ''. Null elements are skipped.
    """
    a = _col(arr)
    return F.coalesce(F.concat_ws(";", F.transform(a, strip_ws)), F.lit(""))


_NUMBER = r"^-?(\d+\.?\d*|\.\d+)([eE][-+]?\d+)?\z"
_INFINITY = r"^(?i:-?inf(inity)?)\z"


def clean_numeric(c: Column | str) -> Column:
    """Read a scraped number such as ``1,250.50``, ``+25.05%`` or ``+Inf%``.

    Every ',', '+' and '%' is removed. A lone '-', empty text, 'NaN' and
    other non-numeric text give null; 'inf' gives infinity, keeping a sign.
    """
    t = F.translate(_col(c), ",+%", "")
    return (F.when(t.rlike(_NUMBER), t.try_cast("double"))
            .when(t.rlike(_INFINITY),
                  F.when(t.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))


def month_number(name: Column) -> Column:
    """1-12 for an English month name in any case, else null."""
    m = F.create_map(*[x for i, n in enumerate(MONTH_NAMES, 1) for x in (F.lit(n), F.lit(i))])
    return F.try_element_at(m, F.lower(name))


def month_abbrev_number(abbrev: Column) -> Column:
    """1-12 for a three-letter English month abbreviation in any case."""
    m = F.create_map(*[x for i, n in enumerate(MONTH_NAMES, 1) for x in (F.lit(n[:3]), F.lit(i))])
    return F.try_element_at(m, F.lower(abbrev))


# Whole-text patterns of the accepted release-date formats. ``\z`` anchors
# at the very end, so a final newline does not match.
RELEASE_EMPTY = r"^(?i:coming\s+soon|to\s+be\s+announced)?\z"
RELEASE_YEAR = r"^(\d{4})\z"
RELEASE_QUARTER = r"^Q([1-4])\s+(\d{4})\z"
RELEASE_MONTH_YEAR = r"^([A-Za-z]+)\s+(\d{4})\z"
RELEASE_DAY = r"^([A-Za-z]{3})\s+(\d{1,2}),\s+(\d{4})\z"


def _ymd(year: Column, month: Column, day: Column) -> Column:
    """A date from parts, null for year 0 or a day the month lacks."""
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"),
                       day.cast("string"))
    return F.when(year.cast("int") > 0, F.try_to_date(text, "yyyy-M-d"))


def release_date_format(c: Column | str) -> Column:
    """Name of the accepted format a release-date text matches, else null.

    One of 'empty', 'year', 'quarter', 'month_year', 'day'. The first
    matching rule wins, as in :func:`parse_release_date`.
    """
    t = _col(c)
    return (F.when(t.isNull(), F.lit(None).cast("string"))
            .when(t.rlike(RELEASE_EMPTY), "empty")
            .when(t.rlike(RELEASE_YEAR), "year")
            .when(t.rlike(RELEASE_QUARTER), "quarter")
            .when(t.rlike(RELEASE_MONTH_YEAR), "month_year")
            .when(t.rlike(RELEASE_DAY), "day"))


def parse_release_date(c: Column | str) -> Column:
    """Release-date text to a date, by the fixed accepted formats.

    '' and 'coming soon' / 'to be announced' (any case) give null; 'YYYY'
    gives 1 January; 'Qn YYYY' the quarter's first day; 'Month YYYY' day 1
    of an English month; 'Mon D, YYYY' that day if it exists. Each rule
    must match the whole text; year 0 and anything else give null.
    """
    t = _col(c)
    fmt = release_date_format(t)
    year = F.regexp_extract(t, RELEASE_YEAR, 1)
    q_year = F.regexp_extract(t, RELEASE_QUARTER, 2)
    q = F.regexp_extract(t, RELEASE_QUARTER, 1).try_cast("int")
    my_name = F.regexp_extract(t, RELEASE_MONTH_YEAR, 1)
    my_year = F.regexp_extract(t, RELEASE_MONTH_YEAR, 2)
    d_abbr = F.regexp_extract(t, RELEASE_DAY, 1)
    d_day = F.regexp_extract(t, RELEASE_DAY, 2)
    d_year = F.regexp_extract(t, RELEASE_DAY, 3)
    one = F.lit(1)
    return (F.when(fmt == "year", _ymd(year, one, one))
            .when(fmt == "quarter", _ymd(q_year, (q - 1) * 3 + 1, one))
            .when(fmt == "month_year", _ymd(my_year, month_number(my_name), one))
            .when(fmt == "day", _ymd(d_year, month_abbrev_number(d_abbr), d_day)))


def cents_to_dollars(c: Column | str) -> Column:
    """Cents as an exact decimal(10,2) dollar amount; null stays null."""
    return (_col(c).cast("decimal(12,0)") / 100).cast("decimal(10,2)")


def month_start(c: Column | str) -> Column:
    """'YYYY-MM' text to the date of that month's first day."""
    return F.try_to_date(_col(c), "yyyy-MM")


def months_since(later: Column | str, earlier: Column | str) -> Column:
    """Whole calendar months from ``earlier`` to ``later``, truncated toward zero.

    On or after ``earlier`` it is the largest n >= 0 with earlier + n months
    on or before ``later``; before it, minus the largest n with later + n
    months on or before ``earlier``. Exact integer arithmetic, no fractions.
    """
    b, a = _col(later), _col(earlier)
    diff = (F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)
    forward = diff - F.when(F.add_months(a, diff) > b, 1).otherwise(0)
    backward = diff + F.when(F.add_months(b, -diff) > a, 1).otherwise(0)
    return F.when(b >= a, forward).otherwise(backward).cast("int")


# Price tiers: upper bounds in dollars (exclusive) and their labels; free
# apps come first and anything at or above the last bound, or unpriced, is
# the top tier.
PRICE_TIERS = [(10, "Budget"), (30, "Mid-Tier"), (60, "Premium")]
FREE_TIER = "Free"
TOP_TIER = "High-End"


def price_bucket(is_free: Column | str, price: Column | str) -> Column:
    """Price tier: first match of free, below 10, below 30, below 60, else top.

    Nulls fall through: a null ``is_free`` is tiered by price and a
    non-free app without a price lands in the top tier.
    """
    f, p = _col(is_free), _col(price)
    expr = F.when(f == F.lit(True), FREE_TIER)
    for bound, label in PRICE_TIERS:
        expr = expr.when(p < bound, label)
    return expr.otherwise(TOP_TIER)


def free_or_paid(is_free: Column | str) -> Column:
    """'Free' when ``is_free`` is true, otherwise 'Paid' (null included)."""
    return F.when(_col(is_free) == F.lit(True), "Free").otherwise("Paid")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """num / den as a double; null when either is null or den is 0."""
    n, d = _col(num).cast("double"), _col(den).cast("double")
    return F.when(d != 0, n / d)
