"""Integer keys and date parts the sales marts are keyed by.

Every function returns a Column expression, so the work stays inside
whole-stage code generation. Each gives NULL when any input is NULL.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Two-digit month then four-digit year, e.g. 012017 for January 2017.
MONTH_YEAR_PATTERN = "MMyyyy"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sale_month(d: ColumnOrName) -> Column:
    """Month number of a date, as a bigint."""
    return F.month(_col(d)).cast("bigint")


def sale_year(d: ColumnOrName) -> Column:
    """Calendar year of a date, as a bigint."""
    return F.year(_col(d)).cast("bigint")


def month_key(d: ColumnOrName) -> Column:
    """MMYYYY read as an integer, losing the leading zero: Jan 2017 is 12017.

    The keys are not chronological: 12018 sorts before 112017.
    """
    return F.date_format(_col(d), MONTH_YEAR_PATTERN).cast("bigint")


def pair_key(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Decimal digits of ``a`` followed by those of ``b``: (2, 13) is 213.

    Pairs such as (1, 11) and (11, 1) share the key 111.
    """
    return F.concat(_col(a).cast("string"), _col(b).cast("string")).cast("bigint")


def entity_month_key(entity_id: ColumnOrName, d: ColumnOrName) -> Column:
    """Id digits then MMYYYY with the zero kept: (3, Jan 2017) is 3012017."""
    return F.concat(
        _col(entity_id).cast("string"), F.date_format(_col(d), MONTH_YEAR_PATTERN)
    ).cast("bigint")


def month_start(d: ColumnOrName) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(d), "month")


def store_number(path: ColumnOrName) -> Column:
    """The six digits after 'Store ' in a workbook's file name, as a bigint."""
    file_name = F.regexp_extract(_col(path), r"([^/]*)$", 1)
    digits = F.regexp_extract(file_name, r"Store (\d{6})", 1)
    return F.when(digits != "", digits.cast("bigint"))


def file_month_start(path: ColumnOrName) -> Column:
    """First day of the YYYY/MM month named in a path after 'landing/sales/'."""
    m = F.regexp_extract(_col(path), r"landing/sales/(\d{4})/(\d{2})/", 0)
    year = F.regexp_extract(_col(path), r"landing/sales/(\d{4})/(\d{2})/", 1)
    month = F.regexp_extract(_col(path), r"landing/sales/(\d{4})/(\d{2})/", 2)
    return F.when(m != "", F.make_date(year.cast("int"), month.cast("int"), F.lit(1)))


def store_month(path: ColumnOrName) -> Column:
    """'2019/03/000012' for a workbook of store 12 and March 2019; NULL for other paths."""
    c = _col(path)
    return F.nullif(F.regexp_replace(c, r"^landing/sales/(\d{4}/\d{2}/)Store (\d{6})[^/]*\z", "$1$2"), c)


def utc_midnight(d: ColumnOrName) -> Column:
    """00:00 UTC on a date, as a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * F.lit(86_400_000_000))


def utc_year(ts: ColumnOrName) -> Column:
    """Calendar year of a timestamp in UTC, whatever the session time zone."""
    return F.year(F.to_utc_timestamp(_col(ts), F.current_timezone())).cast("bigint")
