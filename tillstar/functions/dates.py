"""Date arithmetic that does not depend on the session time zone or locale."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    date_from_unix_date,
    get,
    lit,
    make_date,
    month,
    pmod,
    unix_micros,
    weekday,
)

from tillstar.functions.columns import ColumnOrName, as_column

MICROS_PER_DAY = 86_400_000_000

# English names, hardcoded because ``date_format`` converts through the session time zone and some zones skip a day.
MONTH_NAMES = "January February March April May June July August September October November December".split()
DAY_NAMES = "Monday Tuesday Wednesday Thursday Friday Saturday Sunday".split()


def month_index(day: ColumnOrName) -> Column:
    """Return the number of months since January of year 0. Consecutive months differ by one, even across years."""
    return F.year(day) * 12 + month(day) - 1


def month_start(index: ColumnOrName) -> Column:
    """Return the first day of the month with the given :func:`month_index`."""
    return add_months(make_date(lit(0), lit(1), lit(1)), as_column(index))


def year_month(day: ColumnOrName) -> Column:
    """Return the month as a yyyyMM integer, such as 202403."""
    return F.year(day) * 100 + month(day)


def month_name(day: ColumnOrName) -> Column:
    return get(lit(MONTH_NAMES), month(day) - 1)


def day_name(day: ColumnOrName) -> Column:
    return get(lit(DAY_NAMES), weekday(day))


def quarter_label(quarter: ColumnOrName, year: ColumnOrName) -> Column:
    return concat(
        lit("Q"),
        as_column(quarter).cast("string"),
        lit(" "),
        as_column(year).cast("string"),
    )


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _micros_to_date(unix_micros(timestamp))


def ceil_to_utc_date(timestamp: ColumnOrName) -> Column:
    """Return the first date whose 00:00 UTC is at or after the timestamp."""
    return _micros_to_date(unix_micros(timestamp) + (MICROS_PER_DAY - 1))


def _micros_to_date(micros: Column) -> Column:
    midnight = micros - pmod(micros, lit(MICROS_PER_DAY))
    return date_from_unix_date((midnight / MICROS_PER_DAY).cast("int"))
