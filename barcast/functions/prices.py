"""Price, return and trading-day arithmetic. Arguments are column names or SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, expr, floor, least, lit


def log_return(value: str, previous: str) -> Column:
    """Return ``ln(value / previous)``, or null unless both are positive, to avoid NaN and inf."""
    ratio = f"double({value}) / double({previous})"
    return expr(f"CASE WHEN {value} > 0 AND {previous} > 0 THEN ln({ratio}) END")


def array_mean(values: str) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    total = f"aggregate({values}, 0D, (total, item) -> total + item)"
    return expr(f"try_divide({total}, array_size({values}))")


def compound_returns(price: str, returns: str) -> Column:
    """Compound a non-empty array of log returns into the price path following ``price``.

    Prefix sums are computed by recursive doubling to avoid quadratic cost on long horizons.
    """
    levels = f"sequence(0, int(log2(array_size({returns}))))"
    lagged_sum = "coalesce(get(sums, index - shiftleft(1, level)), 0)"
    scan_step = f"(sums, level) -> transform(sums, (own, index) -> own + {lagged_sum})"
    prefix_sums = f"aggregate({levels}, {returns}, {scan_step})"
    return expr(f"transform({prefix_sums}, growth -> {price} * exp(growth))")


def round_to_cents(prices: str) -> Column:
    """Round an array of prices to two decimal places using half-even rounding."""
    return expr(f"transform({prices}, amount -> rint(amount * 100) / 100)")


def add_weekdays(start_date: Column, num_days: Column) -> Column:
    """Add ``num_days`` weekdays (Monday to Friday) to ``start_date``, with no holiday calendar.

    A weekend date first rolls forward to Monday, so adding one weekday gives Tuesday.
    """
    weekday = F.weekday(start_date)
    weekdays_from_monday = least(weekday, lit(5)) + num_days
    weekend_days = 2 * floor(weekdays_from_monday / 5)
    return date_add(
        start_date, (weekdays_from_monday + weekend_days - weekday).cast("int")
    )
