"""Parse raw strings into typed values, regardless of session time zone. Invalid input yields null, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    substring,
    substring_index,
    when,
    year,
)

_DIGITS = r"\A[0-9]+\z"
_DECIMAL_NUMBER = r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIME = rf"[T ]{_HOUR_MINUTE}(?::[0-5][0-9](?:\.[0-9]+)?)?"

# Range of full years representable as nanosecond timestamps, which downstream pandas consumers use.
_FIRST_YEAR, _LAST_YEAR = "1678", "2261"


def is_digits(text: Column) -> Column:
    """Return whether the text is non-empty and contains only the digits 0-9. Null yields false."""
    return coalesce(text.rlike(_DIGITS), lit(False))


def parse_id(text: Column) -> Column:
    """Parse text as a 64-bit integer. `12`, ` 0012 `, `12.0` and `1.2e1` all yield 12; `12.5` yields null."""
    return when(text.rlike(_DIGITS), text.try_cast("bigint")).when(
        text.rlike(_DECIMAL_NUMBER), _to_exact_bigint(text)
    )


def _to_exact_bigint(number: Column) -> Column:
    # Casting would round fractional values, so check for an integer using the digits: the exponent
    # must shift the last non-zero digit to the left of the decimal point.
    decimal_places = length(regexp_extract(number, r"\.([0-9]*[1-9])", 1))
    trailing_zeros = length(regexp_extract(number, r"[1-9](0*+)\.?0*+[eE]", 1))
    exponent = coalesce(
        regexp_extract(number, "[eE](.+)", 1).try_cast("double"), lit(0)
    )
    is_integer = exponent >= when(decimal_places > 0, decimal_places).otherwise(
        -trailing_zeros
    )
    is_zero = ~number.rlike(r"\A[^eE]*[1-9]")
    return when(is_zero, 0).when(
        is_integer, number.try_cast("decimal(38,0)").try_cast("bigint")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time and offset into a `timestamp_ntz` in UTC.

    Also accepts `YYYYMMDD`. The format is validated first because a plain cast would also accept
    padded strings, year-only values, and time-only values (which it assigns the current date).
    """
    local_timestamp = left(text, length(text) - 6).try_cast("timestamp_ntz")
    utc_offset = substring(text, -6, 6).try_cast("interval hour to minute")
    hyphenated_date = regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return (
        when(~substring(text, 1, 4).between(_FIRST_YEAR, _LAST_YEAR), None)
        .when(_looks_like_iso_date(text), text.try_cast("date").cast("timestamp_ntz"))
        .when(
            text.rlike(rf"\A{_DATE}(?:{_TIME}Z?)?\z"),
            substring_index(text, "Z", 1).try_cast("timestamp_ntz"),
        )
        .when(
            text.rlike(rf"\A{_DATE}{_TIME}[+-]{_HOUR_MINUTE}\z"),
            local_timestamp - utc_offset,
        )
        .when(text.rlike(r"\A[0-9]{8}\z"), hyphenated_date.try_cast("timestamp_ntz"))
    )


def _looks_like_iso_date(text: Column) -> Column:
    # Fast path for the common `YYYY-MM-DD` case. These checks rule out every other format the cast
    # accepts and are much cheaper than a regex.
    has_hyphens = (substring(text, 5, 1) == "-") & (substring(text, 8, 1) == "-")
    return (
        (octet_length(text) == 10)
        & has_hyphens
        & substring(text, 10, 1).between("0", "9")
    )


def parse_year_prefix(text: Column) -> Column:
    """Parse the leading four-digit year, even if the full string is not a valid date."""
    prefix = substring(text, 1, 4)
    return when(prefix.rlike("[0-9]{4}"), prefix.try_cast("bigint"))


def year_of(timestamp: Column) -> Column:
    """Extract the calendar year from a timestamp."""
    return year(timestamp).cast("bigint")


def year_month_of(timestamp: Column) -> Column:
    """Format a timestamp as `YYYY-MM`."""
    return substring(timestamp.cast("date").cast("string"), 1, 7)


def month_number(year_month: Column) -> Column:
    """Extract the month number (1-12) from a `YYYY-MM` key."""
    return substring(year_month, 6, 2).cast("int")


def month_start(year_month: Column) -> Column:
    """Return the first day of the month for a `YYYY-MM` key."""
    return year_month.cast("date")
