"""Timestamp parsing and astronomical time scales, independent of the session time zone."""

from datetime import date

DAY_ZERO = date(2000, 1, 1)
J2000 = "TIMESTAMP_NTZ '2000-01-01 12:00:00'"

# Terrestrial Time minus UTC since 2017. Using it back to 1972 moves a chart by under 0.0001".
TT_MINUS_UTC_SECONDS = 69.184

# TT minus UTC before the first leap second, and the dates leap seconds took effect (month: years).
TT_MINUS_UTC_IN_1972 = 42.184
LEAP_SECONDS = {
    1: [*range(1973, 1981), 1988, 1990, 1991, 1996, 1999, 2006, 2009, 2017],
    7: [1972, 1981, 1982, 1983, 1985, 1992, 1993, 1994, 1997, 2012, 2015],
}

# A date from year 0001 onwards, with an optional time separated by "T", one space or nothing.
UTC_TIME_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]?([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"


def parse_utc(text: str) -> str:
    """Parse a UTC string to TIMESTAMP_NTZ; null for zones, fractions, padding or invalid dates."""
    time_part = f"IF(length({text}) = 10, '00:00:00', right({text}, 8))"
    parsed = f"try_cast(concat(left({text}, 10), ' ', {time_part}) AS TIMESTAMP_NTZ)"
    return f"IF({text} RLIKE r'{UTC_TIME_PATTERN}', {parsed}, NULL)"


def micros_since_j2000(timestamp: str) -> str:
    """Return exact microseconds from 2000-01-01 12:00 to a TIMESTAMP_NTZ, ignoring leap seconds."""
    return f"bigint(cast({timestamp} - {J2000} AS DECIMAL(20, 6)) * 1000000)"


def time_scales(utc: str, dut1_seconds: str) -> dict[str, str]:
    """Return days since J2000 in UTC, Universal Time (UT1) and Terrestrial Time (TT)."""
    return {
        "d_utc": f"{micros_since_j2000(utc)} / 86400e6",
        "d_ut1": f"d_utc + {dut1_seconds} / 86400",
        "d_tt": f"d_utc + {TT_MINUS_UTC_SECONDS}D / 86400",
    }


def true_terrestrial_time(utc: str) -> dict[str, str]:
    """Return `tt_minus_utc` (in seconds) and `d_tt`, accounting for leap seconds up to `utc`."""
    effective_dates = (
        date(year, month, 1) for month, years in LEAP_SECONDS.items() for year in years
    )
    n_leap_seconds = " + ".join(
        f"int({utc} >= TIMESTAMP_NTZ '{day}')" for day in effective_dates
    )
    return {
        "tt_minus_utc": f"double({TT_MINUS_UTC_IN_1972} + ({n_leap_seconds}))",
        "d_tt": f"{micros_since_j2000(utc)} / 86400e6 + tt_minus_utc / 86400",
    }


def day_number(day: date) -> int:
    """Convert a date to its ephemeris `day_no`."""
    return (day - DAY_ZERO).days


def day_number_to_date(day_no: str) -> str:
    """Convert an ephemeris `day_no` expression to a date expression."""
    return f"date_add(DATE '{DAY_ZERO}', int({day_no}))"
