"""Date parsing and cleaning expressions.

Parsing uses ``try_to_date`` / ``try_to_timestamp`` so a bad value becomes
null instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# English month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
MONTH_ALTERNATION = "|".join(MONTH_ABBREVIATIONS)

# Quote dates such as 'Jan 1 2000': month abbreviation, day, four-digit year.
QUOTE_DATE_PATTERN = "MMM d yyyy"
QUOTE_DATE_SHAPE = rf"^({MONTH_ALTERNATION}) \d{{1,2}} \d{{4}}\z"

DEFAULT_PIVOT = 24


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_quote_date(c) -> Column:
    """Date of text written like 'Jan 1 2000', null when it does not fit exactly."""
    text = _col(c)
    return F.when(text.rlike(QUOTE_DATE_SHAPE), F.try_to_date(text, QUOTE_DATE_PATTERN))


def _month_number(month: Column) -> Column:
    expr = None
    for i, name in enumerate(MONTH_ABBREVIATIONS, start=1):
        expr = F.when(month == name, F.lit(i)) if expr is None else expr.when(month == name, F.lit(i))
    return expr.otherwise(month.try_cast("int"))


# Day-month-year text: 1-2 digit day, English or numeric month, 2 or 4 digit year.
DAY_MONTH_YEAR_SHAPE = rf"^\d{{1,2}}-({MONTH_ALTERNATION}|\d{{1,2}})-(\d{{2}}|\d{{4}})\z"


def clean_day_month_year(c, pivot=DEFAULT_PIVOT) -> Column:
    """Date of text such as '21-Jan-97', '3-4-05' or '7-Dec-1999'.

    Two-digit years at or above ``pivot`` fall in the 1900s, the others in the
    2000s; four-digit years stand. Month numbers run 1 to 12. Anything else,
    including dates missing from the calendar, gives null.
    """
    text = _col(c)
    pivot = pivot if isinstance(pivot, Column) else F.lit(pivot)
    parts = F.split(text, "-", -1)
    day = F.get(parts, 0).try_cast("int")
    month = _month_number(F.get(parts, 1))
    year_text = F.get(parts, 2)
    year2 = year_text.try_cast("int")
    year = F.when(F.length(year_text) == 4, year2).when(year2 >= pivot, year2 + 1900).otherwise(
        year2 + 2000
    )
    valid = text.rlike(DAY_MONTH_YEAR_SHAPE) & month.between(1, 12)
    made = F.try_to_date(
        F.format_string("%04d-%02d-%02d", year, month, day), "yyyy-MM-dd"
    )
    return F.when(valid, made)


# The cleaning rule as a SQL function body, so SQL text can call it by name.
CLEAN_RELEASE_DATE_SQL = rf"""
CREATE OR REPLACE TEMPORARY FUNCTION {{name}}(date_text STRING, pivot INT DEFAULT {DEFAULT_PIVOT})
RETURNS DATE
RETURN CASE
  WHEN date_text RLIKE '{DAY_MONTH_YEAR_SHAPE.replace("\\", "\\\\")}' THEN
    try_to_date(
      format_string('%04d-%02d-%02d',
        CASE WHEN length(split(date_text, '-')[2]) = 4 THEN TRY_CAST(split(date_text, '-')[2] AS INT)
             WHEN TRY_CAST(split(date_text, '-')[2] AS INT) >= pivot THEN TRY_CAST(split(date_text, '-')[2] AS INT) + 1900
             ELSE TRY_CAST(split(date_text, '-')[2] AS INT) + 2000 END,
        CASE split(date_text, '-')[1]
          {" ".join(f"WHEN '{m}' THEN {i}" for i, m in enumerate(MONTH_ABBREVIATIONS, start=1))}
          ELSE CASE WHEN TRY_CAST(split(date_text, '-')[1] AS INT) BETWEEN 1 AND 12
                    THEN TRY_CAST(split(date_text, '-')[1] AS INT) END
        END,
        TRY_CAST(split(date_text, '-')[0] AS INT)),
      'yyyy-MM-dd')
END
"""


def register_clean_release_date(spark: SparkSession, name: str = "clean_release_date") -> str:
    """Register the day-month-year cleaner as a SQL function and return its name.

    It is a SQL function, so Catalyst inlines it into the plan: callers get a
    named function for SQL text and ``F.call_function`` without a Python
    round trip per row.
    """
    spark.sql(CLEAN_RELEASE_DATE_SQL.replace("{name}", name))
    return name


def age_in_years(day: Column, as_of: Column) -> Column:
    """Days from ``day`` to ``as_of`` divided by 365, as a double."""
    return F.datediff(as_of, day).cast("double") / F.lit(365.0)


# Bracketed access-log dates: dd/MMM/yyyy:HH:mm:ss followed by a space and a zone.
LOG_DATE_SHAPE = rf"^\[(\d{{2}}/({MONTH_ALTERNATION})/\d{{4}}:\d{{2}}:\d{{2}}:\d{{2}}) [^ \]]+\]\z"
LOG_DATE_PATTERN = "dd/MMM/yyyy:HH:mm:ss"


def log_wall_clock(bracketed, apply_offset: bool = False) -> Column:
    """Time of a bracketed log date such as '[05/Jan/2024:10:15:32 -0500]'.

    By default the wall-clock digits are read as UTC and the zone is ignored,
    so '+0000' and '-0500' lines with the same digits agree. With
    ``apply_offset`` a numeric zone offset is applied instead (the instant the
    line was written); a zone that is not an offset then gives null.
    """
    text = _col(bracketed)
    if apply_offset:
        zoned = F.regexp_extract(text, r"^\[(.*)\]$", 1)
        return F.when(
            text.rlike(LOG_DATE_SHAPE), F.try_to_timestamp(zoned, F.lit(LOG_DATE_PATTERN + " Z"))
        )
    inner = F.regexp_extract(text, LOG_DATE_SHAPE, 1)
    return F.when(
        text.rlike(LOG_DATE_SHAPE), F.try_to_timestamp(inner, F.lit(LOG_DATE_PATTERN))
    )
