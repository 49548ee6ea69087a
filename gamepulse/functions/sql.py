"""Functions that SQL users call by name."""

from __future__ import annotations

from pyspark.sql import SparkSession

from gamepulse.functions.columns import MONTH_NAMES, RELEASE_DAY, RELEASE_MONTH_YEAR, RELEASE_QUARTER, RELEASE_YEAR


def _part(pattern: str, group: int) -> str:
    return f"regexp_extract(text, r'{pattern}', {group})"


def _date(year: str, month: str, day: str = "1") -> str:
    return f"try_to_date(concat_ws('-', nullif({year}, '0000'), {month}, {day}), 'yyyy-M-d')"


def _month(name: str, letters: int) -> str:
    names = ", ".join(f"'{m[:letters]}'" for m in MONTH_NAMES)
    return f"array_position(array({names}), lower({name}))"


RELEASE_DATE_FUNCTION = f"""
CREATE OR REPLACE TEMPORARY FUNCTION format_release_date(text STRING) RETURNS DATE
COMMENT 'A release-date text as a date; null unless it has an accepted format and is a real date'
RETURN CASE
  WHEN text RLIKE r'{RELEASE_YEAR}' THEN {_date("text", "1")}
  WHEN text RLIKE r'{RELEASE_QUARTER}' THEN {_date(_part(RELEASE_QUARTER, 2), f"3 * try_cast({_part(RELEASE_QUARTER, 1)} AS INT) - 2")}
  WHEN text RLIKE r'{RELEASE_MONTH_YEAR}' THEN {_date(_part(RELEASE_MONTH_YEAR, 2), _month(_part(RELEASE_MONTH_YEAR, 1), 9))}
  WHEN text RLIKE r'{RELEASE_DAY}' THEN {_date(_part(RELEASE_DAY, 3), _month(_part(RELEASE_DAY, 1), 3), _part(RELEASE_DAY, 2))}
END"""


def register_functions(spark: SparkSession) -> None:
    """Make ``format_release_date`` callable in the session's SQL."""
    spark.sql(RELEASE_DATE_FUNCTION)
