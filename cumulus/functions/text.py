"""Cleaning of free-text source columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Crawler user agents arrive as e.g. "Crawlfox) Bot"; the fragment below is
# rewritten so that all crawlers end in the word "Bot".
CRAWLER_FRAGMENT = ") Bot"
CRAWLER_REPLACEMENT = "Bot"

# Minutes played: a decimal number of minutes, optionally ':' and seconds.
DURATION_PATTERN = r"^(\d+(\.\d+)?)(:(\d*))?\z"
# Whole numbers written in digits only.
WHOLE_NUMBER_PATTERN = r"^\d+\z"
# Heights written as feet, '-', inches.
HEIGHT_PATTERN = r"^(\d+)-(\d+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_browser(browser: Column | str) -> Column:
    """Browser name with every crawler fragment normalised; NULL stays NULL."""
    return F.replace(_col(browser), F.lit(CRAWLER_FRAGMENT), F.lit(CRAWLER_REPLACEMENT))


def duration_seconds(text: Column | str) -> Column:
    """Seconds from ``M`` or ``M:SS`` text, rounded down; NULL when malformed.

    ``M`` may carry a decimal fraction (``31.000000:07``); a missing part after
    the colon counts as zero seconds.  Arithmetic is decimal so that the floor
    is exact.
    """
    text = _col(text)
    minutes = F.regexp_extract(text, DURATION_PATTERN, 1).cast("decimal(24,6)")
    seconds_text = F.regexp_extract(text, DURATION_PATTERN, 4)
    seconds = F.when(seconds_text == "", F.lit(0)).otherwise(seconds_text.cast("decimal(24,0)"))
    total = F.floor(minutes * 60 + seconds)
    return F.when(text.rlike(DURATION_PATTERN), total.cast("int"))


def whole_number(text: Column | str) -> Column:
    """Integer written in digits, else NULL (``Undrafted``, blanks, signs)."""
    text = _col(text)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), text.try_cast("int"))


def height_inches(text: Column | str) -> Column:
    """Inches from ``F-I`` text, else NULL."""
    text = _col(text)
    feet = F.regexp_extract(text, HEIGHT_PATTERN, 1).try_cast("int")
    inches = F.regexp_extract(text, HEIGHT_PATTERN, 2).try_cast("int")
    return F.when(text.rlike(HEIGHT_PATTERN), feet * 12 + inches)


def display_name(city: Column | str, nickname: Column | str) -> Column:
    """``city nickname``; NULL if either part is NULL."""
    return F.concat(_col(city), F.lit(" "), _col(nickname))
