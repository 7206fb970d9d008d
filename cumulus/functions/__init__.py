"""Column expressions shared by the operators."""

from cumulus.functions.arrays import nth
from cumulus.functions.json import json_object
from cumulus.functions.numbers import floor_div, half_up_ratio
from cumulus.functions.text import (clean_browser, display_name, duration_seconds, height_inches,
                                    whole_number)
from cumulus.functions.text import WHOLE_NUMBER_PATTERN
from cumulus.functions.tiers import classify, quality_class, scoring_class
from cumulus.functions.timestamps import EVENT_TIME_PATTERN, event_day, parse_event_time

__all__ = [
    "EVENT_TIME_PATTERN", "WHOLE_NUMBER_PATTERN",
    "classify", "clean_browser", "display_name", "duration_seconds", "event_day",
    "floor_div", "half_up_ratio", "height_inches", "json_object", "nth", "parse_event_time",
    "quality_class", "scoring_class", "whole_number",
]
