"""Column expressions used across the lake.  All are Spark built-ins, so they
stay inside whole-stage code generation."""

from tunelake.functions.text import blank_to_null, match_text, trim_spaces
from tunelake.functions.keys import round_match_key, surrogate_key, user_id_from_text, is_int32_text
from tunelake.functions.timeparts import calendar_parts, epoch_ms_to_timestamp, weekday_monday_zero

__all__ = [
    "blank_to_null", "match_text", "trim_spaces",
    "round_match_key", "surrogate_key", "user_id_from_text", "is_int32_text",
    "calendar_parts", "epoch_ms_to_timestamp", "weekday_monday_zero",
]
