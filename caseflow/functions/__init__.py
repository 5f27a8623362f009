"""Column expressions shared by batch and streaming code."""

from caseflow.functions.dates import (
    day_label,
    day_start,
    minute_start,
    next_day_start,
    parse_day_label,
    parse_run_date,
    utc_date,
)
from caseflow.functions.numbers import (
    is_strict_integer,
    lenient_integer,
    ratio_cents,
    strict_integer,
)
from caseflow.functions.payload import parsed_payload, payload_reason, payload_types, post_fields
from caseflow.functions.text import tokens, word_pattern

__all__ = [
    "day_label",
    "day_start",
    "is_strict_integer",
    "lenient_integer",
    "minute_start",
    "next_day_start",
    "parse_day_label",
    "parse_run_date",
    "parsed_payload",
    "payload_reason",
    "payload_types",
    "post_fields",
    "ratio_cents",
    "strict_integer",
    "tokens",
    "utc_date",
    "word_pattern",
]
