"""Column expressions: line cutting, strict number and time parsing, range labels."""

from campaignlens.functions.labels import (
    format_bound,
    in_range,
    segment_flag,
    slab_label,
    slab_text,
)
from campaignlens.functions.numbers import is_integer, is_number, strict_cast, to_double, to_float32, to_int
from campaignlens.functions.text import field, first_token, plain_fields, split_fields, strip_quotes
from campaignlens.functions.timestamps import (
    day_window,
    epoch_millis,
    millis_of,
    ntz_literal,
    parse_epoch_millis,
    parse_event_date,
    parse_timestamp,
    to_datetime,
)

__all__ = [
    "day_window",
    "epoch_millis",
    "field",
    "first_token",
    "format_bound",
    "in_range",
    "is_integer",
    "is_number",
    "millis_of",
    "ntz_literal",
    "parse_epoch_millis",
    "parse_event_date",
    "parse_timestamp",
    "plain_fields",
    "segment_flag",
    "slab_label",
    "slab_text",
    "split_fields",
    "strict_cast",
    "strip_quotes",
    "to_datetime",
    "to_double",
    "to_float32",
    "to_int",
]
