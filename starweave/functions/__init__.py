"""Column-level helpers: key normalization, blanks, composed ids, dates and decodes."""

from starweave.functions.keys import (
    blank_to_null,
    business_day_flag,
    compose_key,
    date_literal,
    decode,
    in_codes,
    is_blank,
    month_start,
    non_blank_key,
    norm_key,
    parse_int,
    plausible,
    prefixed_id,
    retention_start,
    suffix,
    ts_literal,
)

__all__ = [
    "blank_to_null",
    "business_day_flag",
    "compose_key",
    "date_literal",
    "decode",
    "in_codes",
    "is_blank",
    "month_start",
    "non_blank_key",
    "norm_key",
    "parse_int",
    "plausible",
    "prefixed_id",
    "retention_start",
    "suffix",
    "ts_literal",
]
