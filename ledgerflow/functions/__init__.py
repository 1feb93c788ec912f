"""Column-level building blocks: text normalisation, parsing and exact rounding."""

from ledgerflow.functions.parsing import (
    parse_amount,
    parse_date,
    parse_iso_date,
    parse_whole_number,
)
from ledgerflow.functions.rounding import decimal_half_up, ratio_half_up
from ledgerflow.functions.text import (
    is_valid_type,
    missing_to_null,
    normalize_type,
    strip_space,
)

__all__ = [
    "decimal_half_up",
    "is_valid_type",
    "missing_to_null",
    "normalize_type",
    "parse_amount",
    "parse_date",
    "parse_iso_date",
    "parse_whole_number",
    "ratio_half_up",
    "strip_space",
]
