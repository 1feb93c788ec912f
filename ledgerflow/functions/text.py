"""Column expressions for delivered text: missing tokens and white space.

All of these are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.config import MISSING_TOKENS, UNICODE_SPACE_CLASS, VALID_TYPES

_EDGE_SPACE = rf"^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_to_null(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """NULL when the text is NULL, empty or exactly one of the missing tokens, else the text.

    Case and white space matter: ``" NA"`` and ``"na"`` are kept.
    """
    c = _col(c)
    return F.when(c.isNull() | (c == "") | c.isin(*tokens), F.lit(None).cast("string")).otherwise(c)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space (tabs, no-break spaces, ...)."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def normalize_type(c: str | Column, tokens: tuple[str, ...] = MISSING_TOKENS) -> Column:
    """Trimmed, upper-cased transaction type; NULL when missing or empty after trimming."""
    t = F.upper(strip_space(missing_to_null(c, tokens)))
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_valid_type(normalized: str | Column, valid: tuple[str, ...] = VALID_TYPES) -> Column:
    """True exactly when the normalised type is in the accepted list; never NULL."""
    n = _col(normalized)
    return F.coalesce(n.isin(*valid), F.lit(False))
