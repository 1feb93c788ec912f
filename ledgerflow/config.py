"""Business rules of the transaction feed, the load and the RFM segmentation.

Every rule the jobs apply is a field here, so a team can change a threshold or a list
without touching the operators.  The defaults are the rules the banking jobs use.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field

# The seven columns of a delivered feed file, in the expected header order.
FEED_COLUMNS: tuple[str, ...] = (
    "transaction_id",
    "account_id",
    "transaction_date",
    "amount",
    "transaction_type",
    "merchant_category",
    "status",
)

# Landing metadata that the loader adds to every feed line.
LANDING_COLUMNS: tuple[str, ...] = ("feed_file", "line_no", "received_at")

# Field texts that mean "no value" in a delivered file, besides NULL and the empty string.
MISSING_TOKENS: tuple[str, ...] = (
    "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
)

# Accepted transaction types after trimming and upper-casing.
VALID_TYPES: tuple[str, ...] = ("DEBIT", "CREDIT", "TRANSFER", "FEE")

# Statuses the stored transactions table accepts.
VALID_STATUSES: tuple[str, ...] = ("COMPLETED", "PENDING", "FAILED", "REVERSED")

# Account types the customers table accepts.
VALID_ACCOUNT_TYPES: tuple[str, ...] = ("CHEQUING", "SAVINGS", "BUSINESS")

# Segments in the order the stacked-bar report draws them.
SEGMENTS: tuple[str, ...] = ("HIGH_VALUE", "NEW_CUSTOMER", "AT_RISK", "DORMANT")

# Rejection reasons, in the order the rules are applied.
REASON_TYPE = "invalid_transaction_type"
REASON_DATE = "unparseable_date"
REASON_AMOUNT = "null_amount"
REJECTION_REASONS: tuple[str, ...] = (REASON_TYPE, REASON_DATE, REASON_AMOUNT)

# Leading/trailing white space that normalisation removes: ASCII control spaces, NEL and
# every Unicode separator (space, line and paragraph separators, including no-break spaces).
UNICODE_SPACE_CLASS = r"[\t\n\u000B\f\r\u0085\p{Z}]"


@dataclass(frozen=True)
class FeedRules:
    """Cleaning rules for landed feed lines."""

    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    valid_types: tuple[str, ...] = VALID_TYPES
    # abs(amount) at or above this is flagged for large-transaction review.
    large_amount: str = "5000.00"
    # Order in which landed lines count as "first": arrival, then file, then line.
    feed_order: tuple[str, ...] = ("received_at", "feed_file", "line_no")


@dataclass(frozen=True)
class LoadRules:
    """Constraints the stored transactions table declares."""

    valid_statuses: tuple[str, ...] = VALID_STATUSES
    expected_header: tuple[str, ...] = FEED_COLUMNS


@dataclass(frozen=True)
class ScoringRules:
    """RFM scoring and segmentation rules."""

    scored_status: str = "COMPLETED"
    as_of: _dt.date = _dt.date(2024, 6, 30)
    # Segment cut-offs on rfm_total: HIGH_VALUE, NEW_CUSTOMER (with r_score 3), AT_RISK.
    high_value_min: int = 8
    new_customer_min: int = 6
    at_risk_min: int = 4
    top_k: int = 5
    recent_days: int = 60
    at_risk_alert_pct: int = 40
    segments: tuple[str, ...] = SEGMENTS
    # Weekly re-scoring calendar: every Sunday from first to last, inclusive.
    weekly_first: _dt.date = _dt.date(2024, 1, 7)
    weekly_last: _dt.date = _dt.date(2024, 6, 30)
    migration_from: _dt.date = _dt.date(2024, 3, 31)
    migration_to: _dt.date = _dt.date(2024, 6, 30)
    # Weekly HIGH_VALUE share: a relative drop of more than this percentage alerts.
    high_value_drop_pct: int = 10
    # A province's weekly HIGH_VALUE share falling by more than this many points alerts.
    province_drop_points: int = 10


@dataclass(frozen=True)
class QuantileRules:
    """Settings of the exact and approximate order-statistic operators."""

    # Exact quantiles sort only the values in the range of a wanted rank; a range spans about this
    # part of its values' size.  It does not change the result.
    range_steps: int = 1000
    # Approximate edges: 1 / accuracy is the sketch's rank error (here 0.1 percent).
    approx_accuracy: int = 1000


@dataclass(frozen=True)
class Rules:
    feed: FeedRules = field(default_factory=FeedRules)
    load: LoadRules = field(default_factory=LoadRules)
    scoring: ScoringRules = field(default_factory=ScoringRules)
    quantiles: QuantileRules = field(default_factory=QuantileRules)


DEFAULT_RULES = Rules()
