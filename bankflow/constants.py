"""Domain values of the banking feeds.

These lists are facts about the data (enumerations, province names and the
canonical rand spellings), not tuning knobs, so they are stated once here.
"""

from __future__ import annotations

# Allowed codes of every enumerated field, per feed.
DOMAINS: dict[tuple[str, str], tuple[str, ...]] = {
    ("customers", "gender"): ("M", "F", "NB", "UNKNOWN"),
    ("customers", "income_band"): ("LOW", "LOWER_MIDDLE", "MIDDLE", "UPPER_MIDDLE", "HIGH"),
    ("customers", "segment"): ("MASS", "EMERGING", "MIDDLE_MKT", "PROFESSIONAL", "PRIVATE"),
    ("customers", "kyc_status"): ("VERIFIED", "PENDING", "FAILED"),
    ("accounts", "account_type"): ("SAVINGS", "TRANSACTIONAL", "CREDIT"),
    ("accounts", "account_status"): ("ACTIVE", "DORMANT", "CLOSED", "SUSPENDED"),
    ("accounts", "product_tier"): ("BASIC", "STANDARD", "PREMIUM"),
    ("accounts", "digital_channel"): ("APP", "USSD", "WEB"),
    ("transactions", "transaction_type"): ("DEBIT", "CREDIT", "FEE", "REVERSAL"),
    ("transactions", "channel"): ("POS", "APP", "ATM", "EFT", "USSD", "INTERNAL"),
}

# The nine provinces: canonical name, official code, and the short "initial + CAPE"
# spelling used for the three Capes.
PROVINCES: tuple[tuple[str, str, str | None], ...] = (
    ("Eastern Cape", "EC", "ECAPE"),
    ("Free State", "FS", None),
    ("Gauteng", "GP", None),
    ("KwaZulu-Natal", "KZN", None),
    ("Limpopo", "LP", None),
    ("Mpumalanga", "MP", None),
    ("North West", "NW", None),
    ("Northern Cape", "NC", "NCAPE"),
    ("Western Cape", "WC", "WCAPE"),
)

# The one currency of the bank and the spellings that mean it.
CURRENCY = "ZAR"
CURRENCY_ALIASES: tuple[str, ...] = ("R", "RANDS", "710", "ZAR")

# Data-quality issue codes, in the order that decides a row's single dq_flag.
ISSUE_ORDER: tuple[str, ...] = (
    "NULL_REQUIRED",
    "DUPLICATE_DEDUPED",
    "ORPHANED_ACCOUNT",
    "TYPE_MISMATCH",
    "DATE_FORMAT",
    "CURRENCY_VARIANT",
)

# Transaction types that add to an account balance and those that subtract from it.
MONEY_IN_TYPES: tuple[str, ...] = ("CREDIT", "REVERSAL")
MONEY_OUT_TYPES: tuple[str, ...] = ("DEBIT", "FEE")

# Column order of the two CSV feeds, as delivered.
CUSTOMER_FIELDS: tuple[str, ...] = (
    "customer_id", "id_number", "first_name", "last_name", "dob", "gender", "province",
    "income_band", "segment", "risk_score", "kyc_status", "product_flags",
)
ACCOUNT_FIELDS: tuple[str, ...] = (
    "account_id", "customer_ref", "account_type", "account_status", "open_date",
    "product_tier", "mobile_number", "digital_channel", "credit_limit", "current_balance",
    "last_activity_date",
)

# Feed names as they appear in rules, reports and quarantine rows.
CUSTOMERS = "customers"
ACCOUNTS = "accounts"
TRANSACTIONS = "transactions"
STREAM = "stream"
