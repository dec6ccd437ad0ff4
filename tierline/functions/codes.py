"""Code lists that define the valid domains of the loyalty data."""

# Accepted member tier codes (platinum, gold, silver).
TIERS = ("PLT", "GLD", "SLV")

# Country codes the three regional member layouts stand for.
LAYOUT_COUNTRIES = ("USA", "AUS", "IND")

# Accepted redemption statuses.
STATUSES = ("COMPLETED", "PENDING", "CANCELLED")

# Member layouts in the order they are reported.
LAYOUTS = ("usa", "aus", "ind", "formal")

# The six member quality flags, in the order reasons are listed.
MEMBER_FLAGS = (
    "dq_member_id_missing",
    "dq_name_missing",
    "dq_enrollment_missing",
    "dq_invalid_tier",
    "dq_flight_before_enrollment",
    "dq_future_dob",
)

# Redemption rejection rules, in the order reasons are listed.
REDEMPTION_RULES = (
    "missing_txn_id",
    "missing_member_id",
    "missing_feed_date",
    "invalid_miles",
    "bad_status",
    "orphan_member",
    "duplicate_txn_id",
)

# Days without a flight after which a member counts as stale.
STALE_AFTER_DAYS = 90
