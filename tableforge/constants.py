"""Football transfer-listing constants shared by the contract, the model and the audits."""

import datetime as dt

# Inclusive bounds of the listing contract.
AGE_MIN, AGE_MAX = 15, 100
MARKET_VALUE_MIN, MARKET_VALUE_MAX = 1_000_000, 100_000_000
CONTRACT_MIN_DAYS, CONTRACT_MAX_DAYS = 30, 730

# Allowed transfer statuses, compared exactly.
TRANSFER_STATUSES = ("available", "unavailable")
AVAILABLE = "available"

# Listing ids: a prefix and a zero-padded number of at least this many digits.
ID_PREFIX = "PLY"
ID_DIGITS = 8

# Value tiers, first match wins, thresholds inclusive; anything below is the default tier.
VALUE_TIERS = ((20_000_000, "Premium"), (10_000_000, "High Value"), (5_000_000, "Mid Range"))
DEFAULT_VALUE_TIER = "Development"

# Contract bands in calendar months after the evaluation date, first match wins.
CONTRACT_BANDS = ((6, "Urgent"), (12, "Watch List"))
DEFAULT_CONTRACT_STATUS = "Long Term"

# The nine columns of a listing, in the order the ingest transform emits them.
LISTING_COLUMNS = (
    "current_club",
    "player_name",
    "position",
    "age",
    "nation",
    "id",
    "market_value_euro",
    "contract_end_date",
    "transfer_status",
)

# The seven listing columns the analysis model carries over, in model order.
ANALYSIS_CARRIED = (
    "player_name",
    "current_club",
    "position",
    "market_value_euro",
    "contract_end_date",
    "age",
    "transfer_status",
)
ANALYSIS_COLUMNS = ANALYSIS_CARRIED + ("value_tier", "contract_status", "is_available")

# Renames from season statistics to listing attributes.
STATS_TO_LISTING = (("team", "current_club"), ("player", "player_name"), ("pos", "position"))

# The row key of landed season statistics.
STATS_KEY_FIELDS = ("league", "season", "team", "player")

DEFAULT_AS_OF = dt.date(2025, 1, 1)
DEFAULT_SEED = 42
DEFAULT_CHUNK_SIZE = 100
REFRESH_INTERVAL = "5 minutes"
