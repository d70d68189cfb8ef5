"""Fixed vocabularies and limits of the card-usage model."""

# Play modes: raw submission label -> stored value. Any other label is "unknown".
SOURCE_LABELS = {
    "athletic": "athletic",
    "entertain": "entertainment",
    "entertainment": "entertainment",
    "handWritten": "handwritten",
    "handwritten": "handwritten",
}
SOURCES = ["athletic", "entertainment", "handwritten", "unknown"]

# Usage categories. "unknown" is stored but never published.
CATEGORIES = ["monster", "spell", "trap", "side", "ex", "unknown"]

# What the published reports cover.
REPORT_SOURCES = ["athletic", "entertainment"]
REPORT_CATEGORIES = ["monster", "spell", "trap", "side", "ex"]

# Rollup periods and their length in days; 0 marks the season (quarter to date).
PERIOD_DAYS = {"day": 1, "week": 7, "halfmonth": 15, "month": 30, "season": 0}
PERIODS = ["day", "week", "halfmonth", "month", "season"]
TRAILING_PERIODS = ["week", "halfmonth", "month"]

# Leaderboard length.
DEFAULT_TOP_N = 50

# Request size limits per submission channel, in UTF-8 bytes. JSON has none.
CHANNEL_BYTE_LIMITS = {"file": 3072, "text": 8192}

# Extra-deck card types: fusion (bit 6), synchro (bit 13) and xyz (bit 23).
EXTRA_DECK_TYPE_MASK = 8396864

# Alternate artworks are folded into the card they alias when closer than this many ids.
ALIAS_FOLD_DISTANCE = 40

# Name given to card ids missing from the catalog, followed by the id.
UNKNOWN_CARD_NAME = "神秘卡片"

# Primary catalog locale.
PRIMARY_LOCALE = "zh-CN"

# Primary string-resource file, whose archetype entries are authoritative.
PRIMARY_RESOURCE = "strings.conf"

# Dimension tables up to this many rows are broadcast to every task; larger ones are
# joined with a shuffle (sort-merge, with adaptive skew handling).
BROADCAST_MAX_ROWS = 2_000_000
