"""Declared schemas of the landed tables and of the listing contract.

Landed data is always read with these schemas, never inferred: inference would,
for example, turn a season code such as ``0910`` into an integer.
"""

from pyspark.sql import types as T

_S, _L, _D, _TS, _I, _DT = (
    T.StringType(),
    T.LongType(),
    T.DoubleType(),
    T.TimestampType(),
    T.IntegerType(),
    T.DateType(),
)


def _struct(fields, dtype_of):
    return T.StructType([T.StructField(name, dtype_of(name)) for name in fields])


STATS_KEY = _struct(("league", "season", "team", "player"), lambda _: _S)
PLAYING_TIME = T.StructType(
    [T.StructField("mp", _L), T.StructField("starts", _L), T.StructField("mins", _L), T.StructField("nineties", _D)]
)
PERFORMANCE = _struct(("gls", "ast", "g_plus_a", "g_minus_pk", "pk", "pkatt", "crdy", "crdr"), lambda _: _L)
EXPECTED = _struct(("xg", "npxg", "xag", "npxg_plus_xag"), lambda _: _D)
PROGRESSION = _struct(("prgc", "prgp", "prgr"), lambda _: _L)
PER_90 = _struct(
    (
        "gls",
        "ast",
        "g_plus_a",
        "g_minus_pk",
        "g_plus_a_minus_pk",
        "xg",
        "xag",
        "xg_plus_xag",
        "npxg",
        "npxg_plus_xag",
    ),
    lambda _: _D,
)

STATS_GROUPS = (
    ("playing_time", PLAYING_TIME),
    ("performance", PERFORMANCE),
    ("expected", EXPECTED),
    ("progression", PROGRESSION),
    ("per_90", PER_90),
)

PLAYER_STATS = T.StructType(
    [
        T.StructField("key", STATS_KEY),
        T.StructField("nation", _S),
        T.StructField("pos", _S),
        T.StructField("age", _S),
        T.StructField("born", _L),
        *[T.StructField(name, group) for name, group in STATS_GROUPS],
        T.StructField("fetched_at", _TS),
    ]
)

PLAYER_STATS_FLAT = T.StructType(
    [T.StructField(f, _S) for f in ("league", "season", "team", "player", "nation", "pos", "age")]
    + [T.StructField("born", _L)]
    + [
        T.StructField(f"{group}_{field.name}", field.dataType)
        for group, struct in STATS_GROUPS
        for field in struct.fields
    ]
)

LISTING_ATTRIBUTES = [
    T.StructField("current_club", _S),
    T.StructField("player_name", _S),
    T.StructField("position", _S),
    T.StructField("age", _L),
    T.StructField("nation", _S),
    T.StructField("id", _S),
    T.StructField("market_value_euro", _L),
    T.StructField("contract_end_date", _DT),
    T.StructField("transfer_status", _S),
]

# The listing contract: nine columns, order free, nullability not part of the contract.
LISTING = T.StructType(LISTING_ATTRIBUTES)

TRANSFER_LISTINGS = T.StructType(
    [
        T.StructField("record_id", _L),
        T.StructField("load_id", _S),
        T.StructField("load_started_at", _TS),
        T.StructField("loaded_at", _TS),
        T.StructField("chunk_no", _I),
        T.StructField("league", _S),
        T.StructField("season", _S),
        *LISTING_ATTRIBUTES,
    ]
)

AFTER_IMAGE = [
    T.StructField("current_club", _S),
    T.StructField("player_name", _S),
    T.StructField("position", _S),
    T.StructField("age", _L),
    T.StructField("nation", _S),
    T.StructField("market_value_euro", _L),
    T.StructField("contract_end_date", _DT),
    T.StructField("transfer_status", _S),
]
AFTER_IMAGE_COLUMNS = tuple(f.name for f in AFTER_IMAGE)

LISTING_CHANGES = T.StructType(
    [
        T.StructField("change_id", _L),
        T.StructField("player_id", _S),
        T.StructField("op", _S),
        T.StructField("changed_at", _TS),
        T.StructField("lsn", _L),
        T.StructField("captured_at", _TS),
        *AFTER_IMAGE,
    ]
)

SEASON_EXPORTS = T.StructType(
    [
        T.StructField("row_id", _L),
        T.StructField("export_id", _S),
        T.StructField("export_started_at", _TS),
        T.StructField("landed_at", _TS),
        T.StructField("chunk_no", _I),
        *[T.StructField(f, _S) for f in ("league", "season", "team", "player", "nation", "pos", "age")],
        T.StructField("born", _L),
        *[T.StructField(f, _L) for f in ("playing_time_mp", "playing_time_mins", "performance_gls", "performance_ast")],
    ]
)

LANDED = {
    "player_stats": PLAYER_STATS,
    "player_stats_flat": PLAYER_STATS_FLAT,
    "transfer_listings": TRANSFER_LISTINGS,
    "listing_changes": LISTING_CHANGES,
    "season_exports": SEASON_EXPORTS,
}
