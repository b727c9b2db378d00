"""Every job as a function of ``(spark, data_dir)``.

``data_dir`` holds the landed tables as ``<name>.parquet``. Each function reads
what it needs with the declared schemas, applies its operators with their
default parameters and returns a DataFrame; jobs that publish or write do so
under the session's shared checkpoint folder (see :mod:`tableforge.session`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.operators import audits, changelog, compare, contract, generate, listings, market_time, matching, profile, reshape, stats
from tableforge.operators import exports as export_log
from tableforge.plans import analysis, daily, exports, incremental, ingest, market_copy, refresh, registry, retention, timeline, trends
from tableforge.session import work_root
from tableforge.sources import landed, skipping, tables
from tableforge.sources.landed import read_landed
from tableforge.streaming import refresh_stream, release_stream, state_stream

DEFAULT_STATE_AT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def _listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "transfer_listings")


def _analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.transfer_analysis(_listings(spark, data_dir), C.DEFAULT_AS_OF)


# --- the analysis model and its classifiers -------------------------------------------------


def transfer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every raw listing at the default evaluation date."""
    return _analysis(spark, data_dir)


def normalize_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.normalize_date(_listings(spark, data_dir))


def value_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.value_tier_report(_listings(spark, data_dir))


def contract_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.contract_status_report(_listings(spark, data_dir), C.DEFAULT_AS_OF)


def availability_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.availability_report(_listings(spark, data_dir))


# --- audits of the analysis table ----------------------------------------------------------


def audit_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_not_null(_analysis(spark, data_dir))


def audit_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_row_count(_analysis(spark, data_dir), threshold=1)


def audit_market_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_market_values(_analysis(spark, data_dir))


def audit_age_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_age_range(_analysis(spark, data_dir))


def audit_contract_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_contract_dates(_analysis(spark, data_dir), C.DEFAULT_AS_OF)


def audit_transfer_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_transfer_status(_analysis(spark, data_dir))


def audit_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    return audits.audit_suite(_analysis(spark, data_dir), C.DEFAULT_AS_OF)


# --- listing loads --------------------------------------------------------------------------


def current_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.current_listings(_listings(spark, data_dir)).select(
        "record_id", "load_id", "league", "season", *C.LISTING_COLUMNS
    )


def dedup_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.dedup_listing_records(_listings(spark, data_dir))


def late_chunk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.late_chunk_report(_listings(spark, data_dir))


def id_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.id_continuity_check(_listings(spark, data_dir))


def listing_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.listing_value_drift(_listings(spark, data_dir))


def tier_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.tier_status_counts(_listings(spark, data_dir), C.DEFAULT_AS_OF)


def club_squad_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.club_squad_value(_listings(spark, data_dir))


def top_valued_available(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.top_valued_available(_listings(spark, data_dir), k=10)


def expiring_contracts_by_club(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.expiring_contracts_by_club(_listings(spark, data_dir), C.DEFAULT_AS_OF)



def load_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.load_freshness(_listings(spark, data_dir), C.DEFAULT_AS_OF)


def position_value_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.position_value_bands(_listings(spark, data_dir), C.DEFAULT_AS_OF)


def contract_expiry_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.contract_expiry_calendar(_listings(spark, data_dir), C.DEFAULT_AS_OF, months=24)


def club_value_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.club_value_trend(_listings(spark, data_dir))


def player_value_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.player_value_history(_listings(spark, data_dir))


def squad_age_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.squad_age_profile(_listings(spark, data_dir))


def nation_value_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.nation_value_summary(_listings(spark, data_dir))


def listing_churn_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return listings.listing_churn_by_load(_listings(spark, data_dir))


def listing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.listing_performance(_listings(spark, data_dir), _stats(spark, data_dir))


def listing_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return matching.listing_log_reconciliation(_listings(spark, data_dir), _changes(spark, data_dir))


# --- the listing change log -----------------------------------------------------------------


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "listing_changes")


def dedup_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.dedup_changes(_changes(spark, data_dir))


def listing_current_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.listing_current_state(_changes(spark, data_dir))


def listing_state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.listing_state_as_of(_changes(spark, data_dir), DEFAULT_STATE_AT)


def listing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.listing_history(_changes(spark, data_dir))


def late_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.late_change_report(_changes(spark, data_dir), threshold_seconds=3600)


def change_volume_by_club_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.change_volume_by_club_day(_changes(spark, data_dir))


def club_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.club_transfers(_changes(spark, data_dir))



def availability_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.availability_changes(_changes(spark, data_dir))


def time_on_market(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_time.time_on_market(_changes(spark, data_dir))


def current_state_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the current state of the change log, audit it and publish it when every audit passes.

    Returns the classified rows as written.
    """
    store = work_root(spark, "current-state-analysis")
    built = changelog.current_state_analysis(_changes(spark, data_dir), C.DEFAULT_AS_OF)
    _, version = refresh.publish_if_clean(
        spark,
        built,
        store,
        "staging.current_state_analysis",
        lambda written: audits.audit_suite(written, C.DEFAULT_AS_OF),
        "refresh",
        refresh.input_version(_changes(spark, data_dir)),
        str(C.DEFAULT_AS_OF),
        "row_threshold=1",
    )
    return spark.read.schema(built.schema).parquet(version)


def incremental_analysis_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily batches of the whole change log to a new classified table; return what each batch did."""
    return incremental.apply_batches(spark, _changes(spark, data_dir), work_root(spark, "incremental-analysis"), C.DEFAULT_AS_OF)


# --- season statistics ----------------------------------------------------------------------

DEFAULT_LEAGUE, DEFAULT_SEASON = "ARD-Crown League", "2425"


def _stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "player_stats")


def _flat(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_landed(spark, data_dir, "player_stats_flat")


def season_stats_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed.season_stats_scan(
        spark, landed.landed_path(data_dir, "player_stats"), DEFAULT_LEAGUE, DEFAULT_SEASON
    )


def flatten_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.flatten_stats(_stats(spark, data_dir))


def flatten_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.flatten_columns(_stats(spark, data_dir))


def promote_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.promote_index(_stats(spark, data_dir), "key")


def rename_select(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.rename_select(_flat(spark, data_dir))


def parse_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return reshape.parse_age(_flat(spark, data_dir))


def latest_season_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.latest_season_stats(_stats(spark, data_dir))


def season_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.season_stats_rollup(_stats(spark, data_dir))


# --- generators and the ingest ---------------------------------------------------------------

KEY_COLUMNS = ("league", "season", "team", "player")


def _flat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _flat(spark, data_dir).select(*KEY_COLUMNS)


def sequential_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.sequential_ids(_flat_key(spark, data_dir), "id", seed=C.DEFAULT_SEED)


def uniform_int(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.uniform_int(
        _flat_key(spark, data_dir), "market_value_euro", C.MARKET_VALUE_MIN, C.MARKET_VALUE_MAX, C.DEFAULT_SEED
    )


def uniform_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.uniform_date(
        _flat_key(spark, data_dir),
        "contract_end_date",
        C.DEFAULT_AS_OF,
        C.CONTRACT_MIN_DAYS,
        C.CONTRACT_MAX_DAYS,
        C.DEFAULT_SEED,
    )


def uniform_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.uniform_choice(_flat_key(spark, data_dir), "transfer_status", C.TRANSFER_STATUSES, C.DEFAULT_SEED)


def synthetic_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return generate.synthetic_columns(_flat(spark, data_dir), C.DEFAULT_AS_OF, C.DEFAULT_SEED)


def transform_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict transform; raises ``ContractViolation`` when any flat statistics row breaks the contract."""
    return ingest.transform_listings(_flat(spark, data_dir), C.DEFAULT_AS_OF, C.DEFAULT_SEED)


def stats_to_listings_all_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = ingest.stats_to_listings(_stats(spark, data_dir), C.DEFAULT_AS_OF, C.DEFAULT_SEED)
    return ingest.write_listings_by_batch(rows, f"{work_root(spark, 'listings-backfill')}/listings")


def ingest_transfer_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_root(spark, "ingest")
    return ingest.ingest_transfer_listings(
        spark, _stats(spark, data_dir), f"{store}/raw/transfer_listings", f"{store}/load_log", C.DEFAULT_AS_OF, C.DEFAULT_SEED
    )


def export_publication_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return export_log.export_publication_log(read_landed(spark, data_dir, "season_exports"))


def season_exports_to_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all passing season exports into a new store and publish their audited analysis."""
    landed_exports = landed.read_as_landed(spark, data_dir, "season_exports")
    return exports.season_exports_to_analysis(spark, landed_exports, work_root(spark, "season-exports"), C.DEFAULT_AS_OF, C.DEFAULT_SEED)


def stage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _stats(spark, data_dir)
    flat = reshape.flatten_stats(raw)
    final = ingest.generated_listings(flat, C.DEFAULT_AS_OF, C.DEFAULT_SEED).select(*C.LISTING_COLUMNS)
    return profile.stage_profile([("raw", raw), ("flat", flat), ("final", final)])


# --- the listing contract --------------------------------------------------------------------


def check_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_structure(landed.read_as_landed(spark, data_dir, "transfer_listings"))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_required(_listings(spark, data_dir))


def check_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_pattern(_listings(spark, data_dir))


def check_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_range(_listings(spark, data_dir))


def check_date_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_date_window(_listings(spark, data_dir))


def check_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.check_enum(_listings(spark, data_dir))


def normalize_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.normalize_strings(_listings(spark, data_dir), lower=False)


def validate_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-load, per-rule report; :func:`tableforge.operators.contract.enforce` turns failures into an error."""
    return contract.validate_contract(_listings(spark, data_dir))


def quarantine_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined listings to a table each; return the quarantined rows."""
    store = work_root(spark, "quarantine")
    contract.split_clean(_listings(spark, data_dir), f"{store}/clean", f"{store}/quarantine")
    return spark.read.parquet(f"{store}/quarantine").select("record_id", "load_id", "rules")


def clean_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return contract.clean_listings(_listings(spark, data_dir))


# --- tables kept current -------------------------------------------------------------------------


def analysis_day_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Carry the classified analysis through every day from the first load to the last."""
    return daily.advance(spark, _listings(spark, data_dir), work_root(spark, "daily-analysis"))


def league_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a profile of every load, then build each league's three-month trend from the profiles."""
    return trends.market_trend(trends.store_profiles(spark, _listings(spark, data_dir), work_root(spark, "market-trend")))


DELTA_FROM, DELTA_TO = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), dt.datetime(2025, 2, 1, tzinfo=dt.timezone.utc)


def market_state_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring a stored copy of the market from January to February 2025 and return what had to change."""
    changes = read_landed(spark, data_dir, "listing_changes")
    return market_copy.synchronised(spark, changes, work_root(spark, "market-copy"), DELTA_FROM, DELTA_TO)


def player_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the players of all season exports in a new registry."""
    store = work_root(spark, "player-registry")
    registry.register(spark, read_landed(spark, data_dir, "season_exports"), store)
    return registry.read_registry(spark, store)


CLEANUP_AT = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def export_version_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all exports published by March 2025 as versions and remove those that no reader can still be using."""
    exported = read_landed(spark, data_dir, "season_exports")
    return retention.export_version_cleanup(spark, exported, work_root(spark, "export-versions"), CLEANUP_AT)


def player_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the timeline of all players and read it back whole; :func:`tableforge.plans.timeline.look_up` reads one player."""
    sources = [read_landed(spark, data_dir, name) for name in ("transfer_listings", "listing_changes", "season_exports", "player_stats")]
    return skipping.read_rows(spark, timeline.store_timeline(timeline.player_timeline(*sources), work_root(spark, "player-timeline")))


# --- profiles and comparison ------------------------------------------------------------------


def column_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_profile_approx(_listings(spark, data_dir))


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _listings(spark, data_dir)
    return compare.table_diff(
        analysis.transfer_analysis(raw, C.DEFAULT_AS_OF), analysis.transfer_analysis(raw, DIFF_AS_OF)
    )


# --- loads, tables and refreshes ----------------------------------------------------------------

DIFF_AS_OF = dt.date(2025, 3, 1)
RESTATE_AS_OF = dt.date(2024, 10, 1)
DECLARED_TYPES = {"contract_end_date": "date", "age": "bigint", "market_value_euro": "bigint", "chunk_no": "bigint"}


def chunked_load(spark: SparkSession, data_dir: str) -> DataFrame:
    df = _listings(spark, data_dir)
    path = f"{work_root(spark, 'chunked-load')}/transfer_listings"
    written = tables.write_chunked(df, path, C.DEFAULT_CHUNK_SIZE)
    return tables.read_back(spark, path, df.schema, written)


def typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.typed_load(landed.read_as_landed(spark, data_dir, "transfer_listings"), DECLARED_TYPES)


def replace_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the oldest, then the newest load of the first league into raw.transfer_listings; read it back."""
    df = _listings(spark, data_dir)
    first, last = listings.first_league_oldest_and_newest(df)
    root = work_root(spark, "replace-load")
    tables.replace_load(spark, df.where(F.col("load_id") == first), root, "raw", "transfer_listings")
    tables.replace_load(spark, df.where(F.col("load_id") == last), root, "raw", "transfer_listings")
    return tables.table_scan(spark, "raw.transfer_listings")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the landed listings under a qualified name and scan them by that name."""
    _listings(spark, data_dir).createOrReplaceGlobalTempView("transfer_listings")
    return tables.table_scan(spark, "global_temp.transfer_listings")


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load log of the landed listings, also appended to a load-log table with its version and as_of."""
    df = _listings(spark, data_dir)
    report = listings.load_report(df)
    tables.append_log(
        report.select(
            F.lit("raw.transfer_listings").alias("table_name"),
            F.lit(refresh.input_version(df)).alias("version"),
            F.lit(str(C.DEFAULT_AS_OF)).alias("as_of"),
            "*",
        ),
        f"{work_root(spark, 'load-log')}/load_log",
    )
    return report


def refresh_transfer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_root(spark, "refresh")
    return refresh.refresh_transfer_analysis(spark, _listings(spark, data_dir), store, C.DEFAULT_AS_OF)


def restate_transfer_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_root(spark, "restate")
    return refresh.restate_transfer_analysis(spark, _listings(spark, data_dir), store, RESTATE_AS_OF)


def periodic_refresh_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_root(spark, "refresh-stream")
    return refresh_stream.periodic_refresh_stream(
        spark, landed.landed_path(data_dir, "transfer_listings"), store, C.DEFAULT_AS_OF
    )


def listing_current_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_root(spark, "state-stream")
    return state_stream.listing_current_state_stream(spark, landed.landed_path(data_dir, "listing_changes"), store)


def load_release_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    store = work_root(spark, "release-stream")
    return release_stream.load_release_stream(spark, landed.landed_path(data_dir, "transfer_listings"), store)
