"""From season exports to the published analysis.

Exports that break no rule are turned into listings and loaded into a raw table, which
holds one export per league and season. The analysis is built from that table, audited,
and published only when every audit passes. A caller that names the same store again
continues with the tables of the earlier run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge import constants as C
from tableforge.operators.audits import audit_suite
from tableforge.operators.contract import check_structure
from tableforge.operators.exports import EXPORT_KEYS, export_report, passes
from tableforge.operators.joins import measured_side
from tableforge.plans.analysis import classify
from tableforge.plans.ingest import generated_listings
from tableforge.plans.refresh import publish_if_clean
from tableforge.schemas import SEASON_EXPORTS
from tableforge.sources import tables

RAW_TABLE = "raw.exported_listings"
ANALYSIS_TABLE = "staging.exported_listings_analysis"
LOAD_LOG = "_export_log"
BATCH = ("league", "season")


def require_structure(exports: DataFrame) -> None:
    """Raise an error that names each missing or mistyped column; further columns are allowed."""
    problems = check_structure(exports, SEASON_EXPORTS).where(F.col("problem") != "extra").collect()
    if problems:
        raise ValueError("season exports: " + ", ".join(f"{p['column_name']} is {p['problem']}" for p in problems))


def load_exports(spark: SparkSession, exports: DataFrame, store: str, as_of: dt.date | str = C.DEFAULT_AS_OF, seed: int = C.DEFAULT_SEED) -> str:
    """Load the newest passing export of each league and season; return the raw table's new version.

    Exports are judged before any of their rows is written, and each gets a row in the
    load log with every rule it breaks and the number of rows that do. Leagues and seasons
    without a newer passing export keep the rows they had.
    """
    report = export_report(exports).checkpoint(eager=True)
    broken = F.filter(
        F.array(*[F.struct(F.lit(rule).alias("rule"), F.col(rule).alias("violations")) for rule in ("not_null", "age_range")]),
        lambda b: b["violations"] > 0,
    )
    logged = report.select(*EXPORT_KEYS, "started_at", "rows", passes().alias("passed"), broken.alias("broken"), F.current_timestamp().alias("logged_at"))
    tables.append_log(logged, f"{store}/{LOAD_LOG}")

    age = F.struct("started_at", "export_id")
    offered = report.where(passes()).groupBy(*BATCH).agg(F.max(age).alias("new"))
    earlier = tables.read_current(spark, store, RAW_TABLE)
    if earlier is not None:
        held = earlier.groupBy(*BATCH).agg(F.max(age).alias("old"))
        offered = offered.join(held, list(BATCH), "left").where(F.col("old").isNull() | (F.col("new") >= F.col("old")))
    chosen = measured_side(offered.select(*BATCH, "new.started_at", "new.export_id"))
    keep = ("row_id", *EXPORT_KEYS, "started_at")
    rows = generated_listings(exports.join(chosen, list(EXPORT_KEYS)), as_of, seed, keep=keep, partition_by=EXPORT_KEYS).drop("_age_unreadable")
    if earlier is not None:
        rows = earlier.join(chosen.select(*BATCH), list(BATCH), "left_anti").select(rows.columns).unionByName(rows)
    version = tables.write_version(rows, store, RAW_TABLE)
    tables.publish(spark, store, RAW_TABLE, version, note="exports")
    return version


def season_exports_to_analysis(
    spark: SparkSession, exports: DataFrame, store: str, as_of: dt.date | str = C.DEFAULT_AS_OF, seed: int = C.DEFAULT_SEED
) -> DataFrame:
    """Load ``exports`` and publish the analysis of the raw table; return the analysis that readers see.

    No rows are returned where no analysis has ever passed its audits.
    """
    require_structure(exports)
    version = load_exports(spark, exports, store, as_of, seed)
    classified = classify(spark.read.parquet(version), as_of)
    built = classified.select("row_id", *EXPORT_KEYS, *C.ANALYSIS_COLUMNS)
    publish_if_clean(spark, built, store, ANALYSIS_TABLE, lambda written: audit_suite(written, as_of), "refresh", version, str(as_of), f"seed={seed}")
    published = tables.read_current(spark, store, ANALYSIS_TABLE, built.schema)
    return built.limit(0) if published is None else published
