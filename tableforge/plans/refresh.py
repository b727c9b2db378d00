"""Full refresh of the staging analysis table, with audits as the publication gate.

A refresh rebuilds the analysis table from the current raw listings (newest
load per league and season), writes it as a new version, runs the six audits
on the rows it wrote (one scan), and moves readers to the new version only when
every audit passes. Each run is logged; a run whose raw version, evaluation
date and parameters match the newest logged run is skipped, unless it is a restatement.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge import constants as C
from tableforge.operators.audits import analysis_audit_rules, audit_suite
from tableforge.operators.listings import current_listings
from tableforge.plans.analysis import transfer_analysis
from tableforge.sources import tables

ANALYSIS_TABLE = "staging.transfer_analysis"
RUN_LOG = "_refresh_log"
REPORT_SCHEMA = T.StructType(
    [
        T.StructField("audit", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
        T.StructField("published", T.BooleanType()),
    ]
)
RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("raw_version", T.StringType()),
        T.StructField("as_of", T.StringType()),
        T.StructField("params", T.StringType()),
        T.StructField("version_path", T.StringType()),
        T.StructField("published", T.BooleanType()),
        T.StructField("report", T.ArrayType(REPORT_SCHEMA)),
        T.StructField("logged_at", T.TimestampType()),
    ]
)


def input_version(df: DataFrame) -> str:
    """A fingerprint of the files a frame reads: their paths, sizes and modification times.

    Landed tables keep their file names when new data arrives, so names alone would
    hide it. The files are listed and summed up by the executors, without reading any
    column; one value reaches the driver. ``df`` must be a plain scan of files.
    """
    meta = F.col("_metadata")
    files = df.select(meta["file_path"].alias("path"), meta["file_size"].alias("size"), meta["file_modification_time"].alias("at"))
    marks = F.xxhash64("path", "size", "at").cast("decimal(38,0)")
    row = files.distinct().agg(F.count(F.lit(1)).alias("n"), F.sum(marks).alias("marks")).first()
    return hashlib.sha256(f"{row['n']} {row['marks']}".encode()).hexdigest()[:20]


def _logged_run(spark: SparkSession, store: str, table: str, raw_version: str, as_of: str, params: str):
    """The newest run of ``table`` when it had the same input, date and parameters, else None.

    An older run that matches does not count: readers may see another version since.
    """
    log = tables.read_log(spark, f"{store}/{RUN_LOG}", RUN_SCHEMA)
    if log is None:
        return None
    run = F.struct("logged_at", "run_id", "raw_version", "as_of", "params", "report")
    newest = log.where(F.col("table_name") == table).agg(F.max(run).alias("r")).first()["r"]
    same = newest and (newest["raw_version"], newest["as_of"], newest["params"]) == (raw_version, as_of, params)
    return newest if same else None


def publish_if_clean(
    spark: SparkSession,
    built: DataFrame,
    store: str,
    table: str,
    audit: Callable[[DataFrame], DataFrame],
    mode: str,
    raw_version: str,
    as_of: str,
    params: str,
) -> tuple[list[tuple], str]:
    """Write ``built`` as a new version, audit the written rows, publish when all audits pass, log the run.

    Returns the report rows ``(audit, violations, passed, published)`` and the version path.
    """
    version = tables.write_version(built, store, table)
    written = spark.read.schema(built.schema).parquet(version)
    results = audit(written).collect()
    published = all(r["passed"] for r in results)
    if published:
        tables.publish(spark, store, table, version, note=mode)
        database = table.split(".")[0]
        tables.ensure_database(spark, database, f"{store}/{database}.db")
        tables.point_view(spark, table, version)
    report = [(r["audit"], int(r["violations"]), bool(r["passed"]), published) for r in results]
    run = [
        (
            uuid.uuid4().hex,
            table,
            mode,
            raw_version,
            as_of,
            params,
            version,
            published,
            [dict(zip(REPORT_SCHEMA.names, row)) for row in report],
            dt.datetime.now(dt.timezone.utc),
        )
    ]
    tables.append_log(spark.createDataFrame(run, RUN_SCHEMA), f"{store}/{RUN_LOG}")
    return report, version


def refresh_transfer_analysis(
    spark: SparkSession,
    raw: DataFrame,
    store: str,
    as_of: dt.date | str = C.DEFAULT_AS_OF,
    force: bool = False,
    row_threshold: int = 1,
    raw_version: str | None = None,
) -> DataFrame:
    """Rebuild, audit and conditionally publish ``staging.transfer_analysis``.

    Returns one row per audit with ``published``. When the same raw version,
    ``as_of`` and parameters were those of the newest run and ``force`` is false,
    nothing is rebuilt and the logged report is returned.
    """
    as_of_text = str(as_of)
    params = f"row_threshold={row_threshold}"
    raw_version = raw_version or input_version(raw)
    if not force:
        logged = _logged_run(spark, store, ANALYSIS_TABLE, raw_version, as_of_text, params)
        if logged is not None:
            rows = [(r["audit"], r["violations"], r["passed"], r["published"]) for r in logged["report"]]
            return spark.createDataFrame(rows, REPORT_SCHEMA)
    built = transfer_analysis(current_listings(raw), as_of)
    report, _ = publish_if_clean(
        spark,
        built,
        store,
        ANALYSIS_TABLE,
        lambda written: audit_suite(written, as_of, row_threshold, analysis_audit_rules(as_of)),
        "restate" if force else "refresh",
        raw_version,
        as_of_text,
        params,
    )
    return spark.createDataFrame(report, REPORT_SCHEMA)


def restate_transfer_analysis(
    spark: SparkSession, raw: DataFrame, store: str, as_of: dt.date | str, row_threshold: int = 1
) -> DataFrame:
    """Rebuild for a caller-chosen evaluation date even when nothing changed; logged as a restatement."""
    return refresh_transfer_analysis(spark, raw, store, as_of, force=True, row_threshold=row_threshold)


def last_report(spark: SparkSession, store: str, table: str = ANALYSIS_TABLE) -> DataFrame:
    """The audit report of the newest logged run of ``table``."""
    log = tables.read_log(spark, f"{store}/{RUN_LOG}", RUN_SCHEMA)
    if log is None:
        return spark.createDataFrame([], REPORT_SCHEMA)
    newest = log.where(F.col("table_name") == table).agg(F.max(F.struct("logged_at", "report")).alias("r"))
    return newest.select(F.explode("r.report").alias("x")).select("x.*")
