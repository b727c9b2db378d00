"""Removing stored versions of exports that no reader can still be using.

Every published export is a version of its league and season, in a folder of its own. A
version may go once another has replaced it for longer than a grace period, in which
readers who began earlier finish. The newest version of a league and season always stays.

A cleanup first marks the versions that may go, in a log that only grows, and readers no
longer find marked versions. Then it deletes their folders. Stopped in between, it can be
run again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tableforge.functions.dates import utc_timestamp_literal
from tableforge.operators.exports import EXPORT_KEYS, export_publication_log
from tableforge.operators.joins import measured_side
from tableforge.sources import tables

VERSIONS = "export_versions"
WRITTEN = "_written_versions"
REMOVED = "_removed_versions"
GRACE = dt.timedelta(days=7)
VERSION = "version"
LOG_TYPES = T.StructType([T.StructField(VERSION, T.StringType()), T.StructField("path", T.StringType())])


def version_report(exports: DataFrame, at: dt.datetime | str, grace: dt.timedelta = GRACE) -> DataFrame:
    """The versions published by ``at``: when each was replaced, and whether it may be removed at ``at``.

    Exports published after ``at`` change nothing.
    """
    moment = utc_timestamp_literal(at)
    published = export_publication_log(exports).where((F.col("outcome") == "published") & (F.col("completed_at") <= moment))
    order = Window.partitionBy("league", "season").orderBy("completed_at", "started_at", "export_id")
    replaced = F.lead("completed_at").over(order)
    removable = F.unix_micros("replaced_at") + int(grace / dt.timedelta(microseconds=1)) <= F.unix_micros(moment)
    return published.select(*EXPORT_KEYS, "rows", F.col("completed_at").alias("published_at"), replaced.alias("replaced_at")).withColumn(
        "removed", F.coalesce(removable, F.lit(False))
    )


def _version_name() -> Column:
    """A folder name for an export that does not depend on the characters in its keys."""
    return F.substring(F.sha2(F.to_json(F.struct(*EXPORT_KEYS)), 256), 1, 32).alias(VERSION)


class ExportVersions:
    """Published exports as stored versions under one root.

    Only folders that this object wrote are ever deleted. Versions that an earlier process
    wrote are marked as removed and readers no longer see them; their files are left to
    the storage's own rules.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._own: dict[str, str] = {}

    def _log(self, name: str) -> DataFrame:
        log = tables.read_log(self.spark, f"{self.root}/{name}", LOG_TYPES)
        return self.spark.createDataFrame([], LOG_TYPES) if log is None else log

    def write(self, exports: DataFrame, report: DataFrame) -> None:
        """Write the exports named in ``report`` that are not stored yet, each into a folder of its own, in one job."""
        names = report.select(*EXPORT_KEYS, _version_name()).join(self._log(WRITTEN), VERSION, "left_anti")
        names = measured_side(names)
        if names.isEmpty():
            return
        path = tables.write_version(exports.join(names, list(EXPORT_KEYS)), self.root, VERSIONS, [VERSION])
        new = {r[VERSION]: f"{path}/{VERSION}={r[VERSION]}" for r in names.select(VERSION).collect()}
        tables.append_log(self.spark.createDataFrame(list(new.items()), LOG_TYPES), f"{self.root}/{WRITTEN}")
        self._own |= new

    def read(self) -> DataFrame | None:
        """The rows of all versions that are kept, or None when there are none."""
        kept = self._log(WRITTEN).join(self._log(REMOVED), VERSION, "left_anti")
        paths = [r["path"] for r in kept.select("path").collect()]
        return self.spark.read.parquet(*paths) if paths else None

    def clean(self, report: DataFrame) -> None:
        """Remove the stored versions that ``report`` marks as removed. A cleanup that was stopped can be run again."""
        going = report.where("removed").select(_version_name()).join(self._log(WRITTEN), VERSION).select(VERSION, "path")
        new = going.join(self._log(REMOVED), VERSION, "left_anti").checkpoint(eager=True)
        if not new.isEmpty():
            tables.append_log(new, f"{self.root}/{REMOVED}")
        for row in self._log(REMOVED).select(VERSION).distinct().collect():
            if path := self._own.get(row[VERSION]):
                folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
                del self._own[row[VERSION]]


def export_version_cleanup(
    spark: SparkSession, exports: DataFrame, root: str, at: dt.datetime | str, grace: dt.timedelta = GRACE
) -> DataFrame:
    """Store every export published by ``at``, remove the versions whose grace period is over, and report on all of them."""
    report = version_report(exports, at, grace).checkpoint(eager=True)
    versions = ExportVersions(spark, root)
    versions.write(exports, report)
    versions.clean(report)
    return report
