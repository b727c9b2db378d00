"""Lasting player ids and the removal of old export versions."""

import datetime as dt

from pyspark.sql import functions as F

from tableforge.plans import registry, retention
from tableforge.schemas import SEASON_EXPORTS
from tableforge.sources.landed import read_landed


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_ids_stay_when_exports_arrive_one_by_one(spark, sf_small, tmp_path):
    exports = read_landed(spark, sf_small, "season_exports")
    steps, whole = str(tmp_path / "steps"), str(tmp_path / "whole")
    registry.register(spark, exports, whole)
    landed = exports.groupBy("league", "season", "export_id").agg(F.max("landed_at").alias("completed_at"))
    times = sorted(r["completed_at"] for r in landed.collect())
    before = None
    for stop in (times[0], times[len(times) // 2], times[-1]):
        complete = landed.where(F.col("completed_at") <= F.lit(stop)).drop("completed_at")
        registry.register(spark, exports.join(complete, ["league", "season", "export_id"], "left_semi"), steps)
        now = registry.read_registry(spark, steps).drop("exports").checkpoint()
        assert before is None or before.exceptAll(now).isEmpty()
        before = now
    registry.register(spark, exports, steps)
    assert same(registry.read_registry(spark, steps), registry.read_registry(spark, whole))


def made_exports(spark):
    """Made-up exports of one league: x is replaced by y, y by z; the others stay alone or are broken."""
    day = lambda n: dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=n)
    rows = [("x", 0, "24", "27-1"), ("y", 5, "24", "27-1"), ("z", 20, "24", "27-1"), ("bad", 21, "24", "n/a"), ("alone", 1, "23", "30")]
    return spark.createDataFrame(
        [(i, e, day(n), day(n), 0, "A", season, "Club", "P", "ENG", "MF", age, 2000, 1, 90, 0, 0) for i, (e, n, season, age) in enumerate(rows)], SEASON_EXPORTS
    )


def test_versions_go_after_their_grace_period(spark, tmp_path):
    exports = made_exports(spark)
    report = lambda at: {r["export_id"]: r["removed"] for r in retention.version_report(exports, at).collect()}
    assert report("2025-01-12") == {"x": False, "y": False, "alone": False}
    assert report("2025-01-13") == {"x": True, "y": False, "alone": False}
    assert report("2025-02-01") == {"x": True, "y": True, "z": False, "alone": False}
    assert report("2024-12-31") == {}


def test_cleanup_deletes_only_removed_versions_of_its_own(spark, tmp_path):
    exports, root = made_exports(spark), str(tmp_path)
    folders = lambda: len(list(tmp_path.glob(f"{retention.VERSIONS}/*/{retention.VERSION}=*")))
    seen = lambda versions: {r["export_id"] for r in versions.read().collect()}
    early, late = [retention.version_report(exports, at) for at in ("2025-01-13", "2025-02-01")]
    first = retention.ExportVersions(spark, root)
    first.write(exports, early)
    assert folders() == 3
    first.clean(early)
    first.clean(early)
    assert folders() == 2 and seen(first) == {"y", "alone"}
    second = retention.ExportVersions(spark, root)
    second.write(exports, late)
    second.clean(late)
    # y was written by another process: no longer read, but its files stay.
    assert folders() == 3 and seen(second) == {"z", "alone"}
    first.clean(late)
    assert folders() == 2 and seen(first) == {"z", "alone"}
