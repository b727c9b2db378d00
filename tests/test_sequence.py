"""The segmented neighbour lookup equals a plain lead/lag, whatever the segmentation."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tableforge.operators.changelog import dedup_changes
from tableforge.operators.sequence import with_neighbour
from tableforge.sources.landed import read_landed


@pytest.mark.parametrize("segments", [1, 3, 500])
@pytest.mark.parametrize("direction", ["next", "previous"])
def test_matches_window_lead_and_lag(spark, odd_dir, segments, direction):
    changes = dedup_changes(read_landed(spark, odd_dir, "listing_changes"))
    got = with_neighbour(changes, "player_id", ["lsn", "change_id"], ["op"], "nb", direction, segments=segments)
    w = Window.partitionBy("player_id").orderBy("lsn", "change_id")
    fn = F.lead if direction == "next" else F.lag
    want = changes.withColumn("nb", fn(F.struct("lsn", "change_id", "op")).over(w))
    cols = ["change_id", "nb"]
    assert got.select(*cols).exceptAll(want.select(*cols)).count() == 0
    assert want.select(*cols).exceptAll(got.select(*cols)).count() == 0


def test_one_very_active_key(spark):
    # Made-up changes: one key holds most rows, spread over many segments.
    rows = [("hot", i * 10, i) for i in range(300)] + [("cold", 5, 1000), ("cold", 2995, 1001)]
    df = spark.createDataFrame(rows, "k string, pos long, id long")
    got = with_neighbour(df, "k", ["pos", "id"], [], "nxt", "next", segments=16)
    result = {r["id"]: (r["nxt"]["id"] if r["nxt"] else None) for r in got.collect()}
    assert all(result[i] == i + 1 for i in range(299))
    assert result[299] is None and result[1000] == 1001 and result[1001] is None
