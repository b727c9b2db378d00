"""Streaming refresh: every arrival of landed listing records triggers a full refresh.

The landed listings folder is read as a file stream. A micro-batch is only a
signal: ``foreachBatch`` rebuilds from the whole current raw table, because a
batch of new files is not a snapshot. The processing-time trigger bounds the
refresh rate to once per interval; ``availableNow`` drains what is there and
stops, for tests and backfills. Progress is checkpointed outside the watched
folder, and a replayed batch finds its run in the refresh log and is skipped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tableforge import constants as C
from tableforge.plans.refresh import last_report, refresh_transfer_analysis
from tableforge.sources.landed import read_stream
from tableforge.schemas import TRANSFER_LISTINGS


def start_refresh_stream(
    spark: SparkSession,
    landed_path: str,
    store: str,
    as_of: dt.date | str = C.DEFAULT_AS_OF,
    interval: str | None = C.REFRESH_INTERVAL,
    once: bool = False,
):
    """Start the stream; returns the ``StreamingQuery``.

    ``once=True`` processes everything available and stops (``availableNow``);
    otherwise a micro-batch fires at most once per ``interval``.
    """

    def refresh(_batch: DataFrame, _batch_id: int) -> None:
        raw = spark.read.schema(TRANSFER_LISTINGS).parquet(landed_path)
        refresh_transfer_analysis(spark, raw, store, as_of)

    arrivals = read_stream(spark, landed_path, TRANSFER_LISTINGS).select("record_id")
    writer = arrivals.writeStream.foreachBatch(refresh).option("checkpointLocation", f"{store}/_checkpoints/refresh")
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime=interval)
    return writer.start()


def periodic_refresh_stream(
    spark: SparkSession, landed_path: str, store: str, as_of: dt.date | str = C.DEFAULT_AS_OF
) -> DataFrame:
    """Drain the landed listings once through the stream and return the last refresh's report.

    A file stream never reads a file name twice. A refresh after the drain picks up
    files rewritten under their old name, and is skipped when nothing changed.
    """
    query = start_refresh_stream(spark, landed_path, store, as_of, once=True)
    query.awaitTermination()
    refresh_transfer_analysis(spark, spark.read.schema(TRANSFER_LISTINGS).parquet(landed_path), store, as_of)
    return last_report(spark, store)
