"""Late chunks, on listings whose first chunks are made to land a month after their load started.

The landed loads deliver every chunk within days, long before the next load of
the same league and season starts, so the report is empty on them. Here the
input is derived from the real loads with Spark: chunk 1 of every load lands 30
days later, and two loads of one league and season are made to start at the
same instant, so the tie-break on load_id is exercised too. The result is
compared with the plain SQL statement of the report, run in DuckDB.
"""

from collections import Counter

import duckdb
from pyspark.sql import functions as F

from helpers import _norm, spark_rows
from tableforge import jobs
from tableforge.reference_sql import load
from tableforge.sources.landed import read_landed


def _late_input(spark, data_dir, out_dir):
    raw = read_landed(spark, data_dir, "transfer_listings")
    pair = (
        raw.select("league", "season", "load_id", "load_started_at").distinct()
        .groupBy("league", "season").agg(F.sort_array(F.collect_set(F.struct("load_started_at", "load_id"))).alias("s"))
        .where(F.size("s") >= 3)
        .orderBy("league", "season")
        .limit(1)
        .select(F.col("s")[1]["load_id"].alias("moved"), F.col("s")[2]["load_started_at"].alias("to"))
        .first()
    )
    shifted = raw.withColumn(
        "loaded_at", F.when(F.col("chunk_no") == 1, F.col("loaded_at") + F.expr("INTERVAL 30 DAYS")).otherwise(F.col("loaded_at"))
    ).withColumn(
        "load_started_at", F.when(F.col("load_id") == pair["moved"], F.lit(pair["to"])).otherwise(F.col("load_started_at"))
    )
    shifted.write.mode("errorifexists").parquet(f"{out_dir}/transfer_listings.parquet")


def _check(spark, data_dir, out_dir):
    _late_input(spark, data_dir, out_dir)
    got = jobs.late_chunk_report(spark, out_dir)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW transfer_listings AS SELECT * FROM read_parquet('{out_dir}/transfer_listings.parquet/*.parquet')")
    want = Counter(tuple(_norm(v) for v in row) for row in con.sql(load("tableforge.operators", "late_chunk_report")).fetchall())
    have = spark_rows(got)
    assert sum(want.values()) > 0
    assert have == want


def test_late_chunks_match_the_statement(spark, sf_mid, tmp_path):
    _check(spark, sf_mid, str(tmp_path))


def test_late_chunks_on_odd_rows(spark, odd_dir, tmp_path):
    _check(spark, odd_dir, str(tmp_path))
