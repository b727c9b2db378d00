"""Chunked, typed and replacing loads; versioned publication survives failed writes."""

import pytest
from pyspark.sql import functions as F

from tableforge import jobs
from tableforge.operators.listings import first_league_oldest_and_newest
from tableforge.sources import tables
from tableforge.sources.landed import read_landed


def test_chunked_files_hold_between_one_and_chunk_size_rows(spark, sf_mid, tmp_path):
    df = read_landed(spark, sf_mid, "transfer_listings").repartition(5)
    path = str(tmp_path / "chunks")
    assert tables.write_chunked(df, path, 100)
    back = tables.read_back(spark, path, df.schema, True)
    sizes = [r["n"] for r in back.groupBy(F.input_file_name().alias("f")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert all(1 <= n <= 100 for n in sizes)
    assert sum(sizes) == df.count()
    assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0


def test_a_few_rows_in_one_partition_leave_no_empty_file(spark, tmp_path):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(3)], "a int, b string").coalesce(1)
    path = tmp_path / "few"
    assert tables.write_chunked(df, str(path), 2)
    files = sorted(path.rglob("*.parquet"))
    back = tables.read_back(spark, str(path), df.schema, True)
    sizes = [r["n"] for r in back.groupBy(F.input_file_name().alias("f")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(files) == len(sizes) and all(1 <= n <= 2 for n in sizes) and sum(sizes) == 3
    assert sorted(back.collect()) == sorted(df.collect())


def test_an_empty_first_partition_leaves_no_empty_file(spark, tmp_path):
    rows = spark.range(0, 40, 1, 20).where("id >= 20").selectExpr("id", "id * 2 AS twice")
    path = tmp_path / "late_start"
    assert tables.write_chunked(rows, str(path), 3)
    back = tables.read_back(spark, str(path), rows.schema, True)
    sizes = [r["n"] for r in back.groupBy(F.input_file_name().alias("f")).agg(F.count(F.lit(1)).alias("n")).collect()]
    assert len(list(path.rglob("*.parquet"))) == len(sizes) and max(sizes) <= 3
    assert sorted(back.collect()) == sorted(rows.collect())


def test_structure_and_types_come_from_the_file(spark, sf_small, tmp_path):
    landed = read_landed(spark, sf_small, "transfer_listings")
    changed = landed.drop("nation").withColumns({"age": F.col("age").cast("int"), "agent": F.lit("x"), "contract_end_date": F.col("contract_end_date").cast("string")})
    changed.write.parquet(str(tmp_path / "transfer_listings.parquet"))
    problems = {(r["column_name"], r["problem"]) for r in jobs.check_structure(spark, str(tmp_path)).collect()}
    assert {("nation", "missing"), ("age", "mistyped"), ("agent", "extra"), ("contract_end_date", "mistyped")} <= problems
    loaded = jobs.typed_load(spark, str(tmp_path))
    assert dict(loaded.dtypes)["contract_end_date"] == "date"
    assert loaded.where(F.col("contract_end_date").isNotNull()).count() == landed.where(F.col("contract_end_date").isNotNull()).count()


def test_no_rows_no_files(spark, tmp_path):
    empty = spark.createDataFrame([], "a int")
    path = str(tmp_path / "none")
    assert not tables.write_chunked(empty, path, 10)
    assert not (tmp_path / "none").exists()
    assert tables.read_back(spark, path, empty.schema, False).count() == 0


def test_typed_load_converts_or_raises(spark):
    good = spark.createDataFrame([("2024-01-02", 5)], "d string, n int")
    out = tables.typed_load(good, {"d": "date", "n": "bigint"})
    assert dict(out.dtypes) == {"d": "date", "n": "bigint"}
    bad = spark.createDataFrame([("not a date",)], "d string")
    with pytest.raises(Exception, match="cannot convert d to date"):
        tables.typed_load(bad, {"d": "date"}).collect()


def test_replace_load_keeps_old_rows_when_a_write_fails(spark, sf_mid, tmp_path):
    df = read_landed(spark, sf_mid, "transfer_listings")
    first, last = first_league_oldest_and_newest(df)
    root = str(tmp_path / "store")
    tables.replace_load(spark, df.where(F.col("load_id") == first), root, "raw_t", "listings")
    before = tables.table_scan(spark, "raw_t.listings").count()
    failing = df.where(F.col("load_id") == last).withColumn("age", F.raise_error(F.lit("made-up failure")).cast("long"))
    with pytest.raises(Exception):
        tables.replace_load(spark, failing, root, "raw_t", "listings")
    assert tables.table_scan(spark, "raw_t.listings").count() == before
    assert {r[0] for r in tables.table_scan(spark, "raw_t.listings", ["load_id"]).distinct().collect()} == {first}
    tables.replace_load(spark, df.where(F.col("load_id") == last), root, "raw_t", "listings")
    assert {r[0] for r in tables.table_scan(spark, "raw_t.listings", ["load_id"]).distinct().collect()} == {last}


def test_unknown_table_or_column_raises(spark):
    with pytest.raises(Exception):
        tables.table_scan(spark, "nowhere.nothing")
    spark.range(3).createOrReplaceGlobalTempView("three")
    with pytest.raises(Exception):
        tables.table_scan(spark, "global_temp.three", ["missing"]).collect()
