"""Tables stored in parts with a checksum each, so that versions are compared part by part.

A row belongs to a part by a hash of its key. Beside the parts lies one small table with
the number of rows and a checksum of every part. Two versions with equal checksums hold
the same rows; where they differ, only the parts whose checksums differ are read. The
checksums are sums of row hashes: they do not depend on the order of rows or files, and
sums of parts are checksums of the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableforge.operators.compare import table_diff
from tableforge.sources import tables

PARTS = 64
ROWS, DIGESTS = "rows", "digests"
SUMS = ("n", "low", "high", "low2", "high2")


def part_of(key: str, parts: int = PARTS) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def part_digests(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per ``part``: its number of rows and 128 bits of checksum over ``columns``, NULL and empty text apart."""
    # xxhash64 skips NULLs, so their places are hashed too.
    nulls = F.concat(*[F.when(F.col(c).isNull(), "1").otherwise("0") for c in columns])
    hashes = [F.xxhash64(F.lit(seed), nulls, *columns) for seed in (1, 2)]
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit((1 << 32) - 1)), F.shiftrightunsigned(h, 32))]
    return rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), *[F.sum(half).alias(name) for half, name in zip(halves, SUMS[1:], strict=True)])


def write_digested(df: DataFrame, root: str, table: str, key: str, parts: int = PARTS) -> str:
    """Write ``df`` as a new version in ``parts`` parts by ``key``, with the checksum of each; return its path."""
    path = tables.new_version_path(root, table)
    placed = tables.clustered_by(df.withColumn("part", part_of(key, parts)), ["part"])
    placed.write.partitionBy("part").parquet(f"{path}/{ROWS}")
    part_digests(df.sparkSession.read.schema(placed.schema).parquet(f"{path}/{ROWS}"), df.columns).coalesce(1).write.parquet(f"{path}/{DIGESTS}")
    return path


def differing_parts(left: DataFrame, right: DataFrame) -> list[int]:
    """The parts whose checksums differ, those that only one side has included: at most as many as there are parts."""
    sides = left.select("part", *SUMS).unionByName(right.select("part", *SUMS))
    # A part that is the same on both sides gives the same row twice.
    return sorted({r["part"] for r in sides.groupBy("part", *SUMS).count().where("count != 2").select("part").collect()})


def versions_diff(spark: SparkSession, left: str, right: str) -> DataFrame:
    """The rows that one stored version has and the other has not, as in :func:`table_diff`; equal parts are not read.

    Both versions must have the same columns and number of parts.
    """
    parts = differing_parts(*[spark.read.parquet(f"{path}/{DIGESTS}") for path in (left, right)])
    sides = [spark.read.parquet(f"{path}/{ROWS}").where(F.col("part").isin(parts)).drop("part") for path in (left, right)]
    return table_diff(*sides)
