"""Flattening, key promotion, renaming and age parsing on small made-up frames."""

import pytest
from pyspark.sql import functions as F

from tableforge.operators import reshape


def _hierarchical(spark):
    schema = (
        "key struct<league: string, season: string, team: string, player: string>, nation string, pos string, "
        "age string, `Playing Time` struct<MP: string>, Performance struct<Gls: string>"
    )
    row = (("Made-up League", "2425", "Made-up FC", "A. Player"), "ENG", "DF", "27-137", ("9",), ("0",))
    return spark.createDataFrame([row], schema)


def test_flatten_keeps_awkward_names(spark):
    out = reshape.flatten_stats(_hierarchical(spark))
    assert out.columns == ["league", "season", "team", "player", "nation", "pos", "age", "Playing Time_MP", "Performance_Gls"]
    row = out.first()
    assert row["Playing Time_MP"] == "9" and row["Performance_Gls"] == "0" and row["season"] == "2425"


def test_flatten_recurses_and_handles_null_structs(spark):
    df = spark.createDataFrame([((("x",),), 1), (None, 2)], "a struct<b: struct<c: string>>, d int")
    out = reshape.flatten_columns(df)
    assert out.columns == ["a_b_c", "d"]
    assert sorted(((r[0], r[1]) for r in out.collect()), key=lambda t: t[1]) == [("x", 1), (None, 2)]


def test_flatten_raises_on_collision(spark):
    df = spark.createDataFrame([(("1",), "2")], "a struct<b: string>, a_b string")
    with pytest.raises(ValueError):
        reshape.flatten_columns(df)


def test_empty_field_name_gives_parent_name(spark):
    df = spark.createDataFrame([(("v",),)], "`g` struct<``: string>")
    assert reshape.flatten_columns(df).columns == ["g"]


def test_promote_index_collision_raises(spark):
    df = spark.createDataFrame([(("x",), "y")], "key struct<team: string>, team string")
    with pytest.raises(ValueError):
        reshape.promote_index(df)


@pytest.mark.parametrize(
    "text,years",
    [("27-137", 27), ("27", 27), ("120-123", 120), (" 23 -170", 23), (None, None), ("", None), ("n/a", None),
     ("-5", None), ("abc", None), ("99999999999999999999-1", None)],
)
def test_parse_years(spark, text, years):
    df = spark.createDataFrame([(text,)], "age string")
    assert df.select(reshape.parse_years(F.col("age"))).first()[0] == years
