"""Session settings: the recommended SQL settings apply to an existing session."""

from tableforge.session import PARTITION_BYTES, configure, partitions_for


def test_configure_keeps_a_shuffle_count_the_session_names(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    configure(spark, input_bytes=10**15)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_partition_count_follows_input_size():
    assert partitions_for(0, 8) == 8
    assert partitions_for(PARTITION_BYTES * 1000, 8) == 1000
    assert partitions_for(PARTITION_BYTES * 1000 + 1, 8) == 1001
    assert partitions_for(100 * 2**40, 4000) == 409600
