"""Settings sized from the input volume."""

from tessera.session import TARGET_PARTITION_BYTES, recommended_settings


def test_partitions_follow_input_volume():
    small = recommended_settings(10 * 1024 * 1024, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    big = recommended_settings(100 * 1024 ** 4, cores=8000, checkpoint_dir="hdfs:///shared/ck")
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024 ** 4 // TARGET_PARTITION_BYTES
    assert big["spark.checkpoint.dir"] == "hdfs:///shared/ck"
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
