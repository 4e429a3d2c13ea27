"""Tests for the data slices used in network training."""

from pyspark.sql.functions import spark_partition_id

from tests.helpers import executed
from tickloom.models.shards import sliced


def contents(shards):
    return shards.packed.select(spark_partition_id(), "doubles").collect()


def test_single_shuffle_matches_layout_of_shuffling_each_slice_separately(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    df = session.range(0, 1200, 1, 2)
    with executed(session) as stages, sliced(
        df, ["id"], n_slices=2, n_shards=3
    ) as slices:
        blocks_by_slice = list(map(contents, slices))
    for slice_index, blocks in enumerate(blocks_by_slice):
        with sliced(
            df.filter(f"pmod(xxhash64(id), 2) = {slice_index}"),
            ["id"],
            n_slices=1,
            n_shards=3,
        ) as (expected_slice,):
            assert blocks == contents(expected_slice) and len(blocks) > 6
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 1.1 * 1200
