"""The shuffle delivers each record to its partition exactly once, regardless of hop count or data skew."""

import numpy as np
import pyarrow as pa

from txmart.llm.parcels import PARCEL_SCHEMA, Post, get_partition_id, rebatch, records

NUMBER_DTYPE = np.dtype([("value", "i8")])


def test_rebatch_preserves_rows_in_order_and_stays_near_target_size():
    sizes = np.random.default_rng(0).integers(1, 20, 500)
    batches = pa.table({"size": sizes}).to_batches(max_chunksize=150)
    sizes_by_batch = [batch["size"].to_numpy() for batch in rebatch(iter(batches), 400)]
    assert np.concatenate(sizes_by_batch).tolist() == sizes.tolist()
    assert all(400 <= row_sizes.sum() < 500 for row_sizes in sizes_by_batch[:-1])
    assert list(rebatch(iter([]), 400)) == []


def test_multi_hop_shuffle_delivers_skewed_input_to_all_partitions(spark):
    shuffle = Post.between(8, {"number": NUMBER_DTYPE}, fan_out=2)
    values = np.arange(3_000_000)
    outgoing_blocks = shuffle.send(
        "number", records(NUMBER_DTYPE, value=values), 5, values % 8
    )

    def summarise_partition(blocks: pa.Table) -> pa.Table:
        partition_values = shuffle.open("number", blocks)["value"]
        return pa.table(
            {
                "part": [get_partition_id(blocks)],
                "records": [len(partition_values)],
                "total": [partition_values.sum()],
            }
        )

    grouped_blocks = shuffle.delivered(
        spark.createDataFrame(outgoing_blocks, PARCEL_SCHEMA)
    )
    summaries = grouped_blocks.applyInArrow(
        summarise_partition, "part long, records long, total long"
    ).collect()
    assert shuffle.hops == 3
    assert sorted(map(tuple, summaries)) == [
        (partition_id, 375_000, values[partition_id::8].sum())
        for partition_id in range(8)
    ]
