"""Exact substring deduplication with suffix arrays: remove text that already occurs in an earlier document.

A *window* is a substring of `length` bytes within one document. Documents are hash-partitioned by id and text, so
even heavily duplicated texts are spread evenly, and each partition's text is split into shards.

1. A shard's suffix array and longest common prefix (LCP) array group its identical windows. This resolves all
   duplicates within the shard and leaves one copy of each distinct window, in suffix order.
2. These sorted runs are merged across shards by binary search, keeping the occurrence with the smallest doc_id.
3. The duplicates' positions are sent back to their source partitions, which remove them.

Shuffling every window for the merge would move the corpus `length` times. Instead, each window has an *anchor*, a
content-defined substring chosen as in winnowing, so identical windows have identical anchors. Anchors are counted
first. Windows with a unique anchor are not shuffled, and consecutive windows with the same anchor are sent as one
*passage* to the partition that owns the anchor. To avoid skew, the windows of a very frequent anchor are routed
individually by their own hash. Hashes are only used for routing: equality is always checked on the bytes.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, when, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txmart.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    run_start_mask,
    span_mask,
    find,
    min_per_run,
    portions,
    struct_array,
    totals,
    merge_spans,
)
from txmart.llm.frames import (
    estimate_num_partitions,
    unnest_extra_columns,
    nest_extra_columns,
)
from txmart.llm.parcels import (
    PARCEL_SCHEMA,
    Post,
    get_partition_id,
    filter_by_kind,
    records,
)
from txmart.llm.suffix_array import MAX_BYTES, build_lcp_array, build_suffix_array
from txmart.llm.words import combine_hashes, read_uint64_windows

_ANCHOR_DTYPE = np.dtype([("mark", "u4"), ("count", "u4"), ("home", "i4")])
_ROUTING_DTYPE = np.dtype([("mark", "u4"), ("judge", "i4"), ("frequent", "?")])
_DUPLICATE_RUN_DTYPE = np.dtype([("start", "i8"), ("windows", "u1"), ("home", "i4")])
_BACKREFERENCE_DTYPE = np.dtype(
    [("start", "i8"), ("windows", "i4"), ("distance", "i4")]
)
_RESULT_SCHEMA = "removed array<struct<start: long, length: long>>, kept binary"

_MAX_WINDOWS = 27
_MAX_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning and sharding settings. They do not affect the result.

    Each task loads one partition and indexes one shard at a time. An anchor with more than `frequent` occurrences
    is spread across all partitions. `fan_out` is passed to `parcels.Post`.
    """

    part_bytes: int = 2**23
    shard_bytes: int = 2**18
    frequent: int = 2**12
    fan_out: int = 256


def find_duplicate_spans(
    docs: DataFrame, length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Find all bytes covered by a window that also occurs in a document with a smaller doc_id.

    For each row, returns `doc_id`, `text`, `removed` (the maximal spans of such bytes, as offsets into the UTF-8
    text) and `kept` (the remaining bytes, which may include partial characters).

    Null text is treated as empty. Rows with the same doc_id are not deduplicated against each other, and null
    doc_ids sort last.
    """
    return _with_duplicate_spans(
        docs.select("doc_id", "text"), length, sharding, whole_characters=False
    )


def remove_duplicate_spans(
    docs: DataFrame, length: int = 50, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by `find_duplicate_spans` from `text`, preserving all other columns.

    A character is removed if any of its bytes is. Documents that lose all their text are dropped; null and empty
    texts are left unchanged.
    """
    with_spans = _with_duplicate_spans(
        nest_extra_columns(docs), length, sharding, whole_characters=True
    )
    text = when(col("text").isNotNull(), col("kept").cast("string"))
    return unnest_extra_columns(
        with_spans.where("size(removed) = 0 OR length(kept) > 0").withColumn(
            "text", text
        )
    )


def _with_duplicate_spans(
    df: DataFrame, length: int, sharding: ShardingConfig, whole_characters: bool
) -> DataFrame:
    if (
        length < 8
        or sharding.shard_bytes + sharding.frequent * (length + _MAX_WINDOWS)
        > MAX_BYTES
    ):
        raise ValueError(
            "windows need 8 bytes or more, and a shard must have room for the passages of one anchor"
        )
    job = _Job.of(
        length,
        estimate_num_partitions(df, sharding.part_bytes, for_all_cores=True),
        sharding,
    )
    exchange = job.post
    # All three passes over the documents reuse this shuffle.
    partitioned = df.withColumn(
        "home", pmod(xxhash64("doc_id", "text"), lit(exchange.parts))
    ).repartition("home")

    def cogroup_with_docs(messages: DataFrame, func, schema) -> DataFrame:
        return (
            partitioned.groupBy("home")
            .cogroup(exchange.delivered(messages))
            .applyInArrow(func, schema)
        )

    anchors = partitioned.groupBy("home").applyInArrow(
        lambda docs: job.list_anchors(_Part.of(docs)), PARCEL_SCHEMA
    )
    routes = exchange.delivered(anchors).applyInArrow(
        lambda messages: job.count_anchors(messages), PARCEL_SCHEMA
    )
    passages = cogroup_with_docs(
        routes,
        lambda docs, messages: job.index(_Part.of(docs), messages),
        PARCEL_SCHEMA,
    )
    duplicates = exchange.delivered(passages).applyInArrow(
        lambda messages: job.merge(messages), PARCEL_SCHEMA
    )
    result_schema = StructType(
        [*df.schema.toNullable(), *StructType.fromDDL(_RESULT_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(result_schema)
    return cogroup_with_docs(
        duplicates,
        lambda docs, messages: job.cut(_Part.of(docs), messages, whole_characters).cast(
            arrow_schema
        ),
        result_schema,
    )


@dataclass(frozen=True)
class _Part:
    """One partition's documents, sorted by id so that byte offsets are stable across passes and task retries."""

    number: int
    docs: pa.Table
    ids: np.ndarray
    texts: Ragged

    @classmethod
    def of(cls, docs: pa.Table) -> "_Part":
        docs = docs.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        ids = docs["doc_id"].cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
        return cls(
            docs["home"][0].as_py(),
            docs.drop_columns("home"),
            ids,
            Ragged.of_bytes(docs["text"]),
        )


@dataclass(frozen=True)
class _Job:
    """Executor-side deduplication steps. `reach` is the maximum number of windows per passage."""

    length: int
    reach: int
    sharding: ShardingConfig
    post: Post

    @classmethod
    def of(cls, length: int, num_partitions: int, sharding: ShardingConfig) -> "_Job":
        max_windows = min(_MAX_WINDOWS, length // 2 + 2, length - 7)
        passage_dtype = np.dtype(
            [
                ("text", f"S{length + max_windows}"),
                ("id", "i8"),
                ("mark", "u4"),
                *_DUPLICATE_RUN_DTYPE.descr,
            ]
        )
        dtypes = {
            "anchor": _ANCHOR_DTYPE,
            "verdict": _ROUTING_DTYPE,
            "passage": passage_dtype,
            "repeat": _DUPLICATE_RUN_DTYPE,
            "echo": _BACKREFERENCE_DTYPE,
        }
        return cls(
            length,
            max_windows,
            sharding,
            Post.between(num_partitions, dtypes, sharding.fan_out),
        )

    def list_anchors(self, partition: _Part) -> pa.Table:
        """Send this partition's count of each anchor to the partition that owns the anchor."""
        shard_keys = [
            self._anchors(data, window_mask)[1]
            for _, data, window_mask in self._shards(partition.texts)
        ]
        keys, counts = np.unique(
            np.concatenate([np.empty(0, np.int64), *shard_keys]), return_counts=True
        )
        anchors = records(
            _ANCHOR_DTYPE,
            mark=keys.astype(np.uint32),
            count=counts,
            home=partition.number,
        )
        return self.post.send("anchor", anchors, partition.number, keys >> 32)

    def count_anchors(self, messages: pa.Table) -> pa.Table:
        """Sum the anchor counts and report to each partition which of its anchors are duplicated or frequent."""
        partition_id = get_partition_id(messages)
        anchors = self.post.open("anchor", messages)
        fingerprints, inverse = np.unique(anchors["mark"], return_inverse=True)
        counts = totals(inverse, anchors["count"], len(fingerprints))[inverse]
        shared_anchors = anchors[counts > 1]
        is_frequent = counts[counts > 1] > self.sharding.frequent
        routes = records(
            _ROUTING_DTYPE,
            mark=shared_anchors["mark"],
            judge=partition_id,
            frequent=is_frequent,
        )
        return self.post.send("verdict", routes, partition_id, shared_anchors["home"])

    def index(self, partition: _Part, messages: pa.Table) -> pa.Table:
        """Resolve duplicates within each shard, and forward the passages that may also occur in other shards.

        A window that repeats one with the same doc_id becomes a backreference (an "echo" message): it is removed
        only if the referenced window is.
        """
        routes = self.post.open("verdict", messages)
        keys = routes["judge"].astype(np.int64) << 32 | routes["mark"]
        shared_keys = np.sort(keys)
        frequent_keys = np.sort(keys[routes["frequent"]])
        runs = []
        duplicates = []
        backrefs = [np.empty(0, _BACKREFERENCE_DTYPE)]
        for offset, data, window_mask in self._shards(partition.texts):
            suffix_array = build_suffix_array(data)
            duplicate_starts, first_starts = self._equal_windows(
                data, suffix_array, window_mask
            )
            is_cross_doc = (
                partition.ids[partition.texts.row_at(duplicate_starts + offset)]
                > partition.ids[partition.texts.row_at(first_starts + offset)]
            )
            duplicates.append(
                _to_duplicate_runs(
                    duplicate_starts[is_cross_doc] + offset, partition.number
                )
            )
            backrefs.append(
                _to_backreferences(
                    duplicate_starts[~is_cross_doc] + offset,
                    first_starts[~is_cross_doc] + offset,
                )
            )
            run = self._passages(
                data,
                suffix_array,
                window_mask,
                duplicate_starts,
                shared_keys,
                frequent_keys,
            )
            run["start"] += offset
            run["id"] = partition.ids[partition.texts.row_at(run["start"])]
            runs.append(run)
        passages, cross_shard_duplicates = self._merged(runs)
        destinations, passages["home"] = passages["home"].copy(), partition.number
        return pa.concat_tables(
            [
                self.post.send("passage", passages, partition.number, destinations),
                self.post.keep(
                    "repeat",
                    np.concatenate([*duplicates, cross_shard_duplicates]),
                    partition.number,
                ),
                self.post.keep("echo", np.concatenate(backrefs), partition.number),
            ]
        )

    def merge(self, messages: pa.Table) -> pa.Table:
        """Merge the sorted passage runs from all partitions, and report duplicates to their source partitions."""
        partition_id = get_partition_id(messages)
        received = self.post.open("passage", messages)
        run_boundaries = (
            np.flatnonzero(received["text"][1:] < received["text"][:-1]) + 1
        )
        passages, duplicates = self._merged(np.split(received, run_boundaries))
        duplicates = np.concatenate([duplicates, *self._partly_equal(passages)])
        outgoing = self.post.send(
            "repeat", duplicates, partition_id, duplicates["home"]
        )
        return pa.concat_tables([outgoing, filter_by_kind(messages, "repeat", "echo")])

    def cut(
        self, partition: _Part, messages: pa.Table, whole_characters: bool
    ) -> pa.Table:
        """Return the partition's documents with their `removed` spans and `kept` bytes."""
        texts = partition.texts
        size = len(partition.texts.values)
        duplicates = self.post.open("repeat", messages)
        backrefs = self.post.open("echo", messages)
        is_duplicate = span_mask(
            duplicates["start"], duplicates["start"] + duplicates["windows"], size
        )
        backrefs = backrefs[np.argsort(backrefs["start"])]
        backref_positions = np.flatnonzero(
            span_mask(backrefs["start"], backrefs["start"] + backrefs["windows"], size)
        )
        is_duplicate[backref_positions] = is_duplicate[
            backref_positions - np.repeat(backrefs["distance"], backrefs["windows"])
        ]
        boundaries = np.flatnonzero(np.diff(is_duplicate, prepend=False, append=False))
        starts = boundaries[::2]
        ends = boundaries[1::2] + self.length - 1
        rows = texts.row_at(starts)
        for _ in range(3 if whole_characters else 0):
            starts = starts - (
                (texts.values[starts] >> 6 == 2) & (starts > texts.bounds[rows])
            )
            ends = ends + (
                (texts.values.take(ends, mode="clip") >> 6 == 2)
                & (ends < texts.bounds[rows + 1])
            )
        # Offset spans by their row index so that spans from adjacent documents are not merged.
        starts, ends = merge_spans(starts + rows, ends + rows)
        spans = Ragged(
            starts, np.searchsorted(starts, texts.bounds + np.arange(len(texts) + 1))
        )
        starts = starts - spans.rows()
        ends = ends - spans.rows()
        removed = spans.to_lists(
            struct_array(
                start=starts - texts.bounds[spans.rows()], length=ends - starts
            )
        )
        remaining_bytes = texts.where(~span_mask(starts, ends, size)).to_binary()
        return partition.docs.append_column("removed", removed).append_column(
            "kept", remaining_bytes
        )

    def _whole_windows(self, texts: Ragged) -> np.ndarray:
        """Return a mask of the byte positions at which a full window fits within its text."""
        has_window = texts.sizes >= self.length
        return span_mask(
            texts.bounds[:-1][has_window],
            texts.bounds[1:][has_window] - self.length + 1,
            len(texts.values),
        )

    def _shards(self, texts: Ragged) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each shard's offset, bytes and window start mask. Shards overlap so each window is in exactly one."""
        is_window_start = self._whole_windows(texts)
        step = self.sharding.shard_bytes
        for offset in range(0, len(is_window_start) - self.length + 1, step):
            span = slice(offset, offset + step + self.length - 1)
            window_mask = is_window_start[span].copy()
            window_mask[step:] = False
            yield offset, texts.values[span], window_mask

    def _names(self, data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
        """Hash fixed-size substrings to keys: owner partition in the high 32 bits, nonzero fingerprint in the low."""
        blocks = read_uint64_windows(data)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, size - 8, 8), size - 8]:
            hashes = combine_hashes(hashes, blocks[starts + offset])
        return (
            self.post.part_of(hashes).astype(np.int64) << 32
            | (hashes >> 32).astype(np.int64)
            | 1
        )

    def _anchors(
        self, data: np.ndarray, window_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and anchor key of each run of windows that share an anchor.

        The anchor starts at the position with the minimum four-byte hash among the window's first `reach` positions.
        """
        hashes = read_uint64_windows(data)[:-1].astype(np.uint32) * np.uint32(
            0x9E3779B1
        )
        minimizers = hashes.astype(np.int64) << 24 | np.arange(len(data))
        width = 1
        while width < self.reach:
            step = min(width, self.reach - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        window_mask = window_mask[: len(minimizers)]
        run_starts = np.flatnonzero(
            window_mask & (run_start_mask(minimizers) | run_start_mask(window_mask))
        )
        return run_starts, self._names(
            data, minimizers[run_starts] & (2**24 - 1), self.length - self.reach + 1
        )

    def _equal_windows(
        self, data: np.ndarray, suffix_array: np.ndarray, window_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of duplicate windows in text order, and the first occurrence of each."""
        is_group_start = build_lcp_array(data, suffix_array, self.length) < self.length
        indices = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        groups = np.cumsum(is_group_start[indices])
        starts = suffix_array[indices].astype(np.int64)
        groups = groups[window_mask[starts]]
        starts = starts[window_mask[starts]]
        first_starts = min_per_run(starts, run_start_mask(groups))
        pairs = np.sort((starts << 32 | first_starts)[starts > first_starts])
        return pairs >> 32, pairs & (2**32 - 1)

    def _passages(
        self,
        data,
        suffix_array,
        window_mask,
        duplicate_starts,
        shared_keys,
        frequent_keys,
    ) -> np.ndarray:
        """Group a shard's distinct windows with shared anchors into passages, in suffix order.

        The `home` field holds the destination partition.
        """
        run_starts, keys = self._anchors(data, window_mask)
        run_ends = np.append(run_starts[1:], len(data))[: len(run_starts)]
        is_shared, is_frequent = (
            find(sorted_keys, keys)[0] for sorted_keys in (shared_keys, frequent_keys)
        )
        shuffle_mask = (
            span_mask(run_starts[is_shared], run_ends[is_shared], len(data))
            & window_mask
        )
        shuffle_mask[duplicate_starts] = False
        frequent_mask = span_mask(
            run_starts[is_frequent], run_ends[is_frequent], len(data)
        )
        is_boundary = run_start_mask(shuffle_mask) | frequent_mask
        is_boundary[run_starts] = True
        is_passage_start = shuffle_mask & is_boundary
        starts = np.flatnonzero(is_passage_start)
        window_counts = (
            np.flatnonzero(shuffle_mask & np.roll(is_boundary, -1)) + 1 - starts
        )
        keys = keys[np.searchsorted(run_starts, starts, "right") - 1]
        keys[frequent_mask[starts]] = (
            self._names(data, starts[frequent_mask[starts]], self.length) >> 32 << 32
        )
        width = self.length + self.reach
        text = sliding_window_view(
            np.concatenate([data, np.zeros(width, np.uint8)]), width
        )[starts]
        text *= np.arange(width) < (window_counts + self.length - 1)[:, None]
        text[:, -1] = window_counts
        run = records(
            self.post.kinds["passage"],
            start=starts,
            windows=window_counts,
            home=keys >> 32,
        )
        run["text"], run["mark"] = text.view(f"S{width}")[:, 0], keys.astype(np.uint32)
        return run.take(
            np.searchsorted(starts, suffix_array[is_passage_start[suffix_array]])
        )

    def _merged(self, runs: Iterable[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Merge sorted passage runs and return the retained passages and the duplicate runs.

        A passage is a duplicate if an identical passage has a smaller id.
        """
        runs = [np.empty(0, self.post.kinds["passage"]), *runs]
        while len(runs) > 1:
            runs = [
                *map(_merge_sorted, runs[::2], runs[1::2]),
                *runs[len(runs) // 2 * 2 :],
            ]
        passages = runs[0]
        is_duplicate = passages["id"] > min_per_run(
            passages["id"], run_start_mask(passages["text"])
        )
        return passages.compress(~is_duplicate), passages.compress(is_duplicate)[
            list(_DUPLICATE_RUN_DTYPE.names)
        ].astype(_DUPLICATE_RUN_DTYPE)

    def _partly_equal(self, passages: np.ndarray) -> Iterator[np.ndarray]:
        """Yield duplicate windows among different passages with the same anchor, using a suffix array over them."""
        passages = passages.take(np.lexsort((passages["id"], passages["mark"])))
        is_group_start = run_start_mask(passages["mark"])
        passages = passages.compress(
            ~(is_group_start & np.roll(is_group_start, -1)) & (passages["mark"] > 0)
        )
        sizes = passages["windows"].astype(np.int64) + self.length - 1
        anchor_offsets = np.append(
            np.flatnonzero(run_start_mask(passages["mark"])), len(passages)
        )
        for start, end in portions(
            sizes_to_offsets(sizes)[anchor_offsets], self.sharding.shard_bytes
        ):
            batch = passages[anchor_offsets[start] : anchor_offsets[end]]
            batch_sizes = sizes[anchor_offsets[start] : anchor_offsets[end]]
            byte_matrix = batch["text"].copy().view(np.uint8).reshape(len(batch), -1)
            texts = Ragged(
                byte_matrix[np.arange(byte_matrix.shape[1]) < batch_sizes[:, None]],
                sizes_to_offsets(batch_sizes),
            )
            duplicate_starts, first_starts = self._equal_windows(
                texts.values,
                build_suffix_array(texts.values),
                self._whole_windows(texts),
            )
            duplicate_starts = duplicate_starts[
                batch["id"][texts.row_at(duplicate_starts)]
                > batch["id"][texts.row_at(first_starts)]
            ]
            duplicates = _to_duplicate_runs(duplicate_starts, 0)
            rows = texts.row_at(duplicates["start"])
            duplicates["start"] += batch["start"][rows] - texts.bounds[rows]
            duplicates["home"] = batch["home"][rows]
            yield duplicates


def _merge_sorted(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Merge two sorted passage runs, using binary search to find the insertion points of `other` in `one`."""
    insertion_points = np.searchsorted(one["text"], other["text"])
    void_dtype = f"V{one.itemsize}"
    return np.insert(
        one.view(void_dtype), insertion_points, other.view(void_dtype)
    ).view(one.dtype)


def _to_duplicate_runs(starts: np.ndarray, partition_id: int) -> np.ndarray:
    """Run-length encode ascending window start positions, with at most 255 windows per run."""
    run_starts = np.flatnonzero(
        run_start_mask(starts - np.arange(len(starts))) | (starts % 255 == 0)
    )
    return records(
        _DUPLICATE_RUN_DTYPE,
        start=starts[run_starts],
        windows=np.diff(run_starts, append=len(starts)),
        home=partition_id,
    )


def _to_backreferences(starts: np.ndarray, first_starts: np.ndarray) -> np.ndarray:
    """Encode ascending window start positions as runs with a constant distance to their first occurrences."""
    distances = starts - first_starts
    run_starts = np.flatnonzero(
        run_start_mask(starts - np.arange(len(starts))) | run_start_mask(distances)
    )
    run_lengths = np.diff(run_starts, append=len(starts))
    return records(
        _BACKREFERENCE_DTYPE,
        start=starts[run_starts],
        windows=run_lengths,
        distance=distances[run_starts],
    )
