"""Shuffle large numbers of small records as a few compressed rows.

One Spark row per word or substring would take several times the size of the corpus. Instead, records are stored in
NumPy structured arrays, and those with the same source and destination logical partition are batched into a
compressed block (one `PARCEL_SCHEMA` row). Spark groups the blocks by partition. With many partitions, blocks would
shrink to single records, so the shuffle runs in multiple hops. Each hop resolves one digit of the destination id, so
no partition sends to more than `fan_out` others. Intermediate hops stream their blocks, so their memory use is
independent of the data volume.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData

from txmart.llm.arrays import sizes_to_offsets, run_start_mask, portions

PARCEL_SCHEMA = "part long, kind string, size long, addresses binary, content binary"

_ARROW_SCHEMA = pa.schema(
    {
        "part": pa.int64(),
        "kind": pa.string(),
        "size": pa.int64(),
        "addresses": pa.binary(),
        "content": pa.binary(),
    }
)
_ADDRESS_DTYPE = np.dtype([("to", "i4")])
_MAX_RECORDS = 2**15
_RELAY_BATCH_SIZE = 2**19


def records(dtype: np.dtype, **columns) -> np.ndarray:
    """Build a structured array. The first column must be an array; others may be scalars. Omitted fields are zero."""
    result = np.zeros(len(next(iter(columns.values()))), dtype)
    for name, values in columns.items():
        result[name] = values
    return result


def get_partition_id(blocks: pa.Table) -> int:
    """Return the id of the logical partition that received these blocks."""
    return blocks["part"][0].as_py()


def filter_by_kind(blocks: pa.Table, *kinds: str) -> pa.Table:
    """Return the blocks of the given kinds. If re-emitted unchanged, they stay in their current partition."""
    return blocks.filter(pc.is_in(blocks["kind"], pa.array(kinds)))


def rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup incoming blocks into tables of about `batch_size` records, preserving order."""
    buffer, num_buffered = [], 0
    for batch in batches:
        offsets = sizes_to_offsets(batch["size"].to_numpy())
        for start, end in portions(offsets, batch_size // 8 + 1):
            buffer.append(batch[start:end])
            num_buffered += offsets[end] - offsets[start]
            if num_buffered >= batch_size:
                yield pa.Table.from_batches(buffer)
                buffer, num_buffered = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)


def _byte_planes(rows: np.ndarray) -> list[np.ndarray]:
    """Return a byte view of each field, laid out to compress well: strings intact, numbers split by byte position."""
    raw = rows.view(np.uint8).reshape(len(rows), rows.itemsize)
    columns = [
        (field.kind, raw[:, offset : offset + field.itemsize])
        for field, offset in rows.dtype.fields.values()
    ]
    return [column if kind == "S" else column.T for kind, column in columns]


def _compress_records(rows: np.ndarray) -> bytes:
    """Compress records at Zstandard's fastest level, tuned to find matches as short as one hash."""
    params = zstandard.ZstdCompressionParameters.from_level(1, min_match=5, hash_log=16)
    data = b"".join(np.ascontiguousarray(plane) for plane in _byte_planes(rows))
    return zstandard.ZstdCompressor(compression_params=params).compress(data)


def _decompress_records(
    payloads: pa.ChunkedArray, sizes: list[int], dtype: np.dtype
) -> np.ndarray:
    rows, offset = np.empty(sum(sizes), dtype), 0
    for payload, size in zip(payloads, sizes, strict=True):
        data = np.frombuffer(zstandard.decompress(payload.as_py()), np.uint8)
        for plane in _byte_planes(rows[offset : offset + size]):
            plane[:], data = data[: plane.size].reshape(plane.shape), data[plane.size :]
        offset += size
    return rows


@dataclass(frozen=True)
class Post:
    """Shuffles records of the named kinds between logical partitions 0 to `parts` - 1."""

    kinds: Mapping[str, np.dtype]
    base: int
    hops: int

    @classmethod
    def between(
        cls, min_partitions: int, kinds: Mapping[str, np.dtype], fan_out: int = 256
    ) -> "Post":
        """Create a shuffle over at least `min_partitions` partitions."""
        hops = next(hops for hops in count(1) if fan_out**hops >= min_partitions)
        return cls(
            kinds, next(base for base in count(1) if base**hops >= min_partitions), hops
        )

    @property
    def parts(self) -> int:
        return self.base**self.hops

    def part_of(self, hashes: np.ndarray) -> np.ndarray:
        """Return the partition id for each hash."""
        return (hashes % np.uint64(self.parts)).astype(np.int32)

    def part_of_task(self) -> int:
        """Return the source partition id for the current document-reading task."""
        return TaskContext.get().partitionId() % self.parts

    def send(
        self,
        kind: str,
        rows: np.ndarray,
        source: int,
        dest: np.ndarray | int,
        hop: int = 0,
    ) -> pa.Table:
        """Build blocks that route each record one hop toward `dest`. Order is preserved per source and destination."""
        dest, stride = np.broadcast_to(np.int32(dest), len(rows)), self.base**hop
        digits = (dest // stride % self.base).astype(np.uint16)
        order = np.argsort(digits, kind="stable")
        is_block_start = run_start_mask(digits[order])
        is_block_start[::_MAX_RECORDS] = True
        blocks = [
            {
                "part": source
                + (int(digits[order[start]]) - source // stride % self.base) * stride,
                "kind": kind,
                "size": end - start,
                "addresses": (
                    _compress_records(dest[order[start:end]].view(_ADDRESS_DTYPE))
                    if hop + 1 < self.hops
                    else None
                ),
                "content": _compress_records(rows.take(order[start:end])),
            }
            for start, end in pairwise(
                [*np.flatnonzero(is_block_start).tolist(), len(rows)]
            )
        ]
        return pa.Table.from_pylist(blocks, _ARROW_SCHEMA)

    def keep(self, kind: str, rows: np.ndarray, partition: int) -> pa.Table:
        """Build blocks that stay in `partition`."""
        return self.send(kind, rows, partition, partition, self.hops - 1)

    def open(self, kind: str, blocks: pa.Table) -> np.ndarray:
        """Deserialize the records of one kind from `blocks`."""
        blocks = filter_by_kind(blocks, kind)
        return _decompress_records(
            blocks["content"], blocks["size"].to_pylist(), self.kinds[kind]
        )

    def rows(self, kind: str, blocks: DataFrame) -> DataFrame:
        """Deserialize the records of one kind into DataFrame rows. All of their fields must be integers."""
        names = self.kinds[kind].names

        def deserialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    decoded = self.open(
                        kind, pa.Table.from_batches([batch.slice(index, 1)])
                    )
                    yield pa.record_batch(
                        {name: decoded[name].astype(np.int64) for name in names}
                    )

        return blocks.where(blocks["kind"] == kind).mapInArrow(
            deserialize, ", ".join(f"{name} long" for name in names)
        )

    def delivered(self, blocks: DataFrame) -> GroupedData:
        """Run the remaining hops and group the blocks by destination partition."""
        for hop in range(1, self.hops):
            blocks = self._relayed(blocks, hop)
        return blocks.groupBy("part")

    def _relayed(self, blocks: DataFrame, hop: int) -> DataFrame:
        def forward_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for incoming in rebatch(batches, _RELAY_BATCH_SIZE):
                needs_routing = incoming["addresses"].is_valid()
                yield from incoming.filter(pc.invert(needs_routing)).to_batches()
                for kind in self.kinds:
                    pending = filter_by_kind(incoming.filter(needs_routing), kind)
                    dest = _decompress_records(
                        pending["addresses"],
                        pending["size"].to_pylist(),
                        _ADDRESS_DTYPE,
                    )["to"]
                    yield from self.send(
                        kind,
                        self.open(kind, pending),
                        get_partition_id(incoming),
                        dest,
                        hop,
                    ).to_batches()

        return blocks.groupBy("part").applyInArrow(forward_blocks, PARCEL_SCHEMA)
