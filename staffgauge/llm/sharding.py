"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Documents and the shards' virtual nodes are hashed onto a ring with a fixed number of points. Each document is assigned
to the next node clockwise whose shard has spare capacity. Documents at the same point probe the same nodes, so
allocation needs only a count per point. A document's rank within its point then determines its shard and slot.
"""

from bisect import bisect_left
from collections.abc import Iterator, Mapping
from math import ceil
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from staffgauge.llm.frames import nest_row, tie_breaker, unnest_row


class HashRing(NamedTuple):
    """A consistent hash ring that caps each shard at ``1 + slack`` times its even share.

    With zero slack, shard row counts differ by at most one. With more slack, fewer documents move when shards or
    documents are added. ``points`` bounds how much data is collected and broadcast, and all documents at a point
    are ranked in a single task.
    """

    shards: int
    slack: float = 0.0
    virtual_nodes: int = 256
    points: int = 1 << 16

    def point(self) -> Column:
        return pmod(
            xxhash64(coalesce(col("doc_id").cast("long"), xxhash64("text"))),
            lit(self.points),
        )

    def nodes(self) -> list[tuple[float, int]]:
        """Return the position and shard of every virtual node, in clockwise order."""
        return sorted(
            (
                xxhash.xxh3_64_intdigest(f"{shard}/{node}".encode())
                / 2**64
                * self.points,
                shard,
            )
            for shard in range(self.shards)
            for node in range(self.virtual_nodes)
        )

    def capacities(self, num_docs: int) -> list[int]:
        base_size, remainder = divmod(num_docs, self.shards)
        return [
            ceil((base_size + (shard < remainder)) * (1 + self.slack))
            for shard in range(self.shards)
        ]


def arrival(point: int) -> int:
    """Return a sort key that allocates points in a fixed pseudorandom order, spreading overflow around the ring."""
    return xxhash.xxh3_64_intdigest(point.to_bytes(8))


def assign_shards(docs: DataFrame, ring: HashRing) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its zero-based index within the shard in pseudorandom order.

    Rows with a null ID are hashed by text; otherwise placement ignores the text, whether null, empty or long. Rows
    with the same ID get separate slots, ordered by the hashes of their columns. ``docs`` is read twice and must not
    change between reads. Input columns are preserved unless an output column has the same name. Empty input returns
    no rows.
    """
    if min(ring.shards, ring.virtual_nodes, ring.points) < 1 or ring.slack < 0:
        raise ValueError(
            "A ring needs shards, virtual nodes and points, and its slack cannot be negative"
        )
    point_counts = dict(docs.groupBy(ring.point()).count().collect())
    range_type = pa.struct(
        {
            name: pa.int64()
            for name in ("point", "first_rank", "taken", "shard", "first_slot")
        }
    )
    slot_ranges = docs.sparkSession.createDataFrame(
        pa.Table.from_struct_array(
            pa.array(list(_allocate_slot_ranges(ring, point_counts)), range_type)
        )
    )
    rank = row_number().over(Window.partitionBy("point").orderBy("id", "version")) - 1
    row_hash = xxhash64("text", tie_breaker(docs))
    ranked = nest_row(
        docs, point=ring.point(), id=col("doc_id"), version=row_hash
    ).withColumn("rank", rank)
    assigned = ranked.join(broadcast(slot_ranges), "point").filter(
        "rank >= first_rank AND rank < first_rank + taken"
    )
    return unnest_row(
        assigned,
        shard=col("shard").cast("int"),
        slot=expr("first_slot + rank - first_rank"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write Parquet to ``<output_dir>/shard=<n>/``, with files and rows in slot order. The directory must not exist."""
    sorted_rows = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def _allocate_slot_ranges(
    ring: HashRing, point_counts: Mapping[int, int]
) -> Iterator[tuple[int, int, int, int, int]]:
    """Map each point's rank ranges to shard slot ranges, yielding at most one row per point plus one per shard."""
    positions, shards = zip(*ring.nodes())
    capacities = ring.capacities(sum(point_counts.values()))
    loads = [0] * ring.shards
    for point in sorted(point_counts, key=arrival):
        node = bisect_left(positions, point)
        num_assigned = 0
        while num_assigned < point_counts[point]:
            shard = shards[node % len(shards)]
            if range_size := min(
                point_counts[point] - num_assigned, capacities[shard] - loads[shard]
            ):
                yield point, num_assigned, range_size, shard, loads[shard]
                loads[shard] += range_size
                num_assigned += range_size
            node += 1
