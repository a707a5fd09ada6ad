"""Distributed lookup of every n-gram in a corpus against a table that is too large to broadcast.

One row per n-gram would shuffle many times the size of the corpus. Instead, documents are hash-partitioned by ID into
stripes of a few megabytes, and keys into the same number of buckets. Each stripe sends each bucket one packed request
row of its distinct keys and receives their values in the same order.

With more than ``fan`` stripes, keys are routed to their buckets in several hops, one per digit of the bucket number,
and are deduplicated at each hop. As a result, no group sends or receives more than ``fan`` rows, or holds much more
than one stripe's keys, even if a key occurs in every document. Three hops scale to 4 PB. Each task needs about
50 times ``stripe_bytes`` of memory.
"""

from collections.abc import Callable
from itertools import count
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64

from staffgauge.llm.arrays import RaggedArray
from staffgauge.llm.frames import checkpoint_phase, prepare_python_tasks, task_text

STRIPE_BYTES = 4 << 20
FANOUT = 1024
REQUEST_SCHEMA = "bucket long, stripe long, keys binary, counts binary"
RESPONSE_SCHEMA = "stripe long, bucket long, answer binary"


class Route(NamedTuple):
    """Routing from ``width ** hops`` stripes to as many buckets. Each hop sets one digit, most significant first."""

    width: int
    hops: int

    @classmethod
    def between(cls, num_stripes: int, fan: int) -> "Route":
        if fan < 2:
            raise ValueError("fan must be at least 2")
        hops = next(hops for hops in count(1) if fan**hops >= num_stripes)
        return cls(min(ceil(num_stripes ** (1 / hops)), fan), hops)

    @property
    def buckets(self) -> int:
        return self.width**self.hops

    def pack(
        self,
        sender: int,
        target_buckets: np.ndarray,
        keys: np.ndarray,
        counts: np.ndarray | None = None,
        hop: int = 1,
    ) -> pa.Table:
        """Pack keys into one request row per next-hop bucket. Keys must be sorted by their final ``target_buckets``."""
        place_value = self.width ** (self.hops - hop)
        digits, lengths = np.unique(
            target_buckets.astype(np.int64) // place_value % self.width,
            return_counts=True,
        )
        return pa.table(
            {
                "bucket": sender
                + (digits - sender // place_value % self.width) * place_value,
                "stripe": np.full(len(digits), sender),
                "keys": _pack(RaggedArray(keys, lengths)),
                "counts": (
                    pa.nulls(len(digits), pa.binary())
                    if counts is None
                    else _pack(RaggedArray(counts, lengths))
                ),
            }
        )

    def relay(
        self,
        requests: DataFrame,
        resolve_requests: Callable[[DataFrame], DataFrame],
        partitioner: Callable[[np.ndarray], np.ndarray],
        dtypes: tuple[type, type],
        hop: int = 1,
    ) -> DataFrame:
        """Route requests to their target buckets, apply ``resolve_requests`` there and route the responses back.

        ``dtypes`` holds the key and response value types. Counts are summed at each hop and capped at the uint32 maximum.
        """
        if hop == self.hops:
            return resolve_requests(requests)

        def deduplicate_keys(
            bucket_requests: pa.Table,
        ) -> tuple[np.ndarray, RaggedArray]:
            keys = unpack(bucket_requests["keys"], dtypes[0])
            distinct_keys, inverse_indices = np.unique(keys.values, return_inverse=True)
            bucket_order = np.argsort(partitioner(distinct_keys), kind="stable")
            return distinct_keys[bucket_order], RaggedArray(
                np.argsort(bucket_order)[inverse_indices], keys.lengths
            )

        def forward_requests(bucket_requests: pa.Table) -> pa.Table:
            (keys, inverse_indices), counts = deduplicate_keys(bucket_requests), None
            if not bucket_requests["counts"].null_count:
                sums = np.bincount(
                    inverse_indices.values,
                    unpack(bucket_requests["counts"], np.uint32).values,
                )
                counts = np.minimum(sums, 2**32 - 1).astype(np.uint32)
            return self.pack(
                bucket_requests["bucket"][0].as_py(),
                partitioner(keys),
                keys,
                counts,
                hop + 1,
            )

        def route_responses(bucket_requests: pa.Table, responses: pa.Table) -> pa.Table:
            _, inverse_indices = deduplicate_keys(bucket_requests)
            return pack_responses(
                bucket_requests,
                RaggedArray(
                    _unpack_in_request_order(responses, dtypes[1])[
                        inverse_indices.values
                    ],
                    inverse_indices.lengths,
                ),
            )

        hop_requests = checkpoint_phase(requests, "relayed-keys")
        next_hop_requests = hop_requests.groupBy("bucket").applyInArrow(
            forward_requests, REQUEST_SCHEMA
        )
        responses = self.relay(
            next_hop_requests, resolve_requests, partitioner, dtypes, hop + 1
        )
        return (
            _alias_for_self_join(hop_requests)
            .groupBy("bucket")
            .cogroup(responses.groupBy("stripe"))
            .applyInArrow(route_responses, RESPONSE_SCHEMA)
        )


class Stripes(NamedTuple):
    """A corpus partitioned into stripes (``stripe``, ``doc_id``, ``text``) and the route for its lookup requests."""

    rows: DataFrame
    route: Route

    @classmethod
    def deal(cls, docs: DataFrame, stripe_bytes: int, fan: int) -> "Stripes":
        prepare_python_tasks(docs.sparkSession)
        texts = docs.select(col("doc_id").cast("long"), task_text().alias("text"))
        total_bytes = texts.agg(F.sum(octet_length("text") + 64)).first()[0] or 0
        route = Route.between(total_bytes // stripe_bytes + 1, fan)
        stripe = pmod(
            xxhash64(coalesce("doc_id", xxhash64("text"))), lit(route.buckets)
        )
        return cls(texts.withColumn("stripe", stripe).repartition("stripe"), route)

    def ask(
        self, build_requests: Callable[[pa.Array], tuple[np.ndarray, ...]]
    ) -> DataFrame:
        """Create request rows. ``build_requests`` maps a stripe's texts to target buckets, keys and optional counts."""
        route = self.route

        def pack_requests(stripe: pa.Table) -> pa.Table:
            return route.pack(
                stripe["stripe"][0].as_py(), *build_requests(get_text_array(stripe))
            )

        return self.rows.groupBy("stripe").applyInArrow(pack_requests, REQUEST_SCHEMA)

    def receive(
        self,
        responses: DataFrame,
        dtype: type,
        finalize: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Call ``finalize`` with each stripe and the response values for its keys, in request order."""

        def finalize_stripe(stripe: pa.Table, stripe_responses: pa.Table) -> pa.Table:
            return finalize(stripe, _unpack_in_request_order(stripe_responses, dtype))

        return (
            _alias_for_self_join(self.rows)
            .groupBy("stripe")
            .cogroup(responses.groupBy("stripe"))
            .applyInArrow(finalize_stripe, schema)
        )


def get_text_array(table: pa.Table) -> pa.Array:
    return table["text"].combine_chunks()


def pack_responses(requests: pa.Table, response_values: RaggedArray) -> pa.Table:
    return requests.select(["stripe", "bucket"]).append_column(
        "answer", _pack(response_values)
    )


def unpack(packed: pa.ChunkedArray, dtype: type) -> RaggedArray:
    payloads = packed.cast(pa.large_binary()).combine_chunks()
    (concatenated,) = pc.binary_join(
        pa.ListArray.from_arrays([0, len(payloads)], payloads),
        pa.scalar(b"", payloads.type),
    )
    lengths = pc.binary_length(payloads).to_numpy() // np.dtype(dtype).itemsize
    return RaggedArray(np.frombuffer(concatenated.as_py(), dtype), lengths)


def _pack(ragged: RaggedArray) -> pa.Array:
    offsets = pa.array(ragged.offsets() * ragged.values.itemsize, pa.int32()).buffers()[
        1
    ]
    return pa.Array.from_buffers(
        pa.binary(),
        len(ragged.lengths),
        [None, offsets, pa.py_buffer(ragged.values.tobytes())],
    )


def _unpack_in_request_order(responses: pa.Table, dtype: type) -> np.ndarray:
    return unpack(responses.sort_by("bucket")["answer"], dtype).values


def _alias_for_self_join(df: DataFrame) -> DataFrame:
    """Alias every column to its own name to avoid ambiguous references when ``df`` appears twice in one plan."""
    return df.select(*(col(name).alias(name) for name in df.columns))
