"""Keys are routed to their buckets and responses are routed back, with group sizes independent of corpus size."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from staffgauge.llm.arrays import RaggedArray
from staffgauge.llm.stripes import (
    RESPONSE_SCHEMA,
    Route,
    Stripes,
    pack_responses,
    get_text_array,
    unpack,
)
from tests.llm.corpora import make_corpus
from tests.support import collect_rows


@pytest.mark.parametrize(
    ("stripes", "route"),
    [(1, (1, 1)), (1024, (1024, 1)), (1025, (33, 2)), (10**7, (216, 3))],
)
def test_route_minimizes_hops_within_fan_out_limit(stripes, route):
    assert Route.between(stripes, fan=1024) == route


def test_rows_per_bucket_stay_bounded_with_hot_key(spark):
    texts = [f"7 {doc_id} {doc_id % 50}" for doc_id in range(1500)]
    stripes = Stripes.deal(
        make_corpus(spark, enumerate(texts)), stripe_bytes=1800, fan=4
    )
    num_buckets = stripes.route.buckets
    rows_per_bucket = []

    def build_requests(stripe_texts: pa.Array) -> tuple[np.ndarray, ...]:
        keys, counts = np.unique(
            np.array(" ".join(stripe_texts.to_pylist()).split(), np.int64),
            return_counts=True,
        )
        order = np.argsort(keys % num_buckets, kind="stable")
        return keys[order] % num_buckets, keys[order], counts[order].astype(np.uint32)

    def sum_counts_by_key(requests: pa.Table) -> pa.Table:
        keys = unpack(requests["keys"], np.int64)
        sums = np.bincount(keys.values, unpack(requests["counts"], np.uint32).values)
        return pack_responses(requests, RaggedArray(sums[keys.values], keys.lengths))

    def handle_requests(requests_df):
        rows_per_bucket.append(
            requests_df.groupBy("bucket").count().agg(F.max("count")).first()[0]
        )
        return requests_df.groupBy("bucket").applyInArrow(
            sum_counts_by_key, RESPONSE_SCHEMA
        )

    def build_totals_table(stripe: pa.Table, responses: np.ndarray) -> pa.Table:
        return pa.table(
            {"key": build_requests(get_text_array(stripe))[1], "total": responses}
        )

    responses_df = stripes.route.relay(
        stripes.ask(build_requests),
        handle_requests,
        lambda keys: keys % num_buckets,
        (np.int64, np.float64),
    )
    actual = set(
        collect_rows(
            stripes.receive(
                responses_df, np.float64, build_totals_table, "key long, total double"
            )
        )
    )
    assert actual == set(Counter(map(int, " ".join(texts).split())).items())
    assert stripes.route == (4, 3) and rows_per_bucket == [4]
