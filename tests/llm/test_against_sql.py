"""Compare corpus queries that can be expressed in SQL against their reference SQL in DuckDB."""

import duckdb
import pytest

from staffgauge.llm import queries, queries_sql
from staffgauge.llm.jaccard import JaccardJoin, cluster_near_duplicates
from tests.support import assert_same_rows

# Simulate corruption by modifying some documents and dropping one.
CORRUPTED_COPY_SQL = """
    SELECT doc_id, source, lang, n_chars, IF(doc_id % 3 = 0, text || '!', text) AS text
    FROM {documents} WHERE doc_id != 7"""


def counted_links(spark, data_dir):
    return cluster_near_duplicates(
        queries.read_table(spark, data_dir), JaccardJoin(count_links=True)
    )


def triples(spark, data_dir):
    return queries.training_triples(queries.read_table(spark, data_dir, "embeddings"))


def audit_of_a_spoilt_copy(spark, data_dir):
    docs = queries.read_table(spark, data_dir)
    return queries.manifest_audit(docs, spark.sql(CORRUPTED_COPY_SQL, documents=docs))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicate_classes, queries_sql.NEAR_DUPLICATE_CLASSES_SQL),
        (counted_links, queries_sql.NEAR_DUPLICATE_LINKS_SQL),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION_SQL),
        (triples, queries_sql.TRAINING_TRIPLES_SQL),
        (audit_of_a_spoilt_copy, queries_sql.MANIFEST_AUDIT_SQL),
    ],
    ids=["near duplicates", "links", "contamination", "triples", "manifest"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    result = query(spark, sample_dir)
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        conn.sql(CORRUPTED_COPY_SQL.format(documents="documents")).create_view("copy")
        expected = conn.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
