import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_documents) -> dict[int, str]:
    return {document["doc_id"]: document["text"] for document in sample_documents}


@pytest.fixture
def planned_as_large(configure):
    """Disable automatic broadcast joins and AQE partition coalescing."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
