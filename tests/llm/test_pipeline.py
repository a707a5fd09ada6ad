"""Each stage of the corpus pipeline removes exactly the documents it is meant to filter out."""

from functools import partial
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from staffgauge.llm.frames import checkpoint_phase
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    assert_colliding_columns_preserved,
    make_labelled_corpus,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_arrow_table, collect_rows

QUESTION = generate_text(Random(-1), 25)


@pytest.fixture
def folder(spark, tmp_path):
    pq.write_table(
        make_arrow_table("item_id long, text string", [(1, QUESTION)]),
        tmp_path / "benchmark.parquet",
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_expected_documents(spark, folder):
    rng = Random(0)
    labels = [
        ("aa", "web"),
        ("aa", "web"),
        ("bb", "web"),
        ("aa", "books"),
        ("bb", None),
    ] * 40
    rows = [
        (doc_id, generate_text(rng, 100, lang), lang, source)
        for doc_id, (lang, source) in enumerate(labels)
    ]
    rows += [
        (200, generate_text(rng, 100), None, None),
        (201, generate_text(rng, 5000), "aa", "web"),
        rows[5],
    ]
    rows += [
        (300, None, "aa"),
        (301, "", "aa"),
        (302, "Γρήγορη καφέ αλεπού πηδά πάνω από τον σκύλο"),
    ]
    rows += [
        (400, *rows[0][1:]),
        (401, f"{rows[1][1]} kalo", "aa"),
        (None, generate_text(rng, 100), "aa"),
    ]
    rows += [(500, f"{generate_text(rng, 100)} {QUESTION.upper()}", "aa")]
    docs = with_colliding_columns(
        make_labelled_corpus(spark, rows),
        "score",
        "rejected",
        "component_id",
        "items",
        "rate",
        "shard",
    )
    columns, removed_ids = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        input_rows = collect_rows(docs)
        docs = checkpoint_phase(stage(spark, docs, folder), name)
        removed_ids[name] = {row[0] for row in input_rows} - {
            row[0] for row in collect_rows(docs)
        }
        assert name == "sharding" or (
            docs.columns == columns and set(collect_rows(docs)) <= set(input_rows)
        )
    assert 60 < len(removed_ids.pop("mixing")) < 140
    assert removed_ids == {
        "language_id": {300, 301, 302},
        "near_duplicates": {400, 401, None},
        "decontamination": {500},
        "sharding": set(),
    }
    assert_colliding_columns_preserved(docs)
    assert (
        docs.select("doc_id").distinct().count()
        == docs.select("shard", "slot").distinct().count()
        == docs.count()
    )


def test_unlabelled_corpus_keeps_all_languages_and_cli_exits_by_default(
    spark, folder, caplog, capsys
):
    rows = [(1, "kalo mita"), (2, "Γρήγορη"), (3, "12"), (4, None)]
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, make_labelled_corpus(spark, rows), folder
    )
    assert (
        sorted(collect_rows(filtered_df.select("doc_id"))) == [(1,), (2,)]
        and "none is dropped for its language" in caplog.text
    )
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), f"{folder}/documents.parquet"
    )
    with pytest.raises(SystemExit):
        corpus_pipeline.main(["--input", folder, "--output", f"{folder}/shards"])
    assert "No document has a lang" in capsys.readouterr().err


def test_empty_input(spark, folder):
    result = corpus_pipeline.run(spark, folder)
    assert (
        result.columns == ["doc_id", "text", "lang", "source", "shard", "slot"]
        and result.isEmpty()
    )


@pytest.fixture
def calls(monkeypatch) -> list[str]:
    """Replace the filter stages with cheap stubs that each drop one ID, and return their call log."""
    call_log = []

    def stub_stage(name, doc_id, spark, docs, sf_dir):
        call_log.append(name)
        return docs.filter(docs.doc_id != doc_id)

    stages = [
        (name, partial(stub_stage, name, doc_id))
        for doc_id, name in enumerate(["first", "second"])
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages, corpus_pipeline.STAGES[-1]]
    )
    return call_log


def write_documents(folder: str, count: int) -> None:
    rows = [
        (doc_id, generate_text(Random(doc_id), 10), "aa", "web")
        for doc_id in range(count)
    ]
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), f"{folder}/documents.parquet"
    )


def test_failed_run_resumes_unless_input_changed(spark, folder, calls, monkeypatch):
    def run_and_collect_ids() -> list[int]:
        sharded_df = corpus_pipeline.run_stages(spark, folder, f"{folder}/work")[
            "sharding"
        ]
        return sorted(row.doc_id for row in sharded_df.collect())

    def fail_during_write(spark, docs, sf_dir):
        return docs.filter("assert_true(doc_id < 3, 'stopped') IS NULL")

    write_documents(folder, 4)
    with monkeypatch.context() as patch, pytest.raises(
        SparkRuntimeException, match="stopped"
    ):
        patch.setattr(
            corpus_pipeline,
            "STAGES",
            [corpus_pipeline.STAGES[0], ("second", fail_during_write)],
        )
        run_and_collect_ids()
    assert run_and_collect_ids() == run_and_collect_ids() == [2, 3] and calls == [
        "first",
        "second",
    ]
    write_documents(folder, 5)
    assert run_and_collect_ids() == [2, 3, 4] and calls == ["first", "second"] * 2


def test_cli_reports_stage_counts_and_rejects_existing_output(
    spark, folder, calls, capsys
):
    write_documents(folder, 34)
    arguments = ["--input", folder, "--output", f"{folder}/shards"]
    corpus_pipeline.main(arguments)
    counts = {"input": 34, "first": 33, "second": 32, "sharding": 32}
    assert capsys.readouterr().out.splitlines() == [
        f"{name}: {count} documents" for name, count in counts.items()
    ]
    shard_sizes_df = spark.read.parquet(f"{folder}/shards").groupBy("shard").count()
    assert dict(collect_rows(shard_sizes_df)) == dict.fromkeys(range(16), 2)
    with pytest.raises(SystemExit):
        corpus_pipeline.main(arguments)
    assert calls == ["first", "second"]
