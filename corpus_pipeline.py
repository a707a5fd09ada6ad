"""From raw documents to training shards: language, near duplicates, benchmark leaks, mixture, shards.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the input tables. All but
the last return some of their rows, with all columns unchanged. A table without rows stays one.

    spark-submit corpus_pipeline.py --input corpus/ --output shards/ --work stages/
"""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from staffgauge import storage
from staffgauge.llm.contamination import drop_contaminated
from staffgauge.llm.frames import CORPUS_SETTINGS
from staffgauge.llm.jaccard import drop_near_duplicates
from staffgauge.llm.language import HAS_LETTER, drop_unidentified, fit_languages
from staffgauge.llm.mixing import select_sampled_rows
from staffgauge.llm.queries import TRAINING_RING, read_table, training_mixture
from staffgauge.llm.sharding import assign_shards, write_shards
from staffgauge.llm.stages import input_signature, load_or_compute
from staffgauge.scratch import new_scratch_path
from staffgauge.session import build_session

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages labelled in ``lang``.

    The full text is classified regardless of length or label, and duplicate rows are kept or dropped together. If no
    text is labelled there are no languages to fit, so all texts with a letter are kept and a warning is logged.
    """
    if (model := fit_languages(docs)).languages:
        return drop_unidentified(docs, model)
    log.warning(
        "No document has both a text and a lang, so none is dropped for its language"
    )
    return docs.filter(HAS_LETTER)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group: the one with the smallest ID.

    Texts are compared without truncation. Rows without an ID are dropped, and blank texts are kept. Ties on ID are
    broken by text, then by a hash of the row's columns.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, searching the full text regardless of length.

    Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def draw_mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target proportions of sources, languages and topics, warning about targets that cannot be met.

    A null source or language is its own category. Each document is weighted by its full word count and is never
    split or truncated. Duplicate rows are kept or dropped together.
    """
    return select_sampled_rows(docs, training_mixture())


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a ``shard`` and a ``slot`` to every row, including duplicates and null, empty or very long texts.

    Rows with the same ID are ordered by a hash of their columns. Existing ``shard`` and ``slot`` columns are replaced.
    """
    return assign_shards(docs, TRAINING_RING)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", draw_mixture),
    ("sharding", place_in_shards),
]


def run_stages(
    spark: SparkSession, sf_dir: str, work_dir: str | None = None
) -> dict[str, DataFrame]:
    """Run the STAGES on ``documents`` and return their outputs by stage name, each checkpointed as Parquet.

    Checkpoints are written to a new shared scratch directory, or under ``work_dir``. With ``work_dir``, stages already
    completed for the same input files are skipped. Use a different directory after changing a stage or its settings.
    """
    docs, results = read_table(spark, sf_dir), {}
    if work_dir:
        run_dir = f"{work_dir}/{input_signature(docs, read_table(spark, sf_dir, 'benchmark'))}"
    else:
        run_dir = new_scratch_path(spark, "pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = results[name] = load_or_compute(
            spark, f"{run_dir}/{number}-{name}", partial(stage, spark, docs, sf_dir)
        )
    return results


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ``documents`` that pass all STAGES, with their shard and slot assignments."""
    *_, sharded = run_stages(spark, sf_dir).values()
    return sharded


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into training shards.")
    parser.add_argument(
        "--input",
        required=True,
        help="folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work",
        help="shared folder for the stages' results, from which a stopped run goes on",
    )
    parser.add_argument(
        "--unlabelled", action="store_true", help="go on even if no document has a lang"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(None, CORPUS_SETTINGS)
    if storage.exists(spark, args.output):
        parser.error(f"{args.output} exists already")
    if (
        not args.unlabelled
        and read_table(spark, args.input).filter("lang IS NOT NULL").isEmpty()
    ):
        parser.error(
            "No document has a lang to learn the wanted languages from; --unlabelled keeps all languages"
        )
    results = {"input": read_table(spark, args.input)} | run_stages(
        spark, args.input, args.work
    )
    write_shards(results["sharding"], args.output)
    for name, docs in results.items():
        print(f"{name}: {docs.count():,} documents")


if __name__ == "__main__":
    main()
