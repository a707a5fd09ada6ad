"""Suggest job groups for titles that are missing from the catalog."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    count_distinct,
    expr,
    lit,
    pmod,
    regexp_extract_all,
)

from staffgauge.functions.text import fold_accents
from staffgauge.operators.ranking import running_totals
from staffgauge.operators.reduce import union_tables
from staffgauge.scratch import cut_lineage


def suggest_job_groups(
    catalog: DataFrame, weighted_roster: DataFrame, test_every: int = 5
) -> DataFrame:
    """Suggest a group for each unmapped title from ``build_weighted_roster``, and for held-out catalog titles.

    In title order, every ``test_every``-th labeled title is held out of training and returned with its
    ``known_group``, so that the accuracy of the suggestions can be evaluated.
    """
    mapped_titles = catalog.filter("job_group != ''").select("job_title", "job_group")
    labeled = cut_lineage(running_totals(mapped_titles, ["job_title"], position=lit(1)))
    is_holdout = pmod("position", lit(test_every)) == 0

    test_titles = labeled.filter(is_holdout).selectExpr(
        "job_title", "job_group AS known_group"
    )
    roster_titles = weighted_roster.filter("job_title != ''").selectExpr(
        "job_title", "job_group IS NULL AS unmapped"
    )
    candidates = (
        union_tables([test_titles, roster_titles])
        .groupBy("job_title")
        .agg(
            expr(
                "CASE WHEN count(known_group) > 0 THEN 'test' WHEN any(unmapped) THEN 'unmapped' END AS title_kind"
            ),
            expr("max(known_group) AS known_group"),
            expr("count(unmapped) AS roster_rows"),
        )
    )
    return classify_titles(
        labeled.filter(~is_holdout), candidates.filter("title_kind IS NOT NULL")
    )


def classify_titles(train_df: DataFrame, titles: DataFrame) -> DataFrame:
    """Train on the labeled titles in ``train_df`` and add ``suggested_group`` and ``confidence`` to ``titles``."""
    num_groups, only_group = train_df.agg(
        count_distinct("job_group"), F.min("job_group")
    ).first()
    if num_groups < 2:
        confidence = lit(1.0 if num_groups else None).cast("double")
        return titles.withColumns(
            {
                "suggested_group": lit(only_group).cast("string"),
                "confidence": confidence,
            }
        )
    stages = [
        StringIndexer(
            inputCol="job_group", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(inputCol="terms", outputCol="features", numFeatures=2048),
        LogisticRegression(regParam=1e-4, standardization=False, maxIter=25),
    ]
    indexer, hasher, model = (
        Pipeline(stages=stages).fit(cut_lineage(_with_terms(train_df))).stages
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="suggested_group", labels=indexer.labels
    )
    confidence = F.round(array_max(vector_to_array(col("probability"))), 6)
    predictions = label_decoder.transform(
        model.transform(hasher.transform(_with_terms(titles)))
    )
    return predictions.select(
        *titles.columns, "suggested_group", confidence.alias("confidence")
    )


def _with_terms(titles: DataFrame) -> DataFrame:
    """Tokenize each title into words and numbers, plus their character trigrams to tolerate misspellings."""
    words = regexp_extract_all(fold_accents("job_title"), lit(r"\p{L}+|\d+"), 0)
    trigrams = "transform(sequence(1, length(word)), at -> substr(concat('<', word, '>'), at, 3))"
    terms = expr(f"flatten(transform(words, word -> array_append({trigrams}, word)))")
    return titles.withColumn("words", words).withColumn("terms", terms)
