"""Binary logistic regression with a fallback for empty or single-class training data."""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from staffgauge.scratch import cut_lineage


def fit_binary_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Fit a classifier for the boolean ``label_col`` on non-null numeric and string features.

    Returns a function that adds the predicted probability to a DataFrame under a given column name. Duplicate
    examples become one weighted row, so with coarse features the training set stays small however long the history is.
    """
    weighted = cut_lineage(
        train_df.groupBy(
            *feature_cols, col(label_col).cast("double").alias("label")
        ).count()
    )
    total, positives = weighted.agg(F.sum("count"), expr("sum(label * count)")).first()
    if not total or positives in (0, total):
        # With fewer than two classes there is nothing to fit, so use the Laplace-smoothed base rate.
        return lambda df, output_col: df.withColumn(
            output_col, lit(((positives or 0) + 1) / ((total or 0) + 2))
        )

    hasher = FeatureHasher(
        numFeatures=1024, inputCols=list(feature_cols), outputCol="features"
    )
    estimator = LogisticRegression(
        weightCol="count", regParam=1 / total, maxIter=25, tol=1e-5
    )
    model = estimator.fit(hasher.transform(weighted))

    def predict(df: DataFrame, output_col: str) -> DataFrame:
        probability = F.round(vector_to_array(col("probability"))[1], 6)
        return model.transform(hasher.transform(df)).select(
            *df.columns, probability.alias(output_col)
        )

    return predict
