"""Predict whether a merge request will be merged, using logistic regression on features known at creation."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetledger.functions.dates import leading_date
from fleetledger.operators.joins import lookup
from fleetledger.operators.ordered import numbered, sort_groups
from fleetledger.plans.merge_requests.report import MERGE_REQUEST_KEY
from fleetledger.scratch import (
    new_job_path,
    materialize,
    materialize_and_count,
    materialize_with_metrics,
)

# Training stops when the loss converges. The job fails if it reaches this iteration limit.
MAX_ITERATIONS = 1000

# Precision of the Gaussian prior on each weight (L2 regularization). Shrinks rare authors toward the average.
PRIOR_PRECISION = 5.0


def predict_merges(requests: DataFrame, cutoff: date) -> DataFrame:
    """Train on the merge requests created before ``cutoff`` and score those created on or after it.

    ``outcome`` is true for merged, false for closed and null while undecided.
    """
    is_training = (F.col("created") < cutoff) & F.col("outcome").isNotNull()
    features_df, metrics = materialize_with_metrics(
        _extract_features(requests),
        examples=F.count_if(is_training),
        merged=F.count_if(is_training & F.col("outcome")),
    )
    num_examples = metrics["examples"]
    num_merged = metrics["merged"]
    scoring_df = features_df.where(F.col("created") >= cutoff)
    if 0 < num_merged < num_examples:
        training_df = features_df.where(is_training).withColumn(
            "label", F.col("outcome").cast("double")
        )
        distinct_features = training_df.select(
            F.explode("traits").alias("trait")
        ).distinct()
        vocab, vocab_size = materialize_and_count(
            numbered(distinct_features, [], ["trait"], "number")
        )
        model = _fit_model(
            materialize(_with_feature_vector(training_df, vocab, vocab_size)),
            num_examples,
        )
        scoring_df = _save_and_reload_model(model, requests.sparkSession).transform(
            _with_feature_vector(scoring_df, vocab, vocab_size)
        )
        probability = vector_to_array(F.col("probability"))[1]
    else:
        probability = F.lit((num_merged + 1) / (num_examples + 2))
    # Round for reproducibility: further digits depend on the order in which tasks sum the gradient.
    return scoring_df.select(
        *MERGE_REQUEST_KEY,
        "outcome",
        F.round(probability, 4).alias("merge_probability"),
    )


def evaluate_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the number of ``decided`` merge requests, the exact ROC ``auc`` and the ``brier`` score."""
    probability = F.col("merge_probability")
    outcome = F.col("outcome")
    counts = predictions.groupBy(probability).agg(
        F.count_if(outcome).alias("merged"), F.count_if(~outcome).alias("closed")
    )
    ranked = (
        sort_groups(counts, [], ["merge_probability"])
        .with_running_total("closed_so_far", F.col("closed"))
        .rows()
    )
    return (
        ranked.selectExpr(
            "coalesce(sum(merged + closed), 0) AS decided",
            "try_divide(sum(merged * (closed_so_far - closed / 2)), double(sum(merged)) * sum(closed)) AS auc",
            "try_divide(sum(merged * pow(1 - merge_probability, 2) + closed * pow(merge_probability, 2)),"
            " sum(merged + closed)) AS brier",
        )
        .first()
        .asDict()
    )


def _fit_model(training_df: DataFrame, examples: int) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        regParam=PRIOR_PRECISION / examples,
        standardization=False,
        maxIter=MAX_ITERATIONS,
    )
    model = estimator.fit(training_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the merge model has not converged in {MAX_ITERATIONS} steps"
        )
    return model


def _with_feature_vector(df: DataFrame, vocab: DataFrame, count: int) -> DataFrame:
    """Multi-hot encode ``traits`` as a sparse vector of size ``count``, indexed by ``vocab`` (trait, number)."""
    other_cols = [column for column in df.columns if column != "traits"]
    indexed = lookup(
        df.select(*other_cols, F.explode("traits").alias("trait")),
        vocab,
        ["trait"],
        "left",
    )
    grouped = indexed.groupBy(*other_cols).agg(
        F.sort_array(F.collect_set(F.col("number") - 1)).alias("indices")
    )
    # No built-in function constructs a sparse vector, but from_json can parse one as a VectorUDT.
    vector_sql = f"named_struct('type', 0, 'size', {count}, 'indices', indices, 'values', array_repeat(1, size(indices)))"
    parsed = F.from_json(
        F.expr(f"to_json(named_struct('v', {vector_sql}))"),
        StructType().add("v", VectorUDT()),
    )
    return grouped.select(*other_cols, parsed["v"].alias("features"))


def _save_and_reload_model(
    model: LogisticRegressionModel, spark: SparkSession
) -> LogisticRegressionModel:
    """Save and reload the model, which also drops its training summary.

    The summary references the session, and a session that has observed metrics cannot be serialized for tasks.
    """
    path = new_job_path(spark, "merge-model")
    model.save(path)
    return LogisticRegressionModel.load(path)


def _extract_features(requests: DataFrame) -> DataFrame:
    """Extract the outcome and ``traits`` (project, author, weekday, title words) of each dated merge request."""
    created, state = F.col("created"), F.col("state")
    title_words = F.regexp_extract_all(
        F.lower(F.coalesce("title", F.lit(""))), F.lit(r"\p{L}+"), 0
    )
    categorical_cols = {
        "project": F.col("project_id"),
        "author": F.col("author.username"),
        "weekday": F.dayofweek(created),
        "opening": F.get(title_words, 0),
    }
    tokens = [
        F.concat_ws("=", F.lit(name), value.cast("string"))
        for name, value in categorical_cols.items()
    ]
    dated_requests = requests.withColumn(
        "created", leading_date(F.col("created_at"))
    ).where(created.isNotNull())
    return dated_requests.select(
        *MERGE_REQUEST_KEY,
        created,
        F.when(state.isin("merged", "closed"), state == "merged").alias("outcome"),
        F.concat(F.array(*tokens), title_words).alias("traits"),
    )
