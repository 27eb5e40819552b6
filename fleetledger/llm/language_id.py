"""Language identification using a nearest-centroid classifier with several centroids per language.

Each text is represented as a normalised TF-IDF vector of the character n-grams of its lower-cased words.
Texts in one language vary in topic and length, so each language is clustered into a few centroids, and a text
is assigned to the centroid with the highest cosine similarity. A prediction is *rejected* if the distance is much
larger than is typical for that language and text length, as is expected for a text in an unknown language.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetledger.filesystem import HadoopFolder
from fleetledger.functions.evaluation import evaluate_once
from fleetledger.llm.batches import apply_text_kernel
from fleetledger.llm.gram_vectors import NgramFeatureSpace, cluster
from fleetledger.operators.joins import lookup
from fleetledger.operators.keyed import top_n_per_key
from fleetledger.scratch import materialize_with_metrics

UNDETERMINED = "und"

_METADATA_FILE = "model.json"


@dataclass(frozen=True)
class TrainingConfig:
    """Parameters for fitting a :class:`LanguageModel`.

    Attributes:
        space: The n-gram feature space used to vectorise texts.
        centroids_per_language: Maximum number of clusters per language.
        max_examples: Maximum number of texts sampled for clustering per language.
        max_example_bytes: Sample size limit per language. The text that crosses the limit is still included.
        max_deviations: A text is rejected if its distance exceeds the mean by more than this many standard deviations.
        min_texts: Minimum number of labelled texts per language and length class needed to estimate a radius.
        max_model_bytes: Maximum size of the centroids, which are copied to every task. The defaults
            allow 128 languages, and each bit removed from ``space`` doubles that.
    """

    space: NgramFeatureSpace = NgramFeatureSpace()
    centroids_per_language: int = 4
    max_examples: int = 1000
    max_example_bytes: int = 8 * 2**20
    max_deviations: float = 4.0
    min_texts: int = 10
    max_model_bytes: int = 256 * 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier. Column ``n`` of ``centroids`` belongs to ``languages[n]``.

    A text's *length class* is the bit length of its distinct n-gram count.
    ``radii[language]`` holds the rejection threshold (maximum accepted cosine distance) for each length class.
    """

    space: NgramFeatureSpace
    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: dict[str, np.ndarray]


def fit_language_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Fit a language model using only the ``text`` and ``lang`` columns of ``labelled_df``.

    Document frequencies are computed over all rows. Only clustering uses a sample: a deterministic pseudo-random
    sample of whole, distinct texts per language. The radii are estimated on the held-out rows, because distances
    from a centroid to its own training texts are biased low. Rows with a null ``lang`` or no letters are ignored,
    and a text with several labels counts towards each. Empty input produces a model with no languages.
    """
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").where(
        F.isnotnull("lang") & _has_letter()
    )
    hashed_df = valid_df.withColumn("draw", F.xxhash64("text"))
    join_keys = ["lang", "draw"]
    sample_keys_df = _sample_training_texts(hashed_df, config)
    idf = _compute_idf(valid_df, config.space)
    sample_df = top_n_per_key(
        lookup(hashed_df, sample_keys_df, join_keys, "left_semi"),
        join_keys,
        ["text"],
        1,
    )
    model = LanguageModel(
        config.space, idf, *_fit_centroids(sample_df, idf, config), radii={}
    )
    return replace(
        model,
        radii=_fit_radii(
            lookup(hashed_df, sample_keys_df, join_keys, "left_anti"), model, config
        ),
    )


def with_language(
    documents: DataFrame, model: LanguageModel, output_col: str = "language"
) -> DataFrame:
    """Add a struct column with the predicted language of each full ``text``. Does not shuffle.

    ``nearest`` is the language of the nearest centroid, with ties broken by name, and ``similarity`` is the
    cosine similarity to that centroid, from 0 to 1. ``lang`` equals ``nearest``, or ``und`` if ``rejected``.
    If the text is null or has no letters, or the model has no languages, both fields are ``und`` and the
    similarity is 0. Rows are classified independently, so ids, duplicates and other columns have no effect.
    """
    return documents.withColumn(
        output_col, _predict_language(model).dropFields("length_class")
    )


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Write the model to the new folder ``path``: one row of weights per n-gram slot, then the metadata file."""
    folder = HadoopFolder(spark, path)
    weights = np.column_stack([model.idf, model.centroids])
    slots = pa.table(
        {"slot": np.arange(len(weights)), "weights": [row.tobytes() for row in weights]}
    )
    spark.createDataFrame(slots).write.parquet(folder.path("slots"))
    radii = {lang: values.tolist() for lang, values in model.radii.items()}
    metadata = {
        "space": asdict(model.space),
        "languages": model.languages,
        "radii": radii,
    }
    folder.publish_text(_METADATA_FILE, json.dumps(metadata))


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by :func:`save_language_model`. Its size was already validated during fitting."""
    folder = HadoopFolder(spark, path)
    metadata = json.loads(folder.read_text(_METADATA_FILE))
    slots = spark.read.parquet(folder.path("slots")).toArrow().sort_by("slot")
    weights = np.frombuffer(b"".join(slots["weights"].to_pylist()), np.float32).reshape(
        len(slots), -1
    )
    idf = weights[:, 0].copy()
    centroids = weights[:, 1:].copy()
    radii = {lang: np.array(values) for lang, values in metadata["radii"].items()}
    return LanguageModel(
        NgramFeatureSpace(**metadata["space"]),
        idf,
        centroids,
        metadata["languages"],
        radii,
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _normalised_text() -> Column:
    """Lower-case ``text`` and keep only letters and marks, with a single space on either side of each word."""
    padded = F.concat(F.lit(" "), F.lower("text"), F.lit(" "))
    return F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " ").alias("words")


def _compute_idf(df: DataFrame, space: NgramFeatureSpace) -> np.ndarray:
    """Compute smoothed IDF weights. Each task pre-aggregates into one array to bound the shuffle and result size."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(space.size, np.int64)
        for batch in batches:
            for vector in space.counts(batch["words"]):
                doc_freqs[vector.slots] += 1
        slots = np.flatnonzero(doc_freqs)
        yield pa.record_batch({"slot": slots, "holders": doc_freqs[slots]})

    counts_df = df.select(_normalised_text()).mapInArrow(
        count_doc_freqs, "slot long, holders long"
    )
    slots, totals = (
        column.to_numpy()
        for column in counts_df.groupBy("slot").sum("holders").toArrow().columns
    )
    doc_freqs = np.bincount(slots, totals, space.size)
    # Every text contains a space, so the highest document frequency equals the document count.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _sample_training_texts(hashed_df: DataFrame, config: TrainingConfig) -> DataFrame:
    """Select the keys of the texts to cluster, using only hash and size so that unsampled texts are not shuffled.

    Texts are hashed into ``max_examples`` buckets per language and each bucket keeps its minimum hash, which bounds
    the rows per language in a task. Odd hashes are held out for the radii, unless a language has no even ones.
    """
    candidate = evaluate_once(
        F.expr("struct(draw % 2 != 0 AS odd, draw, octet_length(text) AS bytes)")
    ).alias("entrant")
    bucket = F.pmod(F.shiftright("entrant.draw", 1), F.lit(config.max_examples))
    bucket_min_df = (
        hashed_df.select("lang", candidate)
        .groupBy("lang", bucket)
        .agg(F.min("entrant").alias("winner"))
    )
    candidates_df = bucket_min_df.select("lang", "winner.*")
    preceding_bytes = F.sum("bytes").over(
        Window.partitionBy("lang").orderBy("odd", "draw")
    ) - F.col("bytes")
    within_budget = f"before = 0 OR (NOT odd AND before < {config.max_example_bytes})"
    selected_df = candidates_df.withColumn("before", preceding_bytes).where(
        within_budget
    )
    sample_keys_df, metrics = materialize_with_metrics(
        selected_df, languages=F.count_if(F.col("before") == 0)
    )

    model_bytes = (
        metrics["languages"] * config.centroids_per_language * config.space.size * 4
    )
    if model_bytes > config.max_model_bytes:
        raise ValueError(
            f"{metrics['languages']} languages need {model_bytes} bytes, more than max_model_bytes"
        )
    return sample_keys_df


def _fit_centroids(
    sample_df: DataFrame, idf: np.ndarray, config: TrainingConfig
) -> tuple[np.ndarray, list[str]]:
    """Cluster each language's sample within a single task, and return the centroids and their languages."""
    space = config.space
    num_clusters = config.centroids_per_language

    def cluster_language(examples: pa.Table) -> pa.Table:
        vectors = list(space.unit_vectors(examples.sort_by("draw")["words"], idf))
        centroids = [
            centroid.tobytes()
            for centroid in cluster(vectors, num_clusters, space.size).T
        ]
        return pa.table(
            {
                "lang": [examples["lang"][0].as_py()] * len(centroids),
                "centroid": centroids,
            }
        )

    grouped = sample_df.select("lang", "draw", _normalised_text()).groupBy("lang")
    centroid_rows = sorted(
        grouped.applyInArrow(cluster_language, "lang string, centroid binary").collect()
    )
    matrix = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    ).reshape(-1, space.size)
    return np.ascontiguousarray(matrix.T), [row.lang for row in centroid_rows]


def _fit_radii(
    holdout_df: DataFrame, model: LanguageModel, config: TrainingConfig
) -> dict[str, np.ndarray]:
    """Estimate each language's rejection radii from the length classes with enough correctly classified texts."""
    scored_df = holdout_df.select("lang", _predict_language(model).alias("judged"))
    distance = F.when(
        F.col("judged.nearest") == F.col("lang"), 1 - F.col("judged.similarity")
    )
    grouped = scored_df.select(
        "lang", "judged.length_class", distance.alias("distance")
    ).groupBy("lang", "length_class")
    # Round to hide floating-point differences caused by the order in which partitions are summed.
    radius = F.round(
        F.avg("distance") + config.max_deviations * F.stddev("distance"), 6
    )
    stats_df = grouped.agg(radius.alias("radius"), F.count("distance").alias("texts"))
    points = F.sort_array(F.collect_list(F.struct("length_class", "radius")))
    radius_rows = (
        stats_df.where(F.col("texts") >= max(config.min_texts, 2))
        .groupBy("lang")
        .agg(points)
        .collect()
    )
    return {
        lang: _interpolate_radii(*np.array(points).T, model.space)
        for lang, points in radius_rows
    }


def _interpolate_radii(
    length_classes: np.ndarray, radii: np.ndarray, space: NgramFeatureSpace
) -> np.ndarray:
    """Interpolate a radius per length class. Below the shortest measured, similarity scales as sqrt(n-gram count)."""
    all_classes = np.arange(space.slot_bits + 2)
    similarity_scale = np.sqrt(2.0 ** np.minimum(all_classes - length_classes[0], 0))
    return np.round(
        1 - (1 - np.interp(all_classes, length_classes, radii)) * similarity_scale, 6
    )


def _predict_language(model: LanguageModel) -> Column:
    def predict(texts: pa.Array) -> Iterator[dict]:
        for vector in model.space.unit_vectors(texts, model.idf):
            nearest = UNDETERMINED
            similarity = 0.0
            length_class = len(vector.slots).bit_length()
            if length_class and model.languages:
                cosines = vector.cosines(model.centroids)
                nearest = model.languages[cosines.argmax()]
                similarity = min(float(cosines.max()), 1.0)
            rejected = nearest in model.radii and round(1 - similarity, 6) > float(
                model.radii[nearest][length_class]
            )
            yield {
                "lang": UNDETERMINED if rejected else nearest,
                "nearest": nearest,
                "similarity": similarity,
                "rejected": rejected,
                "length_class": length_class,
            }

    schema = "lang string, nearest string, similarity double, rejected boolean, length_class long"
    return apply_text_kernel(
        lambda texts: pa.array(predict(texts)),
        schema,
        F.when(_has_letter(), _normalised_text()),
    )
