"""Linear classifiers that predict a complaint's category from its cleaned text."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    get,
    lit,
    struct,
)

from plaintscope.operators.features import (
    Vocabulary,
    VocabularySettings,
    fit_vocabulary,
)
from plaintscope.operators.ranking import top_n_per_group
from plaintscope.operators.shaping import create_literal_df
from plaintscope.session import run_together
from plaintscope.sources import filesystem
from plaintscope.sources.filesystem import MissingInputError
from plaintscope.sources.tables import (
    SUCCESS_MARKER,
    StoredTable,
    list_completed_partitions,
)

# In every iteration, each task and each block within it computes a dense, vocabulary-sized
# gradient, so both should contain enough texts to amortise that cost.
_TEXTS_PER_TASK = 4_000
_BLOCK_MEGABYTES = 16.0
# Every iteration also shuffles one gradient per task, and MLlib needs two shuffles to aggregate more
# than five. Use more tasks only when each would otherwise exceed the per-task text limit.
_MAX_SINGLE_SHUFFLE_TASKS = 5
_MAX_TEXTS_PER_TASK = 100_000


@dataclass(frozen=True)
class TrainingSet:
    """Labelled feature vectors, where `label` is the index of the category in `labels`.

    The examples are persisted on executor disks until the `with` block exits or the application ends.
    """

    examples: DataFrame
    size: int
    labels: tuple[str, ...]
    vocabulary: Vocabulary

    def __enter__(self) -> "TrainingSet":
        return self

    def __exit__(self, *exc_info) -> None:
        self.examples.unpersist()

    def fit_options(self, c: float) -> dict:
        """Return MLlib options to minimise `c` * total loss + half the squared L2 norm of the unscaled coefficients."""
        return {
            "regParam": 1 / (c * self.size),
            "standardization": False,
            "maxBlockSizeInMB": _BLOCK_MEGABYTES,
        }


def prepare_training(
    texts: DataFrame,
    stop_words: Sequence[str],
    settings: VocabularySettings = VocabularySettings(),
) -> TrainingSet:
    """Fit a vocabulary on the labelled texts only, and vectorize them into training examples.

    `texts` is scanned four times, so pass a materialized table.
    """
    class_counts = dict(texts.groupBy("category").count().collect())
    if not class_counts:
        raise ValueError("there are no texts to train on")
    labels = tuple(sorted(class_counts))
    size = sum(class_counts.values())
    vocabulary = fit_vocabulary(texts, stop_words, settings)
    label = (
        (array_position(lit(list(labels)), col("category")) - 1)
        .cast("double")
        .alias("label")
    )
    vectors = vocabulary.vectorize(texts).select("record_no", label, "features")
    examples = vectors.repartition(
        _num_training_tasks(size), "record_no"
    ).sortWithinPartitions("record_no")
    # Persist because MLlib plans its input several times per model, and each plan would rerun this shuffle.
    # Use disk only to leave memory for the solvers, which cache their own blocks.
    examples.persist(StorageLevel.DISK_ONLY).count()
    return TrainingSet(examples, size, labels, vocabulary)


def _num_training_tasks(num_texts: int) -> int:
    preferred_tasks = min(
        math.ceil(num_texts / _TEXTS_PER_TASK), _MAX_SINGLE_SHUFFLE_TASKS
    )
    return max(preferred_tasks, math.ceil(num_texts / _MAX_TEXTS_PER_TASK))


@dataclass(frozen=True)
class LogisticClassifier:
    """Multinomial logistic regression, used as the primary model because its coefficients are interpretable."""

    vocabulary: Vocabulary
    labels: tuple[str, ...]
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls, training: TrainingSet, c: float = 1.0, max_iterations: int = 1_000
    ) -> "LogisticClassifier":
        """Train on unweighted, unscaled examples. A smaller `c` means stronger regularisation."""
        estimator = LogisticRegression(
            family="multinomial", maxIter=max_iterations, **training.fit_options(c)
        )
        return cls(
            training.vocabulary, training.labels, estimator.fit(training.examples)
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add the `predicted` category of each `narrative_clean` and its `probability`. Supports streaming input."""
        scored = self.model.transform(self.vocabulary.vectorize(texts))
        return scored.select(
            *texts.columns,
            get(lit(list(self.labels)), col("prediction").cast("int")).alias(
                "predicted"
            ),
            array_max(vector_to_array(col("probability"))).alias("probability"),
        )

    def top_terms(self, spark: SparkSession, n: int = 20) -> DataFrame:
        """Return the `n` terms with the largest signed coefficients for each category."""
        terms = self.vocabulary.terms
        coefficients = pa.table(
            {
                "category": pa.array(
                    np.repeat(self.labels, len(terms)).tolist(), pa.string()
                ),
                "term": pa.array(terms * len(self.labels), pa.string()),
                "coefficient": self.model.coefficientMatrix.toArray()[
                    :, : len(terms)
                ].ravel(),
            }
        )
        ranked = top_n_per_group(
            spark.createDataFrame(coefficients), n, "coefficient", "term", "category"
        )
        return ranked.select("category", "position", "term", "coefficient")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the vocabulary, labels and model as a new version under `path`.

        The success marker commits the version, so an interrupted save leaves the previous model active.
        """
        version = max(list_completed_partitions(spark, path, "version"), default=-1) + 1
        path = filesystem.join(path, f"version={version}")
        labels = create_literal_df(
            spark,
            [
                {"label": index, "category": name}
                for index, name in enumerate(self.labels)
            ],
        )
        run_together(
            spark,
            lambda: self.vocabulary.save(spark, filesystem.join(path, "vocabulary")),
            lambda: _label_table(spark, path).write(labels),
            lambda: self.model.write()
            .overwrite()
            .save(filesystem.join(path, "logistic")),
        )
        filesystem.write_marker(spark, filesystem.join(path, SUCCESS_MARKER), "")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LogisticClassifier":
        """Load the latest model version committed by `save`."""
        versions = list_completed_partitions(spark, path, "version")
        if not versions:
            raise MissingInputError(f"saved model not found at {path}")
        path = filesystem.join(path, f"version={versions[-1]}")
        return cls(
            *run_together(
                spark,
                lambda: Vocabulary.load(spark, filesystem.join(path, "vocabulary")),
                lambda: tuple(
                    category
                    for _, category in sorted(
                        _label_table(spark, path).read().collect()
                    )
                ),
                lambda: LogisticRegressionModel.load(filesystem.join(path, "logistic")),
            )
        )


def _label_table(spark: SparkSession, path: str) -> StoredTable:
    return StoredTable(
        spark, filesystem.join(path, "labels"), "label int, category string"
    )


@dataclass(frozen=True)
class SupportVectorClassifier:
    """One-vs-rest linear SVM classifier, used as a comparison model."""

    vocabulary: Vocabulary
    labels: tuple[str, ...]
    models: tuple[LinearSVCModel, ...]

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        c: float = 1.0,
        max_iterations: int = 5_000,
        tolerance: float = 1e-4,
    ) -> "SupportVectorClassifier":
        """Train one binary SVM per category concurrently, using hinge loss."""

        def fit_binary_model(label: int) -> LinearSVCModel:
            estimator = LinearSVC(
                maxIter=max_iterations, tol=tolerance, **training.fit_options(c)
            )
            return estimator.fit(
                training.examples.withColumn(
                    "label", (col("label") == label).cast("double")
                )
            )

        tasks = [
            partial(fit_binary_model, label) for label in range(len(training.labels))
        ]
        return cls(
            training.vocabulary,
            training.labels,
            tuple(run_together(training.examples.sparkSession, *tasks)),
        )

    def predict(self, texts: DataFrame) -> DataFrame:
        """Add `predicted`, the category whose SVM has the highest margin.

        This avoids MLlib's one-vs-rest model, which would pass every row through Python once per category.
        """
        scored = self.vocabulary.vectorize(texts)
        candidates = []
        for index, (name, model) in enumerate(zip(self.labels, self.models)):
            scored = model.transform(
                scored,
                {model.rawPredictionCol: f"raw_{index}", model.predictionCol: ""},
            )
            margin = vector_to_array(col(f"raw_{index}"))[1]
            candidates.append(struct(margin.alias("margin"), lit(name).alias("name")))
        return scored.select(
            *texts.columns, array_max(array(*candidates))["name"].alias("predicted")
        )
