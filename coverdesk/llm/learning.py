"""Shared utilities for document classifiers: holdout split, training data sampling, optimiser."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.llm.tasks import make_text_udf
from coverdesk.operators.frames import drop_null_rows
from coverdesk.sinks.folders import materialize

FOLDS = 5

Parameters = dict[str, np.ndarray]


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 20% held out for evaluation; false for null ids."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def sample_training_data(
    docs_df: DataFrame,
    labels_df: DataFrame,
    encode: Callable[[pa.Array], pa.BinaryArray],
    max_examples: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Sample labelled documents and return their encoded full texts and binary labels.

    `labels_df` has `doc_id` and `label`. Documents are sampled in id hash order, up to
    `max_examples` examples or `max_bytes` of encoded data. Null ids and labels are dropped, an id
    with multiple labels takes the maximum, and identical examples are deduplicated.
    """
    id_hash = F.xxhash64("doc_id")
    doc_labels_df = (
        drop_null_rows(labels_df, "doc_id", "label")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    sampled_labels_df = F.broadcast(doc_labels_df.orderBy(id_hash).limit(max_examples))
    features = make_text_udf(docs_df.sparkSession, encode, "binary")("text").alias(
        "features"
    )
    labelled_df = docs_df.select("doc_id", "text").join(sampled_labels_df, "doc_id")
    encoded_df = materialize(
        labelled_df.select(id_hash.alias("draw"), "label", features).withColumns(
            {
                "example": F.xxhash64("features", "label"),
                "bytes": F.octet_length("features"),
            }
        )
    )
    sizes_df = encoded_df.groupBy("example", "bytes").agg(F.min("draw").alias("draw"))
    candidates_df = sizes_df.orderBy("draw", "example").limit(max_examples)
    cumulative_bytes = F.sum("bytes").over(Window.orderBy("draw", "example"))
    within_limit_df = candidates_df.withColumn("spent", cumulative_bytes).where(
        F.col("spent") <= max_bytes
    )
    sample_df = encoded_df.join(
        F.broadcast(within_limit_df.select("example")), "example"
    )
    table = (
        sample_df.select("example", "label", "features")
        .distinct()
        .toArrow()
        .sort_by("example")
    )
    return table["features"].combine_chunks(), table["label"].to_numpy() > 0


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def mini_batches(
    num_examples: int, batch_size: int, num_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield `num_steps` random batches of example indices, or none if there are no examples."""
    for _ in range(num_steps if num_examples else 0):
        yield rng.choice(num_examples, min(batch_size, num_examples), replace=False)


class Adam:
    """Adam optimiser (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    def __init__(self, parameters: Parameters, rate: float, num_steps: int) -> None:
        self._parameters = parameters
        self._rate = rate
        self._steps = num_steps
        self._step = 0
        self._means = {name: np.zeros_like(value) for name, value in parameters.items()}
        self._squares = {
            name: np.zeros_like(value) for name, value in parameters.items()
        }

    def descend(self, gradients: Parameters) -> None:
        """Run one optimisation step, updating the parameters in place."""
        step_size = self._rate * (1 - self._step / self._steps)
        self._step += 1
        step_size *= (1 - 0.999**self._step) ** 0.5 / (1 - 0.9**self._step)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            self._parameters[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
            )
