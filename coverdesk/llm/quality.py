"""Quality scoring using multiple-instance learning with gated attention (Ilse et al., 2018).

A document is a bag of passages, and only the bag has a label. A small network encodes each
passage, gated attention assigns it a weight, and the weighted mean of the encodings is scored.
The attention weights also show which passages contributed most to a document's score.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coverdesk.llm.arrays import (
    Lists,
    hash_strings,
    concat_ranges,
    run_start_mask,
    split_words,
)
from coverdesk.llm.learning import (
    Adam,
    Parameters,
    mini_batches,
    sigmoid,
    sample_training_data,
)
from coverdesk.llm.tasks import make_text_udf

PASSAGE_BYTES = 1024
WORD_SLOTS = 48
WORD_LENGTHS = 12

STEPS = 800
BATCH_SIZE = 64
LEARNING_RATE = 0.01
WEIGHT_PENALTY = 1e-4

# Character classes whose proportions are passage features. All other bytes form one more class.
_CHAR_CLASSES = (
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" ",
    b"\t\r\n",
    b".",
    b",;:",
    b"!?",
    b"'\"`",
    b"()[]{}<>",
    b"|",
    b"-_=+~^",
    b"/\\@",
    b"#$%&*",
    bytes(range(0x80, 0x100)),
)
_NUM_CHAR_CLASSES = len(_CHAR_CLASSES) + 1
_BYTE_TO_CHAR_CLASS = np.array(
    [
        sum(k for k, char_class in enumerate(_CHAR_CLASSES, 1) if byte in char_class)
        for byte in range(256)
    ]
)
_NUM_SCALAR_FEATURES = 6
NUM_FEATURES = _NUM_CHAR_CLASSES + WORD_LENGTHS + WORD_SLOTS + _NUM_SCALAR_FEATURES


def _find_passage_starts(texts: Lists) -> Lists:
    """Return each text's passage start offsets: one per line, with long lines split evenly."""
    line_starts = np.flatnonzero(texts.values == ord("\n")) + 1
    boundaries = np.union1d(texts.offsets, line_starts)
    lengths = np.diff(boundaries)
    num_parts = -(-lengths // PASSAGE_BYTES)
    line = np.repeat(np.arange(len(num_parts)), num_parts)
    starts = (
        boundaries[line]
        + concat_ranges(np.zeros_like(num_parts), num_parts)
        * lengths[line]
        // num_parts[line]
    )
    while (is_continuation_byte := texts.values[starts] & 0xC0 == 0x80).any():
        starts -= is_continuation_byte
    return Lists(starts, np.searchsorted(starts, texts.offsets))


def _class_proportions(lists: Lists, classes: np.ndarray, width: int) -> np.ndarray:
    """Return the proportion of each list's values in each of `width` classes."""
    counts = np.bincount(
        lists.owners * width + classes, minlength=len(lists.sizes) * width
    )
    return counts.reshape(-1, width) / np.maximum(lists.sizes, 1)[:, None]


def extract_passage_features(texts: pa.Array) -> Lists:
    """Return `NUM_FEATURES` uint8 features per passage of each text. Empty text has no passages."""
    text_bytes = Lists.from_binary(texts)
    starts = _find_passage_starts(text_bytes)
    passages = Lists(
        text_bytes.values, np.append(starts.values, len(text_bytes.values))
    )
    passage_texts = passages.to_binary().view(pa.string())
    words, vocabulary = split_words(passage_texts)
    length_buckets = np.minimum(
        pc.binary_length(vocabulary).to_numpy() // 2, WORD_LENGTHS - 1
    )
    hash_buckets = (hash_strings(vocabulary) % np.uint64(WORD_SLOTS)).astype(np.int64)
    word_count = np.maximum(words.sizes, 1)
    is_consecutive_repeat = ~(
        run_start_mask(words.values) | run_start_mask(words.owners)
    )
    distinct_passages = Lists(hash_strings(passage_texts), starts.offsets).distinct()
    scalar_features = [
        words.sums(is_consecutive_repeat.astype(np.int64)) / word_count,
        (words.sizes - words.distinct().sizes) / word_count,
        np.log1p(passages.sizes) / 8,
        np.log1p(words.sizes) / 8,
        np.log1p(text_bytes.sizes)[starts.owners] / 16,
        (1 - distinct_passages.sizes / np.maximum(starts.sizes, 1))[starts.owners],
    ]
    proportions = [
        _class_proportions(
            passages, _BYTE_TO_CHAR_CLASS[text_bytes.values], _NUM_CHAR_CLASSES
        ),
        _class_proportions(words, length_buckets[words.values], WORD_LENGTHS),
        _class_proportions(words, hash_buckets[words.values], WORD_SLOTS) / 4,
    ]
    features = np.column_stack([*map(np.sqrt, proportions), *scalar_features])
    return Lists(
        np.rint(255 * np.minimum(features, 1)).astype(np.uint8), starts.offsets
    )


class _ForwardPass(NamedTuple):
    """Forward-pass activations: `pooled` and `logits` are per document, the rest per passage."""

    inputs: np.ndarray
    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    logits: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """Passage encoder, gated attention and scoring layer, with a few thousand parameters in all."""

    parameters: Parameters

    def forward(self, bags: Lists) -> _ForwardPass:
        """Encode the passages, apply attention pooling and compute a logit for each bag."""
        params, bag_idx = self.parameters, bags.owners
        inputs = bags.values / 64 - params["centre"]
        encoded = np.tanh(inputs @ params["encoder"] + params["encoder_bias"])
        content = np.tanh(encoded @ params["content"])
        gate = sigmoid(encoded @ params["gate"])
        exp_scores = np.exp((content * gate) @ params["attention"])
        attention = exp_scores / bags.sums(exp_scores)[bag_idx]
        pooled = bags.sums(attention[:, None] * encoded)
        logits = pooled @ params["scorer"] + params["bias"]
        return _ForwardPass(inputs, encoded, content, gate, attention, pooled, logits)

    def gradients(self, bags: Lists, labels: np.ndarray) -> Parameters:
        """Compute the gradients of the L2-regularized mean log loss by backpropagation."""
        params, bag_idx = self.parameters, bags.owners
        inputs, encoded, content, gate, attention, pooled, logits = self.forward(bags)
        grad_logits = (sigmoid(logits) - labels) / len(labels)
        weighted_grad = grad_logits[bag_idx] * attention
        grad_scores = weighted_grad * ((encoded - pooled[bag_idx]) @ params["scorer"])
        grad_product = np.outer(grad_scores, params["attention"])
        grad_content = grad_product * gate * (1 - content**2)
        grad_gate = grad_product * content * gate * (1 - gate)
        grad_encoder = (1 - encoded**2) * (
            np.outer(weighted_grad, params["scorer"])
            + grad_content @ params["content"].T
            + grad_gate @ params["gate"].T
        )
        loss_grads = {
            "encoder": inputs.T @ grad_encoder,
            "encoder_bias": grad_encoder.sum(axis=0),
            "content": encoded.T @ grad_content,
            "gate": encoded.T @ grad_gate,
            "attention": grad_scores @ (content * gate),
            "scorer": grad_logits @ pooled,
            "bias": grad_logits.sum(keepdims=True),
        }
        return {
            name: grad + WEIGHT_PENALTY * params[name]
            for name, grad in loss_grads.items()
        }

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality, or 0 for empty text."""
        bags = extract_passage_features(texts)
        return pa.array(sigmoid(self.forward(bags).logits) * (bags.sizes > 0))

    def attention(self, texts: pa.Array) -> pa.Array:
        """Return each passage's byte offset and attention weight. Weights sum to 1 per text."""
        text_bytes = Lists.from_binary(texts)
        starts = _find_passage_starts(text_bytes)
        weights = self.forward(extract_passage_features(texts)).attention
        fields = {
            "start": starts.values - text_bytes.offsets[starts.owners],
            "weight": weights,
        }
        return Lists(
            pa.record_batch(fields).to_struct_array(), starts.offsets
        ).to_arrow()


def fit(bags: Lists, labels: np.ndarray, width: int) -> QualityModel:
    """Fit the network to bags of passage features. Training is deterministic."""
    rng = np.random.default_rng(0)

    def init_weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape)

    params = {
        "centre": bags.values.sum(axis=0) / 64 / max(len(bags.values), 1),
        "encoder": init_weights(NUM_FEATURES, width) / 4,
        "encoder_bias": np.zeros(width),
        "content": init_weights(width, width // 2),
        "gate": init_weights(width, width // 2),
        "attention": init_weights(width // 2),
        "scorer": np.zeros(width),
        "bias": np.log([(labels.sum() + 1) / ((~labels).sum() + 1)]),
    }
    model = QualityModel(params)
    optimiser = Adam(params, LEARNING_RATE, STEPS)
    for batch in mini_batches(len(labels), BATCH_SIZE, STEPS, rng):
        optimiser.descend(model.gradients(bags.take(batch), labels[batch]))
    return model


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    width: int = 32,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
) -> QualityModel:
    """Train on a bounded sample of documents in `labels` (`doc_id`, `label`; 1 is high quality).

    The sample has at most `max_examples` whole texts and `max_bytes` of passage features. `width`
    is the passage encoding dimension. If there are no labelled documents, texts score 0.5.
    """
    serialized_features, targets = sample_training_data(
        docs,
        labels,
        lambda texts: extract_passage_features(texts).to_binary(),
        max_examples,
        max_bytes,
    )
    flat = Lists.from_binary(serialized_features)
    return fit(
        Lists(flat.values.reshape(-1, NUM_FEATURES), flat.offsets // NUM_FEATURES),
        targets,
        width,
    )


def with_quality(
    docs: DataFrame, model: QualityModel, name: str = "score"
) -> DataFrame:
    """Add the probability that `text` is high quality, using all its passages, without a shuffle.

    All rows are preserved, including duplicates and regardless of id. Null or empty text scores 0.
    An existing column called `name` is replaced.
    """
    return docs.withColumn(
        name, make_text_udf(docs.sparkSession, model.score, "double")("text")
    )


def with_attention(
    docs: DataFrame, model: QualityModel, name: str = "passages"
) -> DataFrame:
    """Add passage byte offsets and attention weights to explain the `with_quality` score."""
    result_type = "array<struct<start: bigint, weight: double>>"
    attention_udf = make_text_udf(docs.sparkSession, model.attention, result_type)
    return docs.withColumn(name, attention_udf("text"))
