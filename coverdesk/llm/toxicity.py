"""Toxicity scoring with a factorization machine (Rendle, 2010) over hashed terms.

Each term has a weight and a short vector of latent factors. A text's log odds are the sum of its
term weights plus the pairwise dot products of the term vectors, so an insult and the name of a
group can be harmless separately but toxic together. Pairs are never enumerated: their sum is half
of |sum of vectors|^2 - sum of |vector|^2, which takes one pass over the terms.

The model is first fitted on terms that are individually associated with a label. If its residuals
reveal interactions between otherwise uninformative terms, it is refitted with those terms added.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from coverdesk.llm.arrays import Lists, hash_strings, split_words
from coverdesk.llm.learning import (
    Adam,
    Parameters,
    mini_batches,
    sigmoid,
    sample_training_data,
)
from coverdesk.llm.tasks import make_text_udf

HASH_BITS = 31
STEM_LENGTH = 4

STEPS = 600
BATCH_SIZE = 256
LEARNING_RATE = 0.1
WEIGHT_PENALTY = 2e-6
FACTOR_PENALTY = 2e-4

# Only the part of a term's association with a label beyond this many standard errors is counted.
CONFIDENCE_Z_SCORE = 2.0

# Interaction candidates are the most frequent terms in texts whose residual exceeds the threshold.
# The significance level bounds the probability of selecting any pair by chance.
MAX_PAIR_TERMS = 1024
RESIDUAL_THRESHOLD = 0.25
PAIR_SIGNIFICANCE_LEVEL = 0.001

_TEXTS_PER_BLOCK = 1024
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def extract_hashed_terms(texts: pa.Array) -> Lists:
    """Return each text's distinct hashed terms: lowercase words and stems to cover inflections."""
    raw = Lists.from_binary(texts)
    cleaned = np.frombuffer(
        raw.values.tobytes().translate(_PUNCTUATION_TO_SPACE), np.uint8
    )
    word_ids, vocabulary = split_words(
        Lists(cleaned, raw.offsets).to_binary().view(pa.string())
    )
    normalized = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"\pP+", "")
    word_hashes = hash_strings(normalized)
    stem_hashes = ~hash_strings(pc.utf8_slice_codeunits(normalized, 0, STEM_LENGTH))
    has_stem = pc.utf8_length(normalized).to_numpy() >= STEM_LENGTH
    hashes = np.stack(
        [word_hashes, np.where(has_stem, stem_hashes, word_hashes)], axis=1
    )
    terms = (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)
    return Lists(terms[word_ids.values].ravel(), 2 * word_ids.offsets).distinct()


def _to_term_indices(texts: Lists, terms: np.ndarray) -> Lists:
    """Map each text's terms to their indices in `terms`, dropping out-of-vocabulary terms."""
    indices = pc.index_in(texts.values, pa.array(terms)).fill_null(-1).to_numpy()
    return Lists(indices, texts.offsets).where(indices >= 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A factorization machine's vocabulary (`terms`), feature `values` and learned `parameters`.

    Features depend only on term presence, regardless of text length, so that one abusive sentence
    isn't diluted by a long document.
    """

    terms: np.ndarray
    values: np.ndarray
    parameters: Parameters

    def known(self, terms: Lists) -> Lists:
        """Map hashed terms to indices into the model's arrays, dropping unknown terms."""
        return _to_term_indices(terms, self.terms)

    def _forward(self, texts: Lists) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, the scaled term vectors and the sum of those vectors per text."""
        vectors = (self.parameters["factors"] * self.values[:, None])[texts.values]
        summed = texts.sums(vectors)
        interactions = 0.5 * (
            (summed**2).sum(axis=1) - texts.sums((vectors**2).sum(axis=1))
        )
        linear = texts.sums((self.parameters["weights"] * self.values)[texts.values])
        return self.parameters["bias"] + linear + interactions, vectors, summed

    def gradients(self, texts: Lists, labels: np.ndarray) -> Parameters:
        """Compute the gradients of the mean log loss with L2 regularization."""
        logits, vectors, summed = self._forward(texts)
        errors = (sigmoid(logits) - labels) / len(labels)
        row_indices = texts.owners
        scaled_errors = errors[row_indices] * self.values[texts.values]

        def sum_by_term(contributions: np.ndarray) -> np.ndarray:
            return np.bincount(texts.values, contributions, len(self.terms))

        factor_grads = [
            sum_by_term(scaled_errors * others)
            for others in (summed[row_indices] - vectors).T
        ]
        return {
            "bias": errors.sum(keepdims=True),
            "weights": sum_by_term(scaled_errors)
            + WEIGHT_PENALTY * self.parameters["weights"],
            "factors": np.stack(factor_grads, axis=1)
            + FACTOR_PENALTY * self.parameters["factors"],
        }

    def probabilities(self, terms: Lists) -> np.ndarray:
        """Return the probability that each text is toxic, given its hashed terms."""
        logits, _, _ = self._forward(self.known(terms))
        return sigmoid(logits)

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(self.probabilities(extract_hashed_terms(texts)))


def _select_discriminative_terms(
    texts: Lists, labels: np.ndarray, max_terms: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the terms significantly associated with a label and their absolute log odds ratios.

    Using that ratio as the feature value (after Wang and Manning, 2012) keeps the thousands of
    neutral words in a long text from adding up to noise.
    """
    terms, doc_freq = np.unique(texts.values, return_counts=True)
    toxic_terms, counts = np.unique(
        texts.take(np.flatnonzero(labels)).values, return_counts=True
    )
    toxic_freq = np.zeros(len(terms))
    toxic_freq[np.searchsorted(terms, toxic_terms)] = counts
    base_rate = (labels.sum() + 0.5) / (len(labels) + 1)
    # Use the toxicity rate within the Wilson interval that is closest to the base rate.
    centre = (toxic_freq + CONFIDENCE_Z_SCORE**2 / 2) / (
        doc_freq + CONFIDENCE_Z_SCORE**2
    )
    margin = (
        CONFIDENCE_Z_SCORE
        * np.sqrt(toxic_freq * (1 - toxic_freq / doc_freq) + CONFIDENCE_Z_SCORE**2 / 4)
        / (doc_freq + CONFIDENCE_Z_SCORE**2)
    )
    rate = np.clip(base_rate, centre - margin, centre + margin)
    log_ratios = np.abs(np.log(rate * (1 - base_rate) / (base_rate * (1 - rate)))) * (
        doc_freq > 2
    )
    top_k = np.argsort(-log_ratios * np.sqrt(doc_freq), kind="stable")[
        : min(max_terms, np.count_nonzero(log_ratios))
    ]
    return terms[top_k], log_ratios[top_k]


def _select_interaction_terms(
    texts: Lists, labels: np.ndarray, model: ToxicityModel
) -> np.ndarray:
    """Return the terms of pairs whose texts are toxic far more or less often than predicted.

    A pair's test statistic is the exponent of the Chernoff bound on its count of toxic texts,
    which also holds for small counts. The most significant terms come first.
    """
    blocks = np.array_split(np.arange(len(labels)), len(labels) // _TEXTS_PER_BLOCK + 1)
    scores = np.concatenate(
        [model.probabilities(texts.take(block)) for block in blocks]
    )
    mispredicted = texts.take(
        np.flatnonzero(np.abs(labels - scores) > RESIDUAL_THRESHOLD)
    )
    terms, doc_freq = np.unique(mispredicted.values, return_counts=True)
    terms = terms[
        np.argsort(-doc_freq, kind="stable")[
            : min(MAX_PAIR_TERMS, np.count_nonzero(doc_freq > 2))
        ]
    ]

    # Text counts per pair: observed toxic, observed clean, expected toxic, expected clean.
    weights = np.stack([labels, ~labels, scores, 1 - scores]).astype(np.float32)
    counts = np.zeros((len(weights), len(terms), len(terms)), np.float32)
    for block in blocks:
        term_indices = _to_term_indices(texts.take(block), terms)
        weighted = np.zeros((len(block), len(terms)), np.float32)
        for count, sqrt_weights in zip(counts, np.sqrt(weights[:, block]), strict=True):
            weighted[term_indices.owners, term_indices.values] = sqrt_weights[
                term_indices.owners
            ]
            count += weighted.T @ weighted
    observed, expected = np.split(counts + 0.5, 2)
    statistic = (observed * np.log(observed / expected)).sum(axis=0)
    np.fill_diagonal(statistic, 0)
    max_statistic = statistic.max(axis=1, initial=0)
    is_significant = max_statistic > np.log(MAX_PAIR_TERMS**2 / PAIR_SIGNIFICANCE_LEVEL)
    return terms[np.argsort(-max_statistic, kind="stable")[: is_significant.sum()]]


def _fit_terms(
    texts: Lists,
    labels: np.ndarray,
    terms: np.ndarray,
    values: np.ndarray,
    factors: int,
) -> ToxicityModel:
    rng = np.random.default_rng(0)
    parameters = {
        "bias": np.log([(labels.sum() + 0.5) / ((~labels).sum() + 1)]),
        "weights": np.zeros(len(terms)),
        "factors": rng.normal(0, 0.05, (len(terms), factors)),
    }
    model = ToxicityModel(terms, values, parameters)
    examples = model.known(texts)
    optimiser = Adam(parameters, LEARNING_RATE, STEPS)
    for batch in mini_batches(len(labels), BATCH_SIZE, STEPS, rng):
        optimiser.descend(model.gradients(examples.take(batch), labels[batch]))
    return model


def fit(
    texts: Lists, labels: np.ndarray, factors: int, max_terms: int
) -> ToxicityModel:
    """Fit the factorization machine to hashed terms. Training is deterministic."""
    terms, log_ratios = _select_discriminative_terms(texts, labels, max_terms)
    model = _fit_terms(
        texts, labels, terms, log_ratios / log_ratios.max(initial=1e-9), factors
    )
    interaction_terms = _select_interaction_terms(texts, labels, model)
    if not len(interaction_terms):
        return model
    is_standalone = ~np.isin(terms, interaction_terms)
    terms = np.concatenate([interaction_terms, terms[is_standalone]])[:max_terms]
    values = np.concatenate(
        [np.ones(len(interaction_terms)), model.values[is_standalone]]
    )[:max_terms]
    return _fit_terms(texts, labels, terms, values, factors)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    factors: int = 8,
    max_terms: int = 20_000,
    max_examples: int = 20_000,
    max_bytes: int = 48 << 20,
) -> ToxicityModel:
    """Train on a bounded sample of the documents in `labels` (`doc_id`, `label`; 1 is toxic).

    The sample has at most `max_examples` full texts and `max_bytes` of hashed terms, and the model
    has at most `max_terms` terms. With no labelled documents, it scores every text 1/3.
    """
    encoded, is_toxic = sample_training_data(
        docs,
        labels,
        lambda texts: extract_hashed_terms(texts).to_binary(),
        max_examples,
        max_bytes,
    )
    return fit(Lists.from_binary(encoded, np.int32), is_toxic, factors, max_terms)


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, name: str = "score"
) -> DataFrame:
    """Add a column with the probability that the full `text` is toxic, without a shuffle.

    All rows are preserved, including duplicates and regardless of id. Null or empty text scores
    the same as text with no known terms. An existing column called `name` is replaced.
    """
    return docs.withColumn(
        name, make_text_udf(docs.sparkSession, model.score, "double")("text")
    )
