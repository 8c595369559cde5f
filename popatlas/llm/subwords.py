"""A text classifier that feeds averaged character n-gram embeddings into a linear softmax layer.

The model follows Joulin et al., "Bag of tricks for efficient text classification", 2017, with the subwords
of Bojanowski et al., "Enriching word vectors with subword information", 2017.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

SHORTEST, LONGEST = 3, 6
CHUNK_CHARS = 2**16
LEARNING_RATE = 8.0
MIN_TRAINING_STEPS = 3500
PRIOR_TEXTS = 8

_SPACE_CODE_POINT = np.uint32(ord(" "))
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Whether each ASCII character is a word character; the last entry covers all non-ASCII characters.
_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(128)] + [True])


class SubwordModel(NamedTuple):
    """One embedding per subword hash bucket, and the softmax layer over their mean. Bucket 0 is unused."""

    embeddings: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Precompute per-bucket log-odds and the bias; the output layer is linear, so it commutes with the mean."""
        return self.embeddings @ (self.weights[:, 1] - self.weights[:, 0]), float(
            self.bias[1] - self.bias[0]
        )


def hash_subwords(text: str, n_buckets: int) -> Iterator[np.ndarray]:
    """Yield subword buckets for each chunk of a padded text, with one row per n-gram length and one column per offset.

    Whitespace and ASCII punctuation are equivalent word boundaries. An n-gram that crosses one gets bucket 0.
    """
    shift = np.uint32(33 - n_buckets.bit_length())
    for start in range(0, len(text), CHUNK_CHARS):
        size = min(CHUNK_CHARS, len(text) - start)
        chunk = text[start : start + size + LONGEST].ljust(size + LONGEST)
        chars = np.frombuffer(chunk.encode("utf-32-le"), "<u4")
        is_word_char = _IS_WORD_CHAR.take(chars, mode="clip")
        chars = np.maximum(chars * is_word_char, _SPACE_CODE_POINT)
        hashes = chars[:size] * _HASH_MULTIPLIER
        is_within_word = np.ones(size, bool)
        buckets = np.empty((LONGEST - SHORTEST + 1, size), np.uint32)
        for offset in range(1, LONGEST):
            hashes = (
                (hashes >> 15) ^ hashes ^ chars[offset : offset + size]
            ) * _HASH_MULTIPLIER
            if offset + 1 >= SHORTEST:
                np.multiply(
                    hashes >> shift, is_within_word, out=buckets[offset + 1 - SHORTEST]
                )
            is_within_word &= is_word_char[offset : offset + size]
        yield buckets


def normalise_and_pad(text: bytes) -> str:
    return f" {text.decode(errors='replace').lower()} "


def predict_probabilities(
    texts: Sequence[bytes], log_odds: np.ndarray, bias: float
) -> np.ndarray:
    """Return the probability of class 1 for each full text. Texts without subwords are scored by the bias alone."""
    padded_texts = [normalise_and_pad(text) for text in texts]
    starts = np.cumsum([0, *map(len, padded_texts)])[:-1]
    sums = np.zeros(len(padded_texts))
    counts = np.zeros(len(padded_texts))
    for chunk_index, buckets in enumerate(
        hash_subwords("".join(padded_texts), len(log_odds))
    ):
        chunk_start = chunk_index * CHUNK_CHARS
        rows = slice(
            np.searchsorted(starts, chunk_start, "right") - 1,
            np.searchsorted(starts, chunk_start + CHUNK_CHARS),
        )
        offsets = np.maximum(starts[rows] - chunk_start, 0)
        sums[rows] += np.add.reduceat(
            log_odds.take(buckets).sum(axis=0), offsets, dtype=np.float64
        )
        counts[rows] += np.add.reduceat(
            (buckets != 0).sum(axis=0, dtype=np.uint8), offsets, dtype=np.int64
        )
    return (1 + np.tanh((sums / np.maximum(counts, 1) + bias) / 2)) / 2


def bag_of_subwords(text: bytes, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct subword buckets and their relative frequencies."""
    occurrences = np.concatenate(
        [
            buckets[buckets != 0]
            for buckets in hash_subwords(normalise_and_pad(text), n_buckets)
        ]
    )
    buckets, counts = np.unique(occurrences, return_counts=True)
    return buckets, (counts / max(len(occurrences), 1)).astype(np.float32)


def train_subword_model(
    texts: Sequence[bytes],
    labels: Sequence[int],
    n_buckets: int = 2**20,
    dims: int = 8,
    epochs: int = 5,
    seed: int = 0,
) -> SubwordModel:
    """Jointly fit embeddings, weights and bias by stochastic gradient descent on the cross-entropy loss.

    A discriminative word is a small fraction of a long text, so each bucket has its own learning rate. If either
    class is missing, training is skipped and the model always predicts the observed class, or 0 if there is none.
    """
    rng = np.random.default_rng(seed)
    embeddings = np.zeros((n_buckets, dims), np.float32)
    weights = rng.normal(size=(dims, 2)).astype(np.float32)
    weights /= np.linalg.norm(weights[:, 1] - weights[:, 0])
    bias = np.log(np.bincount(np.array(labels, int), minlength=2) + [1, 0.5]).astype(
        np.float32
    )
    if len(set(labels)) < 2:
        return SubwordModel(embeddings, weights, bias)

    bags = [bag_of_subwords(text, n_buckets) for text in texts]
    rates = _compute_learning_rates(bags, labels, n_buckets)
    order = np.concatenate(
        [
            rng.permutation(len(bags))
            for _ in range(max(epochs, MIN_TRAINING_STEPS // len(bags)))
        ]
    )
    for step, example in enumerate(order):
        buckets, frequencies = bags[example]
        vectors = embeddings.take(buckets, axis=0)
        mean = frequencies @ vectors
        logits = mean @ weights + bias
        error = np.exp(logits - np.logaddexp(*logits))
        error[labels[example]] -= 1
        if abs(error[0]) > 1e-3:
            error *= LEARNING_RATE * (1 - step / len(order))
            step_sizes = rates.take(buckets) * frequencies
            embeddings[buckets] = vectors - np.outer(
                step_sizes / max(1, step_sizes @ frequencies), weights @ error
            )
            weights -= 0.01 * np.outer(mean / max(1, np.linalg.norm(mean)), error)
            bias -= 0.05 * error
    return SubwordModel(embeddings, weights, bias)


def _compute_learning_rates(
    bags: Sequence[tuple[np.ndarray, np.ndarray]], labels: Sequence[int], n_buckets: int
) -> np.ndarray:
    """Return per-bucket learning rates that increase with specificity to class 1, smoothed to damp rare buckets.

    The rates are scaled so that one step on a typical class 1 text changes its log-odds by about one.
    """
    doc_counts = np.zeros((2, n_buckets), np.float32)
    for (buckets, _), label in zip(bags, labels):
        doc_counts[label, buckets] += 1
    prior = (doc_counts[1].sum() + 1) / (doc_counts.sum() + 2)
    lift = (
        (doc_counts[1] + PRIOR_TEXTS * prior) / (doc_counts.sum(axis=0) + PRIOR_TEXTS)
        - prior
    ) / (1 - prior)
    rates = np.maximum(lift, 0) ** 3 + 1e-5
    logit_deltas = [
        rates[buckets] @ frequencies**2
        for (buckets, frequencies), label in zip(bags, labels)
        if label and len(buckets)
    ]
    return rates / np.float32(np.median(logit_deltas or [1]))
