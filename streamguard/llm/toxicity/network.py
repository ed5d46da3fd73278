"""A convolutional text classifier (Kim, 2014) in NumPy.

Each word vector is the sum of the hashed embeddings of the word and its prefixes, so inflections and compounds share
parameters. Filters of several widths are convolved over the vectors and max-pooled across the text, and a logistic
output layer converts the pooled activations into a probability.

Only hash buckets seen in training have an embedding row; all others map to the zero vector.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from streamguard.llm.arrays import lengths_to_offsets, concat_ranges
from streamguard.llm.words import tokenize_alphanumeric, hash_spans, split_text_batches

# Bytes of text to process at a time.
CHUNK_BYTES = 1 << 18

# Minimum number of training steps, even for a small sample.
_MIN_STEPS = 300
# Z-score for the Wilson lower bound on a bucket's positive rate.
_WILSON_Z = 3


@dataclass(frozen=True)
class NetworkConfig:
    """Model and training hyperparameters. A bucket must occur in at least `min_texts` examples to get an embedding."""

    min_texts: int = 3
    prefix_bytes: tuple[int, ...] = (4, 5, 6, 7, 8)
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    dimensions: int = 8
    epochs: int = 3
    batch_size: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.3
    seed: int = 0


class _Layers(NamedTuple):
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class _EncodedTexts(NamedTuple):
    """Word ids (`words`), text offsets (`bounds`) and each word's hash `buckets`. Word id 0 is padding."""

    words: np.ndarray
    bounds: np.ndarray
    buckets: np.ndarray


class ToxicityClassifier:
    """Binary classifier trained on `texts` with 0/1 `labels`. `weights` gives the documents each text represents.

    If either class is missing, training is skipped and every text gets probability 0.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        labels: np.ndarray,
        weights: np.ndarray,
        config: NetworkConfig = NetworkConfig(),
    ) -> None:
        self._design = config
        self._reach = max(config.widths)
        self._trained = 0 < labels.sum() < len(labels)
        if self._trained:
            rng = np.random.default_rng(config.seed)
            examples, buckets = _encode_sample(texts, config.prefix_bytes)
            embedding_ids = self._start_embeddings(examples, buckets, labels)
            self._start_layers(rng)
            self._train(examples, embedding_ids, labels, weights / weights.mean(), rng)

    def chances(self, texts: pa.Array) -> np.ndarray:
        """Predict the positive-class probability of each text, without truncation."""
        if not self._trained:
            return np.zeros(len(texts))
        encoded = _encode_texts(texts, self._design.prefix_bytes)
        word_ids, offsets = self._spaced(encoded.words, np.diff(encoded.bounds))
        vectors = self._vectors(self._rows(encoded.buckets)).take(word_ids, axis=0)
        feature_maps = self._layers.filters @ self._windows(vectors).T
        return self._decide(np.maximum.reduceat(feature_maps, offsets[:-1], axis=1).T)[
            1
        ]

    def _rows(self, buckets: np.ndarray) -> np.ndarray:
        """Map each bucket to its embedding row index. Row 0 is the zero vector for padding and unknown buckets."""
        return (
            (self._known.get_indexer(buckets.ravel()) + 1)
            .astype(np.int32)
            .reshape(buckets.shape)
        )

    def _spaced(
        self, word_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad each text so that no convolution window spans two texts and empty texts still have a window."""
        offsets = lengths_to_offsets(lengths + self._reach)
        padded = np.zeros(offsets[-1] + self._reach - 1, np.int32)
        padded[concat_ranges(offsets[:-1] + self._reach, lengths)] = word_ids
        return padded, offsets

    def _vectors(self, embedding_ids: np.ndarray) -> np.ndarray:
        return sum(self._embeddings.take(column, axis=0) for column in embedding_ids.T)

    def _windows(self, vectors: np.ndarray) -> np.ndarray:
        embedding_dim = self._design.dimensions
        return np.ascontiguousarray(
            sliding_window_view(vectors.ravel(), self._reach * embedding_dim)[
                ::embedding_dim
            ]
        )

    def _decide(self, max_responses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(max_responses + self._layers.filter_bias, 0)
        logits = pooled.astype(float) @ self._layers.output + self._layers.output_bias
        return pooled, np.exp(-np.logaddexp(0, -logits))

    def _start_embeddings(
        self, examples: list[np.ndarray], buckets: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Initialize embeddings for buckets in at least `min_texts` texts and return each word's embedding ids.

        The first dimension starts as a score of the bucket's association with the positive class; the rest are zero.
        """
        bucket_indices, unique_buckets = pd.factorize(buckets.ravel())
        bucket_indices = bucket_indices.reshape(buckets.shape)
        counts_by_label = np.zeros((2, len(unique_buckets)), np.int32)
        for example, label in zip(examples, labels):
            # Document frequency: a bucket that repeats within a text is counted once.
            counts_by_label[label, bucket_indices[example]] += 1
        is_frequent = (counts_by_label.sum(axis=0) >= self._design.min_texts) & (
            unique_buckets != 0
        )
        self._known = pd.Index(unique_buckets[is_frequent])
        self._embeddings = np.zeros(
            (len(self._known) + 1, self._design.dimensions), np.float32
        )
        self._embeddings[1:, 0] = (
            4 * _wilson_lower_bound(*counts_by_label[:, is_frequent]) ** 2
        )
        return self._rows(buckets)

    def _start_layers(self, rng: np.random.Generator) -> None:
        """Initialize the layers. All filters are stored at the maximum width, with unused weights masked to zero."""
        config = self._design
        widths = np.repeat(config.widths, config.filters_per_width)
        self._in_use = (
            np.arange(self._reach * config.dimensions)
            < widths[:, None] * config.dimensions
        )
        filters = rng.normal(0, 0.1, self._in_use.shape)
        filters[:, :: config.dimensions] += 1 / widths[:, None]
        layers = (
            filters * self._in_use,
            np.zeros(len(widths)),
            np.full(len(widths), 0.1),
            np.full(1, -3),
        )
        self._layers = _Layers(*(layer.astype(np.float32) for layer in layers))

    def _train(
        self,
        examples: list[np.ndarray],
        embedding_ids: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Train the layers with Adam and the embeddings with plain SGD, so that rarer words change less."""
        config = self._design
        num_steps = max(config.epochs * len(examples) // config.batch_size, _MIN_STEPS)
        moments = [
            (np.zeros_like(layer), np.zeros_like(layer)) for layer in self._layers
        ]
        for step in range(1, num_steps + 1):
            batch = rng.integers(len(examples), size=config.batch_size)
            texts = [examples[i] for i in batch]
            word_ids, offsets = self._spaced(
                np.concatenate(texts), np.array([len(text) for text in texts])
            )
            layer_grads, active_ids, vector_grads = self._gradients(
                embedding_ids[word_ids], offsets, labels[batch], weights[batch]
            )

            lr_decay = 1 - (step - 1) / num_steps
            for layer, grad, (first_moment, second_moment) in zip(
                self._layers, layer_grads, moments
            ):
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                scale = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
                layer -= (
                    lr_decay
                    * config.learning_rate
                    * first_moment
                    / (1 - 0.9**step)
                    / scale
                )
            for column in active_ids.T:
                np.subtract.at(
                    self._embeddings,
                    column,
                    lr_decay * config.embedding_rate * vector_grads,
                )
            self._embeddings[0] = 0

    def _gradients(
        self,
        embedding_ids: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
    ) -> tuple[_Layers, np.ndarray, np.ndarray]:
        """Return the layer gradients, the embedding ids in the max-pooled windows, and their word vector gradients."""
        windows = self._windows(self._vectors(embedding_ids))
        feature_maps = self._layers.filters @ windows.T
        max_indices = np.array(
            [
                start + feature_maps[:, start:stop].argmax(axis=1)
                for start, stop in zip(offsets, offsets[1:])
            ]
        )
        pooled, probabilities = self._decide(
            feature_maps[np.arange(len(feature_maps)), max_indices]
        )
        logit_grads = (probabilities - labels) * weights / len(labels)
        pool_grads = logit_grads[:, None] * self._layers.output * (pooled > 0)
        filter_grads = (
            np.einsum("tf,tfw->fw", pool_grads, windows[max_indices]) * self._in_use
        )
        vector_grads = (pool_grads[:, :, None] * self._layers.filters).reshape(
            -1, self._design.dimensions
        )
        active_ids = embedding_ids[
            (max_indices[:, :, None] + np.arange(self._reach)).ravel()
        ]
        layer_grads = _Layers(
            filter_grads,
            pool_grads.sum(axis=0),
            logit_grads @ pooled,
            logit_grads.sum(keepdims=True),
        )
        return layer_grads, active_ids, vector_grads.astype(np.float32)


def _wilson_lower_bound(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the lower bound of the Wilson (1927) score interval for the positive rate of texts containing a bucket.

    Rare words that merely co-occur with an insult score low, so a few hundred examples identify the predictive words.
    """
    total = negatives + positives
    margin = _WILSON_Z * np.sqrt(positives * (negatives / total) + _WILSON_Z**2 / 4)
    return (positives + _WILSON_Z**2 / 2 - margin) / (total + _WILSON_Z**2)


def _encode_texts(texts: pa.Array, prefix_bytes: tuple[int, ...]) -> _EncodedTexts:
    """Encode texts as word ids, with 32-bit hash buckets for each word and its prefixes (0 if the word is too short)."""
    words = tokenize_alphanumeric(texts)
    word_ids, hashes = pd.factorize(words.hashes())
    occurrence_indices = np.empty(len(hashes), np.int64)
    occurrence_indices[word_ids] = np.arange(len(word_ids))
    starts = words.starts[occurrence_indices]
    lengths = words.lengths[occurrence_indices]
    buckets = np.zeros((len(hashes) + 1, len(prefix_bytes) + 1), np.uint32)
    buckets[1:, 0] = hashes
    for column, size in enumerate(prefix_bytes, 1):
        buckets[1:, column] = (
            hash_spans(words.data, starts, np.minimum(lengths, size)) >> 32
        ) * (lengths >= size)
    return _EncodedTexts(word_ids.astype(np.int32) + 1, words.bounds, buckets)


def _encode_sample(
    texts: pa.Array | pa.ChunkedArray, prefix_bytes: tuple[int, ...]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text as word ids in a shared vocabulary, along with the hash buckets of each vocabulary word."""
    examples = []
    vocabulary = np.zeros((1, len(prefix_bytes) + 1), np.uint32)
    for chunk in split_text_batches(pa.table({"text": texts}).to_batches()):
        encoded = _encode_texts(chunk["text"], prefix_bytes)
        vocab_ids, unique_hashes = pd.factorize(
            np.concatenate([vocabulary[:, 0], encoded.buckets[:, 0]])
        )
        vocab_ids = vocab_ids[len(vocabulary) :].astype(np.int32)
        vocabulary = np.pad(
            vocabulary, ((0, len(unique_hashes) - len(vocabulary)), (0, 0))
        )
        vocabulary[vocab_ids] = encoded.buckets
        examples += np.split(vocab_ids[encoded.words], encoded.bounds[1:-1])
    return examples, vocabulary
