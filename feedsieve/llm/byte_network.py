"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks that cover it fully. Each byte maps to a learned
embedding, plus one channel that flags local repetition, which the filters are too narrow to detect.
Filter outputs are max-pooled per chunk, averaged over the text's chunks and fed to one logistic
unit. Averaging keeps long texts from being penalized just for having more chunks.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from feedsieve.llm.batches import concat_text_bytes, concat_ranges

_FILTERS, _FILTER_WIDTH, _CHANNELS = 32, 5, 8
_CHUNK_BYTES, _CHUNK_STRIDE = 144, 128
_ECHO_BYTES, _ECHO_DISTANCE = 8, 32
_CHUNK_BATCH_SIZE = 192

_BATCH_TEXTS, _BATCH_CHUNKS_PER_TEXT = 40, 4
_LEARNING_RATE, _WEIGHT_DECAY = 0.02, 0.1
# Assumed fraction of incorrect labels, so that training does not try to fit them.
_LABEL_NOISE = 0.02


class ChunkBatch:
    """Overlapping chunks of a batch of texts. Each text's last chunk is aligned to its end."""

    def __init__(self, texts: pa.Array):
        # Zero-pad each text so that a short one still fills a whole chunk.
        self._data, bounds = concat_text_bytes(texts, bytes(_CHUNK_BYTES))
        last_start = np.maximum(np.diff(bounds) - 2 * _CHUNK_BYTES, 0)
        self.counts = -(-last_start // _CHUNK_STRIDE) + 1
        self.firsts = np.cumsum(self.counts) - self.counts
        offsets = concat_ranges(np.zeros_like(self.counts), self.counts) * _CHUNK_STRIDE
        offsets = np.minimum(offsets, np.repeat(last_start, self.counts))
        self._starts = np.repeat(bounds[:-1], self.counts) + offsets

    def __len__(self) -> int:
        return len(self._starts)

    def __getitem__(self, index: slice | np.ndarray) -> np.ndarray:
        """Return the bytes of the selected chunks, with shape (position, chunk)."""
        return sliding_window_view(self._data, _CHUNK_BYTES)[
            self._starts[index]
        ].T.copy()


class ByteNetwork(NamedTuple):
    """The weights of the network, or the gradient of a loss with respect to them."""

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def untrained(cls, prior: float, rng: np.random.Generator) -> "ByteNetwork":
        """Initialize a network with random filters and a head that always predicts ``prior``."""
        fan_in = _FILTER_WIDTH * _CHANNELS
        weights = (
            rng.normal(0, 0.3, (_CHANNELS - 1, 256)),
            rng.normal(0, fan_in**-0.5, (_FILTERS, fan_in)),
            np.zeros((_FILTERS, 1)),
            np.zeros(_FILTERS),
            np.log([prior / (1 - prior)]),
        )
        return cls(*map(np.float32, weights))

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, using all of its chunks."""
        chunks, logits = ChunkBatch(texts), []
        for start in range(0, len(chunks), _CHUNK_BATCH_SIZE):
            conv_out = self.filters @ self._windows(
                chunks[start : start + _CHUNK_BATCH_SIZE]
            )
            logits.append(
                self.head @ np.maximum(conv_out.max(axis=0) + self.filter_bias, 0)
            )
        logit_sums = np.add.reduceat(
            np.concatenate(logits), chunks.firsts, dtype=np.float64
        )
        return _sigmoid(logit_sums / chunks.counts + self.head_bias)

    def gradient(self, chunks: np.ndarray, labels: np.ndarray) -> "ByteNetwork":
        """Compute the gradient of the mean log loss.

        ``chunks`` must hold the same number of consecutive chunks for each text.
        """
        windows = self._windows(chunks)
        conv_out = self.filters @ windows
        max_idx = conv_out.argmax(axis=0)
        chunk_idx = np.arange(chunks.shape[1])
        pooled = np.maximum(conv_out.max(axis=0) + self.filter_bias, 0)
        probs = _sigmoid(
            (self.head @ pooled).reshape(len(labels), -1).mean(axis=1) + self.head_bias
        )
        noisy_probs = _LABEL_NOISE + (1 - 2 * _LABEL_NOISE) * probs
        scale = (
            (1 - 2 * _LABEL_NOISE)
            * probs
            * (1 - probs)
            / (noisy_probs * (1 - noisy_probs))
        )
        grad_logits = np.repeat(
            (noisy_probs - labels) * scale, len(chunk_idx) // len(labels)
        ) / len(chunk_idx)
        grad_logits = np.float32(grad_logits)

        # Max-pooling routes the gradient to one window per filter and chunk.
        grad_max = self.head[:, None] * grad_logits * (pooled > 0)
        byte_ids = chunks[
            max_idx[..., None] + np.arange(_FILTER_WIDTH), chunk_idx[:, None]
        ].ravel()
        kernels = self.filters.reshape(_FILTERS, 1, _FILTER_WIDTH, _CHANNELS)
        grad_embedding = [
            np.bincount(
                byte_ids, (grad_max[..., None] * kernels[..., channel]).ravel(), 256
            )
            for channel in range(_CHANNELS - 1)
        ]
        return ByteNetwork(
            np.array(grad_embedding),
            (grad_max[:, None, :] @ windows[max_idx, :, chunk_idx])[:, 0],
            grad_max.sum(axis=1, keepdims=True),
            pooled @ grad_logits,
            grad_logits.sum(keepdims=True),
        )

    def _windows(self, chunks: np.ndarray) -> np.ndarray:
        """Return zero-copy windows over the embedded chunks, shaped (position, input, chunk)."""
        inputs = np.empty((_CHUNK_BYTES, _CHANNELS, chunks.shape[1]), np.float32)
        byte_ids = chunks.astype(np.intp)
        for channel, values in enumerate(self.embedding):
            inputs[:, channel] = values.take(byte_ids)
        inputs[:, -1] = _flag_local_repeats(chunks)
        flat = inputs.reshape(-1, chunks.shape[1])
        windows = sliding_window_view(flat, _FILTER_WIDTH * _CHANNELS, axis=0)[
            ::_CHANNELS
        ]
        return windows.transpose(0, 2, 1)


def train_network(
    texts: pa.Array, labels: np.ndarray, steps: int, seed: int
) -> ByteNetwork:
    """Train the network with Adam. Each step samples texts, then evenly spaced chunks from each.

    Training is skipped unless both classes are present. The network then predicts a probability
    close to the only observed label, or close to 1 if there are no examples.
    """
    rng = np.random.default_rng(seed)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_indices)):
        return ByteNetwork.untrained(
            _LABEL_NOISE if len(class_indices[0]) else 1 - _LABEL_NOISE, rng
        )
    # The minority class makes up at least a quarter of each batch.
    pos_rate = np.clip(labels.mean(), 0.25, 0.75)
    sizes = _BATCH_TEXTS - round(pos_rate * _BATCH_TEXTS), round(
        pos_rate * _BATCH_TEXTS
    )
    network = ByteNetwork.untrained(pos_rate, rng)
    chunks = ChunkBatch(texts)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch = np.concatenate(
            [rng.choice(idx, size) for idx, size in zip(class_indices, sizes)]
        )
        positions = np.arange(_BATCH_CHUNKS_PER_TEXT) + rng.random((len(batch), 1))
        chunk_idx = positions / _BATCH_CHUNKS_PER_TEXT * chunks.counts[batch, None]
        chunk_idx = chunks.firsts[batch, None] + chunk_idx.astype(int)
        grads = network.gradient(chunks[chunk_idx.ravel()], labels[batch])
        learning_rate = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            update = m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            weights -= learning_rate * (update + _WEIGHT_DECAY * weights)
    return network


def _flag_local_repeats(chunks: np.ndarray) -> np.ndarray:
    """Flag the last byte of each n-gram that also occurs shortly before it in the same chunk."""
    is_repeat = np.zeros(chunks.shape, bool)
    for distance in range(1, _ECHO_DISTANCE + 1):
        matches = chunks[distance:] == chunks[:-distance]
        length = 1
        while length < _ECHO_BYTES:
            matches = matches[length:] & matches[:-length]
            length = 2 * length
        is_repeat[-len(matches) :] |= matches
    return is_repeat & (chunks != 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
