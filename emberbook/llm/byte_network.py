"""A convolutional network that classifies fixed-length windows of bytes, in plain numpy.

It follows Kim, "Convolutional Neural Networks for Sentence Classification" (2014): filter banks of
several widths, max-over-time pooling, a ReLU and a softmax layer. The input is one-hot encoded, so
each convolution reduces to summing one weight lookup per byte in the receptive field.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PADDING = 256
# Maps each byte to its input symbol, lowercasing ASCII letters.
BYTE_TO_SYMBOL = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.intp)
# Small enough for a batch's feature maps to fit in the CPU cache.
WINDOWS_PER_BATCH = 64


@dataclass(frozen=True)
class NetworkConfig:
    """Architecture and training hyperparameters."""

    window_bytes: int = 128
    filter_widths: Sequence[int] = (2, 3, 5)
    filters_per_width: int = 16
    training_steps: int = 1200
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class PackedTexts:
    """Texts packed into one byte array, with the start and end offset of each."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> PackedTexts:
        """Wrap an Arrow string or binary array, treating nulls as empty texts."""
        filled = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = filled.buffers()
        bounds = np.frombuffer(offsets, np.int64)[filled.offset :][: len(filled) + 1]
        return cls(np.frombuffer(data or b"\0", np.uint8), bounds[:-1], bounds[1:])

    def windows(self, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
        """Return one column of ``length`` symbols per start offset, padded past its end offset."""
        offsets = starts + np.arange(length)[:, None]
        return np.where(
            offsets < ends,
            BYTE_TO_SYMBOL[self.data.take(offsets, mode="clip")],
            PADDING,
        )


class ByteNetwork:
    """A byte-level CNN classifier with zero-based class indices."""

    def __init__(self, num_classes: int, shape: NetworkConfig):
        rng = np.random.default_rng(shape.seed)
        num_features = len(shape.filter_widths) * shape.filters_per_width
        self.shape = shape
        self.banks = [
            0.1
            * rng.standard_normal(
                (width, PADDING + 1, shape.filters_per_width), np.float32
            )
            for width in shape.filter_widths
        ]
        self.filter_bias = np.zeros(num_features, np.float32)
        self.class_weights = 0.1 * rng.standard_normal(
            (num_features, num_classes), np.float32
        )
        self.class_bias = np.zeros(num_classes, np.float32)

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.banks, self.filter_bias, self.class_weights, self.class_bias]

    @property
    def input_length(self) -> int:
        """The window size plus the trailing bytes needed by the widest filter."""
        return self.shape.window_bytes + max(self.shape.filter_widths) - 1

    def probabilities(self, texts: PackedTexts) -> np.ndarray:
        """Return each text's class probabilities as a length-weighted average over its windows."""
        window_size = self.shape.window_bytes
        lengths = texts.ends - texts.starts
        counts = -(-lengths // window_size)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        window_idx = np.arange(len(text_idx)) - (np.cumsum(counts) - counts)[text_idx]
        starts = texts.starts[text_idx] + window_size * window_idx
        ends = texts.ends[text_idx]
        weights = np.minimum(window_size, ends - starts) / lengths[text_idx]

        probs = np.zeros((len(counts), len(self.class_bias)))
        for batch_start in range(0, len(text_idx), WINDOWS_PER_BATCH):
            batch = slice(batch_start, batch_start + WINDOWS_PER_BATCH)
            windows = texts.windows(starts[batch], ends[batch], self.input_length)
            pooled = np.hstack([fmap.max(axis=0) for fmap in self._responses(windows)])
            np.add.at(
                probs, text_idx[batch], self._classify(pooled)[1] * weights[batch, None]
            )
        return probs

    def fit(self, texts: PackedTexts, labels: np.ndarray) -> None:
        """Train with Adam on random windows of non-empty texts, using class-balanced sampling.

        Half of the windows are truncated, so the network also learns from inputs of a word or two.
        """
        config = self.shape
        rng = np.random.default_rng(self.shape.seed)
        params = self.parameters
        max_length = self.input_length
        sample_weights = 1 / np.bincount(labels)[labels]
        sample_shape = (config.training_steps, WINDOWS_PER_BATCH)
        batches = rng.choice(
            len(labels), sample_shape, p=sample_weights / sample_weights.sum()
        )
        exp_avgs, exp_avg_sqs = (
            [np.zeros_like(param) for param in params] for _ in range(2)
        )
        for step, batch in enumerate(batches, 1):
            lengths = np.minimum(
                rng.integers(4, 2 * max_length, len(batch)), max_length
            )
            max_starts = np.maximum(texts.starts[batch], texts.ends[batch] - lengths)
            starts = rng.integers(texts.starts[batch], max_starts, endpoint=True)
            ends = np.minimum(starts + lengths, texts.ends[batch])
            grads = self.gradients(
                texts.windows(starts, ends, max_length), labels[batch]
            )

            step_size = config.learning_rate * (1 - (step - 1) / config.training_steps)
            step_size *= (1 - 0.999**step) ** 0.5 / (1 - 0.9**step)
            for param, grad, exp_avg, exp_avg_sq in zip(
                params, grads, exp_avgs, exp_avg_sqs
            ):
                exp_avg += 0.1 * (grad - exp_avg)
                exp_avg_sq += 0.001 * (grad * grad - exp_avg_sq)
                param -= step_size * exp_avg / (np.sqrt(exp_avg_sq) + 1e-8)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of ``parameters``."""
        fmaps = list(self._responses(windows))
        features, d_logits = self._classify(
            np.hstack([fmap.max(axis=0) for fmap in fmaps])
        )
        example_idx = np.arange(len(labels))
        d_logits[example_idx, labels] -= 1
        d_logits /= len(labels)
        d_pooled = (d_logits @ self.class_weights.T) * (features > 0)

        filter_idx = np.arange(self.shape.filters_per_width)
        d_banks = [np.zeros_like(bank) for bank in self.banks]
        d_pooled_by_bank = np.hsplit(d_pooled, len(self.banks))
        for d_bank, fmap, d_out in zip(d_banks, fmaps, d_pooled_by_bank):
            max_idx = fmap.argmax(axis=0)
            for offset, table in enumerate(d_bank):
                np.add.at(
                    table,
                    (windows[max_idx + offset, example_idx[:, None]], filter_idx),
                    d_out,
                )
        return [
            *d_banks,
            d_pooled.sum(axis=0),
            features.T @ d_logits,
            d_logits.sum(axis=0),
        ]

    def _responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Convolve with each bank, yielding feature maps indexed by (position, window, filter)."""
        window_size = self.shape.window_bytes
        for bank in self.banks:
            fmap = bank[0].take(windows[:window_size], axis=0)
            for offset in range(1, len(bank)):
                fmap += bank[offset].take(
                    windows[offset : offset + window_size], axis=0
                )
            yield fmap

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = features @ self.class_weights + self.class_bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return features, exp_logits / exp_logits.sum(axis=1, keepdims=True)
