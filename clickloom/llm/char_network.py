"""A small character-level CNN that classifies a candidate string together with its surrounding context."""

from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from clickloom.llm.optimizer import Adam, sigmoid

BEFORE, BODY, AFTER = 24, 40, 8
EMBEDDING, KERNEL, FILTERS = 8, 5, 32
# Code 0 is padding, and code points above 127 are clipped to 127.
VOCAB_SIZE = 128
BATCH_ROWS = 64
_INPUT_SLICES = (
    slice(0, BEFORE),
    slice(BEFORE, BEFORE + BODY),
    slice(BEFORE + BODY, BEFORE + BODY + AFTER),
)


def encode(left_context: str, candidate: str, right_context: str) -> np.ndarray:
    """Encode the full candidate as one or more fixed-width rows of character codes, each with the same context."""
    starts = [*range(0, len(candidate) - BODY, BODY), max(len(candidate) - BODY, 0)]
    left = left_context[-BEFORE:].rjust(BEFORE, "\0")
    right = right_context[:AFTER].ljust(AFTER, "\0")
    padded_text = "".join(
        left + candidate[start : start + BODY].ljust(BODY, "\0") + right
        for start in starts
    )
    codes = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    return np.minimum(codes, VOCAB_SIZE - 1).astype(np.uint8).reshape(len(starts), -1)


@dataclass(frozen=True)
class CharNetwork:
    """A CNN with an embedding, one ReLU convolution, max and mean pooling per input region, and a linear output."""

    embedding: np.ndarray
    kernels: np.ndarray
    kernel_biases: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, rng: np.random.Generator) -> "CharNetwork":
        """Create a network with randomly initialized weights."""
        shapes = (
            (VOCAB_SIZE, EMBEDDING),
            (KERNEL * EMBEDDING, FILTERS),
            FILTERS,
            (len(_INPUT_SLICES), 2, FILTERS),
            1,
        )
        scales = (0.5, 0.15, 0.01, 0.05, 0.01)
        return cls(
            *[
                rng.normal(0, scale, shape).astype(np.float32)
                for shape, scale in zip(shapes, scales)
            ]
        )

    @classmethod
    def fit(
        cls, codes: np.ndarray, labels: np.ndarray, epochs: int, seed: int
    ) -> "CharNetwork":
        """Train on encoded rows with minibatch Adam and logistic loss."""
        rng = np.random.default_rng(seed)
        network = cls.random(rng)
        optimizer = Adam(list(vars(network).values()), rate=0.015)
        for _ in range(epochs):
            for batch_indices in np.split(
                rng.permutation(len(codes)), range(BATCH_ROWS, len(codes), BATCH_ROWS)
            ):
                optimizer.step(
                    network.gradients(codes[batch_indices], labels[batch_indices])
                )
        return network

    def logits(self, codes: np.ndarray) -> np.ndarray:
        """Return the log odds for each encoded row."""
        batches = np.split(codes, range(BATCH_ROWS, len(codes), BATCH_ROWS))
        return np.concatenate([self._forward(batch)[-1] for batch in batches])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute the gradient of the mean logistic loss with respect to each of the five parameter arrays."""
        windows, patches, activations, pooled, logits = self._forward(codes)
        logit_grads = ((sigmoid(logits) - labels) / len(codes)).astype(
            activations.dtype
        )
        conv_grads = np.empty_like(activations)
        for span, (max_weights, mean_weights) in zip(_INPUT_SLICES, self.readout):
            is_max = np.arange(span.stop - span.start)[:, None] == activations[
                :, span
            ].argmax(axis=1, keepdims=True)
            conv_grads[:, span] = is_max * max_weights + mean_weights / (
                span.stop - span.start
            )
        conv_grads = (
            conv_grads * (activations > 0) * logit_grads[:, None, None]
        ).reshape(-1, FILTERS)
        char_grads = (conv_grads @ self.kernels.T).reshape(-1, EMBEDDING)
        char_codes = windows.ravel().astype(np.intp)
        return [
            np.stack(
                [np.bincount(char_codes, grads, VOCAB_SIZE) for grads in char_grads.T],
                axis=1,
            ),
            patches.T @ conv_grads,
            conv_grads.sum(axis=0),
            np.tensordot(logit_grads, pooled, 1),
            logit_grads.sum(keepdims=True),
        ]

    def _forward(self, codes: np.ndarray) -> tuple[np.ndarray, ...]:
        windows = sliding_window_view(
            np.pad(codes, ((0, 0), (KERNEL // 2, KERNEL // 2))), KERNEL, axis=1
        )
        patches = self.embedding.take(windows, axis=0).reshape(-1, KERNEL * EMBEDDING)
        activations = np.maximum(
            patches @ self.kernels + self.kernel_biases, 0
        ).reshape(*codes.shape, FILTERS)
        pooled = np.stack(
            [
                np.stack([activations[:, s].max(1), activations[:, s].mean(1)], 1)
                for s in _INPUT_SLICES
            ],
            1,
        )
        return (
            windows,
            patches,
            activations,
            pooled,
            (pooled * self.readout).sum(axis=(1, 2, 3)) + self.bias,
        )
