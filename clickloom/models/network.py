"""Neural click model: a multilayer perceptron with ReLU activations that outputs the click logit."""

from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

from clickloom.models.encoding import Encoding, iter_blocks

NETWORK_NAME = "neural_net"
HIDDEN_UNITS = (64, 32)
# Scoring uses a fixed row count for every matrix multiplication, so scores are bit-identical regardless of batching.
SCORING_BATCH_SIZE = 768


@dataclass(frozen=True)
class Network:
    """An MLP with layer ``sizes`` from the input width to 1. ``parameters`` stores each unit's weights, then bias."""

    sizes: tuple[int, ...]
    parameters: np.ndarray

    @classmethod
    def untrained(cls, width: int, click_rate: float, seed: int) -> "Network":
        """Initialize uniform weights scaled by fan-in, with the output bias set to the logit of ``click_rate``."""
        rng = np.random.default_rng(seed)
        sizes = (width, *HIDDEN_UNITS, 1)
        layers = [
            rng.uniform(-1, 1, fan_out * (fan_in + 1)) / np.sqrt(fan_in)
            for fan_in, fan_out in pairwise(sizes)
        ]
        layers[-1][-1] = np.log(click_rate / (1 - click_rate))
        return cls(sizes, np.concatenate(layers))

    def layers(
        self, slots: np.ndarray | slice = slice(None)
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return each layer's weights (one row per unit) and biases. The first layer is restricted to ``slots``."""
        layers, start = [], 0
        for fan_in, fan_out in pairwise(self.sizes):
            matrix = self.parameters[start : start + fan_out * (fan_in + 1)].reshape(
                fan_out, fan_in + 1
            )
            layers.append(
                (
                    matrix[:, :-1] if layers else matrix[:, :-1][:, slots],
                    matrix[:, -1].copy(),
                )
            )
            start += matrix.size
        return layers

    def outputs(
        self,
        features: np.ndarray,
        dropout_mask: np.ndarray | None = None,
        slots: np.ndarray | slice = slice(None),
    ) -> list[np.ndarray]:
        """Run a forward pass and return the inputs, followed by each layer's output.

        ``dropout_mask`` multiplies the first layer's output. ``features`` may hold only ``slots`` if all others are 0.
        """
        *hidden_layers, (output_weights, output_bias) = self.layers(slots)
        activations = [features]
        for weights, biases in hidden_layers:
            pre_activations = activations[-1] @ weights.T
            pre_activations += biases
            activations.append(np.maximum(pre_activations, 0, out=pre_activations))
            if dropout_mask is not None and len(activations) == 2:
                activations[1] *= dropout_mask
        return [*activations, activations[-1] @ output_weights.T + output_bias]

    def loss_and_gradient(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        dropout_mask: np.ndarray | None = None,
        slots: np.ndarray | slice = slice(None),
    ) -> tuple[float, np.ndarray]:
        """Return the logistic loss summed over all rows and its gradient, in the same layout as ``parameters``."""
        *inputs, logits = self.outputs(features, dropout_mask, slots)
        labels = labels[:, None]
        loss = (np.logaddexp(0, logits) - labels * logits).sum(dtype=np.float64)
        deltas, gradients = sigmoid(logits) - labels, []
        for layer, (weights, _) in reversed(list(enumerate(self.layers()))):
            grad = np.zeros((len(weights), weights.shape[1] + 1), deltas.dtype)
            grad[:, :-1][:, slice(None) if layer else slots], grad[:, -1] = (
                deltas.T @ inputs[layer],
                deltas.sum(0),
            )
            gradients.insert(0, grad.ravel())
            if layer > 0:
                deltas = np.dot(deltas, weights)
                deltas *= inputs[layer] > 0
            if layer == 1 and dropout_mask is not None:
                deltas *= dropout_mask
        return float(loss), np.concatenate(gradients)


@dataclass(frozen=True)
class NetworkModel:
    """A network with the encoding that standardizes its inputs."""

    name: str
    encoding: Encoding
    network: Network

    @classmethod
    def from_table(
        cls, name: str, encoding: Encoding, table: pa.Table
    ) -> "NetworkModel":
        """Build the model from a ``saved_network`` table."""
        units = table.sort_by(
            [("layer_no", "ascending"), ("unit_no", "ascending")]
        ).to_pylist()
        sizes = [
            len(list(layer))
            for _, layer in groupby(units, key=lambda unit: unit["layer_no"])
        ]
        if len(units[0]["weights"]) != encoding.width:
            raise ValueError(
                f"The network takes {len(units[0]['weights'])} inputs, not {encoding.width}."
            )
        parameters = np.concatenate(
            [[*unit["weights"], unit["bias"]] for unit in units]
        )
        return cls(name, encoding, Network((encoding.width, *sizes), parameters))

    def to_table(self) -> pa.Table:
        """Serialize the model to a ``saved_network`` table."""
        units = [
            {
                "layer_no": layer_no,
                "unit_no": unit_no,
                "bias": bias,
                "weights": unit_weights,
            }
            for layer_no, (weights, biases) in enumerate(self.network.layers(), start=1)
            for unit_no, (unit_weights, bias) in enumerate(
                zip(weights.tolist(), biases.tolist())
            )
        ]
        return pa.Table.from_pylist(
            [
                {"unit_id": unit_id, **unit}
                for unit_id, unit in enumerate(units, start=1)
            ]
        )

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Predict the click probability of each encoded row, without dropout."""
        (weights, biases), *_ = self.network.layers()
        upper_layers = Network(
            self.network.sizes[1:],
            self.network.parameters[weights.size + biases.size :],
        )
        (centers, scales), numeric_slots = (
            self.encoding.centers_and_spreads,
            self.encoding.number_slots,
        )
        # Compute the first layer as a sum of per-slot weight lookups. The extra zero row is for unknown categories.
        lookup = np.vstack([(weights / scales).T, np.zeros(len(biases))])
        adjusted_biases = biases - centers @ lookup[:-1]

        def compute_logits(batch: np.ndarray) -> np.ndarray:
            sums = sum(
                (lookup[slots] for slots in batch["slots"].T),
                batch["numbers"].copy() @ lookup[numeric_slots],
            )
            return upper_layers.outputs(np.maximum(sums + adjusted_biases, 0))[-1]

        padded = np.resize(rows, len(rows) + -len(rows) % SCORING_BATCH_SIZE)
        return sigmoid(
            np.concatenate(
                [
                    compute_logits(batch)
                    for batch in iter_blocks(padded, SCORING_BATCH_SIZE)
                ]
            )
        )[: len(rows), 0]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflowing on extreme values."""
    return np.exp(-np.logaddexp(0, -logits))
