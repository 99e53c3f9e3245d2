"""A small convolutional network over bytes: embeddings, filters of several widths, max pooling and a softmax."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from bestiary.llm.ragged import concat_ranges

# Padding token, outside the byte range, for texts shorter than the window.
PADDING = 256
# Small enough for a forward pass to fit in the CPU cache.
_WINDOW_BATCH_SIZE = 32


class ByteNetwork:
    """CNN classifier for byte windows. Filters are stored as columns of one matrix, with narrower ones zero-padded."""

    def __init__(
        self,
        num_classes: int,
        random: np.random.Generator,
        widths: tuple[int, ...] = (2, 3, 5),
        filters_per_width: int = 16,
        embedding_size: int = 8,
    ) -> None:
        self._widest = max(widths)
        byte_offsets = (
            np.arange(self._widest * embedding_size)[:, None] // embedding_size
        )
        self._mask = byte_offsets < np.repeat(widths, filters_per_width)
        num_filters = self._mask.shape[1]
        parameters = {
            "embeddings": random.normal(0, 0.5, (PADDING + 1, embedding_size)),
            "filters": random.normal(0, 1, self._mask.shape)
            * self._mask
            / np.sqrt(self._mask.sum(axis=0)),
            "filter_biases": np.zeros(num_filters),
            "outputs": random.normal(
                0, 1 / np.sqrt(num_filters), (num_filters, num_classes)
            ),
            "output_biases": np.zeros(num_classes),
        }
        self.parameters = {
            name: values.astype(np.float32) for name, values in parameters.items()
        }

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        pooled = np.empty(
            (len(windows), self._mask.shape[1]), self.parameters["filters"].dtype
        )
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch = slice(start, start + _WINDOW_BATCH_SIZE)
            pooled[batch] = self._convolve(self._patches(windows[batch])).max(axis=0)
        return self._classify(pooled)[1]

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute mean cross-entropy gradients. Max pooling backpropagates only to each filter's argmax patch."""
        patches = self._patches(windows)
        batch_indices = np.arange(len(windows))
        feature_maps = self._convolve(patches)
        hidden, grad_logits = self._classify(feature_maps.max(axis=0))
        grad_logits[batch_indices, labels] -= 1
        grad_logits /= len(windows)
        grad_pooled = grad_logits @ self.parameters["outputs"].T * (hidden > 0)
        max_patches = patches[feature_maps.argmax(axis=0), batch_indices[:, None]]
        embedded = self.parameters["embeddings"][max_patches].reshape(
            *grad_pooled.shape, -1
        )
        grad_embedded = (
            grad_pooled[:, :, None] * self.parameters["filters"].T
        ).reshape(max_patches.size, -1)
        return {
            "embeddings": np.column_stack(
                [
                    np.bincount(max_patches.ravel(), g, PADDING + 1)
                    for g in grad_embedded.T
                ]
            ),
            "filters": np.einsum("wfi,wf->if", embedded, grad_pooled) * self._mask,
            "filter_biases": grad_pooled.sum(axis=0),
            "outputs": hidden.T @ grad_logits,
            "output_biases": grad_logits.sum(axis=0),
        }

    def train(self, next_batch, steps: int, learning_rate: float = 0.02) -> None:
        """Train with Adam and linear learning rate decay on the (windows, labels) batches from ``next_batch()``."""
        moments = {
            name: np.zeros((2, *values.shape))
            for name, values in self.parameters.items()
        }
        for step in range(1, steps + 1):
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in self.gradients(*next_batch()).items():
                first_moment, second_moment = moments[name]
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                self.parameters[name] -= (
                    step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
                )

    def _patches(self, windows: np.ndarray) -> np.ndarray:
        """Return sliding byte patches the size of the widest filter, indexed by position and window."""
        padded = np.full(
            (windows.shape[1] + self._widest - 1, len(windows)), PADDING, np.intp
        )
        padded[: windows.shape[1]] = windows.T
        return sliding_window_view(padded, self._widest, axis=0)

    def _convolve(self, patches: np.ndarray) -> np.ndarray:
        embedded = (
            self.parameters["embeddings"]
            .take(patches, axis=0, mode="clip")
            .reshape(-1, len(self._mask))
        )
        return (embedded @ self.parameters["filters"]).reshape(*patches.shape[:2], -1)

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.parameters["filter_biases"], 0)
        logits = hidden @ self.parameters["outputs"] + self.parameters["output_biases"]
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return hidden, exp_logits / exp_logits.sum(axis=1, keepdims=True)


def extract_windows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Extract the given byte ranges as padded matrix rows, lowercasing ASCII letters."""
    symbols = data[concat_ranges(starts, lengths)]
    windows = np.full((len(starts), width), PADDING, np.int16)
    windows[np.arange(width) < lengths[:, None]] = symbols + (
        (symbols - np.uint8(0x41) < 26).view(np.uint8) << 5
    )
    return windows
