"""Language identification with a byte-level bidirectional gated recurrent unit (GRU) network.

The network processes a text in consecutive windows, in both directions, and predicts language
probabilities for every byte. Document probabilities are mean-pooled over all bytes. Fixed-size
windows let each time step process hundreds of sequences, however much the text lengths vary.

Array axes are (gate, direction, sequence, unit). The gates are reset, update and candidate.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RaggedArray,
    apply_text_udf,
    concat_ranges,
    to_struct_array,
)
from tallyhouse.llm.columns import with_struct_fields
from tallyhouse.llm.sampling import sample_texts

UNDETERMINED = "und"
WINDOW_BYTES = 128
WINDOWS_AT_ONCE = 512

# Pads a text's last window. It forces the update gate to zero, leaving the hidden state unchanged.
PADDING = 256
SYMBOLS = 257


class Network(NamedTuple):
    """Bidirectional GRU weights. Each direction has its own `SYMBOLS` rows in `inputs`."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, units: int, n_languages: int, rng: np.random.Generator
    ) -> Network:
        """Initialize small random weights, with update gates biased to retain the hidden state."""
        inputs = rng.normal(0, 0.3, (3, 2 * SYMBOLS, units))
        inputs[1] -= 0.75
        inputs[1, PADDING::SYMBOLS] = -1000
        recurrent = rng.normal(0, 0.3 / np.sqrt(units), (3, 2, units, units))
        outputs = rng.normal(0, 1 / np.sqrt(units), (2, n_languages, units))
        return cls(
            *map(np.float32, (inputs, recurrent, outputs, np.zeros(n_languages)))
        )

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Predict probabilities with shape (position, language, window). Padded positions are 0."""
        return self._read_out(self._run(windows), windows)

    def gradients(self, windows: np.ndarray, targets: np.ndarray) -> Network:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        steps = []
        states = self._run(windows, steps)
        mask = windows.T != PADDING
        d_logits = self._read_out(states, windows)
        d_logits[:, targets, np.arange(len(windows))] -= mask
        d_logits = np.stack([d_logits, d_logits[::-1]], axis=1) / d_logits.dtype.type(
            mask.sum()
        )
        d_output = d_logits.mT @ self.outputs

        d_input = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_hidden_proj = np.empty_like(d_input)
        d_state = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            (reset, update), candidate, hidden_proj = steps[t]
            d_state += d_output[t]
            d_candidate = d_state * update
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_candidate_proj = d_preactivation * reset
            d_input[t, 0] = 2 * d_candidate_proj * hidden_proj * (1 - reset)
            d_input[t, 1] = 2 * d_candidate * (candidate - states[t]) * (1 - update)
            d_input[t, 2] = d_preactivation
            d_hidden_proj[t, :2], d_hidden_proj[t, 2] = d_input[t, :2], d_candidate_proj
            d_state += (d_hidden_proj[t] @ self.recurrent.mT).sum(axis=0) - d_candidate

        flat_indices = np.arange(self.inputs.size).reshape(self.inputs.shape)
        flat_indices = flat_indices.take(
            _bidirectional_indices(windows), axis=1
        ).swapaxes(0, 1)
        d_embeddings = np.bincount(
            flat_indices.ravel(), d_input.ravel(), self.inputs.size
        )
        return Network(
            d_embeddings.reshape(self.inputs.shape),
            (states[:-1, None].mT @ d_hidden_proj).sum(axis=0),
            (d_logits @ states[1:]).sum(axis=0),
            d_logits[:, 0].sum(axis=(0, 2)),
        )

    def _run(self, windows: np.ndarray, steps: list | None = None) -> np.ndarray:
        """Run the forward pass and return all hidden states, including the initial one.

        If `steps` is given, append the activations needed for backpropagation to it.
        """
        shape = (windows.shape[1] + 1, 2, len(windows), self.inputs.shape[2])
        states = np.empty(shape, self.inputs.dtype)
        states[0] = 0
        for t, symbols in enumerate(_bidirectional_indices(windows)):
            input_proj = self.inputs.take(symbols, axis=1)
            hidden_proj = states[t] @ self.recurrent
            gates = input_proj[:2]
            candidate = input_proj[2]
            state = states[t + 1]
            # (1 + tanh(x)) / 2 equals sigmoid(2x) and is faster to compute.
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[0] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, states[t], out=state)
            state *= gates[1]
            state += states[t]
            if steps is not None:
                steps.append((gates, candidate, hidden_proj[2]))
        return states

    def _read_out(self, states: np.ndarray, windows: np.ndarray) -> np.ndarray:
        logits = self.outputs @ states[1:].mT
        probs = logits[:, 0] + logits[::-1, 1] + self.bias[:, None]
        probs -= probs.max(axis=1, keepdims=True)
        np.exp(probs, out=probs)
        probs *= (windows.T != PADDING)[:, None] / probs.sum(axis=1, keepdims=True)
        return probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network and its language labels."""

    languages: tuple[str, ...]
    network: Network

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        language: str = "lang",
        max_rows: int = 2000,
        max_bytes: int = 8 << 20,
        units: int = 16,
        steps: int = 300,
        batch_size: int = 32,
        learning_rate: float = 0.03,
    ) -> LanguageIdentifier:
        """Train on `text` and the `language` column, using Adam on mini-batches of windows.

        Training uses a balanced sample of at most `max_rows` whole texts and `max_bytes`. Rows with
        a null language or no text are ignored. If none remain, every prediction is `UNDETERMINED`.
        """
        labelled = examples.select(
            "text", F.col(language).cast("string").alias("label")
        )
        sample = sample_texts(labelled, max_rows, max_bytes)
        languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
        rng = np.random.default_rng(0)
        network = Network.untrained(units, len(languages), rng)
        windows, text_indices = split_into_windows(sample["text"])
        windows_by_label = [
            np.flatnonzero(labels[text_indices] == label)
            for label in range(len(languages))
        ]

        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in range(2)
        )
        for step in range(1, steps + 1 if len(languages) > 1 else 0):
            targets = rng.integers(len(languages), size=batch_size)
            batch = windows[
                [rng.choice(windows_by_label[target]) for target in targets]
            ]
            step_size = learning_rate * (1 - step / (steps + 1))
            step_size *= np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
            for weights, gradient, first_moment, second_moment in zip(
                network,
                network.gradients(batch, targets),
                first_moments,
                second_moments,
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient * gradient - second_moment)
                weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        return cls(tuple(languages), network)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language as `lang_pred`, and its probability as `score`.

        Predictions use the full text and no other column. A text that is null or has no letters is
        `UNDETERMINED` with score 0. Ties are broken alphabetically.
        """
        if not self.languages:
            return docs.withColumns(
                {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
            )
        prediction = apply_text_udf(
            lambda: self._likeliest, "lang_pred string, score double"
        )
        has_letter = F.col("text").rlike(r"\p{L}")
        return with_struct_fields(docs, prediction).withColumns(
            {
                "lang_pred": F.when(has_letter, F.col("lang_pred")).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(has_letter, F.col("score")).otherwise(0.0),
            }
        )

    def _likeliest(self, texts: pa.Array) -> pa.Array:
        windows, text_indices = split_into_windows(texts)
        pooled = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            batch = slice(start, start + WINDOWS_AT_ONCE)
            np.add.at(
                pooled,
                text_indices[batch],
                self.network.label(windows[batch]).sum(axis=0).T,
            )
        return to_struct_array(
            lang_pred=pa.array(self.languages).take(pooled.argmax(axis=1)),
            score=pooled.max(axis=1) / np.maximum(pooled.sum(axis=1), 0.5),
        )


def split_into_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded windows of `WINDOW_BYTES` bytes, and each window's text index."""
    data = RaggedArray.of_bytes(texts)
    counts = -(-data.lengths // WINDOW_BYTES)
    windows = np.full((counts.sum(), WINDOW_BYTES), PADDING, np.int16)
    windows.ravel()[
        concat_ranges((np.cumsum(counts) - counts) * WINDOW_BYTES, data.lengths)
    ] = data.values
    return windows, np.repeat(np.arange(len(counts)), counts)


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return indices into the input embedding table, with shape (step, direction, window)."""
    return np.ascontiguousarray(
        np.stack([windows.T, windows.T[::-1] + SYMBOLS], axis=1), np.intp
    )
