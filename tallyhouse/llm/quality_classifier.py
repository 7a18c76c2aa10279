"""A fastText-style quality classifier based on supervised subword embeddings.

Words, word bigrams and character n-grams are hashed into an embedding table. A document is
represented by its mean embedding, which a softmax layer maps to label probabilities (Joulin et
al., "Bag of tricks for efficient text classification"). Character n-grams use UTF-8 bytes, span
whitespace and preserve case, because punctuation and layout are signals of low-quality text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RaggedArray,
    apply_text_udf,
    splitmix64,
    split_words,
    split_batches_by_bytes,
    hash_words,
)
from tallyhouse.llm.sampling import balanced_sample, sample_texts
from tallyhouse.runtime import settle

BUCKET_BITS = 18
MAX_NGRAM_LENGTH = 4

# An odd number near 2^32 divided by the golden ratio, for multiplicative hashing.
HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class QualityClassifier:
    """A binary classifier with one embedding per hash bucket and a linear output layer."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = 4000,
        max_bytes: int = 16 << 20,
        dimensions: int = 8,
        epochs: int = 5,
        min_steps: int = 10_000,
        learning_rate: float = 1.0,
    ) -> QualityClassifier:
        """Train on `docs` joined to `labels` on `doc_id`. `label` is 1 for high quality, 0 for low.

        Uses a `balanced_sample` of untruncated texts, capped at `max_rows` and `max_bytes`.
        SGD samples both labels with equal probability and runs for `epochs` epochs or `min_steps`
        steps, whichever is longer. Other labels are ignored. With no examples, every score is 0.5.
        """
        valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
            "label IN (0, 1)"
        )
        sampled_labels = F.broadcast(settle(balanced_sample(valid_labels, max_rows)))
        examples = settle(docs.select("doc_id", "text").join(sampled_labels, "doc_id"))
        sample = sample_texts(examples, max_rows, max_bytes)
        targets = sample["label"].to_numpy()
        feature_bags = [
            _bag_of_features(features)
            for batch in split_batches_by_bytes(sample.to_batches())
            for features in _hash_features(batch["text"])
        ]

        rng = np.random.default_rng(0)
        embeddings = np.zeros((1 << BUCKET_BITS, dimensions), np.float32)
        output = rng.normal(size=(dimensions, 2)).astype(np.float32)
        if feature_bags:
            sample_weights = 1 / np.bincount(targets)[targets]
            num_steps = max(epochs * len(feature_bags), min_steps)
            for step, row in enumerate(
                rng.choice(
                    len(feature_bags),
                    num_steps,
                    p=sample_weights / sample_weights.sum(),
                )
            ):
                buckets, frequencies = feature_bags[row]
                vectors = embeddings.take(buckets, axis=0)
                mean_embedding = frequencies @ vectors
                error = _softmax(mean_embedding @ output)
                error[targets[row]] -= 1
                error *= learning_rate * (1 - step / num_steps)
                embeddings[buckets] = vectors - np.outer(frequencies, output @ error)
                output -= np.outer(mean_embedding, error)
        return cls(embeddings, output)

    def score(self, docs: DataFrame, min_score: float = 0.3) -> DataFrame:
        """Add `score` (the probability of label 1) and `predicted` (1 if `score >= min_score`).

        Uses the full text and no other columns. Null or empty text has no features and scores 0.5.
        """
        # The output layer is linear, so it can be applied to the embedding table before averaging.
        logits = self.embeddings @ self.output
        margins = logits[:, 1] - logits[:, 0]

        def predict_proba(texts: pa.Array) -> pa.Array:
            mean_margins = [
                margins.take(features).sum(dtype=np.float64) / max(len(features), 1)
                for features in _hash_features(texts)
            ]
            return pa.array((1 + np.tanh(np.array(mean_margins) / 2)) / 2)

        scored = docs.withColumn(
            "score", apply_text_udf(lambda: predict_proba, "double")
        )
        return scored.withColumn("predicted", (F.col("score") >= min_score).cast("int"))


def _hash_features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the hash buckets of each text's words, word bigrams and character n-grams."""
    words, offsets = split_words(texts)
    word_hashes = RaggedArray(hash_words(words), offsets)
    for data, hashes in zip(RaggedArray.of_bytes(texts).rows(), word_hashes.rows()):
        # Hash bigrams by the difference of their word hashes, so all doubled words share a bucket.
        features = [
            hashes.astype(np.uint32),
            splitmix64(hashes[1:] - hashes[:-1]).astype(np.uint32),
        ]
        ngrams = (data + HASH_MULTIPLIER) * HASH_MULTIPLIER
        for offset in range(1, MAX_NGRAM_LENGTH):
            ngrams = (ngrams[:-1] + data[offset:]) * HASH_MULTIPLIER
            features.append(ngrams)
        yield np.concatenate(features) >> (32 - BUCKET_BITS)


def _bag_of_features(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, (counts / max(len(features), 1)).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max())
    return exp_logits / exp_logits.sum()
