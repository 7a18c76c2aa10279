"""Byte-level byte-pair encoding (BPE), with merges vectorized across words.

Each task splits its partition into words and concatenates the distinct words into one linked list
of bytes. An inverted index maps each token pair, keyed by merge rank, to the positions where it
occurs. Merges are applied in rank order, each to all of its positions at once, and only the pairs
adjacent to a merge are reindexed. Token ids match those of the tiktoken library.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.arrays import (
    RaggedArray,
    WordCache,
    changes,
    chunk_by_size,
    lengths_to_offsets,
    apply_text_udf,
    runs,
    to_struct_array,
)
from tallyhouse.llm.columns import with_struct_fields

# Pre-tokenization pattern for the public byte-level vocabularies of about 50,000 tokens.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes of text per block. Merges are applied to all uncached words in a block at once.
CORPUS_BYTES = 4 << 20

NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    tokens: pa.Array
    """Token bytes indexed by id, or null for unused ids. The last id is always unused."""

    byte_ids: np.ndarray
    pairs: np.ndarray
    """Mergeable pairs as `left * len(tokens) + right`, sorted ascending with a trailing sentinel."""

    pair_ranks: np.ndarray
    pattern: str

    @classmethod
    def load(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> ByteBpe:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of_ranks(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    @classmethod
    def of_ranks(
        cls, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> ByteBpe:
        """Build the merge table. Two tokens can merge if their concatenation is also a token."""
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"the vocabulary lacks tokens for the single bytes {missing}"
            )
        tokens = [None] * (max(ranks.values()) + 2)
        merges = [(np.iinfo(np.int64).max, NO_MERGE)]
        for token, rank in ranks.items():
            tokens[rank] = token
            for i in range(1, len(token)):
                if token[:i] in ranks and token[i:] in ranks:
                    merges.append(
                        (ranks[token[:i]] * len(tokens) + ranks[token[i:]], rank)
                    )
        pairs, pair_ranks = np.array(sorted(merges)).T.copy()
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        return cls(
            pa.array(tokens, pa.binary()),
            byte_ids,
            pairs,
            np.int32(pair_ranks),
            pattern,
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an `ids` column of token ids. Null or empty text produces an empty array.

        Special tokens are not recognized and are encoded as ordinary text.
        """
        return docs.withColumn(
            "ids", apply_text_udf(self._encoder, "array<int>", CORPUS_BYTES)
        )

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode `ids` into a `decoded` column. Null gives empty bytes; unknown ids raise."""

        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(self._decoded, batches)

        return df.withColumn("decoded", F.arrow_udf(decode, "binary")("ids"))

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Encode and then decode in a single UDF, using one Python worker per task instead of two."""

        def make_round_trip() -> Callable[[pa.Array], pa.Array]:
            encode = self._encoder()
            return lambda texts: to_struct_array(
                ids=(ids := encode(texts)), decoded=self._decoded(ids)
            )

        return with_struct_fields(
            docs,
            apply_text_udf(
                make_round_trip, "ids array<int>, decoded binary", CORPUS_BYTES
            ),
        )

    def encode_words(self, words: pa.Array) -> RaggedArray:
        """Return the token ids of each word. Words must be non-empty binary values."""
        return _MergeState(self, words).run()

    def ranks_of(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or `NO_MERGE` if it cannot merge."""
        pairs = left * len(self.tokens) + right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.pair_ranks[indices], NO_MERGE
        )

    def _encoder(self) -> Callable[[pa.Array], pa.Array]:
        split = regex.compile(self.pattern).findall
        cache = WordCache(self.encode_words, 1 << 19)

        def encode(texts: pa.Array) -> pa.Array:
            words_per_text = [
                pa.array(split(text.as_py() or ""), pa.string()) for text in texts
            ]
            ids = cache(pa.concat_arrays(words_per_text).cast(pa.binary()))
            return ids.joined(
                lengths_to_offsets([len(words) for words in words_per_text])
            ).to_lists()

        return encode

    def _decoded(self, id_lists: pa.Array) -> pa.Array:
        token_bytes = RaggedArray.of_bytes(self.tokens)
        in_vocab = np.array(self.tokens.is_valid())
        texts = [pa.array([], pa.binary())]
        for block in chunk_by_size(RaggedArray.of_lists(id_lists).lengths, 1 << 16):
            ids, offsets = RaggedArray.of_lists(id_lists[block])
            if (
                not ((ids >= 0) & (ids < len(in_vocab))).all()
                or not in_vocab[ids].all()
            ):
                raise ValueError("some ids are not in the vocabulary")
            texts.append(token_bytes.take(ids).joined(offsets).to_binary())
        return pa.concat_arrays(texts)


class _MergeState:
    """Words as doubly linked lists of tokens, indexed by start byte and ending at a sentinel."""

    def __init__(self, bpe: ByteBpe, words: pa.Array) -> None:
        data, self.offsets = RaggedArray.of_bytes(words)
        self.bpe = bpe
        self.unused = len(bpe.tokens) - 1
        end = len(data)
        self.word = RaggedArray(data, self.offsets).row_numbers
        self.ids = np.append(bpe.byte_ids[data], self.unused)
        self.next, self.previous = np.arange(end + 1, dtype=np.int32) + np.int32(
            [[1], [-1]]
        )
        self.next[self.offsets - 1] = self.previous[self.offsets] = end

        # A word in the vocabulary becomes a single token, even if no merge sequence produces it.
        vocab_ids = pc.index_in(words, bpe.tokens).fill_null(-1).to_numpy()
        self.ids[:-1][vocab_ids[self.word] >= 0] = self.unused
        self.ids[self.offsets[:-1][vocab_ids >= 0]] = vocab_ids[vocab_ids >= 0]

        self.rank = np.full(end + 1, NO_MERGE, np.int32)
        self.index: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []
        self._post(np.arange(end, dtype=np.int32))

    def run(self) -> RaggedArray:
        while self.pending:
            rank = heapq.heappop(self.pending)
            positions = np.concatenate(self.index.pop(rank))
            positions = np.sort(positions[self.rank[positions] == rank])
            if len(positions):
                self._merge(self._due(positions[changes(positions)], rank), rank)
        starts = np.flatnonzero(self.ids != self.unused)
        return RaggedArray(
            self.ids[starts].astype(np.int32), np.searchsorted(starts, self.offsets)
        )

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs starting at `positions`. Older entries for them become stale."""
        ranks = self.rank[positions] = self.bpe.ranks_of(
            self.ids[positions], self.ids[self.next[positions]]
        )
        order = np.argsort(ranks)[: np.count_nonzero(ranks != NO_MERGE)]
        ranks, positions = ranks[order], positions[order]
        for run in runs(ranks):
            rank = int(ranks[run.start])
            if rank not in self.index:
                self.index[rank] = []
                heapq.heappush(self.pending, rank)
            self.index[rank].append(positions[run])

    def _due(self, candidates: np.ndarray, rank: int) -> np.ndarray:
        """Select the positions to merge now, matching sequential, leftmost-first BPE."""
        if changes(self.word[candidates]).all():
            return candidates

        # When pairs overlap, as in "aaaa", merge every other one.
        indices = np.arange(len(candidates))
        overlaps = np.concatenate(
            [[False], self.next[candidates[:-1]] == candidates[1:]]
        )
        positions = candidates[
            (indices - np.maximum.accumulate(indices * ~overlaps)) % 2 == 0
        ]

        # A merge can create a lower-rank pair that must merge first, so defer the rest of the word.
        successors = self.next[self.next[positions]]
        left = self.ids[self.previous[positions]]
        left[1:][successors[:-1] == positions[1:]] = rank
        new_ranks = np.minimum(
            self.bpe.ranks_of(left, rank), self.bpe.ranks_of(rank, self.ids[successors])
        )
        prior_blockers = np.cumsum(new_ranks < rank) - (new_ranks < rank)
        deferred = prior_blockers > np.maximum.accumulate(
            prior_blockers * changes(self.word[positions])
        )
        if deferred.any():
            self._post(candidates)
        return positions[~deferred]

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self.next[positions]
        self.ids[positions] = rank
        self.ids[right_positions], self.rank[right_positions] = self.unused, NO_MERGE
        successors = self.next[positions] = self.next[right_positions]
        self.previous[successors] = positions
        self._post(np.concatenate([positions, self.previous[positions]]))
