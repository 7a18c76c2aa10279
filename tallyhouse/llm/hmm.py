"""Score texts with a hidden Markov model (HMM) language model.

Each text is tokenized into ASCII-lowercased words followed by one end token. Each token is emitted
by one of a few hidden states. Baum-Welch training computes expected counts per partition and
aggregates them across the cluster; the scaled forward algorithm then gives the exact likelihood of
a whole text.

Every training word has its own expected count in each state. Add-one smoothing gives a pseudocount
to each word and to an out-of-vocabulary (OOV) symbol, so no state assigns a higher probability to
an unseen word than to a seen one.

The counts grow with the corpus, so they are kept in a DataFrame, sharded by word hash. Texts are
grouped into dictionary-encoded blocks, and a shard and a block exchange the counts of their shared
words as a single row. A shard's own row has a null `block`, and vice versa.

Only counts are shuffled between training iterations. Texts stay partitioned by block, and routes,
which map a block's words to their indices in a shard, stay partitioned by shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm.arrays import (
    BLOCK_BYTES,
    RaggedArray,
    chunk_by_size,
    lengths_to_offsets,
    concat_ranges,
    releasing_memory,
    runs,
    splitmix64,
    split_batches_by_bytes,
)
from tallyhouse.llm.columns import select_keyed_texts, row_key, join_results
from tallyhouse.runtime import settle, settle_by, get_shuffle_partitions

# A block exchanges each distinct word once per iteration, so larger blocks shuffle less for the
# same text. A block is flushed at this many tokens, or when its chunk dictionaries reach this size.
BLOCK_TOKENS = 5 << 20
BLOCK_WORD_BYTES = 16 << 20

# Training splits texts into sequences of at most this many tokens to bound task memory.
TRAINING_SEQUENCE_LENGTH = 512

# Tokens between rescalings. Even at 1e-30 per token, the product does not underflow a double.
SCALING_STEPS = 8

# Counts are accumulated state by state in chunks of this many tokens, which fit in the CPU cache.
CACHED_TOKENS = 2048

# Large inputs are processed in this many waves, so only one wave's shuffle data is on disk at once.
WAVES = 3

# Beyond this many tasks per core, the vocabulary is sharded further only if its size requires it.
TASKS_PER_CORE = 3

# Arrays are serialized as raw bytes, and words are space-delimited. `n` is each word's frequency,
# `places` holds its index in the shard, and `counts` holds its expected counts by state.
BLOCK_SCHEMA = (
    "keys binary, offsets binary, symbols binary, words binary, n binary, hashes binary,"
    " n_tokens bigint, n_words bigint"
)
REQUEST_SCHEMA = "shard int, block int, words binary, n binary"
LEXICON_SCHEMA = f"{REQUEST_SCHEMA}, places binary"
COUNT_MESSAGE_SCHEMA = "shard int, block int, counts binary, sums array<double>"
SHARD_SCHEMA = f"{COUNT_MESSAGE_SCHEMA}, places binary"
RESPONSE_SCHEMA = "shard int, block int, counts binary, n binary"
SCORE_SCHEMA = "doc_id bigint, version bigint, tokens bigint, known bigint, base double, model double"

Rows = Iterator[dict]


class HmmParameters(NamedTuple):
    """HMM probabilities or expected counts, with one column per state."""

    entry: np.ndarray
    """Initial states: row 0 for the start of a text, row 1 for a sequence that starts mid-text."""

    transition: np.ndarray
    emission: np.ndarray

    def log10_likelihood(self, sequences: RaggedArray) -> np.ndarray:
        """Return the exact log10 likelihood of each sequence, marginalized over all state paths."""
        order, batch_sizes = _sort_by_length_desc(sequences)
        starts = sequences.offsets[order]
        end_steps = set(sequences.lengths.tolist())
        predicted = self.entry[[0] * len(order)]
        ones = np.ones(len(self.transition))
        log_probs = np.zeros(len(order))
        for step, n_active in enumerate(batch_sizes.tolist(), 1):
            forward = self.emission.take(
                sequences.values[step - 1 :].take(starts[:n_active]), axis=0
            )
            forward *= predicted[:n_active]
            if step % SCALING_STEPS == 0 or step in end_steps:
                scale = forward @ ones
                forward /= scale[:, None]
                log_probs[:n_active] += np.log10(scale)
            predicted = forward.dot(self.transition)
        return log_probs[np.argsort(order)]

    def expected_counts(
        self, sequences: RaggedArray, is_continuation: np.ndarray
    ) -> HmmParameters:
        """Run the E-step: the scaled forward-backward algorithm, vectorized over sequences."""
        sums = HmmParameters(*(_aligned_zeros(*param.shape) for param in self))
        chunks = list(chunk_by_size(sequences.lengths, BLOCK_BYTES // 8))
        max_tokens = max(sequences.lengths[chunk].sum() for chunk in chunks)
        workspace = _aligned_zeros(2, max_tokens, len(self.transition))
        for chunk in chunks:
            batch = RaggedArray(
                sequences.values, sequences.offsets[chunk.start : chunk.stop + 1]
            )
            self._add_expected(batch, is_continuation[chunk], sums, workspace)
        return sums

    def _add_expected(
        self,
        sequences: RaggedArray,
        is_continuation: np.ndarray,
        sums: HmmParameters,
        workspace: np.ndarray,
    ) -> None:
        """Accumulate into `sums` in place, so cost scales with token count, not vocabulary size."""
        order, symbols, step_offsets = _pack_time_major(sequences)
        entry_rows = is_continuation[order].astype(int)
        ones = np.ones(len(self.transition))
        (emissions, occupancy), predicted = (
            workspace[:, : len(symbols)],
            self.entry[entry_rows],
        )
        for step, (start, end) in enumerate(pairwise(step_offsets), 1):
            predicted = predicted[: end - start]
            # "clip" avoids the default mode's buffered copy. Symbols are always in range.
            current = self.emission.take(
                symbols[start:end], 0, emissions[start:end], "clip"
            )
            if step % SCALING_STEPS == 0:
                current /= ((predicted * current) @ ones)[:, None]
            predicted = np.multiply(predicted, current, out=occupancy[start:end]).dot(
                self.transition
            )
        # Intermediate scale factors are arbitrary as long as each sequence's last step sums to one.
        last = np.take(step_offsets, sequences.lengths[order] - 1) + np.arange(
            len(order)
        )
        workspace[:, last] /= (occupancy[last] @ ones)[:, None]

        pair_sums = np.zeros_like(self.transition)
        next_step = emissions[:0]
        transition_t = self.transition.T.copy()
        for end, start in pairwise(reversed(step_offsets)):
            active = slice(start, start + len(next_step))
            backward = next_step.dot(transition_t)
            forward = occupancy[active]
            current = emissions[active]
            pair_sums += forward.T.dot(next_step)
            forward *= backward
            current *= backward
            next_step = emissions[start:end]
        np.add.at(sums.entry, entry_rows, occupancy[: len(order)])
        sums.transition[:] += pair_sums * self.transition
        _scatter_add_rows(sums.emission, symbols, occupancy)


class StateParameters(NamedTuple):
    """Model parameters whose size is independent of the corpus, with one column per state."""

    entry: np.ndarray
    transition: np.ndarray
    prior: np.ndarray
    """Each state's share of a word's pseudocount: the mean state distribution of distinct words."""

    mass: np.ndarray
    """The emission normalizer: total word counts per state, including pseudocounts."""

    @classmethod
    def of_shards(cls, shards: DataFrame, states: int, words: int) -> StateParameters:
        """Estimate the parameters by aggregating each shard's `sums` from `_build_shard_row`."""
        totals_df = shards.select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col"))
        sums = np.zeros((states + 4, states))
        for index, value in totals_df.collect():
            sums.flat[index] = value
        transitions = sums[:-2] + 0.1
        emission_totals = sums[-2]
        prior = sums[-1] + 0.1
        transitions = transitions / transitions.sum(axis=1, keepdims=True)
        prior = prior / prior.sum()
        return cls(
            transitions[:2],
            transitions[2:],
            prior,
            emission_totals + (words + 1) * prior,
        )

    def chain(self, counts: np.ndarray) -> HmmParameters:
        """Build HMM probabilities from per-word expected counts, which are zero for OOV words."""
        counts = counts.reshape(-1, len(self.prior))
        emission = np.add(counts, self.prior, out=_aligned_zeros(*counts.shape))
        emission /= self.mass
        return HmmParameters(self.entry, self.transition, emission)


@dataclass(frozen=True)
class HmmLanguageModel:
    """A trained HMM: state parameters plus the sharded vocabulary and its expected counts."""

    states: StateParameters
    vocabulary: DataFrame
    state_counts: DataFrame
    shards: int
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        states: int = 8,
        iterations: int = 6,
        shard_words: int = 1 << 19,
    ) -> HmmLanguageModel:
        """Train on every token of every row. Duplicate rows count each time, and ids are ignored.

        `shard_words` only affects partitioning: each shard gets requests for about that many words.
        """
        blocks = _Checkpoint(_encode_blocks(docs.select("text")))
        numbered = _NumberedBlocks.of_blocks(blocks.rows)
        spark = docs.sparkSession
        target_tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        shards = max(
            math.ceil(numbered.words / shard_words),
            min(target_tasks, get_shuffle_partitions(spark)),
        )
        block_words = numbered.blocks.select("block", "words", "hashes", "n")
        requests = _flat_map_rows(
            block_words, partial(_build_shard_requests, shards), REQUEST_SCHEMA
        )
        lexicon = settle(
            _shuffle_and_map_groups(
                "shard", [requests], _index_shard_vocabulary, LEXICON_SCHEMA, shards
            )
        )
        vocabulary = lexicon.where("block IS NULL").select("shard", "words", "n")
        symbols = numbered.blocks.select("block", "offsets", "symbols")
        texts = [
            _PartitionedRows(symbols.where(wave), "block", numbered.wave_blocks)
            for wave in numbered.waves
        ]
        blocks.release()
        # A shard's work per wave costs less than task startup, so divide the tasks among the waves.
        tasks = math.ceil(
            min(shards, get_shuffle_partitions(spark)) / len(numbered.waves)
        )
        routes_df = lexicon.where("block IS NOT NULL").select(
            "shard", "block", "places"
        )
        routes = _PartitionedRows(routes_df, "shard", tasks)

        spectrum = _flat_map_rows(
            vocabulary, _frequency_spectrum, "n bigint, words bigint"
        ).groupBy("n")
        spectrum = sorted(spectrum.agg(F.sum("words")).collect())
        n, words = np.array(spectrum, np.int64).reshape(-1, 2).T
        n_tokens = int(n @ words)
        vocab_size = int(words.sum())
        bands = (
            (n_tokens - np.cumsum(n * words) + n * words / 2) * states // n_tokens
        ).astype(int)

        initialize = partial(_initialize_counts, states, n, bands)
        counts = _Checkpoint(
            _map_local_groups("shard", lexicon, initialize, SHARD_SCHEMA)
        )
        model = StateParameters.of_shards(counts.rows, states, vocab_size)
        update_counts = partial(
            _aggregate_expected_counts, numbered.waves, texts, routes, vocabulary
        )
        for _ in range(iterations):
            previous = counts
            counts = update_counts(counts.rows, model)
            previous.release()
            model = StateParameters.of_shards(counts.rows, states, vocab_size)
        for checkpoint in (*texts, routes):
            checkpoint.release()
        return cls(
            model, vocabulary, _drop_routes(counts.rows), shards, n_tokens, vocab_size
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add `score`, the log10 probability of each whole text, plus token counts and a baseline.

        `n_tokens` includes the end token, and `n_known` counts the tokens seen in training.
        `base_score` is the log10 probability under an add-one unigram model. A null or empty text
        is scored as just the end token. Rows with null or duplicate ids are scored like any other.
        """
        key = {**row_key(), "doc_id": F.coalesce(row_key()["doc_id"], F.lit(0))}
        blocks = _Checkpoint(_encode_blocks(select_keyed_texts(docs, **key), *key))
        wave_scores = []
        lookup = partial(_lookup_counts, len(self.states.prior))
        score_block = partial(_score_block, self.states)
        numbered = _NumberedBlocks.of_blocks(blocks.rows)
        model_dfs = [self.vocabulary, self.state_counts]
        for wave in map(numbered.blocks.where, numbered.waves):
            block_words = wave.select("block", "words", "hashes", "n")
            requests = _flat_map_rows(
                block_words, partial(_build_shard_requests, self.shards), REQUEST_SCHEMA
            ).drop("n")
            responses = _shuffle_and_map_groups(
                "shard", [*model_dfs, requests], lookup, RESPONSE_SCHEMA, self.shards
            )
            texts = wave.select("block", "keys", "offsets", "symbols")
            scores = _shuffle_and_map_groups(
                "block",
                [texts, responses],
                score_block,
                SCORE_SCHEMA,
                numbered.wave_blocks,
            )
            wave_scores.append(settle(scores))
        blocks.release()
        all_scores = reduce(lambda acc, df: acc.union(df), wave_scores)
        log_normalizer = math.log10(self.train_tokens + self.distinct_tokens + 1)
        return join_results(
            docs,
            settle(all_scores.dropDuplicates(list(key))),
            key,
            lambda result: {
                "n_tokens": result["tokens"],
                "n_known": result["known"],
                "base_score": result["base"] - result["tokens"] * log_normalizer,
                "score": result["model"],
            },
        )


class _Checkpoint:
    """A DataFrame materialized to its own checkpoint, which can be deleted after use."""

    def __init__(
        self, rows: DataFrame, materialize: Callable[[DataFrame], DataFrame] = settle
    ) -> None:
        self.rows = materialize(rows)
        self._made = (
            self.rows._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get()
        )

    def release(self) -> None:
        """Delete only the checkpoint that this object created."""
        sc = self.rows.sparkSession.sparkContext
        path = sc._jvm.org.apache.hadoop.fs.Path(self._made)
        path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(path, True)


class _PartitionedRows(_Checkpoint):
    """A checkpoint partitioned once by `shard` or `block`, so cogroups do not reshuffle it."""

    def __init__(self, rows: DataFrame, key: str, tasks: int) -> None:
        # Use at least two partitions: Spark would reshuffle a single one for every cogroup.
        self._key = key
        self._tasks = max(min(tasks, get_shuffle_partitions(rows.sparkSession)), 2)
        super().__init__(rows, partial(settle_by, key=key, tasks=self._tasks))

    def meet(
        self, visitors: DataFrame, group_fn: Callable[[Rows, Rows], Rows], schema: str
    ) -> DataFrame:
        """Cogroup with `visitors`, sorted by shard and block, and apply `group_fn` to each key."""
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_cogroup(own: pa.Table, incoming: pa.Table) -> pa.Table:
            output_rows = group_fn(iter(own.to_pylist()), _iter_sorted_rows(incoming))
            result = pa.Table.from_batches(
                _to_record_batches(output_rows, arrow_schema), arrow_schema
            )
            pa.default_memory_pool().release_unused()
            return result

        incoming_groups = visitors.repartitionById(self._tasks, self._key).groupBy(
            self._key
        )
        return (
            self.rows.groupBy(self._key)
            .cogroup(incoming_groups)
            .applyInArrow(process_cogroup, schema)
        )


class _NumberedBlocks(NamedTuple):
    """Blocks with contiguous ids, so they are distributed evenly across waves and tasks."""

    blocks: DataFrame
    words: int
    """The number of words that the blocks exchange with shards per iteration."""

    wave_blocks: int
    waves: list[Column]
    """One filter per wave. Every block matches exactly one filter."""

    @classmethod
    def of_blocks(cls, blocks: DataFrame) -> _NumberedBlocks:
        """Build from per-task totals. A block's weight is its tokens in millions, rounded up."""
        weight = F.sum(F.ceil(F.col("n_tokens") / 1e6))
        totals = blocks.groupBy("task").agg(
            F.min("block"), F.count("*"), F.sum("n_words"), weight
        )
        tasks, min_ids, n_blocks, words, weight = (
            np.array(totals.collect(), np.int64).reshape(-1, 5).T
        )
        count_by_task, min_id_by_task = np.zeros(
            (2, tasks.max(initial=0) + 1), np.int64
        )
        count_by_task[tasks], min_id_by_task[tasks] = n_blocks, min_ids
        id_offsets = F.lit(lengths_to_offsets(count_by_task)[:-1] - min_id_by_task)
        blocks = blocks.withColumn(
            "block", (F.col("block") + id_offsets[F.col("task")]).cast("int")
        )

        n_waves = min(
            weight.sum() // (2 * get_shuffle_partitions(blocks.sparkSession)) + 1, WAVES
        )
        end = int(n_blocks.sum()) or 1
        size = math.ceil(end / n_waves)
        filters = [
            F.col("block").between(start, start + size - 1)
            for start in range(0, end, size)
        ]
        return cls(blocks, int(words.sum()), size, filters)


def _aggregate_expected_counts(
    waves: list[Column],
    texts: list[_PartitionedRows],
    routes: _PartitionedRows,
    vocabulary: DataFrame,
    counts: DataFrame,
    model: StateParameters,
) -> _Checkpoint:
    """Compute each shard's expected counts for the next iteration, summed over all waves.

    A shard's counts stay co-partitioned with its routes, so serving them needs no shuffle.
    """
    states, total = len(model.prior), None
    for wave, blocks in zip(waves, texts):
        wave_shards = counts.where(F.col("block").isNull() | wave)
        responses = _map_local_groups(
            "shard", wave_shards, partial(_serve_counts, states), COUNT_MESSAGE_SCHEMA
        )
        expected = blocks.meet(
            responses, partial(_expectation_step, model), COUNT_MESSAGE_SCHEMA
        )
        accumulated = (
            _drop_routes(total.rows) if total else vocabulary.select("shard", "n")
        )
        partials = accumulated.unionByName(expected, allowMissingColumns=True)
        previous = total
        total = _Checkpoint(
            routes.meet(partials, partial(_accumulate_counts, states), SHARD_SCHEMA)
        )
        if previous:
            previous.release()
    return total


def _drop_routes(shards: DataFrame) -> DataFrame:
    return shards.where("block IS NULL").select("shard", "counts", "sums")


def _encode_blocks(texts: DataFrame, *keys: str) -> DataFrame:
    """Encode texts and their bigint `keys` into blocks, with block-local word ids in hash order."""

    @releasing_memory
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_tokens, word_bytes = [], 0, 0
        for batch in split_batches_by_bytes(batches):
            chunks.append(_EncodedChunk.of_rows(batch, keys))
            n_tokens += len(chunks[-1].tokens)
            word_bytes += chunks[-1].tokens.dictionary.nbytes
            if n_tokens >= BLOCK_TOKENS or word_bytes >= BLOCK_WORD_BYTES:
                yield _build_block(chunks)
                chunks, n_tokens, word_bytes = [], 0, 0
        if chunks:
            yield _build_block(chunks)

    id_columns = {
        "task": F.spark_partition_id(),
        "block": F.monotonically_increasing_id(),
    }
    return texts.mapInArrow(encode, BLOCK_SCHEMA).withColumns(id_columns)


class _EncodedChunk(NamedTuple):
    """A chunk of texts small enough to be dictionary-encoded within the CPU cache."""

    keys: list[bytes]
    lengths: np.ndarray
    tokens: pa.DictionaryArray

    @classmethod
    def of_rows(cls, rows: pa.RecordBatch, keys: Iterable[str]) -> _EncodedChunk:
        """Tokenize and encode texts. An appended space yields an empty word as the end token."""
        texts = pc.binary_join_element_wise(
            rows["text"].cast(pa.string()).fill_null(""), "", " "
        )
        words = pc.ascii_split_whitespace(
            pc.ascii_lower(pc.ascii_ltrim_whitespace(texts))
        )
        return cls(
            [rows[key].to_numpy().tobytes() for key in keys],
            words.value_lengths().to_numpy(),
            words.flatten().view(pa.binary()).dictionary_encode(),
        )


def _build_block(parts: list[_EncodedChunk]) -> pa.RecordBatch:
    keys, lengths, tokens = zip(*parts)
    merged = pa.concat_arrays(
        [chunk.dictionary for chunk in tokens]
    ).dictionary_encode()
    hashes = _xxhash_words(merged.dictionary.to_numpy(zero_copy_only=False))
    order, word_ids = np.argsort(hashes), np.empty(len(hashes), np.uint32)
    word_ids[order] = np.arange(len(order))
    word_ids = word_ids.take(merged.indices)
    starts = lengths_to_offsets([len(chunk.dictionary) for chunk in tokens])
    symbols = np.concatenate(
        [word_ids[start:].take(chunk.indices) for start, chunk in zip(starts, tokens)]
    )
    row = {
        "keys": b"".join(map(b"".join, zip(*keys))),
        "offsets": lengths_to_offsets(np.concatenate(lengths)).tobytes(),
        # Group bytes by significance (byte stream split) so that the high bytes compress well.
        "symbols": symbols.view(np.uint8).reshape(-1, 4).T.copy().tobytes(),
        "words": _join_with_spaces(merged.dictionary.take(order)),
        "n": np.bincount(symbols).astype(np.uint32).tobytes(),
        "hashes": (hashes[order] >> 32).astype(np.uint32).tobytes(),
        "n_tokens": len(symbols),
        "n_words": len(order),
    }
    return pa.RecordBatch.from_pylist([row])


def _join_with_spaces(words: pa.Array) -> bytes:
    return pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b" ")[
        0
    ].as_py()


def _words(rows: list[dict]) -> pa.ListArray:
    return pc.split_pattern(pa.array([row["words"] for row in rows], pa.binary()), " ")


def _decode_sequences(block: dict) -> RaggedArray:
    symbols = np.column_stack(np.frombuffer(block["symbols"], np.uint8).reshape(4, -1))
    return RaggedArray(
        symbols.view(np.uint32).ravel(), np.frombuffer(block["offsets"], np.int64)
    )


def _xxhash_words(words: list[bytes] | np.ndarray) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _concat_buffers(rows: list[dict], column: str, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(row[column] for row in rows), dtype)


def _build_shard_requests(shards: int, block: dict) -> Rows:
    """Split a block's words by shard. Shards are hash ranges, so responses preserve word order."""
    words = block["words"]
    n = np.frombuffer(block["n"], np.uint32)
    starts = np.flatnonzero(np.frombuffer(b" " + words + b" ", np.uint8) == ord(" "))
    shard_ids = (
        np.frombuffer(block["hashes"], np.uint32).astype(np.int64) * shards >> 32
    )
    for span in runs(shard_ids):
        route = {"shard": int(shard_ids[span.start]), "block": block["block"]}
        request_words = words[starts[span.start] : starts[span.stop] - 1]
        yield route | {"words": request_words, "n": n[span].tobytes()}


def _index_shard_vocabulary(requests: Rows) -> Rows:
    """Yield each request's word indices (`places`), then the shard's words and corpus counts."""
    requests = list(requests)
    words = _words(requests)
    encoded = words.flatten().dictionary_encode()
    indices = RaggedArray(encoded.indices.to_numpy(), words.offsets.to_numpy())
    for row, row_indices in zip(requests, indices.rows()):
        yield {
            "shard": row["shard"],
            "block": row["block"],
            "places": row_indices.tobytes(),
        }
    n = np.bincount(indices.values, _concat_buffers(requests, "n", np.uint32)).astype(
        np.int64
    )
    yield {
        "shard": row["shard"],
        "words": _join_with_spaces(encoded.dictionary),
        "n": n.tobytes(),
    }


def _frequency_spectrum(shard: dict) -> Rows:
    """Count the words with each frequency `n`. Produces fewer than 2 * sqrt(tokens) rows."""
    spectrum = np.unique(np.frombuffer(shard["n"], np.int64), return_counts=True)
    return ({"n": n, "words": words} for n, words in zip(*spectrum))


def _initialize_counts(
    states: int, spectrum: np.ndarray, bands: np.ndarray, rows: Rows
) -> Rows:
    """Initialize counts, biasing each state towards its own frequency band to speed up training."""
    shard, *routes = rows
    n = np.frombuffer(shard["n"], np.int64)
    hashes = _xxhash_words(shard["words"].split(b" "))
    draws = splitmix64(hashes[:, None] + np.arange(states, dtype=np.uint64))
    noise = -np.log(((draws >> 32) + 0.5) * ((draws & 0xFFFFFFFF) + 0.5) / 2**64) / 2
    # Dampen the noise for rare words, which occur too seldom for training to correct it.
    weights = 1 + (noise - 1) * (n / (n + states))[:, None]
    weights[np.arange(len(n)), bands[np.searchsorted(spectrum, n)]] += states
    counts = weights * (n / weights.sum(axis=1))[:, None]
    yield _build_shard_row(shard["shard"], counts, np.zeros((states + 2) * states))
    yield from routes


def _build_shard_row(shard: int, counts: np.ndarray, transitions: np.ndarray) -> dict:
    """Build a row of counts, with `sums` of entries, transitions, tokens and distinct words."""
    n = counts @ np.ones(counts.shape[1])
    sums = np.concatenate(
        [transitions, np.ones(len(n)) @ counts, (1 / n.clip(0.5)) @ counts]
    )
    return {"shard": shard, "counts": counts.astype(np.float32).tobytes(), "sums": sums}


def _serve_counts(states: int, rows: Rows) -> Rows:
    counts = np.frombuffer(next(rows)["counts"], np.float32).reshape(-1, states)
    for row in rows:
        yield row | {
            "counts": counts.take(np.frombuffer(row["places"], np.int32), 0).tobytes()
        }


def _expectation_step(model: StateParameters, own: Rows, rows: Rows) -> Rows:
    """Yield a block's expected counts by shard. Only one shard gets entry and transition counts."""
    block, responses = next(own), list(rows)
    params = model.chain(_concat_buffers(responses, "counts", np.float32))
    texts = _decode_sequences(block)
    n_segments = -(-texts.lengths // TRAINING_SEQUENCE_LENGTH)
    segment_index = concat_ranges(0, n_segments)
    starts = (
        np.repeat(texts.offsets[:-1], n_segments)
        + segment_index * TRAINING_SEQUENCE_LENGTH
    )
    sequences = RaggedArray(texts.values, np.append(starts, len(texts.values)))
    sums = params.expected_counts(sequences, segment_index > 0)
    responses[len(texts.values) % len(responses)]["sums"] = np.append(
        sums.entry, sums.transition
    )
    counts = sums.emission.astype(np.float32).tobytes()
    offsets = lengths_to_offsets([len(row["counts"]) for row in responses])
    for row, (start, end) in zip(responses, pairwise(offsets)):
        yield row | {"counts": counts[start:end]}


def _accumulate_counts(states: int, routes: Rows, rows: Rows) -> Rows:
    """Add the blocks' partial counts to a shard's running totals from previous waves."""
    routes_by_block = {route["block"]: route for route in routes}
    shard = next(rows)
    transitions = np.zeros((states + 2) * states)
    if shard["counts"] is None:
        counts = np.zeros((len(np.frombuffer(shard["n"], np.int64)), states))
    else:
        counts = (
            np.frombuffer(shard["counts"], np.float32).reshape(-1, states).astype(float)
        )
        transitions += shard["sums"][: len(transitions)]
    for row in rows:
        block_counts = np.frombuffer(row["counts"], np.float32).reshape(-1, states)
        _scatter_add_rows(
            counts,
            np.frombuffer(routes_by_block[row["block"]]["places"], np.int32),
            block_counts,
        )
        transitions += row["sums"] or 0
    yield _build_shard_row(shard["shard"], counts, transitions)
    yield from routes_by_block.values()


def _lookup_counts(states: int, rows: Rows) -> Rows:
    """Look up corpus and expected counts for each request. OOV words map to a trailing zero row."""
    vocabulary = pa.array([], pa.binary())
    n = np.zeros(1, np.int64)
    counts = np.zeros((1, states), np.float32)
    for chunk in _chunk_rows_by_bytes(rows, 8 * BLOCK_BYTES):
        requests = []
        for row in chunk:
            if row["counts"] is not None:
                shard_counts = np.frombuffer(row["counts"], np.float32).reshape(
                    -1, states
                )
                counts = np.vstack([shard_counts, counts])
            elif row["block"] is None:
                vocabulary = _words([row]).flatten()
                n = np.append(np.frombuffer(row["n"], np.int64), n)
            else:
                requests.append(row)
        words = _words(requests)
        matches = pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
        for row, indices in zip(
            requests, RaggedArray(matches, words.offsets.to_numpy()).rows()
        ):
            route = {"shard": row["shard"], "block": row["block"]}
            yield route | {
                "n": n[indices].tobytes(),
                "counts": counts.take(indices, 0).tobytes(),
            }


def _score_block(model: StateParameters, rows: Rows) -> Rows:
    block, *responses = rows
    texts = _decode_sequences(block)
    n = _concat_buffers(responses, "n", np.int64)
    ids, versions = np.frombuffer(block["keys"], np.int64).reshape(2, -1)
    scores = {
        "doc_id": ids,
        "version": versions,
        "tokens": texts.lengths,
        "known": np.add.reduceat(np.sign(n)[texts.values], texts.offsets[:-1]),
        "base": np.add.reduceat(np.log10(n + 1)[texts.values], texts.offsets[:-1]),
        "model": model.chain(
            _concat_buffers(responses, "counts", np.float32)
        ).log10_likelihood(texts),
    }
    yield from pa.record_batch(scores).to_pylist()


def _shuffle_and_map_groups(
    key: str,
    dfs: list[DataFrame],
    group_fn: Callable[[Rows], Rows],
    schema: str,
    tasks: int,
) -> DataFrame:
    """Union `dfs`, repartition by `shard` or `block`, and stream each group through `group_fn`."""
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    tasks = min(tasks, get_shuffle_partitions(combined.sparkSession))
    return _map_local_groups(
        key, combined.repartitionById(tasks, key), group_fn, schema
    )


def _map_local_groups(
    key: str, rows: DataFrame, group_fn: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Stream each group through `group_fn`, with the shard's or block's own rows first.

    The input must already be partitioned by `key`.
    """

    def process_partition(rows: Rows) -> Rows:
        for _, group in groupby(rows, itemgetter(key)):
            yield from group_fn(group)

    return _map_partitions(
        rows.sortWithinPartitions(key, "shard", "block"), process_partition, schema
    )


def _flat_map_rows(
    table: DataFrame, row_fn: Callable[[dict], Rows], schema: str
) -> DataFrame:
    return _map_partitions(
        table, lambda rows: (output for row in rows for output in row_fn(row)), schema
    )


def _map_partitions(
    table: DataFrame, partition_fn: Callable[[Rows], Rows], schema: str
) -> DataFrame:
    """Apply `partition_fn` to each partition's rows. A single row may be several megabytes."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @releasing_memory
    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + 16] for batch in batches for i in range(0, len(batch), 16)
        )
        output_rows = partition_fn(row for chunk in chunks for row in chunk.to_pylist())
        yield from _to_record_batches(output_rows, arrow_schema)

    return table.mapInArrow(process_batches, schema)


def _iter_sorted_rows(messages: pa.Table) -> Rows:
    """Iterate over rows sorted by shard and block (nulls first), copying one row at a time."""
    order = np.lexsort([messages["block"].fill_null(-1), messages["shard"]])
    return (row for index in order for row in messages.slice(index, 1).to_pylist())


def _to_record_batches(rows: Rows, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist(chunk, schema)
        for chunk in _chunk_rows_by_bytes(rows, BLOCK_BYTES)
    )


def _chunk_rows_by_bytes(rows: Rows, limit: int) -> Iterator[list[dict]]:
    """Yield rows in chunks of about `limit` bytes."""
    chunk, size = [], 0
    for row in rows:
        chunk.append(row)
        size += sum(
            len(value) if isinstance(value, bytes) else 64 for value in row.values()
        )
        if size >= limit:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _aligned_zeros(*shape: int) -> np.ndarray:
    """Allocate cache-line-aligned zeros, so that a row of eight states fits in one cache line."""
    buffer = np.zeros(math.prod(shape) + 7)
    return buffer[-buffer.ctypes.data % 64 // 8 :][: math.prod(shape)].reshape(shape)


def _scatter_add_rows(table: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Add `rows` to `table` at the indices in `places`, which may contain duplicates.

    With an even column count, a complex view of the arrays adds two columns at once.
    """
    dtype = float if table.shape[1] % 2 else complex
    for start in range(0, len(places), CACHED_TOKENS):
        chunk = slice(start, start + CACHED_TOKENS)
        indices = np.asarray(places[chunk], np.intp)
        values = np.asarray(rows[chunk], float)
        for column, increments in zip(table.view(dtype).T, values.view(dtype).T):
            np.add.at(column, indices, increments)


def _sort_by_length_desc(sequences: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest-first sort order and the number of active sequences at each step."""
    order = np.argsort(-sequences.lengths, kind="stable")
    return order, len(order) - np.cumsum(np.bincount(sequences.lengths))[:-1]


def _pack_time_major(
    sequences: RaggedArray,
) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Return the longest-first sort order, the symbols in time-major order, and step offsets."""
    order, batch_sizes = _sort_by_length_desc(sequences)
    values = sequences.values
    starts = sequences.offsets[order]
    steps = [
        values[step:].take(starts[:n_active])
        for step, n_active in enumerate(batch_sizes.tolist())
    ]
    return (
        order,
        np.concatenate(steps, dtype=np.intp),
        lengths_to_offsets(batch_sizes).tolist(),
    )
