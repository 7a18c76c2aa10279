"""Harmonic bin packing of tokenized documents into training sequences.

A piece is in size class k if k pieces of its length fit in a sequence and k + 1 do not. A sequence
of class k holds exactly k pieces, so workers fill sequences by counting, with no search or shared
state (Lee and Lee, "A simple on-line bin-packing algorithm"). Unused space in a slot is wasted, so
documents are split further when they would leave too much of a slot empty.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator, Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.arrays import (
    BLOCK_BYTES,
    RaggedArray,
    WordCache,
    lengths_to_offsets,
    releasing_memory,
    split_words,
    split_batches_by_bytes,
    release_unused_memory,
)
from tallyhouse.operators.skew import HotKeys, estimate_size_bytes
from tallyhouse.runtime import new_scratch_path

CAPACITY = 2048

# A size class is hashed into buckets (lanes) of about this many pieces, each packed by one worker.
LANE_PIECES = 2048

# A task encodes each distinct word once, so small input partitions are coalesced up to this size.
TASK_BYTES = 96 << 20

# Number of uncached words encoded per tokenizer call.
WORDS_PER_CALL = 200


def pack_documents(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize, split and pack documents by running `cut_documents`, then `place_pieces`."""
    return place_pieces(cut_documents(docs, tokenizer_path, end_id, capacity), capacity)


def cut_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    end_id: int,
    capacity: int = CAPACITY,
    max_waste: float = 0.02,
) -> DataFrame:
    """Tokenize documents and split them into pieces, returning one row per piece.

    The only output columns are `doc_id`, `doc_tokens`, `start`, `length` and `ids`. `end_id` is
    appended to each document, so a null or empty text yields a single one-token piece. `ids` holds
    token ids as little-endian uint32 values. Every row is packed, including those with a null or
    duplicate id. The tokenizer, a `tokenizers` library file, must drop whitespace because each
    distinct word is encoded only once.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    _validate_wordwise_tokenizer(Tokenizer.from_str(tokenizer_json))

    @releasing_memory
    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        release_unused_memory()
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.encode_special_tokens = True
        cache = WordCache(lambda words: _encode_words(tokenizer, words))
        get_splits = lru_cache(4 * capacity)(
            lambda size: piece_lengths(size, capacity, max_waste)
        )

        def tokenize_and_split(block: pa.RecordBatch) -> pa.RecordBatch:
            words, offsets = split_words(block["text"])
            tokenized = cache(words).joined(offsets)
            ids = np.insert(tokenized.values, tokenized.offsets[1:], end_id).astype(
                "<u4"
            )
            sizes = tokenized.lengths + 1
            splits = [get_splits(size) for size in sizes.tolist()]
            rows = np.repeat(
                np.arange(len(splits)), [len(lengths) for lengths in splits]
            )
            pieces = RaggedArray(ids, lengths_to_offsets(np.concatenate(splits)))
            return pa.record_batch(
                {
                    "doc_id": block["doc_id"].take(rows),
                    "doc_tokens": sizes[rows],
                    "start": pieces.offsets[:-1] - lengths_to_offsets(sizes)[rows],
                    "length": pieces.lengths,
                    "ids": pieces.to_binary(),
                }
            )

        for block in split_batches_by_bytes(batches, limit=2 * BLOCK_BYTES):
            yield tokenize_and_split(block)
            release_unused_memory()

    schema = "doc_id bigint, doc_tokens bigint, start bigint, length bigint, ids binary"
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(
        max(estimate_size_bytes(docs) // TASK_BYTES, n_cores), np.iinfo(np.int32).max
    )
    return texts.coalesce(n_tasks).mapInArrow(process_partition, schema)


def piece_lengths(tokens: int, capacity: int, max_waste: float) -> list[int]:
    """Greedily split off full slots until the remainder wastes at most `max_waste` of its slot."""
    n_full, remainder = divmod(tokens, capacity)
    lengths = [capacity] * n_full
    while remainder:
        slots = capacity // remainder
        fills_slot = remainder >= (1 - max_waste) * (capacity // slots)
        lengths.append(remainder if fills_slot else capacity // (slots + 1))
        remainder -= lengths[-1]
    return lengths


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` in it. Sequence ids are not consecutive.

    Requires `doc_id`, `start` and `length` columns and passes other columns through. The partly
    filled final sequences of the size classes are merged where they fit. Pieces with a heavily
    skewed id, such as null, are distributed across lanes like any others.
    """
    spark = pieces.sparkSession
    path = new_scratch_path(pieces.sparkSession, "pieces")
    structs = pieces.drop("sequence_id", "offset").select(F.struct("*").alias("piece"))
    structs.write.parquet(path, compression="zstd")
    length = F.col("piece.length")
    staged = spark.read.schema(structs.schema).parquet(path)
    classified = staged.select(
        "piece",
        F.floor(F.try_divide(F.lit(capacity), length)).alias("slots"),
        F.xxhash64("piece.doc_id", "piece.start").alias("origin"),
        F.xxhash64("piece").alias("content"),
    )
    counts = dict(classified.groupBy("slots").count().collect())
    if any(slots is None or slots < 1 for slots in counts):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")

    # There are fewer than 2 * sqrt(capacity) size classes, so the plan is safe to broadcast.
    schema = "slots bigint, lanes bigint, full bigint, last_sequence bigint"
    size_classes = F.broadcast(
        spark.createDataFrame(_plan_size_classes(counts, capacity), schema)
    )
    sort_keys = [F.col("piece.doc_id"), F.col("piece.start"), length, F.col("content")]
    hot_keys = HotKeys.find(classified, ["origin"])
    lane = F.pmod(F.xxhash64(*hot_keys.join_columns), F.col("lanes"))
    bucketed = (
        hot_keys.spread(classified).join(size_classes, "slots").withColumn("lane", lane)
    )

    # Co-locate size classes that share their last sequence, so only one shuffle is needed.
    lane_id = F.col("lane") * (capacity + 1) + F.col("slots")
    bucketed = bucketed.withColumn(
        "worker", F.coalesce(-F.col("last_sequence") - 1, lane_id)
    )
    position = (
        F.row_number().over(Window.partitionBy("worker", "slots").orderBy(*sort_keys))
        - 1
    )
    numbered = bucketed.repartition("worker").withColumn("place", position)
    seq_index = F.floor(F.col("place") / F.col("slots"))
    lane_seq_id = F.shiftleft(lane_id, 24) + seq_index
    sequence_id = F.when(seq_index == F.col("full"), F.col("last_sequence")).otherwise(
        lane_seq_id
    )
    offset_window = Window.partitionBy("worker", "sequence_id").orderBy(
        "slots", "place"
    )
    return numbered.withColumn("sequence_id", sequence_id).select(
        "piece.*",
        "sequence_id",
        (F.sum(length).over(offset_window) - length).alias("offset"),
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int = 0, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per `sequence_id`, with its `n_tokens` and concatenated `ids`.

    A sequence is padded to the capacity unless its length is a power of two.
    """
    ordered_ids = F.sort_array(F.collect_list(F.struct("offset", "ids")))["ids"]
    token_ids = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    n_tokens = F.sum("length")
    pad_length = (
        F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = F.unhex(F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    sequences = pieces.repartition("sequence_id").groupBy("sequence_id")
    return sequences.agg(
        n_tokens.alias("n_tokens"), F.concat(token_ids, padding).alias("ids")
    )


def _plan_size_classes(counts: Mapping[int, int], capacity: int) -> pa.Table:
    """Plan each size class's lane count and, for single-lane classes, its last partial sequence.

    Pieces left over after the full sequences are merged using first-fit decreasing. A class with
    multiple lanes keeps one partly filled sequence per lane.
    """
    lanes = {slots: math.ceil(count / LANE_PIECES) for slots, count in counts.items()}
    leftover = {
        k: counts[k] % k * (capacity // k)
        for k in counts
        if lanes[k] == 1 and counts[k] % k
    }
    free, last_seq = [], {}
    for slots in sorted(leftover, key=lambda slots: (-leftover[slots], slots)):
        last_seq[slots] = next(
            (i for i, space in enumerate(free) if space >= leftover[slots]), len(free)
        )
        if last_seq[slots] == len(free):
            free.append(capacity)
        free[last_seq[slots]] -= leftover[slots]
    columns = {
        "slots": list(counts),
        "lanes": [lanes[slots] for slots in counts],
        "full": [
            counts[slots] // slots if slots in last_seq else None for slots in counts
        ],
        "last_sequence": [last_seq.get(slots) for slots in counts],
    }
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in columns.items()}
    )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> RaggedArray:
    """Encode words in space-separated batches and map tokens back to words by character offset."""
    words = words.cast(pa.string())
    word_starts = lengths_to_offsets(pc.utf8_length(words).to_numpy() + 1)
    strings = words.to_numpy(zero_copy_only=False)
    ids, token_starts = array("i"), array("q")
    for i in range(0, len(words), WORDS_PER_CALL):
        text, base_offset = " ".join(strings[i : i + WORDS_PER_CALL]), int(
            word_starts[i]
        )
        encoded = tokenizer.encode(text, add_special_tokens=False)
        ids.fromlist(encoded.ids)
        token_starts.fromlist([start + base_offset for start, _ in encoded.offsets])
    return RaggedArray(
        np.array(ids, np.int32),
        np.searchsorted(np.array(token_starts, np.int64), word_starts),
    )


def _validate_wordwise_tokenizer(tokenizer: Tokenizer) -> None:
    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    if encode(" one,\t two\n") != encode("one,") + encode("two"):
        raise ValueError(
            "the tokenizer must drop white space and encode each word by itself"
        )
