"""Exact substring deduplication across documents, using sharded suffix arrays.

A single suffix array over the whole corpus would have to be built on one machine, so the corpus is
partitioned into shards such that identical substrings are always compared:

1. Each window of `min_bytes` is keyed by an anchor: its minimizer, the smallest hash of its byte
   n-grams. Identical windows have the same anchor, and adjacent windows usually do too.
2. Anchors are counted across the corpus. Those found in only one document cannot be duplicates.
   Every other anchor is assigned an owner: the first page that contains it, in block order.
3. Consecutive windows with the same owner are shuffled to that owner's shard as one passage.
4. Each shard's suffixes are sorted, so identical windows become adjacent and can be grouped by
   longest common prefix (LCP). Occurrences outside the earliest document are marked for removal.
5. Hot anchors are salted across several shards. The earliest occurrences in each of those shards
   are then deduplicated across shards in a second pass.

Hashes are used only for partitioning. Every removal is based on an exact byte comparison.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.functions.values import named
from tallyhouse.llm.arrays import (
    RaggedArray,
    changes,
    lengths_to_offsets,
    runs,
    splitmix64,
    combine_chunks,
    to_struct_array,
    release_unused_memory,
    hash_words,
)
from tallyhouse.llm.columns import select_keyed_texts, row_key, join_results
from tallyhouse.llm.suffix_sorting import (
    MAX_PREFIX,
    allocate_spillable_array,
    block_slices,
    sorted_suffixes,
    open_spill_file,
)
from tallyhouse.runtime import settle, get_shuffle_partitions

NO_ANCHOR = -1
HASHING_BLOCK = 1 << 16

# Owners are pages of this size, which keeps passages short regardless of document length.
PAGE_BYTES = 2048

# Page numbers within a block wrap at this value. A collision only puts pages in the same shard.
PAGES = 1 << 15

SHARD_KEY = ["owner", "parts", "part"]

# Anchors and marks are small and numerous, so they are shuffled as arrays, one row per shuffle key.
# In an occurrence, the anchor is relative to its bucket and the page is relative to its block.
OCCURRENCE_SCHEMA = (
    "bucket bigint, block bigint, anchor array<int>, page array<smallint>, n array<int>"
)
ROUTE_SCHEMA = (
    "block bigint, anchor array<bigint>, owner array<bigint>, parts array<bigint>"
)
PASSAGE_SCHEMA = (
    "owner bigint, parts bigint, part bigint, "
    "block bigint, row bigint, doc_id bigint, start bigint, bytes binary"
)
SPAN_FIELDS = "row array<bigint>, start array<bigint>, length array<bigint>"
MARK_SCHEMA = f"bucket bigint, block array<bigint>, doc_id array<bigint>, {SPAN_FIELDS}, window array<binary>"
SPAN_SCHEMA = f"block bigint, {SPAN_FIELDS}"
RESULT_SCHEMA = (
    "text string, kept_bytes binary, removed array<struct<start: bigint, length: bigint>>, "
    "n_bytes bigint, n_removed bigint"
)


def drop_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = 8 << 20,
    sort_block: int = 1 << 20,
    documents_per_part: int = 256,
) -> DataFrame:
    """Remove substrings of at least `min_bytes` that also occur under a smaller `doc_id`.

    Matching uses the UTF-8 bytes of the original texts, before any removal. Adds `n_bytes`,
    `n_removed`, the merged `removed` spans and `kept_bytes`. `text` is replaced with the kept
    bytes, excluding any partial characters left at span boundaries.

    Null text is treated as empty. Duplicates within a document are kept, including across rows
    that share an id. Rows with a null id are excluded from matching.

    The remaining arguments only tune execution: documents are processed in blocks of `block_bytes`,
    the sorter holds a small multiple of `sort_block` suffixes in memory, and anchors found in more
    than `documents_per_part` documents are salted across shards.
    """
    if not 8 <= min_bytes <= MAX_PREFIX:
        raise ValueError(f"min_bytes must be from 8 to {MAX_PREFIX}, not {min_bytes}")
    total_bytes, max_duplicate_bytes = _measure_text_bytes(docs)
    num_blocks = max(
        total_bytes // block_bytes, get_shuffle_partitions(docs.sparkSession)
    )
    job = _PassageDedupJob(
        min_bytes, num_blocks, total_bytes, sort_block, documents_per_part
    )
    if max_duplicate_bytes <= block_bytes:
        return _deduplicate_in_blocks(docs, job)

    # Rows with the same id and text would overflow their block, so process one copy and join back.
    key = F.struct(*(value.alias(name) for name, value in row_key().items()))
    distinct_docs = settle(
        docs.select("doc_id", "text", key.alias("key")).dropDuplicates(["key"])
    )
    return join_results(
        docs,
        settle(_deduplicate_in_blocks(distinct_docs, job)),
        {"key": key},
        lambda result: {
            name: result[name] for name in StructType.fromDDL(RESULT_SCHEMA).names
        },
    )


def _measure_text_bytes(docs: DataFrame) -> tuple[int, int]:
    """Return the total bytes of distinct rows and the most bytes added by one row's duplicates."""
    sized_texts = select_keyed_texts(docs).withColumn(
        "size", F.octet_length("text") + 32
    )
    row_counts = sized_texts.groupBy(*row_key(), "size").count()
    total_bytes, max_duplicate_bytes = row_counts.agg(
        F.sum("size"), F.max(F.col("size") * (F.col("count") - 1))
    ).first()
    return total_bytes or 1, max_duplicate_bytes or 0


def _deduplicate_in_blocks(docs: DataFrame, job: _PassageDedupJob) -> DataFrame:
    """Hash-partition the documents into blocks and run the deduplication steps."""
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    passthrough_columns = [name for name in docs.columns if name.lower() != "text"]
    texts = select_keyed_texts(docs, others=F.struct(*map(named, passthrough_columns)))

    # Shuffle the text once. All three steps that read it reuse the same exchange.
    block = F.pmod(F.xxhash64("doc_id", "version"), F.lit(job.blocks))
    partitioned = texts.withColumn("block", block).repartition(num_partitions, "block")

    def group_by_block() -> GroupedData:
        return partitioned.toDF(*partitioned.columns).groupBy("block")

    occurrences = group_by_block().applyInArrow(
        lambda rows: _run_and_release_memory(job.sightings, rows), OCCURRENCE_SCHEMA
    )
    buckets = occurrences.groupBy("bucket")
    routes = buckets.applyInArrow(
        lambda group: _run_and_release_memory(job.routes, group), ROUTE_SCHEMA
    )
    blocks_with_routes = group_by_block().cogroup(routes.groupBy("block"))
    passages = blocks_with_routes.applyInArrow(
        lambda left, right: _run_and_release_memory(job.passages, left, right),
        PASSAGE_SCHEMA,
    )
    shards = passages.repartition(num_partitions, *SHARD_KEY).sortWithinPartitions(
        *SHARD_KEY
    )
    marks = shards.mapInArrow(lambda batches: job.marks(batches), MARK_SCHEMA).groupBy(
        "bucket"
    )
    spans = marks.applyInArrow(
        lambda group: _run_and_release_memory(job.spans, group), SPAN_SCHEMA
    ).groupBy("block")

    result_schema = StructType.fromDDL(RESULT_SCHEMA)
    schema = StructType([texts.schema["others"], *result_schema])
    arrow_schema = to_arrow_schema(schema)
    blocks_with_spans = group_by_block().cogroup(spans)
    deduplicated = blocks_with_spans.applyInArrow(
        lambda left, right: _run_and_release_memory(_remove_spans, left, right).cast(
            arrow_schema
        ),
        schema,
    )
    columns = {name.lower(): F.col("others")[name].alias(name) for name in docs.columns}
    return deduplicated.select(
        *(columns | {name: F.col(name) for name in result_schema.names}).values()
    )


def _run_and_release_memory(
    step: Callable[..., pa.Table], *groups: pa.Table
) -> pa.Table:
    """Run a step and release its working memory, since the worker is reused for other steps."""
    result = step(*groups)
    release_unused_memory()
    return result


@dataclass(frozen=True)
class _PassageDedupJob:
    """Executor-side deduplication steps. Each holds at most one block of text or anchors."""

    min_bytes: int
    blocks: int
    total_bytes: int
    sort_block: int
    documents_per_part: int

    @property
    def bucket_width(self) -> int:
        """The hash range of a bucket, sized for an anchor collision rate of about 0.1%."""
        return min(128 * math.ceil(self.total_bytes / self.blocks), 1 << 31)

    def sightings(self, rows: pa.Table) -> pa.Table:
        """Return a block's distinct anchors, each with its first page and row count."""
        rows, texts, doc_ids = _read_block(rows)
        starts, anchors = self._segments(texts)
        row_indices = np.repeat(
            np.arange(len(doc_ids)), np.diff(np.searchsorted(starts, texts.offsets))
        )
        order = np.argsort(anchors)[np.count_nonzero(anchors == NO_ANCHOR) :]
        anchors = anchors[order]
        anchor_doc_ids = doc_ids[row_indices[order]]
        group_starts = np.flatnonzero(changes(anchors))
        # Counting doc_id changes gives 1 if and only if all occurrences are in one document.
        counts = np.add.reduceat(
            changes(anchors, anchor_doc_ids), group_starts, dtype=np.int32
        )
        first_pages = lengths_to_offsets(texts.lengths // PAGE_BYTES + 1)
        pages = (
            first_pages[row_indices]
            + (starts - texts.offsets[row_indices]) // PAGE_BYTES
        )
        pages = (np.minimum.reduceat(pages[order], group_starts) % PAGES).astype(
            np.int16
        )
        buckets, anchors = np.divmod(anchors[group_starts], self.bucket_width)
        table = _collect_lists_by_key(
            "bucket", buckets, anchor=anchors.astype(np.int32), page=pages, n=counts
        )
        return table.add_column(1, "block", pa.repeat(rows["block"][0], len(table)))

    def routes(self, occurrences: pa.Table) -> pa.Table:
        """Return, per block, the owner and split count of anchors found in multiple documents."""
        local_anchors, pages, counts = (
            RaggedArray.of_lists(occurrences[name]) for name in ("anchor", "page", "n")
        )
        order = np.argsort(local_anchors.values)
        anchors = (
            occurrences["bucket"].to_numpy()[0] * self.bucket_width
            + local_anchors.values[order]
        )
        blocks = occurrences["block"].to_numpy()[local_anchors.row_numbers[order]]
        is_group_start = changes(anchors)
        group_starts = np.flatnonzero(is_group_start)
        group_ids = np.cumsum(is_group_start) - 1
        owners = np.minimum.reduceat(
            blocks * PAGES + pages.values[order], group_starts
        )[group_ids]
        counts = np.add.reduceat(counts.values[order], group_starts, dtype=np.int64)[
            group_ids
        ]
        shared = np.flatnonzero(counts > 1)
        shared = shared[np.argsort(blocks[shared])]
        # Round up to a power of 4 so a passage's anchors share a split count and it stays intact.
        exponents = np.ceil(
            np.log2(np.maximum(counts[shared] / self.documents_per_part, 1)) / 2
        )
        split_counts = np.minimum(4**exponents, self.blocks).astype(np.int64)
        columns = {
            "anchor": anchors[shared],
            "owner": owners[shared],
            "parts": split_counts,
        }
        return _collect_lists_by_key("block", blocks[shared], **columns)

    def passages(self, rows: pa.Table, routes: pa.Table) -> pa.Table:
        """Merge a block's consecutive windows with the same shard key into passages."""
        rows, texts, doc_ids = _read_block(rows)
        segment_starts, anchors = self._segments(texts)
        shared_anchors, owners, split_counts = _flatten_list_columns(
            routes, "anchor", "owner", "parts"
        )
        route_indices = (
            pc.index_in(anchors, pa.array(shared_anchors)).fill_null(-1).to_numpy()
        )
        owners = np.append(owners, 0)[route_indices]
        split_counts = np.append(split_counts, 0)[route_indices]
        run_starts = np.flatnonzero(changes(owners, split_counts))
        window_counts = np.diff(segment_starts[run_starts], append=len(texts.values))
        run_starts, window_counts = (
            run_starts[split_counts[run_starts] > 0],
            window_counts[split_counts[run_starts] > 0],
        )
        starts = segment_starts[run_starts]
        sizes = window_counts + self.min_bytes - 1
        row_indices = np.searchsorted(texts.offsets, starts, "right") - 1
        block = rows["block"].to_numpy()[row_indices]
        return pa.table(
            {
                "owner": owners[run_starts],
                "parts": split_counts[run_starts],
                "part": block % split_counts[run_starts],
                "block": block,
                "row": row_indices,
                "doc_id": doc_ids[row_indices],
                "start": starts - texts.offsets[row_indices],
                "bytes": _extract_byte_slices(texts.values, starts, sizes),
            }
        )

    def marks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Spill sorted passages to disk one shard at a time and mark the duplicates in each."""
        for _, shard_batches in groupby(
            self._numbered(batches), key=lambda item: item[0]
        ):
            with open_spill_file() as file:
                metadata_batches = []
                for _, passages in shard_batches:
                    text = RaggedArray.of_bytes(passages["bytes"])
                    file.write(text.values.data)
                    metadata = passages.drop_columns("bytes").append_column(
                        "size", text.lengths
                    )
                    metadata_batches.append(pa.concat_batches([metadata]))
                file.flush()
                shard = np.memmap(file, np.uint8, "r").view(np.ndarray)
                yield from self._shard_marks(shard, pa.concat_batches(metadata_batches))
            release_unused_memory()

    def spans(self, marks: pa.Table) -> pa.Table:
        """Return the spans to remove: duplicates confirmed within a shard or found across shards."""
        doc_ids, blocks = _flatten_list_columns(marks, "doc_id", "block")
        window_ids = (
            combine_chunks(marks["window"]).flatten().dictionary_encode().indices
        )
        window_ids = window_ids.fill_null(-1).to_numpy()
        min_doc_ids = np.full(len(doc_ids), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        duplicates = np.flatnonzero(
            (window_ids < 0) | (doc_ids > min_doc_ids[window_ids])
        )
        duplicates = duplicates[np.argsort(blocks[duplicates])]
        row, start, length = (
            column[duplicates]
            for column in _flatten_list_columns(marks, "row", "start", "length")
        )
        return _collect_lists_by_key(
            "block", blocks[duplicates], row=row, start=start, length=length
        )

    def _numbered(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[int, pa.RecordBatch]]:
        """Assign shard ids to passages. A full shard is closed at the next shard key boundary."""
        shard_id, shard_bytes, current_key = 0, 0, None
        for batch in batches:
            keys = [batch[name].to_numpy() for name in SHARD_KEY]
            offsets = RaggedArray.of_bytes(batch["bytes"]).offsets
            start = 0
            for rows in runs(*keys):
                key = [column[rows.start] for column in keys]
                if key != current_key and shard_bytes >= 2 * self.sort_block:
                    yield shard_id, batch[start : rows.start]
                    shard_id = shard_id + 1
                    shard_bytes = 0
                    start = rows.start
                current_key = key
                shard_bytes = shard_bytes + offsets[rows.stop] - offsets[rows.start]
            yield shard_id, batch[start:]

    def _shard_marks(
        self, text: np.ndarray, metadata: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        """Yield confirmed duplicate spans, plus the earliest `window`s of salted anchors."""
        offsets = lengths_to_offsets(metadata["size"].to_numpy())
        chunks = block_slices(len(text), self.sort_block)
        doc_ranks = np.unique(metadata["doc_id"].to_numpy(), return_inverse=True)[1]
        is_salted = metadata["parts"].to_numpy() > 1
        starts = metadata["start"].to_numpy()

        def get_passage_indices(chunk: slice) -> np.ndarray:
            return np.repeat(
                np.arange(len(metadata)), np.diff(offsets.clip(chunk.start, chunk.stop))
            )

        def build_marks(
            shard_positions: np.ndarray, lengths: np.ndarray, windows: pa.Array
        ) -> list[pa.RecordBatch]:
            # Buckets must not depend on passage order, which can change when a task is retried.
            passage_indices = np.searchsorted(offsets, shard_positions, "right") - 1
            if windows.null_count:
                buckets = metadata["block"].to_numpy()[passage_indices]
            else:
                buckets = (hash_words(windows) % self.blocks).view(np.int64)
            columns = {
                name: metadata[name].take(passage_indices)
                for name in ("block", "doc_id", "row")
            }
            start = starts[passage_indices] + shard_positions - offsets[passage_indices]
            columns |= {"start": start, "length": lengths, "window": windows}
            order = np.argsort(buckets)
            sorted_columns = {
                name: values.take(order) for name, values in columns.items()
            }
            return _collect_lists_by_key(
                "bucket", buckets[order], **sorted_columns
            ).to_batches()

        # Earlier documents have higher priority. Positions that do not start a full window get 0.
        dtype = np.min_scalar_type(len(text))
        priority, window_ids, max_priority = (
            allocate_spillable_array(len(text), dtype, self.sort_block)
            for _ in range(3)
        )
        for chunk in chunks:
            passage_indices = get_passage_indices(chunk)
            is_full_window = (
                np.arange(chunk.start, chunk.stop) + self.min_bytes
                <= offsets[1:][passage_indices]
            )
            priority[chunk] = (len(metadata) - doc_ranks)[
                passage_indices
            ] * is_full_window
        batch_window_ids = [-1]
        for positions, lcp in sorted_suffixes(text, self.min_bytes, self.sort_block):
            window_ids[positions] = batch_window_ids = batch_window_ids[-1] + np.cumsum(
                lcp < self.min_bytes
            )
            np.maximum.at(max_priority, batch_window_ids, priority[positions])

        for chunk in chunks:
            is_full_window = priority[chunk] > 0
            is_duplicate = priority[chunk] < max_priority[window_ids[chunk]]
            boundaries = np.flatnonzero(
                np.diff(is_full_window & is_duplicate, prepend=False, append=False)
            )
            lengths = boundaries[1::2] - boundaries[::2] + self.min_bytes - 1
            yield from build_marks(
                boundaries[::2] + chunk.start,
                lengths,
                pa.nulls(len(lengths), pa.binary()),
            )
            candidate_starts = (
                np.flatnonzero(
                    is_full_window
                    & ~is_duplicate
                    & is_salted[get_passage_indices(chunk)]
                )
                + chunk.start
            )
            lengths = np.full(len(candidate_starts), self.min_bytes)
            yield from build_marks(
                candidate_starts,
                lengths,
                _extract_byte_slices(text, candidate_starts, lengths),
            )

    def _segments(self, texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and anchor of each run of windows that share an anchor."""
        window_counts = np.maximum(texts.lengths - self.min_bytes + 1, 0)
        run_lengths = np.column_stack(
            [window_counts, texts.lengths - window_counts]
        ).ravel()
        is_full_window = np.repeat(
            np.tile([True, False], len(window_counts)), run_lengths
        )
        data = np.concatenate([texts.values, np.zeros(self.min_bytes, np.uint8)])
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.int64)]
        for chunk in block_slices(len(is_full_window), HASHING_BLOCK):
            minimizers = _minimizer_hashes(
                data[chunk.start : chunk.stop + self.min_bytes - 1], self.min_bytes
            )
            run_starts = np.flatnonzero(changes(minimizers, is_full_window[chunk]))
            anchor_ids = (
                splitmix64(minimizers[run_starts]) % (self.blocks * self.bucket_width)
            ).view(np.int64)
            starts.append(run_starts + chunk.start)
            anchors.append(
                np.where(is_full_window[chunk][run_starts], anchor_ids, NO_ANCHOR)
            )
        return np.concatenate(starts), np.concatenate(anchors)


def _minimizer_hashes(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return each window's minimum byte n-gram hash, where n is about half the window size."""
    ngram_size = max(9 * window_size // 16, 8)
    uint64_hashes = np.ndarray(len(data) - 7, "<u8", data, strides=(1,)) * np.uint64(
        0xBF58476D1CE4E5B9
    )
    uint64_hashes ^= uint64_hashes >> 32
    hashes = np.zeros(len(data) - ngram_size + 1, np.uint64)
    for start in [*range(0, ngram_size - 8, 8), ngram_size - 8]:
        hashes += uint64_hashes[start : start + len(hashes)]
        hashes *= np.uint64(0x94D049BB133111EB)
    covered = 1
    ngrams_per_window = window_size - ngram_size + 1
    while step := min(covered, ngrams_per_window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


def _read_block(rows: pa.Table) -> tuple[pa.Table, RaggedArray, np.ndarray]:
    """Return a block's sorted rows, text bytes and ids. Rows with a null id contribute no bytes."""
    rows = _sort_by_row_key(rows)
    texts = pc.if_else(rows["doc_id"].is_valid(), rows["text"], "")
    return rows, RaggedArray.of_bytes(texts), rows["doc_id"].fill_null(0).to_numpy()


def _sort_by_row_key(rows: pa.Table) -> pa.Table:
    return rows.sort_by([("doc_id", "ascending"), ("version", "ascending")])


def _collect_lists_by_key(
    name: str, keys: np.ndarray, **columns: np.ndarray | pa.Array
) -> pa.Table:
    """Return one row per run of equal keys, collecting each column's values into a list."""
    offsets = np.append(np.flatnonzero(changes(keys)), len(keys))
    lists = {
        column: RaggedArray(values, offsets).to_lists()
        for column, values in columns.items()
    }
    return pa.table({name: keys[offsets[:-1]], **lists})


def _flatten_list_columns(table: pa.Table, *names: str) -> list[np.ndarray]:
    return [RaggedArray.of_lists(table[name]).values for name in names]


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    bounds = zip(starts.tolist(), (starts + sizes).tolist())
    return pa.array([data[start:end].tobytes() for start, end in bounds], pa.binary())


def _remove_spans(rows: pa.Table, spans: pa.Table) -> pa.Table:
    """Merge overlapping spans for each row in a block and remove them from its text."""
    rows = _sort_by_row_key(rows)
    spans = np.array(_flatten_list_columns(spans, "length", "start", "row"))
    texts = RaggedArray.of_bytes(rows["text"])
    lengths, starts, row_indices = spans[:, np.lexsort(spans)]
    shift = texts.offsets[row_indices] + row_indices
    ends = np.maximum.accumulate(shift + starts + lengths)
    is_new_span = shift + starts > np.concatenate([[-1], ends])[:-1]
    row_indices = row_indices[is_new_span]
    starts = starts[is_new_span]
    ends = (ends - shift)[np.roll(is_new_span, -1)]
    offsets = np.searchsorted(row_indices, np.arange(len(rows) + 1))

    kept_bytes, decoded_texts = [], []
    for text, boundaries in zip(
        texts.rows(),
        RaggedArray(np.column_stack([starts, ends]).ravel(), 2 * offsets).rows(),
    ):
        parts = [part.tobytes() for part in np.split(text, boundaries)[::2]]
        kept_bytes.append(b"".join(parts))
        decoded_texts.append("".join(part.decode(errors="ignore") for part in parts))
    kept_bytes = pa.array(kept_bytes, pa.binary())
    return pa.table(
        {
            "others": rows["others"],
            "text": pa.array(decoded_texts, pa.string()),
            "kept_bytes": kept_bytes,
            "removed": RaggedArray(
                to_struct_array(start=starts, length=ends - starts), offsets
            ).to_lists(),
            "n_bytes": texts.lengths,
            "n_removed": texts.lengths - RaggedArray.of_bytes(kept_bytes).lengths,
        }
    )
