"""Test byte-pair encoding and sequence packing against reference tokenizer libraries."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate, product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyhouse.llm import packing
from tallyhouse.llm.byte_bpe import ByteBpe
from tallyhouse.llm.packing import (
    assemble_sequences,
    pack_documents,
    piece_lengths,
    place_pieces,
)
from tallyhouse.llm.reports import (
    BYTE_VOCABULARY,
    WORD_TOKENIZER,
    resolve_tokenizer_path,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import DOCS_SCHEMA, EDGE_CASE_TEXTS, generate_text


def make_reference_encoder(bpe: ByteBpe):
    ranks = {
        token: rank
        for rank, token in enumerate(bpe.tokens.to_pylist())
        if token is not None
    }
    encoding = tiktoken.Encoding(
        "t", pat_str=bpe.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def make_word_encoder():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(WORD_TOKENIZER)))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def get_validated_sequence_lengths(pieces, capacity) -> list[int]:
    """Return each sequence's length, asserting that it is contiguous and within capacity."""
    spans_by_sequence = defaultdict(list)
    for piece in pieces:
        spans_by_sequence[piece.sequence_id].append((piece.offset, piece.length))
    sequence_lengths = []
    for spans in spans_by_sequence.values():
        offsets, lengths = zip(*sorted(spans))
        assert list(offsets) == [0, *accumulate(lengths)][:-1]
        sequence_lengths.append(sum(lengths))
    assert max(sequence_lengths) <= capacity
    return sequence_lengths


def test_encoding_matches_tiktoken_and_round_trips(frame):
    bpe = ByteBpe.load(resolve_tokenizer_path(BYTE_VOCABULARY))
    rng = Random(0)
    random_texts = [
        "".join(chr(rng.randrange(0x530)) for _ in range(300)) for _ in range(20)
    ]
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *random_texts,
                generate_text(0, 3000),
                "=" * 20_001 + "   x  \n\n y",
            ]
        )
    )
    encode = make_reference_encoder(bpe)
    expected = [
        (doc_id, text, encode(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_rows_equal(bpe.decode(bpe.encode(frame(DOCS_SCHEMA, rows))), expected)
    assert_rows_equal(bpe.round_trip(frame(DOCS_SCHEMA, rows)), expected)


@pytest.mark.parametrize("seed", range(12))
def test_merges_match_tiktoken_when_longer_tokens_rank_before_their_parts(seed):
    rng = Random(seed)
    multibyte_tokens = [
        bytes(token) for size in (2, 3, 4, 5) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(multibyte_tokens, 40)
    bpe = ByteBpe.of_ranks({token: rank for rank, token in enumerate(tokens)})
    words = ["".join(rng.choices("aab", k=rng.randint(1, 40))) for _ in range(300)]
    token_ids = bpe.encode_words(pa.array(words, pa.binary()))
    assert token_ids.to_lists().to_pylist() == list(
        map(make_reference_encoder(bpe), words)
    )


def test_decode_rejects_unknown_token_ids(frame):
    bpe = ByteBpe.of_ranks({bytes([byte]): byte for byte in range(256)})
    assert_rows_equal(bpe.decode(frame("ids array<int>", [(None,)])), [(None, b"")])
    with pytest.raises(PythonException, match="not in the vocabulary"):
        bpe.decode(frame("ids array<int>", [([256],)])).collect()


def test_piece_lengths_follow_slot_sizes():
    assert piece_lengths(2048 * 2 + 2040, 2048, 0.02) == [2048, 2048, 2040]
    assert piece_lengths(1700, 2048, 0.02) == [1024, 676]
    assert all(sum(piece_lengths(size, 2048, 0.02)) == size for size in range(1, 4100))


@pytest.mark.parametrize("lane_pieces, fill", [(16_384, 0.96), (40, 0.9)])
def test_packs_each_token_once_and_meets_fill_ratio(
    frame, monkeypatch, lane_pieces, fill
):
    monkeypatch.setattr(packing, "LANE_PIECES", lane_pieces)
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(250))])
    )
    packed_df = pack_documents(
        frame(DOCS_SCHEMA, rows),
        resolve_tokenizer_path(WORD_TOKENIZER),
        1,
        capacity=256,
    )
    pieces = packed_df.orderBy("start").collect()
    tokens_by_doc = defaultdict(list)
    encode = make_word_encoder()
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {doc_id: encode(text) for doc_id, text in rows}
    assert all(piece.doc_tokens == len(tokens_by_doc[piece.doc_id]) for piece in pieces)
    assert np.mean(get_validated_sequence_lengths(pieces, 256)) > fill * 256


def test_size_class_determines_pieces_per_sequence(frame):
    rows = [(n, 0, 30 + n % 4) for n in range(7)] + [(n, 0, 45) for n in range(7, 12)]
    packed_df = place_pieces(
        frame("doc_id int, start int, length int", rows), capacity=100
    )
    counts_df = packed_df.groupBy("sequence_id").count().select("count")
    assert_rows_equal(counts_df, [(3,), (3,), (2,), (2,), (2,)])


def test_pieces_with_same_doc_id_do_not_skew_partitions(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(packing, "LANE_PIECES", 100)
    columns = ["CAST(NULL AS bigint) AS doc_id", "0 AS start", "25 AS length", "id"]
    packed_df = place_pieces(spark.range(4000).selectExpr(*columns), capacity=100)
    pieces = packed_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert sorted(piece.id for piece in pieces) == list(range(4000))
    assert max(Counter(piece.task for piece in pieces).values()) < 2000
    assert np.mean(get_validated_sequence_lengths(pieces, 100)) > 98


def test_packs_edge_case_rows_and_pads_sequences(frame):
    rows = [(None, None, 7), (1, "", 7), (1, "", 7)]
    docs = frame(f"{DOCS_SCHEMA}, offset int", rows)
    path = resolve_tokenizer_path(WORD_TOKENIZER)
    for df, expected_ids in (
        (docs, [1, 1, 1, 9, 9, 9, 9, 9]),
        (docs.filter("doc_id = 1"), [1, 1]),
    ):
        (sequence,) = assemble_sequences(pack_documents(df, path, 1, 8), 9, 8).collect()
        assert np.frombuffer(sequence.ids, "<u4").tolist() == expected_ids
    assert pack_documents(docs.limit(0), path, 1).count() == 0


def test_rejects_whitespace_preserving_tokenizer(frame):
    with pytest.raises(ValueError, match="white space"):
        pack_documents(
            frame(DOCS_SCHEMA, []), resolve_tokenizer_path("byte_bpe_50k.json"), 1
        )
