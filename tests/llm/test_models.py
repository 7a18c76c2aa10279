"""Tests for model training and predictions, with numerics checked against naive implementations."""

from __future__ import annotations

import math
import re
import tracemalloc
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import hmm
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.hmm import HmmParameters, HmmLanguageModel
from tallyhouse.llm.language_id import LanguageIdentifier, Network, split_into_windows
from tallyhouse.llm.quality_classifier import QualityClassifier
from tallyhouse.llm.sampling import sample_texts
from tallyhouse.runtime import SHUFFLE_CLEANUP, settle_by
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows
from tests.llm.corpus import DOCS_SCHEMA, generate_text


def test_sample_is_bounded_balanced_and_independent_of_partitioning(frame):
    rows = [(generate_text(n, 20), "common") for n in range(500)] + [
        ("x", "rare"),
        ("y", None),
        ("", "z"),
    ]
    examples = frame("text string, label string", rows)
    sample = sample_texts(examples, max_rows=100, max_bytes=4000)
    assert set(sample["label"].to_pylist()) == {"common", "rare"}
    assert 1000 < sum(map(len, sample["text"].to_pylist())) <= 2001
    assert sample.equals(
        sample_texts(examples.repartition(3), max_rows=100, max_bytes=4000)
    )


def test_classifier_scores_unseen_texts_using_all_words(frame):
    def generate_low_quality_text(seed, num_words=60):
        return generate_text(seed, num_words).upper().replace(" ", "!! ")

    docs = frame(
        DOCS_SCHEMA,
        [
            (n, generate_text(n, 60) if n % 4 else generate_low_quality_text(n))
            for n in range(80)
        ],
    )
    labels = [(n, min(n % 4, 1)) for n in range(80)] + [(3, None), (None, 0), (999, 1)]
    classifier = QualityClassifier.fit(docs, frame("doc_id int, label int", labels))
    test_rows = [
        (1, generate_text(900, 60)),
        (0, generate_low_quality_text(901)),
        (0, generate_text(902, 1000) + generate_low_quality_text(903, 20_000)),
    ]
    scored = classifier.score(frame("expected int, text string", test_rows))
    assert_rows_equal(scored.select("expected", "predicted"), [(1, 1), (0, 0), (0, 0)])
    scored_empty = classifier.score(frame(DOCS_SCHEMA, [(1, None), (2, "")]))
    assert_rows_equal(scored_empty.select("score", "predicted"), [(0.5, 1)] * 2)


def test_backpropagation_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *(weights.astype(float) for weights in Network.untrained(3, 2, rng))
    )
    windows = split_into_windows(pa.array(["abcab", "cb"]))[0][:, :6]
    targets = np.array([0, 1])

    def compute_loss():
        probs = network.label(windows)[:, targets, [0, 1]]
        return -np.log(probs[probs > 0]).mean()

    for weights, gradient in zip(network, network.gradients(windows, targets)):
        perturbation = 1e-7 * rng.normal(size=weights.shape)
        base_loss = compute_loss()
        weights += perturbation
        assert compute_loss() - base_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )
        weights -= perturbation


def test_padding_does_not_affect_predictions():
    network = Network.untrained(4, 3, np.random.default_rng(0))
    windows = split_into_windows(pa.array(["short text"]))[0]
    assert np.allclose(network.label(windows)[:10], network.label(windows[:, :10]))


def test_language_predictions_are_pooled_over_full_text(frame):
    alphabets = {"aa": "abcdefg", "bb": "defghié"}
    rows = [
        (generate_text(n, 50, alphabets[lang]), lang)
        for n in range(20)
        for lang in alphabets
    ]
    examples = frame("text string, lang string", [*rows, ("zzz", None), (None, "cc")])
    model = LanguageIdentifier.fit(examples, steps=40)
    assert model.languages == ("aa", "bb")
    test_rows = [
        ("aa", generate_text(90, 30, alphabets["aa"])),
        (
            "bb",
            generate_text(91, 2000, alphabets["aa"])
            + generate_text(92, 9000, alphabets["bb"]),
        ),
        *(("und", text) for text in (None, "", "12 + 3 😀")),
    ]
    predictions = model.identify(frame("expected string, text string", test_rows))
    for expected, _, predicted, score in collect_rows(predictions):
        assert predicted == expected and (
            score == 0 if predicted == "und" else 0.6 < score <= 1
        )


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    counts = HmmParameters(
        *(rng.random(shape) * 9 for shape in ((2, 3), (3, 3), (4, 3)))
    )
    params = HmmParameters(
        *(n / n.sum(axis, keepdims=True) for n, axis in zip(counts, (1, 1, 0)))
    )
    sequences = [[1, 2], [3, 1, 1, 2, 0], [0], [2, 2, 0]]
    is_continuation = np.array([0, 1, 0, 0])
    expected = HmmParameters(*map(np.zeros_like, params))
    log_likelihoods = []
    for symbols, entry_index in zip(sequences, is_continuation):
        paths = np.array(list(product(range(3), repeat=len(symbols))))
        path_probs = params.entry[entry_index, paths[:, 0]] * params.emission[
            symbols, paths
        ].prod(axis=1)
        path_probs *= params.transition[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        log_likelihoods.append(math.log10(path_probs.sum()))
        for path, posterior in zip(paths, path_probs / path_probs.sum()):
            expected.entry[entry_index, path[0]] += posterior
            np.add.at(expected.transition, (path[:-1], path[1:]), posterior)
            np.add.at(expected.emission, (symbols, path), posterior)
    ragged = RaggedArray.of_lists(pa.array(sequences))
    assert np.isclose(params.log10_likelihood(ragged), log_likelihoods)[
        is_continuation == 0
    ].all()
    assert all(
        map(np.allclose, params.expected_counts(ragged, is_continuation), expected)
    )


def test_forward_backward_does_not_underflow_on_long_low_probability_sequences():
    params = HmmParameters(
        np.full((2, 2), 0.5), np.full((2, 2), 0.5), np.array([[1e-30, 3e-30]])
    )
    lengths = np.array([*range(1, 20), *[511] * 600])
    sequences = RaggedArray(
        np.zeros(lengths.sum(), np.uint32), np.append(0, lengths.cumsum())
    )
    assert params.log10_likelihood(sequences) == pytest.approx(
        lengths * math.log10(2e-30)
    )
    counts = params.expected_counts(sequences, lengths < 20)
    posteriors = np.array([0.25, 0.75])
    assert counts.entry == pytest.approx(np.outer([600, 19], posteriors))
    assert counts.transition == pytest.approx(
        (lengths - 1).sum() * np.outer(posteriors, posteriors)
    )
    assert counts.emission[0] == pytest.approx(lengths.sum() * posteriors)


def test_expected_counts_allocates_only_one_emission_matrix():
    params = HmmParameters(
        np.full((2, 4), 0.25), np.full((4, 4), 0.25), np.full((100_000, 4), 1e-5)
    )
    sequences = RaggedArray(np.arange(50), np.array([0, 50]))
    tracemalloc.start()
    try:
        params.expected_counts(sequences, np.array([False]))
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * params.emission.nbytes


def test_training_divides_shuffle_partitions_among_waves(frame, configure):
    configure("spark.sql.shuffle.partitions", 4)
    docs = frame(DOCS_SCHEMA, [(n, generate_text(n, 20, "abc")) for n in range(8)])
    model = HmmLanguageModel.fit(
        docs.repartitionById(8, F.col("doc_id").cast("int")), 2, 1
    )
    assert model.state_counts.rdd.getNumPartitions() == 2
    assert model.state_counts.count() == model.vocabulary.count()


def test_training_iterations_do_not_reshuffle_texts_or_routing_table(
    frame, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 4)
    docs = frame(DOCS_SCHEMA, [(n, generate_text(n, 20, "abc")) for n in range(8)])
    docs = docs.repartitionById(8, F.col("doc_id").cast("int"))
    original_checkpoint = type(docs).checkpoint
    shuffle_counts = Counter()

    def count_shuffles_and_checkpoint(df):
        for columns in re.findall(
            r"\) Exchange\nInput .*: (.*)", get_physical_plan(df)
        ):
            shuffle_counts.update(set(re.findall(r"(\w+)#", columns)))
        return original_checkpoint(df)

    monkeypatch.setattr(type(docs), "checkpoint", count_shuffles_and_checkpoint)
    num_iterations, num_waves = 3, 2
    HmmLanguageModel.fit(docs, 2, num_iterations)
    assert (
        shuffle_counts["symbols"],
        shuffle_counts["places"],
        shuffle_counts["counts"],
    ) == (num_waves, 1, 2 * num_iterations * num_waves)


def test_settle_by_partitions_by_key_and_restores_session_config(spark, frame):
    conf_keys = (SHUFFLE_CLEANUP, "spark.sql.adaptive.enabled")
    original_values = list(map(spark.conf.get, conf_keys))
    partitioned_df = settle_by(frame("n int", [(3,), (0,), (1,), (1,)]), "n", 2)
    assert_rows_equal(
        partitioned_df.select("n", F.spark_partition_id()),
        [(0, 0), (1, 1), (1, 1), (3, 1)],
    )
    assert list(map(spark.conf.get, conf_keys)) == original_values


@pytest.mark.parametrize("partitions", [1, 3])
def test_null_empty_and_duplicate_rows_are_counted_in_all_waves(
    frame, configure, partitions
):
    configure("spark.sql.shuffle.partitions", partitions)
    rows = [(n % 5, generate_text(n % 7, 30, "abc")) for n in range(14)]
    rows += [(1, None), (1, ""), (None, "a b"), (None, "a b"), (None, None)]
    docs = frame(DOCS_SCHEMA, rows).repartition(12)
    model = HmmLanguageModel.fit(docs, 1, 2)
    assert model.train_tokens == sum(len((text or "").split()) + 1 for _, text in rows)
    scored = model.score(docs).toArrow()
    assert_rows_equal(scored.select(["doc_id", "text"]), rows)
    # A single-state HMM reduces to the unigram model.
    assert scored["score"].to_pylist() == pytest.approx(
        scored["base_score"].to_pylist()
    )


def test_task_deduplicates_words_across_arrow_batches(frame, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    docs = frame(DOCS_SCHEMA, [(n, f"the word{n % 2}") for n in range(10)]).coalesce(1)
    block_words = [
        word
        for block in hmm._encode_blocks(docs).collect()
        for word in block.words.split(b" ")
    ]
    assert sorted(block_words) == [b"", b"the", b"word0", b"word1"]


def test_small_vocabulary_uses_fewer_partitions_than_configured(
    spark, frame, configure
):
    cores = spark.sparkContext.defaultParallelism
    configure("spark.sql.shuffle.partitions", 8 * cores)
    model = HmmLanguageModel.fit(frame(DOCS_SCHEMA, [(1, generate_text(1, 200))]), 2, 1)
    assert model.state_counts.rdd.getNumPartitions() == 3 * cores


def test_blocks_from_skewed_partitions_are_balanced_across_waves(
    frame, configure, monkeypatch
):
    monkeypatch.setattr(hmm, "BLOCK_TOKENS", 1)
    configure("spark.sql.shuffle.partitions", 2)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 1)
    docs = frame(DOCS_SCHEMA, [(n, "word") for n in (1, 1, 1, 1, 4, 6)])
    blocks = hmm._encode_blocks(docs.repartitionById(8, F.col("doc_id").cast("int")))
    numbered = hmm._NumberedBlocks.of_blocks(blocks)
    block_ids_by_wave = [
        sorted(row.block for row in numbered.blocks.filter(wave).collect())
        for wave in numbered.waves
    ]
    assert block_ids_by_wave == [[0, 1, 2], [3, 4, 5]]


@pytest.mark.parametrize("limit", ["BLOCK_TOKENS", "BLOCK_WORD_BYTES"])
def test_splitting_blocks_at_size_limit_preserves_scores(
    frame, configure, monkeypatch, limit
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    docs = frame(
        DOCS_SCHEMA, [(n, generate_text(n, 100, "abc")) for n in range(13)]
    ).coalesce(1)

    def fit_and_score():
        return dict(
            collect_rows(
                HmmLanguageModel.fit(docs, 3, 1).score(docs).select("doc_id", "score")
            )
        )

    baseline_scores = fit_and_score()
    monkeypatch.setattr(hmm, limit, 400)
    assert hmm._encode_blocks(docs).count() > 3
    assert len(baseline_scores) == 13 and fit_and_score() == pytest.approx(
        baseline_scores
    )


def test_tokenization_uses_ascii_only_whitespace_and_lowercasing(frame):
    # Synthetic test inputs, including deliberately invalid UTF-8.
    texts = [None, b"", b" \t\n", b" A\x0ba\x0c\rb  ", b"a\x1cb\x00 \xff\x85"]
    texts.append("É é\xa0a".encode())
    rows = list(enumerate([*texts, b"b unseen\n"]))
    docs = frame("doc_id bigint, text binary", rows).selectExpr(
        "doc_id", "string(text) AS text"
    )
    tokens_by_doc = [[*(text or b"").lower().split(), b""] for _, text in rows]
    train_counts = Counter(token for tokens in tokens_by_doc[:-1] for token in tokens)
    model = HmmLanguageModel.fit(docs.filter(F.col("doc_id") < len(texts)), 2, 1)
    assert (model.train_tokens, model.distinct_tokens) == (
        train_counts.total(),
        len(train_counts),
    )
    scored = model.score(docs).drop("text").orderBy("doc_id").collect()
    for row, tokens in zip(scored, tokens_by_doc, strict=True):
        unigram_score = sum(
            math.log10(
                (train_counts[token] + 1)
                / (train_counts.total() + len(train_counts) + 1)
            )
            for token in tokens
        )
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(token in train_counts for token in tokens),
        )
        assert row.base_score == pytest.approx(unigram_score)


def test_language_model_learns_word_order(frame):
    rng = Random(0)
    slots = [["the", "a"], ["cat", "dog", "fox"], ["runs", "sleeps", "eats"]]

    def generate_words(num_sentences):
        return [rng.choice(slot) for _ in range(num_sentences) for slot in slots]

    docs = frame(DOCS_SCHEMA, [(n, " ".join(generate_words(200))) for n in range(20)])
    words = generate_words(2000)
    test_rows = [(1, " ".join(words)), (2, " ".join(rng.sample(words, len(words))))]
    scored = HmmLanguageModel.fit(docs).score(frame(DOCS_SCHEMA, test_rows))
    ordered, shuffled = scored.orderBy("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < 1.5 * ordered.score


def test_scores_are_independent_of_vocabulary_shard_size(frame, as_if_large):
    docs = frame(
        DOCS_SCHEMA,
        [(n, generate_text(n, 200, "abc")) for n in range(12)] + [(None, "AB zz")] * 2,
    )
    small_shard_scores, large_shard_scores = (
        HmmLanguageModel.fit(docs.filter("doc_id < 9"), 2, 1, shard_words=size).score(
            docs
        )
        for size in (10, 10_000)
    )
    assert_rows_equal(small_shard_scores, large_shard_scores)
    assert_rows_equal(
        small_shard_scores.filter("doc_id IS NULL").select("n_tokens", "n_known"),
        [(3, 2)] * 2,
    )
    assert small_shard_scores.filter(F.col("score").isNull()).isEmpty()


def test_scores_are_independent_of_block_count(frame, configure):
    configure("spark.sql.shuffle.partitions", 2)
    docs = frame(DOCS_SCHEMA, [(n, generate_text(n, 200, "abc")) for n in range(24)])
    single_block_scores, multi_block_scores = (
        dict(
            collect_rows(
                HmmLanguageModel.fit(df, 2, 2).score(df).select("doc_id", "score")
            )
        )
        for df in (docs.repartition(1), docs.repartition(12, "doc_id"))
    )
    assert len(single_block_scores) == 24 and multi_block_scores == pytest.approx(
        single_block_scores
    )


def test_learns_states_for_rare_words_in_large_vocabulary(frame):
    rows = [
        (n, f"the noun{n} the noun{n} to verb{n} to verb{n} the") for n in range(10_000)
    ]
    model = HmmLanguageModel.fit(
        frame(DOCS_SCHEMA, [*rows, (None, "the zebra to zoom")])
    )
    texts = ["the zebra to zoom", "the zoom to zebra"]
    original, swapped = (
        model.score(frame(DOCS_SCHEMA, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert original.score > swapped.score + 0.01


def test_out_of_vocabulary_word_scores_below_word_seen_once(frame):
    model = HmmLanguageModel.fit(
        frame(DOCS_SCHEMA, [(n, f"the word{n}") for n in range(200)]), 4, 2
    )
    test_rows = list(
        enumerate(["the word7", "the unheard", "word7 the", "unheard the"])
    )
    scores = [
        row.score
        for row in model.score(frame(DOCS_SCHEMA, test_rows))
        .orderBy("doc_id")
        .collect()
    ]
    assert scores[1] < scores[0] and scores[3] < scores[2]
