"""Test that tasks release freed memory to the OS, since Spark reuses workers across stages.

Each operator's Arrow UDFs are called directly in the test process so memory use can be measured.
"""

from __future__ import annotations

import re
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData, PandasCogroupedOps

from tallyhouse.llm.packing import cut_documents
from tallyhouse.llm.passages import drop_repeated_passages
from tallyhouse.llm.reports import WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import DOCS_SCHEMA, generate_text


def get_resident_memory_mb() -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1])
        / 1024
    )


@contextmanager
def hands_memory_back():
    """Free nearly 200 MB between live arrays and assert the block releases over half to the OS."""
    live_arrays = [np.ones(64 << 10, np.uint8) for _ in range(3200)][99::100]
    rss_before_mb = get_resident_memory_mb()
    yield live_arrays
    assert get_resident_memory_mb() < rss_before_mb - 100


@pytest.fixture
def tasks(spark, monkeypatch):
    """Capture the UDFs passed to mapInArrow and applyInArrow, in call order."""
    captured_udfs = []

    def make_spy(method):
        def spy(self, udf, schema):
            captured_udfs.append(udf)
            return method(self, udf, schema)

        return spy

    for cls, method_name in (
        (type(spark.range(0)), "mapInArrow"),
        (GroupedData, "applyInArrow"),
        (PandasCogroupedOps, "applyInArrow"),
    ):
        monkeypatch.setattr(cls, method_name, make_spy(getattr(cls, method_name)))
    return captured_udfs


def test_packing_releases_memory_at_start_and_between_batches(frame, tasks):
    cut_documents(frame(DOCS_SCHEMA, []), resolve_tokenizer_path(WORD_TOKENIZER), 1)
    (split_documents,) = tasks
    pieces = split_documents(
        pa.record_batch({"doc_id": [n], "text": [generate_text(n, 20)]})
        for n in range(2)
    )
    for n in range(2):
        with hands_memory_back():
            assert set(next(pieces)["doc_id"].to_pylist()) == {n}


def test_each_passage_deduplication_step_releases_memory(frame, configure, tasks):
    def run_step(step, *inputs):
        with hands_memory_back():
            return step(*inputs)

    configure("spark.sql.shuffle.partitions", 1)
    text = generate_text(0, 40)
    docs = frame(DOCS_SCHEMA, [(1, text), (2, text)])
    drop_repeated_passages(docs)
    (
        find_candidates,
        route_candidates,
        emit_passages,
        mark_duplicates,
        build_spans,
        remove_spans,
    ) = tasks
    block_df = docs.selectExpr(
        "*", "0L AS version", "0L AS block", "struct(doc_id) AS others"
    )
    rows = block_df.toArrow()
    passages = run_step(
        emit_passages, rows, run_step(route_candidates, run_step(find_candidates, rows))
    )
    duplicates = run_step(pa.Table.from_batches, mark_duplicates(passages.to_batches()))
    assert run_step(remove_spans, rows, run_step(build_spans, duplicates))[
        "text"
    ].to_pylist() == [text, ""]
