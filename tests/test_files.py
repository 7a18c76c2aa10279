"""Tests for lossless CSV I/O, input validation and output file layout."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tallyhouse.jobs import events, matches
from tallyhouse.operators.quality import ConstraintError
from tallyhouse.plans import events as event_plans
from tallyhouse.plans import matches as match_plans
from tallyhouse.sources.csv_files import read_csv, write_csv
from tallyhouse.sources.inputs import Inputs
from tallyhouse.sources.layout import read_ordered, write_ordered
from tallyhouse.sources.schemas import WEB_EVENTS
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    collect_rows,
)

# Synthetic values that exercise CSV parsing edge cases.
EDGE_CASE_STRINGS = (
    None,
    "",
    " pad ",
    "a,b",
    '"',
    '""',
    "\\",
    "\\N",
    "a\nb",
    "a\r\nb",
    "#",
    "é" * 9000,
)


def read_rows_per_file(directory: str | Path, *columns: str) -> list[list[tuple]]:
    """Read the given columns from each Parquet file in path order, preserving row order."""
    paths = sorted(Path(urlparse(str(directory)).path).rglob("*.parquet"))
    tables = (pq.ParquetFile(path).read(list(columns)).to_pydict() for path in paths)
    return [list(zip(*(table[name] for name in columns))) for table in tables]


def is_sorted(rows: list[tuple]) -> bool:
    return rows == sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )


@pytest.fixture(scope="module")
def csv_inputs(spark, awkward_dir, tmp_path_factory):
    inputs = Inputs(spark, str(tmp_path_factory.mktemp("csv")), "csv")
    for name in ("web_events", "devices", "maps_medals", *matches.BUCKETED_TABLES):
        write_csv(Inputs(spark, awkward_dir).read(name), inputs.path(name))
    return inputs


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def more_hits_than_a_task_sorts(request, raw, configure, monkeypatch):
    """Build 2,000 skewed hits: 500 have a null device ID and 500 match a duplicated device."""
    configure("spark.sql.autoBroadcastJoinThreshold", request.param)
    configure("spark.sql.shuffle.partitions", 2)
    monkeypatch.setattr(events, "SORTED_HITS", 200)
    hits = [
        {
            "url": f"/{n}",
            "host": f"host{n % 7}",
            "device_id": (None, 0, n, n)[n % 4],
            "event_time": datetime(2023, 1, 1 + n % 31),
        }
        for n in range(2000)
    ]
    devices = [{"device_id": n, "browser_type": f"b{n}"} for n in (0, *range(1000))]
    return raw(web_events=hits, devices=devices)


def test_csv_round_trip_preserves_events(frame, warehouse, tmp_path):
    dst_gap_time = datetime(2023, 3, 12, 2, 30, 0, 123_456)
    hits = [
        (text, text, 2**63 - 1, None, text, dst_gap_time) for text in EDGE_CASE_STRINGS
    ]
    hits += [(None,) * 6, ("url", "referrer", None, None, "host", None)]
    path = str(tmp_path / "hits")
    write_csv(frame(WEB_EVENTS, hits).repartition(3), path)
    assert_rows_equal(events.ingest_events_csv(warehouse, path), hits)
    assert_rows_equal(events.ingest_events_csv(warehouse, path), hits * 2)
    assert_rows_equal(events.ingest_events_csv(warehouse, path, overwrite=True), hits)


def test_write_csv_splits_large_partition_into_multiple_files(spark, tmp_path):
    write_csv(spark.range(300_000, numPartitions=1), str(tmp_path / "ids"))
    files = [
        path.read_text().split() for path in sorted((tmp_path / "ids").glob("*.csv"))
    ]
    assert [(lines[0], len(lines) - 1) for lines in files] == [
        ("id", 250_000),
        ("id", 50_000),
    ]
    assert [int(line) for lines in files for line in lines[1:]] == list(range(300_000))


def test_csv_supports_explicit_inferred_and_string_schemas(spark, warehouse, tmp_path):
    path = tmp_path / "rows.csv"
    path.write_text("b,a\r\n1.5,2\r\n")
    assert read_csv(spark, str(path), "a bigint").dtypes == [
        ("b", "string"),
        ("a", "bigint"),
    ]
    inferred_df = events.ingest_events_csv(
        warehouse, str(path), "inferred", table_name="inferred"
    )
    assert_rows_equal(inferred_df, [(1.5, 2)])
    assert_rows_equal(
        events.ingest_events_csv(warehouse, str(path), "text"), [("1.5", "2")]
    )
    with pytest.raises(ValueError, match="lacks c"):
        read_csv(spark, str(path), "c int")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        read_csv(spark, str(path), "b int").collect()


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (events.load_events_table, event_plans.EVENTS_DEVICE_TABLE_LOAD_SQL),
        (events.enrich_typed_events, event_plans.TYPED_EVENTS_ENRICHMENT_SQL),
        (matches.run_leaderboards, match_plans.MATCH_LEADERBOARDS_SQL),
    ],
    ids=["events", "typed_events", "leaderboards"],
)
def test_jobs_accept_csv_inputs(csv_inputs, awkward_dir, warehouse, job, sql):
    job(csv_inputs, warehouse)
    assert_matches_sql(job(csv_inputs, warehouse), sql, awkward_dir)


def test_invalid_rows_are_quarantined_with_failing_field(spark, warehouse, tmp_path):
    (tmp_path / "devices.csv").write_text(
        'device_id,browser_type,os_type,device_type\n1,b,"",t\n2,b,,t\n'
    )
    (tmp_path / "web_events.csv").write_text(
        "url,referrer,user_id,device_id,host,event_time\n"
        "/,,7,1,h,2023-01-01\n/,,seven,1,h,2023-01-01\n,,7,1,h,2023-01-01\n"
    )
    inputs = Inputs(spark, str(tmp_path), "csv")
    enriched_df = events.enrich_typed_events(inputs, warehouse)
    assert_rows_equal(
        enriched_df, [(7, 1, "B", "", "t", "unknown", "h", "/", datetime(2023, 1, 1))]
    )
    assert_rows_equal(
        warehouse.read(events.REJECTED_ROWS).drop("row"),
        [
            ("web_events", "user_id", "bad_type"),
            ("web_events", "url", "missing"),
            ("devices", "os_type", "missing"),
        ],
    )
    with pytest.raises(ConstraintError, match="invalid row"):
        events.enrich_typed_events(inputs, warehouse, strict=True)


def test_events_table_is_partitioned_by_year_and_sorted(spark, awkward_dir, warehouse):
    events.load_events_table(Inputs(spark, awkward_dir), warehouse)
    years = {
        partition["event_year"] for partition in warehouse.partitions(events.EVENTS)
    }
    assert years == {None, 2022, 2023}
    assert all(
        map(
            is_sorted,
            read_rows_per_file(warehouse.path(events.EVENTS), "event_date", "host"),
        )
    )


def test_events_table_files_are_sorted_with_bounded_row_counts(
    more_hits_than_a_task_sorts, warehouse
):
    inputs = more_hits_than_a_task_sorts
    loaded_df = events.load_events_table(inputs, warehouse)
    files = read_rows_per_file(warehouse.path(events.EVENTS), "event_date", "host")
    assert max(map(len, files)) < 700
    assert all(map(is_sorted, files))
    assert_matches_sql(
        loaded_df, event_plans.EVENTS_DEVICE_TABLE_LOAD_SQL, inputs.folder
    )


def test_layout_report_matches_written_files(
    spark, awkward_dir, warehouse, as_if_large
):
    report_df = events.compare_event_layouts(Inputs(spark, awkward_dir), warehouse)
    expected, files_by_layout = [], {}
    for layout in ("sorted", "unsorted"):
        directory = Path(urlparse(warehouse.location).path) / f"events_{layout}"
        files = files_by_layout[layout] = read_rows_per_file(
            directory, "event_date", "host"
        )
        total_bytes = sum(path.stat().st_size for path in directory.glob("*.parquet"))
        expected.append((layout, sum(map(len, files)), len(files), total_bytes))
    assert_rows_equal(report_df, expected)
    assert all(map(is_sorted, files_by_layout["sorted"]))
    assert not all(map(is_sorted, files_by_layout["unsorted"]))
    for sorted_rows, unsorted_rows in zip(*files_by_layout.values(), strict=True):
        assert sorted(sorted_rows, key=repr) == sorted(unsorted_rows, key=repr)


def test_both_layouts_use_the_same_bounded_partitions(
    more_hits_than_a_task_sorts, warehouse
):
    report_df = events.compare_event_layouts(more_hits_than_a_task_sorts, warehouse)
    assert_rows_equal(
        report_df.select("layout", "num_rows"), [("sorted", 2500), ("unsorted", 2500)]
    )
    sorted_files, unsorted_files = (
        read_rows_per_file(
            f"{warehouse.location}/events_{layout}", "event_date", "host", "url"
        )
        for layout in ("sorted", "unsorted")
    )
    assert max(map(len, sorted_files)) < 700
    assert all(is_sorted([row[:2] for row in file]) for file in sorted_files)
    assert list(map(sorted, sorted_files)) == list(map(sorted, unsorted_files))


def test_write_ordered_splits_duplicate_keys_across_files(spark, frame, tmp_path):
    rows = [(None,), *[(5,)] * 400, *((n,) for n in range(400))]
    path = str(tmp_path / "ordered")
    write_ordered(frame("n int", rows).repartition(16), path, ["n"])
    files = read_rows_per_file(path, "n")
    written_rows = [row for file in files for row in file]
    assert is_sorted(written_rows)
    assert max(map(len, files)) < 250
    assert_rows_equal(
        read_ordered(spark, path),
        [(position, n) for position, (n,) in enumerate(written_rows, 1)],
    )


def test_match_export_writes_the_same_facts_in_three_sort_orders(
    spark, awkward_dir, tmp_path
):
    report_df = matches.export_match_facts(Inputs(spark, awkward_dir), str(tmp_path))
    for name, column in matches.EXPORT_ORDERS.items():
        exported_df = spark.read.parquet(str(tmp_path / name))
        row_count = assert_matches_sql(
            exported_df, match_plans.MATCH_STAR_EXPORT_SQL, awkward_dir
        )
        assert all(map(is_sorted, read_rows_per_file(tmp_path / name, column)))
    assert {row[:2] for row in collect_rows(report_df)} == {
        (name, row_count) for name in matches.EXPORT_ORDERS
    }


def test_match_export_builds_report_without_reading_output(
    spark, awkward_dir, tmp_path, monkeypatch
):
    original_read = type(spark.read).parquet
    opened_names = []

    def spy_read_parquet(reader, path):
        opened_names.append(Path(path).name)
        return original_read(reader, path)

    monkeypatch.setattr(type(spark.read), "parquet", spy_read_parquet)
    matches.export_match_facts(Inputs(spark, awkward_dir), str(tmp_path))
    assert "match_details.parquet" in opened_names
    assert not set(opened_names) & set(matches.EXPORT_ORDERS)


@pytest.mark.parametrize("awards", [0, 5000])
def test_match_export_report_handles_null_duplicate_and_unmatched_keys(
    raw, tmp_path, awards
):
    inputs = raw(
        arena_matches=[{"match_id": "m", "mapid": "a"}, {"match_id": "unmapped"}],
        match_details=[
            {"match_id": match_id}
            for match_id in ("m", "m", "unmapped", "unknown", None)
        ],
        match_medals=[
            {"match_id": match_id, "medal_id": 1}
            for match_id in [None, *["m"] * awards]
        ],
        maps_medals=[{"mapid": "a"}, {"mapid": "a"}, {"medal_id": 1}],
    )
    report_df = matches.export_match_facts(inputs, str(tmp_path))
    expected = []
    for name in matches.EXPORT_ORDERS:
        sizes = [path.stat().st_size for path in (tmp_path / name).glob("*.parquet")]
        assert (
            sum(map(len, read_rows_per_file(tmp_path / name, "match_id"))) == 4 * awards
        )
        expected.append((name, 4 * awards, len(sizes), sum(sizes)))
    assert_rows_equal(report_df, expected)


def test_single_day_bucketed_join_avoids_shuffle(
    csv_inputs, awkward_dir, warehouse, as_if_large
):
    matches.store_matches_by_day(csv_inputs, warehouse)
    results_df = matches.results_of_day(warehouse, date(2016, 1, 1))
    plan = get_physical_plan(results_df)
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan
    assert "PartitionFilters: [isnotnull(completion_day" in plan
    assert_matches_sql(results_df, match_plans.MATCH_BUCKETED_DAY_JOIN_SQL, awkward_dir)


@pytest.mark.parametrize("ending", ["\r\n", "\n"])
def test_read_csv_preserves_quoted_line_breaks(spark, tmp_path, ending):
    texts = ["a\r\nb", "a\nb", "a\rb", "\r\n", "\r\nb", "a\r\n", "a\r", "\n\r", ""]
    lines = [
        "first,n,last",
        *(f'"{text}",1,"{text}"' for text in texts),
        "plain,2,plain",
        ",3,",
    ]
    (tmp_path / "table.csv").write_bytes((ending.join(lines) + ending).encode())
    expected = [(text, 1, text) for text in texts] + [
        ("plain", 2, "plain"),
        (None, 3, None),
    ]
    assert_rows_equal(read_csv(spark, str(tmp_path), "n int"), expected)
