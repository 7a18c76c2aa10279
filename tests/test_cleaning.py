"""Tests for cleaning CSV files with unknown schemas."""

from __future__ import annotations

from datetime import datetime

import pytest

from tallyhouse.jobs.quality import clean_csv
from tallyhouse.operators.quality import ConstraintError, check_constraints
from tests.compare import assert_rows_equal


@pytest.fixture
def clean(spark, tmp_path):
    def write_and_clean(csv_text, **options):
        path = tmp_path / "table.csv"
        path.write_text(csv_text)
        return clean_csv(spark, str(path), **options)

    return write_and_clean


def test_deduplicates_before_median_imputation(clean):
    cleaned_df = clean(
        "Date,Big ID,Pts. Won,Rate,Flag\n"
        "2023-01-02,9007199254740993,1,NaN,TRUE\n"
        "2023-01-02,9007199254740993,1,,TRUE\n"
        ",2,2,0.5,false\n"
        ",3,,1.5,\n"
    )
    assert cleaned_df.columns == ["date", "big_id", "pts._won", "rate", "flag"]
    assert_rows_equal(
        cleaned_df,
        [
            (datetime(2023, 1, 2), 9007199254740993, 1.0, 1.0, "TRUE"),
            (None, 2, 2.0, 0.5, "false"),
            (None, 3, 1.5, 1.5, None),
        ],
    )


def test_mean_imputation_without_date_column(clean):
    cleaned_df = clean("k,n\na,1\nb,2\nc,9\nd,\n", strategy="mean")
    assert_rows_equal(cleaned_df, [("a", 1.0), ("b", 2.0), ("c", 9.0), ("d", 4.0)])


def test_table_without_numeric_columns_is_only_deduplicated(clean):
    assert_rows_equal(clean("A,B\nx,\nx,\n"), [("x", None)])


@pytest.mark.parametrize("header", ["Game ID,game_id", "Date,date"])
def test_rejects_duplicate_normalized_column_names(clean, header):
    with pytest.raises(ValueError, match="several columns"):
        clean(f"{header}\n1,2\n")


def test_validates_result_against_expected_schema(clean):
    csv_text = "Code,Count,Empty,Name\n007,1,,x\n"
    widened_df = clean(csv_text, expected="code string, count double, empty double")
    assert_rows_equal(widened_df, [("007", 1.0, None)])
    with pytest.raises(ConstraintError, match="name is string, not double"):
        clean(csv_text, expected="name double")


def test_counts_violations_per_constraint(frame):
    df = frame(
        "k int, v string", [(1, "a"), (1, ""), (1, None), (None, "a"), (None, "A")]
    )
    report = check_constraints(df, key=["k"], not_null=["v"], domains={"v": ["a"]})
    violations = {
        "key_not_null": 2,
        "key_unique": 2,
        "not_null": 1,
        "allowed_values": 2,
    }
    assert_rows_equal(report, [(rule, 5, count) for rule, count in violations.items()])


def test_numeric_looking_codes_remain_strings(clean):
    large_int = 10**20 + 1
    cleaned_df = clean(
        f"seat,zip,big,size\n12F,007,{large_int},1e1\n3D,12,1,.5\n,,2,\n"
    )
    assert_rows_equal(
        cleaned_df,
        [("12F", "007", large_int, 10.0), ("3D", "12", 1, 0.5), (None, None, 2, 5.25)],
    )
