"""Tests for the CLI and streaming job configuration files."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tallyhouse.cli import COMMANDS, build_parser, main
from tallyhouse.streaming.config import load_settings
from tallyhouse.streaming.runner import RunMode
from tests.compare import assert_rows_equal
from tests.tables import make_hit


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert name in capsys.readouterr().out


def test_engagement_report_reads_load_users_output(spark, raw, warehouse, tmp_path):
    input_args = [
        "--input",
        raw(web_events=[make_hit(1, "2023-01-01"), make_hit(2, "2023-01-02")]).folder,
    ]
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    for day in ("2023-01-01", "2023-01-02"):
        main(["load-users", *input_args, *warehouse_args, "--day", day], spark)
    report_path = str(tmp_path / "report")
    main(
        ["engagement", *warehouse_args, "--day", "2023-01-02", "--output", report_path],
        spark,
    )
    assert_rows_equal(
        spark.read.parquet(report_path),
        [(date(2023, 1, 1), 1, 1, 1, 1.0), (date(2023, 1, 2), 1, 2, 2, 0.5)],
    )


def test_device_reports_read_staged_data_for_run_date(spark, raw, warehouse, tmp_path):
    warehouse_args = [
        "--warehouse",
        warehouse.location,
        "--namespace",
        warehouse.namespace,
    ]
    for day, device_id in (("2023-01-01", 5), ("2023-01-02", 6), ("2023-01-02", 7)):
        inputs = raw(web_events=[make_hit(1, day, device_id=device_id)])
        main(
            [
                "stage-user-devices",
                "--input",
                inputs.folder,
                *warehouse_args,
                "--day",
                day,
            ],
            spark,
        )
    for day, device_id in (("2023-01-01", 5), ("2023-01-02", 7)):
        main(
            [
                "devices-per-user",
                *warehouse_args,
                "--day",
                day,
                "--output",
                str(tmp_path / day),
            ],
            spark,
        )
        assert_rows_equal(
            spark.read.parquet(str(tmp_path / day)), [(1, 1, 1, [device_id])]
        )


def test_live_config_reads_secrets_from_environment(spark, tmp_path, monkeypatch):
    # The hosts and credentials are dummy values for this test.
    monkeypatch.setenv("MADE_UP_PASSWORD", 'open"sesame')
    path = tmp_path / "live.toml"
    path.write_text("""
        location_service = "json:loads"
        [source]
        kind = "kafka"
        topic = "clicks"
        broker = { servers = "b.example:9093", username = "u", password = "${MADE_UP_PASSWORD}" }
        [sink]
        kind = "database"
        url = "jdbc:postgresql://db.example/site"
        properties = { user = "u", password = "${MADE_UP_PASSWORD}" }
        """)
    config, location_service = load_settings(spark, path)
    options = config.source.options()
    assert (config.mode, config.interval) == (RunMode.LIVE, timedelta(seconds=10))
    assert options["startingOffsets"] == "latest"
    assert options["kafka.security.protocol"] == "SASL_SSL"
    assert options["kafka.sasl.jaas.config"].endswith('password="open\\"sesame";')
    assert config.sink.properties["password"] == 'open"sesame'
    assert "sesame" not in repr(config)
    assert location_service("{}") == {}
