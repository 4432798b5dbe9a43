"""Tests for CLI commands and job argument parsing."""

from datetime import date, datetime
from pathlib import Path

import pytest

from feedmill.cli import parse_job_arguments, main
from feedmill.registry import JOBS, STEPS
from feedmill.sources.catalog import read_catalog


def test_list_prints_every_job_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(JOBS | STEPS) and all(
        line.endswith(".") for line in lines
    )


def test_parses_settings_into_typed_arguments():
    settings = [
        "job_uid=7",
        "now=2024-03-01T10:00",
        "service.policy.attempts=5",
        "service.lanes=2",
        "days=30",
    ]
    arguments = parse_job_arguments(JOBS["refresh_from_service"], "/out", settings)
    service = arguments.pop("service")
    assert (service.policy.attempts, service.policy.wait_seconds, service.lanes) == (
        5,
        5.0,
        2,
    )
    assert arguments == {
        "job_uid": "7",
        "now": datetime(2024, 3, 1, 10),
        "days": 30,
        "out_dir": "/out",
    }
    assert parse_job_arguments(JOBS["match_star"], None, ['months=["2023-05"]']) == {
        "months": ["2023-05"]
    }
    assert parse_job_arguments(
        JOBS["predict_duration"], None, ["score_from=2023-11-01"]
    ) == {"score_from": date(2023, 11, 1)}
    with pytest.raises(SystemExit, match="no parameter 'colour'"):
        parse_job_arguments(JOBS["match_star"], None, ["colour=red"])
    with pytest.raises(SystemExit, match="cannot set top"):
        parse_job_arguments(JOBS["signature_heroes"], None, ["top=three"])


def test_stores_example_catalog_and_lists_unused_versions(spark, out_dir, capsys):
    examples_dir = Path(__file__).parent.parent / "examples"
    file_args = [
        "--endpoints",
        f"{examples_dir}/endpoints.json",
        "--mappings",
        f"{examples_dir}/mappings.json",
    ]
    for _ in range(2):
        main(["catalog", *file_args, "--out", out_dir])
    assert len(read_catalog(spark, out_dir)) == 9
    main(["unused", out_dir])
    assert [
        Path(line).parent.name for line in capsys.readouterr().out.splitlines()
    ] == ["feed_catalog"]


def test_save_option_writes_result_as_parquet(spark, sample_dir, out_dir):
    main(
        [
            "run",
            "signature_heroes",
            "--data",
            sample_dir,
            "--set",
            "top=1",
            "--save",
            out_dir,
        ]
    )
    assert spark.read.parquet(out_dir).select("hero_rank").distinct().collect() == [
        (1,)
    ]
