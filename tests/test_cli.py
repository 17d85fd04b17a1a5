"""Tests for the command-line interface and its exit codes."""

from pathlib import Path

import pytest

from ipcensus.cli import USAGE_EXIT_CODE, main
from tests.samples import make_log_file, write_files

pytestmark = pytest.mark.usefixtures("spark")

EXPECTED_CSV = "Source IP,Environment\n10.0.0.1,West Live\n"


@pytest.fixture
def folder(tmp_path) -> str:
    return write_files(tmp_path, {"West Live.csv": make_log_file("10.0.0.1")})


def test_invalid_arguments_return_distinct_exit_codes(folder):
    missing_dir = f"{folder}/missing"
    assert main(["run", missing_dir, missing_dir, "--workers", "0"]) == 2
    assert main(["run", missing_dir, folder, "--workers", "0"]) == 3
    assert main(["run", missing_dir, folder]) == 1
    assert main(["run", missing_dir, folder, "--mode", "collect"]) == 0
    with pytest.raises(SystemExit) as exc_info:
        main(["run", folder, folder, "--mode", "tidy"])
    assert exc_info.value.code == USAGE_EXIT_CODE


def test_collect_succeeds_only_after_all_workers_are_reduced(tmp_path, folder):
    base_args = ["run", folder, folder, "--workers", "4", "--cycle", "monday", "--mode"]
    assert main([*base_args, "reduce", "--last-worker", "1"]) == 0
    assert main([*base_args, "collect"]) == 4
    assert main([*base_args, "reduce", "--first-worker", "2"]) == 0
    assert main([*base_args, "collect"]) == 0
    assert (tmp_path / "Combined.csv").read_text() == EXPECTED_CSV


@pytest.mark.parametrize("command", ["parts", "listing"])
def test_existing_output_directory_is_not_overwritten(tmp_path, folder, command):
    assert main([command, folder, f"{folder}/result"]) == 0
    assert [path.read_text() for path in tmp_path.glob("result/*.csv")] == [
        EXPECTED_CSV
    ]
    assert main([command, folder, f"{folder}/result"]) == 5


def test_run_fails_on_stale_output_and_records_skipped_files(spark, tmp_path):
    folder = write_files(
        tmp_path, {"Combined.csv": EXPECTED_CSV.encode(), "A b.csv": b"Count\n"}
    )
    assert main(["run", folder, folder, "--set-aside-to", f"{folder}/ignored"]) == 8
    assert spark.read.parquet(f"{folder}/ignored").collect() == [
        ("A b.csv", "no_column")
    ]


@pytest.mark.parametrize("options, rows", [([], 31), (["--rows", "5"], 5)])
def test_report_is_truncated_only_with_rows_option(
    tmp_path, folder, capsys, options, rows
):
    write_files(tmp_path, {f"note {i}": b"" for i in range(30)})
    assert main(["report", "names", folder, *options]) == 0
    assert len(capsys.readouterr().out.splitlines()) == 1 + rows


def test_update_adds_new_rows_to_published_output(tmp_path, folder):
    update_args = ["update", folder, folder, "--state-dir", f"{folder}/.state"]
    assert main(update_args) == 0
    write_files(tmp_path, {"East Live.csv": make_log_file("10.0.0.2")})
    assert main(update_args) == 0
    assert (
        tmp_path / "Combined.csv"
    ).read_text() == EXPECTED_CSV + "10.0.0.2,East Live\n"


def test_sites_publishes_one_partition_per_site(tmp_path, folder):
    write_files(
        tmp_path,
        {"north/West Live.csv": make_log_file("10.0.0.1"), "south/notes.txt": b""},
    )
    assert main(["sites", folder, folder]) == 0
    csv_by_partition = {
        path.parent.name: path.read_text() for path in tmp_path.glob("*/Combined.csv")
    }
    assert csv_by_partition == {"site=": EXPECTED_CSV, "site=north": EXPECTED_CSV}


@pytest.mark.parametrize(
    "report, finding", [("gaps", "East Lab"), ("files", "no_column")]
)
def test_report_prints_findings(tmp_path, folder, capsys, report, finding):
    write_files(tmp_path, {"East Lab 3.csv": b"Count\n1\n"})
    assert main(["report", report, folder]) == 0
    assert finding in capsys.readouterr().out


def test_lists_and_runs_queries(spark, tmp_path, odd_dir, capsys):
    assert main(["queries"]) == 0
    assert "top_talkers: The ten addresses" in capsys.readouterr().out
    assert (
        main(
            ["query", "header_variants", odd_dir, "--save-to", str(tmp_path / "saved")]
        )
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "saved")).count() > 0
