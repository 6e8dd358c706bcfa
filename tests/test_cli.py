"""Tests for CLI argument parsing and exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

from itemsim import cli
from tests.support import (
    make_records,
    make_review,
    collect_sorted,
    write_table,
    write_text,
    read_output_lines,
)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and f"itemsim {command}" in capsys.readouterr().out


def test_exit_code_reflects_success_or_failure(spark, tmp_path, output, capsys):
    dump_path = write_text(tmp_path / "dump.txt", make_review("A", "B"))
    assert cli.main(["ratings", f"{tmp_path}/missing.txt", output]) == 1
    assert cli.main(["ratings", dump_path, output, "--min-reviews", "1"]) == 0
    assert cli.main(["ratings", dump_path, output]) == 1
    assert "already exists" in capsys.readouterr().err
    assert read_output_lines(f"{output}/ratings") == ["65,66,5.0"]


def test_module_entry_point_propagates_exit_code():
    command = [
        sys.executable,
        "-m",
        "itemsim",
        "train",
        "ratings.txt",
        "model",
        "--rank",
        "0",
    ]
    result = subprocess.run(
        command,
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=60,
    )
    assert result.returncode == 1 and "must be positive" in result.stderr


def test_extract_accepts_fields_as_name_tag_pairs(spark, tmp_path, output):
    dump_path = write_table(tmp_path, "review_records", make_records([make_review()]))
    assert (
        cli.main(
            [
                "extract",
                dump_path,
                output,
                "--fields",
                "who=review/userId",
                "stars=review/score",
            ]
        )
        == 0
    )
    assert collect_sorted(
        spark.read.parquet(f"{output}/reviews").select("who", "stars")
    ) == [("U1", "5.0")]


def test_queries_run_by_name(spark, tmp_path, output):
    write_table(tmp_path, "review_records", make_records([make_review()] * 2))
    assert cli.main(["query", "no_such_query", str(tmp_path), output]) == 1
    assert cli.main(["query", "product_review_counts", str(tmp_path), output]) == 0
    assert collect_sorted(spark.read.parquet(f"{output}/result")) == [("P1", 2, 1, 1)]
