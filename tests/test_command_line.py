"""Tests for config files and the CLI commands that use them."""

from pathlib import Path

import pytest

from remitscope.cli import main

SERVER_SETTINGS = """
packages = ["org.example:kafka:1", "org.example:postgresql:2"]

[topic]
servers = "broker.example.com:9092"
name = "payments"

[audit]
url = "jdbc:postgresql://db.example.com/compliance"
properties = { user = "scorer", password = "${AUDIT_DB_PASSWORD}" }
"""


def write(directory: Path, text: str) -> str:
    (directory / "config.toml").write_text(text)
    return str(directory / "config.toml")


def test_command_reports_missing_setting(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["report", write(tmp_path, "")])
    assert "'audit' is missing" in capsys.readouterr().err


def test_all_jobs_are_listed_and_documented_in_readme(capsys):
    main(["jobs"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert "kpi_cube" in job_names
    assert [name for name in job_names if f"`{name}`" not in readme] == []


@pytest.mark.parametrize(
    "arguments", [["nothing", "x"], ["kpi_cube", "x", "--output-dir", "y"]]
)
def test_rejects_invalid_job_arguments(arguments):
    with pytest.raises(SystemExit):
        main(["job", *arguments])
