"""Test the command-line interface."""

import bz2
from pathlib import Path

import pytest

from latebird.catalog import jobs
from latebird.cli import main


@pytest.mark.parametrize("extra", [["no_such_job"]])
def test_invalid_arguments_exit_with_usage_message(capsys, extra):
    with pytest.raises(SystemExit):
        main(["run", "--data", "in", "--output", "out", *extra])
    assert "usage: latebird run" in capsys.readouterr().err


def test_every_job_is_listed_and_documented(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        jobs()
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text("utf-8")
    assert [name for name in jobs() if f"`{name}`" not in readme] == []
