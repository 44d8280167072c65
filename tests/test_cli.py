from pathlib import Path

import pytest

from offerlens import cli
from tests.support import assert_same_rows

JOBS = cli.find_jobs()


def test_every_job_is_listed_and_documented(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


@pytest.mark.parametrize("assignment", ["nope=1", "k.deeper=1", "k=many"])
def test_invalid_setting_exits_with_usage_error(assignment):
    with pytest.raises(SystemExit):
        cli.main(
            [
                "run",
                "top_targets",
                "--input",
                "in",
                "--output",
                "out",
                "--set",
                assignment,
            ]
        )


def test_result_is_stored_under_job_name(tiny_dir, store, capsys):
    cli.main(
        [
            "run",
            "top_targets",
            "--input",
            tiny_dir,
            "--output",
            store.root,
            "--set",
            "k=2",
        ]
    )
    assert {row.place for row in store.read("top_targets").collect()} == {1, 2}
    assert "rating_account_id" in capsys.readouterr().out


def test_loaded_tables_can_be_used_as_input(spark, tiny_dir, store):
    cli.main(["run", "load_source_tables", "--input", tiny_dir, "--output", store.root])
    cli.main(["run", "attach_usage", "--input", store.root, "--output", store.root])
    assert_same_rows(
        store.read("attach_usage").toArrow(),
        JOBS["attach_usage"](spark, tiny_dir).toArrow(),
    )
