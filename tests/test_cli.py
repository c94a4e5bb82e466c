import inspect
from unittest.mock import create_autospec

import pytest

from campustally import cli
from tests.building import url, write_text_files
from tests.comparing import assert_same_rows


def test_runs_job_from_command_line(spark, tmp_path, capsys):
    input_path = write_text_files(
        tmp_path / "in", [url("java/ada"), url("java/bo"), "broken"]
    )
    cli.main(
        f"write_top_teachers --input-path {input_path} --checkpoint-path {tmp_path}/kept "
        f"--output-path {tmp_path}/out --limit 1 --malformed-path {tmp_path}/aside".split()
    )
    assert "ada" in capsys.readouterr().out
    assert_same_rows(spark.read.text(f"{tmp_path}/out"), [("(java,(ada,1))", "java")])
    assert spark.read.parquet(f"{tmp_path}/aside").count() == 1


def test_result_can_be_queried_and_saved(spark, tmp_path):
    input_path = write_text_files(tmp_path / "in", ["de,x", "fr,y"])
    options = f"--input-path {input_path} --names de=Germany --default ? --save {tmp_path}/out"
    cli.main(
        [
            "label_countries",
            *options.split(),
            "--sql",
            "SELECT upper(label) c FROM result",
        ]
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [("GERMANY",), ("?",)])


def test_geometric_mean_functions_are_callable_from_sql(spark, tmp_path):
    input_path = write_text_files(tmp_path / "in", ["2", "8", "-1", "-9"])
    sql = "SELECT gm(avg(gm_log(line)), sum(gm_sign(line))) m FROM measurements GROUP BY len(line)"
    options = f"--input-path {input_path} --save {tmp_path}/out"
    cli.main(["geometric_mean_of_files", *options.split(), "--sql", sql])
    assert_same_rows(spark.read.parquet(f"{tmp_path}/out"), [(4.0,), (3.0,)])


def test_commands_pass_default_arguments_to_jobs(spark, monkeypatch):
    for job in cli.JOBS:
        parameters = list(inspect.signature(job).parameters.values())[1:]
        expected = {p.name: p.default for p in parameters if p.default is not p.empty}
        required = [
            f"--{p.name.replace('_', '-')}=x"
            for p in parameters
            if p.name not in expected
        ]
        mock_job = create_autospec(job)
        mock_job.__doc__ = job.__doc__
        monkeypatch.setattr(cli, "JOBS", [mock_job])
        cli.main([job.__name__, *required])
        assert expected.items() <= mock_job.call_args.kwargs.items()


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(job.__name__ in help_text for job in cli.JOBS)
