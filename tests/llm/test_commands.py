import pytest

from campustally import cli
from campustally.llm.commands import COMMANDS
from campustally.llm.corpus import PIECE_MODEL
from campustally.llm.tokens import resolve_vocabulary_path
from tests.comparing import assert_same_rows
from tests.llm.corpora import documents


def test_commands_chain_through_saved_tables(spark, tmp_path):
    rows = [(1, "one two three"), (2, "zero one two three")]
    documents(spark, rows).write.parquet(f"{tmp_path}/0")
    model_arg = f"--model-path {resolve_vocabulary_path(PIECE_MODEL)}"
    steps = (
        "cut_repeated_words --min-words 3",
        f"encode {model_arg}",
        f"decode {model_arg}",
    )
    for index, step in enumerate(steps):
        path_args = f"--input-path {tmp_path}/{index} --save {tmp_path}/{index + 1}"
        cli.main([*step.split(), *path_args.split()], COMMANDS)
    decoded_df = spark.read.parquet(f"{tmp_path}/3").select("doc_id", "text")
    assert_same_rows(decoded_df, [rows[0], (2, "zero ")])


def test_help_lists_all_commands(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"], COMMANDS)
    stdout = capsys.readouterr().out
    assert all(command.__name__ in stdout for command in COMMANDS)
