"""Tests for the corpus CLI. The credential and phone number are fake."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from claimloom.llm.cli import PROGRAM, main
from claimloom.llm.pseudonyms import SECRET_CONFIG_KEY
from claimloom.session import session_settings

SENSITIVE_TEXT = "token = madeup, call 212-555-0100"


@pytest.fixture
def run(spark, tmp_path):
    """Write a ``docs`` table to ``tmp_path`` and provide a command runner that returns the first output row."""
    pq.write_table(
        pa.table({"doc_id": [1], "text": [SENSITIVE_TEXT]}), tmp_path / "docs"
    )

    def run_command(command: str, output: str) -> dict:
        main([*command.format(tmp_path).split(), "--output", str(tmp_path / output)])
        return pq.read_table(tmp_path / output).to_pylist()[0]

    return run_command


@pytest.mark.parametrize("name", PROGRAM.commands)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"claimloom.llm {name}" in capsys.readouterr().out


def test_find_secrets_accepts_saved_index(run):
    run("index-trigrams {0}/docs", "index")
    result = run("find-secrets {0}/docs --index {0}/index", "found")
    assert result["secrets"] == [{"kind": "assign", "start": 0, "end": 14}]


def test_pseudonymize_requires_secret_key_and_is_reversible(spark, run):
    with pytest.raises(SystemExit, match=SECRET_CONFIG_KEY):
        run("pseudonymize {0}/docs", "hidden")
    with session_settings(spark, {SECRET_CONFIG_KEY: "made-up key"}):
        assert run("pseudonymize {0}/docs", "hidden")["text"] != SENSITIVE_TEXT
        assert (
            run("pseudonymize {0}/hidden --reveal", "revealed")["text"]
            == SENSITIVE_TEXT
        )
