"""Tests that models pickled by value work in a process that cannot import this package."""

from __future__ import annotations

import pickle
import subprocess
import sys

import pyarrow as pa
import pytest

from millwright.llm.sharing import PickleByValue

STANDALONE_ENCODE_SCRIPT = """
import pickle, sys, pyarrow
sys.modules["millwright"] = None
print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(sys.argv[1:])).values.tolist())
"""


@pytest.mark.parametrize("name", ["tokenizer", "unigram"])
def test_pickled_encoder_runs_without_package_installed(request, name):
    encoder = request.getfixturevalue(name)
    text = "Some words, and más."
    command = [sys.executable, "-c", STANDALONE_ENCODE_SCRIPT, text]
    stdout = subprocess.check_output(
        command, input=pickle.dumps(PickleByValue(encoder))
    )
    assert stdout.decode().strip() == str(
        encoder.encode(pa.array([text])).values.tolist()
    )
