"""Test that a broadcast model can be unpickled by an interpreter without this package."""

import subprocess
import sys

from jobloom.llm.shipping import share

UNPICKLE_SCRIPT = (
    "import pickle, sys; print(pickle.load(open(sys.argv[1], 'rb')).prefix)"
)


def test_broadcast_model_unpickles_without_package(spark, piece_model, tmp_path):
    command = [
        sys.executable,
        "-I",
        "-c",
        UNPICKLE_SCRIPT,
        share(spark, piece_model)._path,
    ]
    assert (
        subprocess.check_output(command, cwd=tmp_path, text=True, timeout=60)
        == "b' '\n"
    )
