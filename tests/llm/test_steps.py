"""Test that steps restore session config and broadcast models load without the package installed."""

import subprocess
import sys

import numpy as np

from lendmark.llm.language import OneVsOneClassifier
from lendmark.llm.steps import broadcast_with_code, step_settings

WORKER_SCRIPT = """
import pickle, sys
sys.modules["lendmark"] = None
with open(sys.argv[1], "rb") as file:
    tournament = pickle.load(file)
print(tournament.decide(tournament.machines)[0][0])
"""


def test_broadcast_model_works_without_package_installed(spark):
    broadcast_model = broadcast_with_code(
        spark, OneVsOneClassifier(["de", "en"], np.ones((1, 2)))
    )
    assert (
        subprocess.check_output(
            [sys.executable, "-c", WORKER_SCRIPT, broadcast_model._path]
        )
        == b"de\n"
    )


def test_overlapping_steps_restore_session_config_after_last_exit(spark):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    first_step = step_settings(spark)
    second_step = step_settings(spark)
    first_step.__enter__()
    with second_step:
        first_step.__exit__(None, None, None)
        assert spark.conf.get(cleanup_key) == "true"
    assert spark.conf.get(cleanup_key) == "false"
