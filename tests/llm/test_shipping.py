"""Test that code is serialized with tasks, so operators run on executors without the package."""

import os
import subprocess
import sys
from pathlib import Path

import riskloom

JOB_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from riskloom.llm.lm_scoring import LanguageModel
from riskloom.llm.maxent import Design
from riskloom.session import build_session

spark = build_session(settings={"spark.master": "local[1]", "spark.sql.shuffle.partitions": "1"})
docs = spark.sql("SELECT 1 AS doc_id, 'two words' AS text")
assert LanguageModel(docs, Design(4, 4), mixing_rounds=1).score(docs).first().n_known == 3
"""


def test_model_runs_on_executors_without_package_installed(tmp_path):
    command = [
        sys.executable,
        "-c",
        JOB_SCRIPT,
        str(Path(riskloom.__file__).parents[1]),
    ]
    subprocess.run(
        command, cwd=tmp_path, env=os.environ | {"PYTHONPATH": ""}, check=True
    )
