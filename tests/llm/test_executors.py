"""Verify that jobs run without the package installed on executors."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import nightcatch

JOBS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from nightcatch.llm import queries
from nightcatch.session import build_session

spark = build_session({"spark.master": "local[4]", "spark.sql.shuffle.partitions": "4"})
for job in (queries.spelling_variants, queries.approximate_neighbours, queries.whitened_embeddings):
    assert job(spark, sys.argv[2]).toArrow().num_rows
"""


def test_jobs_that_serialize_trees_and_models_run_without_package_on_executors(
    sample, tmp_path
):
    environment = {
        name: value for name, value in os.environ.items() if name != "PYTHONPATH"
    }
    root = Path(nightcatch.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", JOBS_SCRIPT, str(root), sample],
        cwd=tmp_path,
        env=environment,
        check=True,
    )
