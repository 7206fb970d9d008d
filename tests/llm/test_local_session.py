"""Corpus jobs in a local session that names no checkpoint folder."""

import os
import subprocess
import sys

import pytest

SCRIPT = """
import sys
from cumulus.llm import queries
from cumulus.session import build_session
spark = build_session("local[4]", 4)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert getattr(queries, sys.argv[1])(spark, sys.argv[2]).count() > 0
"""


@pytest.mark.parametrize("job", ["mix_domains", "duplicate_vectors", "duplicate_documents", "personal_data"])
def test_job_makes_its_own_folder(sf0001, tmp_path, job):
    bare = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}  # no defaults of this machine
    subprocess.run([sys.executable, "-c", SCRIPT, job, sf0001], check=True, env=bare)
