"""Jobs in a local session that names no checkpoint folder."""

import os
import subprocess
import sys

import pytest

SCRIPT = """
import sys
from importlib import import_module
from cumulus.session import build_session
module, job, data_dir = sys.argv[1:]
spark = build_session("local[4]", 4)
assert spark.conf.get("spark.checkpoint.dir", None) is None
assert getattr(import_module(module), job)(spark, data_dir).count() > 0
"""


@pytest.mark.parametrize("job", ["player_graph_components", "player_pagerank", "actor_costar_distance"])
def test_job_makes_its_own_folder(sf0001, tmp_path, job):
    bare = os.environ | {"SPARK_CONF_DIR": str(tmp_path)}  # no defaults of this machine
    subprocess.run([sys.executable, "-c", SCRIPT, "cumulus.plans.network", job, sf0001], check=True, env=bare)
