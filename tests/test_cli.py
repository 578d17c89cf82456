import os
import subprocess
import sys
import tempfile


def test_cli_passes_the_day(sf_small):
    scratch = tempfile.mkdtemp(prefix="cli-")
    env = {**os.environ, "PYSPARK_SUBMIT_ARGS":
           f"--conf spark.ui.enabled=false --conf spark.checkpoint.dir={scratch}/ck pyspark-shell"}
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-m", "lessonlake", "member_wide_daily", "--root", sf_small,
                          "--dt", "19990101", "--master", "local[2]"],
                         cwd=repo, env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-2000:]
    assert "member_wide_daily: 0 rows" in out.stdout
