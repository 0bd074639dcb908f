"""Executors must not need the package: task-side code travels with the job."""

import os
import subprocess
import sys
import tempfile
import textwrap

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_python_in_tasks_runs_without_the_package_on_executors(data_root):
    script = textwrap.dedent(
        f"""
        import sys
        sys.path.insert(0, {REPO!r})
        from pyspark.sql import SparkSession
        from marketlens.plans import geography, reach, reviews, sales
        spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
                 .config("spark.sql.shuffle.partitions", "4").getOrCreate())
        base = {os.path.join(data_root, "sf0.001")!r}
        for job in (reviews.run_review_word_counts, geography.run_zip_city_canonical,
                    reach.run_approx_top_sellers, sales.run_category_pair_counts):
            job(spark, base).collect()
        spark.stop()
        print("ok")
        """
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    cwd = tempfile.mkdtemp(prefix="marketlens-cwd-")
    out = subprocess.run([sys.executable, "-c", script], cwd=cwd, env=env, capture_output=True, text=True, timeout=600)
    assert out.returncode == 0, out.stderr[-3000:]
    assert out.stdout.strip().endswith("ok")
