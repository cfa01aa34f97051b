"""The command-line runner: argument handling and a job written to a folder."""

import pytest

from tripflow import cli


def test_every_job_has_a_plan_function():
    assert all(callable(f) for f in cli.JOBS.values())


def test_run_writes_result(spark, small_dir, scratch):
    args = cli.parse_args(["rolling_sum", "--data-dir", small_dir, "--output", scratch + "/out", "--param", "n=2"])
    df = cli.run(spark, args)
    df.write.parquet(args.output)
    assert spark.read.parquet(args.output).count() == df.count() > 0
