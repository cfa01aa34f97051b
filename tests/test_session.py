"""Work folders come from the session's checkpoint directory."""

from tripflow.session import checkpoint_root, work_dir


def test_work_dirs_live_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir().rstrip("/")
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a.startswith(root + "/job-") and b.startswith(root + "/job-") and a != b
