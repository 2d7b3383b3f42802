from cadenza.session import checkpoint_root, ensure_checkpoint_dir, work_dir


def test_work_folders_live_under_the_shared_checkpoint_root(spark):
    root = checkpoint_root(spark)
    assert ensure_checkpoint_dir(spark) == root
    a, b = work_dir(spark, "job"), work_dir(spark, "job")
    assert a != b
    assert a.startswith(f"{root}/cadenza-work/job/") and b.startswith(f"{root}/cadenza-work/job/")
    assert spark.sparkContext.getCheckpointDir()


def test_sessions_compute_calendars_in_utc(spark):
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
