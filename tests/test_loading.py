import pytest

from cadenza.plans import keyed, loading
from cadenza.plans.catalog import users_level_upsert
from tests.oracle import assert_matches_sql


def _tables(spark, root):
    t = loading.final_tables(spark, root)
    return (sorted(r[0] for r in t["time"].select("start_time").collect()),
            sorted(map(tuple, t["users"].collect()), key=repr),
            sorted(map(tuple, t["songplays"].drop("songtable_id").collect()), key=repr),
            sorted(r[0] for r in t["songplays"].select("songtable_id").collect()))


def test_any_batch_split_gives_the_one_shot_tables(spark, sf0001, tmp_path):
    one = str(tmp_path / "one")
    many = str(tmp_path / "many")
    loading.load_incremental(spark, sf0001, one, files_per_batch=10_000)
    loading.load_incremental(spark, sf0001, many, files_per_batch=17)
    a, b = _tables(spark, one), _tables(spark, many)
    assert a == b
    assert a[3] == list(range(1, len(a[3]) + 1))
    upsert = sorted(map(tuple, users_level_upsert(spark, sf0001).collect()), key=repr)
    assert a[1] == upsert
    fact = sorted(map(tuple, keyed.keyed_songplays(spark, sf0001).drop("songtable_id").collect()), key=repr)
    assert a[2] == fact


def test_counts_match_expected_sql(spark, sf0001, tmp_path):
    assert_matches_sql(loading.load_incremental(spark, sf0001, str(tmp_path), files_per_batch=40), sf0001,
                       loading.INCREMENTAL_LOG_LOAD_SQL)


def test_resume_after_partial_run_skips_committed_batches(spark, sf0001, tmp_path):
    root = str(tmp_path / "r")
    first = {r.table_name: r.row_count for r in loading.load_incremental(spark, sf0001, root, 50).collect()}
    before = loading.committed_batches(spark, root)
    again = {r.table_name: r.row_count for r in loading.load_incremental(spark, sf0001, root, 50).collect()}
    assert loading.committed_batches(spark, root) == before
    assert again == first


def test_restart_loads_each_uncommitted_file_once(spark, sf001, tmp_path):
    root = str(tmp_path / "restart")
    first = loading.resume_load(spark, sf001, root)
    assert_matches_sql(first, sf001, loading.RESTART_AFTER_STOP_SQL)
    second = loading.resume_load(spark, sf001, root)
    assert second.count() == 0
    fact = loading.committed_restart_facts(spark, root)
    assert fact.count() == sum(r.plays for r in first.collect())


def test_restart_ignores_facts_of_a_run_that_never_committed(spark, sf001, tmp_path):
    root = str(tmp_path / "restart")
    # A run that stopped after writing facts but before recording its commits.
    read_log = spark.read.parquet(f"{sf001}/play_log.parquet")
    read_log.where("page = 'NextSong'").limit(5).write.parquet(f"{root}/songplays/run=stopped")
    loaded = loading.resume_load(spark, sf001, root)
    fact = loading.committed_restart_facts(spark, root)
    assert fact.count() == sum(r.plays for r in loaded.collect())


def test_batch_plan_is_kept_when_new_files_arrive(spark, sf0001, tmp_path):
    from pyspark.sql import functions as F
    from cadenza.sources.tables import read_input
    root = str(tmp_path / "plan")
    log = read_input(spark, sf0001, "play_log")
    names = sorted(r[0] for r in log.select("log_file").distinct().collect())
    early = log.where(F.col("log_file").isin(names[:-5]))
    first, n_first = loading.file_batches(early, 10, root)
    before = {r.log_file: r.batch for r in first.collect()}
    again, n_again = loading.file_batches(log, 10, root)
    after = {r.log_file: r.batch for r in again.collect()}
    assert all(after[f] == b for f, b in before.items())
    assert n_again == n_first + 1 and {after[f] for f in names[-5:]} == {n_first}


def test_resume_after_a_stop_during_the_first_writes(spark, sf0001, tmp_path):
    # Folders as a stopped write leaves them: there, but without data or marker.
    for name in ("songs", "_plan", "_commits"):
        (tmp_path / name / "_temporary").mkdir(parents=True)
    assert_matches_sql(loading.load_incremental(spark, sf0001, str(tmp_path), files_per_batch=40), sf0001,
                       loading.INCREMENTAL_LOG_LOAD_SQL)


def test_a_batch_scans_only_its_range_of_files(spark, sf0001, tmp_path):
    log = spark.read.parquet(f"{sf0001}/play_log.parquet")
    mapping, _ = loading.file_batches(log, 10, str(tmp_path))
    rows = loading.rows_of_batch(log, mapping, 1)
    names = sorted(r[0] for r in log.select("log_file").distinct().collect())[10:20]
    assert sorted(r[0] for r in rows.select("log_file").distinct().collect()) == names
    # Plans print file names whole only with a longer limit.
    limit = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    spark.conf.set("spark.sql.maxMetadataStringLength", limit)
    assert f"GreaterThanOrEqual(log_file,{names[0]})" in plan and f"LessThanOrEqual(log_file,{names[-1]})" in plan


@pytest.mark.parametrize("left", [["songplays/run=stopped/_temporary"], ["songplays/run=stopped", "commits/run=stopped/_temporary/0"]])
def test_restart_after_a_stop_during_its_first_run(spark, sf0001, tmp_path, left):
    # Folders as a stopped write leaves them: there, but without data or marker.
    for folder in left:
        (tmp_path / folder).mkdir(parents=True)
    loaded = loading.resume_load(spark, sf0001, str(tmp_path))
    assert_matches_sql(loaded, sf0001, loading.RESTART_AFTER_STOP_SQL)
    assert loading.resume_load(spark, sf0001, str(tmp_path)).count() == 0
    assert loading.committed_restart_facts(spark, str(tmp_path)).count() == sum(r.plays for r in loaded.collect())


def test_a_batch_stores_only_users_who_played(spark, sf0001, tmp_path, monkeypatch):
    from cadenza.sources.tables import read_input
    monkeypatch.setattr(loading, "WHOLE_USERS_EVERY", 3)
    root = str(tmp_path)
    loading.load_incremental(spark, sf0001, root, files_per_batch=12)
    log = read_input(spark, sf0001, "play_log").where("page = 'NextSong' AND try_cast(userId AS bigint) IS NOT NULL")
    mapping, batches = loading.file_batches(log, 12, root)
    assert batches > 4
    for batch in range(batches):
        stored = spark.read.parquet(f"{root}/users/batch={batch:05d}")
        assert stored.count() == loading.rows_of_batch(log, mapping, batch).select("userId").distinct().count()
    upsert = sorted(map(tuple, users_level_upsert(spark, sf0001).collect()), key=repr)
    assert sorted(map(tuple, loading.final_tables(spark, root)["users"].collect()), key=repr) == upsert
