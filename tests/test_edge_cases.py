"""Edge cases built from small made-up rows."""

from cadenza.plans import keyed, serving, warehouse
from cadenza.schemas import CSV_EVENT_FIELDS, TEXT_LINES
from tests.test_keyed import _log


def test_empty_user_id_is_a_warehouse_user(spark):
    log = _log(spark, [dict(userId="", ts=1, level="free", log_file="f"),
                       dict(userId=None, ts=2, level="free", log_file="f")])
    users = warehouse.users(warehouse.staging_events(log)).collect()
    assert [u.user_id for u in users] == [""]


def test_non_play_row_with_an_artist_stays_in_the_extract(spark):
    header = ",".join(CSV_EVENT_FIELDS)
    vals = dict.fromkeys(CSV_EVENT_FIELDS, "")
    vals.update(artist="Band", page="Home", sessionId="1", itemInSession="0", length="1.0", userId="3")
    line = ",".join(vals[c] for c in CSV_EVENT_FIELDS)
    lines = spark.createDataFrame([("a.csv", 1, header), ("a.csv", 2, line)], TEXT_LINES)
    assert serving.extract(lines).count() == 1


def test_warehouse_rerun_without_reset_appends(spark, sf0001, tmp_path):
    out = str(tmp_path / "wh")
    first = {r.table_name: r.row_count for r in warehouse.load_star(spark, sf0001, out).collect()}
    again = {r.table_name: r.row_count for r in warehouse.load_star(spark, sf0001, out, reset=False).collect()}
    assert again == {k: 2 * v for k, v in first.items()}
    reset = {r.table_name: r.row_count for r in warehouse.load_star(spark, sf0001, out).collect()}
    assert reset == first


def test_written_star_is_queryable_with_sql(spark, sf0001, tmp_path):
    from cadenza.sinks import register_tables
    out = str(tmp_path / "keyed")
    keyed.load_star(spark, sf0001, out)
    names = register_tables(spark, "keyed_test", {t: f"{out}/{t}" for t in ("songs", "songplays")})
    assert register_tables(spark, "keyed_test", {"songs": f"{out}/songs"}) == ["keyed_test.songs"]
    assert names == ["keyed_test.songs", "keyed_test.songplays"]
    n = spark.sql("SELECT count(*) FROM keyed_test.songplays p JOIN keyed_test.songs s USING (song_id)").first()[0]
    matched = spark.read.parquet(f"{out}/songplays").where("song_id IS NOT NULL").count()
    assert n == matched


def test_a_managed_table_is_never_replaced(spark, tmp_path):
    import pytest
    from cadenza.sinks import register_tables
    import uuid
    db = f"keep_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path / 'db'}'")
    spark.range(3).write.saveAsTable(f"{db}.kept")
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="not an external table"):
        register_tables(spark, db, {"kept": str(tmp_path / "other")})
    assert spark.table(f"{db}.kept").count() == 3


def test_jdbc_writer_options_batch_and_bound_connections():
    from cadenza.sinks import jdbc_options
    # Made-up connection settings; nothing connects.
    opts = jdbc_options("jdbc:postgresql://db/music", "songplays", batch_size=5000, partitions=4,
                        extra={"user": "loader"})
    assert opts["batchsize"] == "5000" and opts["numPartitions"] == "4"
    assert opts["dbtable"] == "songplays" and opts["user"] == "loader"
