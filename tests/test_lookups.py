from cadenza.plans import lookups, serving
from cadenza.sources.tables import read_input
from tests.oracle import assert_matches_sql


def _scans(df):
    """Rows that the plan's scans put out, after running it."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    plans = [leaves.apply(i) for i in range(leaves.size())]
    plans = [p.plan() if "QueryStage" in p.nodeName() else p for p in plans]
    return sum(p.metrics().apply("numOutputRows").value() for p in plans)


def test_answers_match_expected_sql_and_tables_are_dropped(spark, sf001):
    before = {t.name for t in spark.catalog.listTables()}
    assert_matches_sql(lookups.serving_stored_lookups(spark, sf001), sf001, lookups.SERVING_STORED_LOOKUPS_SQL)
    assert {t.name for t in spark.catalog.listTables()} == before


def test_absent_keys_give_no_rows(spark, sf0001):
    found = lookups.serving_stored_lookups(spark, sf0001, session_id=-1, item=0, playlist_session=-1, user_id=1, title="no such title")
    assert found.count() == 0


def test_a_lookup_reads_one_folder(spark, sf001):
    extract = serving.extract_with_order(read_input(spark, sf001, "activity_csv_lines"))
    table = lookups.StoredTable(serving.by_session(extract), "lookup_plan_test", ["session_id"], ["itemInSession"], 16)
    try:
        session = table.rows().first().session_id
        found = table.rows_of(session)
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(folder" in plan and "EqualTo(session_id" in plan
        assert 0 < _scans(found) < table.rows().count() / 4
        assert found.count() == table.rows().where(f"session_id = {session}").count()
        assert table.rows_of(None).count() == 0
    finally:
        table.drop()
