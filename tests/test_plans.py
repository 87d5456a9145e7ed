"""Physical plans: pushed filters, no needless shuffles, no Python in the hot path."""

from tidemark.operators.dedup import dedup_earliest_rank, with_dense_rank
from tidemark.operators.joins import save_bucketed
from tidemark.plans import history_jobs, keyed_jobs
from tidemark.plans.loads import initial_rows
from tidemark.plans.history_jobs import CUTOFF


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_load_cutoff_is_pushed_and_columns_pruned(spark, data_dir):
    df = initial_rows(history_jobs.source(spark, f"{data_dir}/sf0.001"), "updated_at", CUTOFF).select("id")
    text = plan(df)
    assert "LessThanOrEqual(updated_at" in text and "ReadSchema: struct<id:bigint,updated_at" in text


def test_bucketed_tables_join_without_exchange(spark, data_dir, scratch):
    tables = f"{data_dir}/sf0.001"
    v = save_bucketed(history_jobs.history(spark, tables).select("id", "updated_at"), "v_plan",
                      ["id"], 4, f"{scratch}/v")
    s = save_bucketed(history_jobs.source(spark, tables).select("id", "ref_id"), "s_plan",
                      ["id"], 4, f"{scratch}/s")
    joined = v.join(s, "id")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = joined._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in text and "Exchange" not in text
        assert joined.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_dedup_runs_without_python(spark, data_dir):
    df = dedup_earliest_rank(keyed_jobs.keyed(spark, f"{data_dir}/sf0.001"),
                             ["idxnr", "countnr"], "rndsortts")
    text = plan(df)
    assert "Python" not in text and "ArrowEval" not in text


def test_dense_rank_of_small_keys_shuffles_rows_once(spark):
    rows = spark.range(2000).selectExpr("id % 700 AS k", "id AS time", "'text' AS note")
    text = plan(with_dense_rank(rows, ["k"], "time"))
    assert text.count("Exchange") == 1 and "Join" not in text


def test_timeline_shuffles_the_history_once(spark, data_dir):
    text = plan(history_jobs.version_timeline(spark, f"{data_dir}/sf0.001"))
    assert text.count("Exchange") == 1 and "Join" not in text
