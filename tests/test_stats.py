"""Column summaries of tables without rows."""

from tidemark.operators.stats import describe_columns, summarize_columns


def test_empty_tables_have_a_row_per_column(spark):
    empty = spark.createDataFrame([], "qty int, price double")
    expected = {("qty", 0, None), ("price", 0, None)}
    for found in (describe_columns(empty, ["qty", "price"]), summarize_columns(empty, ["qty", "price"]),
                  summarize_columns(empty, ["qty", "price"], exact=True)):
        assert {(row["column"], row["count"], row["max"]) for row in found.collect()} == expected


def test_columns_without_values_count_nothing(spark):
    rows = spark.createDataFrame([(None, 1.5), (None, 2.5)], "qty int, price double")
    found = {row["column"]: tuple(row)[1:] for row in summarize_columns(rows, ["qty", "price"], exact=True).collect()}
    assert found["qty"] == (0, None, None, None, None, None, None, None)
    assert found["price"][0] == 2 and found["price"][6] == 2.0
