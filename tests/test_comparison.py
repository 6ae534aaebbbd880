"""Changes between two versions of tables, on hand-made rows."""

from __future__ import annotations

from hirescope.plans.comparison import compare_tables


def test_counts_and_rows_of_changes(spark, tmp_path):
    columns = "id long, name string"
    old = [(1, "same"), (2, "old"), (3, "thrice"), (3, "thrice"), (3, "thrice"), (4, "gone"), (5, None), (None, "x")]
    new = [(1, "same"), (2, "new"), (3, "thrice"), (5, None), (6, "more"), (6, "more"), (None, "x")]
    tables = [{"a": spark.createDataFrame(rows, columns), "b": spark.createDataFrame([], columns)} for rows in (old, new)]
    got = {r.table_name: r for r in compare_tables(*tables, f"{tmp_path}/changes").collect()}
    assert tuple(got["a"]) == ("a", 8, 7, 3, 4, 2)
    assert tuple(got["b"]) == ("b", 0, 0, 0, 0, 0)
    written = {tuple(r) for r in spark.read.parquet(f"{tmp_path}/changes/a").collect()}
    assert written == {(2, "old", -1), (2, "new", 1), (3, "thrice", -2), (4, "gone", -1), (6, "more", 2)}
