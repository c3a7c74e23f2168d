from contextlib import redirect_stdout
from io import StringIO
from methyloom.operators.cells import clean_cells


def plan(df) -> str:
    out = StringIO()
    with redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_cells_are_cleaned_without_a_hash_table(spark):
    rows = [("s", "a", 0.5), ("s", "a", 0.5), ("s", "b", 0.1), ("s", "b", 0.2), ("s", "c", float("nan")), ("s", "c", 0.3), ("s", "d", None)]
    cells = clean_cells(spark.createDataFrame(rows, "sample_id string, probe_id string, beta double"))
    assert {r.probe_id: r.beta for r in cells.collect()} == {"a": 0.5, "b": None, "c": 0.3, "d": None}
    assert "HashAggregate" not in plan(cells)
