import numpy as np
import pandas as pd
from methyloom.operators.panels import marker_panel


def test_tubes_without_variance_or_contrast(spark):
    tubes = spark.createDataFrame([("a1", "a"), ("a2", "a"), ("b1", "b"), ("b2", "b")], "sample_id string, cell_type string")
    rows = [("apart", 0.1, 0.1, 0.7, 0.7), ("equal", 0.3, 0.3, 0.3, 0.3), ("noisy", 0.1, 0.7, 0.2, 0.9), ("one_type", 0.1, 0.1, None, None)]
    cells = spark.createDataFrame([(s, p, v) for p, *vs in rows for s, v in zip(["a1", "a2", "b1", "b2"], vs)], "sample_id string, probe_id string, beta double")
    got = sorted(map(tuple, marker_panel(cells, tubes, "made", 5).collect()))
    assert got == [("made", "a", "apart", 0.1), ("made", "b", "apart", 0.7)]
