"""Hard negatives against a full comparison, and the intervals that spare most of it."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadfunnel.llm.hard_negatives import Anchor, Rows, code_vectors, hard_negatives, rotation

SCHEMA = "vec_id long, label int, embedding array<float>, rank string"


def brute_negatives(rows, every=10, positives=5, negatives=5):
    rows = [(vec, label, np.array([math.floor(256 * float(np.float32(x))) for x in values])) for vec, label, values in rows]
    found = set()
    for anchor, label, vector in rows:
        if anchor % every:
            continue
        ranked = sorted((-int(vector @ other), vec, kind) for vec, kind, other in rows if vec != anchor)
        for goal, positive, _ in [row for row in ranked if row[2] == label][:positives]:
            fits = [row for row in ranked if row[2] != label and -80 * goal <= -100 * row[0] <= -100 * goal]
            found |= {(anchor, positive, at, vec, -goal, -score) for at, (score, vec, _) in enumerate(fits[:negatives], 1)}
    return found


@pytest.mark.parametrize("size", [3, 64, 100])
def test_equals_a_full_comparison(spark, size):
    rng = np.random.default_rng(size)
    rows = [(n, int(rng.integers(0, 4) ** 0.5), rng.normal(size=size).tolist()) for n in range(700)]
    rows += [(1000 + n, n % 2, rows[0][2]) for n in range(60)]  # many equal vectors, so many ties
    odd = [(5000, None, rows[0][2], ""), (5010, 1, None, ""), (5020, 1, [math.nan] * size, ""), (5030, 1, [None] * size, ""), (5040, 1, [math.inf] * size, "")]
    df = spark.createDataFrame([*[(*row, "") for row in rows], *odd], SCHEMA).repartition(5)
    got = [tuple(row) for row in hard_negatives(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_negatives(rows)


def test_intervals_hold_every_score_and_rule_out_most_vectors(spark):
    rng = np.random.default_rng(1)
    df = spark.createDataFrame([(n, 1, (rng.normal(size=64) / 8).tolist(), "") for n in range(2000)], SCHEMA)
    rows = Rows(code_vectors(df, 256).toArrow().to_batches())
    low, high = Anchor(rows.vectors[0].astype(float), rotation(64)).intervals(rows)
    scores = rows.vectors @ rows.vectors[0]
    assert ((low <= scores) & (scores <= high)).all()
    assert (high >= np.sort(scores)[-6]).mean() < 0.25


def test_nothing_to_search_gives_no_rows(spark):
    rows = spark.createDataFrame([(0, 1, [1.0], ""), (1, 2, [1.0], "")], SCHEMA)
    assert hard_negatives(rows.limit(0), F.lit(True)).count() == 0
    assert hard_negatives(rows, F.lit(True)).count() == 0  # no positives
