"""Hard negatives compared with a search through all scores. All vectors are made up."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotaline.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, components string, part int"


def _expected(rows, count=5):
    usable = [r for r in rows if r[0] is not None and r[2] is not None and r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    width = max((len(r[1]) for r in usable), default=0)
    whole = [[math.floor(256 * float(np.float32(x))) for x in r[1]] + [0] * (width - len(r[1])) for r in usable]
    result = set()
    for (anchor, _, label, *_), vector in zip(usable, whole, strict=True):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, w, strict=True)), r[0], r[2]) for r, w in zip(usable, whole, strict=True))
        for best, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:count]:
            near = [s for s in scored if s[2] != label and -80 * best <= -100 * s[0] <= -100 * best][:count]
            result |= {(anchor, positive, i + 1, other, -best, -score) for i, (score, other, _) in enumerate(near)}
    return result


def _mined(spark, rows):
    vectors = spark.createDataFrame([(*r, "c", 1) for r in rows], SCHEMA)
    return [tuple(r) for r in hard_negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]


@pytest.mark.parametrize("components", [500, 300_000])
def test_same_as_all_scores(spark, monkeypatch, components):
    monkeypatch.setattr(hard_negatives, "PART_COMPONENTS", components)
    draw = np.random.default_rng(3)
    rows = [(i, (draw.normal(size=12) + (i % 4 == 0)).tolist(), int(draw.integers(3))) for i in range(300)]
    rows += [(i, rows[7][1], i % 2) for i in range(300, 340)]
    result = _mined(spark, rows)
    assert len(result) == len(set(result)) and set(result) == _expected(rows)
    assert result


def test_odd_rows(spark):
    one = [1.0, 0.5]
    rows = [(0, one, 1), (1, one, 1), (2, one, 2), (3, [1.0], 2), (4, None, 2), (5, [None, 1.0], 2), (6, [math.inf, 1.0], 2), (7, [math.nan, 1.0], 2)]
    rows += [(8, one, None), (None, one, 2), (9, [], 2), (20, [-1.0, 0.0], 3)]
    assert set(_mined(spark, rows)) == _expected(rows) == {(0, 1, 1, 2, 81920, 81920), (0, 1, 2, 3, 81920, 65536)}
    assert _mined(spark, rows[4:8]) == [] and _mined(spark, []) == []
