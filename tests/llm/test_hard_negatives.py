"""Mined hard negatives against a plain version of the rule. All vectors are made up."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from carepulse.llm import hard_negatives as mining

VECTORS = "vec_id long, embedding array<double>, label int, score string, components int"


def plain(rows, anchors):
    known = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label, *_ in rows if None not in (i, label, v) and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for anchor in anchors:
        own = sorted((label, v) for i, label, v in known if i == anchor)
        if not own:
            continue
        label, vector = own[0]
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, other, v in known)
        positives = [(i, -s) for s, i, other in scored if other == label and i != anchor][:5]
        for place, (positive, p) in enumerate(positives, 1):
            found = [(i, -s) for s, i, other in scored if other != label and 30 * p <= -100 * s <= 90 * p][:10]
            out += [(anchor, positive, rank, i, p, s, place) for rank, (i, s) in enumerate(found, 1)]
    return sorted(out)


def made_up_rows():
    random.seed(9)
    centres = [[random.gauss(0, 0.2) for _ in range(19)] for _ in range(3)]
    rows = [(k, [x + random.gauss(0, 0.15) for x in centres[k % 3]], k % 4, "x", 1) for k in range(300)]
    rows += [(300, None, 1, "x", 1), (301, [0.1] * 19, None, "x", 1), (None, [0.1] * 19, 1, "x", 1), (302, [0.1, None], 1, "x", 1)]
    rows += [(303, [math.nan] * 19, 1, "x", 1), (304, [math.inf] * 19, 1, "x", 1), (305, [], 1, "x", 1), (306, [0.9, -0.9], 2, "x", 1)]
    rows += [(307, [1e6, -1e6, 3.0], 1, "x", 1), (308, [0.0] * 19, 3, "x", 1), (309, [0.3] * 19, 77, "x", 1)]
    return rows + rows[:30] + [(5, [0.2] * 19, 2, "x", 1)]


@pytest.mark.parametrize("per_pass", [2048, 7])
def test_mined_rows_are_those_of_the_plain_rule(spark, monkeypatch, per_pass):
    monkeypatch.setattr(mining, "ANCHORS_PER_PASS", per_pass)
    monkeypatch.setattr(mining, "_TOGETHER", 3)
    rows = made_up_rows()
    anchors = [*range(0, 60, 5), *range(300, 312)]
    vectors = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = mining.hard_negatives(vectors, spark.createDataFrame([(x,) for x in [*anchors, 0, None]], "vec_id long"))
    assert sorted(map(tuple, found.collect())) == plain(rows, anchors)


def test_looked_up_scores_are_inner_products():
    random = np.random.default_rng(1)
    for most in (1, 200, 2**20):
        anchors, rows = random.integers(-most, most, (5, 24)), random.integers(-most, most, (40, 24))
        assert (mining.looked_up_scores(mining.bit_planes(rows), mining.subset_sums(anchors)) == rows @ anchors.T).all()


def test_no_rows(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert mining.hard_negatives(empty, empty.select("vec_id")).collect() == []
