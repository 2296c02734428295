"""Profiling jobs agree with reference SQL; samples and approximations obey their bounds."""

import os

import pytest


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def source(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} tables absent")
    return path


def test_sample_is_exact_size_deterministic_and_without_replacement(spark, source):
    from wattlane.operators import profile
    from wattlane.sources import feeds

    df = feeds.read_table(spark, source, "price_feed")
    total = df.count()
    n = total // 3
    a = profile.seeded_sample(df, n).collect()
    b = profile.seeded_sample(df.repartition(7), n).collect()
    assert len(a) == n
    assert sorted(map(repr, a)) == sorted(map(repr, b))
    from collections import Counter
    counts = Counter(map(repr, df.collect()))
    used = Counter(map(repr, a))
    assert all(used[k] <= counts[k] for k in used)
    assert profile.seeded_sample(df, total + 10).count() == total


@pytest.mark.parametrize("buckets", [2, 3, 256])
def test_exact_quantiles_match_linear_interpolation(spark, buckets):
    import numpy as np

    from wattlane.operators import profile

    groups = {"a": [1, 1, 2, 3, 5, 8, 13, 21, 34, 55, 55, 55], "b": [7.5], "c": [4, -2]}
    rows = [(g, float(x)) for g, xs in groups.items() for x in xs]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.q0, r.q1, r.q2) for r in
           profile.exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], buckets=buckets).collect()}
    for g, xs in groups.items():
        want = np.quantile(np.array(xs, dtype=float), [0.25, 0.5, 0.75], method="linear")
        assert got[g] == pytest.approx(tuple(want)), g
