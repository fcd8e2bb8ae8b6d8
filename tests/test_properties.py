"""Randomized checks against brute-force Python versions, on small rows with NULLs and repeats."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tripmart.functions.keys import surrogate_key
from tripmart.operators.dedup import keep_first

small = st.one_of(st.none(), st.integers(min_value=-2, max_value=2))
rows = st.lists(st.tuples(small, small, small, small), min_size=0, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


def _brute_keep_first(data, key_idx, order_idx, ascending):
    """Per key, the row smallest under (order column, then every other column), NULLs last."""
    def sort_key(row):
        parts = []
        for i in [order_idx] + [j for j in range(len(row)) if j not in key_idx and j != order_idx]:
            v = row[i]
            if i == order_idx and not ascending:
                parts.append((v is None, -(v or 0)))
            else:
                parts.append((v is None, v or 0))
        return parts
    best = {}
    for row in data:
        k = tuple(row[i] for i in key_idx)
        if k not in best or sort_key(row) < sort_key(best[k]):
            best[k] = row
    return sorted(best.values(), key=repr)


@SETTINGS
@given(data=rows, ascending=st.booleans())
def test_keep_first_matches_brute_force(spark, data, ascending):
    df = spark.createDataFrame(data, "a int, b int, c int, d int")
    got = sorted((tuple(r) for r in keep_first(df, ["a", "b"], [("c", ascending)]).collect()), key=repr)
    assert got == _brute_keep_first(data, (0, 1), 2, ascending)


@SETTINGS
@given(data=st.lists(st.tuples(small, st.one_of(st.none(), st.text(max_size=3))), max_size=20))
def test_surrogate_key_is_injective(spark, data):
    df = spark.createDataFrame(data, "a int, s string")
    pairs = {(tuple(r[:2]), r[2]) for r in df.select("a", "s", surrogate_key("a", "s")).collect()}
    by_key = {}
    for tup, key in pairs:
        by_key.setdefault(key, set()).add(tup)
    assert all(len(v) == 1 for v in by_key.values())
