"""Properties of the version operators, checked against brute-force versions.

Random version logs are made up for the tests: keys, positions, deletes and
values drawn by hypothesis, with repeated deliveries.
"""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import versions as V

_SCHEMA = "k bigint, _version bigint, _is_deleted boolean, batch_id bigint, val int"

logs = st.lists(
    st.tuples(
        st.integers(0, 4),  # key
        st.integers(1, 60),  # position
        st.booleans(),  # delete
        st.integers(0, 3),  # delivering batch
        st.integers(0, 5),  # value
    ),
    min_size=0,
    max_size=40,
)


def _consistent(rows):
    """One content per (key, position): redeliveries repeat the same change."""
    first = {}
    for k, v, d, b, x in rows:
        first.setdefault((k, v), (d, x))
    return [(k, v, *first[(k, v)][:1], b, first[(k, v)][1]) for k, v, d, b, x in rows]


def _brute_current(rows):
    best = {}
    for k, v, d, _b, x in rows:
        if k not in best or v > best[k][0]:
            best[k] = (v, d, x)
    return sorted((k, v, x) for k, (v, d, x) in best.items() if not d)


_settings = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@_settings
@given(logs)
def test_current_state_matches_brute_force(spark, rows):
    rows = _consistent(rows)
    df = spark.createDataFrame(rows, _SCHEMA)
    got = sorted((r["k"], r["_version"], r["val"]) for r in V.current_state(df, "k").collect())
    assert got == _brute_current(rows)


@_settings
@given(logs, st.randoms())
def test_order_copies_and_compaction_do_not_change_current_state(spark, rows, rnd):
    rows = _consistent(rows)
    shuffled = rows + rows[: len(rows) // 2]
    rnd.shuffle(shuffled)
    base = V.current_state(spark.createDataFrame(rows, _SCHEMA), "k")
    other = spark.createDataFrame(shuffled, _SCHEMA)
    compacted = V.compact_versions(other, "k")
    twice = V.compact_versions(compacted, "k")
    key = ("k", "_version", "val")
    want = sorted(tuple(r[c] for c in key) for r in base.collect())
    assert sorted(tuple(r[c] for c in key) for r in V.current_state(other, "k").collect()) == want
    assert sorted(tuple(r[c] for c in key) for r in V.current_state(compacted, "k").collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == sorted(tuple(r) for r in compacted.collect())


@_settings
@given(logs, st.integers(1, 6))
def test_neighbour_version_matches_lag(spark, rows, bits):
    # Tiny segments force the cross-segment carry path.
    rows = _consistent(rows)
    df = V.distinct_versions(spark.createDataFrame(rows, _SCHEMA), "k").select("k", "_version", "val")
    prev = V.neighbour_version(df, "k", ["val"], "previous", segment_bits=bits)
    nxt = V.neighbour_version(df, "k", ["val"], "next", segment_bits=bits)
    per_key = {}
    for k, v, *_ in sorted(set((r[0], r[1]) for r in rows)):
        per_key.setdefault(k, []).append(v)
    values = {(r[0], r[1]): r[4] for r in rows}
    want_prev, want_next = set(), set()
    for k, vs in per_key.items():
        for i, v in enumerate(vs):
            p = vs[i - 1] if i else None
            n = vs[i + 1] if i + 1 < len(vs) else None
            want_prev.add((k, v, p, values[(k, p)] if p else None))
            want_next.add((k, v, n, values[(k, n)] if n else None))
    assert {(r["k"], r["_version"], r["prev_version"], r["prev_val"]) for r in prev.collect()} == want_prev
    assert {(r["k"], r["_version"], r["next_version"], r["next_val"]) for r in nxt.collect()} == want_next


@_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 80), st.one_of(st.none(), st.integers(0, 9))),
             max_size=40, unique_by=lambda t: (t[0], t[1])),
    st.integers(1, 6),
)
def test_carry_last_matches_brute_force(spark, rows, bits):
    df = spark.createDataFrame(rows, "k bigint, o bigint, x int")
    prev = V.carry_last(df, "k", "o", "x", "got", "previous", segment_bits=bits)
    nxt = V.carry_last(df, "k", "o", "x", "got", "next", segment_bits=bits)

    def brute(k, o, before):
        cands = [(oo, x) for kk, oo, x in rows if kk == k and x is not None and (oo < o if before else oo > o)]
        if not cands:
            return None
        return (max(cands) if before else min(cands))[1]

    assert {(r["k"], r["o"], r["got"]) for r in prev.collect()} == {(k, o, brute(k, o, True)) for k, o, _ in rows}
    assert {(r["k"], r["o"], r["got"]) for r in nxt.collect()} == {(k, o, brute(k, o, False)) for k, o, _ in rows}


def test_null_keys_keep_their_neighbours(spark):
    # Versions of a NULL key (a malformed change made up for the test) still
    # see each other across segments.
    df = spark.createDataFrame([(None, 1, 10), (None, 2**40, 20), (1, 5, 30)], "k bigint, _version bigint, val int")
    prev = V.neighbour_version(df, "k", ["val"], "previous", segment_bits=4)
    got = sorted((r["k"] is None, r["_version"], r["prev_val"]) for r in prev.collect())
    assert got == [(False, 5, None), (True, 1, None), (True, 2**40, 10)]
    totals = V.running_totals(df, "k", "_version", ["val"], segment_bits=4)
    assert sorted((r["k"] is None, r["val_total"]) for r in totals.collect()) == [(False, 30), (True, 10), (True, 30)]


@_settings
@given(
    st.lists(st.tuples(st.integers(0, 2), st.integers(0, 80), st.integers(-5, 9)),
             max_size=40, unique_by=lambda t: (t[0], t[1])),
    st.integers(1, 6),
)
def test_running_totals_match_brute_force(spark, rows, bits):
    df = spark.createDataFrame(rows, "k bigint, o bigint, x int")
    got = {(r["k"], r["o"], r["x_total"]) for r in V.running_totals(df, "k", "o", ["x"], segment_bits=bits).collect()}
    want = {(k, o, sum(x2 for k2, o2, x2 in rows if k2 == k and o2 <= o)) for k, o, _ in rows}
    assert got == want
