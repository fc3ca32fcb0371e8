"""Generic operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import datetime as dt
import random


from service_adoption.operators.history import latest_by_key, next_time_by_key
from service_adoption.operators.keys import duplicate_keys, rows_without_reference, split_on_key
from service_adoption.operators.running import totals_from_largest


def test_totals_from_largest_matches_brute_force(spark):
    rnd = random.Random(7)
    keys = sorted(rnd.sample(range(-3000, 200_000), 400)) + [0]
    rows = [(k, rnd.randint(0, 9), rnd.randint(0, 1000)) for k in keys]
    df = spark.createDataFrame(rows + [(None, 5, 5)], "k int, a long, b long")
    got = {r.k: (r.cum_a, r.cum_b, r.total_a) for r in
           totals_from_largest(df, "k", ("a", "b"), block_bits=6).collect()}
    total_a = sum(a for _, a, _ in rows)
    for k, _, _ in rows:
        assert got[k] == (sum(a for kk, a, _ in rows if kk >= k), sum(b for kk, _, b in rows if kk >= k),
                          total_a)
    assert None not in got


def test_next_time_by_key_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2025, 1, 1)
    rows = {(rnd.randint(1, 5), base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 6))) for _ in range(300)}
    df = spark.createDataFrame(sorted(rows), "k long, ts timestamp_ntz")
    got = {(r.k, r.ts): r.nxt for r in next_time_by_key(df, "k", "ts", "nxt").collect()}
    for k, ts in rows:
        later = [t for kk, t in rows if kk == k and t > ts]
        assert got[(k, ts)] == (min(later) if later else None)


def test_latest_by_key_picks_greatest_order(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 5, None), (2, 5, "x")],
                               "k long, o long, v string")
    got = {r.k: (r.o, r.v) for r in latest_by_key(df, "k", ["o"], ["v"]).collect()}
    assert got == {1: (3, "c"), 2: (5, "x")}


def test_key_checks_on_repeated_and_null_keys(spark):
    # Made-up rows: id 2 twice as an exact copy, id 3 twice with different values, two NULL ids.
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (2, "b"), (3, "c"), (3, "d"), (None, "e"), (None, "e")],
        "id long, v string")
    dups = {r.key_value: (r.occurrences, r.distinct_rows) for r in duplicate_keys(df, "id").collect()}
    assert dups == {2: (2, 1), 3: (2, 2), None: (2, 1)}
    good, bad = split_on_key(df, "id")
    assert sorted(r.id for r in good.collect()) == [1]
    assert bad.count() == 6
    ref = spark.createDataFrame([(1,), (3,)], "id long")
    assert sorted((r.id for r in rows_without_reference(df, "id", ref, "id").collect()),
                  key=lambda x: (x is None, x)) == [2, 2, None, None]


def test_previous_value_by_key_matches_brute_force(spark):
    from service_adoption.operators.history import previous_value_by_key
    rnd = random.Random(11)
    base = dt.datetime(2025, 3, 1)
    rows = [(rnd.randint(1, 4), i, base + dt.timedelta(minutes=rnd.randint(0, 60 * 24 * 4)),
             rnd.choice("abc")) for i in range(250)]
    # Ties in time on purpose: the id orders them.
    rows += [(1, 1000, rows[0][2], "z"), (1, 1001, rows[0][2], "y")]
    df = spark.createDataFrame(rows, "k long, id long, ts timestamp_ntz, v string")
    got = {r.id: r.prev for r in previous_value_by_key(df, "k", "ts", "id", "v", "prev").collect()}
    for k, i, ts, _ in rows:
        earlier = sorted((t, j, v) for kk, j, t, v in rows if kk == k and (t, j) < (ts, i))
        assert got[i] == (earlier[-1][2] if earlier else None)
