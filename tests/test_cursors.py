import datetime as dt
import random

import pytest

from ledgerflow.sources.cursors import ts_cursor_batches
from ledgerflow.operators.ranking import global_position


def brute_force_batches(times, limit):
    """The loader's own loop: take the `limit` oldest rows past the cursor, extend through ties."""
    order = sorted(times)
    out, cursor, batch = {}, None, 0
    remaining = order
    while remaining:
        edge = remaining[min(limit, len(remaining)) - 1]
        taken = [t for t in remaining if t <= edge]
        for t in taken:
            out[t] = batch
        remaining = [t for t in remaining if t > edge]
        batch += 1
    return out


@pytest.mark.parametrize("limit,parts,seed", [(3, 1, 1), (3, 4, 2), (5, 3, 3), (2, 7, 4), (10, 2, 5)])
def test_tie_extending_batches_match_the_loader_loop(spark, limit, parts, seed):
    rnd = random.Random(seed)
    base = dt.datetime(2022, 1, 1)
    # Made-up store times with many ties, including tie groups longer than a batch.
    times = [base + dt.timedelta(seconds=rnd.choice(range(40))) for _ in range(120)]
    rows = spark.createDataFrame([(f"o{i}", t) for i, t in enumerate(times)],
                                 "object_id string, update_ts timestamp_ntz")
    got = ts_cursor_batches(rows, "update_ts", limit, parts).collect()
    expected = brute_force_batches(times, limit)
    assert len(got) == len(times)
    assert {r["update_ts"]: r["batch_no"] for r in got} == expected


def test_global_position_is_dense_and_ordered(spark):
    ids = spark.createDataFrame([(i,) for i in [5, 1, 99, 42, 7, 1000, 3]], "id long")
    got = {r["id"]: r["position"] for r in global_position(ids, "id", 3).collect()}
    assert got == {1: 1, 3: 2, 5: 3, 7: 4, 42: 5, 99: 6, 1000: 7}
