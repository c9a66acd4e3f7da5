"""Repeated batches and customer history against versions that go step by step; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from martloom.plans.history import HISTORY, customer_history
from martloom.plans.repeats import repeated_batches, without_batches
from martloom.schema import CUSTOMER_ATTRS, SOURCE_COLUMNS, STAGED_SCHEMA


def line(batch, day, **values):
    return tuple(values.get(c) for c in SOURCE_COLUMNS) + (batch, dt.datetime(2024, 1, 1) + dt.timedelta(days=day))


def batches(seed):
    """Batches over few distinct lines, one of them in nearly all; copies, parts and parts of copies; nulls and repeats."""
    pick = random.Random(seed)
    pool = [dict(row_id=k if k % 3 else None, order_id="O" if k % 2 else None, customer_id="O" if not k % 2 else None, sales=Decimal(k % 5)) for k in range(14)]
    made, rows = {}, []
    for b in range(40):
        kind = pick.random()
        chosen = pick.sample(pool, pick.randint(1, 12)) if kind < 0.5 or not made else list(made[pick.choice(list(made))])
        if kind > 0.75:
            chosen = pick.sample(chosen, pick.randint(1, len(chosen)))
        made[b] = chosen + [pool[0]] * pick.randint(0, 2)
        day = pick.randint(0, 12)
        rows += [line(b, day + (0 if k == 0 else pick.randint(0, 2)), **v) for k, v in enumerate(made[b])]
    return rows


def brute(rows):
    lines, at = defaultdict(list), {}
    for r in rows:
        lines[r[18]].append(r[:18])
        at[r[18]] = min(at.get(r[18], r[19]), r[19])
    found = {}
    for b in lines:
        earlier = [(at[a], a) for a in lines if (at[a], a) < (at[b], b) and set(lines[b]) <= set(lines[a])]
        if earlier:
            found[b] = (min(earlier)[1], len(lines[b]), sum((r[17] or Decimal(0) for r in lines[b]), Decimal(0)))
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_batches_match_brute_force(spark, seed):
    rows = batches(seed)
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    removed = repeated_batches(staged)
    found = {r.batch_id: tuple(r)[1:] for r in removed.collect()}
    assert found == brute(rows) and found
    left = without_batches(staged, removed)
    assert left.count() == sum(r[18] not in found for r in rows) and left.columns == staged.columns
    assert repeated_batches(left).isEmpty()
    assert repeated_batches(staged.limit(0)).isEmpty()


def replay(rows):
    loads = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r[5] is not None:
            loads[r[19]]["".join(r[5].split())].append(r)
    state, found = {}, defaultdict(list)
    for at in sorted(loads):
        for who, lines in loads[at].items():
            new = list(state.get(who, [None] * 7))
            for k, c in enumerate(CUSTOMER_ATTRS):
                values = [v for r in lines if (v := (r[SOURCE_COLUMNS.index(c)] or "").strip(" "))]
                new[k] = max(values) if values else new[k]
            if who not in state or state[who] != new:
                found[who].append((at, *new))
            state[who] = new
    out = set()
    for who, versions in found.items():
        for n, v in enumerate(versions):
            last = n + 1 == len(versions)
            out.add((who, n + 1, v[0], None if last else versions[n + 1][0], last, *v[1:]))
    return out


def test_history_matches_replay_in_one_or_more_runs(spark):
    pick = random.Random(3)
    value = lambda: pick.choice([None, " ", "North", "north", " South ", "West"])
    rows = [
        line(k, pick.randint(0, 9), customer_id=pick.choice([None, "AB-1", "A B-1", "CD-2", "\tCD-2", "EF-3"]), region=value(), city=value() if k % 4 == 0 else None)
        for k in range(160)
    ] + [line(999, 4, customer_id="GH-4")] * 3
    staged = spark.createDataFrame(rows, STAGED_SCHEMA)
    whole = customer_history(staged)
    assert whole.columns == HISTORY
    expected = replay(rows)
    assert set(map(tuple, whole.collect())) == expected and whole.count() == len(expected)
    cut = f"timestamp_ntz '{dt.datetime(2024, 1, 5)}'"
    first = customer_history(staged.where(f"loaded_at < {cut}"))
    both = customer_history(staged.where(f"loaded_at >= {cut}"), first)
    assert set(map(tuple, both.collect())) == expected and both.count() == len(expected)
