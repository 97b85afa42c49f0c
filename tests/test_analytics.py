"""Portfolio analytics against DuckDB SQL, plain Python and exact counts."""

import math
from collections import defaultdict

import duckdb
import pytest


def _python_exposure(d, max_len=20):
    rows = duckdb.sql(f"select etf_id, stock_id, coalesce(weight, 0)::double from "
                      f"'{d}/holdings.parquet' where dt = "
                      f"(select max(dt) from '{d}/holdings.parquet')").fetchall()
    out_edges = defaultdict(list)
    for f, s, w in rows:
        out_edges[f].append((s, w))
    funds = set(out_edges)
    total = defaultdict(float)
    for f in funds:
        frontier = {f: 1.0}
        for _ in range(max_len):
            nxt = defaultdict(float)
            for node, w in frontier.items():
                for s, ew in out_edges.get(node, ()):
                    if s in funds:
                        nxt[s] += w * ew
                    else:
                        total[(f, s)] += w * ew
            frontier = nxt
    return {k: v for k, v in total.items() if v != 0}


def test_similar_funds_compares_blocks_of_funds(spark, monkeypatch):
    import datetime as dt
    import random
    from decimal import Decimal

    from fundlens.operators import series
    from fundlens.schemas import HOLDINGS

    # Made-up funds with repeated, missing, negative and very large weights, dealt to several blocks.
    monkeypatch.setattr(series, "BLOCK_FUNDS", 6)
    day, rng = dt.date(2026, 1, 2), random.Random(4)
    choices = [None, "-0.25", "0.1", "0.1", "0.2", "0.35", "999999999999.999999"]
    held = [(f, s, rng.choice(choices)) for f in range(40) for s in range(30) if rng.random() < 0.2]
    held += [held[0], (50, 999, "1")]
    weights = [(f, s, Decimal(w or 0)) for f, s, w in held]
    overlap = defaultdict(Decimal)
    for f, s, w in weights:
        for g, t, v in weights:
            if f != g and s == t:
                overlap[f, g] += min(w, v)
    want = set()
    for (f, g), shared in overlap.items():
        rank = 1 + sum(other > shared for (h, _), other in overlap.items() if h == f)
        if shared > 0 and rank <= 3:
            want.add((f, g, shared, rank))
    rows = [(i, f, s, day, Decimal(1), None if w is None else Decimal(w), Decimal(1), Decimal(1))
            for i, (f, s, w) in enumerate(held)]
    got = series.similar_funds(spark.createDataFrame(rows, HOLDINGS), day, k=3).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want
