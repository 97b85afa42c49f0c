"""The landed-file scan and each line-level step, against plain Python."""

from decimal import ROUND_HALF_EVEN, Decimal

import duckdb
import pytest

from fundlens.plans import staging
from tests import brute
from tests.conftest import tables_dir


def _py_lines(d):
    out = []
    for fid, body in duckdb.sql(f"select file_id, body from '{d}/holding_files.parquet'").fetchall():
        _, rows = brute.parse_body(body)
        out += [(fid, *r) for r in rows]
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_scan_matches_python_csv(spark, scale):
    d = tables_dir(scale)
    got = sorted(map(tuple, staging.scan_holdings_csv_job(spark, d).collect()))
    assert got == sorted(_py_lines(d)) and got


def _parse(v):
    if v is None:
        return None
    clean = v.replace(",", "")
    return Decimal(clean.strip()) if brute._NUM.match(clean) else None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_steps_match_python(spark, scale):
    d = tables_dir(scale)
    lines = _py_lines(d)
    cash = {(f, n): brute.is_cash(r[1]) for f, n, *r in lines}
    got = {(r.file_id, r.line_no): r.is_cash
           for r in staging.flag_cash_and_fx_job(spark, d).collect()}
    assert got == cash

    normal = {(f, n): (t, nm, *[brute.norm(v) for v in vals]) for f, n, t, nm, *vals in lines}
    got = {(r[0], r[1]): tuple(r[2:]) for r in staging.normalize_nulls_job(spark, d).collect()}
    assert got == normal

    parsed = {}
    for key, (_, _, sh, w, mv, pr) in normal.items():
        nums = [_parse(v) for v in (sh, mv, pr)]
        bad = any(v is not None and p is None for v, p in zip((sh, mv, pr), nums))
        parsed[key] = (*[None if p is None else p.quantize(Decimal("0.000001")) for p in nums],
                       bad)
    got = {(r[0], r[1]): tuple(r[2:]) for r in staging.parse_grouped_numbers_job(spark, d).collect()}
    assert got == parsed

    weights = {}
    for key, (_, _, _, w, _, _) in normal.items():
        p = _parse(w)
        weights[key] = None if p is None else (p / 100).quantize(Decimal("0.00000001"),
                                                                 rounding=ROUND_HALF_EVEN)
    got = {(r[0], r[1]): r[2] for r in staging.percent_to_fraction_job(spark, d).collect()}
    assert got == weights
