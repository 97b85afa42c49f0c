"""Line- and file-level queries against plain-Python versions of their rules."""

from collections import defaultdict
from decimal import Decimal

import duckdb
import pytest

from fundlens.plans import ingest, registry, staging
from tests import brute
from tests.conftest import tables_dir
from tests.test_master_registry import _python_links


def _inputs(d):
    con = duckdb.connect()
    files = con.execute(f"select file_id, path, landed_at, body "
                        f"from '{d}/holding_files.parquet'").fetchall()
    secs = con.execute(f"select id, symbol from '{d}/securities.parquet'").fetchall()
    sym2id = {}
    for sid, sym in secs:
        if sym is not None:
            sym2id[sym] = min(sid, sym2id.get(sym, sid))
    lines = []
    for fid, path, _, body in files:
        _, rows = brute.parse_body(body)
        etf, dt = brute.file_stem_id(path), brute.folder_date(path)
        for line_no, ticker, name, *cells in rows:
            sid = None if ticker is None or brute.is_cash(name) else sym2id.get(ticker)
            lines.append((fid, line_no, etf, dt, ticker, name, sid, cells))
    return con, files, secs, lines


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_level_queries(spark, scale):
    d = tables_dir(scale)
    _, _, _, lines = _inputs(d)

    got = sorted(map(tuple, staging.stamp_snapshot_job(spark, d).collect()), key=repr)
    assert got == sorted(((f, n, e, dt) for f, n, e, dt, *_ in lines), key=repr)

    got = sorted(r[:2] for r in staging.drop_missing_ticker_job(spark, d).collect())
    assert got == sorted((f, n) for f, n, _, _, t, *_ in lines if t is not None)

    got = sorted(map(tuple, staging.resolve_stock_ids_job(spark, d).collect()), key=repr)
    want = [(f, n, t, sid) for f, n, _, _, t, _, sid, _ in lines if t is not None]
    assert got == sorted(want, key=repr)

    got = sorted(map(tuple, staging.conform_columns_job(spark, d).collect()), key=repr)
    want = [(f, n, e, sid, dt, *cells) for f, n, e, dt, _, _, sid, cells in lines]
    assert got == sorted(want, key=repr)

    got = sorted(map(tuple, staging.drop_incomplete_lots_job(spark, d).collect()), key=repr)
    want = []
    for f, n, e, dt, _, _, sid, cells in lines:
        normal = [brute.norm(v) for v in cells]
        if None not in (e, sid, dt) and all(v is not None for v in normal):
            want.append((f, n, e, sid, dt, *normal))
    assert got == sorted(want, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_file_level_queries(spark, scale):
    d = tables_dir(scale)
    con, files, secs, lines = _inputs(d)

    per = defaultdict(lambda: [set(), 0, []])
    sym = {s for _, s in secs}
    for f, _, _, _, t, name, _, _ in lines:
        if t is not None and not brute.is_cash(name) and t not in sym:
            per[t][0].add(f)
            per[t][1] += 1
            per[t][2].append(name)
    want = sorted((t, len(v[0]), v[1], min((x for x in v[2] if x is not None), default=None))
                  for t, v in per.items())
    got = sorted(map(tuple, ingest.unresolved_tickers_job(spark, d).collect()))
    assert got == want

    analysed = brute.analyse(files, secs)
    ignored = {r[0] for r in con.execute(
        f"select etf_id from '{d}/ignore_list.parquet' where etf_id is not null").fetchall()}
    funds = {r[0] for r in con.execute(f"select etf_id from '{d}/fund_urls.parquet'").fetchall()}
    dates = {a[2] for a in analysed if a[2] is not None}
    status = defaultdict(lambda: None)
    for _, etf, dt, _, reason, _ in analysed:
        if reason is None:
            status[(etf, dt)] = "ok"
        elif status[(etf, dt)] is None:
            status[(etf, dt)] = "rejected"
    want = sorted((f, dt, status[(f, dt)] or "absent") for f in funds - ignored for dt in dates
                  if status[(f, dt)] != "ok")
    got = sorted(map(tuple, ingest.missing_fund_files_job(spark, d).collect()))
    assert got == want

    want = {}
    for fid, etf, dt, _, reason, lots in analysed:
        if reason is not None or etf in ignored:
            continue
        acc = defaultdict(lambda: [Decimal(0)] * 4 + [0])
        for sid, (sh, w, mv, pr) in lots:
            a = acc[sid]
            acc[sid] = [a[0] + sh, a[1] + w / 100, a[2] + mv, a[3] + pr, a[4] + 1]
        for sid, (sh, w, mv, pr, n) in acc.items():
            want[(fid, etf, sid, dt)] = (sh, w, mv, float(pr / n))
    got = {(r.file_id, r.etf_id, r.stock_id, r.dt):
           (r.num_shares, r.weight, r.market_value, r.average_price)
           for r in ingest.consolidate_lots_job(spark, d).collect()}
    assert set(got) == set(want)
    for k, (sh, w, mv, avg) in want.items():
        g = got[k]
        assert (g[0], g[1], g[2]) == (sh, w, mv) and abs(g[3] - avg) <= 1e-9 * max(1, abs(avg))


def _dotted(t):
    return t[:-1] + "." + t[-1:] if t else ""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_registry_queries(spark, scale):
    d = tables_dir(scale)
    con = duckdb.connect()
    sym2id = {}
    for sid, s in con.execute(f"select id, symbol from '{d}/securities.parquet'").fetchall():
        sym2id[s] = min(sid, sym2id.get(s, sid))
    pages = {r[0]: r[1:] for r in con.execute(
        f"select page_id, fetched_at from '{d}/fund_pages.parquet'").fetchall()}
    resolved = []
    for page_id, url, link in _python_links(d):
        t = link.rsplit("fileName=", 1)[-1].split("_holdings", 1)[0]
        if t in sym2id:
            resolved.append((page_id, t, sym2id[t], url, link))
        elif _dotted(t) in sym2id:
            resolved.append((page_id, _dotted(t), sym2id[_dotted(t)], url, link))
    got = sorted(map(tuple, registry.resolve_fund_ids_job(spark, d).collect()))
    assert got == sorted(r[:3] for r in resolved)

    registered = {r[0] for r in con.execute(f"select etf_id from '{d}/fund_urls.parquet'").fetchall()}
    best = {}
    for page_id, _, etf, url, link in resolved:
        order = (pages[page_id][0], page_id)
        if etf not in best or order < best[etf][0]:
            best[etf] = (order, (etf, link, url))
    want = sorted(v[1] for k, v in best.items() if k not in registered)
    got = sorted(map(tuple, registry.build_url_registry_job(spark, d).collect()))
    assert got == want
