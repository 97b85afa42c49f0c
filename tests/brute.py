"""Plain-Python versions of the file-parsing rules, used as test oracles."""

from __future__ import annotations

import csv
import re

REQUIRED = ["Ticker", "Name", "Shares", "Weight (%)", "Market Value", "Price"]
OUT = ["ticker", "name", "shares", "weight_pct", "market_value", "price"]


def parse_body(body: str, names=REQUIRED):
    """(header_ok, [(line_no, cells...)]) following the landed-file rules.

    ``names`` are the headers of the cells to return, None where a file lacks one.
    """
    if body.startswith("\ufeff"):
        body = body[1:]
    lines = []
    for i, line in enumerate(body.split("\n"), start=1):
        if line.endswith("\r"):
            line = line[:-1]
        if line.strip() == "":
            continue
        cells = next(csv.reader([line], delimiter=",", quotechar='"'), [])
        lines.append((i, cells))
    if not lines:
        return False, []
    header_at = None
    for idx, (_, cells) in enumerate(lines):
        if cells and cells[0] == "Ticker":
            header_at = idx
    if header_at is None:
        header_at = 0
    header = lines[header_at][1]
    if not all(name in header for name in REQUIRED):
        return False, []
    pos = [header.index(name) if name in header else len(header) + 10**6 for name in names]
    out = []
    for line_no, cells in lines[header_at + 1:]:
        vals = [cells[p] if p < len(cells) and cells[p] != "" else None for p in pos]
        out.append((line_no, *vals))
    return True, out


def file_stem_id(path: str):
    name = path.rsplit("/", 1)[-1]
    stem = name.split(".", 1)[0]
    return int(stem) if re.fullmatch(r"[0-9]+", stem) else None


# --- validation and load ----------------------------------------------------

import datetime as _dt
from decimal import ROUND_HALF_EVEN, Decimal

NA_TOKENS = {"#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
             "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
             "n/a", "nan", "null"}
_NUM = re.compile(r"^\s*[+-]?(?:\d+\.?\d*|\.\d+)\s*$")


def is_cash(name):
    if name is None:
        return False
    n = name.strip()
    return (len(n) == 8 and "CASH" in n) or (len(n) == 7 and n[3] == "/")


def norm(v):
    if v is None or v == "" or v.strip() in NA_TOKENS:
        return None
    return v


def folder_date(path: str):
    folder = path.rsplit("/", 1)[0] + "/" if "/" in path else ""
    m = re.search(r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})/", folder)
    if not m:
        return None
    try:
        return _dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None


def analyse(files, securities):
    """Per file: (file_id, etf_id, dt, landed_at, reason, lots)."""
    sym2id = {}
    for sid, sym in securities:
        if sym is not None:
            sym2id[sym] = min(sid, sym2id.get(sym, sid))
    ids = {sid for sid, _ in securities}
    out = []
    for file_id, path, landed_at, body in files:
        etf, dt = file_stem_id(path), folder_date(path)
        ok, rows = parse_body(body)
        lots, bad = [], False
        for _, ticker, name, *cells in rows:
            if ticker is None or is_cash(name) or ticker not in sym2id:
                continue
            vals = [norm(v) for v in cells]
            if any(v is None for v in vals):
                continue
            clean = [v.replace(",", "") for v in vals]
            if not all(_NUM.match(v) for v in clean):
                bad = True
                continue
            lots.append((sym2id[ticker], [Decimal(v.strip()) for v in clean]))
        if etf is None or dt is None:
            reason = "no_fund_id"
        elif etf not in ids:
            reason = "unknown_fund"
        elif not ok:
            reason = "missing_column"
        elif bad:
            reason = "bad_number"
        else:
            reason = None
        out.append((file_id, etf, dt, landed_at, reason, lots))
    return out


def _q(v: Decimal, places: int) -> Decimal:
    return v.quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)


def positions(analysed, ignored_ids=()):
    """Accepted, consolidated, rounded rows per file and key."""
    rows = []
    for file_id, etf, dt, landed_at, reason, lots in analysed:
        if reason is not None or etf in ignored_ids:
            continue
        acc = {}
        for sid, (shares, weight_pct, mv, price) in lots:
            a = acc.setdefault(sid, [Decimal(0), Decimal(0), Decimal(0), Decimal(0), 0])
            a[0] += shares
            a[1] += weight_pct / 100
            a[2] += mv
            a[3] += price
            a[4] += 1
        for sid, (sh, w, mv, ps, n) in acc.items():
            rows.append((file_id, landed_at, etf, sid, dt, _q(sh, 2), _q(w, 6),
                         _q(mv, 2), _q(ps / n, 2)))
    return rows


def landed_sectors(files, securities):
    """(file_id, security) -> the first non-empty Sector cell of its lots."""
    sym2id = {}
    for sid, sym in securities:
        sym2id[sym] = min(sid, sym2id.get(sym, sid))
    found = {}
    for file_id, _, _, body in files:
        for _, ticker, name, *cells, sector in parse_body(body, [*REQUIRED, "Sector"])[1]:
            is_lot = ticker in sym2id and ticker is not None and not is_cash(name)
            if is_lot and sector and all(norm(v) is not None for v in cells):
                found.setdefault((file_id, sym2id[ticker]), sector)
    return found


def ingest(analysed, ignored_ids, stored_keys):
    """Rows appended by one load: new keys, the earliest landed file winning."""
    best = {}
    for row in positions(analysed, ignored_ids):
        key = (row[2], row[3], row[4])
        order = (row[1], row[0])
        if key not in best or order < best[key][0]:
            best[key] = (order, row)
    return sorted(r[2:] for k, (_, r) in best.items() if k not in stored_keys)
