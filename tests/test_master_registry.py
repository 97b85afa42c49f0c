"""Securities master and URL registry, against DuckDB SQL and plain Python."""

import html as htmllib
import re

import duckdb
import pytest

from fundlens.plans import registry
from fundlens.plans.publish import LayeredTable
from fundlens.schemas import SECURITIES
from tests.conftest import duck_rows, rows_of, tables_dir


@pytest.mark.parametrize("job,sql", [
    (registry.download_manifest_job, registry.DOWNLOAD_MANIFEST_SQL),
    (registry.ticker_from_url_job, registry.TICKER_FROM_URL_SQL),
])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, job, sql, scale):
    d = tables_dir(scale)
    got = rows_of(job(spark, d))
    assert got == duck_rows(d, sql)
    assert got


def _python_links(d):
    out = {}
    for page_id, url, html in duckdb.sql(
            f"select page_id, url, html from '{d}/fund_pages.parquet'").fetchall():
        if html is None:
            continue
        for m in re.finditer(r"(?is)<a\b([^>]*)>(.*?)</a>", html):
            href = re.search(r'(?is)\bhref\s*=\s*"([^"]*)"', m.group(1))
            text = re.sub(r"\s+", " ", re.sub(r"(?s)<[^>]*>", "", m.group(2)))
            if href and "Download Holdings" in text:
                link = htmllib.unescape(href.group(1))
                if link.startswith("/"):
                    link = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*", url).group(0) + link
                out[page_id] = (page_id, url, link)
                break
    return sorted(out.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_extract_links_matches_python(spark, scale):
    d = tables_dir(scale)
    got = rows_of(registry.extract_download_links_job(spark, d))
    assert got == _python_links(d)
    assert all("&amp;" not in r[2] for r in got)


def _python_master(d, overrides):
    con = duckdb.connect()
    secs = con.execute(f"select id, symbol from '{d}/securities.parquet'").fetchall()
    taken = {s for _, s in secs}
    next_id = max(i for i, _ in secs)
    broker = con.execute(f"select symbol, name, exchange, asset_id from "
                         f"'{d}/broker_assets.parquet' where status = 'active' "
                         f"order by asset_id").fetchall()
    exch = con.execute(f"select nullif(cleaned_symbol, ''), nullif(name, ''), "
                       f"nullif(exchange, ''), row_no from '{d}/exchange_listing.parquet' "
                       f"order by row_no").fetchall()
    exch = [(overrides.get(n, s), n, e, r) for s, n, e, r in exch]
    fund = con.execute(f"select nullif(ticker, ''), nullif(name, ''), 'MAPLE', row_no "
                       f"from '{d}/fund_listing.parquet' order by row_no").fetchall()
    added = []
    for rows in (broker, exch, fund):
        if any(s is None or n is None or e is None for s, n, e, _ in rows):
            continue
        for s, n, e, _ in rows:
            if s not in taken:
                taken.add(s)
                next_id += 1
                added.append((next_id, s, n, e))
    return added


def test_registry_second_run_adds_nothing(spark, tmp_path):
    from fundlens.schemas import FUND_URLS
    from fundlens.sources.tables import read_table

    d = tables_dir()
    table = LayeredTable(FUND_URLS, str(tmp_path / "fund_urls"), base=f"{d}/fund_urls.parquet")
    pages, secs = read_table(spark, d, "fund_pages"), read_table(spark, d, "securities")
    first = registry.build_url_registry(spark, table, pages, secs, str(tmp_path / "pairs"))
    assert first.count() > 0
    again = registry.build_url_registry(spark, table, pages, secs, str(tmp_path / "pairs"))
    assert again.count() == 0
    from fundlens.plans.publish import latest_version

    lines = spark.read.text(latest_version(spark, str(tmp_path / "pairs"))).collect()
    assert lines and all("," in r.value and not r.value.startswith('"') for r in lines)
    reg = table.read(spark)
    assert reg.count() == reg.select("etf_id").distinct().count()
