"""Declared schemas of the stored tables, feeds and report."""

from pyspark.sql.types import (BooleanType, DateType, DecimalType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(name, typ, True) for name, typ in fields])


SHARES = DecimalType(24, 2)
WEIGHT = DecimalType(18, 6)
CHANGE = DecimalType(25, 2)

SECURITIES = _struct(
    ("id", LongType()), ("symbol", StringType()), ("name", StringType()),
    ("exchange", StringType()), ("country", StringType()),
    ("ipo_year", IntegerType()))

HOLDINGS = _struct(
    ("holding_id", LongType()), ("etf_id", LongType()), ("stock_id", LongType()),
    ("dt", DateType()), ("num_shares", SHARES), ("weight", WEIGHT),
    ("market_value", SHARES), ("average_price", SHARES))

HOLDING_SECTORS = _struct(
    ("etf_id", LongType()), ("stock_id", LongType()), ("dt", DateType()),
    ("sector", StringType()))

FUND_URLS = _struct(
    ("etf_id", LongType()), ("csv_url", StringType()), ("base_url", StringType()))

HOLDING_FILES = _struct(
    ("file_id", LongType()), ("path", StringType()),
    ("landed_at", TimestampNTZType()), ("body", StringType()))

FUND_PAGES = _struct(
    ("page_id", LongType()), ("url", StringType()),
    ("fetched_at", TimestampNTZType()), ("html", StringType()))

EXCHANGE_LISTING = _struct(
    ("row_no", LongType()), ("symbol", StringType()), ("name", StringType()),
    ("country", StringType()), ("ipo_date", StringType()),
    ("exchange", StringType()), ("cleaned_symbol", StringType()))

FUND_LISTING = _struct(
    ("row_no", LongType()), ("ticker", StringType()), ("name", StringType()),
    ("inception_date", StringType()), ("ipo_date", StringType()))

BROKER_ASSETS = _struct(
    ("asset_id", StringType()), ("symbol", StringType()), ("name", StringType()),
    ("exchange", StringType()), ("status", StringType()),
    ("asset_class", StringType()), ("tradable", BooleanType()))

IGNORE_LIST = _struct(("etf_id", LongType()), ("symbol", StringType()))

TABLES = {
    "securities": SECURITIES,
    "holdings": HOLDINGS,
    "holding_sectors": HOLDING_SECTORS,
    "fund_urls": FUND_URLS,
    "holding_files": HOLDING_FILES,
    "fund_pages": FUND_PAGES,
    "exchange_listing": EXCHANGE_LISTING,
    "fund_listing": FUND_LISTING,
    "broker_assets": BROKER_ASSETS,
    "ignore_list": IGNORE_LIST,
}

# Rows that loads add to the snapshot.  ``batch`` names the load, and is NULL for
# rows that are settled: corrected ones, and those of the stored snapshot.  Of
# several files with one position, only one's row is ``current``.
LOADED = StructType(HOLDINGS.fields + _struct(
    ("sector", StringType()), ("file_id", LongType()), ("landed_at", TimestampNTZType()),
    ("batch", StringType()), ("current", BooleanType())).fields)

# The published top-changes report.
REPORT = _struct(
    ("etf", StringType()), ("etf_name", StringType()), ("stock", StringType()),
    ("stock_name", StringType()), ("dt", DateType()),
    ("shares_change", CHANGE), ("market_val_change", CHANGE))

# The kept history of reports; ``revised_on`` is the run day that last changed a fund's report.
REPORT_HISTORY = _struct(
    ("dt", DateType()), ("etf_id", LongType()), ("stock_id", LongType()),
    ("shares_change", CHANGE), ("market_val_change", CHANGE), ("revised_on", DateType()))

# Per-file outcome of validation, kept as the quarantine table.
FILE_OUTCOME = _struct(
    ("file_id", LongType()), ("etf_id", LongType()), ("dt", DateType()),
    ("accepted", BooleanType()), ("reason", StringType()))
