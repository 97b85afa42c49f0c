"""Landed holdings files: where they came from and what they contain.

A landed file is one record (``file_id``, ``path``, ``landed_at``,
``body``) whose path is ``.../dt=YYYY-MM-DD/<etf_id>.csv``.  The fund id
comes from the file name and the snapshot date from the folder; the as-of
date printed inside the file is ignored.

The body is a CSV with a preamble of unknown length, then a header line
whose first cell is ``Ticker``, then one line per lot.  Each body is split
into lines inside its own row with array functions, so finding the header
needs no shuffle; only the data lines are exploded into rows and cut into cells.
A single file must fit in one task's memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import text as T
from fundlens.sources import fs

# Header names of the columns a holdings file must have, by output column.
REQUIRED_COLUMNS = {
    "ticker": "Ticker",
    "name": "Name",
    "shares": "Shares",
    "weight_pct": "Weight (%)",
    "market_value": "Market Value",
    "price": "Price",
}
# Columns read where a file has them, NULL elsewhere.
OPTIONAL_COLUMNS = {"sector": "Sector"}
NAMED_COLUMNS = {**REQUIRED_COLUMNS, **OPTIONAL_COLUMNS}
MEASURES = ["shares", "weight_pct", "market_value", "price"]

_DATE_IN_FOLDER = r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})/"


def scan_landing_dir(files: DataFrame) -> DataFrame:
    """Landed files with the fund id from the file name and date from the folder.

    ``etf_id`` is the file name up to its first ``.`` when that is all
    digits; ``dt`` is the ``dt=YYYY-MM-DD`` folder, NULL when missing or
    not a real date.  Other columns of ``files`` are kept.
    """
    file_name = F.substring_index(F.col("path"), "/", -1)
    stem = F.substring_index(file_name, ".", 1)
    folder = F.regexp_replace(F.col("path"), r"[^/]*$", "")
    day = F.regexp_extract(folder, _DATE_IN_FOLDER, 1)
    return files.withColumns({
        "file_name": file_name,
        "etf_id": F.when(stem.rlike(r"^[0-9]+$"), stem.try_cast("bigint")),
        "dt": F.when(day != "", day.try_cast("date")),
    })


def _numbered_lines(body: F.Column) -> F.Column:
    """Array of (line_no, text) for the non-blank lines of a body."""
    text = F.regexp_replace(body, "^\ufeff", "")
    lines = F.split(text, "\n", -1)
    numbered = F.transform(lines, lambda line, i: F.struct(
        (i + 1).alias("line_no"),
        F.when(line.contains("\r"), F.regexp_replace(line, "\r$", "")).otherwise(line).alias("text")))
    return F.filter(numbered, lambda x: ~T.is_blank(x["text"]))


def spread(files: DataFrame) -> DataFrame:
    """Deal file records evenly (round robin) to ``spark.sql.shuffle.partitions`` tasks.

    Parsing a body costs far more than moving it, and a landing table may be
    stored in few Parquet row groups, each of which is read by one task.
    """
    return files.repartition(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_header(files: DataFrame) -> DataFrame:
    """Per file: its lines, header line number and column positions.

    The header is the last non-blank line whose first cell is exactly
    ``Ticker`` (an earlier section's header is superseded), or the first
    non-blank line when there is none.  ``header_ok`` says whether all six
    required columns are present.
    """
    parsed = files.withColumn("_lines", _numbered_lines(F.col("body")))
    ticker_lines = F.transform(
        F.col("_lines"),
        lambda x: F.when(T.first_cell_is(x["text"], "Ticker"), x["line_no"]))
    header_no = F.coalesce(F.array_max(ticker_lines), F.get(F.col("_lines"), 0)["line_no"])
    parsed = parsed.withColumn("_header_no", header_no)
    header = F.get(F.filter(F.col("_lines"),
                            lambda x: x["line_no"] == F.col("_header_no")), 0)["text"]
    parsed = parsed.withColumn("_header", T.csv_cells(header))
    positions = {out: F.array_position(F.col("_header"), F.lit(name)).cast("int")
                 for out, name in NAMED_COLUMNS.items()}
    parsed = parsed.withColumns({f"_pos_{k}": v for k, v in positions.items()})
    ok = F.lit(True)
    for k in REQUIRED_COLUMNS:
        ok = ok & F.coalesce(F.col(f"_pos_{k}") > 0, F.lit(False))
    return parsed.withColumn("header_ok", ok)


def scan_lines(files: DataFrame, keep: list[str] | None = None,
               every_file: bool = False) -> DataFrame:
    """One row per data line after the header, cells named by the header.

    Files whose header lacks a required column give no rows, unless
    ``every_file`` is set: then every file gives at least one row (with a
    NULL ``line_no`` when it has no data line) and ``header_ok`` tells
    whether its header is complete, so one pass over the bodies serves both
    line-level and file-level results.  ``line_no`` is the line's 1-based
    position in the body, counting every line.  Empty cells are NULL.
    Columns listed in ``keep`` are carried along.
    """
    keep = keep or []
    parsed = with_header(spread(files.select("file_id", "body", *keep)))
    # The header check gates the explode itself rather than a filter: a
    # filter on ``header_ok`` would be pushed below the projection and
    # re-evaluate the whole parse once per use.
    data = F.when(F.col("header_ok"),
                  F.filter(F.col("_lines"), lambda x: x["line_no"] > F.col("_header_no")))
    explode = F.explode_outer(data) if every_file else F.explode(data)
    exploded = parsed.select(
        "file_id", *keep, "header_ok", *[f"_pos_{k}" for k in NAMED_COLUMNS],
        explode.alias("_line")).withColumn("_cells", T.quoted_cells(F.col("_line")["text"]))
    extra = ["header_ok"] if every_file else []
    named = exploded.select(
        "file_id", F.col("_line")["line_no"].alias("line_no"), *keep, *extra,
        *[T.unquote(F.get("_cells", F.col(f"_pos_{k}") - 1)).alias(k) for k in NAMED_COLUMNS])
    return named.withColumns({k: T.null_if_empty(F.col(k)) for k in NAMED_COLUMNS})


def scan_holdings_csv(files: DataFrame) -> DataFrame:
    """Data lines of every landed file, with the six named cells as text."""
    return scan_lines(files).select("file_id", "line_no", *REQUIRED_COLUMNS)


def _empty_files(spark, folder: str) -> DataFrame:
    """``path`` and ``landed_at`` of landed files without any content."""
    found = spark.createDataFrame(fs.empty_files(spark, folder), "path string, landed_ms long")
    return found.select("path", F.timestamp_millis("landed_ms").cast("timestamp_ntz").alias("landed_at"))


def empty_file_records(spark, folder: str) -> DataFrame:
    """Landed files without any content, as file records with an empty body."""
    return _empty_files(spark, folder).select(
        F.xxhash64("path", F.col("landed_at").cast("timestamp")).alias("file_id"), "path", "landed_at",
        F.lit("").alias("body"))


def _as_file_records(raw: DataFrame) -> DataFrame:
    path = F.col("_metadata.file_path")
    landed = F.col("_metadata.file_modification_time")
    return raw.select(
        F.xxhash64(path, landed).alias("file_id"), path.alias("path"),
        landed.cast("timestamp_ntz").alias("landed_at"), F.col("value").alias("body"))


def read_landed_files(spark, folder: str) -> DataFrame:
    """Landed CSV files under ``folder`` as file records.

    Each file is read whole (``wholetext``); ``path`` and ``landed_at``
    come from the file's metadata and ``file_id`` is a hash of both, so the
    same path landed again later is a new record.  The result feeds the
    same parser as the stored landing table.
    """
    raw = spark.read.option("recursiveFileLookup", True).text(folder, wholetext=True)
    return _as_file_records(raw).unionByName(empty_file_records(spark, folder))


def stream_landed_files(spark, folder: str, max_files_per_trigger: int | None = None,
                        archive_dir: str | None = None) -> DataFrame:
    """The landed CSV files under ``folder`` as a stream of file records.

    A file stream gives no record of an empty file; :func:`empty_file_records`
    finds those.  It skips paths it has already seen, so landing folders
    should be per day (``dt=YYYY-MM-DD/``) rather than reusing file names.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if archive_dir:
        reader = reader.option("cleanSource", "archive").option("sourceArchiveDir", archive_dir)
    return _as_file_records(reader.text(folder, wholetext=True))


def scan_landed_folder(spark, folder: str, every_file: bool = False) -> DataFrame:
    """Like ``scan_lines(read_landed_files(folder))``, with no file held whole.

    Files are read line by line (splittable, so a very large file spreads
    over many tasks).  Line numbers come from each split's position: the
    lines are checkpointed so their order inside a split is fixed, each
    split's line count gives its offset within the file (a table with one
    row per split), and a line's number is its split offset plus its place
    in the split.  Each file's header (the last non-blank line whose first
    cell is ``Ticker``, else the first non-blank line) is found by a
    per-file aggregate and joined back, and the data lines after it are
    named by that header.  Adds ``path`` and ``landed_at``; with
    ``every_file`` each file also gives one row with NULL ``line_no`` and a
    ``header_ok`` column, as :func:`scan_lines` does.
    """
    from fundlens.session import checkpoint

    raw = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(folder)
    lines = checkpoint(raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("_text")))
    file_key = ["path", "landed_at"]
    blocks = lines.groupBy(*file_key, "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    earlier = (Window.partitionBy(*file_key).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = lines.join(blocks.drop("_n"), [*file_key, "_block"]).withColumn(
        "line_no", (F.col("_before") + F.col("_pos") - F.col("_first") + 1).cast("int"))
    text = F.regexp_replace(F.col("_text"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^\\ufeff", "")).otherwise(text)
    parsed = (numbered.withColumn("_text", text).where(~T.is_blank(F.col("_text")))
              .select(*file_key, "line_no", T.csv_cells(F.col("_text")).alias("cells")))
    parsed = checkpoint(parsed)
    is_ticker = F.get(F.col("cells"), 0) == "Ticker"
    headers = parsed.groupBy(*file_key).agg(
        F.max(F.when(is_ticker, F.col("line_no"))).alias("_last_ticker"),
        F.min("line_no").alias("_first_line"))
    headers = headers.withColumn("_header_no", F.coalesce("_last_ticker", "_first_line"))
    header_cells = (parsed.join(headers.select(*file_key, "_header_no"), file_key)
                    .where(F.col("line_no") == F.col("_header_no"))
                    .select(*file_key, "_header_no", F.col("cells").alias("_header")))
    positions = {out: F.array_position(F.col("_header"), F.lit(name)).cast("int")
                 for out, name in NAMED_COLUMNS.items()}
    per_file = header_cells.withColumns({f"_pos_{k}": v for k, v in positions.items()})
    ok = F.lit(True)
    for k in REQUIRED_COLUMNS:
        ok = ok & F.coalesce(F.col(f"_pos_{k}") > 0, F.lit(False))
    per_file = per_file.withColumn("header_ok", ok).drop("_header")
    data = (parsed.join(per_file, file_key)
            .where(F.col("header_ok") & (F.col("line_no") > F.col("_header_no"))))
    named = {k: T.null_if_empty(F.get(F.col("cells"), F.col(f"_pos_{k}") - 1))
             for k in NAMED_COLUMNS}
    file_id = F.xxhash64(F.col("path"), F.col("landed_at").cast("timestamp")).alias("file_id")
    out = data.select(file_id, "line_no", *file_key, *[v.alias(k) for k, v in named.items()])
    if not every_file:
        return out
    files = lines.select(*file_key).distinct().union(_empty_files(spark, folder)).join(
        per_file.select(*file_key, "header_ok"), file_key, "left")
    sentinel = files.select(file_id, F.lit(None).cast("int").alias("line_no"), *file_key,
                            F.coalesce(F.col("header_ok"), F.lit(False)).alias("header_ok"),
                            *[F.lit(None).cast("string").alias(k) for k in NAMED_COLUMNS])
    return (out.withColumn("header_ok", F.lit(True))
            .select(*sentinel.columns).unionByName(sentinel))
