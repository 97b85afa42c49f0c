"""Results do not depend on how the input or the shuffles are partitioned."""

import pytest
from pyspark.sql import functions as F

from fundlens.operators import changes as ch
from fundlens.plans import ingest, report
from fundlens.sources.tables import read_table
from tests.conftest import tables_dir


def _run(spark, fn, partitions):
    old = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return sorted(map(tuple, fn().collect()), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)


@pytest.mark.parametrize("name", ["top_changes", "ingest", "history", "rank"])
def test_partitioning_does_not_change_results(spark, name):
    d = tables_dir("sf0.001")

    def inputs(split):
        h = read_table(spark, d, "holdings")
        f = read_table(spark, d, "holding_files")
        if split:
            h, f = h.repartition(11), f.repartition(11)
        return h, f, read_table(spark, d, "securities"), read_table(spark, d, "ignore_list")

    def job(split):
        h, f, s, i = inputs(split)
        if name == "top_changes":
            return report.top_changes(h, s)
        if name == "history":
            return report.top_changes_history(h, s)
        if name == "rank":
            deltas = ch.position_deltas(h, *ch.snapshot_date_values(h))
            return ch.rank_changes(ch.label_holdings(deltas, s))
        staged = ingest.stage_files_once(f, s, i)
        pos = ingest.accepted_positions(staged, ingest.file_outcomes(staged, s))
        return ingest.rows_to_append(pos, h).drop("file_id", "landed_at")

    one = _run(spark, lambda: job(False), 1)
    many = _run(spark, lambda: job(True), 8)
    assert one == many and one


def test_landed_twice_keeps_the_earliest(spark):
    d = tables_dir("sf0.01")
    files = read_table(spark, d, "holding_files")
    dup_paths = files.groupBy("path").count().where("count > 1").select("path")
    assert dup_paths.count() > 0
    s, i = read_table(spark, d, "securities"), read_table(spark, d, "ignore_list")
    staged = ingest.stage_files_once(files, s, i)
    pos = ingest.accepted_positions(staged, ingest.file_outcomes(staged, s))
    nothing_stored = read_table(spark, d, "holdings").where(F.lit(False))
    winners = ingest.rows_to_append(pos, nothing_stored)
    earliest = (pos.groupBy(*ingest.KEY).agg(F.min(F.struct("landed_at", "file_id")).alias("m"))
                .select(*ingest.KEY, F.col("m.file_id").alias("first_file")))
    joined = winners.join(earliest, ingest.KEY)
    assert joined.where(F.col("file_id") != F.col("first_file")).count() == 0
    assert joined.count() == winners.count() == pos.select(*ingest.KEY).distinct().count()
