"""Round trips for the CSV cell splitter and the grouped-number parser."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fundlens.functions import text as T

_CHARS = st.sampled_from(list('ab ,"1.-Ã$'))
_CELL = st.text(_CHARS, max_size=8)


def _quote(cell: str, force: bool) -> str:
    if force or "," in cell or '"' in cell:
        return '"' + cell.replace('"', '""') + '"'
    return cell


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.lists(_CELL, min_size=1, max_size=6),
                          st.lists(st.booleans(), min_size=6, max_size=6)),
                min_size=1, max_size=40))
def test_csv_cells_round_trip(spark, rows):
    lines = [",".join(_quote(c, q) for c, q in zip(cells, force)) for cells, force in rows]
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.cells for r in df.select("i", T.csv_cells(F.col("line")).alias("cells")).collect()}
    for i, (cells, _) in enumerate(rows):
        assert got[i] == cells, lines[i]


def _grouped(value: Decimal) -> str:
    sign = "-" if value < 0 else ""
    whole, _, frac = f"{abs(value):f}".partition(".")
    groups = []
    while len(whole) > 3:
        groups.insert(0, whole[-3:])
        whole = whole[:-3]
    groups.insert(0, whole)
    return sign + ",".join(groups) + ("." + frac if frac else "")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.decimals(min_value=-10**15, max_value=10**15, places=6,
                            allow_nan=False, allow_infinity=False), min_size=1, max_size=40))
def test_grouped_numbers_round_trip(spark, values):
    df = spark.createDataFrame([(i, _grouped(v)) for i, v in enumerate(values)],
                               "i int, s string")
    out = df.select("i", T.parse_decimal(F.col("s")).alias("v"),
                    T.unparseable(F.col("s")).alias("bad")).collect()
    got = {r.i: (r.v, r.bad) for r in out}
    for i, v in enumerate(values):
        assert got[i] == (v.quantize(Decimal("0.000001")), False), _grouped(v)
