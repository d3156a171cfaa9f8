"""Decoding stored positions: text, nested, and unreadable values."""

import math

from pyspark.sql import functions as F
from pyspark.sql import types as T

from dwellscope.functions.geometry import decode_vertices
from dwellscope.functions.positions import position_xy
from dwellscope.operators.geofence import resolve_route
from dwellscope.operators.quality import area_validation
from helpers import areas_df, square

CASES = [
    ("{'X': '5.0', 'Y': '3.0'}", (5.0, 3.0)),
    ('{"X": 5, "Y": 3.5}', (5.0, 3.5)),
    ("{'X': ' 1e1 ', 'Y': 'nan'}", (10.0, "nan")),
    ("{'X': 'abc', 'Y': '3'}", (None, 3.0)),
    ("{'X': '5'}", (5.0, None)),
    ("{'x': '5', 'y': '3'}", (None, None)),
    ("junk", (None, None)),
    ("", (None, None)),
    ("{'X': '5', 'Y': '3', 'Z': None}", (None, None)),
    ("{'X': '5', 'Y': '3',}", (None, None)),
    ("{'X': '5', 'Y': '3'", (None, None)),
    ("{'X': '1', 'Y': '2', 'AP': ['a', 'b'], 'SCAN': [{'ap': 'c', 'rssi': -9}]}", (1.0, 2.0)),
    (None, (None, None)),
]


def _norm(v):
    return "nan" if isinstance(v, float) and math.isnan(v) else v


def test_text_positions(spark):
    df = spark.createDataFrame([(p,) for p, _ in CASES], "POSITION string")
    x, y = position_xy(F.col("POSITION"), df.schema["POSITION"].dataType)
    got = [(_norm(r.x), _norm(r.y)) for r in df.select(x.alias("x"), y.alias("y")).collect()]
    assert got == [e for _, e in CASES]


def test_struct_positions(spark):
    df = spark.createDataFrame([(("5", " 2 "),), (None,), ((None, "3"),), (("1", "abc"),)],
                               "POSITION struct<X:string,Y:string>")
    x, y = position_xy(F.col("POSITION"), df.schema["POSITION"].dataType)
    got = [(r.x, r.y) for r in df.select(x.alias("x"), y.alias("y")).collect()]
    assert got == [(5.0, 2.0), (None, None), (None, 3.0), (1.0, None)]


def test_area_validation_and_route_resolution(spark):
    areas = areas_df(spark, {1: square(0, 0, 1, 1) + [(0, 0)], 2: None, 3: "[]", 4: [(0, 0), (1, 1)],
                             5: '[{"lat": "0", "lng": "0"}, {"lat": "2", "lng": "0"}, {"lat": "2", "lng": "2"}]',
                             6: "[{\"lat\": 1}]"})
    got = {r.id: (r.n_vertices, r.status) for r in area_validation(areas).collect()}
    assert got == {1: (4, "ok"), 2: (None, "missing"), 3: (0, "empty"), 4: (2, "too few vertices"),
                   5: (3, "ok"), 6: (None, "unreadable")}
    slots = [(r.slot, r.area_id, r.position) for r in resolve_route(areas, [5, 999, 1, 5]).orderBy("slot").collect()]
    assert slots == [(1, 5, 1), (2, 1, 3), (3, 5, 4)]


def test_canonical_fast_path_agrees_with_json(spark):
    from dwellscope.functions.positions import POSITION_JSON_SCHEMA, JSON_OPTIONS
    texts = ["{'X': '1.5', 'Y': '2'}", "{'X': '', 'Y': '2'}", "{'X': ' 7 ', 'Y': 'nan'}",
             "{'X': 'a\\\\b', 'Y': '2'}", "{'X': '1', 'Y': '2'} ", "{'X': '1','Y': '2'}",
             "{'X': 'x\ty', 'Y': '2'}", "{'Y': '2', 'X': '1'}", "{'X': '1', 'Y': '2', 'X': '3'}"]
    df = spark.createDataFrame([(t,) for t in texts], "POSITION string")
    x, y = position_xy(F.col("POSITION"), df.schema["POSITION"].dataType)
    s = F.from_json("POSITION", POSITION_JSON_SCHEMA, JSON_OPTIONS)
    got = df.select(x.alias("x"), y.alias("y"), s.getField("X").alias("jx"), s.getField("Y").alias("jy")).collect()
    for r in got:
        jx = None if r.jx is None else r.jx.strip()
        jy = None if r.jy is None else r.jy.strip()
        def num(v):
            try:
                return float(v)
            except (TypeError, ValueError):
                return None
        assert _norm(r.x) == _norm(num(jx)) and _norm(r.y) == _norm(num(jy))


def test_spellings_unify_across_collectors(spark):
    from dwellscope import schemas
    from dwellscope.operators.dwell import dwell_report_all_sources
    from dwellscope.operators.readings import unify_ping_sources
    # Made-up device addresses for the test.
    pings = spark.createDataFrame([("p1", "AA:bb:0C:dd:ee:01", 1704067200, "{'X': '5', 'Y': '5'}"),
                                   ("p2", "aa:bb:0c:dd:ee:01", 1704067230, "{'X': '5', 'Y': '5'}")],
                                  schemas.PINGS)
    docs = spark.createDataFrame([("d1", " AA-BB-0C-DD-EE-01 ", 1704067290.25, ("5", "5"))], schemas.PING_DOCS)
    unified = unify_ping_sources(pings, docs)
    assert {r.climac for r in unified.collect()} == {"aa:bb:0c:dd:ee:01"}
    areas = areas_df(spark, {1: square(0, 0, 10, 10)})
    rep = dwell_report_all_sources(pings, docs, areas, [1]).collect()
    assert len(rep) == 1 and rep[0].area1_total == 2 and rep[0].main_total == 2
    assert str(rep[0].main_last_seen) == "2024-01-01 00:01:30.250000"


def test_only_whole_decimal_positions_are_read(spark):
    """The texts are made up for the test."""
    texts = ["{'X': '1', 'Y': '2'} junk", "{'X': '5d', 'Y': '0x1p3'}", "{'X': ' 1e1 ', 'Y': 'nan'}", "{'X': 1.5, 'Y': -2}"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, p string")
    from pyspark.sql import types as T

    from dwellscope.functions.positions import position_xy
    x, y = position_xy(df.p, T.StringType())
    got = [(r.x, r.y) for r in df.orderBy("id").select(x.alias("x"), y.alias("y")).collect()]
    assert got[:2] == [(None, None)] * 2 and got[2][0] == 10 and got[2][1] != got[2][1] and got[3] == (1.5, -2)


def test_text_after_a_value_makes_it_unreadable(spark):
    """Text made up for the test: each holds more than one value."""
    texts = ["{'X': '1', 'Y': '2'}, 'junk': 3", '{"X": 1, "Y": 2} {"X": 1, "Y": 2}', '{"X": 1, "Y": 2}']
    x, _ = position_xy(F.col("value"), T.StringType())
    assert [r.x for r in spark.createDataFrame(texts, "string").select(x.alias("x")).collect()] == [None, None, 1.0]
    outlines = ['[{"lat":1,"lng":2}], "junk": 3', '[{"lat":1,"lng":2}]', "[]"]
    found = spark.createDataFrame(outlines, "string").select(decode_vertices(F.col("value")).alias("v")).collect()
    assert [r.v if r.v is None else len(r.v) for r in found] == [None, 1, 0]
