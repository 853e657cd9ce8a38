"""The operators on small worked samples, with results derived by hand from the rules.

All rows are made up for the tests; ``ord`` stands for arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, MapType, StringType

from keyline import api

T0 = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def at(i):
    return T0 + dt.timedelta(seconds=i)


def hours(h):
    return T0 + dt.timedelta(hours=h)


def test_running_concat_newest_first(spark):
    df = spark.createDataFrame([("pump", "on", at(5), 1), ("pump", "off", at(5), 2), ("fan", None, at(6), 3),
                                ("pump", "on", at(2), 4)], "key string, value string, ts timestamp, ord long")
    out = {r["ord"]: r["value_list"] for r in
           api.running_concat_newest_first(df.where("value is not null"), ["key"], ["ts", "ord"], "value").collect()}
    assert out == {4: "on", 1: "on, on", 2: "off, on, on"}


def test_running_concat_fields(spark):
    df = spark.createDataFrame([("deck 7", "port", "rope", at(3), 1), ("deck 7", "bow", "anchor", at(1), 2),
                                ("deck 2", "stern", "flag", at(2), 3)],
                               "class_name string, section string, name string, ts timestamp, ord long")
    out = {r["ord"]: r["roster"] for r in
           api.running_concat_fields(df, ["class_name"], ["ts", "ord"], "section", "name").collect()}
    assert out == {2: "bow - anchor", 1: "bow, port - anchor, rope", 3: "stern - flag"}


def _students(spark, schools_first):
    """One school with a stale version of a member, one school nobody attends, one member without a school."""
    st = [("north", "kim", 4, "v4"), ("north", "kim", 2, "stale"), ("north", "lou", 1, "hello"), ("gone", "max", 9, "alone")]
    sc = [("north", "North Hall", "Pier 3"), ("empty", "Nobody's", "Hill 1")]
    base = 10 if schools_first else 0
    students = spark.createDataFrame([(*r, at(base + i), i) for i, r in enumerate(st)],
                                     "school_id string, id string, seq int, mesg string, event_ts timestamp, event_id long")
    other = 0 if schools_first else 10
    schools = spark.createDataFrame([(*r, at(other + i), 100 + i) for i, r in enumerate(sc)],
                                    "school_id string, school_name string, address string, event_ts timestamp, event_id long")
    return api.enrich_on_dimension_update(students, schools, "school_id", "id", "seq", "mesg",
                                          ["school_name", "address"]).collect()


def test_enrich_on_dimension_update(spark):
    rows = _students(spark, schools_first=False)
    enriched = {(r["school_id"], r["student_id"], r["combined_message"]) for r in rows if r["kind"] == "school"}
    assert enriched == {("north", "kim", "v4"), ("north", "lou", "hello")}
    assert all(r["school_name"] == "" for r in rows if r["kind"] == "student")
    assert not [r for r in _students(spark, schools_first=True) if r["kind"] == "school"]


def test_latest_by_version_keeps_first_of_ties(spark):
    df = spark.createDataFrame([("s1", "a", 1, "m1", at(1), 1), ("s1", "a", 2, "m2", at(2), 2),
                                ("s1", "a", 2, "tie", at(3), 3), ("s1", "a", 1, "stale", at(4), 4)],
                               "school_id string, id string, seq int, mesg string, ts timestamp, ord long")
    rows = api.latest_by_version(df, ["school_id", "id"], "seq", ["ts", "ord"]).collect()
    assert [(r["seq"], r["mesg"]) for r in rows] == [(2, "m2")]


def test_patch_dimension_map(spark):
    maps = spark.createDataFrame([("lamp", {"watt": "40"}, at(0), 1), ("lamp", {"watt": "60", "cap": "E27"}, at(4), 2), ("sofa", {}, at(0), 3)],
                                 "key string, attrs map<string,string>, event_ts timestamp, event_id long")
    events = spark.createDataFrame([("lamp", "lost", at(2), 4), ("lamp", "dim", at(6), 5), ("sofa", "red", at(1), 6)],
                                   "key string, value string, event_ts timestamp, event_id long")
    out = {r["rec_key"]: r["attrs"] for r in api.patch_dimension_map(maps, events, "key", "attrs", "value").collect()}
    assert out == {"lamp": {"watt": "60", "cap": "E27", "lamp": "dim"}, "sofa": {"sofa": "red"}}


def test_nested_map_snapshot_and_flatten(spark):
    df = spark.createDataFrame([(7, 3, ("old", 1), at(1), 1), (7, 3, ("new", 2), at(2), 2), (7, 4, ("other", None), at(1), 3)],
                               "key int, code int, user struct<name:string,age:int>, ts timestamp, ord long")
    out = {r["key"]: r["nested"] for r in api.nested_map_snapshot(df, "key", "code", "code", F.col("user"), ["ts", "ord"]).collect()}
    assert out == {7: {3: {3: ("new", 2)}, 4: {4: ("other", None)}}}
    nested = spark.createDataFrame([(1, {5: {8: ("x", 1)}, 6: {}}), (2, {9: {8: ("y", None)}})],
                                   "id int, nested map<int, map<int, struct<name:string,age:int>>>")
    assert sorted(r[0] for r in api.flatten_nested_map(nested, "nested").collect()) == ["x", "y"]
    members = spark.createDataFrame([("a", {"d1": ("Ann", 30), "d2": ("Ann", 30)}), ("b", {})],
                                    "id string, members map<string, struct<name:string,age:int>>")
    assert [tuple(r) for r in api.flatten_map_values(members, "members").collect()] == [("Ann", 30), ("Ann", 30)]


def test_rows_helpers(spark):
    emp = spark.createDataFrame([(-4, 10.5), (0, None), (12, 7.25), (12, 8.0), (99, 1.0)], "emp_id int, salary double")
    got = [r[0] for r in api.project_field(api.filter_by_id_set(emp, "emp_id", [12, 12, -4, 555]), "salary").collect()]
    assert sorted(got) == [7.25, 8.0, 10.5]
    opt = spark.createDataFrame([(42,), (None,)], "value int")
    assert [r[0] for r in api.fill_default(opt, "value", 0).collect()] == [42, 0]
    assert [r["presence"] for r in api.label_presence(opt, "value").collect()] == ["Got a value: 42", "No value found"]
    names = spark.createDataFrame([("prkash", "mahali"), ("pratik", "mahali"), ("john", "doe")], "name string, lname string")
    rules = [("prkash", "mahali", "pkm"), ("pratik", "mahali", "pm")]
    assert [r["code"] for r in api.recode_pairs(names, "name", "lname", rules, "PKMM").collect()] == ["pkm", "pm", "PKMM"]


def test_lookup_latest(spark):
    probes = spark.createDataFrame([("k", at(0), 1), ("k", at(2), 3), ("k", at(4), 5), ("k", at(5), 6)],
                                   "key string, ts timestamp, event_id long")
    updates = spark.createDataFrame([("k", "Ann", 30, at(1), 2), ("k", "Ann", 31, at(3), 4)],
                                    "key string, name string, age int, ts timestamp, event_id long")
    out = api.lookup_latest(probes, updates, ["key"], "ts", "ts", ["name", "age"])
    got = sorted((r["event_id"], r["latest"]["age"]) for r in out.collect())
    assert got == [(3, 30), (5, 31), (6, 31)]


def test_probe_running_state(spark):
    reads = spark.createDataFrame([("k", "x", at(0), 1), ("k", "x", at(3), 4), ("k", "z", at(4), 5)],
                                  "key string, sub string, ts timestamp, event_id long")
    updates = spark.createDataFrame([("k", "x", 5, at(1), 2), ("k", "y", 2, at(2), 3)],
                                    "key string, sub string, value long, ts timestamp, event_id long")
    out = api.probe_running_state(updates, reads, ["key"], "sub", "ts", "value")
    got = sorted((r["event_id"], r["total"], r["entry"]) for r in out.collect())
    assert got == [(1, None, None), (2, 5, 5), (3, 7, 2), (4, 7, 5), (5, 7, None)]


def test_running_map_upsert(spark):
    df = spark.createDataFrame([(1, "Ann", 30, at(1), 1), (1, "Ben", 35, at(2), 2), (1, "Cy", 30, at(3), 3)],
                               "key int, name string, age int, ts timestamp, ord long")
    out = api.running_map_upsert(df, ["key"], ["ts", "ord"], "age", "name", MapType(IntegerType(), StringType()))
    got = {r["ord"]: r["entries"] for r in out.collect()}
    assert got == {1: {30: "Ann"}, 2: {30: "Ann", 35: "Ben"}, 3: {30: "Cy", 35: "Ben"}}


def test_apply_changelog(spark):
    log = spark.createDataFrame([("k", "put", "a", 1, at(1), 1), ("k", "put", "b", 2, at(2), 2),
                                 ("k", "put", "a", 3, at(3), 3), ("k", "remove", "b", None, at(4), 4),
                                 ("k", "remove", "c", None, at(5), 5)],
                                "key string, op string, map_key string, value int, ts timestamp, ord long")
    got = [(r["map_key"], r["value"]) for r in api.apply_changelog(log, ["key"], "map_key", "op", ["value"], ["ts", "ord"]).collect()]
    assert got == [("a", 3)]


def test_ttl_lookup(spark):
    events = spark.createDataFrame([("k", hours(h), i) for i, h in enumerate([1, 12, 25, 48, 49])],
                                   "key string, ts timestamp, event_id long")
    table = spark.createDataFrame([("k", hours(0), "v1", 1), ("k", hours(10), "v2", 2), ("k", hours(30), "v3", 3)],
                                  "key string, ts timestamp, value string, version long")
    out = api.ttl_lookup(events, table, "key", "ts", ["event_id"], "ts", ["version"], "value", 24 * 3600)
    got = sorted((r["event_id"], r["value"], r["refreshed"]) for r in out.collect())
    assert got == [(0, "v1", True), (1, "v1", False), (2, "v2", True), (3, "v2", False), (4, "v3", True)]


def test_sorts(spark):
    df = spark.createDataFrame([(dt.datetime(2026, 3, 1, 10), "a"), (dt.datetime(2026, 3, 1, 9), "z"),
                                (dt.datetime(2026, 3, 1, 10), "b")], "ts timestamp_ntz, label string")
    got = [r["label"] for r in sorted(api.sort_time_label_desc(df, "ts", "label").collect(), key=lambda r: r["pos"])]
    assert got == ["b", "a", "z"]
    first = min(api.sort_time_asc(df, "ts").collect(), key=lambda r: r["pos"])
    assert first["label"] == "z"
