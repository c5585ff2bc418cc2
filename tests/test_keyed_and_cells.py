"""Keyed-table maintenance and wide-column cells, checked against small
hand-built tables and a plain-Python replay of mutation logs."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import types as T

from quarry.operators import cells as C
from quarry.operators import keyed as K
from quarry.plans import members as members_jobs
from quarry.sources.tables import SCHEMAS

D = dt.datetime


def members(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["members"])


def test_apply_changes_latest_wins_whatever_the_arrival(spark):
    # Made-up member changes and mail addresses for the test.
    rows = [
        (1, "u1", "upsert", "a@x", 1990, {"rock": 5}, D(2024, 1, 1)),
        (2, "u1", "delete", None, None, None, D(2024, 2, 1)),
        (3, "u1", "upsert", " B@x ", 1991, {}, D(2024, 3, 1)),
        (4, "u2", "upsert", "c@x", 1980, None, D(2024, 5, 1)),
        (5, "u2", "upsert", "late@x", 1970, None, D(2024, 4, 1)),  # arrives late, older
        (6, "u3", "upsert", "d@x", 2000, None, D(2024, 1, 1)),
        (7, "u3", "delete", None, None, None, D(2024, 1, 2)),
        (8, "u4", "rename", "e@x", 2000, None, D(2024, 1, 2)),
        (9, "u5", "upsert", "tie1", 1, None, D(2024, 1, 1)),
        (10, "u5", "upsert", "tie2", 2, None, D(2024, 1, 1)),
    ]
    cur = K.apply_changes(members(spark, rows), "user_id", ["changed_at", "change_id"])
    got = {r.user_id: (r.mail, r.birth_year) for r in cur.collect()}
    assert got == {"u1": (" B@x ", 1991), "u2": ("c@x", 1980), "u5": ("tie2", 2)}


def test_upsert_delete_update_and_child_lists(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 20), ("c", 30)], "k string, v int")
    assert sorted(K.upsert_rows(table, changes, ["k"]).collect()) == [("a", 1), ("b", 20), ("c", 30)]
    keys = spark.createDataFrame([("a",), ("a",), ("zz",)], "k string")
    assert K.delete_by_key(table, keys, "k").collect() == [("b", 2)]
    wide = spark.createDataFrame([("a", 1, "x"), ("b", 2, None)], "k string, n int, s string")
    upd = spark.createDataFrame([("b", "set"), ("new", "ins")], "k string, s string")
    got = sorted(tuple(r) for r in K.update_column(wide, upd, "k", "s").collect())
    assert got == [("a", 1, "x"), ("b", 2, "set"), ("new", None, "ins")]


def test_garage_child_lists(spark):
    # Vehicles 1 to 7 assigned to mechanics 3, 2, 1, 2, 6, 7, 5; mechanics 1 to 8.
    mechanics = spark.createDataFrame([(i, f"m{i}") for i in range(1, 9)], "mechanic_id int, name string")
    vehicles = spark.createDataFrame(list(zip(range(1, 8), [3, 2, 1, 2, 6, 7, 5])), "vehicle_id int, mechanic_id int")
    lists = {r.mechanic_id: r.vehicle_ids for r in
             K.attach_child_list(mechanics, vehicles, "mechanic_id", "vehicle_id", "vehicle_ids").collect()}
    assert lists[2] == [2, 4] and lists[4] is None and lists[8] is None
    joined = vehicles.join(mechanics, "mechanic_id")
    assert joined.count() == 7


def test_counter_loads_replace_and_add(spark):
    stored = spark.createDataFrame([("u", "t", 1, 1, 1), ("u", "s", 2, 2, 2)], "user string, track string, local long, radio long, skip long")
    load = spark.createDataFrame([("u", "t", 5, 0, 0), ("v", "t", 1, 0, 0)], stored.schema)
    rep = {(r.user, r.track): r.local for r in K.load_counters_replace(stored, load, ["user", "track"]).collect()}
    assert rep == {("u", "t"): 5, ("u", "s"): 2, ("v", "t"): 1}
    again = K.load_counters_replace(K.load_counters_replace(stored, load, ["user", "track"]), load, ["user", "track"])
    assert sorted(again.collect()) == sorted(K.load_counters_replace(stored, load, ["user", "track"]).collect())
    add = {(r.user, r.track): r.local for r in
           K.load_counters_add(stored, load, ["user", "track"], ["local", "radio", "skip"]).collect()}
    assert add == {("u", "t"): 6, ("u", "s"): 2, ("v", "t"): 1}


PROFILE = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("mail", T.StringType()),
    T.StructField("birth_year", T.IntegerType()), T.StructField("genres", T.MapType(T.StringType(), T.IntegerType())),
])
INFO = {"mail": T.StringType(), "birth_year": T.IntegerType()}


def test_cells_round_trip(spark):
    recs = spark.createDataFrame(
        [("u1", "a@x", 1990, {"rock": 5, "jazz": None}), ("u2", None, None, {}), ("u3", None, 1970, None)], PROFILE
    )
    cells = C.records_to_cells(recs, "user_id", "info", list(INFO), "genres", "genres")
    assert sorted(tuple(r) for r in cells.collect()) == [
        ("u1", "genres", "rock", "5"), ("u1", "info", "birth_year", "1990"), ("u1", "info", "mail", "a@x"),
        ("u3", "info", "birth_year", "1970"),
    ]
    back = {r.user_id: (r.mail, r.birth_year, r.genres) for r in
            C.cells_to_records(cells, "user_id", "info", INFO, "genres", "genres", T.IntegerType()).collect()}
    assert back == {"u1": ("a@x", 1990, {"rock": 5}), "u3": (None, 1970, None)}


def test_scan_and_copy_cells(spark):
    cells = spark.createDataFrame(
        [("user1", "g", "a", "1"), ("user10", "g", "a", "2"), ("user2", "g", "a", "3"), ("user1", "h", "a", "4")],
        "row_key string, family string, qualifier string, value string",
    )
    assert sorted(r.row_key for r in C.scan_cells(cells, "g", "user1", "user2").collect()) == ["user1", "user10"]
    target = spark.createDataFrame([("user1", "g", "a", "old"), ("x", "f", "q", "keep")], cells.schema)
    got = sorted(tuple(r) for r in C.copy_cells(cells, target).collect())
    assert ("user1", "g", "a", "1") in got and ("x", "f", "q", "keep") in got and len(got) == 5


def test_range_scans_open_few_files_of_a_stored_table(spark, tmp_path):
    keys = [f"user {i:03}" for i in range(200)]
    cells = spark.createDataFrame(
        [(key, family, "q", key) for key in keys for family in ("a b", "c")], "row_key string, family string, qualifier string, value string"
    ).repartition(3)
    path = str(tmp_path / "cells")
    files = C.store_cells(cells, path, files=10)
    found = C.read_cell_range(files, path, "a b", "user 020", "user 030")
    assert sorted(r.row_key for r in found.collect()) == keys[20:30]
    assert len(found.inputFiles()) <= 3 < len(C.read_stored_cells(spark, path).inputFiles())
    assert C.read_cell_range(files, path, "a b", "x", "y").count() == 0
    assert sorted(C.read_stored_cells(spark, path).drop("_metadata").collect()) == sorted(cells.collect())


def test_cells_are_stored_once_for_each_state_of_the_members(spark, tmp_path):
    def profiles(*users):  # made up for the test
        return members(spark, [(i, u, "upsert", "m@x", 1990, {"rock": 1}, D(2024, 1, 1)) for i, u in enumerate(users)])

    profiles("user1", "user10", "user2").write.parquet(f"{tmp_path}/members.parquet")
    folder, _ = members_jobs.stored_member_cells(spark, str(tmp_path))
    assert sorted(r.row_key for r in members_jobs.scan_cells(spark, str(tmp_path)).collect()) == ["user1", "user10"]
    assert members_jobs.stored_member_cells(spark, str(tmp_path))[0] == folder
    profiles("user11").write.mode("append").parquet(f"{tmp_path}/members.parquet")
    assert members_jobs.scan_cells(spark, str(tmp_path)).count() == 3
    assert members_jobs.stored_member_cells(spark, str(tmp_path))[0] != folder


def test_many_appends_to_one_cell_are_joined_in_pieces(spark):
    schema = "row_key string, family string, qualifier string, value string"
    cells = spark.createDataFrame([("r", "f", "q", "start"), ("s", "f", "q", "7")], schema)
    log = spark.range(3000).selectExpr("int(id) seq", "'append' op", "'r' row_key", "'f' family", "'q' qualifier", "id || ',' value")
    log = log.repartition(7).unionByName(spark.createDataFrame([(1, "increment", "s", "f", "q", "5")], "seq int, op string, " + schema))
    got = {r.row_key: r.value for r in C.apply_cell_changes(cells, log, piece_bits=5).collect()}
    assert got == {"r": "start" + "".join(f"{i}," for i in range(3000)), "s": "12"}


def replay(cells, mutations):
    """Apply mutations one by one in seq order, as a single-machine store would."""
    store = {(r, f, q): v for r, f, q, v in cells}
    kinds = {}
    for seq, op, r, f, q, v in sorted(mutations):
        if op == "put":
            store[(r, f, q)] = v
            kinds.pop((r, f, q), None)
        elif op == "delete":
            for key in [k for k in store if k[0] == r and (f is None or k[1] == f) and (q is None or k[2] == q)]:
                del store[key]
                kinds.pop(key, None)
            for key in [k for k in kinds if k[0] == r and (f is None or k[1] == f) and (q is None or k[2] == q)]:
                kinds.pop(key, None)
        elif op == "append":
            store[(r, f, q)] = store.get((r, f, q), "") + v
            kinds.setdefault((r, f, q), set()).add(op)
        elif op == "increment":
            store[(r, f, q)] = str(int(store.get((r, f, q), "0")) + int(v))
            kinds.setdefault((r, f, q), set()).add(op)
    return store


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_cell_mutations_match_a_sequential_replay(spark, seed):
    rnd = random.Random(seed)
    rows, fams = ["r1", "r2", "r3"], ["a", "b"]
    cells = [(r, f, q, str(rnd.randint(0, 9))) for r in rows for f in fams for q in ["x", "y"] if rnd.random() < 0.5]
    muts = []
    kind_of = {}
    for seq in range(60):
        r, f, q = rnd.choice(rows), rnd.choice(fams), rnd.choice(["x", "y", "z"])
        op = rnd.choice(["put", "delete", "append", "increment", "delete_family", "delete_row"])
        cell_kind = kind_of.setdefault((r, f, q), rnd.choice(["append", "increment"]))
        if op in ("append", "increment"):
            op = cell_kind
            muts.append((seq, op, r, f, q, str(rnd.randint(1, 5))))
        elif op == "put":
            muts.append((seq, "put", r, f, q, str(rnd.randint(0, 9))))
        elif op == "delete":
            muts.append((seq, "delete", r, f, q, None))
        elif op == "delete_family":
            muts.append((seq, "delete", r, f, None, None))
        else:
            muts.append((seq, "delete", r, None, None, None))
    schema = "row_key string, family string, qualifier string, value string"
    cdf = spark.createDataFrame(cells, schema)
    mdf = spark.createDataFrame(muts, "seq int, op string, " + schema)
    got = {(r.row_key, r.family, r.qualifier): r.value for r in C.apply_cell_changes(cdf, mdf).collect()}
    assert got == replay(cells, muts)


def test_unknown_mutation_fails(spark):
    schema = "row_key string, family string, qualifier string, value string"
    cdf = spark.createDataFrame([], schema)
    mdf = spark.createDataFrame([(1, "check_and_put", "r", "f", "q", "1")], "seq int, op string, " + schema)
    with pytest.raises(Exception, match="unsupported mutation"):
        C.apply_cell_changes(cdf, mdf).collect()


def test_repeated_change_keys_resolved_by_order(spark):
    table = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    changes = spark.createDataFrame([("b", 20, 1), ("b", 21, 2), ("c", 30, 1)], "k string, v int, seq int")
    got = sorted(tuple(r) for r in K.upsert_rows(table, changes, ["k"], order=["seq"]).collect())
    assert got == [("a", 1), ("b", 21), ("c", 30)]
    upd = sorted(tuple(r) for r in K.update_column(table, changes, "k", "v", order=["seq"]).collect())
    assert upd == [("a", 1), ("b", 21), ("c", 30)]


def test_stored_changes_hold_their_place_only_where_it_matters(spark, monkeypatch):
    stored, write = {}, C.materialize
    monkeypatch.setattr(C, "materialize", lambda df, label: stored.setdefault(label, write(df, label)))
    log = [(1, "append", "r", "f", "a", "x"), (3, "append", "r", "f", "a", "z"), (2, "append", "r", "f", "a", "y"), (4, "increment", "r", "f", "n", "5")]
    cells = spark.createDataFrame([("r", "f", "n", "2")], "row_key string, family string, qualifier string, value string")
    schema = "seq int, op string, row_key string, family string, qualifier string, value string"
    got = C.apply_cell_changes(cells, spark.createDataFrame(log, schema))
    assert sorted((r.qualifier, r.value) for r in got.collect()) == [("a", "xyz"), ("n", "7")]
    assert "seq" not in stored["appends"].columns
    assert [r.seq for r in stored["cell-deltas"].where("op = 'increment'").collect()] == [None]
