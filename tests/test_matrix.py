"""Matrix operators against worked examples and NumPy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import matrix as M
from table_helpers import plan_of

A = [[1, 1, -1], [4, 0, 2], [1, 0, 0], [5, 7, -1]]
B = [[2, -1, 3, 5], [3, -2, 6, 2], [0, 1, -3, 7]]


def mat(spark, rows):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i bigint, values array<bigint>")
    return M.from_rows(df, "i", "values", n_rows=len(rows))


def as_array(m):
    out = np.zeros((m.n_rows, m.n_cols), dtype=np.int64)
    for r in M.dense(m).collect():
        out[r.i, r.j] = r.v
    return out


def test_product_of_non_square_matrices(spark):
    ab = M.multiply(mat(spark, A), mat(spark, B))
    assert as_array(ab).tolist() == [[5, -4, 12, 0], [8, -2, 6, 34], [2, -1, 3, 5], [31, -20, 60, 32]]
    with pytest.raises(ValueError):
        M.multiply(mat(spark, A), mat(spark, A))


def test_sum_scale_and_transpose(spark):
    a = mat(spark, A)
    twice = as_array(M.transpose(M.add(a, a)))
    assert twice.tolist() == [[2, 8, 2, 10], [2, 0, 0, 14], [-2, 4, 0, -2]]
    assert (as_array(M.scale(a, 2)) == 2 * np.array(A)).all()
    assert (as_array(M.transpose(M.transpose(a))) == np.array(A)).all()
    ab = M.multiply(a, mat(spark, B))
    lhs = as_array(M.transpose(ab))
    rhs = as_array(M.multiply(M.transpose(mat(spark, B)), M.transpose(a)))
    assert (lhs == rhs).all()


def test_equality_shapes_and_missing_entries(spark):
    a = mat(spark, A)
    assert M.equals(a, a)
    assert not M.equals(a, M.with_entry_added(a, 0, 0, 1))
    assert not M.equals(a, M.head_rows(a, 2))
    ragged = mat(spark, [[1, 0, 0], [2]])
    padded = mat(spark, [[1], [2, 0, 0]])
    assert M.equals(ragged, padded)


def test_outer_products_and_export(spark):
    a = mat(spark, [[2, -1, 4]])
    b = mat(spark, [[1, 4, 1]])
    prods = {(r.p, r.q): r.v for r in M.row_outer_products(a, b).collect()}
    assert [[prods[(p, q)] for q in range(3)] for p in range(3)] == [[2, 8, 2], [-1, -4, -1], [4, 16, 4]]
    lines = {r.i: r.line for r in M.export_rows(mat(spark, [[1, -2, 3], [4]])).collect()}
    assert lines == {0: "( 1 -2 3 )", 1: "( 4 0 0 )"}


def test_text_round_trip_keeps_line_order_across_splits(spark, tmp_path):
    rng = np.random.default_rng(20)
    arr = rng.integers(-99, 99, size=(300, 7))
    m = mat(spark, arr.tolist())
    path = str(tmp_path / "m")
    M.save_text(M.Matrix(m.entries.repartition(5), m.n_rows, m.n_cols), path)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    try:
        loaded = M.load_text(spark, path)
        assert (loaded.n_rows, loaded.n_cols) == arr.shape
        assert (as_array(loaded) == arr).all()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_entries_at_inside_shape_only(spark):
    a = mat(spark, A)
    coords = spark.createDataFrame([(0, 2), (3, 1), (1, 5), (9, 0)], "i bigint, j bigint")
    got = {(r.i, r.j): r.v for r in M.entries_at(a, coords).collect()}
    assert got == {(0, 2): -1, (3, 1): 7}
    assert M.shape(a).collect()[0].asDict() == {"n_rows": 4, "n_cols": 3}
    assert M.positions(spark, 2, 3).select(F.count("*")).collect()[0][0] == 6


def test_blocks_multiply_like_the_whole(spark):
    rng = np.random.default_rng(3)
    left, right = rng.integers(-9, 9, size=(11, 7)), rng.integers(-9, 9, size=(7, 10))
    for block in (1, 3, 4, 512):
        product = M.multiply(mat(spark, left.tolist()), mat(spark, right.tolist()), block)
        assert (as_array(product) == left @ right).all()
    own = mat(spark, left.tolist())
    assert (as_array(M.multiply(M.transpose(own), own)) == left.T @ left).all()
    huge = M.multiply(mat(spark, [[2**40, 1]]), mat(spark, [[2**22], [5]]))
    assert as_array(huge).tolist() == [[2**62 + 5]]
    empty = M.multiply(mat(spark, [[0, 0]]), mat(spark, [[1], [2]]))
    assert as_array(empty).tolist() == [[0]]


def test_padded_rows_need_no_join_on_positions(spark):
    rows = spark.createDataFrame([(0, [1, None, 3]), (1, [4]), (2, []), (3, None)], "i bigint, values array<bigint>")
    m = M.from_rows(rows, "i", "values", pad=True)
    assert m.complete and as_array(m).tolist() == [[1, 0, 3], [4, 0, 0], [0, 0, 0], [0, 0, 0]]
    for result in (M.dense(M.scale(m, 2)), M.dense(M.transpose(m)), M.dense_rows(m)):
        assert "Join" not in plan_of(result)
    assert {r.i: r["values"] for r in M.dense_rows(m).collect()}[1] == [4, 0, 0]
    # A row index without a row leaves positions open, which a join fills.
    gap = M.from_rows(rows.where("i <> 1"), "i", "values", pad=True)
    assert not gap.complete and as_array(gap).tolist()[1] == [0, 0, 0]


def test_whole_rows_are_kept_as_they_came(spark):
    rows = spark.createDataFrame([(0, [1, 2, 3]), (1, [4]), (2, [])], "i bigint, x array<int>")
    m = M.from_rows(rows, "i", "x", pad=True)
    assert {r.i: r.line for r in M.export_rows(m).collect()} == {0: "( 1 2 3 )", 1: "( 4 0 0 )", 2: "( 0 0 0 )"}
    for result in (M.export_rows(m), M.row_outer_products(m, m)):
        plan = result._jdf.queryExecution().optimizedPlan().toString()
        assert "posexplode" not in plan and "collect_list" not in plan
    assert tuple(M.shape_of_rows(rows, "x").first()) == (3, 3)
    assert tuple(M.shape_of_rows(rows.limit(0), "x").first()) == (0, 0)
