"""Distributed integer matrices as entry tables (i, j, v), zero-based.

A ``Matrix`` pairs its entry table, one row per position, with its shape.
Entries that are not stored count as 0. A matrix that stores every position is
``complete``, and so are its transpose, multiples and sums; a matrix made of padded
rows also keeps those rows, for results that need whole rows. Only for others do
dense results join generated positions (``spark.range`` split into i and j, never
a cross join) with the stored entries. The shape is the only value that reaches
the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.sources.text import number_lines, read_lines

ENTRY_COLUMNS = ("i", "j", "v")


@dataclass(frozen=True)
class Matrix:
    entries: DataFrame
    n_rows: int
    n_cols: int
    complete: bool = False
    rows: DataFrame | None = None  # (i, values) with every value of every row

    @property
    def spark(self):
        return self.entries.sparkSession


def from_rows(
    rows: DataFrame, index_col: str, values_col: str, n_rows: int | None = None, pad: bool = False
) -> Matrix:
    """Matrix whose row ``index_col`` (each at most once) holds the array ``values_col``.

    The width is the longest row. With ``pad``, shorter rows and null values are
    filled with stored zeros, in place. Without ``n_rows`` the height is the
    largest row index plus one.
    """
    shape = rows.agg(
        F.max(F.col(index_col)).alias("mi"), F.max(F.size(values_col)).alias("w"), F.count(F.lit(1)).alias("n")
    ).first()
    height = n_rows if n_rows is not None else (0 if shape["mi"] is None else int(shape["mi"]) + 1)
    width = 0 if shape["w"] is None else max(int(shape["w"]), 0)
    values = F.col(values_col).cast("array<bigint>")
    if pad:
        zero = F.lit(0).cast("bigint")
        stored = F.transform(F.coalesce(values, F.array().cast("array<bigint>")), lambda v: F.coalesce(v, zero))
        values = F.concat(stored, F.array_repeat(zero, F.lit(width) - F.size(stored)))
    entries = rows.select(F.col(index_col).cast("bigint").alias("i"), F.posexplode(values).alias("j", "v")).select(
        "i", F.col("j").cast("bigint"), "v"
    )
    complete = pad and shape["n"] == height
    whole = rows.select(F.col(index_col).cast("bigint").alias("i"), values.alias("values")) if complete else None
    return Matrix(entries, height, width, complete, whole)


def from_entries(entries: DataFrame) -> Matrix:
    """Matrix of an entry table; its shape is one past the largest indices."""
    s = entries.agg(F.max("i").alias("mi"), F.max("j").alias("mj")).first()
    rows = 0 if s["mi"] is None else int(s["mi"]) + 1
    cols = 0 if s["mj"] is None else int(s["mj"]) + 1
    return Matrix(entries.select(*ENTRY_COLUMNS), rows, cols)


def shape(m: Matrix) -> DataFrame:
    """One row (n_rows, n_cols)."""
    return m.spark.createDataFrame([(m.n_rows, m.n_cols)], "n_rows bigint, n_cols bigint")


def shape_of_rows(rows: DataFrame, values_col: str) -> DataFrame:
    """(n_rows, n_cols) of the matrix whose rows are arrays, in one pass and before any numbering."""
    width = F.coalesce(F.max(F.size(values_col)), F.lit(0)).cast("bigint")
    return rows.agg(F.count(F.lit(1)).alias("n_rows"), width.alias("n_cols"))


def positions(spark, n_rows: int, n_cols: int) -> DataFrame:
    """Every (i, j) of a shape, generated in parallel from one id range."""
    if n_rows <= 0 or n_cols <= 0:
        return spark.range(0).select(F.col("id").alias("i"), F.col("id").alias("j"))
    ids = spark.range(n_rows * n_cols)
    return ids.select((F.col("id") / F.lit(n_cols)).cast("bigint").alias("i"), (F.col("id") % F.lit(n_cols)).alias("j"))


def dense(m: Matrix) -> DataFrame:
    """All positions of the shape with their value, 0 where nothing is stored."""
    if m.complete:
        return m.entries
    pos = positions(m.spark, m.n_rows, m.n_cols)
    inside = m.entries.where((F.col("i") < m.n_rows) & (F.col("j") < m.n_cols))
    return pos.join(inside, ["i", "j"], "left").select(
        "i", "j", F.coalesce(F.col("v"), F.lit(0).cast("bigint")).alias("v")
    )


def transpose(m: Matrix) -> Matrix:
    """Swap row and column indices; a projection, no shuffle."""
    return Matrix(m.entries.select(F.col("j").alias("i"), F.col("i").alias("j"), "v"), m.n_cols, m.n_rows, m.complete)


def reverse_rows(m: Matrix) -> Matrix:
    """Row i becomes row n_rows - 1 - i."""
    return Matrix(
        m.entries.select((F.lit(m.n_rows - 1) - F.col("i")).alias("i"), "j", "v"), m.n_rows, m.n_cols, m.complete
    )


def head_rows(m: Matrix, k: int) -> Matrix:
    """The first ``k`` rows."""
    k = max(0, min(k, m.n_rows))
    return Matrix(m.entries.where(F.col("i") < k), k, m.n_cols, m.complete)


def with_entry_added(m: Matrix, i: int, j: int, delta: int) -> Matrix:
    """A copy with ``delta`` added at (i, j)."""
    extra = m.spark.createDataFrame([(i, j, delta)], "i bigint, j bigint, v bigint")
    summed = m.entries.unionByName(extra).groupBy("i", "j").agg(F.sum("v").alias("v"))
    return Matrix(summed, max(m.n_rows, i + 1), max(m.n_cols, j + 1))


def scale(m: Matrix, k: int) -> Matrix:
    """Every entry times ``k``."""
    return Matrix(m.entries.select("i", "j", (F.col("v") * F.lit(k)).alias("v")), m.n_rows, m.n_cols, m.complete)


def add(a: Matrix, b: Matrix) -> Matrix:
    """Element-wise sum; the shapes must be equal.

    A union and a partially aggregated ``groupBy`` on (i, j) instead of an
    outer join.
    """
    if (a.n_rows, a.n_cols) != (b.n_rows, b.n_cols):
        raise ValueError(f"cannot add {a.n_rows}x{a.n_cols} and {b.n_rows}x{b.n_cols} matrices")
    summed = a.entries.unionByName(b.entries).groupBy("i", "j").agg(F.sum("v").alias("v"))
    return Matrix(summed, a.n_rows, a.n_cols, a.complete or b.complete)


def equals(a: Matrix, b: Matrix) -> Column | bool:
    """True when shapes and every value agree, missing entries counting as 0."""
    if (a.n_rows, a.n_cols) != (b.n_rows, b.n_cols):
        return False
    diff = a.entries.unionByName(scale(b, -1).entries).groupBy("i", "j").agg(F.sum("v").alias("d"))
    return diff.where(F.col("d") != 0).isEmpty()


def _block_product(block: int):
    """Multiply two square blocks; the key holds their first row, inner index and column."""

    def run(key: tuple[int, int, int], cells: pd.DataFrame) -> pd.DataFrame:
        left, right = cells[cells["is_left"]], cells[~cells["is_left"]]
        if left.empty or right.empty:
            return pd.DataFrame({"i": [], "j": [], "v": []}, dtype="int64")
        x = np.zeros((left["row"].max() + 1, block), dtype=np.int64)
        y = np.zeros((block, right["col"].max() + 1), dtype=np.int64)
        x[left["row"], left["col"]] = left["v"]
        y[right["row"], right["col"]] = right["v"]
        if float(np.abs(x).max()) * float(np.abs(y).max()) * block >= 2.0**63:
            x, y = x.astype(object), y.astype(object)  # exact; a product beyond 64 bits then fails
        product = x @ y
        row, col = np.nonzero(product)
        return pd.DataFrame({"i": row + key[0], "j": col + key[2], "v": product[row, col].astype("int64")})

    return run


def multiply(a: Matrix, b: Matrix, block: int = 512) -> Matrix:
    """Matrix product; fails unless ``a.n_cols == b.n_rows``.

    Both matrices are cut into square blocks. Tasks multiply pairs of blocks, and
    the partial products are summed per (i, j), so each entry travels once for
    every block of the other matrix it meets. Stored zeros are skipped.
    """
    if a.n_cols != b.n_rows:
        raise ValueError(f"inner sizes differ: {a.n_rows}x{a.n_cols} times {b.n_rows}x{b.n_cols}")

    def begin(index: str) -> Column:
        return F.col(index) - F.col(index) % block

    def every(size: int) -> Column:
        return F.explode(F.sequence(*[F.lit(x).cast("bigint") for x in (0, max(size - 1, 0), block)]))

    cell = [(F.col("i") % block).alias("row"), (F.col("j") % block).alias("col"), "v"]
    left = a.entries.where(F.col("v") != 0).select(
        begin("i").alias("block_i"), begin("j").alias("block_k"), every(b.n_cols).alias("block_j"), *cell, F.lit(True).alias("is_left")
    )
    right = b.entries.where(F.col("v") != 0).select(
        every(a.n_rows).alias("block_i"), begin("i").alias("block_k"), begin("j").alias("block_j"), *cell, F.lit(False).alias("is_left")
    )
    partial = (
        left.unionByName(right)
        .groupBy("block_i", "block_k", "block_j")
        .applyInPandas(_block_product(block), "i bigint, j bigint, v bigint")
    )
    return Matrix(partial.groupBy("i", "j").agg(F.sum("v").alias("v")), a.n_rows, b.n_cols)


def dense_rows(m: Matrix) -> DataFrame:
    """(i, values): every row as a zero-padded array of length n_cols, rows without entries included."""
    if m.rows is not None:
        return m.rows
    if m.complete:
        in_order = F.array_sort(F.collect_list(F.struct("j", "v")))
        return m.entries.groupBy("i").agg(F.transform(in_order, lambda e: e["v"]).alias("values"))
    spark = m.spark
    stored = m.entries.where(F.col("j") < m.n_cols).groupBy("i").agg(
        F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("_m")
    )
    rows = spark.range(m.n_rows).select(F.col("id").alias("i"))
    cols = F.sequence(F.lit(0).cast("bigint"), F.lit(m.n_cols - 1).cast("bigint")) if m.n_cols > 0 else F.array().cast("array<bigint>")
    return rows.join(stored, "i", "left").select(
        "i",
        F.transform(cols, lambda j: F.coalesce(F.element_at(F.col("_m"), j), F.lit(0).cast("bigint"))).alias("values"),
    )


def row_outer_products(a: Matrix, b: Matrix) -> DataFrame:
    """(i, p, q, v) with v = a[i, p] * b[i, q] for matching rows and every p, q.

    Each output row depends on one row of each matrix, so rows are joined
    once on i and expanded in place with array functions.
    """
    if a.n_rows != b.n_rows:
        raise ValueError("row outer products need the same number of rows")
    ra = dense_rows(a).select("i", F.col("values").alias("x"))
    rb = dense_rows(b).select("i", F.col("values").alias("y"))
    joined = ra.join(rb, "i")
    cells = F.flatten(
        F.transform(
            "x",
            lambda xv, p: F.transform(
                "y", lambda yv, q: F.struct(p.cast("bigint").alias("p"), q.cast("bigint").alias("q"), (xv * yv).alias("v"))
            ),
        )
    )
    return joined.select("i", F.explode(cells).alias("c")).select("i", "c.p", "c.q", "c.v")


def export_rows(m: Matrix) -> DataFrame:
    """(i, line): each row as ``( v0 v1 ... )`` with zeros for missing entries."""
    return dense_rows(m).select(
        "i",
        F.concat(F.lit("( "), F.array_join(F.transform("values", lambda v: v.cast("string")), " "), F.lit(" )")).alias("line"),
    )


def entries_at(m: Matrix, coords: DataFrame) -> DataFrame:
    """Values at coordinates (i, j) inside the shape, 0 where nothing is stored."""
    inside = coords.select("i", "j").where(
        (F.col("i") >= 0) & (F.col("i") < m.n_rows) & (F.col("j") >= 0) & (F.col("j") < m.n_cols)
    )
    return inside.join(m.entries, ["i", "j"], "left").select(
        "i", "j", F.coalesce(F.col("v"), F.lit(0).cast("bigint")).alias("v")
    )


def load_text(spark, path: str, sep: str = " ") -> Matrix:
    """Matrix of a text file (or folder of part files) with one matrix row per line.

    Row i is the i-th line (0-based) in file then line order, however the
    input is split across tasks; column j is the j-th field.
    """
    lines = read_lines(spark, path)
    numbered = number_lines(lines)
    fields = F.filter(F.split(F.col("value"), "\\Q" + sep + "\\E", -1), lambda f: f != F.lit(""))
    entries = numbered.select(F.col("line_no").alias("i"), F.posexplode(fields).alias("j", "raw")).select(
        "i", F.col("j").cast("bigint"), F.col("raw").cast("bigint").alias("v")
    )
    shape = numbered.agg(F.count(F.lit(1)).alias("n"), F.max(F.size(fields)).alias("w")).first()
    return Matrix(entries, int(shape["n"]), int(shape["w"] or 0))


def save_text(m: Matrix, path: str, sep: str = " ") -> None:
    """Write a matrix as text, one line of values per row in row order.

    A line ends with the row's last stored value; zeros fill gaps before it.
    """
    stored = m.entries.groupBy("i").agg(
        F.map_from_entries(F.collect_list(F.struct("j", "v"))).alias("at"), F.max("j").alias("last")
    )
    zero = F.lit(0).cast("bigint")
    values = F.transform(F.sequence(zero, F.col("last")), lambda j: F.coalesce(F.col("at")[j], zero))
    every_row = m.spark.range(m.n_rows).withColumnRenamed("id", "i")
    rows = every_row.join(stored, "i", "left").select("i", F.coalesce(values, F.array().cast("array<bigint>")).alias("values"))
    rows = rows.orderBy("i")
    rows.select(F.array_join(F.transform("values", lambda v: v.cast("string")), sep).alias("value")).write.option(
        "lineSep", "\n"
    ).text(path)
