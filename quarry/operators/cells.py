"""Wide-column cell tables: (row_key, family, qualifier, value) in long form.

Records map to cells with fixed fields in one family and the entries of a
map column in another. Mutation logs (put, delete, append, increment) are
applied in explicit sequence order with joins and aggregations, so a cell
touched by a very large number of mutations is still combined partially.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.session import materialize

CELL_KEY = ("row_key", "family", "qualifier")
CELL_COLUMNS = ("row_key", "family", "qualifier", "value")


def records_to_cells(
    records: DataFrame,
    key: str,
    fixed_family: str,
    fixed_columns: Sequence[str],
    map_family: str,
    map_column: str,
) -> DataFrame:
    """One cell per non-null fixed field and per map entry with a non-null value.

    Values are stored as text: numbers in decimal digits.
    """
    fixed = records.select(
        F.col(key).alias("row_key"),
        F.explode(
            F.array(*[
                F.struct(F.lit(c).alias("qualifier"), F.col(c).cast("string").alias("value"))
                for c in fixed_columns
            ])
        ).alias("c"),
    ).select("row_key", F.lit(fixed_family).alias("family"), "c.qualifier", "c.value")
    entries = records.select(
        F.col(key).alias("row_key"), F.explode(map_column).alias("qualifier", "_v")
    ).select(
        "row_key", F.lit(map_family).alias("family"), "qualifier", F.col("_v").cast("string").alias("value")
    )
    return fixed.unionByName(entries).where(F.col("value").isNotNull())


def cells_to_records(
    cells: DataFrame,
    key: str,
    fixed_family: str,
    fixed_columns: dict[str, T.DataType],
    map_family: str,
    map_column: str,
    map_value_type: T.DataType,
) -> DataFrame:
    """One record per row key: fixed fields from their cells, the map from the other family.

    An absent fixed cell gives null; a row without map cells gets a null map.
    Cell keys are expected to be unique, as in any keyed cell table.
    """
    fam = F.col("family")
    aggs = [
        F.max(F.when((fam == fixed_family) & (F.col("qualifier") == q), F.col("value"))).cast(t).alias(q)
        for q, t in fixed_columns.items()
    ]
    entry = F.when(
        fam == map_family, F.struct(F.col("qualifier").alias("k"), F.col("value").cast(map_value_type).alias("v"))
    )
    aggs.append(F.collect_list(entry).alias("_entries"))
    grouped = cells.groupBy(F.col("row_key").alias(key)).agg(*aggs)
    return grouped.select(
        key,
        *fixed_columns.keys(),
        F.when(F.size("_entries") > 0, F.map_from_entries("_entries")).alias(map_column),
    )


def lookup_rows(cells: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Cells of the row keys listed in ``keys``; repeated keys act once."""
    return cells.join(keys.select(F.col(key).alias("row_key")), "row_key", "left_semi")


def scan_cells(cells: DataFrame, family: str, start: str, stop: str) -> DataFrame:
    """Cells of one family with ``start <= row_key < stop`` in binary order."""
    return cells.where(
        (F.col("family") == family) & (F.col("row_key") >= start) & (F.col("row_key") < stop)
    )


def store_cells(cells: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Write cells to ``path``, a folder per family, sorted by row key; return what each file holds.

    The result has one row per file: ``family, file, first_key, last_key``. A row
    range lies in few files, which ``read_cell_range`` finds there. ``files`` sets
    the number of parts that the sorted cells are cut into; by default their size decides.
    """
    keys = ["family", "row_key"]
    ordered = cells.repartitionByRange(files, *keys) if files else cells.repartitionByRange(*keys)
    ordered.select(*CELL_COLUMNS).sortWithinPartitions(*keys, "qualifier").write.partitionBy("family").parquet(path)
    stored = read_stored_cells(cells.sparkSession, path)
    return stored.groupBy("family", F.col("_metadata.file_path").alias("file")).agg(
        F.min("row_key").alias("first_key"), F.max("row_key").alias("last_key")
    )


_CELL_SCHEMA = ", ".join(f"{column} string" for column in CELL_COLUMNS)


def read_stored_cells(spark: SparkSession, path: str, files: list[str] | None = None) -> DataFrame:
    """Cells that ``store_cells`` wrote to ``path``, or those in some of its files."""
    reader = spark.read.schema(_CELL_SCHEMA).option("basePath", path)
    return reader.parquet(*([path] if files is None else files)).select(*CELL_COLUMNS, "_metadata")


def read_cell_range(files: DataFrame, path: str, family: str, start: str, stop: str) -> DataFrame:
    """``scan_cells`` over stored cells, opening only files that hold the family and touch the range."""
    spark = files.sparkSession
    touched = files.where(
        (F.col("family") == family) & (F.col("last_key") >= start) & (F.col("first_key") < stop)
    ).select("file")
    names = [unquote(row["file"]) for row in touched.collect()]
    if not names:
        return spark.createDataFrame([], _CELL_SCHEMA)
    return scan_cells(read_stored_cells(spark, path, names).drop("_metadata"), family, start, stop)


def copy_cells(source: DataFrame, target: DataFrame | None) -> DataFrame:
    """Target after copying every source cell: source values win on shared keys.

    Without a target the copy starts one, with the source's families.
    """
    if target is None:
        return source.select(*CELL_COLUMNS)
    keep = target.join(source.select(*CELL_KEY), list(CELL_KEY), "left_anti")
    return keep.select(*CELL_COLUMNS).unionByName(source.select(*CELL_COLUMNS))


PUT, DELETE, APPEND, INCREMENT = "put", "delete", "append", "increment"


def _join_appends(appends: DataFrame, piece_bits: int) -> DataFrame:
    """Per cell, its appended texts joined in ``seq`` order, as ``appended``.

    Sorted appends are joined in pieces of at most 2^``piece_bits`` first, whatever
    their cells, so that one cell's many appends are shared by many tasks.
    """
    order = [*CELL_KEY, "seq", "value"]
    # From here on the place among all rows stands for the longer ``seq``.
    placed = appends.orderBy(*order).withColumn("_at", F.monotonically_increasing_id()).drop("seq")
    rows = materialize(placed, "appends")

    def joined(place: str) -> Column:
        texts = F.array_sort(F.collect_list(F.struct(place, "value")))
        return F.array_join(F.transform(texts, lambda text: text["value"]), "")

    pieces = rows.groupBy(*CELL_KEY, F.shiftright("_at", piece_bits).alias("_piece")).agg(joined("_at").alias("value"))
    return pieces.groupBy(*CELL_KEY).agg(joined("_piece").alias("appended"))


def apply_cell_changes(cells: DataFrame, mutations: DataFrame, piece_bits: int = 14) -> DataFrame:
    """Apply a mutation log to a cell table, in ``seq`` order.

    ``mutations`` has (seq, op, row_key, family, qualifier, value); ``seq``
    is any orderable column and must be unique among puts and deletes.
    ``put`` sets a cell. ``delete`` removes a cell, a whole family when
    ``qualifier`` is null, or the whole row when ``family`` is null too.
    ``append`` concatenates text to a cell and ``increment`` adds an integer;
    an absent cell starts from ``""`` or 0. Appends and increments apply on
    top of the last put or delete before them. Mixing appends and increments
    on one cell after its last reset fails the job. Other operations fail it.
    Appends are joined in pieces of at most 2^``piece_bits`` before they meet.
    """
    op = F.col("op")
    muts = mutations.withColumn(
        "op",
        F.when(op.isin(PUT, DELETE, APPEND, INCREMENT), op).otherwise(
            F.raise_error(F.concat(F.lit("unsupported mutation: "), F.coalesce(op, F.lit("null"))))
        ),
    )
    seq_type = mutations.schema["seq"].dataType
    base_seq = F.lit(None).cast(seq_type)

    # Every cell that exists or is named by a cell-level mutation.
    cell_level = muts.where(F.col("family").isNotNull() & F.col("qualifier").isNotNull())
    keys = cells.select(*CELL_KEY).unionByName(cell_level.select(*CELL_KEY)).distinct()

    # Deletes of a whole family or row become one delete per covered cell.
    # Only the last such delete can be a cell's last reset, so each family
    # and row is first reduced to its latest delete: a row with many cells
    # and many deletes then costs one joined row per cell, not one per pair.
    fam_del = muts.where((op == DELETE) & F.col("family").isNotNull() & F.col("qualifier").isNull()).groupBy(
        "row_key", "family"
    ).agg(F.max("seq").alias("seq"))
    row_del = muts.where((op == DELETE) & F.col("family").isNull()).groupBy("row_key").agg(
        F.max("seq").alias("seq")
    )
    covered = keys.join(fam_del, ["row_key", "family"]).unionByName(keys.join(row_del, "row_key")).select(
        *CELL_KEY, "seq", F.lit(DELETE).alias("op"), F.lit(None).cast("string").alias("value")
    )

    resets = (
        cells.select(*CELL_KEY, base_seq.alias("seq"), F.lit(PUT).alias("op"), "value")
        .unionByName(cell_level.where(op.isin(PUT, DELETE)).select(*CELL_KEY, "seq", "op", "value"))
        .unionByName(covered)
    )
    # Last reset per cell; the existing value sorts first through its null seq.
    last = resets.groupBy(*CELL_KEY).agg(
        F.max_by(F.struct("op", "value"), F.struct(F.col("seq").isNotNull(), "seq")).alias("r"),
        F.max("seq").alias("reset_seq"),
    )
    deltas = cell_level.where(op.isin(APPEND, INCREMENT)).select(*CELL_KEY, "seq", "op", "value")
    after = deltas.join(last.select(*CELL_KEY, "reset_seq"), list(CELL_KEY), "left").where(
        F.col("reset_seq").isNull() | (F.col("seq") > F.col("reset_seq"))
    )
    # Sums don't depend on the order, so only appends keep their place in it.
    after = materialize(after.select(*CELL_KEY, "op", "value", F.when(op == APPEND, F.col("seq")).alias("seq")), "cell-deltas")
    added = after.where(op == INCREMENT).groupBy(*CELL_KEY).agg(F.sum(F.col("value").cast("bigint")).alias("inc"))
    appended = _join_appends(after.where(op == APPEND).select(*CELL_KEY, "seq", "value"), piece_bits)
    # Every cell of a delta has a row in one of the two, and every reset one in the last.
    joined = last.join(added.join(appended, list(CELL_KEY), "full_outer"), list(CELL_KEY), "full_outer")
    start = F.when(F.col("r.op") == PUT, F.col("r.value"))
    appended_to = F.concat(F.coalesce(start, F.lit("")), "appended")
    incremented = (F.coalesce(start.cast("bigint"), F.lit(0).cast("bigint")) + F.col("inc")).cast("string")
    value = (
        F.when(
            F.col("appended").isNotNull() & F.col("inc").isNotNull(),
            F.raise_error(F.lit("append and increment mixed on one cell")),
        )
        .when(F.col("appended").isNotNull(), appended_to)
        .when(F.col("inc").isNotNull(), incremented)
        .otherwise(start)
    )
    return joined.select(*CELL_KEY, value.alias("value")).where(F.col("value").isNotNull())
