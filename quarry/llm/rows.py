"""Tell rows apart whatever their ids, and drop some of them without moving the rest."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.sieve import sift
from quarry.session import materialize

ROW = "_row"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in column ``_row``, also for equal rows and null ids.

    It is a hash of the row's file and its place there, so it is the same each time
    the rows are read. Rows that don't come straight from Parquet files are stored first.
    """
    place = F.xxhash64("_metadata.file_path", "_metadata.row_index").alias(ROW)
    try:
        return docs.select("*", place)
    except AnalysisException:
        return materialize(docs, "rows").select("*", place)


def drop_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """Numbered rows without those in ``dropped``, and without their number.

    Only rows that may be dropped go through a join. ``dropped`` holds ``_row`` and is stored first.
    """
    dropped = materialize(dropped.select(ROW).distinct(), "dropped")
    maybe, stay = sift(rows, dropped, ROW)
    return stay.unionByName(maybe.join(dropped, ROW, "left_anti")).drop(ROW)
