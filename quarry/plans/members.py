"""Member-profile jobs: change feeds, catalog tables and wide-column cells.

``members`` is a change feed (upserts and deletes keyed by ``user_id``).
The cell layout keeps fixed profile fields in family ``info`` and genre
affinities in family ``genres``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import cells as C
from quarry.plans.listening import CURRENT_MEMBERS_SQL, current_members
from quarry.plans.outputs import output_path, write_parquet
from quarry.session import checkpoint_root, scratch_path, unique_name
from quarry.sources import sinks
from quarry.sources.tables import read_table

INFO, GENRES = "info", "genres"
INFO_FIELDS = {"mail": T.StringType(), "birth_year": T.IntegerType()}


def apply_member_changes(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the current member table: the last change per user, deletes removing it."""
    return write_parquet(current_members(spark, data_dir), output_path(spark, "members", out))


APPLY_MEMBER_CHANGES_SQL = CURRENT_MEMBERS_SQL


def save_new_table(
    spark: SparkSession, data_dir: str, table: str = "members", namespace: str | None = None
) -> DataFrame:
    """Save the current member table as a new catalog table; return it read back.

    The namespace is created when missing; an existing table makes the job
    fail and stays unchanged.
    """
    ns = namespace or unique_name("profiles")
    base = output_path(spark, "catalog", None)
    sinks.create_namespace(spark, ns, f"{base}/{ns}.db")
    name = f"`{ns}`.`{table}`"
    sinks.save_new_table(current_members(spark, data_dir), name, f"{base}/{table}")
    return spark.table(name)


SAVE_NEW_TABLE_SQL = CURRENT_MEMBERS_SQL


def member_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current profiles as cells, not yet written."""
    return C.records_to_cells(current_members(spark, data_dir), "user_id", INFO, list(INFO_FIELDS), GENRES, "genres")


def records_to_cells(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write current member profiles as a wide-column cell table; return it as stored."""
    return write_parquet(member_cells(spark, data_dir), output_path(spark, "member_cells", out))


RECORDS_TO_CELLS_SQL = f"""
WITH m AS ({CURRENT_MEMBERS_SQL})
SELECT user_id AS row_key, 'info' AS family, 'mail' AS qualifier, mail AS value FROM m WHERE mail IS NOT NULL
UNION ALL
SELECT user_id, 'info', 'birth_year', CAST(birth_year AS VARCHAR) FROM m WHERE birth_year IS NOT NULL
UNION ALL
SELECT user_id, 'genres', e.key, CAST(e.value AS VARCHAR)
FROM (SELECT user_id, unnest(map_entries(genres)) AS e FROM m) WHERE e.value IS NOT NULL
"""


def profiles_from_cells(cells: DataFrame) -> DataFrame:
    """Member records rebuilt from cells."""
    return C.cells_to_records(cells, "user_id", INFO, INFO_FIELDS, GENRES, "genres", T.IntegerType())


def cells_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member records rebuilt from the stored cell table."""
    return profiles_from_cells(records_to_cells(spark, data_dir))


def stored_member_cells(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """The folder of the stored cells of current profiles, and what each of its files holds.

    The store is written once for each state of the member files. Its list of
    files is written last, below the checkpoint folder, under a name made of
    those files' paths, sizes and times; later calls find it there.
    """
    source = read_table(spark, data_dir, "members").select("_metadata.*")
    state = source.select(F.xxhash64("file_path", "file_size", "file_modification_time").alias("id")).distinct()
    name = state.agg(F.bit_xor("id"), F.count("*")).first()
    index = f"{checkpoint_root(spark)}/quarry/member-cells-{name[0]}-{name[1]}"
    schema = "family string, file string, first_key string, last_key string, folder string"
    try:
        files = spark.read.schema(schema).parquet(index)
    except AnalysisException:  # not stored yet
        folder = scratch_path(spark, "member-cells")
        files = C.store_cells(member_cells(spark, data_dir), folder).withColumn("folder", F.lit(folder))
        files.coalesce(1).write.mode("ignore").parquet(index)
        files = spark.read.schema(schema).parquet(index)
    first = files.first()
    return first["folder"] if first else index, files


def lookup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored member records of every user who has a favourite."""
    folder, _ = stored_member_cells(spark, data_dir)
    cells = C.read_stored_cells(spark, folder).drop("_metadata")
    keys = read_table(spark, data_dir, "favorites").select("user_id")
    return profiles_from_cells(C.lookup_rows(cells, keys, "user_id"))


def scan_cells(
    spark: SparkSession, data_dir: str, family: str = GENRES, start: str = "user1", stop: str = "user2"
) -> DataFrame:
    """Cells of one family over a half-open range of row keys of the stored cell table."""
    folder, files = stored_member_cells(spark, data_dir)
    return C.read_cell_range(files, folder, family, start, stop)


SCAN_CELLS_SQL = f"""
SELECT * FROM ({RECORDS_TO_CELLS_SQL}) WHERE family = 'genres' AND row_key >= 'user1' AND row_key < 'user2'
"""


CELLS_TO_RECORDS_SQL = f"""
WITH m AS ({CURRENT_MEMBERS_SQL}),
r AS (SELECT user_id, mail, birth_year,
             list_filter(map_entries(genres), lambda e: e.value IS NOT NULL) AS ge FROM m)
SELECT user_id, mail, birth_year, CASE WHEN len(ge) > 0 THEN map_from_entries(ge) END AS genres
FROM r WHERE mail IS NOT NULL OR birth_year IS NOT NULL OR len(ge) > 0
"""

LOOKUP_ROWS_SQL = f"""
SELECT * FROM ({CELLS_TO_RECORDS_SQL}) WHERE user_id IN (SELECT user_id FROM favorites)
"""
