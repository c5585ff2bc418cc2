"""Vehicle-registry jobs over ``registrations``, ``models`` and ``sightings``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import fleet as V
from quarry.plans.outputs import output_path
from quarry.session import unique_name
from quarry.sources import sinks
from quarry.sources.tables import SCHEMAS, read_table


def top_makes_for_year(spark: SparkSession, data_dir: str, year: int = 2020, k: int = 3) -> DataFrame:
    """The ``k`` makes with most vehicles first registered in ``year``."""
    return V.top_makes_for_year(
        read_table(spark, data_dir, "registrations"), read_table(spark, data_dir, "models"), year, k
    )


TOP_MAKES_FOR_YEAR_SQL = """
WITH c AS (SELECT m.make, COUNT(*) AS vehicles FROM registrations r JOIN models m USING (model_id)
           WHERE r.first_year = 2020 GROUP BY m.make)
SELECT make, vehicles, rank FROM (
  SELECT *, CAST(ROW_NUMBER() OVER (ORDER BY vehicles DESC, make ASC) AS INTEGER) AS rank FROM c)
WHERE rank <= 3
"""


def stolen_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sightings of vehicles registered as stolen (batch form of the trace)."""
    return V.trace_stolen(read_table(spark, data_dir, "sightings"), read_table(spark, data_dir, "registrations"))


STOLEN_TRACE_SQL = """
SELECT DISTINCT plate, ts_ms, x, y FROM sightings
WHERE plate IN (SELECT plate FROM registrations WHERE status = 'vole')
"""


def vehicle_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The time-ordered journey of every traced stolen vehicle."""
    return V.vehicle_journeys(stolen_trace(spark, data_dir))


VEHICLE_JOURNEYS_SQL = f"""
SELECT plate, COUNT(*) AS n_points,
       list({{'ts_ms': ts_ms, 'x': x, 'y': y}} ORDER BY ts_ms, x, y) AS journey
FROM ({STOLEN_TRACE_SQL}) GROUP BY plate
"""


def check_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each plate's sightings arrive with strictly rising (or falling) times."""
    return V.arrival_order_audit(read_table(spark, data_dir, "sightings"))


CHECK_SORTED_SQL = """
WITH o AS (SELECT plate, ts_ms,
                  LAG(ts_ms) OVER (PARTITION BY plate ORDER BY received_at, ts_ms, x, y) AS prev
           FROM sightings)
SELECT plate, COUNT(*) AS n,
       bool_and(prev IS NULL OR ts_ms > prev) AS ascending,
       bool_and(prev IS NULL OR ts_ms < prev) AS descending
FROM o GROUP BY plate
"""


def cloned_plates(spark: SparkSession, data_dir: str, max_speed: int = 200) -> DataFrame:
    """Every plate with its number of trips too fast for one vehicle."""
    return V.cloned_plates(read_table(spark, data_dir, "sightings"), max_speed)


CLONED_PLATES_SQL = """
WITH s AS (SELECT DISTINCT upper(plate) AS plate, ts_ms, x, y FROM sightings),
t AS (SELECT plate, ts_ms - LAG(ts_ms) OVER w AS ms, x - LAG(x) OVER w AS dx, y - LAG(y) OVER w AS dy
      FROM s WINDOW w AS (PARTITION BY plate ORDER BY ts_ms, x, y))
SELECT plate, COUNT(*) AS sightings,
       COUNT(*) FILTER (CAST(dx * dx + dy * dy AS HUGEINT) * 12960000000000 > CAST(ms AS HUGEINT) * ms * 40000) AS too_fast
FROM t GROUP BY plate
"""


def sighting_hotspots(
    spark: SparkSession, data_dir: str, cell_km: int = 25, min_sightings: int = 3
) -> DataFrame:
    """Hotspots where stolen vehicles are sighted most: connected dense grid cells, ranked."""
    return V.sighting_hotspots(stolen_trace(spark, data_dir), cell_km, min_sightings)


def resale_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resale edges of the registry: each owner to the next owner of the same vehicle."""
    return V.resale_edges(read_table(spark, data_dir, "registrations"))


# Resale edges in SQL: owners sorted by year, consecutive non-null owners linked.
RESALE_EDGES_SQL = """
WITH o AS (
  SELECT list_transform(list_sort(list_filter(map_entries(owners), lambda e: e.value IS NOT NULL)),
                        lambda e: e.value) AS ow
  FROM registrations)
SELECT ow[i] AS src, ow[i + 1] AS dst FROM o, range(1, len(ow)) AS t(i)
"""


def copy_table(spark: SparkSession, data_dir: str, namespace: str | None = None) -> DataFrame:
    """Copy the vehicle registry into a new catalog table; return the copy read back.

    The source is registered as a catalog table over its own files and left
    unchanged; the copy is created with ``CREATE TABLE ... AS SELECT``.
    """
    ns = namespace or unique_name("registry")
    base = output_path(spark, "registry_copy", None)
    sinks.create_namespace(spark, ns, f"{base}/{ns}.db")
    source = f"`{ns}`.`registrations`"
    target = f"`{ns}`.`registrations_copy`"
    spark.catalog.createTable(
        f"{ns}.registrations",
        path=f"{data_dir.rstrip('/')}/registrations.parquet",
        source="parquet",
        schema=SCHEMAS["registrations"],
    )
    sinks.copy_table(spark, source, target, f"{base}/copy")
    return spark.table(target)


COPY_TABLE_SQL = "SELECT * FROM registrations"

