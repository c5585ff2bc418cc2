"""Graph jobs over the resale graph of the vehicle registry.

The edges run from each owner of a vehicle to the owner of the next larger
purchase year. The operators work on any (src, dst) edge table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import graph as G
from quarry.plans.fleet import RESALE_EDGES_SQL, resale_graph
from quarry.plans.outputs import output_path
from quarry.sources import sinks
from quarry.sources.text import read_lines


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """All owners that appear in a resale edge."""
    return G.graph_vertices(resale_graph(spark, data_dir))


GRAPH_VERTICES_SQL = f"""
SELECT src AS vertex FROM ({RESALE_EDGES_SQL}) UNION SELECT dst FROM ({RESALE_EDGES_SQL})
"""


def graph_reverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every resale edge reversed."""
    return G.graph_reverse(resale_graph(spark, data_dir))


GRAPH_REVERSE_SQL = f"SELECT dst AS src, src AS dst FROM ({RESALE_EDGES_SQL})"


def graph_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted out-neighbours of every owner with an outgoing resale edge."""
    return G.graph_neighbors(resale_graph(spark, data_dir))


GRAPH_NEIGHBORS_SQL = f"""
SELECT src, list_sort(list(dst)) AS neighbors FROM ({RESALE_EDGES_SQL}) GROUP BY src
"""


def transitive_closure(spark: SparkSession, data_dir: str, max_iterations: int = 100) -> DataFrame:
    """All pairs of owners linked by a chain of resales."""
    return G.transitive_closure(resale_graph(spark, data_dir), max_iterations)


def save_graph(edges: DataFrame, path: str) -> None:
    """Write an edge table as ``src dst`` text lines."""
    sinks.write_lines(G.edge_lines(edges), path)


def load_graph(spark: SparkSession, path: str) -> DataFrame:
    """Read ``src dst`` text lines as an edge table."""
    return G.parse_edge_lines(read_lines(spark, path))


def graph_save(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the resale graph as text lines; return the lines read back."""
    path = output_path(spark, "resale_graph", out)
    save_graph(resale_graph(spark, data_dir), path)
    return sinks.read_back_lines(spark, path)


GRAPH_SAVE_SQL = f"SELECT src || ' ' || dst AS line FROM ({RESALE_EDGES_SQL})"


TRANSITIVE_CLOSURE_SQL = f"""
WITH RECURSIVE e AS (SELECT DISTINCT src, dst FROM ({RESALE_EDGES_SQL})),
c(src, dst) AS (SELECT src, dst FROM e UNION SELECT c.src, e.dst FROM c JOIN e ON c.dst = e.src)
SELECT src, dst FROM c
"""

OWNERSHIP_REACH_SQL = f"""
WITH v AS (SELECT src AS owner FROM ({RESALE_EDGES_SQL}) UNION SELECT dst FROM ({RESALE_EDGES_SQL})),
r AS (SELECT src AS owner, COUNT(*) AS reachable FROM ({TRANSITIVE_CLOSURE_SQL}) GROUP BY src)
SELECT v.owner, COALESCE(r.reachable, 0) AS reachable FROM v LEFT JOIN r USING (owner)
"""


def ownership_reach(spark: SparkSession, data_dir: str, max_iterations: int = 100) -> DataFrame:
    """For every owner in a resale chain, how many later owners it reaches."""
    counts = G.reach_counts(resale_graph(spark, data_dir), max_iterations)
    return counts.withColumnRenamed("vertex", "owner")
