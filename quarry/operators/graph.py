"""Directed-graph operators over an edge table (src, dst)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import materialize, scratch_path, session_setting, unique_name


def graph_vertices(edges: DataFrame) -> DataFrame:
    """Distinct vertices appearing as a source or destination."""
    return edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()


def graph_reverse(edges: DataFrame) -> DataFrame:
    """Every edge with its direction swapped; repeated edges stay repeated."""
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))


def graph_neighbors(edges: DataFrame) -> DataFrame:
    """Per source vertex, the sorted destinations of all its edges, repeats kept."""
    return edges.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("neighbors"))


def edge_lines(edges: DataFrame, sep: str = " ") -> DataFrame:
    """Text form of an edge list: one ``src<sep>dst`` line per edge."""
    return edges.select(F.concat_ws(sep, F.col("src").cast("string"), F.col("dst").cast("string")).alias("line"))


def parse_edge_lines(lines: DataFrame, sep: str = " ", line_col: str = "value") -> DataFrame:
    """Edges from text lines holding one source and one destination each."""
    parts = F.split(F.col(line_col), "\\Q" + sep + "\\E", -1)
    return lines.select(F.get(parts, 0).alias("src"), F.get(parts, 1).alias("dst"))


class IterationLimitReached(RuntimeError):
    """Raised instead of returning a partial closure."""


def transitive_closure(edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """All distinct pairs (src, dst) linked by a path of one or more edges.

    Every pair is kept with the length of its shortest path. Once all lengths up
    to n are known, each longer one up to 2n is a path of exactly n followed by a
    known one, so a round joins only the pairs at n with the known pairs. A long
    chain or a large cycle takes as many rounds as its length has binary digits,
    and finds each of its pairs once.

    Pairs are stored below the session's checkpoint folder in buckets by source.
    Both uses of the known pairs in a round, extending paths and leaving out what
    is known, read the buckets as they lie. Raises ``IterationLimitReached``
    rather than return a partial answer.
    """
    spark = edges.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table, path = unique_name("closure"), scratch_path(spark, "closure")

    def store(pairs: DataFrame) -> DataFrame:
        # Rows that lie in buckets by source are also together by source and destination.
        with session_setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
            pairs.write.mode("append").option("path", path).bucketBy(buckets, "src").saveAsTable(table)
        return spark.table(table)

    ends = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    known = store(ends.distinct().repartition(buckets, "src").withColumn("length", F.lit(1).cast("bigint")))
    try:
        for number in range(max_iterations):
            farthest = known.where(F.col("length") == 1 << number)
            if farthest.isEmpty():
                return spark.read.schema(known.schema).parquet(path).select("src", "dst")
            ahead = known.select(F.col("src").alias("dst"), F.col("dst").alias("_to"), F.col("length").alias("_more"))
            longer = farthest.join(ahead, "dst").select(
                "src", F.col("_to").alias("dst"), (F.col("length") + F.col("_more")).alias("length")
            )
            shortest = longer.repartition(buckets, "src").groupBy("src", "dst").agg(F.min("length").alias("length"))
            known = store(shortest.join(known, ["src", "dst"], "left_anti"))
    finally:
        spark.sql(f"DROP TABLE {table}")  # the catalog entry only; the files are what the result reads
    raise IterationLimitReached(f"transitive closure did not converge in {max_iterations} rounds")


def reach_counts(edges: DataFrame, max_iterations: int = 100) -> DataFrame:
    """Per vertex of any edge, the number of distinct vertices it reaches.

    A vertex counts itself only through a cycle or a self edge; a vertex with
    only incoming edges reaches 0.
    """
    closure = transitive_closure(edges, max_iterations)
    counts = closure.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("reachable"))
    return graph_vertices(edges).join(counts, "vertex", "left").select(
        "vertex", F.coalesce(F.col("reachable"), F.lit(0).cast("bigint")).alias("reachable")
    )


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(vertex, component): each vertex labelled with the smallest vertex of its component.

    Edges count in both directions. Labels are vertices themselves, so they
    form trees. In each round an edge offers the label at one end both to the
    vertex at the other end and to that vertex's own label, which joins whole
    trees at once; then every vertex takes its label's label. The number of
    rounds grows with the logarithm of the longest path, not with its length.
    Labels are written below the checkpoint folder every round.
    """
    links = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = materialize(links.where(F.col("src") != F.col("dst")).distinct(), "components-links")
    labels = materialize(vertices.select(F.col("vertex"), F.col("vertex").alias("component")).distinct(), "components")
    while True:
        far = labels.select(F.col("vertex").alias("dst"), F.col("component").alias("offer"))
        near = labels.select(F.col("vertex").alias("src"), F.col("component").alias("own"))
        offers = (
            links.join(far, "dst")
            .join(near, "src")
            .where(F.col("offer") < F.col("own"))
            .select(F.explode(F.array("src", "own")).alias("vertex"), "offer")
            .groupBy("vertex")
            .agg(F.min("offer").alias("offer"))
        )
        lowered = materialize(
            labels.join(offers, "vertex", "left").select(
                "vertex", F.least("component", "offer").alias("component"), F.col("offer").isNotNull().alias("_moved")
            ),
            "components",
        )
        if lowered.where("_moved").isEmpty():
            return lowered.drop("_moved")
        above = lowered.select(F.col("vertex").alias("component"), F.col("component").alias("_root"))
        labels = materialize(
            lowered.join(above, "component", "left").select(
                "vertex", F.coalesce("_root", "component").alias("component")
            ),
            "components",
        )
