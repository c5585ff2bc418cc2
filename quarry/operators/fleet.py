"""Vehicle-registry operators: makes, stolen-vehicle traces, journeys, order
audits, hotspots, garage joins and resale chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.ranking import with_position, with_previous, with_row_index
from quarry.operators.graph import connected_components

STOLEN = "vole"  # registry status of a vehicle reported stolen


def top_makes_for_year(registrations: DataFrame, models: DataFrame, year: int, k: int) -> DataFrame:
    """The ``k`` makes with most vehicles first registered in ``year``; ties to the smaller make.

    Counts are reduced per model before the join to the model table, and the
    final top-k is a ``TakeOrderedAndProject`` that keeps k rows per task.
    """
    per_model = registrations.where(F.col("first_year") == year).groupBy("model_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_make = per_model.join(models.select("model_id", "make"), "model_id").groupBy("make").agg(
        F.sum("n").alias("vehicles")
    )
    top = per_make.orderBy(F.col("vehicles").desc(), F.col("make").asc()).limit(k)
    # At most k rows remain, so a single-partition window is bounded here.
    w = Window.orderBy(F.col("vehicles").desc(), F.col("make").asc())
    return top.select("make", "vehicles", F.row_number().over(w).cast("int").alias("rank"))


def stolen_plates(registrations: DataFrame) -> DataFrame:
    """Distinct plates registered as stolen."""
    return registrations.where(F.col("status") == STOLEN).select("plate").distinct()


def parse_sighting_lines(lines: DataFrame, line_col: str = "value") -> tuple[DataFrame, DataFrame]:
    """(valid, rejected) camera lines ``ts_ms plate x y``, from a batch or a stream alike.

    Fields are separated by single spaces and further ones are ignored. Time and
    position must be whole 64-bit numbers. Rejected rows are (line, reason).
    """
    def number(at: int) -> Column:
        field = F.get("fields", F.lit(at))
        return F.when(field.rlike(r"^-?[0-9]+\z"), field.try_cast("bigint"))

    split = lines.select(F.col(line_col).alias("line"), F.split(line_col, " ", -1).alias("fields"))
    parsed = split.select("line", number(0).alias("ts_ms"), F.get("fields", F.lit(1)).alias("plate"),
                          number(2).alias("x"), number(3).alias("y"))
    complete = F.col("ts_ms").isNotNull() & F.col("x").isNotNull() & F.col("y").isNotNull()
    rejected = parsed.where(~complete).select("line", F.lit("time or position is not a whole number").alias("reason"))
    return parsed.where(complete).drop("line"), rejected


def trace_stolen(sightings: DataFrame, registrations: DataFrame) -> DataFrame:
    """Distinct sightings (plate, ts_ms, x, y) of plates registered as stolen.

    Plates are compared exactly. The stolen list is a semi join, so each
    sighting is kept at most once whatever the registry holds.
    """
    kept = sightings.join(stolen_plates(registrations), "plate", "left_semi")
    return kept.select("plate", "ts_ms", "x", "y").dropDuplicates()


def journey_points(trace: DataFrame) -> DataFrame:
    """Flat journeys: each distinct point of each plate with its 1-based step number.

    The flat form of ``vehicle_journeys``: steps come from a range-partitioned
    sort, so a plate with very many points is never gathered into one row.
    """
    points = trace.select("plate", "ts_ms", "x", "y").dropDuplicates()
    indexed = with_row_index(points, ["plate", "ts_ms", "x", "y"], "_i")
    first = indexed.groupBy("plate").agg(F.min("_i").alias("_i0"))
    return indexed.join(first, "plate").select(
        "plate", (F.col("_i") - F.col("_i0") + 1).alias("step"), "ts_ms", "x", "y"
    )


def vehicle_journeys(trace: DataFrame) -> DataFrame:
    """Per plate, its distinct points sorted by (ts_ms, x, y) and their number."""
    points = trace.select("plate", "ts_ms", "x", "y").dropDuplicates()
    return points.groupBy("plate").agg(
        F.count(F.lit(1)).alias("n_points"),
        F.array_sort(F.collect_list(F.struct("ts_ms", "x", "y"))).alias("journey"),
    )


def series_order_audit(df: DataFrame, series: str, order: list[str], value: str, block_bits: int = 17) -> DataFrame:
    """Per series: rows, and whether ``value`` strictly rises (or falls) along ``order``.

    Equal neighbours fail both checks; a series of one row passes both. Neighbours
    are compared in blocks of 2^``block_bits`` sorted rows, so a very long series is
    shared by many tasks.
    """
    rows = df.select(F.col(series).alias("_s"), F.col(value).alias("_v"), F.struct(*order).alias("_order"))
    pairs = with_previous(rows, ["_s", "_order"], ["_s", "_v"], "_last", block_bits)
    same = F.coalesce(F.col("_last._s") == F.col("_s"), F.lit(False))
    return pairs.groupBy(F.col("_s").alias(series)).agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_and(~same | (F.col("_v") > F.col("_last._v"))).alias("ascending"),
        F.bool_and(~same | (F.col("_v") < F.col("_last._v"))).alias("descending"),
    )


def arrival_order_audit(sightings: DataFrame) -> DataFrame:
    """Per plate: rows, and whether ts_ms strictly rises (or falls) in arrival order.

    Arrival order is (received_at, ts_ms, x, y).
    """
    return series_order_audit(sightings, "plate", ["received_at", "ts_ms", "x", "y"], "ts_ms")


def cloned_plates(sightings: DataFrame, max_speed: int = 200, block_bits: int = 17) -> DataFrame:
    """Per plate, its distinct sightings and the trips between them faster than ``max_speed`` km/h.

    Plates are compared in upper case. Distance and time are compared as squares
    of whole numbers, so a trip at exactly ``max_speed`` is never too fast. Trips
    are found in blocks of 2^``block_bits`` sorted sightings, whatever their plates.
    """
    seen = sightings.select(F.upper("plate").alias("plate"), "ts_ms", "x", "y").distinct()
    columns = ["plate", "ts_ms", "x", "y"]
    seen = with_previous(seen, columns, columns, "last", block_bits)

    def squared_step(column: str) -> Column:
        step = (F.col(column) - F.col(f"last.{column}")).cast("decimal(18,0)")
        return step * step

    km, ms = squared_step("x") + squared_step("y"), squared_step("ts_ms")
    ms_per_hour = 3_600_000
    # km / (ms / ms_per_hour) > max_speed, squared.
    too_fast = km.cast("decimal(24,0)") * F.lit(ms_per_hour**2).cast("decimal(14,0)") > ms.cast("decimal(28,0)") * F.lit(
        max_speed**2
    ).cast("decimal(10,0)")
    trip = F.col("last.plate") == F.col("plate")
    return seen.withColumn("too_fast", trip & too_fast).groupBy("plate").agg(
        F.count(F.lit(1)).alias("sightings"), F.count_if("too_fast").alias("too_fast")
    )


def _cell_id(cx, cy):
    """Text id ``x:y`` of a grid cell; any total order serves as a component label."""
    return F.concat(cx.cast("string"), F.lit(":"), cy.cast("string"))


def sighting_hotspots(trace: DataFrame, cell_km: int = 25, min_sightings: int = 3) -> DataFrame:
    """Hotspots of stolen-vehicle sightings: connected groups of dense grid cells.

    Positions are snapped to square cells of ``cell_km``. A cell with at
    least ``min_sightings`` sightings is dense; dense cells that touch (side
    or corner) form one hotspot, found as connected components of the
    cell-adjacency graph. Each hotspot reports its cells, sightings, distinct
    plates, centroid and bounding box, ranked by sightings (ties
    to the smaller hotspot id). Every step is a partially aggregated
    ``groupBy`` or a join on cell ids, so a crowded cell costs one row per
    map task.
    """
    cx = F.floor(F.col("x") / cell_km).cast("bigint")
    cy = F.floor(F.col("y") / cell_km).cast("bigint")
    located = trace.select(cx.alias("cell_x"), cy.alias("cell_y"), "plate", "x", "y")
    cells = located.groupBy("cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.sum("x").alias("sum_x"), F.sum("y").alias("sum_y"),
        F.min("x").alias("x_min"), F.max("x").alias("x_max"), F.min("y").alias("y_min"), F.max("y").alias("y_max"),
    )
    dense = cells.where(F.col("sightings") >= min_sightings).withColumn(
        "vertex", _cell_id(F.col("cell_x"), F.col("cell_y"))
    )
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                        for dx in (-1, 0, 1) for dy in (-1, 0, 1) if (dx, dy) != (0, 0)])
    near = dense.select("vertex", "cell_x", "cell_y", F.explode(offsets).alias("o")).select(
        F.col("vertex").alias("src"), _cell_id(F.col("cell_x") + F.col("o.dx"), F.col("cell_y") + F.col("o.dy")).alias("dst")
    )
    edges = near.join(dense.select(F.col("vertex").alias("dst")), "dst")
    components = connected_components(dense.select("vertex"), edges)
    plates = (
        located.select(_cell_id(F.col("cell_x"), F.col("cell_y")).alias("vertex"), "plate").distinct()
        .join(components, "vertex").select(F.col("component").alias("hotspot"), "plate").distinct()
        .groupBy("hotspot").agg(F.count(F.lit(1)).alias("plates"))
    )
    spots = dense.join(components, "vertex").groupBy(F.col("component").alias("hotspot")).agg(
        F.count(F.lit(1)).alias("cells"),
        F.sum("sightings").alias("sightings"),
        (F.sum("sum_x") / F.sum("sightings")).alias("center_x"),
        (F.sum("sum_y") / F.sum("sightings")).alias("center_y"),
        F.min("x_min").alias("x_min"), F.max("x_max").alias("x_max"),
        F.min("y_min").alias("y_min"), F.max("y_max").alias("y_max"),
    ).join(plates, "hotspot")
    ranked = with_position(spots, [F.col("sightings").desc(), F.col("hotspot").asc()], "rank")
    return ranked.select(
        "rank", "hotspot", "cells", "sightings", "plates", "center_x", "center_y", "x_min", "x_max", "y_min", "y_max"
    )


def repair_assignments(vehicles: DataFrame, mechanics: DataFrame) -> DataFrame:
    """Vehicles joined to their mechanic; vehicles of unknown mechanics are dropped."""
    return vehicles.join(mechanics, "mechanic_id", "inner")


def resale_edges(registrations: DataFrame) -> DataFrame:
    """(src, dst) from each owner to the owner of the next larger year, per vehicle.

    Owners with a null id are skipped; a single owner gives no edge; an owner
    followed by itself gives a self edge; repeated edges stay.
    """
    owners = F.transform(
        F.array_sort(F.filter(F.map_entries("owners"), lambda e: e["value"].isNotNull())),
        lambda e: e["value"],
    )
    n = F.size(owners)
    links = F.zip_with(
        F.slice(owners, 1, F.greatest(n - 1, F.lit(0))),
        F.slice(owners, 2, F.greatest(n - 1, F.lit(0))),
        lambda a, b: F.struct(a.alias("src"), b.alias("dst")),
    )
    return registrations.where(F.col("owners").isNotNull()).select(
        F.explode(links).alias("e")
    ).select("e.src", "e.dst")
