"""The nearest facilities with room, found over a grid of widening cells instead of comparing all facilities."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepulse.sources.tables import stored

EARTH_RADIUS_KM = 6371.0
#: Width of the smallest cells, and how much wider they get each time.
FIRST_CELL_KM, WIDER = 16.0, 4


def facility_places(records: DataFrame) -> DataFrame:
    """Each facility's mean latitude and longitude over its registry records with a valid place."""
    latitude, longitude = F.col("latitude_estabelecimento_decimo_grau"), F.col("longitude_estabelecimento_decimo_grau")
    valid = records.filter(latitude.between(-90, 90) & longitude.between(-180, 180) & F.col("codigo_cnes").isNotNull())
    found = valid.groupBy(F.col("codigo_cnes").alias("facility_id")).agg(F.avg(latitude).alias("latitude"), F.avg(longitude).alias("longitude"))
    return found.select(F.col("facility_id").try_cast("int").alias("facility_id"), "latitude", "longitude")


def distance_km(latitude: Column, longitude: Column, other_latitude: Column, other_longitude: Column) -> Column:
    """Great-circle distance of two places in degrees (haversine formula)."""
    north, east = F.radians(other_latitude - latitude) / 2, F.radians(other_longitude - longitude) / 2
    a = F.pow(F.sin(north), 2) + F.cos(F.radians(latitude)) * F.cos(F.radians(other_latitude)) * F.pow(F.sin(east), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def _cell(width: float, shifted: bool = False) -> Column:
    """The cube of space that a place on the globe lies in; `shifted` gives that cube and the 26 around it."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    place = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    x, y, z = (F.floor(p * EARTH_RADIUS_KM / width).cast("int") for p in place)
    if not shifted:
        return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))
    near = range(-1, 2)
    return F.array(*[F.struct((x + i).alias("x"), (y + j).alias("y"), (z + k).alias("z")) for i in near for j in near for k in near])


def relief_facilities(pressures: DataFrame, places: DataFrame, n: int = 3) -> DataFrame:
    """For each facility, the `n` nearest with strictly lower pressure; ties in distance go to the smaller id.

    `pressures` has facility_id, pressure and beds, `places` the latitude and longitude. Facilities without a place are
    left out on both sides. Distances are rounded to 0.1 km before they are compared.

    Each facility is compared with those in its own and the neighbouring cells only. Whatever lies outside is farther
    away than a cell is wide, so a facility is done once its n-th choice is nearer than that; the others go on with
    wider cells. The last cells hold the whole globe. Few facilities get that far: those under the lowest pressure.
    """
    located = stored(pressures.select("facility_id", "pressure", "beds").join(places, "facility_id"), "located-facilities")
    others = located.select(*[F.col(x).alias(f"other_{x}") for x in located.columns], "latitude", "longitude")
    waiting, chosen, width, last = located, [], FIRST_CELL_KM, False
    while not last:
        last = width >= 2 * EARTH_RADIUS_KM  # then nothing lies outside
        around = waiting.withColumn("cell", F.explode(_cell(width, shifted=True)))
        within = others.withColumn("cell", _cell(width)).drop("latitude", "longitude")
        pairs = around.join(within, "cell").filter("other_pressure < pressure")
        apart = distance_km(*[F.col(x) for x in ("latitude", "longitude", "other_latitude", "other_longitude")])
        pairs = pairs.withColumn("distance_km", F.floor(apart * 10 + 0.5) / 10)
        order = Window.partitionBy("facility_id").orderBy("distance_km", "other_facility_id")
        nearest = pairs.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= n)
        nearest = nearest.select(
            "facility_id",
            "position",
            "pressure",
            F.col("other_facility_id").alias("relief_facility_id"),
            F.col("other_pressure").alias("relief_pressure"),
            F.col("other_beds").alias("relief_beds"),
            "distance_km",
        )
        if not last:
            nearest = stored(nearest, "nearest-facilities")
            done = nearest.filter((F.col("position") == n) & (F.col("distance_km") + 0.05 < width)).select("facility_id")
            waiting = stored(waiting.join(done, "facility_id", "left_anti"), "waiting-facilities")
            nearest = nearest.join(done, "facility_id", "left_semi")
            last = waiting.isEmpty()
        chosen.append(nearest)
        width *= WIDER
    return reduce(DataFrame.union, chosen)
