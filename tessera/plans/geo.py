"""Geofence and map jobs: a fixed-region test, region validation, matching
readings against every region, per-region counts, GeoJSON features in and out,
and a classed choropleth layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions import random_int, utc_date
from tessera.functions.geo import in_ellipse, in_rectangle
from tessera.operators import choropleth, geofence, polygons, visits
from tessera.operators.tiles import tile_counts
from tessera.plans.inputs import table
from tessera.sources.catalog import save_partitioned
from tessera.session import fresh_database, fresh_path
from tessera.sources.files import write_parquet
from tessera.sources.geojson import (
    FEATURE_COLUMNS,
    parse_features,
    read_collections,
    write_collections,
    write_feature_lines,
)

# The fixed geofence of the single-region check: centre, angle (degrees) and half-lengths (metres).
SINGLE_REGION = {"lat0": 35.62, "lon0": 139.71, "theta_deg": 30.0, "a": 5000.0, "b": 2000.0}


def _distinct_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "readings").dropDuplicates(["reading_id"])


def geofence_single_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct positioned reading in the rotated frame of one fixed region,
    with the rectangle and ellipse tests."""
    g = SINGLE_REGION
    pts = (_distinct_readings(spark, data_dir).select("reading_id", "lat", "lon")
           .where(F.col("lat").isNotNull() & F.col("lon").isNotNull()))
    frame = geofence.local_frame("lat", "lon", F.lit(g["lat0"]), F.lit(g["lon0"]), F.lit(g["theta_deg"]))
    out = pts.select("reading_id", *[c.alias(n) for n, c in frame.items()])
    return out.withColumns({
        "in_rectangle": in_rectangle("xr_m", "yr_m", g["a"], g["b"]),
        "in_ellipse": in_ellipse("xr_m", "yr_m", g["a"], g["b"]),
    })


_R = "6371008.8"


def _frame_sql(lat: str, lon: str, lat0: str, lon0: str, theta: str) -> str:
    dlon = f"((((({lon}) - ({lon0}) + 180) % 360) + 360) % 360 - 180)"
    x = f"({_R} * cos(radians({lat0})) * radians({dlon}))"
    y = f"({_R} * radians(({lat}) - ({lat0})))"
    t = f"radians({theta})"
    return (f"{x} AS x_m, {y} AS y_m, {x} * cos({t}) - {y} * sin({t}) AS xr_m, "
            f"{x} * sin({t}) + {y} * cos({t}) AS yr_m")


GEOFENCE_SINGLE_REGION_SQL = f"""
SELECT reading_id, x_m, y_m, xr_m, yr_m,
       abs(xr_m) <= 5000 AND abs(yr_m) <= 2000 AS in_rectangle,
       (xr_m / 5000) * (xr_m / 5000) + (yr_m / 2000) * (yr_m / 2000) <= 1 AS in_ellipse
FROM (SELECT reading_id, {_frame_sql('lat', 'lon', '35.62', '139.71', '30.0')}
      FROM (SELECT DISTINCT reading_id, lat, lon FROM readings WHERE lat IS NOT NULL AND lon IS NOT NULL) p) f
"""


def invalid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions that cannot be used, with the first failed check."""
    return geofence.invalid_regions(table(spark, data_dir, "regions"))


VALID_REGION_SQL = ("lower(trim(shape)) IN ('rectangle', 'ellipse') AND a > 0 AND b > 0 "
                    "AND lat0 BETWEEN -90 AND 90 AND lon0 IS NOT NULL AND theta_deg IS NOT NULL")

INVALID_REGIONS_SQL = """
SELECT region_id, CASE WHEN coalesce(lower(trim(shape)) IN ('rectangle', 'ellipse'), false) = false THEN 'shape'
                       WHEN coalesce(a > 0 AND b > 0, false) = false THEN 'size'
                       ELSE 'position' END AS reason
FROM regions
WHERE NOT coalesce(lower(trim(shape)) IN ('rectangle', 'ellipse') AND a > 0 AND b > 0
                   AND lat0 BETWEEN -90 AND 90 AND lon0 IS NOT NULL AND theta_deg IS NOT NULL, false)
"""


def _inside(spark: SparkSession, data_dir: str, by: str) -> DataFrame:
    """Readings inside regions, to be counted by ``area`` and ``by`` without shuffling them."""
    readings = table(spark, data_dir, "readings").select("reading_id", "series_id", "ts", "lat", "lon")
    if by == "date":
        readings = readings.where(F.col("ts").isNotNull()).withColumn("date", utc_date("ts"))
    return geofence.local_matches(readings.drop("ts"), table(spark, data_dir, "regions"), "reading_id", (by,)).where("inside")


def match_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (reading, region) whose rotated rectangle holds the reading."""
    return geofence.match_regions(table(spark, data_dir, "readings"), table(spark, data_dir, "regions"))


MATCH_PAIRS_SQL = f"""
SELECT reading_id, region_id, series_id, ts, shape,
       abs(xr_m) <= a AND abs(yr_m) <= b AS in_rectangle,
       (xr_m / a) * (xr_m / a) + (yr_m / b) * (yr_m / b) <= 1 AS in_ellipse
FROM (SELECT p.reading_id, p.series_id, p.ts, g.region_id, lower(trim(g.shape)) AS shape, g.a, g.b,
             {_frame_sql('p.lat', 'p.lon', 'g.lat0', 'g.lon0', 'g.theta_deg')}
      FROM (SELECT DISTINCT reading_id, series_id, ts, lat, lon FROM readings
            WHERE lat IS NOT NULL AND lon IS NOT NULL) p,
           (SELECT * FROM regions WHERE {VALID_REGION_SQL}) g) f
"""

MATCH_REGIONS_SQL = f"""
SELECT reading_id, region_id, in_ellipse, CASE WHEN shape = 'ellipse' THEN in_ellipse ELSE true END AS inside
FROM ({MATCH_PAIRS_SQL}) m WHERE in_rectangle
"""


def region_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct readings and series inside each valid region (zeros when none)."""
    by_series = (_inside(spark, data_dir, "series_id").groupBy("area", "series_id", "region_id")
                 .agg(F.count(F.lit(1)).alias("readings")))
    counts = by_series.groupBy("region_id").agg(F.sum("readings").alias("readings"), F.count("series_id").alias("series"))
    regions = geofence.valid_regions(table(spark, data_dir, "regions")).select("region_id")
    return regions.join(counts, "region_id", "left").select(
        "region_id", F.coalesce("readings", F.lit(0)).alias("readings"),
        F.coalesce("series", F.lit(0)).alias("series"))


REGION_HIT_COUNTS_SQL = f"""
SELECT g.region_id, coalesce(count(DISTINCT m.reading_id), 0) AS readings,
       coalesce(count(DISTINCT m.series_id), 0) AS series
FROM (SELECT region_id FROM regions WHERE {VALID_REGION_SQL}) g
LEFT JOIN (SELECT * FROM ({MATCH_PAIRS_SQL}) x
           WHERE in_rectangle AND (shape <> 'ellipse' OR in_ellipse)) m ON g.region_id = m.region_id
GROUP BY g.region_id
"""


def region_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct series and readings per region and UTC day, from inside matches."""
    day = ["area", "date", "region_id"]
    by_series = _inside(spark, data_dir, "date").groupBy(*day, "series_id").agg(F.count(F.lit(1)).alias("readings"))
    return by_series.groupBy(*day).agg(F.count("series_id").alias("series"), F.sum("readings").alias("readings")).select(
        "region_id", "date", "series", "readings")


REGION_DAILY_SERIES_SQL = f"""
SELECT region_id, CAST(timezone('UTC', ts) AS DATE) AS date, count(DISTINCT series_id) AS series,
       count(DISTINCT reading_id) AS readings
FROM ({MATCH_PAIRS_SQL}) m
WHERE in_rectangle AND (shape <> 'ellipse' OR in_ellipse) AND ts IS NOT NULL
GROUP BY 1, 2
"""


def approx_region_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct series per region and day from HyperLogLog++ sketches
    (relative standard deviation 1%), filled where the readings are instead of shuffling ids."""
    return (_inside(spark, data_dir, "date").groupBy("area", "date", "region_id")
            .agg(F.approx_count_distinct("series_id", 0.01).alias("series_est")).select("region_id", "date", "series_est"))


def region_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' visits to every valid geofence: when it came, was last inside and was next seen outside."""
    return visits.region_visits(table(spark, data_dir, "readings"), table(spark, data_dir, "regions"))


REGION_VISITS_SQL = f"""
WITH p AS (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY ts, reading_id) AS place
           FROM (SELECT DISTINCT reading_id, series_id, ts FROM readings
                 WHERE ts IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon))),
     i AS (SELECT p.*, m.region_id,
                  place - row_number() OVER (PARTITION BY p.series_id, m.region_id ORDER BY place) AS run
           FROM p JOIN ({MATCH_PAIRS_SQL}) m USING (reading_id)
           WHERE in_rectangle AND (shape <> 'ellipse' OR in_ellipse)),
     v AS (SELECT series_id, region_id, min(ts) AS entered_at, max(ts) AS last_inside_at, count(*) AS readings,
                  max(place) AS place FROM i GROUP BY series_id, region_id, run)
SELECT v.series_id, region_id, CAST(row_number() OVER (PARTITION BY v.series_id, region_id ORDER BY v.place) AS INTEGER) AS visit,
       entered_at, last_inside_at, readings, p.ts AS left_at
FROM v LEFT JOIN p ON p.series_id = v.series_id AND p.place = v.place + 1
"""


# -- GeoJSON features ------------------------------------------------------------------

def _features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return parse_features(table(spark, data_dir, "boundaries"))


def read_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per valid Feature; other rows are written to a quarantine
    folder, with their feature_no, for inspection."""
    features, quarantine = _features(spark, data_dir)
    quarantine.write.mode("errorifexists").parquet(fresh_path(spark, "boundaries-quarantine"))
    return features


READ_BOUNDARIES_SQL = """
SELECT feature_no, json_extract_string(feature_json, '$.id') AS feature_id,
       json_extract_string(feature_json, '$.properties.name') AS name,
       json_extract_string(feature_json, '$.properties.iso_a3') AS iso_a3,
       json_extract_string(feature_json, '$.properties.continent') AS continent,
       CAST(json_extract(feature_json, '$.properties.pop_est') AS BIGINT) AS pop_est,
       CAST(json_extract(feature_json, '$.properties.gdp_md_est') AS DOUBLE) AS gdp_md_est,
       json_extract_string(feature_json, '$.geometry.type') AS geometry_type,
       CASE json_extract_string(feature_json, '$.geometry.type')
            WHEN 'Polygon' THEN [CAST(json_extract(feature_json, '$.geometry.coordinates') AS DOUBLE[][][])]
            WHEN 'MultiPolygon' THEN CAST(json_extract(feature_json, '$.geometry.coordinates') AS DOUBLE[][][][])
       END AS coordinates
FROM boundaries
WHERE json_valid(feature_json) AND json_type(feature_json) = 'OBJECT'
  AND json_extract_string(feature_json, '$.type') = 'Feature'
"""

PROPERTIES = ["name", "iso_a3", "continent", "pop_est", "gdp_md_est"]


def write_boundaries_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid features written back as GeoJSON text, one Feature per line, and
    read back with the id taken from each line."""
    features, _ = _features(spark, data_dir)
    path = fresh_path(spark, "boundaries-geojson")
    write_feature_lines(features, path, PROPERTIES)
    lines = spark.read.text(path)
    return lines.select(F.get_json_object("value", "$.id").alias("feature_id"), F.col("value").alias("line"))


def load_feature_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the valid features as one FeatureCollection per continent and load these
    documents back. What can't be loaded is written to a quarantine folder."""
    published = fresh_path(spark, "feature-collections")
    write_collections(_features(spark, data_dir)[0], published, ["feature_no", *PROPERTIES])
    features, bad_features, bad_documents = read_collections(spark, published)
    bad_features.write.parquet(fresh_path(spark, "collection-features-quarantine"))
    bad_documents.write.parquet(fresh_path(spark, "collections-quarantine"))
    return features


LOAD_FEATURE_COLLECTIONS_SQL = READ_BOUNDARIES_SQL


def write_features_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid features stored as snappy Parquet, nested coordinates included, and read back."""
    features, _ = _features(spark, data_dir)
    path = fresh_path(spark, "boundaries-parquet")
    write_parquet(features, path, compression="snappy")
    return spark.read.parquet(path).select(*FEATURE_COLUMNS)


WRITE_FEATURES_PARQUET_SQL = READ_BOUNDARIES_SQL


def random_area_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible integer in [0, 20) per feature, keyed on its id with seed 11."""
    features, _ = _features(spark, data_dir)
    return features.select("feature_id", random_int(11, "feature_id", 20).alias("value"))


RANDOM_AREA_VALUES_SQL = f"""
SELECT feature_id, CAST(floor((('0x' || substr(md5('11:' || feature_id), 1, 8))::BIGINT / 4294967296e0) * 20) AS INTEGER) AS value
FROM ({READ_BOUNDARIES_SQL}) f
"""


def _attached(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    features, quarantine = _features(spark, data_dir)
    current = choropleth.current_values(table(spark, data_dir, "area_stats"))
    return choropleth.attach_values(features, current), current


def attach_area_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature's current reported value, looked up by its id."""
    attached, _ = _attached(spark, data_dir)
    return attached.select("feature_id", "name", "matched", "value")


CURRENT_AREA_VALUES_SQL = """
SELECT k, value FROM (
  SELECT lower(trim(area_key)) AS k, value,
         row_number() OVER (PARTITION BY lower(trim(area_key)) ORDER BY reported_at DESC, stat_id DESC) AS rn
  FROM area_stats) s WHERE rn = 1
"""

ATTACH_AREA_VALUES_SQL = f"""
SELECT f.feature_id, f.name, c.k IS NOT NULL AS matched, c.value
FROM ({READ_BOUNDARIES_SQL}) f LEFT JOIN ({CURRENT_AREA_VALUES_SQL}) c ON lower(f.feature_id) = c.k
"""


def _classed(spark: SparkSession, data_dir: str) -> DataFrame:
    attached, current = _attached(spark, data_dir)
    lo, hi = choropleth.value_range(current)
    return choropleth.classify(attached, lo, hi)


def choropleth_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six equal-width classes over the current values' range, with bounds and colour."""
    return _classed(spark, data_dir).select("feature_id", "value", "class", "class_low", "class_high", "color")


CHOROPLETH_CLASSES_SQL = f"""
WITH r AS (SELECT min(value) AS lo, max(value) AS hi FROM ({CURRENT_AREA_VALUES_SQL}) c),
     a AS ({ATTACH_AREA_VALUES_SQL}),
     k AS (SELECT a.feature_id, a.value,
                  CASE WHEN a.value IS NULL THEN NULL WHEN r.hi = r.lo THEN 1
                       ELSE least(6, 1 + CAST(floor((a.value - r.lo) / ((r.hi - r.lo) / 6)) AS INTEGER)) END AS class,
                  r.lo, (r.hi - r.lo) / 6 AS w
           FROM a, r)
SELECT feature_id, value, CAST(class AS INTEGER) AS class, lo + (class - 1) * w AS class_low, lo + class * w AS class_high,
       ['#ffffcc', '#d9f0a3', '#addd8e', '#78c679', '#31a354', '#006837'][class] AS color
FROM k
"""


def readings_per_area_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and series inside every map feature, classed for a choropleth map."""
    features = _features(spark, data_dir)[0].select("feature_no", "feature_id", "coordinates")
    points = _distinct_readings(spark, data_dir).select("reading_id", "series_id", "lat", "lon")
    inside = polygons.points_in_features(points, features, "reading_id", carry=("series_id",))
    counts = inside.groupBy("feature_no").agg(F.count(F.lit(1)).alias("readings"), F.countDistinct("series_id").alias("series"))
    whole = (features.join(counts, "feature_no", "left")
             .select("feature_no", "feature_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("readings", "series")]).checkpoint())
    return choropleth.classify_counts(whole, "readings")


READINGS_PER_AREA_MAP_SQL = f"""
WITH f AS ({READ_BOUNDARIES_SQL}),
     polygons AS (SELECT feature_no, unnest(range(len(coordinates))) AS polygon, unnest(coordinates) AS rings FROM f),
     rings AS (SELECT feature_no, polygon, unnest(range(len(rings))) AS ring, unnest(rings) AS points FROM polygons),
     places AS (SELECT feature_no, polygon, ring, points, unnest(range(1, len(points))) AS i FROM rings),
     edges AS (SELECT feature_no, polygon, ring, points[i][1] AS xa, points[i][2] AS ya,
                      points[i + 1][1] AS xb, points[i + 1][2] AS yb FROM places),
     p AS (SELECT DISTINCT reading_id, series_id, lat AS y, lon + turn AS x
           FROM readings, (VALUES (-360), (0), (360)) AS t(turn) WHERE NOT isnan(lat) AND NOT isnan(lon)),
     odd AS (SELECT feature_no, polygon, ring, reading_id, series_id, x FROM p JOIN edges
             ON (ya <= y) <> (yb <= y) AND x < xa + (y - ya) * (xb - xa) / (yb - ya)
             GROUP BY ALL HAVING count(*) % 2 = 1),
     inside AS (SELECT feature_no, reading_id, series_id FROM odd GROUP BY feature_no, polygon, reading_id, series_id, x
                HAVING max(ring) = 0),
     n AS (SELECT feature_no, feature_id, count(DISTINCT reading_id) AS readings, count(DISTINCT series_id) AS series
           FROM f LEFT JOIN inside USING (feature_no) GROUP BY feature_no, feature_id),
     k AS (SELECT *, CAST(CASE WHEN max(readings) OVER () = min(readings) OVER () THEN 1 ELSE
                  least(6, 1 + 6 * (readings - min(readings) OVER ()) // (max(readings) OVER () - min(readings) OVER ())) END
                  AS INTEGER) AS class FROM n)
SELECT feature_no, feature_id, readings, series, class, {list(choropleth.PALETTE)}[class] AS color FROM k
"""


def choropleth_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """A map-ready layer: parsed features (invalid rows quarantined), current
    values attached and classed, written as GeoJSON one Feature per line; the
    rows returned are parsed back from the written lines."""
    features, quarantine = _features(spark, data_dir)
    quarantine.write.mode("errorifexists").parquet(fresh_path(spark, "layer-quarantine"))
    classed = _classed(spark, data_dir)
    path = fresh_path(spark, "choropleth-layer")
    write_feature_lines(classed, path, PROPERTIES + ["value", "class", "color"])
    back = spark.read.text(path).withColumn(
        "_f", F.from_json("value", "id string, properties struct<value: double, class: int, color: string>"))
    return back.select(F.col("_f.id").alias("feature_id"), F.col("_f.properties.value").alias("value"),
                       F.col("_f.properties.class").alias("class"), F.col("_f.properties.color").alias("color"),
                       F.col("value").alias("line"))


# -- heat map --------------------------------------------------------------------------

def readings_heat_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings and distinct series in every web-map tile from zoom 0 to 18, stored by zoom."""
    db = fresh_database(spark, "tiles")
    positions = table(spark, data_dir, "readings").select("reading_id", "series_id", "lat", "lon")
    counts = tile_counts(positions.dropDuplicates(["reading_id"]))
    stored = save_partitioned(counts, f"{db}.heat_tiles", ["zoom"], ["x", "y"], fmt="parquet", compression="snappy")
    return stored.select("zoom", "x", "y", "readings", "series")


READINGS_HEAT_TILES_SQL = """
WITH r AS (SELECT DISTINCT reading_id, series_id, (lon + 180) % 360 AS east, radians(greatest(least(lat, 86), -86)) AS p
           FROM readings WHERE isfinite(lat) AND isfinite(lon)),
     t AS (SELECT series_id, CAST(z AS INTEGER) AS zoom, power(2, z) AS side,
                  floor(power(2, z) * (CASE WHEN east < 0 THEN (east + 360) % 360 ELSE east END) / 360) AS x,
                  floor(power(2, z) * (1 - ln(tan(p) + 1 / cos(p)) / pi()) / 2) AS y
           FROM r, range(0, 19) AS zooms(z))
SELECT zoom, CAST(x AS BIGINT) AS x, CAST(greatest(least(y, side - 1), 0) AS BIGINT) AS y,
       count(*) AS readings, count(DISTINCT series_id) AS series
FROM t GROUP BY ALL
"""
