"""Geofence and map jobs against SQL (a brute-force test of every pair for the
grid join), plus hand-worked geometry and GeoJSON round trips."""

from __future__ import annotations

import json

import pytest
from tessera.plans import geo as G
from tests.oracle import assert_same, duck

CASES = [
    (G.geofence_single_region, G.GEOFENCE_SINGLE_REGION_SQL),
    (G.invalid_regions, G.INVALID_REGIONS_SQL),
    (G.match_regions, G.MATCH_REGIONS_SQL),
    (G.region_hit_counts, G.REGION_HIT_COUNTS_SQL),
    (G.region_daily_series, G.REGION_DAILY_SERIES_SQL),
    (G.region_visits, G.REGION_VISITS_SQL),
    (G.readings_heat_tiles, G.READINGS_HEAT_TILES_SQL),
    (G.readings_per_area_map, G.READINGS_PER_AREA_MAP_SQL),
    (G.read_boundaries, G.READ_BOUNDARIES_SQL),
    (G.load_feature_collections, G.LOAD_FEATURE_COLLECTIONS_SQL),
    (G.write_features_parquet, G.WRITE_FEATURES_PARQUET_SQL),
    (G.random_area_values, G.RANDOM_AREA_VALUES_SQL),
    (G.attach_area_values, G.ATTACH_AREA_VALUES_SQL),
    (G.choropleth_classes, G.CHOROPLETH_CLASSES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(job(spark, data_dir), duck(data_dir), sql)


def test_geojson_round_trip(spark, sf001):
    features = G.read_boundaries(spark, sf001)
    lines = G.write_boundaries_geojson(spark, sf001)
    by_id = {r.feature_id: r for r in features.collect()}
    for row in lines.collect():
        doc = json.loads(row.line)
        f = by_id[doc["id"]]
        geom = doc["geometry"]
        if f.geometry_type is None:
            assert geom is None
            continue
        assert geom["type"] == f.geometry_type
        coords = [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]
        assert coords == [[[list(p) for p in ring] for ring in poly] for poly in f.coordinates]
        assert doc["properties"].get("name") == f.name


def test_layer_lines_parse(spark, sf001):
    layer = G.choropleth_layer(spark, sf001).collect()
    classes = {r.feature_id: r for r in G.choropleth_classes(spark, sf001).collect()}
    assert len(layer) == len(classes)
    for r in layer:
        assert r["class"] == classes[r.feature_id]["class"] and r.color == classes[r.feature_id].color


def _above_join(df) -> str:
    """The planned steps that follow the last join."""
    return df._jdf.queryExecution().executedPlan().toString().split("Join", 1)[0]
