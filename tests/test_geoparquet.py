"""Test GeoParquet footer metadata and row group pruning for bounding box reads."""

import json
import math
import random
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from tests.brute_force import exact, plane
from tests.brute_force.wkb import decode
from tests.comparing import assert_same_rows, plan_of
from zenithal.functions.formulas import derive_columns
from zenithal.jobs import observe
from zenithal.jobs.observe import GEOMETRY_TYPES, LayerOptions, observe_sky
from zenithal.operators import ordering
from zenithal.plans.layers import project_stars, summarise_layers
from zenithal.workspace import stage

POINTS = "obs_id BIGINT, hip BIGINT, x DOUBLE, y DOUBLE"


def read_geometry_metadata(path) -> dict:
    geo = json.loads(pq.read_schema(path).metadata[b"geo"], parse_constant=pytest.fail)
    assert (geo["version"], geo["primary_column"]) == ("1.1.0", "wkb")
    return geo["columns"]["wkb"]


def flatten_points(coords) -> list[tuple]:
    return (
        [coords]
        if isinstance(coords, tuple)
        else [p for part in coords for p in flatten_points(part)]
    )


@pytest.mark.parametrize(
    "options", [LayerOptions(), LayerOptions(clustered=True, by_observation=True)]
)
def test_file_metadata_has_geometry_type_crs_and_exact_bbox(
    sky, stored, tmp_path, options
):
    observe_sky(sky.observations, *stored, str(tmp_path), options)
    for layer, geometry_type in GEOMETRY_TYPES.items():
        paths = list((tmp_path / layer).rglob("*.parquet"))
        assert paths
        for path in paths:
            meta, features = (
                read_geometry_metadata(path),
                pq.ParquetFile(path).read().to_pylist(),
            )
            points = [flatten_points(decode(feature["wkb"])[1]) for feature in features]
            assert [tuple(f["bbox"].values()) for f in features] == list(
                map(plane.extent, points)
            )
            assert tuple(meta["bbox"]) == plane.extent(sum(points, []))
            assert (meta["encoding"], meta["geometry_types"]) == (
                "WKB",
                [geometry_type],
            )
            assert meta["crs"]["id"] == {"authority": "EPSG", "code": 3857}
            assert meta["covering"]["bbox"] == {
                n: ["bbox", n] for n in features[0]["bbox"]
            }


def test_plain_parquet_has_same_features_without_geo_metadata(
    sky, model, stored, tmp_path
):
    layers = observe_sky(
        sky.observations, *stored, str(tmp_path), LayerOptions(plain_parquet=True)
    )
    summary = summarise_layers(layers, "obs_id").drop("n_points_up")
    assert_same_rows(summary.collect(), exact.observe_sky(model))
    assert b"geo" not in pq.read_schema(next(tmp_path.glob("stars/*.parquet"))).metadata


def test_clustering_shuffles_only_catalog_and_enables_pruning(
    sky, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "SORT_ROWS", 2000)
    catalog, frames = sky.catalog_and_frames()
    copies = derive_columns(catalog.stars.limit(1), hip="explode(sequence(1L, 12000L))")
    position_exprs = {
        "ra_hours": "24 * rand(1)",
        "dec_degrees": "degrees(asin(2 * rand(2) - 1))",
    }
    catalog = replace(catalog, stars=stage(derive_columns(copies, **position_exprs)))
    options = LayerOptions(["stars"], clustered=True)
    plan_nodes = plan_of(observe.build_layer("stars", catalog, frames, options)).split(
        "\n\n"
    )
    (shuffle,) = (node for node in plan_nodes if ") Exchange" in node)
    assert "obs_id" not in shuffle

    layer = observe.write_layers(catalog, frames, str(tmp_path), options)["stars"]
    actual = layer.select(
        "obs_id", "hip", "magnitude", "bbox.xmin", "bbox.ymin"
    ).collect()
    assert sorted(actual) == sorted(
        project_stars(catalog.stars, frames, "obs_id").collect()
    )
    n_scanned = 0
    for footer in map(pq.read_metadata, tmp_path.glob("stars/*.parquet")):
        for group in footer.to_dict()["row_groups"]:
            stats = {
                column["path_in_schema"]: column["statistics"]
                for column in group["columns"]
            }
            assert stats["obs_id"]["min"] == stats["obs_id"]["max"]
            if all(
                stats[c]["min"] <= 0.3 and stats[c]["max"] >= 0.2
                for c in ("bbox.xmin", "bbox.ymin")
            ):
                n_scanned += group["num_rows"]
    assert 0 < n_scanned < len(actual) / 4
