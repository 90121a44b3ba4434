"""Test batch job outputs, quarantining and write isolation, including interruptions and reruns."""

import gzip
import json
from dataclasses import replace
from datetime import timedelta
from pathlib import Path
from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from tests.brute_force import exact
from tests.comparing import assert_same_rows, plan_of
from tests.odd_sky import START, write_table
from zenithal.functions.formulas import derive_columns
from zenithal.jobs import revisions
from zenithal.jobs.catalog import (
    build_catalog,
    ingest_exports,
    load_catalog,
    load_ephemeris,
    store_ephemeris_once,
)
from zenithal.jobs.observe import LayerOptions, observe_sky
from zenithal.jobs.plot import plot_sheets
from zenithal.plans.frames import InvalidTimeOrPlace
from zenithal.plans.layers import project_stars
from zenithal.sources import keyed_table
from zenithal.sources.files import land_exports, read_landed_exports
from zenithal.sources.readers import SourceError
from zenithal.sources.schemas import (
    BOUNDARIES,
    BOUNDARY_POINTS,
    EDGES,
    STAR_CATALOG,
    STAR_COLUMNS,
    STARS,
)
from zenithal.workspace import stage


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under a directory, for detecting writes."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def test_rebuild_replaces_tables_and_preserves_ephemeris(spark, sky, model, stored):
    mtimes = get_file_mtimes(Path(stored[1]))
    old_stars = load_catalog(spark, *stored).stars
    rebuilt = build_catalog(spark, sky.catalog_sources(), *stored)
    assert_same_rows(rebuilt.summary().collect(), exact.build_catalog(model))
    assert get_file_mtimes(Path(stored[1])) == mtimes
    assert set(load_catalog(spark, *stored).stars.inputFiles()).isdisjoint(
        old_stars.inputFiles()
    )
    assert old_stars.count() == len(model.stars)


def test_invalid_source_fails_build_before_any_write(spark, sky, stored, tmp_path):
    sky.sky_cultures.drop("doc_json").write.parquet(str(tmp_path / "cut"))
    invalid_sources = {
        "star_catalog": write_table(
            tmp_path, STAR_CATALOG, [{"hip": 1, "ra_icrs": 5.0}]
        ),
        "boundary_points": write_table(tmp_path, BOUNDARY_POINTS, []),
        "sky_cultures": str(tmp_path / "cut"),
    }
    mtimes = get_file_mtimes(Path(stored[0]))
    for source, path in invalid_sources.items():
        with pytest.raises(SourceError, match=source):
            build_catalog(
                spark, replace(sky.catalog_sources(), **{source: path}), *stored
            )
    assert get_file_mtimes(Path(stored[0])) == mtimes


def test_invalid_documents_are_quarantined_with_original_json(spark, model, stored):
    quarantined = spark.read.parquet(f"{stored[0]}/quarantine/sky_cultures").collect()
    texts = {row.culture_id: row.doc_json for row in model.table("sky_cultures")}
    assert {
        row.culture_id: (row.reject_reason, row.doc_json) for row in quarantined
    } == {
        culture_id: (status, texts[culture_id])
        for culture_id, (status, _) in model.documents.items()
        if status != "ok"
    }


def test_stored_catalog_can_be_queried_in_sql(spark, model, stored):
    load_catalog(spark, *stored).create_views("stored_")
    assert spark.sql("SELECT count(*) FROM stored_stars").first()[0] == len(model.stars)


def test_partially_written_ephemeris_is_treated_as_missing(
    spark, sky, stored, tmp_path
):
    path = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.touch()
    store_ephemeris_once(sky.ephemeris.limit(3), path)
    next(tmp_path.rglob("_SUCCESS")).unlink()
    with pytest.raises(SourceError, match="half-written"):
        load_catalog(spark, stored[0], path)
    assert store_ephemeris_once(sky.ephemeris.limit(7), path).count() == 7
    assert store_ephemeris_once(sky.ephemeris, path).count() == 7
    assert unrelated_file.exists()


@pytest.mark.parametrize("body", ["earth", "Earth", ""])
def test_loading_one_body_uses_partition_pruning(spark, model, stored, body):
    samples = load_ephemeris(spark, stored[1], body)
    assert samples.count() == sum(row.body == body for row in model.table("ephemeris"))
    assert "PartitionFilters" in plan_of(samples)


@pytest.mark.parametrize("n_copies", [1, 25])
def test_ordered_layers_are_globally_sorted_across_files(
    sky, stored, tmp_path, n_copies
):
    copies = derive_columns(sky.observations, copy=f"explode(sequence(1, {n_copies}))")
    observations = derive_columns(copies, obs_id="obs_id - 20 * copy")
    observe_sky(observations, *stored, str(tmp_path), LayerOptions(ordered=True))
    for layer in (EDGES, BOUNDARIES, STARS):
        parts = [
            pq.read_table(path) for path in sorted((tmp_path / layer).glob("*.parquet"))
        ]
        numbers = [
            number for part in parts for number in part["feature_no"].to_pylist()
        ]
        assert len(parts) > 1 and numbers == list(range(1, len(numbers) + 1))
    keys = [(row["obs_id"], row["hip"]) for part in parts for row in part.to_pylist()]
    assert (
        keys == sorted(set(keys))
        and len({obs_id for obs_id, _ in keys}) == 4 * n_copies
    )


def test_overwriting_one_layer_leaves_others_unchanged(spark, sky, stored, tmp_path):
    observe_sky(sky.observations, *stored, str(tmp_path))
    reasons = spark.read.parquet(f"{tmp_path}/quarantine/*").select("reject_reason")
    assert sorted(reasons.collect()) == [
        ("bad_latitude",),
        ("bad_time",),
        ("no_ephemeris",),
    ]

    mtimes = get_file_mtimes(tmp_path / STARS) | get_file_mtimes(tmp_path / BOUNDARIES)
    only_edges = LayerOptions([EDGES], by_observation=True)
    layers = observe_sky(
        sky.observations.filter("obs_id = 10"), *stored, str(tmp_path), only_edges
    )
    assert (tmp_path / EDGES / "obs_id=10").is_dir()
    assert layers[EDGES].select("obs_id").distinct().collect() == [(10,)]
    assert (
        get_file_mtimes(tmp_path / STARS) | get_file_mtimes(tmp_path / BOUNDARIES)
        == mtimes
    )


def test_strict_mode_fails_on_invalid_observation(sky, stored, tmp_path):
    observations = sky.observations.filter("obs_id IN (5, 10)")
    with pytest.raises(InvalidTimeOrPlace, match="bad_latitude"):
        observe_sky(observations, *stored, str(tmp_path), strict=True)
    assert not get_file_mtimes(tmp_path)


def test_sheets_are_well_formed_svg_with_all_layers(spark, sky, stored, tmp_path):
    sheets = plot_sheets(
        sky.observations, load_catalog(spark, *stored), str(tmp_path)
    ).collect()
    names = set()
    for sheet in sheets:
        elements = list(
            ElementTree.parse(tmp_path / "files" / sheet.stored_name).getroot()
        )
        classes = [element.get("class") for element in elements]
        counts = [
            classes.count(css_class) for css_class in ("figure", "boundary", "name")
        ]
        assert counts == [sheet.n_strokes, sheet.n_boundaries, sheet.n_names]
        assert "star" in classes and "faint" in classes
        names |= {
            element.text for element in elements if element.get("class") == "name"
        }
    assert {"Bow & <Tie>", "Étoile 😀"} <= names
    assert any(sheet.n_boundaries for sheet in sheets)


def test_exports_land_as_files_and_bad_records_are_quarantined(
    spark, sky, model, tmp_path
):
    land_exports(sky.star_exports, str(tmp_path))
    texts = {file.file_id: file.file_text for file in model.exports}
    assert (tmp_path / "files/export1.txt").read_bytes().decode() == texts[1]
    assert (
        gzip.decompress((tmp_path / "files/export0.txt.gz").read_bytes()).decode()
        == texts[0]
    )

    ingest_exports(read_landed_exports(spark, str(tmp_path)), str(tmp_path))
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine/star_exports").collect()
    for file in model.exports:
        rows = [row for row in quarantined if row.file_id == file.file_id]
        assert sum(row.line_no is not None for row in rows) == file.n_bad
        assert {row.reject_reason for row in rows if row.line_no is None} == {
            file.status
        } - {"ok"}


@pytest.mark.parametrize(("share", "folded_into"), [(0, "snapshot"), (100, "digest")])
def test_merge_result_is_independent_of_batching_and_compaction(
    spark, sky, model, tmp_path, monkeypatch, share, folded_into
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 2)
    monkeypatch.setattr(keyed_table, "REWRITE_SHARE", share)
    stars = revisions.open_stars_table(spark, str(tmp_path))
    stars.create(sky.stars())
    for batch_filter in (
        "hour(revised_at) >= 12",
        "hour(revised_at) >= 6",
        "hour(revised_at) < 9",
    ):
        revisions.merge_revisions(stars, sky.star_revisions.filter(batch_filter))
    assert any(tmp_path.glob(f"commits/*2-{folded_into}"))
    assert_same_rows(
        stars.read().drop("revised_at").collect(), exact.merge_star_revisions(model)
    )
    kinds = (
        spark.read.parquet(f"{tmp_path}/quarantine").select("change_kind").distinct()
    )
    assert set(kinds.collect()) == {("UPSERT",), (None,)}


def test_interrupted_merge_leaves_previous_version_readable(
    spark, sky, model, tmp_path
):
    stars = revisions.open_stars_table(spark, str(tmp_path))
    stars.create(sky.stars())
    revisions.merge_revisions(stars, sky.star_revisions)
    next(tmp_path.glob("commits/*-changes/_SUCCESS")).unlink()
    old_stars = stars.read().drop("revised_at", "revision_id")
    assert_same_rows(old_stars.collect(), exact.catalog_stars(model))

    revisions.merge_revisions(stars, sky.star_revisions)
    assert_same_rows(
        stars.read().drop("revised_at").collect(), exact.merge_star_revisions(model)
    )


def test_layer_patch_is_idempotent_and_matches_full_recompute(spark, sky, tmp_path):
    chart_frames = stage(sky.observation_frames())
    stars = revisions.open_stars_table(spark, str(tmp_path / "stars"))
    stars.create(sky.stars())
    revisions.merge_revisions(stars, sky.star_revisions)
    expected = project_stars(stars.read(), chart_frames, "obs_id").collect()

    layer = revisions.open_star_layer(spark, str(tmp_path / "layer"))
    revisions.store_star_layer(layer, sky.stars(), chart_frames)
    for _ in range(2):
        revisions.patch_star_layer(layer, sky.stars(), sky.star_revisions, chart_frames)
        assert_same_rows(layer.read().collect(), expected, tolerance=0)


def test_history_supports_point_in_time_reads(spark, sky, model, tmp_path):
    revisions.write_history(sky.stars(), sky.star_revisions, str(tmp_path))

    def read_as_of(timestamp) -> list:
        stars = revisions.load_stars_as_of(spark, str(tmp_path), timestamp)
        return stars.select(STAR_COLUMNS).collect()

    assert_same_rows(
        read_as_of(START - timedelta(microseconds=1)), exact.catalog_stars(model)
    )
    latest = max(history[-1].revised_at for history in model.revisions.values())
    assert_same_rows(
        read_as_of(latest), [row[:-1] for row in exact.merge_star_revisions(model)]
    )
