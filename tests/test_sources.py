"""Test that ingestion never drops or corrupts data and that writes never lose a stored table.

All malformed input in these tests is synthetic.
"""

import json
from contextlib import suppress
from dataclasses import replace
from itertools import count, product
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.brute_force import exact
from tests.comparing import assert_same_rows, plan_of
from tests.odd_sky import document, make_culture_entry, write_table
from zenithal.functions.documents import read_documents
from zenithal.functions.formulas import select_columns, derive_columns
from zenithal.jobs import catalog
from zenithal.plans import cultures
from zenithal.queries import catalog_steps
from zenithal.sources import keyed_table, storage
from zenithal.sources.keyed_table import KeyedTable
from zenithal.sources.readers import SourceError, read_source_with_rejects, read_source
from zenithal.sources.schemas import BOUNDARY_POINTS, SKY_CULTURES, STAR_CATALOG


def test_stored_catalog_is_unchanged_after_type_mismatch_or_failed_write(
    spark, sky, model, stored, tmp_path, monkeypatch
):
    derive_columns(sky.star_catalog, vmag="string(vmag)").write.parquet(
        f"{tmp_path}/typed"
    )
    sky.star_catalog.filter("hip < 9").write.parquet(f"{tmp_path}/few")
    sources = sky.catalog_sources()
    versions = set(Path(stored[0], storage.VERSIONS).iterdir())
    with pytest.raises(SourceError, match="vmag as STRING"):
        catalog.build_catalog(
            spark, replace(sources, star_catalog=f"{tmp_path}/typed"), *stored
        )

    failing_df = spark.range(9).filter("assert_true(id < 8, 'made-up crash') IS NULL")
    monkeypatch.setattr(catalog, "boundary_table", lambda *_: failing_df)
    with pytest.raises(Exception, match="made-up crash"):
        catalog.build_catalog(
            spark, replace(sources, star_catalog=f"{tmp_path}/few"), *stored
        )
    summary_df = catalog.load_catalog(spark, *stored).summary()
    assert_same_rows(summary_df.collect(), exact.build_catalog(model))
    assert not any(Path(stored[0], storage.DRAFTS).iterdir())
    assert set(Path(stored[0], storage.VERSIONS).iterdir()) == versions


def test_manifest_commit_is_atomic_when_interrupted_at_any_step(spark, tmp_path):
    def commit_tables(version: int, *names: str) -> None:
        with storage.ManifestCommit(spark, str(tmp_path)) as commit:
            for name in names:
                commit.write(spark.range(version, version + 1, 1, 1), name)

    def read_committed_versions() -> dict:
        paths = storage.get_committed_table_paths(spark, str(tmp_path))
        return {
            name: pq.read_table(path)["id"][0].as_py() for name, path in paths.items()
        }

    commit_tables(0, "a", "b", "untouched")
    for n_steps in count():
        # Simulate a process crash by failing all file system access after the first n_steps calls.
        steps = iter([storage.locate] * n_steps)
        with pytest.MonkeyPatch.context() as patch, suppress(StopIteration):
            patch.setattr(storage, "locate", lambda *args: next(steps)(*args))
            commit_tables(1, "a", "b")
            break
        assert read_committed_versions() == {"a": 0, "b": 0, "untouched": 0}
    assert n_steps > 2 and read_committed_versions() == {"a": 1, "b": 1, "untouched": 0}


def test_replaced_table_is_kept_as_fallback_until_new_version_is_published(
    spark, tmp_path
):
    storage.replace_table(spark.range(5), str(tmp_path), "numbers")
    assert storage.replace_table(
        spark.range(7, 8), str(tmp_path), "numbers"
    ).collect() == [(7,)]
    (tmp_path / "numbers").rename(tmp_path / "not-yet-published")
    assert (
        spark.read.parquet(
            storage.find_latest_version(spark, str(tmp_path), "numbers")
        ).count()
        == 5
    )


def test_narrower_numeric_types_are_widened(spark, sky, tmp_path):
    narrow_df = derive_columns(
        sky.star_catalog.filter("hip = 1"), hip="int(hip)", vmag="1.5F", plx="2.25BD"
    )
    narrow_df.write.parquet(f"{tmp_path}/stars")
    assert read_source(spark, f"{tmp_path}/stars", STAR_CATALOG).first()[:3] == (
        1,
        1.5,
        2.25,
    )


def test_malformed_csv_lines_are_rejected_with_reason_without_shifting_columns(
    spark, tmp_path
):
    expected_rejects = {
        "2,1,0,0,0,1,10,20,x": "wrong_field_count",
        "3,1,0,0,0,10,20": "wrong_field_count",
        "four,1,0,0,0,10,20,x": "bad_hip",
        ",1,0,0,0,10,20,x": "bad_hip",
        "5,bright,0,0,0,10,20,x": "bad_vmag",
    }
    path = tmp_path / "stars.csv"
    header = "HIP,Vmag,Plx,pmRA,pmDE,_RA.icrs,_DE.icrs,Remark"
    path.write_text("\n".join([header, '1, ,0,0,0,10,20,"a, b"', *expected_rejects]))
    result = read_source_with_rejects(spark, str(path), STAR_CATALOG)
    assert result.rows["hip", "vmag", "ra_icrs", "de_icrs"].collect() == [
        (1, None, 10, 20)
    ]
    assert result.rows.count() == 1
    assert (
        dict(result.bad_lines.select("line", "reject_reason").collect())
        == expected_rejects
    )
    with pytest.raises(SourceError, match="bad line"):
        read_source(spark, str(path), STAR_CATALOG)


def test_culture_ids_are_stable_when_documents_are_added(spark, tmp_path):
    def read_culture_metadata(ids: dict | None = None) -> list:
        df = read_source_with_rejects(
            spark, f"{tmp_path}/*.json", SKY_CULTURES, ids
        ).rows
        return sorted(df.drop("doc_json").collect())

    (tmp_path / "western.json").write_text(document())
    assert read_culture_metadata() == [(1, "western", True)]
    (tmp_path / "arabic + old.json").write_text(document())
    for ids in (None, {"western": 1}, {"western": 1, "arabic + old": 1}):
        with pytest.raises(SourceError, match="id of their own"):
            read_culture_metadata(ids)
    actual = read_culture_metadata({"western": 1, "arabic + old": 7})
    assert actual == [(1, "western", True), (7, "arabic + old", False)]


@pytest.mark.parametrize(
    ("scan", "source"),
    [
        (catalog_steps.scan_star_catalog, STAR_CATALOG),
        (catalog_steps.scan_boundary_catalog, BOUNDARY_POINTS),
    ],
)
def test_scanning_empty_source_raises(spark, tmp_path, scan, source):
    write_table(tmp_path, source, [])
    with pytest.raises(SourceError, match=source.name):
        scan(spark, str(tmp_path))


def test_valid_documents_exceeding_spark_parser_limits_keep_their_figures(
    spark, tmp_path
):
    nested_json = "[" * 20_000 + "]" * 20_000
    valid_doc = document(make_culture_entry("Aaa", "Arrow", [[1, "4", 2]]))
    members = (
        f'"{"x" * 21 * 2**20}"',
        nested_json,
        "9" * 5000,
        nested_json.replace("[]", "[1,]"),
        "NaN",
    )
    texts = [valid_doc.replace('"made up"', member) for member in members]
    texts.append(valid_doc.replace('"4"', nested_json))
    rows = [
        {"culture_id": culture_id, "doc_json": text}
        for culture_id, text in enumerate(texts)
    ]
    source_df = read_source(
        spark, write_table(tmp_path, SKY_CULTURES, rows), SKY_CULTURES
    )
    documents = cultures.stage_documents(source_df)
    rejected_df = cultures.rejected_cultures(documents).select(
        "culture_id", "reject_reason"
    )
    assert sorted(rejected_df.collect()) == [(3, "bad_json"), (4, "bad_json")]
    vertices = sorted(cultures.build_edge_table(documents).collect())
    assert [(v.culture_id, v.hip) for v in vertices] == list(
        product((0, 1, 2, 5), (1, 2))
    )


def test_valid_and_clearly_malformed_documents_are_parsed_without_python_udf(sky):
    assert "Python" not in plan_of(cultures.parse_cultures(sky.sky_cultures))


@pytest.mark.parametrize(
    "member",
    ['1, "about": 2', "[" * 1000 + "]" * 1000, "9" * 1001, f'{{"{"k" * 50_001}": 1}}'],
    ids=["repeated-key", "deep", "long-number", "long-name"],
)
def test_valid_json_rejected_by_spark_uses_fallback_parser(spark, tmp_path, member):
    rows = [{"culture_id": 1, "doc_json": document().replace('"made up"', member)}]
    source_df = read_source(
        spark, write_table(tmp_path, SKY_CULTURES, rows), SKY_CULTURES
    )
    assert cultures.parse_cultures(source_df).first().status == "ok"


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(["[", "]", "{", "}", ",", '"k":', '"]\\""', "1", '"', " "])
    )
)
def test_fallback_parser_accepts_exactly_valid_json(tokens):
    for depth in (1, 8):
        text = "[" * depth + "".join(tokens) + "]" * depth
        try:
            is_json = json.loads(text) is not None
        except ValueError:
            is_json = False
        assert read_documents(pa.array([text])).field("is_json").to_pylist() == [
            is_json
        ]


def get_input_buckets(df) -> set[str]:
    return {Path(file).parent.name for file in df.inputFiles()}


def test_keyed_table_reads_and_rewrites_only_matching_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value INT", ["id"])
    table.create(derive_columns(spark.range(100), value="0"))
    table.commit(derive_columns(spark.range(7, 8), value="1"))
    matched_df = table.read(among=select_columns(spark.range(7, 8), id="int(id)"))
    assert matched_df.collect() == [(7, 1)]
    assert (
        len(get_input_buckets(matched_df)) == 1 < len(get_input_buckets(table.read()))
    )
    table.compact()
    rewritten_buckets = tmp_path.glob("commits/*1-snapshot/bucket=*")
    assert {path.name for path in rewritten_buckets} == get_input_buckets(matched_df)
    assert sorted(table.read().collect()) == [(n, n == 7) for n in range(100)]


def test_changes_exceeding_broadcast_threshold_add_one_scan_and_one_shuffle(
    spark, tmp_path, nothing_fits_a_broadcast
):
    table = KeyedTable(spark, str(tmp_path), "id BIGINT, value INT", ["id"])
    table.create(derive_columns(spark.range(100), value="0"))
    table.commit(derive_columns(spark.range(50, 150), value="1"))
    plan_tree = plan_of(table.read()).split("\n\n")[0]
    assert plan_tree.count("Scan parquet") == 2 and plan_tree.count("Exchange") == 1
    assert sorted(table.read().collect()) == [(n, n >= 50) for n in range(150)]


def test_superseded_commits_from_current_run_are_removed_at_next_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_EVERY", 1)
    table_args = spark, str(tmp_path), "id BIGINT, value INT", ["id"]
    KeyedTable(*table_args).create(derive_columns(spark.range(1), value="0"))
    table = KeyedTable(*table_args)
    for value in (1, 2, 3):
        table.commit(derive_columns(spark.range(1), value=str(value)))
    retained_commits = sorted(path.name[9:] for path in tmp_path.glob("commits/*"))
    assert retained_commits == ["0-snapshot", "2-snapshot", "3-changes", "3-snapshot"]
    assert table.read().collect() == [(0, 3)]
