"""Test VOTable round trips, third-party layouts and error handling with synthetic documents."""

import gzip
import math
from xml.etree import ElementTree

import pytest

from tests.brute_force import exact
from tests.comparing import assert_same_rows
from tests.odd_sky import write_table
from zenithal.cli import main
from zenithal.jobs.catalog import ingest_votables
from zenithal.sources import votable
from zenithal.sources.readers import read_source
from zenithal.sources.schemas import (
    BOUNDARIES,
    BOUNDARY_POINTS,
    STAR_CATALOG,
    STARS,
    SourceError,
)
from zenithal.sources.storage import get_committed_table_paths
from zenithal.sources.votable import read_votables, write_votables

FIELDS = "".join(
    f'<FIELD name="{name}"/>' for name in ("cst", "type", "_RA.icrs", "_DE.icrs")
)


def row(*cells) -> str:
    return f"<TR>{''.join(f'<TD>{cell}</TD>' for cell in cells)}</TR>\n"


def table(rows: str, fields: str = FIELDS) -> str:
    return f"<TABLE>{fields}<DATA><TABLEDATA>{rows}</TABLEDATA></DATA></TABLE>"


def document(*tables: str) -> str:
    return f"<VOTABLE><RESOURCE>{''.join(tables)}</RESOURCE></VOTABLE>"


def read_points(spark, path) -> list[tuple]:
    df = read_votables(spark, str(path), BOUNDARY_POINTS)
    return sorted(map(tuple, df.select("row_no", "cst", "ra_icrs").collect()))


def test_edge_case_values_round_trip(spark, tmp_path):
    texts = [
        " a\tb\r\nc\r ",
        "<TR><TD>&amp;]]>'\"",
        "  ",
        "é日本😀\x85\u2028\ufffd",
        "NaN",
    ]
    numbers = [math.inf, -math.inf, -0.0, 5e-324, 0.1 + 0.2]
    ids = [-(2**63), -1, 2**53 + 1, 2**63 - 2, 2**63 - 2]
    unchanged = list(zip(ids, numbers, texts))
    normalized = {
        (7, math.nan, ""): (7, None, None),
        (8, None, "a\0b\x0b\x1f\ufffe\uffff"): (8, None, "a\ufffdb" + "\ufffd" * 4),
    }
    rows = [
        dict(zip(("hip", "vmag", "notes"), values))
        for values in [*unchanged, *normalized]
    ]
    stars_df = read_source(
        spark, write_table(tmp_path, STAR_CATALOG, rows), STAR_CATALOG
    )
    landing_dir = tmp_path / "landed é"
    write_votables(stars_df, STAR_CATALOG, str(landing_dir))
    actual_rows = sorted(read_votables(spark, str(landing_dir), STAR_CATALOG).collect())
    assert [star[:2] for star in actual_rows] == list(
        enumerate(sorted([*ids, 7, 8]), start=1)
    )
    actual_values = {repr((star.hip, star.vmag, star.notes)) for star in actual_rows}
    assert actual_values == set(map(repr, [*unchanged, *normalized.values()]))
    for path in landing_dir.iterdir():
        names = [
            field.get("name")
            for field in ElementTree.parse(path).findall(".//{*}FIELD")
        ]
        assert names[:7] == [
            "HIP",
            "Vmag",
            "Plx",
            "pmRA",
            "pmDE",
            "_RA.icrs",
            "_DE.icrs",
        ]


def test_votable_ingestion_matches_parquet_ingestion(spark, sky, model, tmp_path):
    write_votables(sky.star_catalog, STAR_CATALOG, f"{tmp_path}/s")
    write_votables(sky.boundary_points, BOUNDARY_POINTS, f"{tmp_path}/b")
    main(
        f"votables --stars {tmp_path}/s --boundaries {tmp_path}/b --catalog {tmp_path}".split()
    )
    paths = get_committed_table_paths(spark, str(tmp_path))
    for name, get_expected in {
        STARS: exact.catalog_stars,
        BOUNDARIES: exact.catalog_boundaries,
    }.items():
        assert_same_rows(
            spark.read.parquet(paths[name]).collect(), get_expected(model), tolerance=0
        )


def test_reads_documents_with_different_fields_and_layouts(spark, tmp_path):
    third_party_xml = """<?xml version="1.0" encoding="ISO-8859-1"?>
    <v:VOTABLE xmlns:v="http://www.ivoa.net/xml/VOTable/v1.3"> <v:RESOURCE/> <v:RESOURCE>
      <!-- <TABLE><TR><TD>1</TD></TR></TABLE> -->
      <v:TABLE> <v:DESCRIPTION>Made up</v:DESCRIPTION>
        <v:FIELD name="_DE.icrs"/> <v:FIELD name="remark"/> <v:FIELD name="culture_id"/>
        <v:FIELD name="_RA.icrs"> <v:VALUES null="-999"/> </v:FIELD>
        <v:FIELD name="type"/> <v:FIELD name="cst"/>
        <v:PARAM name="other"> <v:VALUES null="B"/> </v:PARAM>
        <v:DATA> <v:TABLEDATA>
          <v:TR ID="r1"> <v:TD> +1e1 </v:TD> <v:TD/> <v:TD>0x1F</v:TD> <v:TD>
             20.5</v:TD> <v:TD>O</v:TD> <v:TD>é<!-- --><![CDATA[<&>]]>&#65;</v:TD> </v:TR>
          <v:TR><v:TD>NaN</v:TD><v:TD/><v:TD> </v:TD><v:TD>-999</v:TD><v:TD/><v:TD>B</v:TD></v:TR>
        </v:TABLEDATA> </v:DATA> </v:TABLE> </v:RESOURCE> </v:VOTABLE>"""
    two_tables = document(
        table(row("C", "O", 3, 4)), table(row("never"), '<FIELD name="x"/>')
    )
    (tmp_path / "a.vot").write_bytes(third_party_xml.encode("latin-1"))
    (tmp_path / "b.vot").write_text(document(table("")))
    (tmp_path / "c.vot.gz").write_bytes(gzip.compress(two_tables.encode()))
    expected = [(1, 31, "é<&>A", "O", 20.5, 10), (2, None, "B", None, None, None)]
    assert (
        sorted(read_source(spark, f"{tmp_path}/*.vot", BOUNDARY_POINTS).collect())
        == expected
    )
    assert read_points(spark, tmp_path)[2:] == [(3, "C", 3)]


@pytest.mark.parametrize("piece_bytes", [23, 700])
def test_split_reads_ignore_rows_in_comments_cdata_and_extra_tables(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(votable, "PIECE_BYTES", piece_bytes)
    rows = "".join(row("A", "O", n, 0) for n in range(60))
    ignored_rows = row("X", "O", -1, 0) * 30
    (tmp_path / "1").write_text(document(table(rows)))
    (tmp_path / "2").write_text(
        document(table(rows), table(ignored_rows + row("too short")))
    )
    (tmp_path / "3").write_text(document(table(f"{rows}<!--{ignored_rows}-->{rows}")))
    (tmp_path / "4").write_text(
        document(f"<INFO><![CDATA[{ignored_rows}]]></INFO>", table(rows))
    )
    assert read_points(spark, tmp_path) == [(n + 1, "A", n % 60) for n in range(300)]


VALID_DOCUMENT = document(table(row("A", "O", 1, 2) * 40))


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (VALID_DOCUMENT[:-5], "is malformed"),
        ("", "empty document"),
        (document("<INFO/>"), "holds no table"),
        (document(table("", FIELDS.replace("_RA", "_XX"))), "lacks the field ra_icrs"),
        (
            document(table(row("A", "O", 1, 2) * 20 + row("A", "O", 1))),
            "too few or too many",
        ),
        (document(table(row("A", "O", "east", 2))), "unreadable ra_icrs"),
        (document(f"<TABLE>{FIELDS}<DATA><BINARY/></DATA></TABLE>"), "has BINARY"),
    ],
    ids=["cut", "empty", "no-table", "no-field", "short-row", "bad-cell", "binary"],
)
def test_invalid_document_fails_job_before_any_write(
    spark, tmp_path, monkeypatch, content, complaint
):
    monkeypatch.setattr(votable, "PIECE_BYTES", 500)
    names = ("HIP", "Vmag", "Plx", "pmRA", "pmDE", "_RA.icrs", "_DE.icrs")
    star_fields = "".join(f'<FIELD name="{name}"/>' for name in names)
    (tmp_path / "stars.vot").write_text(document(table(row(*range(7)), star_fields)))
    (tmp_path / "b1.vot").write_text(VALID_DOCUMENT)
    (tmp_path / "b2.vot").write_text(content)
    with pytest.raises(SourceError, match=complaint):
        ingest_votables(
            spark, f"{tmp_path}/stars.vot", f"{tmp_path}/b*", f"{tmp_path}/catalog"
        )
    assert not (tmp_path / "catalog").exists()


def test_empty_source_round_trips(spark, sky, tmp_path):
    write_votables(sky.boundary_points.limit(0), BOUNDARY_POINTS, f"{tmp_path}/none")
    assert read_points(spark, tmp_path / "none") == []
