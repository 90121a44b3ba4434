"""A minimal decoder for big-endian well-known binary (WKB) geometries."""

import io
import struct

POINT = 1
LINE = 2
POLYGON = 3
MULTI_LINE = 5
MULTI_POLYGON = 6


def decode(wkb: bytes) -> tuple[int, list]:
    """Decode WKB into a geometry type code and nested (x, y) coordinates."""
    stream = io.BytesIO(wkb)

    def read_values(fmt: str) -> tuple:
        return struct.unpack(fmt, stream.read(struct.calcsize(fmt)))

    def read_points() -> list:
        return [read_values(">dd") for _ in range(*read_values(">I"))]

    def read_geometry(expected_type: int | None = None) -> tuple[int, list]:
        byte_order, geom_type = read_values(">BI")
        assert byte_order == 0 and expected_type in (None, geom_type)
        if geom_type in (POINT, LINE):
            return geom_type, (
                read_values(">dd") if geom_type == POINT else read_points()
            )
        parts = range(*read_values(">I"))
        return geom_type, [
            read_points() if geom_type == POLYGON else read_geometry(geom_type - 3)[1]
            for _ in parts
        ]

    decoded = read_geometry()
    assert not stream.read()
    return decoded
