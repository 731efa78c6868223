"""Small test datasets. All values are synthetic, including the malformed XML and request lines."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path
from xml.sax.saxutils import quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

_LONG = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_TAG_FIELD = ("tag", pa.list_(pa.struct([("_k", _TEXT), ("_v", _TEXT)])))
_EDIT_FIELDS = [_TAG_FIELD, ("_version", pa.int32()), ("_timestamp", _TIME)]
_NODE_FIELDS = [
    ("_id", _LONG),
    ("_lat", pa.float64()),
    ("_lon", pa.float64()),
    *_EDIT_FIELDS,
]
_WAY_FIELDS = [
    ("_id", _LONG),
    ("nd", pa.list_(pa.struct([("_ref", _LONG)]))),
    *_EDIT_FIELDS,
]
_MEMBERS_FIELD = (
    "members",
    pa.list_(pa.struct([("_type", _TEXT), ("_ref", _LONG), ("_role", _TEXT)])),
)
_SCHEMAS = {
    "map_nodes": [("read_no", _LONG), *_NODE_FIELDS, ("_uid", _LONG)],
    "map_ways": [("read_no", _LONG), *_WAY_FIELDS, ("_uid", _LONG)],
    "map_relations": [("_id", _LONG), _MEMBERS_FIELD, _TAG_FIELD],
    "node_changes": [("change_no", _LONG), ("op", _TEXT), *_NODE_FIELDS],
    "way_changes": [("change_no", _LONG), ("op", _TEXT), *_WAY_FIELDS],
    "route_requests": [("request_no", _LONG), ("line", _TEXT), ("sent_at", _TIME)],
    "map_files": [("file_id", _LONG), ("file_name", _TEXT), ("xml_text", _TEXT)],
    "file_requests": [("line_no", _LONG), ("line", _TEXT)],
    "road_speeds": [("highway", _TEXT), ("car_kmh", pa.int32())],
    "documents": [("doc_id", _LONG), ("text", _TEXT)],
    "orders": [("o_orderkey", _LONG)],
}

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
MALFORMED_LINES = [
    "",
    "1",
    " 1 2",
    "1  2",
    "1 2 3",
    "1\t2",
    "1\N{NO-BREAK SPACE}2",
    "1 x",
    "1 1.5",
    "１ ２",
    "1 9223372036854775808",
]

_GRID_SIZE = 6
# Town origins: a typical location, the antimeridian, the equator at the prime meridian, and near the North Pole.
_TOWN_ORIGINS = [(48.1, 11.5), (-31.4, 179.9995), (-0.0005, -0.0005), (89.9985, 20.0)]
_NODE_TAGS = [
    *[None] * 12,
    [],
    [None],
    *[[("amenity", kind)] for kind in ("clinic", "school", "Clinic", None)],
]
_EXTRA_TAGS = [
    [("oneway", "yes")],
    [("oneway", "yes")],
    [("oneway", "no"), ("oneway", "yes")],
    [("oneway", " YES ")],
    [("oneway", "-1")],
    [("oneway", None)],
    [("junction", "roundabout")],
    [("access", "no")],
    [("bridge", "yes")],
    [("tunnel", "no")],
    [None],
    [(None, "x")],
    [("maxspeed", "30 mph")],
    [("maxspeed", "50")],
    [("maxspeed", "none")],
    [("note", "a < b & \"c\" 'd'")],
    [],
    [],
    [],
    [],
]


def write_dataset(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every dataset table as Parquet. Tables missing from `tables` are written empty."""
    for name, fields in _SCHEMAS.items():
        schema = pa.schema(fields)
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate tables for four small towns with nulls, duplicates, extreme ids and invalid coordinates."""
    rng = random.Random(seed)
    ids = [
        -1,
        0,
        2**63 - 1,
        -(2**63),
        *rng.sample(range(1, 200), 70),
        *rng.sample(range(10**10 - 99, 10**10 + 99), 70),
    ]
    rng.shuffle(ids)
    towns = [
        ids[start : start + _GRID_SIZE**2]
        for start in range(0, len(ids), _GRID_SIZE**2)
    ]
    nodes = _make_nodes(rng, towns)
    ways = _make_ways(rng, towns)
    lines = [
        f"{rng.choice([town[0], *rng.sample(town, 2)])} {rng.choice(town)}"
        for town in towns
        for _ in range(20)
    ]
    lines += [
        f"{ids[0]} {ids[-1]}",
        f"{ids[5]} {ids[5]} ",
        "777 777",
        "+0777 -1",
        "555 555",
        *MALFORMED_LINES,
    ]
    rng.shuffle(lines)
    requests = [
        (3 * n, line, _random_timestamp(rng) if n % 17 else None)
        for n, line in enumerate([*lines, None, "1 2\n"] * 2)
    ]
    node_changes = _changes(
        rng,
        [node[:4] for node in nodes],
        lambda node: (node[1] and node[1] - rng.choice([0, 0.002]), *node[2:]),
    )
    way_changes = _changes(
        rng, [way[:3] for way in ways], lambda way: (rng.choice(ways)[1], way[2])
    )
    return {
        "map_nodes": [(2 * n, *node) for n, node in enumerate(nodes)][::-1],
        "map_ways": [(2 * n, *way) for n, way in enumerate(ways)][::-1],
        "map_relations": _make_relations(rng, ways),
        "node_changes": node_changes + node_changes[:5],
        "way_changes": way_changes + way_changes[:5],
        "route_requests": requests + requests[:9],
        "map_files": _make_osm_files(rng, nodes, ways),
        "file_requests": [(5 * n - 7, line) for n, line in enumerate(lines)][::-1],
        "road_speeds": [
            ("primary", 60),
            ("residential", 28),
            ("footway", None),
            ("construction", 0),
            ("trunk", 85),
        ],
        "documents": [
            (4, "\N{BYTE ORDER MARK}ab\r\nb\r\rA\n"),
            (9, None),
            (5, ""),
            (7, " é b \nab\nab"),
            (6, "\n"),
        ],
        "orders": [(key,) for key in (-5, 0, 3, 2**40)],
    }


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a time on or 1 microsecond after a ten-minute boundary, so gaps fall on both sides of each threshold."""
    aligned_time = START_TIME + timedelta(
        days=rng.randrange(3), minutes=10 * rng.randrange(-3, 16)
    )
    return aligned_time + timedelta(microseconds=rng.choice([0, 0, 1]))


def _random_edit_metadata(rng: random.Random) -> tuple:
    return (
        rng.choice([None, 1, 2, 3]),
        rng.choice([None, *[_random_timestamp(rng)] * 9]),
        rng.choice([None, 7, 7, 8, 9, 10, 11]),
    )


def _make_nodes(rng: random.Random, towns: list[list[int]]) -> list[tuple]:
    nodes = []
    for (lat0, lon0), town in zip(_TOWN_ORIGINS, towns):
        lon_step = 0.0004 if lat0 < 89 else 55.0
        for index, node_id in enumerate(town):
            lat = lat0 + 0.00025 * (index // _GRID_SIZE) + rng.uniform(0, 0.0001)
            lon = (
                lon0 + lon_step * (index % _GRID_SIZE + rng.uniform(0, 0.3)) + 180
            ) % 360 - 180
            if index and rng.random() < 0.12:
                lat, lon = nodes[-1][1] + rng.choice([0, 0.00002]), nodes[-1][2]
            tags = rng.choice(_NODE_TAGS)
            nodes.append(
                (
                    node_id,
                    round(lat, 7),
                    round(lon, 7),
                    tags,
                    *_random_edit_metadata(rng),
                )
            )
    edge_case_coords = [
        (None, None),
        (None, 3.0),
        (nan, 1.0),
        (95.0, 1.0),
        (1.0, inf),
        (0.0, 0.0),
        (-0.0, 0.0),
        (90.0, 180.0),
    ]
    moved_nodes = [
        (rng.choice(nodes)[0], lat, lon, None, *_random_edit_metadata(rng))
        for lat, lon in edge_case_coords
    ]
    off_road_nodes = [
        (777, 48.1, 11.4999, [("amenity", "clinic")], *_random_edit_metadata(rng)),
        (778, 5.0, 5.0, [("amenity", "school")], *_random_edit_metadata(rng)),
    ]
    return nodes + rng.sample(nodes, 6) + moved_nodes + off_road_nodes


def _make_ways(rng: random.Random, towns: list[list[int]]) -> list[tuple]:
    ref_lists = [
        None,
        [],
        [towns[0][0]],
        [towns[0][1], 555, towns[0][30]],
        [556, towns[1][2], None],
        [778, 778],
    ]
    for town in towns:
        for _ in range(15):
            row, col, refs = rng.randrange(_GRID_SIZE), rng.randrange(_GRID_SIZE), []
            row_step, col_step = rng.choice(
                [(0, 1), (1, 0), (0, -1), (-1, 0), (0, 1), (1, 0), (1, 1), (1, -2)]
            )
            while 0 <= row < _GRID_SIZE and 0 <= col < _GRID_SIZE:
                refs += rng.choice(
                    [
                        *[[town[row * _GRID_SIZE + col]]] * 25,
                        [town[row * _GRID_SIZE + col]] * 2,
                        [None],
                    ]
                )
                row, col = row + row_step, col + col_step
            ref_lists.append(refs)
    ways = []
    for index, refs in enumerate(ref_lists):
        road_class = rng.choice(
            [
                *["residential"] * 6,
                *["primary"] * 3,
                "footway",
                "construction",
                None,
                "",
            ]
        )
        tags = [
            (rng.choice([*["highway"] * 20, "Highway"]), road_class),
            *rng.choice(_EXTRA_TAGS),
        ]
        tags += [
            ("name", rng.choice(["Main", "Main", "main", "Café", "Café", "", None]))
        ]
        entries = (
            None
            if refs is None
            else [
                rng.choice([None, (None,)]) if ref is None else (ref,) for ref in refs
            ]
        )
        way_id = rng.choice(ways)[0] if index % 13 == 12 else index - 3
        ways.append(
            (
                way_id,
                entries,
                None if index == 20 else tags,
                *_random_edit_metadata(rng),
            )
        )
    return ways + rng.sample(ways, 3)


def _get_refs(way: tuple) -> list:
    return [entry and entry[0] for entry in way[1] or []]


def _make_relations(rng: random.Random, ways: list[tuple]) -> list[tuple]:
    turns = [
        (a[0], via, b[0])
        for a in ways
        for b in ways
        for via in _get_refs(a)
        if via is not None and via in _get_refs(b)
    ]
    relations = [(1, None, None), (2, [None], [("restriction", "no_u_turn")])]
    for from_way, via, to_way in rng.sample(turns, 60):
        members = [
            ("way", from_way, "from"),
            ("node", via, "via"),
            ("way", rng.choice([*[to_way] * 9, 4]), "to"),
        ]
        members += rng.choice([*[[]] * 9, [("way", to_way, "")]])
        restriction = rng.choice(
            ["no_left_turn", "no_right_turn", "only_straight_on", "No_entry", "none"]
        )
        relations.append(
            (
                len(relations),
                rng.sample(members, len(members)),
                [("restriction", restriction)],
            )
        )
    return relations + relations[-2:]


def _changes(rng: random.Random, elements: list[tuple], edit_fn) -> list[tuple]:
    changes = []
    candidates = [*rng.sample(elements, 22), (888, *elements[-1][1:])]
    for index in range(60):
        element = rng.choice(candidates)
        op = rng.choice(["modify", "modify", "create", "delete"])
        payload = [None] * (len(element) - 1) if op == "delete" else edit_fn(element)
        changes.append(
            (
                2 * index,
                op,
                element[0],
                *payload,
                rng.choice([0, 1, 2, 3, 4, 4, 70000]),
                _random_timestamp(rng),
            )
        )
    return changes


def _format_xml_element(name: str, children: str = "", **attributes) -> str:
    attributes_xml = "".join(
        f" {key}={quoteattr(str(value))}"
        for key, value in attributes.items()
        if value is not None
    )
    return (
        f"<{name}{attributes_xml}>{children}</{name}>"
        if children
        else f"<{name}{attributes_xml}/>"
    )


def _make_osm_files(
    rng: random.Random, nodes: list[tuple], ways: list[tuple]
) -> list[tuple]:
    def format_tags(tags) -> str:
        return "".join(
            _format_xml_element("tag", **dict(zip("kv", tag or ())))
            for tag in tags or []
        )

    elements = [
        _format_xml_element(
            "node", format_tags(node[3]), id=node[0], lat=node[1], lon=node[2]
        )
        for node in nodes
    ]
    elements += [
        _format_xml_element(
            "way",
            "".join(_format_xml_element("nd", ref=r) for r in _get_refs(w))
            + format_tags(w[2]),
            id=w[0],
        )
        for w in ways
    ]
    elements += [
        '<!-- <node id="555" lat="1" lon="1"/> -->',
        '<note><![CDATA[<way id="1"/>]]></note>',
        '<nodes id="4"/>',
        "<node/>",
        '<node id="1,000"/>',
        "<node\r\n lon='+.5' id='+0321'></node>",
        '<node id="6" lat="1d"/>',
        '<way><nd ref="1"/></way>',
        '<way id="9"><nd ref="n1"/><nd ref="2"/><tag k="highway" v="path"/></way>',
        '<relation id="1"><member type="way" ref="5" role=" a&amp;b"/><member ref="x" role=""/><member/></relation>',
        '<relation id="r2"><member type="node" ref="007" role="007"/></relation>',
        '<relation id="3"/>',
    ]
    rng.shuffle(elements)
    elements_by_file = {
        10: elements[0::3],
        9: elements[1::3] + elements[:6],
        -2: elements[2::3],
        2**40: [],
    }
    return [
        (file_id, "same name.osm", f"<osm>{chr(10).join(body)}</osm>")
        for file_id, body in elements_by_file.items()
    ]
