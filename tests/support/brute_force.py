"""Brute-force, in-memory reference implementations that share no code with the library."""

import heapq
import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise
from xml.etree import ElementTree

import pyarrow.parquet as pq


def haversine_metres(a: tuple, b: tuple) -> float:
    hav = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    hav += (
        math.cos(math.radians(a[0]))
        * math.cos(math.radians(b[0]))
        * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    )
    hav = min(1.0, max(0.0, hav))
    return 6371000 * 2 * math.atan2(math.sqrt(hav), math.sqrt(1 - hav))


def integer(text: str | None) -> int | None:
    is_valid = (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_valid else None


def decimal(text: str | None) -> float | None:
    return (
        float(text)
        if text is not None
        and re.fullmatch(r"[+-]?[0-9]*\.?[0-9]+(e[+-]?[0-9]+)?", text)
        else None
    )


def parse_request(line: str | None) -> tuple | None:
    endpoints = tuple(integer(token) for token in (line or "").rstrip(" ").split(" "))
    return endpoints if len(endpoints) == 2 and None not in endpoints else None


def format_route(path) -> str | None:
    return None if path is None else " -> ".join(map(str, path))


def build_adjacency(edges) -> dict:
    adjacency = defaultdict(list)
    for src, dst in sorted(edges):
        adjacency[src].append(dst)
    return adjacency


def undirected(edges) -> set:
    return {pair for a, b in edges if a != b for pair in ((a, b), (b, a))}


def get_vertices(edges) -> set:
    return {vertex for edge in edges for vertex in edge}


def best_paths(adjacency: dict, src, max_hops: float = math.inf) -> dict:
    """Return the BFS shortest path to each reachable vertex. Sorted adjacency lists break ties lexicographically."""
    paths, queue = {src: (src,)}, [src]
    for vertex in queue:
        for neighbour in adjacency[vertex] if len(paths[vertex]) <= max_hops else ():
            if neighbour not in paths:
                paths[neighbour] = (*paths[vertex], neighbour)
                queue.append(neighbour)
    return paths


def find_simple_paths(adjacency: dict, src, dst, max_hops: int) -> list:
    paths, stack = [], [(src,)]
    while stack:
        path = stack.pop()
        if path[-1] == dst:
            paths.append(path)
        elif len(path) <= max_hops:
            stack += [
                (*path, neighbour)
                for neighbour in adjacency[path[-1]]
                if neighbour not in path
            ]
    return sorted(paths, key=lambda path: (len(path), path))


def dijkstra(costs: dict, sources: dict, adjacency: dict | None = None) -> dict:
    """Return ``(cost, nearest source label)`` for each reachable vertex. ``sources`` maps vertices to labels."""
    adjacency = adjacency or build_adjacency(costs)
    settled = {}
    heap = sorted((0.0, label, vertex) for vertex, label in sources.items())
    while heap:
        cost, label, vertex = heapq.heappop(heap)
        if vertex not in settled:
            settled[vertex] = (cost, label)
            for neighbour in adjacency[vertex]:
                heapq.heappush(
                    heap, (cost + costs[vertex, neighbour], label, neighbour)
                )
    return settled


def answer(vertices, src, dst, path) -> tuple:
    if src not in vertices or dst not in vertices:
        return "unknown_node", None
    return ("no_path", None) if path is None else ("found", path)


def groups(edges) -> dict:
    """Map each vertex to the set of vertices in its weakly connected component."""
    adjacency = build_adjacency(undirected(edges))
    components = {}
    for vertex in get_vertices(edges):
        if vertex not in components:
            members = frozenset(best_paths(adjacency, vertex))
            components |= dict.fromkeys(members, members)
    return components


def strong_component_rows(edges) -> list:
    successors, predecessors, scc_ids = (
        build_adjacency(edges),
        build_adjacency((b, a) for a, b in edges),
        {},
    )
    for vertex in sorted(get_vertices(edges)):
        if vertex not in scc_ids:
            scc_ids |= dict.fromkeys(
                best_paths(successors, vertex).keys()
                & best_paths(predecessors, vertex),
                vertex,
            )
    sizes = Counter(scc_ids.values())
    cross_edges = [
        (scc_ids[src], scc_ids[dst])
        for src, dst in edges
        if scc_ids[src] != scc_ids[dst]
    ]
    with_exit = {src for src, _ in cross_edges}
    with_entry = {dst for _, dst in cross_edges}
    return [
        (vertex, scc, sizes[scc], scc in with_exit, scc in with_entry)
        for vertex, scc in scc_ids.items()
    ]


def branch_rows(edges) -> list:
    adjacency = build_adjacency(undirected(edges))
    core = set(adjacency)
    while leaves := {
        vertex for vertex in core if len(core.intersection(adjacency[vertex])) < 2
    }:
        core -= leaves
    nearest = dijkstra(
        dict.fromkeys(undirected(edges), 1), {vertex: vertex for vertex in core}
    )
    return [
        (v, nearest[v][1], int(nearest[v][0])) if v in nearest else (v, None, None)
        for v in adjacency.keys() - core
    ]


def bridge_rows(edges) -> list:
    adjacency = build_adjacency(undirected(edges))
    components = groups(edges)
    rows = []
    for low, high in ((a, b) for a, b in undirected(edges) if a < b):
        visited, queue = {low}, [low]
        for vertex in queue:
            unvisited = [
                v
                for v in adjacency[vertex]
                if v not in visited and (vertex, v) != (low, high)
            ]
            if high in unvisited:
                break
            visited.update(unvisited)
            queue += unvisited
        else:
            rows.append((low, high, len(visited), len(components[low]) - len(visited)))
    return rows


def betweenness(edges, radius: int) -> dict:
    adjacency = build_adjacency(edges)
    scores = dict.fromkeys(get_vertices(edges), 0.0)
    for src in scores:
        visited, frontier = {src}, {src: [(src,)]}
        for _ in range(radius):
            next_frontier = defaultdict(list)
            for vertex, paths in frontier.items():
                for neighbour in set(adjacency[vertex]) - visited:
                    next_frontier[neighbour] += [(*path, neighbour) for path in paths]
            visited = visited | set(next_frontier)
            frontier = next_frontier
            for paths in frontier.values():
                for intermediate in (vertex for path in paths for vertex in path[1:-1]):
                    scores[intermediate] += 1 / len(paths)
    return scores


def segments_cross(a: tuple, b: tuple, c: tuple, d: tuple) -> bool:
    def orientation(p, q, r) -> int:
        return (q[0] - p[0]) * (r[1] - p[1]) - (q[1] - p[1]) * (r[0] - p[0])

    return (
        orientation(a, b, c) * orientation(a, b, d) < 0
        and orientation(c, d, a) * orientation(c, d, b) < 0
    )


def crossing_rows(segments, positions: dict) -> list:
    xy = {
        node: (round(lon * 1e7), round(lat * 1e7))
        for node, (lat, lon) in positions.items()
    }
    candidates = [
        (a, b) for a, b in undirected(segments) if a < b and a in xy and b in xy
    ]
    candidates = sorted(
        (sorted((xy[a][1], xy[b][1])), a, b)
        for a, b in candidates
        if abs(xy[a][0] - xy[b][0]) <= 180e7
    )
    rows = []
    for i, ((_, max_y), a, b) in enumerate(candidates):
        for j in range(i + 1, len(candidates)):
            (min_y, _), c, d = candidates[j]
            if min_y > max_y:
                break
            if segments_cross(xy[a], xy[b], xy[c], xy[d]):
                rows.append(min((a, b, c, d), (c, d, a, b)))
    return rows


def douglas_peucker_indices(points: list, start: int, end: int) -> list:
    """Return the indices in ``[start, end)`` retained by Douglas-Peucker with a five-metre tolerance."""
    (ax, ay), (bx, by) = points[start], points[end]

    def distance(index: int) -> float:
        (x, y), length_sq = points[index], (bx - ax) ** 2 + (by - ay) ** 2
        t = (
            min(1, max(0, ((x - ax) * (bx - ax) + (y - ay) * (by - ay)) / length_sq))
            if length_sq
            else 0
        )
        return round(math.hypot(x - ax - t * (bx - ax), y - ay - t * (by - ay)), 3)

    farthest = max(range(start + 1, end), key=distance, default=None)
    if farthest is None or distance(farthest) <= 5:
        return [start]
    return douglas_peucker_indices(points, start, farthest) + douglas_peucker_indices(
        points, farthest, end
    )


@dataclass
class OsmElement:
    id: int
    tags: list
    refs: list
    at: tuple = (None, None)
    version: int = 0

    def tag(self, key: str) -> str | None:
        return next((value for name, value in self.tags if name == key), None)

    @property
    def is_road(self) -> bool:
        return any(key == "highway" for key, _ in self.tags)

    @property
    def segments(self) -> list:
        return [pair for pair in pairwise(self.refs) if None not in pair]

    def steps(self, any_oneway: bool = False) -> list:
        oneway = (
            ("oneway", "yes") in self.tags
            if any_oneway
            else self.tag("oneway") == "yes"
        )
        return (
            self.segments + ([] if oneway else [(b, a) for a, b in self.segments])
            if self.is_road
            else []
        )


def build_edges(ways, vertices, any_oneway: bool = False) -> set:
    return {
        (a, b)
        for way in ways
        for a, b in way.steps(any_oneway)
        if a in vertices and b in vertices
    }


def _element_from_row(row: dict) -> OsmElement:
    tags = [((tag or {}).get("_k"), (tag or {}).get("_v")) for tag in row["tag"] or []]
    refs = [(entry or {}).get("_ref") for entry in row.get("nd") or []]
    return OsmElement(
        row["_id"],
        tags,
        refs,
        (row.get("_lat"), row.get("_lon")),
        row.get("_version") or 0,
    )


def _element_from_xml(element) -> OsmElement | None:
    """Parse an XML node or way, returning ``None`` if it is malformed."""
    refs = [nd.get("ref") for nd in element.findall("nd")]
    coords = (element.get("lat"), element.get("lon"))
    parsed_ids = [integer(element.get("id"))] + [
        integer(r) for r in refs if r is not None
    ]
    if None in parsed_ids + [decimal(value) for value in coords if value is not None]:
        return None
    tags = [(tag.get("k"), tag.get("v")) for tag in element.findall("tag")]
    return OsmElement(
        parsed_ids[0], tags, list(map(integer, refs)), tuple(map(decimal, coords))
    )


@cache
class InMemoryDataset:
    """A dataset directory loaded into Python dictionaries and lists."""

    def __init__(self, folder: str):
        self.folder = folder
        self.nodes = {node.id: node for node in self._in_read_order("map_nodes")}
        self.way_rows = self._in_read_order("map_ways")
        self.ways = {way.id: way for way in self.way_rows}
        self.roads = [way for way in self.ways.values() if way.is_road]
        self.edges = build_edges(self.way_rows, self.nodes)
        self.after = build_adjacency(self.edges)
        with_coords = (node for node in self.nodes.values() if None not in node.at)
        self.positions = {
            node.id: node.at
            for node in with_coords
            if abs(node.at[0]) <= 90 and abs(node.at[1]) <= 180
        }
        pairs = {
            row["request_no"]: parse_request(row["line"])
            for row in self.table("route_requests")
        }
        self.requests = {request_no: pair for request_no, pair in pairs.items() if pair}

    def table(self, name: str) -> list[dict]:
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    def _in_read_order(self, name: str) -> list[OsmElement]:
        return [
            _element_from_row(row)
            for row in sorted(self.table(name), key=lambda row: row["read_no"])
        ]

    def merged(self, snapshot: dict, feed: str) -> dict:
        result = dict(snapshot)
        latest = {
            row["_id"]: row
            for row in sorted(
                self.table(feed), key=lambda r: (r["_version"], r["change_no"])
            )
        }
        for key, row in latest.items():
            if key not in snapshot or row["_version"] > snapshot[key].version:
                result[key] = None if row["op"] == "delete" else _element_from_row(row)
        return {key: element for key, element in result.items() if element}

    def answers(self, vertices, edges, max_hops: float = 10) -> dict:
        """Return ``(status, path)`` for each request on the given graph."""
        adjacency = build_adjacency(edges)
        return {
            request_no: answer(
                vertices, src, dst, best_paths(adjacency, src, max_hops).get(dst)
            )
            for request_no, (src, dst) in self.requests.items()
        }

    @cached_property
    def lengths(self) -> dict:
        coords = self.positions
        return {
            (a, b): haversine_metres(coords[a], coords[b])
            for a, b in self.edges
            if a in coords and b in coords
        }

    @cached_property
    def places(self) -> list[tuple]:
        """``(place id, amenity, vertex)`` for each place snapped to its nearest road vertex within 500 metres."""
        vertices = [
            (self.positions[v], v)
            for v in get_vertices(undirected(self.edges)) & self.positions.keys()
        ]
        snapped = []
        for place_id, coords in self.positions.items():
            if (amenity := self.nodes[place_id].tag("amenity")) is not None:
                candidates = [
                    (haversine_metres(coords, pos), v)
                    for pos, v in vertices
                    if abs(pos[0] - coords[0]) < 0.005
                ]
                snapped += [
                    (place_id, amenity, v)
                    for distance, v in sorted(candidates)[:1]
                    if distance <= 500
                ]
        return snapped

    @cached_property
    def relations(self) -> list[tuple]:
        """``(element, members)`` for each relation, with members as ``(type, role, ref)`` tuples."""

        def parse_member(entry) -> tuple:
            return tuple((entry or {}).get(name) for name in ("_type", "_role", "_ref"))

        return [
            (_element_from_row(row), list(map(parse_member, row["members"] or [])))
            for row in self.table("map_relations")
        ]

    @cached_property
    def xml_roots(self) -> dict:
        files = sorted(self.table("map_files"), key=lambda row: row["file_id"])
        return {
            row["file_id"]: ElementTree.fromstring(row["xml_text"].encode())
            for row in files
        }

    def xml_elements(self, name: str) -> list[tuple]:
        """Return ``(file id, element)`` pairs in read order, with ``None`` for malformed elements."""
        return [
            (file_id, _element_from_xml(elem))
            for file_id, root in self.xml_roots.items()
            for elem in root.findall(name)
        ]

    @cached_property
    def file_requests(self) -> list[tuple]:
        lines = sorted(
            (row["line_no"], row["line"]) for row in self.table("file_requests")
        )
        return [
            (line_no, *parse_request(line))
            for line_no, line in lines
            if parse_request(line)
        ]
