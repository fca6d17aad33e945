"""Slow, pure-Python reference model of the input tables, used to verify the Spark jobs."""

from __future__ import annotations

import json
import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow.parquet as pq

INVALID = object()


def load_json(line):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(line, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def get_path(value, *path):
    for key in path:
        value = value.get(key) if isinstance(value, dict) else None
    return value


def text(value, *path, default=None):
    value = get_path(value, *path)
    if isinstance(value, (bool, int, float)):
        return json.dumps(value)
    return value if isinstance(value, str) else default


def get_object(value, *path):
    value = get_path(value, *path)
    return value if isinstance(value, dict) else {}


def elements(value, *path):
    value = get_path(value, *path)
    return value if isinstance(value, list) else []


def to_hashable(value):
    """Convert a JSON value to a hashable form that distinguishes booleans from numbers."""
    if isinstance(value, dict):
        return frozenset((key, to_hashable(child)) for key, child in value.items())
    return (
        tuple(map(to_hashable, value))
        if isinstance(value, list)
        else (isinstance(value, bool), value)
    )


def normalize_search_term(term):
    return re.sub(" +", " ", term).strip(" ").lower()


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


@dataclass
class Page:
    line_no: int | None
    wid: int
    title: str
    targets: list
    redirect: str | None
    labels: list


def read_wid(record):
    if get_path(record, "wid") is None:
        return 0
    digits = text(record, "wid", default="")
    if re.fullmatch(r"[+-]?[0-9]+", digits) and -(2**63) <= int(digits) < 2**63:
        return int(digits)
    return None


def read_page(line, line_no=None):
    if line is None:
        return None
    record = load_json(line) if line.strip() else {}
    if record is INVALID or read_wid(record) is None:
        return None
    targets = [text(link, "id", default="x") for link in elements(record, "links")]
    title = text(record, "title", default="xxx")
    labels = [text(link, "label", default="") for link in elements(record, "links")]
    return Page(
        line_no,
        read_wid(record),
        title,
        targets,
        text(record, "redirect") or None,
        labels,
    )


@dataclass
class Entity:
    line_no: int | None
    record: dict

    @property
    def id(self):
        return text(self.record, "id")

    @property
    def type(self):
        return text(self.record, "type")

    @property
    def route(self):
        return self.type if self.type in ("item", "property") else "dropped"

    @property
    def has_link(self):
        return "enwiki" in get_object(self.record, "sitelinks")

    @property
    def title_key(self):
        return text(self.record, "sitelinks", "enwiki", "title", default="")

    @property
    def claims(self):
        return {
            key: elements(value)
            for key, value in get_object(self.record, "claims").items()
        }

    @property
    def facts(self):
        """Return (dest, property) for every relationship, including duplicates."""
        parsed = [
            parse_relationship(statement)
            for statements in self.claims.values()
            for statement in statements
        ]
        return [pair for pair in parsed if pair] if self.type == "item" else []

    def label(self, language):
        return text(self.record, "labels", language, "value")

    def trimmed(self, languages=("en", "zh")):
        allowed_keys = dict.fromkeys(("labels", "descriptions", "aliases"), languages)
        allowed_keys["sitelinks"] = [language + "wiki" for language in languages]
        filtered_fields = {
            name: {
                key: value
                for key, value in get_object(self.record, name).items()
                if key in keys
            }
            for name, keys in allowed_keys.items()
        }
        return Entity(self.line_no, self.record | filtered_fields)


def parse_relationship(statement):
    value = get_path(statement, "mainsnak", "datavalue", "value")
    if get_path(value, "entity-type") != "item":
        return None
    return "Q" + text(value, "numeric-id", default="0"), text(
        statement, "mainsnak", "property", default=""
    )


def read_entity(line, line_no=None):
    record = None if line is None else load_json(line.removesuffix(","))
    return Entity(line_no, record) if isinstance(record, dict) else None


def propagate_increments(edges, tolerance, start=None, sent=None):
    """Return per-vertex increment totals and the iteration count for a Counter of (src, dst) edges.

    If provided, `sent` is updated in place with the increments each vertex propagates.
    """
    sent = Counter() if sent is None else sent
    out_edges = group_by_key((src, (dst, n)) for (src, dst), n in edges.items())
    increments = dict.fromkeys(
        {endpoint for edge in edges for endpoint in edge} if start is None else start,
        0.15,
    )
    totals, iterations = Counter(), -1
    while increments:
        totals.update(increments)
        iterations += 1
        received = Counter()
        for vertex, increment in increments.items():
            if increment - tolerance > 1e-12:
                sent[vertex] += increment
                out_degree = sum(n for _, n in out_edges[vertex])
                for dst, n in out_edges[vertex]:
                    received[dst] += 0.85 * increment * n / out_degree
        increments = received
    return totals, max(iterations, 0)


def pagerank(edges, tolerance=0.01):
    totals, _ = propagate_increments(edges, tolerance)
    mass = sum(totals.values())
    return {vertex: total * len(totals) / mass for vertex, total in totals.items()}


def shortest_distances(start, adjacency):
    distances, queue = {start: 0}, [start]
    for vertex in queue:
        for neighbour in adjacency.get(vertex, ()):
            if neighbour not in distances:
                distances[neighbour] = distances[vertex] + 1
                queue.append(neighbour)
    return distances


class LinkGraph:
    """Title lookup, edges and PageRank weights for pages given in ascending order of precedence."""

    def __init__(self, pages):
        self.dictionary = {page.title: page.wid for page in pages}
        self.edges = Counter(
            (page.wid, self.dictionary.get(t, 0))
            for page in pages
            for t in page.targets
        )
        self.simple_edges = {
            (a, b) for a, b in self.edges if a != b and 0 not in (a, b)
        }
        self.weights = pagerank(self.edges)

    def weigh(self, items):
        """Map item ID to (title, wid, weight) for items whose English title matches a page."""
        titles = {id_: item.title_key for id_, item in items.items() if item.title_key}
        wids = {
            id_: self.dictionary[title]
            for id_, title in titles.items()
            if title in self.dictionary
        }
        return {
            id_: (titles[id_], wid, self.weights.get(wid, 0.15))
            for id_, wid in wids.items()
        }


class ReferenceDataset:
    """Reference model of the input tables in one directory."""

    def __init__(self, directory, dump_suffix=""):
        self.folder = str(directory)
        self.dump_suffix = dump_suffix

    @cached_property
    def later(self):
        """Return a dataset that reads the later dumps from the same directory."""
        return ReferenceDataset(self.folder, "_later")

    def rows(self, table):
        return pq.read_table(Path(self.folder) / f"{table}.parquet").to_pylist()

    def lines(self, table):
        return sorted(
            (row["line_no"], row["line"]) for row in self.rows(table + self.dump_suffix)
        )

    def edits(self, table):
        edits_by_rev_id = {row["rev_id"]: row for row in self.rows(table)}
        return [edits_by_rev_id[rev_id] for rev_id in sorted(edits_by_rev_id)]

    @cached_property
    def pages(self):
        return [
            page
            for line_no, line in self.lines("page_dump")
            if (page := read_page(line, line_no))
        ]

    @cached_property
    def graph(self):
        return LinkGraph(self.pages)

    @cached_property
    def entities(self):
        return [
            entity
            for line_no, line in self.lines("entity_dump")
            if (entity := read_entity(line, line_no))
        ]

    @cached_property
    def items(self):
        return [entity for entity in self.entities if entity.type == "item"]

    @cached_property
    def properties(self):
        return [entity for entity in self.entities if entity.type == "property"]

    @cached_property
    def latest_items(self):
        return {item.id: item for item in self.items if item.id is not None}

    @cached_property
    def latest_properties(self):
        return {
            entity.id: entity for entity in self.properties if entity.id is not None
        }

    @cached_property
    def relationships(self):
        return [
            ("00" if item.id is None else item.id, *pair)
            for item in self.items
            for pair in item.facts
        ]

    def related_by(self, property_id):
        return {
            (src, dest) for src, dest, prop in self.relationships if prop == property_id
        }

    @cached_property
    def weighted_items(self):
        return self.graph.weigh(self.latest_items)

    @cached_property
    def placed_items(self):
        return {id_: wid for id_, (_, wid, _) in self.weighted_items.items() if wid}

    @cached_property
    def item_links(self):
        items_by_wid = group_by_key(
            (wid, id_) for id_, wid in self.placed_items.items()
        )
        edges = self.graph.edges.items()
        return {
            (src, dest): n
            for (a, b), n in edges
            for src in items_by_wid[a]
            for dest in items_by_wid[b]
            if src != dest
        }

    @cached_property
    def pair_properties(self):
        item_wids = self.placed_items
        triples = set(self.relationships)
        return dict(
            group_by_key(
                ((s, d), prop)
                for s, d, prop in triples
                if s != d and s in item_wids and d in item_wids
            )
        )

    def item_records(self, languages=("en", "zh"), tolerance=0.01):
        weights = pagerank(self.graph.edges, tolerance)
        pages_by_title = group_by_key((page.title, page) for page in self.pages)
        return [
            {
                "wid": page.wid,
                "title": page.title,
                "weight": weights.get(page.wid, 0.15),
            }
            | (item.record if item.has_link else {})
            for item in (item.trimmed(languages) for item in self.items)
            for page in pages_by_title[item.title_key]
        ]

    def entity_versions(self, with_dump=True):
        """Map entity ID to [(edit, entity)], oldest first; edit is None for dump rows, entity is None for deletes."""
        initial_versions = {
            e.id: [(None, e)] for e in self.entities if with_dump and e.id is not None
        }
        versions = defaultdict(list, initial_versions)
        for edit in self.edits("entity_edits"):
            if edit["op"] == "delete":
                versions[edit["entity_id"]].append((edit, None))
            elif entity := read_entity(edit["line"]):
                versions[edit["entity_id"]].append((edit, entity))
        return versions

    @cached_property
    def page_versions(self):
        """Map wid to (rev_id, page) after applying all edits; page is None if deleted."""
        latest_versions = {page.wid: (None, page) for page in self.pages}
        for edit in self.edits("page_edits"):
            if page := read_page(edit["line"]):
                latest_versions[page.wid] = (
                    edit["rev_id"],
                    None if edit["op"] == "delete" else page,
                )
        return latest_versions

    @cached_property
    def current_pages(self):
        active_versions = [
            (rev_id, page) for rev_id, page in self.page_versions.values() if page
        ]
        active_versions.sort(
            key=lambda pair: (0, pair[1].line_no) if pair[0] is None else (1, pair[0])
        )
        return [page for _, page in active_versions]
