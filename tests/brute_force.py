"""Brute-force reference implementations of the library's regex- and join-based logic."""

from collections import deque
from collections.abc import Hashable, Iterable, Mapping
from fractions import Fraction
from itertools import combinations


def parse_csv(text: str) -> list[list[str]] | None:
    """Parse CSV text into records one character at a time. Return None on an unclosed quote."""
    records = []
    fields = [""]
    raw_record = ""
    state = "start"
    for char in text + "\n":
        if state == "quoted":
            if char == '"':
                state = "closed"
            else:
                fields[-1] += char
        elif char == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif char == ",":
            fields.append("")
            state = "start"
        elif char in "\r\n":
            if raw_record.strip(" \t"):
                records.append(fields)
            fields, raw_record, state = [""], "", "start"
            continue
        else:
            fields[-1] += char
            state = "plain"
        raw_record += char
    return None if state == "quoted" else records


def read_log(content: bytes) -> tuple[str, list[str | None]]:
    """Return a log file's status and, if it is usable, the source IP field of each data record."""
    try:
        records = parse_csv(content.decode("utf-8-sig"))
    except UnicodeDecodeError:
        return "bad_encoding", []
    if not records:
        return ("open_quote" if records is None else "empty"), []
    if "Source IP" not in records[0]:
        return "no_column", []
    ip_index = records[0].index("Source IP")
    return "usable", [
        "".join(fields[ip_index : ip_index + 1]) or None for fields in records[1:]
    ]


def find_similar_pairs(
    sets: Mapping[str, set], min_jaccard: Fraction, min_size: int
) -> list[tuple]:
    """Return the names, intersection size and Jaccard index of each pair of similar sets."""
    eligible_names = sorted(
        name for name, members in sets.items() if len(members) >= min_size
    )
    pairs = []
    for a, b in combinations(eligible_names, 2):
        intersection_size = len(sets[a] & sets[b])
        union_size = len(sets[a] | sets[b])
        if intersection_size >= min_jaccard * union_size:
            pairs.append((a, b, intersection_size, intersection_size / union_size))
    return pairs


def walk(
    edges: Iterable[tuple], root_order: Iterable[Hashable]
) -> dict[Hashable, tuple[Hashable, int]]:
    """Map each node with an edge to its root and hop distance, using breadth-first search.

    The root of a connected component is its first node in ``root_order``.
    """
    neighbors = {}
    for a, b, *_ in edges:
        neighbors.setdefault(a, []).append(b)
        neighbors.setdefault(b, []).append(a)
    visited = {}
    for root in root_order:
        queue = deque([(root, 0)] if root in neighbors else [])
        while queue:
            node, hops = queue.popleft()
            if node not in visited:
                visited[node] = root, hops
                queue.extend((neighbor, hops + 1) for neighbor in neighbors[node])
    return visited
