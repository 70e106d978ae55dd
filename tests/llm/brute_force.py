"""Brute-force reference implementations that share no code with the corpus operators."""

import re
from collections.abc import Hashable, Iterable

import numpy as np
import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def connected_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours = {node: set() for node in nodes}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    component_ids = {}
    for start in sorted(neighbours):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return component_ids


def simhash(text: str | None, shingle_words: int = 3) -> int:
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    shingles = [
        " ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words, 0) + 1)
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest()
        for shingle in shingles
        if shingle
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def repeated_bytes(
    rows: list[tuple[int | None, str | None]], min_length: int
) -> list[tuple]:
    """Deduplicate substrings, returning each row's id, size, removed spans and remaining bytes."""
    texts = [
        (float("inf") if id is None else id, (text or "").encode()) for id, text in rows
    ]
    first_seen = {}
    for rank, data in sorted(texts):
        for start in range(len(data) - min_length + 1):
            first_seen.setdefault(data[start : start + min_length], rank)
    results = []
    for (id, _), (rank, data) in zip(rows, texts):
        removed_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if first_seen[data[start : start + min_length]] < rank:
                removed_mask[start : start + min_length] = b"\1" * min_length
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask)]
        remaining = bytes(
            byte for byte, is_removed in zip(data, removed_mask) if not is_removed
        )
        results.append((id, len(data), spans, remaining))
    return results


def cosine_groups(rows: list[tuple], threshold: float) -> dict[int, tuple[int, int]]:
    """Return each id's similarity-graph degree and component, from (id, vector, label) rows."""
    vectors_by_group = {}
    for id, vector, label in rows:
        values = np.array(vector or [], float)
        if label is not None and np.isfinite(values).all() and values.any():
            vectors_by_group.setdefault((label, len(values)), {})[id] = values
    degrees, edges = {id: 0 for id, *_ in rows}, []
    for vectors in vectors_by_group.values():
        ids = list(vectors)
        matrix = np.array(list(vectors.values()))
        norms = np.linalg.norm(matrix, axis=1)
        for a, b in np.argwhere(
            matrix @ matrix.T / np.outer(norms, norms) >= threshold
        ):
            degrees[ids[a]] += int(a != b)
            edges.append((ids[a], ids[b]))
    component_ids = connected_components(degrees, edges)
    return {id: (degrees[id], component_ids[id]) for id in degrees}


def secret_spans(
    text: str | None,
    rules: Iterable[tuple[str, str, int, int]],
    whole_match: bool = False,
) -> list[tuple]:
    """Return (kind, start, end) for each match of the (kind, pattern, group, min_length) rules."""
    matches = [
        (match.start(0 if whole_match else group), rule_index, match.end(group), kind)
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, end, kind in sorted(matches)]
