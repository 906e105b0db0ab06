"""Brute-force reference implementations of the near-duplicate operators."""

import re
from collections import defaultdict
from collections.abc import Iterable

from xxhash import xxh64_intdigest


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        "[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1)) if words else []
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_size]).encode(), 42)
        for i in starts
    ]
    bits = "".join(f"{value:064b}" for value in hashes)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * bits[63 - bit :: 64].count("1") > len(hashes)
    )


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component."""
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = start
                stack += neighbours[node]
    return components


def fingerprint_groups(hashes: dict[int, int], max_distance: int = 3) -> dict[int, int]:
    pairs = ((a, b) for a in hashes for b in hashes if a < b)
    edges = (
        (a, b)
        for a, b in pairs
        if ((hashes[a] ^ hashes[b]) % 2**64).bit_count() <= max_distance
    )
    return connected_components(hashes, edges)
