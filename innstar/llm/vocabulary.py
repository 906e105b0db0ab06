"""Tokenizer file lookup and the shared byte-pair encoding (BPE) merge algorithm."""

import os
from collections.abc import Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path
from typing import AnyStr


def tokenizer_file(filename: str, directory: str | None = None) -> Path:
    """Return the path to a tokenizer file in ``directory``, defaulting to ``$TOKENIZER_DIR``.

    The file is only read on the driver.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"]) / filename


def merge_pairs(text: AnyStr, ranks: Mapping[AnyStr, float]) -> list[AnyStr]:
    """Split text into symbols and repeatedly merge the lowest-ranked adjacent pair, leftmost first.

    A token sequence is the encoding of its text if and only if every adjacent pair is the encoding
    of its own text: the first merge across a token boundary would also occur for that pair in
    isolation. Prefix counting and tree encoding both rely on this property.
    """
    size = len(text)
    # Doubly linked list indexed by token start: the token's end and the previous token's start.
    ends = list(range(1, size + 1))
    prev_starts = list(range(-1, size - 1))
    heap = [
        (ranks[pair], start, start + 2)
        for start in range(size - 1)
        if (pair := text[start : start + 2]) in ranks
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if not 0 < middle < end or ends[middle] != end:
            continue
        ends[start], ends[middle] = end, 0
        if start and (pair := text[prev_starts[start] : end]) in ranks:
            heappush(heap, (ranks[pair], prev_starts[start], end))
        if end < size:
            prev_starts[end] = start
            if (pair := text[start : ends[end]]) in ranks:
                heappush(heap, (ranks[pair], start, ends[end]))
    return [text[start:end] for start, end in enumerate(ends) if end]
