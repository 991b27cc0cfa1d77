"""Weighted bit votes over 64-bit hashes: the common part of both SimHash operators."""

from __future__ import annotations

from itertools import combinations

import numpy as np

# Four 16-bit counters lie in one 64-bit word; a run of this many votes of the largest weight fits one.
_LANES = np.uint64(0x0001000100010001)
_COUNTER = 65535


def majority_bits(hashes: list[int], weights: list[int] | None, sizes: list[int]) -> np.ndarray:
    """One 64-bit fingerprint per text: a bit is set if hashes of over half the weight have it.

    ``hashes`` holds the unsigned hashes of all texts one after another, ``weights`` their small
    positive whole weights (None: 1 each), ``sizes`` how many belong to each text. A text without
    hashes gets fingerprint zero.
    """
    sizes = np.asarray(sizes, dtype=np.int64)
    out = np.zeros(len(sizes), dtype=np.uint64)
    full = np.flatnonzero(sizes)
    if not len(full):
        return out
    values = np.array(hashes, dtype=np.uint64)
    votes = None if weights is None else np.array(weights, dtype=np.uint64)
    run = _COUNTER // (1 if votes is None else int(votes.max()))
    starts = np.cumsum(sizes[full]) - sizes[full]
    pieces = -(-sizes[full] // run)  # runs that each text is cut into, so that no counter overflows
    first = np.cumsum(pieces) - pieces
    cuts = np.repeat(starts - first * run, pieces) + np.arange(pieces.sum()) * run
    total = sizes[full] if votes is None else np.add.reduceat(votes, starts).astype(np.int64)
    for shift in range(16):
        lanes = (values >> np.uint64(shift)) & _LANES
        if votes is not None:
            lanes *= votes
        sums = np.add.reduceat(lanes, cuts)
        for lane in range(4):
            counts = np.add.reduceat(((sums >> np.uint64(16 * lane)) & np.uint64(_COUNTER)).astype(np.int64), first)
            out[full] |= (2 * counts > total).astype(np.uint64) << np.uint64(shift + 16 * lane)
    return out


def block_masks(max_bits: int, blocks: int) -> list[int]:
    """Signed 64-bit masks: every choice of all but ``max_bits`` of ``blocks`` nearly equal blocks of bits.

    Two fingerprints that differ in at most ``max_bits`` bits are equal under one of the masks at least.
    """
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
             for chosen in combinations(range(blocks), blocks - max_bits)]
    return [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
