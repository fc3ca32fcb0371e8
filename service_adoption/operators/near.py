"""Pairs of nearly equal sets within one group of rows, compared as bits."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

MATCHES = "id long, near long, closest_id long, similarity double"
# Pairs that are compared at once; their bits stay in the processor's cache.
AT_ONCE = 1 << 17


def _bits(rows: np.ndarray, parts: np.ndarray, count: int) -> np.ndarray:
    """One line of 64-bit words per row, with one bit for each different part."""
    different, column = np.unique(parts, return_inverse=True)
    words = len(different) // 64 + 1
    bits = np.zeros(count * words, np.uint64)
    np.bitwise_or.at(bits, rows * words + column // 64, np.uint64(1) << (column % 64).astype(np.uint64))
    return bits.reshape(count, words)


def nearest_in_group(tenths: int) -> Callable[[pa.Table], pa.Table]:
    """A function for the rows (id, at, parts, size, home, left, right) whose part number ``at`` is the same.

    ``parts`` holds three characters for each part, in an order that all rows share. A pair counts where the
    group's part is the first that both have, so it counts in one group only. Rows of one home are compared
    only where left equals right.
    """
    def nearest(group: pa.Table) -> pa.Table:
        group = group.sort_by([("size", "ascending"), ("at", "ascending")])
        ids, at, size, home = (group[name].to_numpy() for name in ("id", "at", "size", "home"))
        count, within = len(ids), group["left"][0] == group["right"][0]
        letters = np.frombuffer("".join(group["parts"].to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, 3).astype(np.int64)
        parts = letters[:, 0] << 42 | letters[:, 1] << 21 | letters[:, 2]
        rows = np.repeat(np.arange(count), size)
        earlier = np.arange(len(rows)) - np.repeat(np.cumsum(size) - size, size) < at[rows]
        bits, before = _bits(rows, parts, count), _bits(rows[earlier], parts[earlier], count)
        # Two rows differ in at least as many parts as their folded bits do.
        folded = np.bitwise_xor.reduce(bits, axis=1)
        near, closest, similarity = np.zeros(count, np.int64), np.zeros(count, np.int64), np.zeros(count)
        starts = np.flatnonzero(np.diff(size, prepend=-1))
        for start, end in zip(starts, np.append(starts[1:], count)):
            own = int(size[start])
            last = np.searchsorted(size, own * 10 // tenths, "right")
            differing = np.minimum((own + size[start:last]) * (10 - tenths) // (10 + tenths), 64).astype(np.uint8)
            # Rows as long or longer lack at most so many of this row's parts.
            end = start + np.searchsorted(at[start:end], own * (10 - tenths) // (10 + tenths), "right")
            step = max(AT_ONCE // (last - start), 1)
            for top in range(start, end, step):
                apart = np.bitwise_count(folded[top:min(top + step, end), None] ^ folded[None, top:last])
                a, b = np.divmod(np.flatnonzero(apart <= differing[top - start:]), last - top)
                a, b = a + top, b + top
                kept = (a < b) & (within | (home[a] != home[b]))
                a, b = a[kept], b[kept]
                shared = np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=np.int64)
                together = size[a] + size[b] - shared
                kept = shared * 10 >= together * tenths
                a, b, alike = a[kept], b[kept], shared[kept] / together[kept]
                kept = ~(before[a] & before[b]).any(axis=1)
                a, b, alike = a[kept], b[kept], alike[kept]
                if not len(a):
                    continue
                one, other, alike = np.append(a, b), np.append(b, a), np.append(alike, alike)
                near += np.bincount(one, minlength=count)
                order = np.lexsort((ids[other], -alike, one))
                order = order[np.flatnonzero(np.diff(one[order], prepend=-1))]
                one, other, alike = one[order], ids[other[order]], alike[order]
                better = (alike > similarity[one]) | ((alike == similarity[one]) & (other < closest[one]))
                closest[one[better]], similarity[one[better]] = other[better], alike[better]
        found = near > 0
        return pa.table({"id": ids[found], "near": near[found], "closest_id": closest[found], "similarity": similarity[found]})
    return nearest
