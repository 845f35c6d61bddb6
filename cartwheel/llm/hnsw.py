"""A hierarchical navigable small-world graph over unit vectors, searched in batches with NumPy.

Every vector is in layer 0 and about one in ``M`` of a layer is in the next.
A search walks greedily down the upper layers and then keeps a beam of the best
vectors found in layer 0.  Many queries take their steps together, so a step is
a few array operations.
"""

from __future__ import annotations

import numpy as np

M = 16
_TOGETHER = 256
#: Numbers gathered by one step of a search, which bounds its memory.
_GATHERED = 1 << 22


def _at_once(beam: int) -> int:
    """How many vectors of a beam are followed in one step."""
    return max(4, beam // 16)


def _best(sims: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best columns of each row, best first."""
    if sims.shape[1] > k:
        part = np.argpartition(-sims, k - 1, axis=1)[:, :k]
        sims, ids = np.take_along_axis(sims, part, 1), np.take_along_axis(ids, part, 1)
    order = np.argsort(-sims, axis=1, kind="stable")
    return np.take_along_axis(sims, order, 1), np.take_along_axis(ids, order, 1)


class Graph:
    """Search graph over the rows of ``vectors``, which must have length 1."""

    def __init__(self, vectors: np.ndarray, beam: int = 48, seed: int = 7):
        self.vectors = np.ascontiguousarray(vectors, dtype=np.float32)
        n = len(vectors)
        draws = np.random.default_rng(seed).random(n)
        level = np.minimum((-np.log(np.maximum(draws, 1e-12)) / np.log(M)).astype(int), 8)
        self.order = np.argsort(-level, kind="stable")  # upper layers are filled first, so that layer 0 has entries everywhere
        self.layers = [np.full((n, 2 * M if not k else M), -1, dtype=np.int32) for k in range(level.max(initial=0) + 1)]
        self._near = [np.full(links.shape, -2, dtype=np.float32) for links in self.layers]
        self.entry = self.order[:1]
        for a in range(0, n, _TOGETHER):
            new = self.order[a : a + _TOGETHER]
            for k in range(level[new].max(), -1, -1):
                self._insert(k, new[level[new] >= k], beam, a > 0)
        del self._near

    def _insert(self, layer: int, new: np.ndarray, beam: int, linked: bool) -> None:
        """Link new vectors with the nearest that the layer holds and with each other."""
        own = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(own, -2)
        sims, ids = own, np.broadcast_to(new, own.shape)
        if linked:
            old, found = self.search(self.vectors[new], beam, layer)
            sims, ids = np.hstack((sims, old)), np.hstack((ids, found))
        links, near = self.layers[layer], self._near[layer]
        width = links.shape[1]
        sims, ids = _best(sims, ids, width)
        ids = np.where(sims > -2, ids, -1)
        links[new, : ids.shape[1]] = ids
        near[new, : ids.shape[1]] = sims
        self._link_back(links, near, np.repeat(new, ids.shape[1]), ids.ravel(), sims.ravel())

    def _link_back(self, links: np.ndarray, near: np.ndarray, new: np.ndarray, chosen: np.ndarray, sims: np.ndarray) -> None:
        """Let every chosen vector link back to the new one, as far as it has places.

        Half of the places go to the nearest; the rest are spread over the
        others, which keeps dense clusters and their surroundings connected.
        """
        n, width = links.shape
        new, chosen, sims = new[chosen >= 0], chosen[chosen >= 0], sims[chosen >= 0]
        touched = np.unique(chosen)
        owner = np.concatenate((np.repeat(touched, width), chosen))
        other = np.concatenate((links[touched].ravel(), new))
        sims = np.concatenate((near[touched].ravel(), sims))
        owner, other, sims = owner[other >= 0], other[other >= 0], sims[other >= 0]
        _, once = np.unique(owner * n + other, return_index=True)
        owner, other, sims = owner[once], other[once], sims[once]
        order = np.lexsort((-sims, owner))
        owner, other, sims = owner[order], other[order], sims[order]
        _, first, count = np.unique(owner, return_index=True, return_counts=True)
        rank, count = np.arange(len(owner)) - np.repeat(first, count), np.repeat(count, count)
        half = width // 2
        step = np.maximum(1, -(-(count - half) // (width - half)))
        place = np.where(rank < half, rank, half + (rank - half) // step)
        keep = (rank < half) | ((rank - half) % step == 0)
        links[touched], near[touched] = -1, -2
        links[owner[keep], place[keep]] = other[keep]
        near[owner[keep], place[keep]] = sims[keep]

    def search(self, queries: np.ndarray, beam: int, layer: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """Similarities and rows of the ``beam`` nearest vectors found per query, best first; -2 and -1 fill empty places."""
        width = self.layers[layer].shape[1] * max(1, self.vectors.shape[1])
        together = max(1, _GATHERED // (_at_once(beam) * width))
        parts = [self._search(queries[a : a + together].astype(np.float32), beam, layer) for a in range(0, len(queries), together)]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _search(self, queries: np.ndarray, beam: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        ids = np.repeat(self.entry[None, :], len(queries), axis=0)
        for k in range(len(self.layers) - 1, layer, -1):
            ids = self._walk(queries, ids, 4, k)[1]
        return self._walk(queries, ids, beam, layer)

    def _walk(self, queries: np.ndarray, entries: np.ndarray, beam: int, layer: int) -> tuple[np.ndarray, np.ndarray]:
        rows, links = np.arange(len(queries)), self.layers[layer]
        seen = np.zeros((len(queries), len(self.vectors) + 1), dtype=bool)
        seen[:, -1] = True  # column of the id -1
        ids = np.full((len(queries), beam), -1, dtype=np.int64)
        ids[:, : min(beam, entries.shape[1])] = entries[:, :beam]
        sims = np.where(ids >= 0, np.einsum("qd,qkd->qk", queries, self.vectors[ids]), np.float32(-2))
        seen[rows[:, None], ids] = True
        open_ = ids >= 0
        while len(rows):
            turn = np.argsort(~open_[rows], axis=1, kind="stable")[:, : _at_once(beam)]  # beams are sorted, so the first open are the best
            from_ = np.where(np.take_along_axis(open_[rows], turn, 1), np.take_along_axis(ids[rows], turn, 1), -1)
            open_[rows[:, None], turn] = False
            near = np.where(from_[:, :, None] >= 0, links[from_], -1).reshape(len(rows), -1).astype(np.int64)
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            near[seen[rows[:, None], near]] = -1
            seen[rows[:, None], near] = True
            new = np.where(near >= 0, np.einsum("qd,qkd->qk", queries[rows], self.vectors[near]), np.float32(-2))
            all_sims, all_ids = np.hstack((sims[rows], new)), np.hstack((ids[rows], near))
            state = np.hstack((open_[rows], near >= 0))
            top = np.argsort(-all_sims, axis=1, kind="stable")[:, :beam]
            sims[rows], ids[rows] = np.take_along_axis(all_sims, top, 1), np.take_along_axis(all_ids, top, 1)
            open_[rows] = np.take_along_axis(state, top, 1)
            rows = rows[open_[rows].any(axis=1)]
        return sims, ids
