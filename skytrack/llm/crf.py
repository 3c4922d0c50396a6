"""A linear-chain conditional random field in numpy.

Positions of many chains lie one after another; ``first`` marks where a chain
begins. A position has any number of binary features, given as pairs of
parallel arrays: position and feature number.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Chains:
    at: np.ndarray  # position of each feature occurrence, ascending
    feature: np.ndarray
    first: np.ndarray  # bool per position

    def part(self, start: int, end: int) -> Chains:
        low, high = np.searchsorted(self.at, (start, end))
        return Chains(self.at[low:high] - start, self.feature[low:high], self.first[start:end])


def join_chains(parts: list[Chains]) -> Chains:
    """The chains of all parts, one after another."""
    before = np.cumsum([0] + [len(p.first) for p in parts])
    return Chains(np.concatenate([p.at + b for p, b in zip(parts, before, strict=False)]),
                  np.concatenate([p.feature for p in parts]), np.concatenate([p.first for p in parts]))


@dataclass
class ChainModel:
    weights: np.ndarray  # labels x features
    moves: np.ndarray  # labels x labels, from and to

    def scores(self, chains: Chains) -> np.ndarray:
        return np.stack([np.bincount(chains.at, w[chains.feature], len(chains.first)) for w in self.weights], 1)

    def marginals(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each label at each position."""
        forward, backward, _ = messages(scores, self.moves, first)
        both = forward / forward.sum(1, keepdims=True) * (backward / backward.sum(1, keepdims=True))
        return both / both.sum(1, keepdims=True)


RESCALE = 8  # steps between rescalings, which only keep numbers in range


def messages(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages (each up to a factor per position) and
    the local potentials, all positions x labels.

    The positions are cut into about sqrt(n) blocks that advance side by
    side. The blocks' transfer matrices say what enters and leaves each
    block, so the messages are exact however long a chain is.
    """
    n, labels = scores.shape
    local = np.exp(np.maximum(scores - scores.max(1, keepdims=True), -50)) if n else scores
    steps = int(np.sqrt(n) / 2) + 1
    blocks = -(-n // steps)
    # steps x blocks x labels; padding starts chains of its own.
    e = np.ones((blocks * steps, labels))
    e[:n] = local
    e = np.ascontiguousarray(e.reshape(blocks, steps, labels).swapaxes(0, 1))
    fresh = np.ones(blocks * steps, bool)
    fresh[:n] = first
    fresh = [np.flatnonzero(f) for f in fresh.reshape(blocks, steps).T]
    move = np.exp(np.maximum(moves - moves.max(), -25))
    back = np.ascontiguousarray(move.T)

    through = np.tile(np.eye(labels), (blocks, 1, 1))
    for t in range(steps):
        moved = (through.reshape(-1, labels) @ move).reshape(through.shape)
        if len(fresh[t]):
            moved[fresh[t]] = through[fresh[t]].sum(-1, keepdims=True)
        moved *= e[t][:, None]
        if t % RESCALE == 0:
            moved /= moved.sum((1, 2), keepdims=True)
        through = moved
    through /= through.sum((1, 2), keepdims=True)
    enter, leave = np.ones((blocks, labels)), np.ones((blocks, labels))
    for b in range(1, blocks):
        state = enter[b - 1] @ through[b - 1]
        enter[b] = state / state.sum()
    for b in range(blocks - 1, 0, -1):
        state = through[b] @ leave[b]
        leave[b - 1] = state / state.sum()
    forward, backward = np.empty_like(e), np.empty_like(e)
    for t in range(steps):
        moved = enter @ move
        moved[fresh[t]] = 1.0
        enter = np.multiply(moved, e[t], out=forward[t])
        if t % RESCALE == 0:
            enter /= enter.sum(-1, keepdims=True)
    for t in reversed(range(steps)):
        backward[t] = leave
        ahead = leave * e[t]
        leave = ahead @ back
        if len(fresh[t]):
            leave[fresh[t]] = ahead[fresh[t]].sum(-1, keepdims=True)
        if t % RESCALE == 0:
            leave /= leave.sum(-1, keepdims=True)

    def flat(x):
        return x.swapaxes(0, 1).reshape(-1, labels)[:n]

    return flat(forward), flat(backward), local


def fit(chains: Chains, label: np.ndarray, labels: int, features: int, epochs: int = 6, batch: int = 20_000,
        rate: float = 0.3, decay: float = 1e-6) -> ChainModel:
    """Maximise the likelihood of ``label`` by stochastic gradient steps of
    adaptive size over batches of whole chains."""
    model = ChainModel(np.zeros((labels, features)), np.zeros((labels, labels)))
    seen, seen_moves = np.full((labels, features), 1e-2), np.full((labels, labels), 1e-2)
    n = len(chains.first)
    starts = np.flatnonzero(chains.first)
    cuts = np.unique(np.append(starts[np.searchsorted(starts, np.arange(0, n, batch), "right") - 1], n))
    parts = [(chains.part(a, b), label[a:b]) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    for _ in range(epochs):
        for part, y in parts:
            forward, backward, local = messages(model.scores(part), model.moves, part.first)
            forward /= forward.sum(1, keepdims=True)
            backward /= backward.sum(1, keepdims=True)
            gap = forward * backward
            gap /= gap.sum(1, keepdims=True)
            gap[np.arange(len(y)), y] -= 1
            inner = np.flatnonzero(~part.first)
            pair = forward[inner - 1][:, :, None] * np.exp(model.moves) * (local * backward)[inner][:, None]
            pair = (pair / pair.sum((1, 2), keepdims=True)).sum(0)
            np.add.at(pair, (y[inner - 1], y[inner]), -1)
            pair /= len(y)
            seen_moves += pair**2
            model.moves -= rate * pair / np.sqrt(seen_moves)
            for k in range(labels):
                g = np.bincount(part.feature, gap[part.at, k], features) / len(y) + decay * model.weights[k]
                seen[k] += g**2
                model.weights[k] -= rate * g / np.sqrt(seen[k])
    return model
