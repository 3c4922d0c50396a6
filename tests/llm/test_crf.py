import itertools

import numpy as np
import pytest

from skytrack.llm.crf import ChainModel, Chains, fit


def by_enumeration(scores, moves):
    n, labels = scores.shape
    total = np.zeros((n, labels))
    for path in itertools.product(range(labels), repeat=n):
        p = np.exp(sum(scores[i, y] for i, y in enumerate(path)) + sum(moves[a, b] for a, b in itertools.pairwise(path)))
        total[np.arange(n), path] += p
    return total / total.sum(1, keepdims=True)


@pytest.mark.parametrize("sizes", [[1], [5], [1, 4, 6, 1, 2], [6, 6, 6]])
def test_marginals_match_enumeration(sizes):
    rng = np.random.default_rng(sum(sizes))
    model = ChainModel(rng.normal(size=(3, 7)) * 2, rng.normal(size=(3, 3)) * 2)
    n = sum(sizes)
    at = np.sort(np.concatenate((np.arange(n), rng.integers(0, n, 2 * n))))
    first = np.zeros(n, bool)
    starts = np.cumsum([0, *sizes])
    first[starts[:-1]] = True
    chains = Chains(at, rng.integers(0, 7, len(at)), first)
    scores, got = model.scores(chains), model.marginals(model.scores(chains), first)
    for a, b in itertools.pairwise(starts):
        assert got[a:b] == pytest.approx(by_enumeration(scores[a:b], model.moves))


def test_learns_features_and_transitions():
    rng = np.random.default_rng(0)
    label = np.repeat(rng.integers(0, 2, 400), 10)
    feature = np.where(rng.random(4000) < 0.7, label, 1 - label)
    first = np.arange(4000) % 100 == 0
    chains = Chains(np.arange(4000), feature, first)
    model = fit(chains, label, 2, 2, epochs=60, batch=1000)
    found = model.marginals(model.scores(chains), first)[:, 1] > 0.5
    assert (found == label).mean() > (feature == label).mean() + 0.1
