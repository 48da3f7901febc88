"""The hidden Markov model against sums over all paths of states, on small made-up sequences."""

import itertools

import numpy as np
import pytest

from schoolpulse.llm import hidden_markov as hmm


@pytest.fixture
def model(monkeypatch):
    monkeypatch.setattr(hmm, "STATES", 3)
    monkeypatch.setattr(hmm, "CLASSES", 5)
    rng = np.random.default_rng(3)
    part = lambda *shape: rng.dirichlet(np.full(shape[-1], 0.5), shape[:-1] or None)
    return hmm.Model(part(3), part(3, 3), part(3, 5))


def all_paths(model, sequence):
    """Likelihood and expected counts of one sequence, path by path."""
    total, counts = 0.0, np.zeros((3, 1 + 3 + 5))
    for path in itertools.product(range(3), repeat=len(sequence)):
        p = model.start[path[0]] * np.prod([model.emit[s, c] for s, c in zip(path, sequence)]) * np.prod([model.move[a, b] for a, b in zip(path, path[1:])])
        total += p
        counts[path[0], 0] += p
        for s, c in zip(path, sequence):
            counts[s, 4 + c] += p
        for a, b in zip(path, path[1:]):
            counts[a, 1 + b] += p
    return total, counts / total


@pytest.mark.parametrize("segment, block", [(1024, 1 << 19), (3, 1 << 19), (2, 5), (1, 1)])
def test_counts_and_likelihood_equal_all_paths(model, monkeypatch, segment, block):
    monkeypatch.setattr(hmm, "SEGMENT", segment)
    monkeypatch.setattr(hmm, "BLOCK", block)
    rng = np.random.default_rng(5)
    lengths = [1, 7, 3, 2, 8, 1, 4, 6]
    first = np.concatenate([[0], np.cumsum(lengths)])
    classes = rng.integers(0, 5, first[-1]).astype(np.int16)
    want = [all_paths(model, classes[a:b]) for a, b in zip(first, first[1:])]
    counts, likelihood = model.expect(classes, first)
    assert counts == pytest.approx(sum(c for _, c in want), rel=1e-4, abs=1e-5)
    assert likelihood == pytest.approx(sum(np.log10(p) for p, _ in want), rel=1e-5)
    assert model.log_likelihood(classes, first) == pytest.approx([np.log10(p) for p, _ in want])


def test_long_sequences_do_not_depend_on_their_segments(model, monkeypatch):
    classes = np.random.default_rng(1).integers(0, 5, 20_000)
    first = np.array([0, 15_000, 15_000 + 1024, 20_000])
    found = model.expect(classes, first)
    monkeypatch.setattr(hmm, "SEGMENT", 1 << 20)
    whole = model.expect(classes, first)
    assert found[0] == pytest.approx(whole[0], rel=1e-3) and found[1] == pytest.approx(whole[1], rel=1e-5)
