"""Chains of words are worked on in blocks: same results, little memory."""

import tracemalloc

import numpy as np

from sparkfin.llm import toxicity


def chains_of_words(texts: int):
    row = np.repeat(np.arange(texts), 100 + np.arange(texts) % 90)
    return np.random.default_rng(3).normal(size=len(row)), *toxicity.chains(row)


def test_blocks_of_chains_equal_all_at_once(monkeypatch):
    evidence, place, lengths = chains_of_words(60)
    moves = np.array([[0.3, -0.4], [-0.2, 0.5]])
    whole, moved = toxicity.forward_backward(evidence, moves, place, lengths)
    monkeypatch.setattr(toxicity, "CHAINS_AT_ONCE", 7)
    parts, moved_in_parts = toxicity.forward_backward(evidence, moves, place, lengths)
    assert np.array_equal(whole, parts)
    assert np.allclose(moved, moved_in_parts)


def test_memory_does_not_grow_with_the_chains():
    evidence, place, lengths = chains_of_words(6000)
    tracemalloc.start()
    toxicity.forward_backward(evidence, np.zeros((2, 2)), place, lengths)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3 * evidence.nbytes
