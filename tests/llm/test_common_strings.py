from collections import defaultdict

import numpy as np

from sparkfin.llm.repeated_passages import common_strings


def as_symbols(texts: list[bytes]) -> np.ndarray:
    return np.concatenate([np.append(np.frombuffer(t, np.uint8).astype(np.uint16) + 1, 0) for t in texts]).astype(np.uint16)


def test_common_strings_match_brute_force():
    random = np.random.default_rng(3)
    for length in (1, 3, 7, 8, 14, 20, 28, 50):
        for letters in (1, 2, 4):
            texts = [random.integers(97, 97 + letters, n, np.uint8).tobytes() for n in (0, 5, 60, 90)]
            texts += [texts[3][7:70], b"x" + texts[2]]
            symbols, expected, found = as_symbols(texts), defaultdict(list), defaultdict(list)
            for at in range(len(symbols) - length + 1):
                if symbols[at:at + length].all():
                    expected[symbols[at:at + length].tobytes()].append(at)
            for at, interval in enumerate(common_strings(symbols, length).tolist()):
                if interval >= 0:
                    found[interval].append(at)
            assert sorted(found.values()) == sorted(places for places in expected.values() if len(places) > 1)


def test_suffixes_told_apart_are_not_sorted_again(monkeypatch):
    sizes, sort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda values, *args, **kwargs: sizes.append(len(values)) or sort(values, *args, **kwargs))
    passage, *texts = (np.random.default_rng(k).integers(97, 123, 4_000, np.uint8).tobytes() for k in range(6))
    symbols = as_symbols([*texts, passage[:100] + texts[0][:50]])
    assert (common_strings(symbols, 50) >= 0).sum() == 2
    assert sum(sizes) < 1.1 * len(symbols)
