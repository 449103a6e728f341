"""The network's gradients against finite differences, and learning an order of words."""

import numpy as np

from vigil.llm.gated_network import GatedNetwork


def _windows(n=6, words=5, inputs=3):
    random = np.random.default_rng(1)
    mask = np.ones((n, words))
    mask[0, 2:] = 0
    return random.normal(size=(n, words, inputs)), mask, (np.arange(n) % 2).astype(float)


def test_gradients_match_finite_differences():
    x, mask, y = _windows()
    network = GatedNetwork(3, states=4, dtype=np.float64)
    network.weights["attention"] += 0.3
    _, found = network.gradients(x, mask, y)
    for name, weight in network.weights.items():
        for at in list(np.ndindex(weight.shape))[:6]:
            before = weight[at]
            weight[at] = before + 1e-6
            above, _ = network.gradients(x, mask, y)
            weight[at] = before - 1e-6
            below, _ = network.gradients(x, mask, y)
            weight[at] = before
            assert abs((above - below) / 2e-6 - found[name][at]) < 1e-6, name


def test_learns_which_word_comes_first():
    random = np.random.default_rng(2)
    x = np.zeros((400, 6, 2), np.float32)
    y = random.integers(0, 2, 400).astype(np.float32)
    for k, label in enumerate(y):
        first, second = sorted(random.choice(6, 2, replace=False))
        x[k, first, int(label)] = x[k, second, 1 - int(label)] = 1
    network, mask = GatedNetwork(2), np.ones((400, 6), np.float32)
    network.train(x, mask, y, steps=400, batch=64)
    assert np.mean((network.forward(x, mask) > 0) == (y == 1)) > 0.95
