"""A small bidirectional gated recurrent network with attention pooling, in numpy.

Input is a batch of word windows ``x (windows, words, inputs)`` with a mask of real words; output is one
log-odds per window. Each direction keeps its state over padding, and attention weighs the states of
both directions before a linear output.
"""

from __future__ import annotations

import numpy as np

STATES = 8


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedNetwork:
    """Weights by name in ``weights``; ``forward`` scores, ``gradients`` and ``train`` learn."""

    def __init__(self, inputs: int, states: int = STATES, seed: int = 3, dtype: type = np.float32):
        random = np.random.default_rng(seed)
        self.states, self.weights = states, {}
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = random.normal(size=(inputs, 3 * states)) / inputs**0.5
            self.weights[f"{way}_bias"] = np.zeros(3 * states)
            self.weights[f"{way}_gates"] = random.normal(size=(states, 2 * states)) / states**0.5
            self.weights[f"{way}_new"] = random.normal(size=(states, states)) / states**0.5
        self.weights |= {"attention": np.zeros(2 * states), "out": random.normal(size=2 * states) / states**0.5, "out_bias": np.zeros(1)}
        self.weights = {name: w.astype(dtype) for name, w in self.weights.items()}

    def _run(self, way: str, x: np.ndarray, mask: np.ndarray, keep: bool) -> tuple[np.ndarray, list]:
        w, n = self.weights, self.states
        fed = x @ w[f"{way}_in"] + w[f"{way}_bias"]
        state, steps = np.zeros((len(x), n), x.dtype), []
        out = np.empty((*mask.shape, n), x.dtype)
        for t in range(mask.shape[1]) if way == "ahead" else reversed(range(mask.shape[1])):
            gates = _sigmoid(fed[:, t, : 2 * n] + state @ w[f"{way}_gates"])
            hold, reset = gates[:, :n], gates[:, n:]
            past = state @ w[f"{way}_new"]
            new = np.tanh(fed[:, t, 2 * n :] + reset * past)
            if keep:
                steps.append((t, state, hold, reset, past, new))
            state = state + mask[:, t, None] * (1 - hold) * (new - state)
            out[:, t] = state
        return out, steps

    def _pool(self, x: np.ndarray, mask: np.ndarray, keep: bool):
        ahead, ahead_steps = self._run("ahead", x, mask, keep)
        back, back_steps = self._run("back", x, mask, keep)
        states = np.concatenate([ahead, back], axis=2)
        heed = np.where(mask > 0, states @ self.weights["attention"], -1e9)
        heed = np.exp(heed - heed.max(axis=1, keepdims=True))
        heed /= heed.sum(axis=1, keepdims=True)
        pooled = np.einsum("bt,bts->bs", heed, states)
        return pooled @ self.weights["out"] + self.weights["out_bias"][0], pooled, heed, states, ahead_steps, back_steps

    def forward(self, x: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Log-odds of each window; every window needs one real word at least."""
        return self._pool(x, mask, False)[0]

    def gradients(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean logistic loss and its gradient by every weight."""
        w, n = self.weights, self.states
        odds, pooled, heed, states, ahead_steps, back_steps = self._pool(x, mask, True)
        loss = float(np.mean(np.logaddexp(0, odds) - y * odds))
        d_odds = ((_sigmoid(odds) - y) / len(y)).astype(x.dtype)
        found = {"out": pooled.T @ d_odds, "out_bias": np.array([d_odds.sum()])}
        d_pooled = d_odds[:, None] * w["out"]
        d_heed = np.einsum("bs,bts->bt", d_pooled, states)
        d_heed = heed * (d_heed - (heed * d_heed).sum(axis=1, keepdims=True))
        found["attention"] = np.einsum("bt,bts->s", d_heed, states)
        d_states = heed[:, :, None] * d_pooled[:, None, :] + d_heed[:, :, None] * w["attention"]
        for way, steps, part in (("ahead", ahead_steps, slice(0, n)), ("back", back_steps, slice(n, 2 * n))):
            d_state, d_fed = np.zeros((len(x), n), x.dtype), np.zeros((*mask.shape, 3 * n), x.dtype)
            d_gates, d_new_weights = np.zeros_like(w[f"{way}_gates"]), np.zeros_like(w[f"{way}_new"])
            for t, state, hold, reset, past, new in reversed(steps):
                d_state = d_state + d_states[:, t, part]
                moved = d_state * mask[:, t, None]
                d_new = moved * (1 - hold) * (1 - new**2)
                d_hold = moved * (state - new) * hold * (1 - hold)
                d_reset = d_new * past * reset * (1 - reset)
                d_fed[:, t] = np.concatenate([d_hold, d_reset, d_new], axis=1)
                d_gates += state.T @ d_fed[:, t, : 2 * n]
                d_new_weights += state.T @ (d_new * reset)
                d_state = d_state - moved * (1 - hold) + d_fed[:, t, : 2 * n] @ w[f"{way}_gates"].T + (d_new * reset) @ w[f"{way}_new"].T
            found |= {f"{way}_gates": d_gates, f"{way}_new": d_new_weights, f"{way}_bias": d_fed.sum(axis=(0, 1)), f"{way}_in": np.einsum("bti,btg->ig", x, d_fed)}
        return loss, found

    def train(self, x: np.ndarray, mask: np.ndarray, y: np.ndarray, steps: int, batch: int = 256, rate: float = 0.01, decay: float = 0.02, seed: int = 5) -> None:
        """``steps`` Adam steps over shuffled batches, as many times through the data as that takes.

        ``decay`` pulls weights to zero, which keeps small samples from being learnt by heart.
        """
        random, step = np.random.default_rng(seed), 0
        mean, square = ({name: np.zeros_like(w) for name, w in self.weights.items()} for _ in range(2))
        while step < steps and len(y):
            order = random.permutation(len(y))
            for begin in range(0, min(len(y), (steps - step) * batch), batch):
                some, step = order[begin : begin + batch], step + 1
                for name, g in self.gradients(x[some], mask[some], y[some])[1].items():
                    mean[name] = 0.9 * mean[name] + 0.1 * g
                    square[name] = 0.999 * square[name] + 0.001 * g**2
                    change = rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.999**step)) + 1e-8)
                    self.weights[name] = (self.weights[name] * (1 - rate * decay) - change).astype(x.dtype)
