"""A bidirectional LSTM with CRF transitions over characters, in numpy.

Windows of one length are tagged together: arrays run (time, window, unit).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _step(x: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Log of the summed odds of each tag after a move; ``moves`` are odds, not their logs."""
    top = x.max(1, keepdims=True)
    return np.log(np.exp(x - top) @ moves) + top


def _best_path(scores: np.ndarray, moves: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Viterbi over (time, tag, window); ``scores`` are used up.

    Spans of each kind begin with an odd tag and go on with the even one after it, which only those
    two may precede. Where each best path came from is worked out only on the way back.
    """
    best, moves = scores, moves.astype(scores.dtype)
    best[0] += first[:, None]
    anywhere = np.array([0, *range(1, len(moves), 2)])
    freely = moves[:, anywhere, None]
    inside = np.arange(2, len(moves), 2)
    begun, gone_on = moves[inside - 1, inside, None], moves[inside, inside, None]
    for t in range(1, len(best)):
        before = best[t - 1]
        best[t, anywhere] += (before[:, None] + freely).max(0)
        best[t, 2::2] += np.maximum(before[1::2] + begun, before[2::2] + gone_on)
    tags = np.empty((len(best), best.shape[2]), np.int8)
    tags[-1] = best[-1].argmax(0)
    for t in range(len(best) - 1, 0, -1):
        tags[t - 1] = (best[t - 1].T + moves.T[tags[t]]).argmax(1)
    return tags


@dataclass
class Tagger:
    """Parameters by name; f and b are the forward and the backward direction."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, symbols: int, tags: int, hidden: int, seed: int = 3) -> Tagger:
        rng = np.random.default_rng(seed)
        w: dict[str, np.ndarray] = {}
        for side in "fb":
            w[f"{side}_in"] = rng.normal(0, 0.3, (symbols, 4 * hidden))
            w[f"{side}_in"][:, hidden : 2 * hidden] += 1.0  # remember at first
            w[f"{side}_rec"] = rng.normal(0, hidden**-0.5, (hidden, 4 * hidden))
        w["out"] = rng.normal(0, 0.1, (2 * hidden, tags))
        w["bias"] = np.zeros(tags)
        w["moves"] = np.zeros((tags, tags))
        w["start"] = np.zeros(tags)
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def _read(self, side: str, symbols: np.ndarray, trace: list | None) -> np.ndarray:
        """Hidden states of one direction, in the order of the text."""
        w_in, w_rec = self.weights[f"{side}_in"], self.weights[f"{side}_rec"]
        size = w_rec.shape[0]
        steps = range(len(symbols)) if side == "f" else range(len(symbols) - 1, -1, -1)
        h = np.zeros((symbols.shape[1], size), np.float32)
        c = h
        out = np.empty((*symbols.shape, size), np.float32)
        for t in steps:
            z = w_in[symbols[t]] + h @ w_rec
            gates = _sigmoid(z[:, : 3 * size])
            i, f, o = gates[:, :size], gates[:, size : 2 * size], gates[:, 2 * size :]
            g = np.tanh(z[:, 3 * size :])
            before, h_before = c, h
            c = f * before + i * g
            tanh_c = np.tanh(c)
            h = o * tanh_c
            out[t] = h
            if trace is not None:
                trace.append((t, i, f, o, g, before, tanh_c, h_before))
        return out

    def scores(self, symbols: np.ndarray, traces: dict | None = None) -> tuple:
        """Tag scores per character, and the hidden states they come from."""
        states = np.concatenate(
            [self._read(s, symbols, None if traces is None else traces[s]) for s in "fb"], axis=2
        )
        return states @ self.weights["out"] + self.weights["bias"], states

    def _quick_scores(self, symbols: np.ndarray) -> np.ndarray:
        """Tag scores as ``scores`` gives them, but by (time, tag, window), in place and without a trace.

        Units come before windows, so each gate is one block of memory, and as a sigmoid is a
        halved tanh, one call serves all gates.
        """
        w = self.weights
        size = len(w["f_rec"])
        half = np.repeat(np.float32([0.5, 1]), [3 * size, size])
        count, places = symbols.shape[1], symbols.astype(np.intp)
        total = np.empty((len(symbols), len(w["bias"]), count), np.float32)
        total[:] = w["bias"][:, None]
        for side, out in (("f", w["out"][:size]), ("b", w["out"][size:])):
            w_in = np.ascontiguousarray((w[f"{side}_in"] * half).T)
            # Cell and hidden states are kept doubled, so the weights of the hidden state are halved.
            w_rec, out = np.ascontiguousarray((w[f"{side}_rec"] * half).T) / 2, out.T / 2
            h, c = np.zeros((size, count), np.float32), np.zeros((size, count), np.float32)
            z, g = np.empty((4 * size, count), np.float32), np.empty((size, count), np.float32)
            recalled = np.empty_like(z)
            for t in range(len(symbols)) if side == "f" else range(len(symbols) - 1, -1, -1):
                np.take(w_in, places[t], axis=1, out=z, mode="clip")
                z += np.matmul(w_rec, h, out=recalled)
                np.tanh(z, out=z)
                z[: 3 * size] += 1
                c *= z[size : 2 * size]
                c *= 0.5
                np.multiply(z[:size], z[3 * size :], out=g)
                c += g
                np.multiply(c, 0.5, out=g)
                np.tanh(g, out=g)
                np.multiply(z[2 * size : 3 * size], g, out=h)
                total[t] += out @ h
        return total

    def decode(self, symbols: np.ndarray, allowed: np.ndarray) -> np.ndarray:
        """The best tag sequence per window (Viterbi) among the ``allowed`` moves."""
        scores = self._quick_scores(symbols)
        moves = np.where(allowed, self.weights["moves"], -1e4)
        first = np.where(allowed[0], self.weights["start"], -1e4)
        return _best_path(scores, moves, first)

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood per window, and its gradient."""
        traces: dict = {"f": [], "b": []}
        scores, states = self.scores(symbols, traces)
        w = self.weights
        steps, count, _ = scores.shape
        rows = np.arange(count)
        moves = np.exp(w["moves"])
        ahead = np.empty_like(scores)
        ahead[0] = scores[0] + w["start"]
        for t in range(1, steps):
            ahead[t] = _step(ahead[t - 1], moves) + scores[t]
        behind = np.zeros_like(scores)
        for t in range(steps - 2, -1, -1):
            behind[t] = _step(scores[t + 1] + behind[t + 1], moves.T)
        total = _step(ahead[-1], np.ones((len(moves), 1), moves.dtype))[:, 0]

        truth = np.zeros_like(scores)
        np.put_along_axis(truth, tags[:, :, None].astype(np.int64), 1.0, 2)
        d_scores = (np.exp(ahead + behind - total[:, None]) - truth) / count
        grad = {k: np.zeros_like(v) for k, v in w.items()}
        gold = scores[0][rows, tags[0]] + w["start"][tags[0]]
        top = ahead[:-1].max(2, keepdims=True)
        left = np.exp(ahead[:-1] - top).reshape(-1, len(moves))
        right = np.exp(scores[1:] + behind[1:] - total[:, None] + top).reshape(-1, len(moves))
        taken = np.zeros_like(w["moves"])
        np.add.at(taken, (tags[:-1], tags[1:]), 1)
        grad["moves"] = (moves * (left.T @ right) - taken) / count
        gold = gold + w["moves"][tags[:-1], tags[1:]].sum(0)
        gold = gold + np.take_along_axis(scores[1:], tags[1:, :, None].astype(np.int64), 2).sum((0, 2))
        grad["start"] = d_scores[0].sum(0)
        grad["bias"] = d_scores.sum((0, 1))
        grad["out"] = np.tensordot(states, d_scores, ((0, 1), (0, 1)))
        d_states = d_scores @ w["out"].T
        size = w["f_rec"].shape[0]
        sorts = np.arange(len(w["f_in"]))[:, None]
        for side, part in (("f", slice(0, size)), ("b", slice(size, None))):
            d_h = np.zeros((count, size), np.float32)
            d_c = np.zeros_like(d_h)
            changes = np.empty((steps, count, 4 * size), w["f_in"].dtype)
            for t, i, f, o, g, before, tanh_c, h_before in reversed(traces[side]):
                d_h = d_h + d_states[t][:, part]
                d_c = d_c + d_h * o * (1 - tanh_c**2)
                d_z = np.concatenate(
                    [d_c * g * i * (1 - i), d_c * before * f * (1 - f),
                     d_h * tanh_c * o * (1 - o), d_c * i * (1 - g**2)], axis=1
                )
                changes[t] = d_z
                grad[f"{side}_rec"] += h_before.T @ d_z
                d_h = d_z @ w[f"{side}_rec"].T
                d_c = d_c * f
            chosen = (symbols.reshape(-1) == sorts).astype(changes.dtype)
            grad[f"{side}_in"] = chosen @ changes.reshape(-1, 4 * size)
        return float((total - gold).mean()), grad

    def fit(
        self, symbols: np.ndarray, tags: np.ndarray, passes: int, batch: int = 64, rate: float = 0.02
    ) -> float:
        """Adam over shuffled batches of windows (window, time); returns the last mean loss."""
        rng = np.random.default_rng(5)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step, losses = 0, [0.0]
        total = passes * -(-len(symbols) // batch)
        for _ in range(passes):
            order = rng.permutation(len(symbols))
            losses = []
            for start in range(0, len(order), batch):
                rows = order[start : start + batch]
                loss, grad = self.gradients(symbols[rows].T, tags[rows].T)
                losses.append(loss)
                step += 1
                now = rate * (1 - step / (total + 1))
                for k, g in grad.items():
                    g = np.clip(g, -1, 1)
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.01 * (g * g - square[k])
                    unbiased = mean[k] / (1 - 0.9**step)
                    scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-7
                    self.weights[k] = (self.weights[k] - now * unbiased / scale).astype(np.float32)
        return float(np.mean(losses))
