"""A character-level tagger: a bidirectional LSTM with a linear-chain CRF on top, in numpy."""

from __future__ import annotations

import numpy as np

CLASSES = 100
EMBEDDING, HIDDEN = 12, 16


def character_classes(text: str) -> np.ndarray:
    """Printable ASCII characters keep a class each; other letters, spaces and signs share three."""
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    return np.where((codes >= 32) & (codes < 127), codes - 31, np.where(codes < 32, 96, np.where(codes < 0x2000, 97, 98)))


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


class Tagger:
    """Labels each character of windows of equal length; label 0 is plain text."""

    def __init__(self, labels: int, seed: int = 7):
        draw = np.random.Generator(np.random.PCG64(seed))

        def weights(*shape: int) -> np.ndarray:
            return (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        self.p = {"embedding": 3 * weights(CLASSES, EMBEDDING), "out": weights(2 * HIDDEN, labels), "out_bias": np.zeros(labels, np.float32), "moves": np.zeros((labels, labels), np.float32)}
        for side in ("ahead", "back"):
            self.p |= {f"{side}_in": weights(EMBEDDING, 4 * HIDDEN), f"{side}_own": weights(HIDDEN, 4 * HIDDEN), f"{side}_bias": np.zeros(4 * HIDDEN, np.float32)}

    def read(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        """Hidden states over time-major inputs, and what their gradient needs."""
        inputs = x @ self.p[f"{side}_in"] + self.p[f"{side}_bias"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*x.shape[:2], HIDDEN), np.float32), []
        for t in range(len(x)):
            z = inputs[t] + h @ self.p[f"{side}_own"]
            gates, new = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
            before, c = c, f * c + i * new
            bent = np.tanh(c)
            kept.append((i, f, o, new, before, bent, h))
            h = o * bent
            states[t] = h
        return states, kept

    def emissions(self, windows: np.ndarray) -> tuple[np.ndarray, tuple]:
        x = self.p["embedding"][windows.T]
        ahead, kept_ahead = self.read(x, "ahead")
        back, kept_back = self.read(x[::-1], "back")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.p["out"] + self.p["out_bias"], (x, states, kept_ahead, kept_back)

    def learn_side(self, x: np.ndarray, kept: list, wanted: np.ndarray, side: str, grads: dict) -> np.ndarray:
        own = self.p[f"{side}_own"]
        dz_all = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros_like(wanted[0])
        total = np.zeros_like(own)
        for t in reversed(range(len(x))):
            i, f, o, new, before, bent, h = kept[t]
            dh = dh + wanted[t]
            dc = dc + dh * o * (1 - bent**2)
            dz = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            total += h.T @ dz
            dh, dc, dz_all[t] = dz @ own.T, dc * f, dz
        grads[f"{side}_own"], grads[f"{side}_bias"] = total, dz_all.sum(axis=(0, 1))
        grads[f"{side}_in"] = np.einsum("tbe,tbg->eg", x, dz_all, optimize=True)
        return dz_all @ self.p[f"{side}_in"].T

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of the label sequences, and its gradients."""
        scores, (x, states, kept_ahead, kept_back) = self.emissions(windows)
        moves, steps, batch = self.p["moves"], len(scores), len(windows)
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + log_sum(alpha[t - 1][:, :, None] + moves, 1)
        for t in reversed(range(steps - 1)):
            beta[t] = log_sum(moves + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        whole = log_sum(alpha[-1], 1)
        gold, rows, times = labels.T, np.arange(batch), np.arange(steps)
        right = scores[times[:, None], rows, gold].sum(axis=0) + moves[gold[:-1], gold[1:]].sum(axis=0)
        d_scores = np.exp(alpha + beta - whole[:, None])
        d_scores[times[:, None], rows, gold] -= 1
        d_scores /= batch
        pairs = np.exp(alpha[:-1, :, :, None] + moves + (scores[1:] + beta[1:])[:, :, None, :] - whole[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (gold[:-1], gold[1:]), 1)
        grads = {"moves": pairs / batch, "out": np.einsum("tbh,tbl->hl", states, d_scores, optimize=True), "out_bias": d_scores.sum(axis=(0, 1))}
        d_states = d_scores @ self.p["out"].T
        dx = self.learn_side(x, kept_ahead, d_states[:, :, :HIDDEN], "ahead", grads)
        dx += self.learn_side(x[::-1], kept_back, d_states[::-1, :, HIDDEN:], "back", grads)[::-1]
        grads["embedding"] = np.zeros_like(self.p["embedding"])
        np.add.at(grads["embedding"], windows.T, dx)
        return float((whole - right).mean()), grads

    def fit(self, windows: np.ndarray, labels: np.ndarray, rounds: int = 12, batch: int = 64, rate: float = 0.01, seed: int = 11) -> float:
        """Trains with Adam; returns the last round's mean loss."""
        draw = np.random.Generator(np.random.PCG64(seed))
        mean, square, step, losses = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2)), None, 0, []
        mean, square = mean
        for _ in range(rounds):
            order, losses = draw.permutation(len(windows)), []
            for at in range(0, len(order), batch):
                chosen = order[at : at + batch]
                loss, grads = self.gradients(windows[chosen], labels[chosen])
                norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
                losses.append(loss)
                step += 1
                for k, g in grads.items():
                    g = g * min(1.0, 5 / (norm + 1e-6))
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    self.p[k] = (self.p[k] - rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses)) if losses else 0.0

    def scores(self, windows: np.ndarray) -> np.ndarray:
        """The emissions alone, as (place, label, window)."""
        count, length = windows.shape
        out = np.empty((length, len(self.p["out_bias"]), count), np.float32)
        out[:] = self.p["out_bias"][:, None]
        embedding, half = self.p["embedding"].T.copy(), np.repeat(np.float32([0.5, 1]), [3 * HIDDEN, HIDDEN])
        for side, weights, places in (("ahead", self.p["out"][:HIDDEN], range(length)), ("back", self.p["out"][HIDDEN:], reversed(range(length)))):
            both = np.concatenate([self.p[f"{side}_own"], self.p[f"{side}_in"], self.p[f"{side}_bias"][None]])
            both, to_labels = np.ascontiguousarray((both * half).T), np.ascontiguousarray(weights.T)
            state, c = np.zeros((HIDDEN + EMBEDDING + 1, count), np.float32), np.zeros((HIDDEN, count), np.float32)
            state[-1] = 1
            for t in places:
                state[HIDDEN:-1] = embedding[:, windows[:, t]]
                z = both @ state
                np.tanh(z, out=z)
                gates = z[: 3 * HIDDEN]
                gates *= 0.5
                gates += 0.5
                c *= gates[HIDDEN : 2 * HIDDEN]
                c += gates[:HIDDEN] * z[3 * HIDDEN :]
                np.multiply(gates[2 * HIDDEN :], np.tanh(c), out=state[:HIDDEN])
                out[t] += to_labels @ state[:HIDDEN]
        return out

    def may_hold_spans(self, scores: np.ndarray) -> np.ndarray:
        """False for windows in which no run of other labels can score better than plain text throughout."""
        moves = self.p["moves"] - self.p["moves"][0, 0]
        enter, stay, leave = moves[0, 1:].max(), moves[1:, 1:].max(), moves[1:, 0].max()
        gain = scores[:, 1:].max(axis=1) - scores[:, 0]
        run = gain[0]
        best = run + leave
        for t in range(1, len(gain)):
            run = gain[t] + np.maximum(run + stay, enter)
            best = np.maximum(best, run + leave)
        return np.maximum(best, run) > -1e-3

    def decode(self, windows: np.ndarray) -> np.ndarray:
        """The most likely label sequence of each window."""
        scores, out = self.scores(windows), np.zeros(windows.shape, np.uint8)
        chosen = np.flatnonzero(self.may_hold_spans(scores))
        if len(chosen):
            out[chosen] = self.best_paths(scores[:, :, chosen].transpose(0, 2, 1))
        return out

    def best_paths(self, scores: np.ndarray) -> np.ndarray:
        best, came = scores[0], []
        for t in range(1, len(scores)):
            paths = best[:, :, None] + self.p["moves"]
            came.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + scores[t]
        labels, rows = [best.argmax(axis=1)], np.arange(len(best))
        for back in reversed(came):
            labels.append(back[rows, labels[-1]])
        return np.stack(labels[::-1], axis=1)
