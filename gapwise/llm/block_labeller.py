"""A recurrent labeller of page blocks: which belong to the article, judged in the context of the whole page.

A block is read as a tag-path vector (learned, summed over the names around it), a vector of hashed words, and a few
measures of its form.  A bidirectional LSTM in numpy runs over all blocks of a page, so a block is judged with
everything before and after it in view.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from gapwise.llm.html_blocks import Block
from gapwise.llm.words import find_words, text_blocks, word_hashes

PATHS, PATH_SIZE, WORDS, FORM, HIDDEN = 1024, 24, 64, 6, 24
INPUT = PATH_SIZE + WORDS + FORM


def path_slots(block: Block) -> tuple[int, ...]:
    return tuple(zlib.crc32(n.encode()) % PATHS for n in (*block.names, ">" + block.element))


def hashed_words(texts: Sequence[str]) -> np.ndarray:
    """For each text, the shares of its words that fall in each of the hash slots."""
    out = np.zeros((len(texts), WORDS), np.float32)
    for part in text_blocks(pa.array(texts, pa.large_string())):
        words = find_words(part)
        rows = np.repeat(np.arange(len(part)), np.diff(words.rows))
        slots = (word_hashes(part, words) % np.uint64(WORDS)).astype(np.int64)
        counts = np.bincount(rows * WORDS + slots, minlength=len(part) * WORDS).reshape(-1, WORDS)
        out[part.first : part.first + len(part)] = counts / np.maximum(1, counts.sum(axis=1, keepdims=True))
    return out


def form(blocks: Sequence[Block]) -> np.ndarray:
    """Length, share of linked text, sentence ends, and whether the text starts or ends like a sentence."""
    return np.array([(np.log1p(len(b.text)) / 8, b.linked / len(b.text), min(1.0, b.text.count(". ") / 4), b.text[-1] in ".!?:;\"”»",
                      b.text[0].isupper(), len(b.text) > 80) for b in blocks], np.float32).reshape(-1, FORM)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class BlockLabeller:
    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)

        def weights(rows: int, columns: int) -> np.ndarray:
            return (draw.standard_normal((rows, columns)) / np.sqrt(rows)).astype(np.float32)

        self.p = {"paths": weights(PATHS, PATH_SIZE) * 8, "out": weights(2 * HIDDEN, 1), "out_bias": np.zeros(1, np.float32)}
        for side in ("down", "up"):
            self.p |= {f"{side}_in": weights(INPUT, 4 * HIDDEN), f"{side}_own": weights(HIDDEN, 4 * HIDDEN), f"{side}_bias": np.zeros(4 * HIDDEN, np.float32)}

    def inputs(self, blocks: Sequence[Block], known: dict | None = None) -> np.ndarray:
        """One row a block; ``known`` keeps the vectors of paths met before."""
        known = {} if known is None else known
        paths = np.empty((len(blocks), PATH_SIZE), np.float32)
        for i, b in enumerate(blocks):
            key = (b.names, b.element)
            if key not in known:
                if len(known) > 50_000:
                    known.clear()
                known[key] = self.p["paths"][list(path_slots(b))].sum(axis=0)
            paths[i] = known[key]
        return np.concatenate([paths, hashed_words([b.text for b in blocks]), form(blocks)], axis=1)

    def run(self, x: np.ndarray, live: np.ndarray, side: str, keep: list | None = None) -> np.ndarray:
        """States over inputs (step, page, feature); a page's state stays zero until its first live step."""
        z_in = x @ self.p[f"{side}_in"] + self.p[f"{side}_bias"]
        h = c = np.zeros((x.shape[1], HIDDEN), np.float32)
        out = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x)):
            z = z_in[t] + h @ self.p[f"{side}_own"]
            gates, new = sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
            i, f, o = np.split(gates, 3, axis=1)
            c_before, h_before = c, h
            c = (f * c + i * new) * live[t]
            bent = np.tanh(c)
            h = out[t] = o * bent
            if keep is not None:
                keep.append((i, f, o, new, c_before, bent, h_before))
        return out

    def scores(self, x: np.ndarray, live: np.ndarray) -> np.ndarray:
        """Above zero where a block belongs to the article, as (step, page)."""
        states = np.concatenate([self.run(x, live, "down"), self.run(x[::-1], live[::-1], "up")[::-1]], axis=2)
        return (states @ self.p["out"])[:, :, 0] + self.p["out_bias"]

    def label(self, pages: Sequence[Sequence[Block]], known: dict | None = None, cells: int = 1 << 14) -> Iterator[tuple[int, np.ndarray]]:
        """(page number, whether each of its blocks belongs to the article); pages of like length run together."""
        order = sorted((i for i, page in enumerate(pages) if page), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            group, order = order[-max(1, cells // longest) :], order[: -max(1, cells // longest)]
            x, live = padded([self.inputs(pages[i], known) for i in group])
            scores = self.scores(x, live)
            for column, i in enumerate(group):
                yield i, scores[: len(pages[i]), column] > 0

    def learn_side(self, x: np.ndarray, live: np.ndarray, kept: list, wanted: np.ndarray, side: str, grads: dict) -> np.ndarray:
        own, total = self.p[f"{side}_own"], np.zeros_like(self.p[f"{side}_own"])
        dz_all = np.empty((*x.shape[:2], 4 * HIDDEN), np.float32)
        dh = dc = np.zeros_like(wanted[0])
        for t in reversed(range(len(x))):
            i, f, o, new, c_before, bent, h_before = kept[t]
            dh = dh + wanted[t]
            dc = (dc + dh * o * (1 - bent**2)) * live[t]
            dz = np.concatenate([dc * new * i * (1 - i), dc * c_before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], axis=1)
            total += h_before.T @ dz
            dh, dc, dz_all[t] = dz @ own.T, dc * f, dz
        flat = dz_all.reshape(-1, 4 * HIDDEN)
        grads |= {f"{side}_own": total, f"{side}_bias": flat.sum(axis=0), f"{side}_in": x.reshape(-1, INPUT).T @ flat}
        return dz_all @ self.p[f"{side}_in"].T

    def gradients(self, x: np.ndarray, live: np.ndarray, slots: list[tuple[int, int, tuple[int, ...]]], labels: np.ndarray) -> tuple[float, dict]:
        """Mean cross-entropy over live blocks, and its gradients; ``slots`` says which path entries made which input."""
        kept_down, kept_up, grads = [], [], {}
        states = np.concatenate([self.run(x, live, "down", kept_down), self.run(x[::-1], live[::-1], "up", kept_up)[::-1]], axis=2)
        guess = sigmoid((states @ self.p["out"])[:, :, 0] + self.p["out_bias"])
        on, n = live[:, :, 0], live.sum()
        loss = -float((on * np.log(np.where(labels, guess, 1 - guess) + 1e-7)).sum() / n)
        d = ((guess - labels) * on / n).astype(np.float32)
        grads["out"], grads["out_bias"] = np.einsum("tbh,tb->h", states, d)[:, None], d.sum(keepdims=True).reshape(1)
        d_states = d[:, :, None] * self.p["out"][:, 0]
        dx = self.learn_side(x, live, kept_down, d_states[:, :, :HIDDEN], "down", grads)
        dx = dx + self.learn_side(x[::-1], live[::-1], kept_up, d_states[::-1, :, HIDDEN:], "up", grads)[::-1]
        grads["paths"] = np.zeros_like(self.p["paths"])
        for t, page, entries in slots:
            grads["paths"][list(entries)] += dx[t, page, :PATH_SIZE]
        return loss, grads

    def fit(self, pages: Sequence[Sequence[Block]], labels: Sequence[np.ndarray], rounds: int = 8, batch: int = 32, rate: float = 0.01, seed: int = 5) -> float:
        """Trains with Adam on whole labelled pages; returns the last round's mean loss."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        step, losses = 0, [0.0]
        for turn in range(rounds):
            order = sorted(range(len(pages)), key=lambda i: len(pages[i]) + draw.random() * 8)
            groups = [order[at : at + batch] for at in range(0, len(order), batch)]
            losses = []
            for group in (groups[i] for i in draw.permutation(len(groups))):
                x, live = padded([self.inputs(pages[i]) for i in group])
                slots = [(t, column, path_slots(b)) for column, i in enumerate(group) for t, b in enumerate(pages[i])]
                wanted = np.zeros(x.shape[:2], np.float32)
                for column, i in enumerate(group):
                    wanted[: len(pages[i]), column] = labels[i]
                loss, grads = self.gradients(x, live, slots, wanted)
                losses.append(loss)
                step += 1
                size = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
                pace = rate * (1 - turn / rounds)
                for k, g in grads.items():
                    g = g * min(1.0, 5 / (size + 1e-6))
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g**2
                    self.p[k] = (self.p[k] - pace * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return float(np.mean(losses))


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages' inputs as (step, page, feature), and 1 for steps that a page has."""
    x = np.zeros((max(map(len, rows)), len(rows), INPUT), np.float32)
    live = np.zeros((*x.shape[:2], 1), np.float32)
    for i, row in enumerate(rows):
        x[: len(row), i], live[: len(row), i] = row, 1
    return x, live
