"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Characters are read as a few classes, so the model learns the shapes of spans
and not their letters, and its input weights are a table lookup.
"""

from __future__ import annotations

import numpy as np

# Characters that keep a class of their own; the rest fall into digits, letters, spaces and others.
OWN_CLASS = "@.-+()_%:/ \n\"'="
DIGIT, LOWER, UPPER, OTHER, FOREIGN, PAD = range(len(OWN_CLASS), len(OWN_CLASS) + 6)
N_CLASSES = PAD + 1


def character_classes(text: str) -> np.ndarray:
    """The class of every character of ``text``."""
    table = np.full(129, OTHER, np.uint8)
    table[48:58], table[97:123], table[65:91], table[128] = DIGIT, LOWER, UPPER, FOREIGN
    for i, c in enumerate(OWN_CLASS):
        table[ord(c)] = i
    return table[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4"), 128)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


class Tagger:
    """Scores ``n_tags`` tags for every character of equally long windows; tag 0 is "none"."""

    def __init__(self, n_tags: int, hidden: int = 12, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.hidden = hidden
        self.weights = {
            **{f"{k}{d}": draw(0, s, shape) for d in "fb" for k, s, shape in (("x", 0.3, (N_CLASSES, 4 * hidden)), ("h", 0.3, (hidden, 4 * hidden)))},
            "out": draw(0, 0.3, (2 * hidden, n_tags)), "bias": np.zeros(n_tags), "next": np.zeros((n_tags, n_tags)),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def run(self, chars: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states [place, window, unit] of one direction over ``chars`` [place, window]."""
        x, w, n = self.weights[f"x{way}"], self.weights[f"h{way}"], self.hidden
        h = c = np.zeros((chars.shape[1], n), np.float32)
        out = np.empty((*chars.shape, n), np.float32)
        for t in range(len(chars)) if way == "f" else range(len(chars) - 1, -1, -1):
            gates = x[chars[t]] + h @ w
            sig, new = sigmoid(gates[:, : 3 * n]), np.tanh(gates[:, 3 * n:])
            before, c = c, sig[:, :n] * c + sig[:, n: 2 * n] * new
            squashed = np.tanh(c)
            if keep is not None:
                keep.append((t, h, before, sig, new, squashed))
            out[t] = h = sig[:, 2 * n:] * squashed
        return out

    def learn_run(self, chars: np.ndarray, way: str, kept: list, grad_out: np.ndarray, grads: dict) -> None:
        """Adds one direction's weight gradients, back through time."""
        w, n = self.weights[f"h{way}"], self.hidden
        gx, gw = np.zeros_like(self.weights[f"x{way}"]), np.zeros_like(w)
        one = np.eye(N_CLASSES, dtype=np.float32)
        dh = dc = np.zeros((chars.shape[1], n), np.float32)
        for t, h, before, sig, new, squashed in reversed(kept):
            forget, enter, leave = sig[:, :n], sig[:, n: 2 * n], sig[:, 2 * n:]
            dh = dh + grad_out[t]
            dc = dc + dh * leave * (1 - squashed**2)
            gates = np.concatenate([dc * before, dc * new, dh * squashed], axis=1) * sig * (1 - sig)
            gates = np.concatenate([gates, dc * enter * (1 - new**2)], axis=1)
            gx += one[chars[t]].T @ gates
            gw += h.T @ gates
            dh, dc = gates @ w.T, dc * forget
        grads[f"x{way}"], grads[f"h{way}"] = gx, gw

    def scores(self, chars: np.ndarray) -> np.ndarray:
        both = np.concatenate([self.run(chars, "f"), self.run(chars, "b")], axis=2)
        return both @ self.weights["out"] + self.weights["bias"]

    def gradients(self, chars: np.ndarray, tags: np.ndarray) -> tuple[float, dict]:
        """Mean negative log-likelihood of ``tags`` [place, window] and its gradients."""
        kept: dict[str, list] = {"f": [], "b": []}
        both = np.concatenate([self.run(chars, d, kept[d]) for d in "fb"], axis=2)
        scores, step = both @ self.weights["out"] + self.weights["bias"], self.weights["next"]
        length, n = tags.shape
        ahead, back = np.empty_like(scores), np.zeros_like(scores)
        ahead[0] = scores[0]
        for t in range(1, length):
            ahead[t] = scores[t] + log_sum(ahead[t - 1][:, :, None] + step, 1)
        for t in range(length - 2, -1, -1):
            back[t] = log_sum(step + (scores[t + 1] + back[t + 1])[:, None, :], 2)
        total = log_sum(ahead[-1], 1)
        places, windows = np.arange(length)[:, None], np.arange(n)
        gold = scores[places, windows, tags].sum(axis=0) + step[tags[:-1], tags[1:]].sum(axis=0)
        delta = np.exp(ahead + back - total[:, None])
        delta[places, windows, tags] -= 1
        delta /= n
        pairs = np.exp(ahead[:-1, :, :, None] + step + (scores[1:] + back[1:])[:, :, None, :] - total[:, None, None]).sum(axis=(0, 1))
        np.subtract.at(pairs, (tags[:-1], tags[1:]), 1)
        grads = {"next": pairs / n, "bias": delta.sum(axis=(0, 1)), "out": np.tensordot(both, delta, ([0, 1], [0, 1]))}
        through = delta @ self.weights["out"].T
        for d, part in (("f", through[..., : self.hidden]), ("b", through[..., self.hidden:])):
            self.learn_run(chars, d, kept[d], part, grads)
        return float((total - gold).mean()), grads

    def fit(self, chars: np.ndarray, tags: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.02, seed: int = 7) -> Tagger:
        """Learn from windows ``chars`` and ``tags`` [window, place] with Adam."""
        pick = np.random.default_rng(seed)
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for i in range(1, steps + 1):
            own = pick.integers(0, len(chars), batch)
            _, grads = self.gradients(chars[own].T, tags[own].T)
            for k, g in grads.items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                change = rate * (1 - i / (steps + 1)) * mean[k] / (1 - 0.9**i) / (np.sqrt(square[k] / (1 - 0.99**i)) + 1e-8)
                self.weights[k] = (self.weights[k] - change).astype(np.float32)
        return self

    def decode(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The best tags of sequences that lie end to end in ``scores`` [place, tag]."""
        order = np.argsort(-lengths, kind="stable")
        starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
        going = [int(np.searchsorted(-lengths, -t)) for t in range(int(lengths.max(initial=0)))]
        best, came = scores[starts], [np.zeros(0, np.uint8)]
        for t, n in enumerate(going[1:], 1):
            offers = best[:n, :, None] + self.weights["next"]
            came.append(offers.argmax(axis=1).astype(np.uint8))
            best[:n] = offers.max(axis=1) + scores[starts[:n] + t]
        tags, last = np.zeros(len(scores), np.int64), best.argmax(axis=1)
        for t in range(len(going) - 1, -1, -1):
            n = going[t]
            tags[starts[:n] + t] = last[:n]
            if t:
                last[:n] = came[t][np.arange(n), last[:n]]
        return tags
