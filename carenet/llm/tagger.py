"""A small character tagger: bidirectional LSTM scores, CRF transitions, in numpy.

Tags are 0 (outside), 1 + 2k (first character of kind k) and 2 + 2k (a
further one).  Training maximises the likelihood of labelled windows by
Adam; gradients of the CRF come from forward and backward sums, those of the
LSTM from back-propagation through a window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np

WIDTH, STRIDE = 64, 32
ANCHOR = re.compile(r"[0-9@]")
SYMBOLS = "@.+-_%() :/,\n"


def char_classes(text: str) -> np.ndarray:
    """A class for each character: digit, small letter, capital, each of some symbols, anything else."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    out = np.full(len(codes), 3 + len(SYMBOLS), np.int64)
    out[(codes >= 48) & (codes <= 57)] = 0
    out[(codes >= 97) & (codes <= 122)] = 1
    out[(codes >= 65) & (codes <= 90)] = 2
    for k, c in enumerate(SYMBOLS):
        out[codes == ord(c)] = 3 + k
    return out


CLASSES = 4 + len(SYMBOLS)


def window_starts(text: str) -> Iterator[int]:
    """Starts of overlapping windows, on a fixed grid, that cover every digit and ``@`` with its surroundings."""
    last = -1
    for anchor in ANCHOR.finditer(text):
        cell = anchor.start() // STRIDE
        for k in range(max(last + 1, cell - 1), cell + 2):
            if (k == 0 or k * STRIDE < len(text)) and k > last:
                yield k * STRIDE
                last = k


def labelled_windows(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[str, np.ndarray]]:
    """Every other window of a text with its tags as bytes, from spans (kind, start, end)."""
    starts = [s for s in window_starts(text) if s // STRIDE % 2 == 0]
    if not starts:
        return []
    tags = {}
    for kind, start, end in sorted(spans, key=lambda s: s[1] - s[2]):
        tags.update({i: 2 + 2 * kind for i in range(start, end)} | {start: 1 + 2 * kind})
    return [(text[s:s + WIDTH], np.array([tags.get(i, 0) for i in range(s, min(s + WIDTH, len(text)))], np.int8)) for s in starts]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def run_lstm(x: np.ndarray, w: dict, way: str) -> tuple[np.ndarray, list]:
    """Hidden states (steps, rows, units) over classes x (steps, rows), and what the way back needs."""
    units = w[way + "h"].shape[0]
    h = c = np.zeros((x.shape[1], units), np.float32)
    out, kept = np.empty((len(x), x.shape[1], units), np.float32), []
    for t in range(len(x)):
        gates = w[way + "x"][x[t]] + h @ w[way + "h"]
        i, f, o = (sigmoid(gates[:, k * units:(k + 1) * units]) for k in range(3))
        g = np.tanh(gates[:, 3 * units:])
        kept.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = o * np.tanh(c)
        out[t] = h
    return out, kept


def back_lstm(x: np.ndarray, w: dict, way: str, kept: list, slope: np.ndarray, grads: dict) -> None:
    dh = dc = 0.0
    for t in range(len(x) - 1, -1, -1):
        h, c, i, f, o, g = kept[t]
        squashed = np.tanh(f * c + i * g)
        dh = dh + slope[t]
        dc = dc + dh * o * (1 - squashed ** 2)
        gates = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=1)
        np.add.at(grads[way + "x"], x[t], gates)
        grads[way + "h"] += h.T @ gates
        dh, dc = gates @ w[way + "h"].T, dc * f


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=axis, keepdims=True)) + top).squeeze(axis)


def crf_slopes(scores: np.ndarray, tags: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log-likelihood by scores (steps, rows, tags) and by transitions."""
    steps, rows, n = scores.shape
    ahead, behind = [scores[0]], [np.zeros((rows, n))]
    for t in range(1, steps):
        ahead.append(log_sum(ahead[-1][:, :, None] + moves, 1) + scores[t])
        behind.append(log_sum(moves + (scores[steps - t] + behind[-1])[:, None, :], 2))
    behind.reverse()
    total = log_sum(ahead[-1], 1)[:, None]
    by_score = np.stack([np.exp(a + b - total) for a, b in zip(ahead, behind)])
    by_move = np.zeros((n, n))
    for t in range(1, steps):
        by_move += np.exp(ahead[t - 1][:, :, None] + moves + (scores[t] + behind[t])[:, None, :] - total[:, :, None]).sum(axis=0)
        np.add.at(by_move, (tags[t - 1], tags[t]), -1)
    np.put_along_axis(by_score, tags[:, :, None], np.take_along_axis(by_score, tags[:, :, None], 2) - 1, 2)
    return by_score, by_move


class Tagger:
    def __init__(self, weights: dict):
        self.weights = weights

    def scores(self, x: np.ndarray) -> np.ndarray:
        w = self.weights
        ahead, behind = run_lstm(x, w, "f")[0], run_lstm(x[::-1], w, "b")[0][::-1]
        return np.concatenate([ahead, behind], axis=2) @ w["out"] + w["bias"]

    def spans(self, text: str) -> list[tuple[int, int, int]]:
        """Spans (kind, start, end) from one decoding over each stretch of overlapping windows."""
        starts = np.array(list(window_starts(text)), np.int64)
        found = []
        for at in range(0, len(starts), 4096):
            found += self._stretches(text, starts[at:at + 4096])
        return found

    def _stretches(self, text: str, starts: np.ndarray) -> list[tuple[int, int, int]]:
        base = int(starts[0])
        part = text[base:int(starts[-1]) + WIDTH]
        classes = np.append(char_classes(part), np.full(WIDTH, CLASSES - 1))
        cells = starts - base
        scores = self.scores(classes[cells + np.arange(WIDTH)[:, None]])
        joined = np.zeros((len(classes), scores.shape[2]), np.float32)
        joined[:, 0] = 50.0  # what no window covers is outside
        edge = WIDTH - STRIDE
        for k, cell in enumerate(cells.tolist()):
            # A neighbour on the left knows the first quarter of a window better.
            skip = edge // 2 if k and cells[k - 1] == cell - STRIDE else 0
            joined[cell + skip:cell + WIDTH] = scores[skip:, k]
        found, cuts = [], np.flatnonzero(np.diff(cells) > STRIDE) + 1
        for group in np.split(cells, cuts):
            start, end = int(group[0]), min(int(group[-1]) + WIDTH, len(part))
            found += [(kind, base + start + a, base + start + b) for kind, a, b in tag_runs(self.decode(joined[start:end]))]
        return found

    def decode(self, scores: np.ndarray) -> list[int]:
        """The likeliest tags (Viterbi)."""
        if not len(scores) or (scores.argmax(axis=1) == 0).all():
            return [0] * len(scores)
        moves, best, came = self.weights["moves"], scores[0], []
        for row in scores[1:]:
            both = best[:, None] + moves
            came.append(both.argmax(axis=0))
            best = both.max(axis=0) + row
        tags = [int(best.argmax())]
        for back in reversed(came):
            tags.append(int(back[tags[-1]]))
        return tags[::-1]


def tag_runs(tags: list[int]) -> Iterator[tuple[int, int, int]]:
    start = None
    for i, tag in enumerate([*tags, 0]):
        if start is not None and tag != tags[start] + 1:
            yield (tags[start] - 1) // 2, start, i
            start = None
        if tag % 2:
            start = i


def train(windows: list[tuple[str, np.ndarray]], kinds: int, units: int = 12, steps: int = 500, rate: float = 0.02, seed: int = 0) -> Tagger:
    """Fit a tagger to windows and their tags in about ``steps`` steps of some 50 windows, however few there are."""
    rng, tags = np.random.default_rng(seed), 1 + 2 * kinds
    shapes = {"fx": (CLASSES, 4 * units), "fh": (units, 4 * units), "bx": (CLASSES, 4 * units), "bh": (units, 4 * units),
              "out": (2 * units, tags), "bias": (tags,), "moves": (tags, tags)}
    w = {k: rng.normal(0, 0.2, s).astype(np.float32) * (k not in ("bias", "moves")) for k, s in shapes.items()}
    x = np.full((WIDTH, len(windows)), CLASSES - 1)
    y = np.zeros((WIDTH, len(windows)), np.int64)
    for k, (text, marks) in enumerate(windows):
        x[:len(marks), k], y[:len(marks), k] = char_classes(text), marks
    first, second, step = {k: 0.0 for k in w}, {k: 0.0 for k in w}, 0
    while step < steps:
        order = rng.permutation(len(windows))
        for rows in np.array_split(order, max(1, len(order) // 50)):
            step += 1
            grads = {k: np.zeros_like(v) for k, v in w.items()}
            bx, by = x[:, rows], y[:, rows]
            ahead, kept = run_lstm(bx, w, "f")
            behind, kept_back = run_lstm(bx[::-1], w, "b")
            both = np.concatenate([ahead, behind[::-1]], axis=2)
            slope, grads["moves"] = crf_slopes(both @ w["out"] + w["bias"], by, w["moves"])
            grads["out"], grads["bias"] = np.einsum("tru,trk->uk", both, slope), slope.sum(axis=(0, 1))
            into = (slope @ w["out"].T).astype(np.float32)
            back_lstm(bx, w, "f", kept, into[:, :, :units], grads)
            back_lstm(bx[::-1], w, "b", kept_back, into[::-1, :, units:], grads)
            for k in w:
                g = grads[k] / len(rows)
                first[k], second[k] = 0.9 * first[k] + 0.1 * g, 0.99 * second[k] + 0.01 * g ** 2
                w[k] = (w[k] - rate * first[k] / (1 - 0.9 ** step) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    return Tagger(w)
