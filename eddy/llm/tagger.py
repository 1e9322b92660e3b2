"""A character tagger in numpy: bidirectional LSTM with a linear-chain CRF on top, trained from labelled spans."""

from __future__ import annotations

import string
from dataclasses import dataclass, field

import numpy as np

Span = tuple[str, int, int]  # kind, start, end (exclusive), in code points

WINDOW, STRIDE = 96, 48
PAD = 0
# Characters with a number of their own: punctuation and the letters of "at" and "dot", which spell out an address.
# All digits, other lower case and upper case letters, white space and the rest share one each.
PUNCTUATION, SPELT = string.punctuation, "adot"
N_CHARS = 6 + len(PUNCTUATION) + len(SPELT)
_ASCII = np.full(128, 5, np.int8)
_ASCII[[ord(c) for c in string.digits]] = 1
_ASCII[[ord(c) for c in string.ascii_lowercase]] = 2
_ASCII[[ord(c) for c in string.ascii_uppercase]] = 3
_ASCII[[ord(c) for c in string.whitespace]] = 4
_ASCII[[ord(c) for c in PUNCTUATION + SPELT]] = np.arange(6, N_CHARS)


def encode(text: str) -> np.ndarray:
    """Character numbers of a text; letters outside ASCII count as lower case."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(points < 128, _ASCII[np.minimum(points, 127)], 2)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass
class Tagger:
    """Tags are 0 for no span, then a first and an inner tag per kind."""

    kinds: tuple[str, ...]
    hidden: int = 16
    params: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.params:
            rng, h, tags = np.random.default_rng(3), self.hidden, 1 + 2 * len(self.kinds)
            draw = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
            self.params = {"in0": draw(N_CHARS, 4 * h), "in1": draw(N_CHARS, 4 * h), "rec0": draw(h, 4 * h), "rec1": draw(h, 4 * h),
                           "out": draw(2 * h, tags), "bias": np.zeros(tags, np.float32), "next": np.zeros((tags, tags), np.float32)}
            for d in "01":
                self.params["in" + d][:, h:2 * h] += 1  # remember at first

    def _read(self, chars: np.ndarray, direction: int, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, window, hidden) of one direction; ``keep`` collects what training needs."""
        inputs, recurrent, h = self.params[f"in{direction}"], self.params[f"rec{direction}"], self.hidden
        steps = chars.T[::-1] if direction else chars.T
        state = cell = np.zeros((len(chars), h), np.float32)
        states = np.empty((len(steps), len(chars), h), np.float32)
        for t, char in enumerate(steps):
            z = inputs[char] + state @ recurrent
            gates, new = _sigmoid(z[:, :3 * h]), np.tanh(z[:, 3 * h:])
            before, cell = cell, gates[:, h:2 * h] * cell + gates[:, :h] * new
            squashed = np.tanh(cell)
            if keep is not None:
                keep.append((char, state, before, gates, new, squashed))
            state = gates[:, 2 * h:] * squashed
            states[t] = state
        return states[::-1] if direction else states

    def _tag_scores(self, chars: np.ndarray) -> np.ndarray:
        both = np.concatenate((self._read(chars, 0), self._read(chars, 1)), axis=2)
        return both @ self.params["out"] + self.params["bias"]

    def decode(self, chars: np.ndarray) -> np.ndarray:
        """The best tag sequence of every window (Viterbi)."""
        scores, follow = self._tag_scores(chars), self.params["next"]
        best, back = scores[0], []
        for score in scores[1:]:
            ways = best[:, :, None] + follow
            back.append(ways.argmax(axis=1))
            best = ways.max(axis=1) + score
        tags = [best.argmax(axis=1)]
        for came in reversed(back):
            tags.append(came[np.arange(len(chars)), tags[-1]])
        return np.array(tags[::-1]).T

    def _gradients(self, chars: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of ``tags``."""
        h, p, n, length = self.hidden, self.params, *chars.shape
        kept: tuple[list, list] = ([], [])
        both = np.concatenate([self._read(chars, d, kept[d]) for d in (0, 1)], axis=2)
        scores, follow = both @ p["out"] + p["bias"], p["next"]
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for score in scores[1:]:
            ahead.append(_log_sum(ahead[-1][:, :, None] + follow, 1) + score)
        for score in scores[:0:-1]:
            behind.append(_log_sum(follow + (score + behind[-1])[:, None, :], 2))
        behind.reverse()
        total = _log_sum(ahead[-1], 1)
        wrong = np.exp(np.array(ahead) + np.array(behind) - total[:, None])
        wrong[np.arange(length)[:, None], np.arange(n), tags.T] -= 1
        grads = {k: np.zeros_like(v) for k, v in p.items()}
        for t in range(1, length):
            pairs = ahead[t - 1][:, :, None] + follow + (scores[t] + behind[t])[:, None, :] - total[:, None, None]
            grads["next"] += np.exp(pairs).sum(axis=0)
            np.add.at(grads["next"], (tags[:, t - 1], tags[:, t]), -1)
        grads["bias"] += wrong.sum(axis=(0, 1))
        grads["out"] += np.tensordot(both, wrong, ((0, 1), (0, 1)))
        back = wrong @ p["out"].T
        for d in (0, 1):
            outer = back[:, :, d * h:(d + 1) * h]
            outer = outer[::-1] if d else outer
            later, later_cell = np.zeros((n, h), np.float32), np.zeros((n, h), np.float32)
            for t in range(length - 1, -1, -1):
                char, state, before, gates, new, squashed = kept[d][t]
                enter, forget, leave = gates[:, :h], gates[:, h:2 * h], gates[:, 2 * h:]
                out = outer[t] + later
                cell = out * leave * (1 - squashed**2) + later_cell
                z = np.concatenate((cell * new * enter * (1 - enter), cell * before * forget * (1 - forget),
                                    out * squashed * leave * (1 - leave), cell * enter * (1 - new**2)), axis=1)
                np.add.at(grads[f"in{d}"], char, z)
                grads[f"rec{d}"] += state.T @ z
                later, later_cell = z @ p[f"rec{d}"].T, cell * forget
        return {k: g / n for k, g in grads.items()}

    def train(self, examples: list[tuple[str, list[Span]]], steps: int = 600, batch: int = 48, rate: float = 0.02) -> None:
        """Fit to texts with labelled spans: random windows of them, with Adam steps."""
        rng = np.random.default_rng(4)
        texts = [(encode(text), self.tags_of(len(text), spans)) for text, spans in examples if text]
        first, second = ({k: np.zeros_like(v) for k, v in self.params.items()} for _ in range(2))
        for step in range(1, steps + 1 if texts else 1):
            chars, tags = np.full((batch, WINDOW), PAD), np.zeros((batch, WINDOW), np.int64)
            for row in range(batch):
                c, t = texts[rng.integers(len(texts))]
                start = rng.integers(max(1, len(c) - WINDOW + 1))
                size = min(WINDOW, len(c) - start)
                chars[row, :size], tags[row, :size] = c[start:start + size], t[start:start + size]
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for name, g in self._gradients(chars, tags).items():
                g = np.clip(g, -5, 5)
                first[name] += 0.1 * (g - first[name])
                second[name] += 0.01 * (g * g - second[name])
                self.params[name] -= (pace * first[name] / (1 - 0.9**step) / (np.sqrt(second[name] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)

    def tags_of(self, length: int, spans: list[Span]) -> np.ndarray:
        tags = np.zeros(length, np.int64)
        for kind, start, end in spans:
            tags[start:end] = 2 + 2 * self.kinds.index(kind)
            tags[start:start + 1] -= 1
        return tags

    def find(self, texts: list[str], marks: list[np.ndarray], batch: int = 2048) -> list[list[Span]]:
        """Spans of each text. ``marks`` are the positions that a span has to be near to: windows without one are not read.

        Windows overlap by half. A span that reaches a window's edge inside the
        text is left to the neighbour that sees all of it. If none does, the
        span is read again in ever longer windows around it until one holds it
        whole. Of spans that still overlap, across all windows of a text,
        longer ones win.
        """
        places = [(i, s * STRIDE) for i, m in enumerate(marks) if len(m)
                  for s in sorted({*(m // STRIDE), *np.maximum(m // STRIDE - 1, 0)})]
        found: list[set[Span]] = [set() for _ in texts]
        width = WINDOW
        while places:
            cut: set[tuple[int, Span]] = set()
            size = max(1, batch * WINDOW // width)
            coded: dict[int, np.ndarray] = {}
            for step in range(0, len(places), size):
                part = places[step:step + size]
                coded = {i: coded[i] if i in coded else encode(texts[i]) for i, _ in part}
                chars = np.full((len(part), min(width, max(WINDOW, *(len(coded[i]) - start for i, start in part)))), PAD)
                for row, (i, start) in enumerate(part):
                    piece = coded[i][start:start + width]
                    chars[row, :len(piece)] = piece
                for row, tags in enumerate(self.decode(chars)):
                    if tags.any():
                        i, start = part[row]
                        for kind, a, b in self._spans(tags[:len(coded[i]) - start]):
                            span = kind, start + a, start + b
                            if (a or not start) and (b < width or start + b == len(coded[i])):
                                found[i].add(span)
                            else:
                                cut.add((i, span))
            width *= 2
            # The middle of the longer window is the middle of the span.
            places = sorted({(i, max(0, (a + b - width) // 2)) for i, (kind, a, b) in cut
                             if not any(k == kind and c < b and a < d for k, c, d in found[i])})
        return [self._reconciled(spans) for spans in found]

    def _spans(self, tags: np.ndarray) -> list[Span]:
        """Runs of one kind; a first tag always opens a new one."""
        kind = (tags + 1) // 2
        cuts = np.flatnonzero((np.diff(kind, prepend=0) != 0) | (tags % 2 == 1))
        ends = [*cuts[1:], len(tags)]
        return [(self.kinds[kind[a] - 1], int(a), int(b)) for a, b in zip(cuts, ends) if kind[a]]

    @staticmethod
    def _reconciled(spans: set[Span]) -> list[Span]:
        chosen: list[Span] = []
        for span in sorted(spans, key=lambda s: (s[1] - s[2], s[1], s[0])):
            if all(span[2] <= c[1] or c[2] <= span[1] for c in chosen):
                chosen.append(span)
        return sorted(chosen, key=lambda s: s[1])
