"""Finding personal data: e-mail addresses, IP addresses, card and phone numbers.

Patterns find the well-formed ones.  A small network over characters, a bidirectional
LSTM with a conditional random field on top, adds those in other notations.  It learns
from the spans that the patterns find in a sample of documents, and from the same spans
rewritten in other notations.

All four kinds hold a digit or an @, so only the surroundings of those are read: windows
that overlap, each decoded by itself.  Of the spans found in all windows of a text, the
best set without overlaps stays.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
WINDOW, STRIDE = 64, 32
#: Labels: 0 is text, then first and further characters of each kind.
N_LABELS = 1 + 2 * len(KINDS)
#: Characters before and after a digit or @ that windows cover.
MARGIN = 16
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SIGNS = re.compile(r"[0-9@]+")

Span = tuple[int, int, int]  # start, number of the kind, end (exclusive)


#: What is taken for training around each span, and the most pieces of text that training uses.
AROUND, PIECES = 48, 3000
#: Documents among which the pieces are looked for.
SAMPLE = 4000
#: Windows decoded at once.
CHUNK = 512


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def pattern_spans(text: str) -> list[Span]:
    """Well-formed personal data of each kind, in order; spans of different kinds may overlap."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _CARD.finditer(text):
        if match.end() - match.start() >= 14:
            digits = re.sub("[ -]", "", match[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((match.start(), 2, match.end()))
    if "." in text:
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x) <= 255 for x in m[0].split("."))]
    if "+" in text:
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def character_codes(text: str) -> np.ndarray:
    """One of 40 classes for each character: signs by themselves, letters and digits by kind."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    return _CLASSES[np.minimum(codes, 128)]


_SIGN_CLASSES = {c: 5 + i for i, c in enumerate("@.+-() _%/:,;#\"'=[]{}<>|&*!?")}
_CLASSES = np.array([
    _SIGN_CLASSES.get(chr(c), 1 if chr(c).isdigit() else 2 if chr(c).islower() else 3 if chr(c).isupper() else 4) for c in range(128)
] + [2])
N_CLASSES = 40  # 0 stands before and after the text
_ONE_CLASS = np.eye(N_CLASSES, dtype=np.float32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _lstm(inputs: np.ndarray, weights: dict, name: str) -> tuple[np.ndarray, list]:
    """States (time, window, unit) over classes (time, window), and what the gradient needs."""
    recurrent = weights[f"{name}_recurrent"]
    units = recurrent.shape[0]
    state = cell = np.zeros((inputs.shape[1], units), np.float32)
    states, steps = [], []
    for classes in inputs:
        gates = weights[f"{name}_input"][classes] + state @ recurrent
        opened = _sigmoid(gates[:, : 3 * units])
        new = np.tanh(gates[:, 3 * units :])
        before, last = state, cell
        cell = opened[:, :units] * new + opened[:, units : 2 * units] * last
        squashed = np.tanh(cell)
        state = opened[:, 2 * units :] * squashed
        states.append(state)
        steps.append((classes, opened, new, before, last, squashed))
    return np.stack(states), steps


def _lstm_gradient(steps: list, outer: np.ndarray, weights: dict, name: str, gradient: dict) -> None:
    recurrent = weights[f"{name}_recurrent"]
    units = recurrent.shape[0]
    d_state = d_cell = np.zeros_like(outer[0])
    for (classes, opened, new, before, last, squashed), above in zip(reversed(steps), outer[::-1]):
        entry, kept, shown = opened[:, :units], opened[:, units : 2 * units], opened[:, 2 * units :]
        d_state = d_state + above
        d_cell = d_cell + d_state * shown * (1 - squashed**2)
        d_gates = np.concatenate([
            d_cell * new * entry * (1 - entry), d_cell * last * kept * (1 - kept),
            d_state * squashed * shown * (1 - shown), d_cell * entry * (1 - new**2),
        ], axis=1)
        gradient[f"{name}_input"] += _ONE_CLASS[classes].T @ d_gates
        gradient[f"{name}_recurrent"] += before.T @ d_gates
        d_state, d_cell = d_gates @ recurrent.T, d_cell * kept


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    high = x.max(axis=axis, keepdims=True)
    return (high + np.log(np.exp(x - high).sum(axis=axis, keepdims=True))).squeeze(axis)


def _marginals(emissions: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Chances of each label at each place, expected moves between labels, and the log of the sum over all paths."""
    ahead, behind = [emissions[0]], [np.zeros_like(emissions[0])]
    for now in emissions[1:]:
        ahead.append(_log_sum(ahead[-1][:, :, None] + moves, 1) + now)
    for now in emissions[:0:-1]:
        behind.append(_log_sum(moves + (now + behind[-1])[:, None, :], 2))
    behind = behind[::-1]
    total = _log_sum(ahead[-1], 1)
    chances = np.exp(np.stack(ahead) + np.stack(behind) - total[None, :, None])
    used = np.zeros_like(moves)
    for a, now, b in zip(ahead, emissions[1:], behind[1:]):
        used += np.exp(a[:, :, None] + moves + (now + b)[:, None, :] - total[:, None, None]).sum(axis=0)
    return chances, used, total


@dataclass
class Tagger:
    """The network's weights.  Windows are columns: arrays have the shape (place, window, ...)."""

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls, units: int, seed: int) -> Tagger:
        random = np.random.default_rng(seed)
        draw = lambda *shape: random.normal(0, 0.15, shape).astype(np.float32)
        parts = {f"{way}_input": draw(N_CLASSES, 4 * units) for way in ("forward", "backward")}
        parts |= {f"{way}_recurrent": draw(units, 4 * units) for way in ("forward", "backward")}
        return cls(parts | {"output": draw(2 * units + 1, N_LABELS), "moves": draw(N_LABELS, N_LABELS)})

    def _emissions(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        ahead, forward = _lstm(classes, self.weights, "forward")
        back, backward = _lstm(classes[::-1], self.weights, "backward")
        both = np.concatenate([ahead, back[::-1], np.ones((*classes.shape, 1), np.float32)], axis=2)
        return both @ self.weights["output"], both, forward, backward

    def gradient(self, classes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """The mean loss of some windows, and how it changes with the weights."""
        emissions, both, forward, backward = self._emissions(classes)
        chances, used, total = _marginals(emissions, self.weights["moves"])
        n = classes.shape[1]
        right = np.take_along_axis(emissions, labels[:, :, None], 2).sum(axis=(0, 2)) + self.weights["moves"][labels[:-1], labels[1:]].sum(axis=0)
        found = {name: np.zeros_like(w) for name, w in self.weights.items()}
        found["moves"] += used
        np.subtract.at(found["moves"], (labels[:-1], labels[1:]), 1)
        errors = chances - np.eye(N_LABELS, dtype=np.float32)[labels]
        found["output"] += np.tensordot(both, errors, ((0, 1), (0, 1)))
        inner = errors @ self.weights["output"].T
        units = (both.shape[2] - 1) // 2
        _lstm_gradient(forward, inner[:, :, :units], self.weights, "forward", found)
        _lstm_gradient(backward, inner[::-1, :, units : 2 * units], self.weights, "backward", found)
        return float((total - right).mean()), {name: g / n for name, g in found.items()}

    def decode(self, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The best labels of each window, and the chance of each of them."""
        emissions = self._emissions(classes)[0]
        moves, best, came = self.weights["moves"], emissions[0], []
        for now in emissions[1:]:
            options = best[:, :, None] + moves
            came.append(options.argmax(axis=1))
            best = options.max(axis=1) + now
        labels = [best.argmax(axis=1)]
        for origin in reversed(came):
            labels.append(np.take_along_axis(origin, labels[-1][:, None], 1)[:, 0])
        labels = np.stack(labels[::-1])
        return labels, np.take_along_axis(_marginals(emissions, moves)[0], labels[:, :, None], 2)[:, :, 0]


def train(classes: np.ndarray, labels: np.ndarray, units: int = 16, steps: int = 600, batch: int = 48, rate: float = 0.02, seed: int = 1) -> Tagger:
    """Fit a tagger to windows (window, place) and their labels by gradient steps of adaptive size."""
    tagger, random = Tagger.new(units, seed), np.random.default_rng(seed)
    mean, square = ({k: np.zeros_like(w) for k, w in tagger.weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = random.integers(0, len(classes), batch)
        _, gradient = tagger.gradient(classes[chosen].T, labels[chosen].T)
        length = np.sqrt(sum(float((g**2).sum()) for g in gradient.values()))
        for name, g in gradient.items():
            g = g * min(1.0, 5.0 / max(length, 1e-9))
            mean[name] = 0.9 * mean[name] + 0.1 * g
            square[name] = 0.99 * square[name] + 0.01 * g**2
            size = rate * (1 - step / (steps + 1)) / (1 - 0.9**step)
            tagger.weights[name] -= (size * mean[name] / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return tagger


def label_spans(length: int, spans: list[Span]) -> np.ndarray:
    labels = np.zeros(length, np.int64)
    for start, kind, end in spans:
        if not labels[start:end].any():
            labels[start:end] = 2 + 2 * kind
            labels[start] = 1 + 2 * kind
    return labels


def _rewritten(kind: int, found: str, random: np.random.Generator) -> tuple[str, bool]:
    """The same datum in another notation, or (False) the same digits as something that is no personal data."""
    digits = re.sub("[^0-9]", "", found)
    if kind == 0:
        local, domain = found.split("@")
        return random.choice([f"{local} @ {domain}", f"{local}@ {domain}", f"{local} @{domain}", f"{local}@{domain.replace('.', ' . ')}"]), True
    if random.random() < 0.3:
        d = digits.ljust(12, "7")
        return random.choice([
            f"20{d[:2]}-0{d[2]}-1{d[3]}", f"1{d[0]}:{d[1:3]}", d[:4], d[:6], d[:9], f"{d[:2]},{d[2:5]}.{d[5:7]}", f"{d[0]}.{d[1]}.{d[2]}", f"{d[:2]}%",
            f"20{d[:2]}-0{d[2]}-1{d[3]} 1{d[4]}:{d[5:7]}:{d[7:9]}", f"{d[:3]}-{d[3]}-{d[4:6]}", f"a{d[:5]}f{d[5:9]}c{d[9:]}",
        ]), False
    if kind == 1:
        return random.choice([found.replace(".", x) for x in ("[.]", " . ", "(.)", ". ")]), True
    if kind == 2:
        return random.choice([".", "/", "  ", "_", " - "]).join(digits[i : i + 4] for i in range(0, len(digits), 4)), True
    area, first, last, land = digits[-10:-7], digits[-7:-4], digits[-4:], digits[:-10]
    return random.choice([
        f"({area}) {first}-{last}", f"{area}-{first}-{last}", f"{area}.{first}.{last}", f"00{land} {area} {first} {last}", f"{area} {first} {last}",
        f"{land}-{area}-{first}-{last}", f"({area}){first}-{last}",
    ]), True


def training_windows(pieces: list[str], random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Classes and labels of a window from each piece as it stands, and from three with its spans rewritten."""
    classes, labels = [], []
    for piece in pieces:
        for rewrite in (False, True, True, True):
            text, spans, done = "", [], 0
            for start, kind, end in pattern_spans(piece):
                if start < done:
                    continue
                datum, real = _rewritten(kind, piece[start:end], random) if rewrite else (piece[start:end], True)
                text += piece[done:start]
                if real:
                    spans.append((len(text), kind, len(text) + len(datum)))
                text, done = text + datum, end
            text += piece[done:]
            at = int(random.integers(0, max(1, len(text) - WINDOW + 1)))
            padding = (0, max(0, WINDOW - len(text)))
            classes.append(np.pad(character_codes(text), padding)[at : at + WINDOW])
            labels.append(np.pad(label_spans(len(text), spans), padding)[at : at + WINDOW])
    return np.array(classes), np.array(labels)


def fit(documents: DataFrame, pieces: int = PIECES, sample: int = SAMPLE, seed: int = 1) -> Tagger:
    """Learn from up to ``pieces`` pieces of text from about ``sample`` documents, drawn by hash.

    Half of the pieces at most surround spans that the patterns find; the others hold
    digits that are no personal data.
    """
    one_in = max(1, documents.count() // sample)
    drawn = documents.where("text IS NOT NULL").select("text").where(F.pmod(F.xxhash64("text"), F.lit(one_in)) == 0)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for value in rows.column("text"):
                text = value.as_py()
                spans = pattern_spans(text)
                found = [(True, text[max(0, a - AROUND) : b + AROUND]) for a, _, b in spans]
                covered = _Covered(spans)
                plain = [m.start() for m in _SIGNS.finditer(text) if m.start() not in covered]
                found += [(False, text[max(0, a - AROUND) : a + AROUND]) for a in plain[:: max(1, len(plain) // 5)]]
                if found:
                    yield pa.record_batch([pa.array(x) for x in zip(*found)], names=["personal", "piece"])

    cuts = drawn.mapInArrow(cut, "personal boolean, piece string").distinct()
    order = F.xxhash64("piece"), F.col("piece")
    chosen = [r.piece for personal in (True, False) for r in cuts.where(F.col("personal") == personal).orderBy(*order).limit(pieces // 2).collect()]
    if not chosen:
        return Tagger.new(1, seed)
    return train(*training_windows(chosen, np.random.default_rng(seed)), seed=seed)


class _Covered:
    """Whether a place lies in one of some spans."""

    def __init__(self, spans: list[Span]):
        self.starts, self.ends, end = [], [], 0
        for a, _, b in sorted(spans):
            end = max(end, b)
            self.starts.append(a)
            self.ends.append(end)

    def __contains__(self, place: int) -> bool:
        i = bisect_right(self.starts, place) - 1
        return i >= 0 and place < self.ends[i]


def open_windows(text: str, known: list[Span]) -> list[int]:
    """Starts of the windows around digits and @ outside the ``known`` spans, where there are enough for a datum."""
    covered, areas = _Covered(known), []
    for match in _SIGNS.finditer(text):
        if match.start() in covered:
            continue
        enough = 4 if "@" in match[0] else match.end() - match.start()
        if areas and match.start() - areas[-1][1] <= MARGIN:
            areas[-1][1:] = match.end(), areas[-1][2] + enough
        else:
            areas.append([match.start(), match.end(), enough])
    starts = []
    for start, end, enough in areas:
        if enough >= 4:
            starts += range(max(0, start - MARGIN), max(1, end + MARGIN - STRIDE), STRIDE)
    return starts


def plausible(kind: int, found: str) -> bool:
    """Whether a span could be such a datum at all."""
    numbers = re.findall("[0-9]+", found)
    digits = "".join(numbers)
    if kind == 0:
        return re.search(r"[A-Za-z0-9]\s?@\s?[A-Za-z0-9-]+\s?\.\s?[A-Za-z]", found) is not None
    if kind == 1:
        return len(numbers) == 4 and all(len(x) <= 3 and int(x) <= 255 for x in numbers)
    if kind == 2:
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    return 10 <= len(digits) <= 15


def _spans_of_labels(labels: np.ndarray, chances: np.ndarray) -> Iterator[tuple[Span, float]]:
    """Runs of one kind in a window's labels, with their summed chances."""
    kinds = np.where(labels > 0, (labels - 1) // 2, -1)
    breaks = np.flatnonzero((np.diff(kinds) != 0) | ((labels[1:] % 2 == 1))) + 1
    for start, end in zip([0, *breaks.tolist()], [*breaks.tolist(), len(labels)]):
        if kinds[start] >= 0:
            yield (start, int(kinds[start]), end), float(chances[start:end].sum())


def best_without_overlap(spans: dict[Span, float]) -> list[Span]:
    """Of spans with positive scores, those without overlaps that have the highest sum."""
    ordered = sorted(spans, key=lambda s: (s[2], s))
    ends, best = [s[2] for s in ordered], [(0.0, ())]
    for i, span in enumerate(ordered):
        before = best[bisect_right(ends, span[0], 0, i)]
        best.append(max(best[-1], (before[0] + spans[span], (span, before[1])), key=lambda x: x[0]))
    found, chain = [], best[-1][1]
    while chain:
        found.append(chain[0])
        chain = chain[1]
    return found[::-1]


def _whole_words(text: str, start: int, end: int) -> tuple[int, int]:
    """The span, made longer by up to a window where it cuts a word or number."""
    first, last = max(1, start - WINDOW), min(len(text), end + WINDOW)
    while start >= first and text[start - 1].isalnum() and text[start].isalnum():
        start -= 1
    while end < last and text[end - 1].isalnum() and text[end].isalnum():
        end += 1
    return start, end


def learned_spans(tagger: Tagger, texts: list[str], known: list[list[Span]], least_chance: float) -> list[list[Span]]:
    """Spans that the tagger adds to those ``known`` of each text."""
    places = [(i, start) for i, text in enumerate(texts) for start in open_windows(text, known[i])]
    found: list[dict[Span, float]] = [{} for _ in texts]
    covered = [sorted(spans) for spans in known]
    for first in range(0, len(places), CHUNK):
        chunk = places[first : first + CHUNK]
        classes = np.zeros((WINDOW, len(chunk)), np.int64)
        for column, (i, start) in enumerate(chunk):
            codes = character_codes(texts[i][start : start + WINDOW])
            classes[: len(codes), column] = codes
        labels, chances = tagger.decode(classes)
        for column in np.flatnonzero(labels.any(axis=0)):
            i, offset = chunk[column]
            for (start, kind, end), score in _spans_of_labels(labels[:, column], chances[:, column]):
                if offset + start >= len(texts[i]):  # behind the end of a short text
                    continue
                needed = least_chance * (end - start)
                start, end = _whole_words(texts[i], offset + start, min(offset + end, len(texts[i])))
                datum = texts[i][start:end]
                free = not any(a < end and start < b for a, _, b in covered[i])
                if free and score >= needed and plausible(kind, datum):
                    found[i][start, kind, end] = max(score, found[i].get((start, kind, end), 0.0))
    return [best_without_overlap(spans) for spans in found]


def find_personal_data(documents: DataFrame, tagger: Tagger, least_chance: float = 0.8) -> DataFrame:
    """``doc_id``, ``pattern_spans`` and ``spans`` (those and the learned ones) of every row.

    Each span has a ``kind``, ``start`` and ``end`` (exclusive), counted in characters.
    Null and empty texts have none.  A learned span's characters must have the mean
    chance ``least_chance`` or more.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tagger)  # a few thousand weights
    kind = "array<struct<kind string, start long, end long>>"
    named = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    as_rows = lambda found: pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in spans] for spans in found], named)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            for start in range(0, rows.num_rows, 100):
                part = rows.slice(start, 100)
                texts = [t or "" for t in part.column("text").to_pylist()]
                known = [pattern_spans(t) for t in texts]
                added = learned_spans(shared.value, texts, known, least_chance)
                every = [sorted(a + b) for a, b in zip(known, added)]
                yield pa.record_batch([part.column("doc_id"), as_rows(known), as_rows(every)], names=["doc_id", "pattern_spans", "spans"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(find, f"doc_id long, pattern_spans {kind}, spans {kind}")
