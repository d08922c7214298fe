"""Finding personal data by patterns and a character-level tagging network.

Patterns find well-formed addresses and numbers. A bidirectional LSTM with CRF
transitions, trained in numpy on spans that the patterns label and on other
spellings of them ("name at host dot org", numbers without the plus sign),
adds those that the patterns miss. It reads overlapping windows of characters,
two in a step, and tags every one; each character takes its tag from the window in which it stands furthest from
an edge, and runs of one tag over the whole text become spans.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from strata.functions.shipping import broadcast_by_value, ship_by_value
from strata.llm.columns import add_columns, texts_of
from strata.sources.parquet import read_table

KINDS = ["email", "ip", "card", "phone"]
LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Characters in a window, and from one window to the next; they overlap by twice the length of most spans.
WINDOW, STRIDE = 128, 64
STATE, TAGS = 8, len(KINDS) + 1
#: Windows read together.
BLOCK = 1024
#: Documents to take labelled spans from, at most, and the longest of them in characters.
SAMPLE, LONGEST = 2_000, 20_000
EPOCHS = 6
#: Small samples are read more often, for so many steps of training.
STEPS = 160

Span = tuple[str, int, int]


def plausible(kind: str, text: str) -> bool:
    """Whether the numbers of a span can be of its kind."""
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        parts = re.findall("[0-9]+", text)
        return len(parts) == 4 and all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in parts)
    if kind == "card":
        doubled = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))] if 16 <= len(digits) <= 19 else [1]
        return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    if kind == "phone":
        return 8 <= len(digits) <= 15
    return bool(re.search(r"(@|\bat\b)", text)) and bool(re.search(r"(\.|\bdot\b)", text))


def pattern_spans(text: str) -> Iterator[Span]:
    """The spans of the fixed patterns, by kind and place."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done:  # the local part, looked at in pieces as it may be long
            piece = LOCAL.search(text[max(done, start - 64):start])
            start -= len(piece[0])
            if len(piece[0]) < 64:
                break
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield "email", start, done
        at = text.find("@", max(done, at + 1))
    for kind, pattern in NUMBERS.items():
        for found in pattern.finditer(text):
            if plausible(kind, found[0]):
                yield kind, found.start(), found.end()


def character_classes() -> np.ndarray:
    """Numbers for characters: letters by lower case, all digits alike, ASCII marks apart, and 0 for the rest."""
    table = np.arange(129)
    table[48:58] = 48
    table[65:91] += 32
    table[128] = 0
    return table


def classes(text: str) -> np.ndarray:
    return character_classes()[np.minimum(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), 128)]


class Tagger:
    """The network's weights, its tags for whole texts, and its training."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        weights = {}
        for way in ("ahead", "back"):
            weights[f"in_{way}"] = draw.normal(0, 0.3, (2, 128, 4 * STATE))  # of a step's first and second character
            weights[f"in_{way}"][:, :, :3 * STATE] += 0.25
            weights[f"again_{way}"] = draw.normal(0, 0.2, (STATE, 4 * STATE))
        weights |= {"out": draw.normal(0, 0.3, (2, 2 * STATE, TAGS)), "level": np.array([1.0] + [0.0] * len(KINDS)), "next": np.zeros((TAGS, TAGS))}
        self.weights = {name: value.astype(np.float32) for name, value in weights.items()}

    def read(self, pairs: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """States of one direction for ``pairs`` of characters (step, window).

        Gates are cut off at 0 and 1, values at -1 and 1.
        """
        first, second = self.weights[f"in_{way}"]
        table, again = (first[:, None] + second).reshape(-1, 4 * STATE), self.weights[f"again_{way}"]
        low = np.tile(np.repeat(np.array([0, -1], table.dtype), [3 * STATE, STATE]), (pairs.shape[1], 1))
        high = np.ones_like(low)
        out = np.empty((*pairs.shape, STATE), table.dtype)
        state, cell = np.zeros((2, pairs.shape[1], STATE), table.dtype)
        for t in range(len(pairs)) if way == "ahead" else range(len(pairs) - 1, -1, -1):
            gates = np.take(table, pairs[t], 0, mode="clip")
            gates += state @ again
            np.minimum(np.maximum(gates, low, out=gates), high, out=gates)
            before, cell = cell, gates[:, :STATE] * cell
            cell += gates[:, STATE:2 * STATE] * gates[:, 3 * STATE:]
            shown = np.minimum(np.maximum(cell, -high[:, :STATE]), high[:, :STATE])
            if keep is not None:
                keep.append((t, state, before, gates, cell, shown))
            state = np.multiply(gates[:, 2 * STATE:3 * STATE], shown, out=out[t])
        return out

    def emissions(self, codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Each tag's score (tag, place, window) for ``codes`` (place, window), beside its neighbours' influence."""
        w, pairs = self.weights, codes[::2] * 128 + codes[1::2]
        sides = [self.read(pairs, way, None if keep is None else keep.setdefault(way, [])) for way in ("ahead", "back")]
        states = np.concatenate(sides, 2).reshape(-1, 2 * STATE)
        if keep is not None:
            keep["states"] = states
        scores = np.empty((TAGS, len(pairs), 2, codes.shape[1]), states.dtype)
        for second in range(2):
            scores[:, :, second] = (w["out"][second].T @ states.T).reshape(TAGS, *pairs.shape)
        return scores.reshape(TAGS, *codes.shape) + w["level"][:, None, None]

    def best_tags(self, scores: np.ndarray) -> np.ndarray:
        """The best sequence of tags of each window. Where no tag can outweigh "none" anywhere, that is it."""
        follow, out = self.weights["next"], np.zeros(scores.shape[1:], np.int8)
        follow_none = follow - follow[0, 0]
        gain = max(0.0, follow_none[1:, 1:].max(), max(0.0, follow_none[0, 1:].max()) + max(0.0, follow_none[1:, 0].max()))
        open_ = np.flatnonzero((scores[1:].max(0) - scores[0]).max(0) + gain >= 0)
        if len(open_):
            scores = scores[:, :, open_].transpose(1, 2, 0)
            total, came = scores[0], []
            for step in scores[1:]:
                paths = total[:, :, None] + follow
                came.append(paths.argmax(1))
                total = paths.max(1) + step
            tag = total.argmax(1)
            out[-1, open_] = tag
            for t in range(len(scores) - 2, -1, -1):
                tag = came[t][np.arange(len(tag)), tag]
                out[t, open_] = tag
        return out

    def tags(self, texts: list[str]) -> list[np.ndarray]:
        """A tag for every character of every text."""
        codes = [classes(t) for t in texts]
        sizes = np.array([len(c) for c in codes])
        windows = np.where(sizes > 0, np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1, 0)
        begin, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(texts)), windows)
        place = (np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)) * STRIDE
        data = np.concatenate([*codes, np.zeros(1, np.int64)])
        out = np.zeros(len(data), np.int8)
        edge = (WINDOW - STRIDE) // 2
        for at in range(0, len(owner), BLOCK):
            own, start = owner[at:at + BLOCK], place[at:at + BLOCK]
            where = np.arange(WINDOW)[:, None] + start
            inside = where < sizes[own]
            where = np.where(inside, where + begin[own], len(data) - 1)
            found = self.best_tags(self.emissions(data[where]))
            row = np.arange(WINDOW)[:, None]
            central = inside & ((row >= edge) | (start == 0)) & ((row < WINDOW - edge) | (start + WINDOW >= sizes[own]))
            out[where[central]] = found[central]
        return np.split(out[:-1], np.cumsum(sizes)[:-1])

    def slopes(self, codes: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean negative log-likelihood of the true tags; both arrays are (place, window)."""
        w, keep = self.weights, {}
        scores = self.emissions(codes, keep).transpose(1, 2, 0)
        length, count, follow = len(codes), codes.shape[1], w["next"]

        def total(values: np.ndarray, axis: int) -> np.ndarray:
            top = values.max(axis, keepdims=True)
            return np.log(np.exp(values - top).sum(axis)) + top.squeeze(axis)

        ahead, after = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, length):
            ahead.append(total(ahead[-1][:, :, None] + follow, 1) + scores[t])
            after.append(total(follow + (scores[length - t] + after[-1])[:, None, :], 2))
        ahead, after = np.array(ahead), np.array(after[::-1])
        whole = total(ahead[-1], 1)
        error = np.exp(ahead + after - whole[:, None])
        np.put_along_axis(error, truth[:, :, None], np.take_along_axis(error, truth[:, :, None], 2) - 1, 2)
        pairs = np.exp(ahead[:-1, :, :, None] + follow + (scores + after)[1:, :, None, :] - whole[:, None, None]).sum((0, 1))
        np.add.at(pairs, (truth[:-1].reshape(-1), truth[1:].reshape(-1)), -1)
        error /= count
        halves = [error[::2].reshape(-1, TAGS), error[1::2].reshape(-1, TAGS)]
        out = {"next": pairs / count, "level": error.sum((0, 1)), "out": np.array([keep["states"].T @ half for half in halves])}
        to_states = sum(half @ w["out"][second].T for second, half in enumerate(halves)).reshape(length // 2, count, 2 * STATE)
        for side, way in enumerate(("ahead", "back")):
            again, table = w[f"again_{way}"], np.zeros_like(w[f"in_{way}"])
            out[f"again_{way}"], out[f"in_{way}"] = np.zeros_like(again), table
            carried, to_cell = np.zeros((2, count, STATE), again.dtype)
            for t, state, before, gates, cell, shown in reversed(keep[way]):
                forget, enter, show, value = np.split(gates, 4, 1)
                carried = carried + to_states[t, :, side * STATE:(side + 1) * STATE]
                to_cell = to_cell + carried * show * (np.abs(cell) < 1)
                to_gates = np.concatenate([to_cell * before, to_cell * value, carried * shown, to_cell * enter], 1)
                to_gates *= (gates < 1) & (gates > np.repeat([0, -1], [3 * STATE, STATE]))
                np.add.at(table[0], codes[2 * t], to_gates)
                np.add.at(table[1], codes[2 * t + 1], to_gates)
                out[f"again_{way}"] += state.T @ to_gates
                carried, to_cell = to_gates @ again.T, to_cell * forget
        return out


def respelled(kind: str, text: str, draw: np.random.Generator) -> str:
    """Another way in which people write the same data."""
    if kind == "email":
        at, dot = [(" at ", " dot "), (" [at] ", "."), ("(at)", "."), (" at ", ".")][draw.integers(4)]
        return text.replace("@", at).replace(".", dot)
    if kind == "ip":
        return text.replace(".", "[.]")
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return "./_"[draw.integers(3)].join(digits[at:at + 4] for at in range(0, len(digits), 4))
    area, middle, last = digits[-10:-7], digits[-7:-4], digits[-4:]
    return [f"({area}) {middle}-{last}", f"{area}-{middle}-{last}", f"{area}.{middle}.{last}"][draw.integers(3)]


def examples(texts: list[str], seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Windows with a labelled span at a random place, whole or cut at an edge, as it stands or respelled, and windows without any."""
    draw, codes, truth = np.random.default_rng(seed), [], []

    def add(text: str, spans: list[Span], start: int) -> None:
        tags = np.zeros(len(text) + 2 * WINDOW, np.int64)
        for kind, a, b in spans:
            tags[a:b] = KINDS.index(kind) + 1
        start = max(0, min(start, len(text) - WINDOW))
        part = classes(text[start:start + WINDOW])
        codes.append(np.pad(part, (0, WINDOW - len(part))))
        truth.append(tags[start:start + WINDOW])

    for text in texts:
        spans = list(pattern_spans(text))
        for kind, a, b in spans[:20]:
            left, right = text[max(0, a - WINDOW):a], text[b:b + WINDOW]
            for shown in (text[a:b], respelled(kind, text[a:b], draw)):
                near = left + shown + right
                known = [(k, s, e) for k, s, e in pattern_spans(near) if e <= len(left) or s >= len(left) + len(shown)]
                add(near, [*known, (kind, len(left), len(left) + len(shown))], len(left) - int(draw.integers(4 - len(shown), WINDOW - 4)))
        if text:
            places = [int(draw.integers(0, len(text))), *[m.start() - int(draw.integers(0, WINDOW)) for m in list(re.finditer("[0-9]+", text))[:2]]]
            for place in places:
                add(text, spans, place)
    return np.array(codes, np.int64).reshape(-1, WINDOW), np.array(truth, np.int64).reshape(-1, WINDOW)


def train(texts: list[str], epochs: int = EPOCHS, seed: int = 3) -> Tagger | None:
    """A tagger for the spans in these texts; none if they hold no span to learn from."""
    codes, truth = examples(texts, seed)
    if not truth.any():
        return None
    tagger, draw, step = Tagger(seed), np.random.default_rng(seed), 0
    mean = {n: np.zeros_like(v) for n, v in tagger.weights.items()}
    square = {n: np.zeros_like(v) for n, v in tagger.weights.items()}
    epochs = max(epochs, STEPS * 128 // len(codes))
    for epoch in range(epochs):
        order = draw.permutation(len(codes))
        for at in range(0, len(order), 128):
            step += 1
            for name, slope in tagger.slopes(codes[order[at:at + 128]].T, truth[order[at:at + 128]].T).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                rate = 0.03 * (1 - epoch / epochs) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                tagger.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-6)).astype(np.float32)
    return tagger


def tagged_spans(text: str, tags: np.ndarray) -> Iterator[Span]:
    """Runs of one tag, without white space around them, whose numbers are plausible."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], tags, [0]])))
    for a, b in zip(edges, edges[1:]):
        if tags[a]:
            kind, shown = KINDS[tags[a] - 1], text[a:b]
            start = a + len(shown) - len(shown.lstrip())
            shown = shown.strip()
            if shown and plausible(kind, shown):
                yield kind, int(start), int(start) + len(shown)


def trained_on(docs: DataFrame, sample: int = SAMPLE) -> Tagger | None:
    """A tagger from at most ``sample`` different texts with two digits or an @, chosen by their hash.

    The hashes are chosen first, so that only these texts reach the driver.
    """
    likely = docs.select("text", F.xxhash64("text").alias("hash")).where(F.length("text") <= LONGEST).where(F.col("text").rlike("@|[0-9]{2}"))
    chosen = [row.hash for row in likely.select("hash").distinct().orderBy("hash").limit(sample).collect()]
    if not chosen:
        return None
    texts = likely.where(F.col("hash") <= chosen[-1]).groupBy("hash").agg(F.min("text").alias("text")).orderBy("hash")
    return train([row.text for row in texts.collect()])


def all_spans(tagger: Tagger | None, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
    """For each text the spans of the patterns, and those that only the network finds, by kind and place."""
    out = [(list(pattern_spans(t)), []) for t in texts]
    for text, tags, (base, added) in zip(texts, tagger.tags(texts) if tagger else (), out):
        if tags.any():
            found = [s for s in tagged_spans(text, tags) if not any(s[1] < b and a < s[2] for _, a, b in base)]
            added += sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))
    return out


def add_personal_data(df: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Add ``base_spans`` (of the patterns) and ``added_spans`` (of the network, where no pattern's span lies).

    Spans are (kind, start, end) in code points, by kind and place. NULL and
    empty texts have none; existing columns of these names are replaced.
    """
    unread = broadcast_by_value(df.sparkSession, tagger)
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        mine = unread()

        def make(piece: pa.RecordBatch) -> list[pa.Array]:
            both = zip(*all_spans(mine, texts_of(piece, text)))
            return [pa.array([[dict(zip(("kind", "start", "end"), s)) for s in row] for row in rows], arrow) for rows in both]

        return make

    return add_columns(df, text, [StructField("base_spans", ArrayType(span)), StructField("added_spans", ArrayType(span))], start)


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; of overlapping spans, the first one's."""
    kept, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            kept += [text[done:start], f"<{kind}>"]
        done = max(done, end)
    return "".join([*kept, text[done:]])


def mask_personal_data(df: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """Mask all personal data in the texts. All rows stay, in their old columns; a NULL text stays NULL."""
    unread = broadcast_by_value(df.sparkSession, tagger)

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        mine = unread()

        def make(piece: pa.RecordBatch) -> list[pa.Array]:
            values = piece.column(piece.schema.get_field_index(text)).to_pylist()
            found = all_spans(mine, [v or "" for v in values])
            return [pa.array([v and masked(v, base + added) for v, (base, added) in zip(values, found)], pa.string())]

        return make

    out = add_columns(df, text, [StructField("__masked", StringType())], start)
    return out.withColumn(text, F.col("__masked")).drop("__masked")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data of every document: pattern matches of each kind, their digest, and all spans."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = add_personal_data(docs, trained_on(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    order = F.array(*[F.lit(k) for k in KINDS])
    both = F.array_sort(F.transform(F.concat("base_spans", "added_spans"), lambda s: F.struct(
        F.array_position(order, s["kind"]).alias("rank"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"),
    )))
    return found.select(
        "doc_id", *map(number, KINDS),
        F.sha2(joined("base_spans").cast("binary"), 256).alias("base_sha256"),
        F.array_join(F.transform(both, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",").alias("spans"),
    )


ship_by_value(__name__)
