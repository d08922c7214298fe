"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

Words enter as an embedding of the word, if training has seen it often enough,
beside the mean embedding of its three-character sequences. The network reads
overlapping windows of words in both directions; attention weighs its states,
and the highest window decides the text. Training is by back-propagation in
numpy on the window of each text that scores highest, as one toxic passage
makes a text toxic; every third epoch looks for that window anew.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from strata.functions.shipping import broadcast_by_value, ship_by_value
from strata.llm.columns import add_columns
from strata.llm.decontamination import word_table
from strata.llm.words import Words, mix
from strata.sources.parquet import read_table

#: Words in a window, and from one window to the next.
WINDOW, STRIDE = 48, 36
#: Numbers in a word's and in a character sequence's embedding, and in a state.
WIDTH, STATE = 8, 8
SEQUENCES = 1 << 14
#: Labelled documents to learn from, at most, and the longest of them in characters.
SAMPLE, LONGEST = 3_000, 20_000
EPOCHS = 9
#: Small samples are read more often, for so many steps of training.
STEPS = 240
#: Scores from here on count as toxic.
LIMIT = 0.7
PIECE_BYTES = 1 << 20


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Windows:
    """Texts cut into overlapping windows over a list of their distinct words.

    ``words`` has a row of distinct-word numbers for each window (-1 beyond the
    text), ``text`` the windows' texts; ``hash``, ``sequences`` and ``starts``
    describe the distinct words.
    """

    def __init__(self, texts: pa.Array):
        found = Words(texts, word_table())
        self.hash, first, number = np.unique(found.hash, return_index=True, return_inverse=True)
        start, size = found.start[first], (found.end - found.start)[first]
        self.starts = np.cumsum(size) - size
        at = np.repeat(start - self.starts, size) + np.arange(size.sum())
        data = np.concatenate([found.data, np.zeros(1, np.uint8)]).astype(np.uint64)
        before, after = data[at - 1], data[np.minimum(at + 1, len(data) - 1)]
        before[self.starts] = 0
        after[self.starts + size - 1] = 0
        self.sequences = (mix(before << np.uint64(16) | data[at] << np.uint64(8) | after) % np.uint64(SEQUENCES)).astype(np.int64)
        self.sizes = size
        counts = found.counts()
        windows = np.where(counts > 0, np.maximum(0, -(-(counts - WINDOW) // STRIDE)) + 1, 0)
        self.text = np.repeat(np.arange(len(counts)), windows)
        place = np.arange(len(self.text)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (found.bounds[self.text] + place * STRIDE)[:, None] + np.arange(WINDOW)
        inside = at < found.bounds[self.text + 1][:, None]
        self.words = np.where(inside, number[np.minimum(at, len(number) - 1)], -1) if len(number) else np.zeros((0, WINDOW), np.int64)


    def only(self, chosen: np.ndarray) -> Windows:
        """The chosen windows, over the distinct words that they hold."""
        out = object.__new__(Windows)
        out.text, words = self.text[chosen], self.words[chosen]
        used, number = np.unique(words[words >= 0], return_inverse=True)
        out.words = np.full_like(words, -1)
        out.words[words >= 0] = number
        out.hash, out.sizes = self.hash[used], self.sizes[used]
        out.starts = np.cumsum(out.sizes) - out.sizes
        out.sequences = self.sequences[np.repeat(self.starts[used] - out.starts, out.sizes) + np.arange(out.sizes.sum())]
        return out


class Network:
    """The network's weights, its scores, and its training."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.vocabulary = vocabulary
        weights = {"word": np.zeros((len(vocabulary) + 1, WIDTH)), "sequence": draw.normal(0, 0.1, (SEQUENCES, WIDTH))}
        for way in ("ahead", "back"):
            weights |= {
                f"in_{way}": draw.normal(0, 0.3, (2 * WIDTH, 3 * STATE)), f"bias_{way}": np.zeros(3 * STATE),
                f"gates_{way}": draw.normal(0, 0.3, (STATE, 2 * STATE)), f"new_{way}": draw.normal(0, 0.3, (STATE, STATE)),
            }
        weights |= {"attend": draw.normal(0, 0.3, 2 * STATE), "out": draw.normal(0, 0.3, 2 * STATE), "level": np.full(1, -2.0)}
        self.weights = {name: value.astype(np.float32) for name, value in weights.items()}

    def inputs(self, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
        """Each distinct word's input, and its number in the vocabulary (0: unknown)."""
        w, hashes = self.weights, windows.hash
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), max(0, len(self.vocabulary) - 1))
        known = np.where(self.vocabulary[at] == hashes, at + 1, 0) if len(self.vocabulary) else np.zeros(len(hashes), np.int64)
        letters = np.add.reduceat(w["sequence"][windows.sequences], windows.starts) / windows.sizes[:, None].astype(np.float32)
        return np.concatenate([w["word"][known], letters], 1), known

    def read(self, drive: np.ndarray, live: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """The states of one direction; ``drive`` is (place, window, 3 * STATE)."""
        gates, new = self.weights[f"gates_{way}"], self.weights[f"new_{way}"]
        state, out = np.zeros((drive.shape[1], STATE), np.float32), np.empty((*drive.shape[:2], STATE), np.float32)
        for t in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
            both = sigmoid(drive[t, :, :2 * STATE] + state @ gates)
            hold, reset = both[:, :STATE], both[:, STATE:]
            fresh = np.tanh(drive[t, :, 2 * STATE:] + (reset * state) @ new)
            if keep is not None:
                keep.append((t, state, hold, reset, fresh))
            state = (fresh + hold * (state - fresh)) * live[t]
            out[t] = state
        return out

    def forward(self, inputs: np.ndarray, words: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """The log-odds of each window."""
        w, at = self.weights, words.T
        live = (at >= 0)[:, :, None].astype(np.float32)
        states = []
        for way in ("ahead", "back"):
            drive = (inputs @ w[f"in_{way}"] + w[f"bias_{way}"])[at]
            states.append(self.read(drive, live, way, None if keep is None else keep.setdefault(way, [])))
        states = np.concatenate(states, 2)
        weight = states @ w["attend"] + np.where(live[:, :, 0] > 0, 0, -1e9).astype(np.float32)
        weight = np.exp(weight - weight.max(0))
        weight /= weight.sum(0)
        pooled = np.einsum("tb,tbs->bs", weight, states)
        if keep is not None:
            keep |= {"states": states, "weight": weight, "pooled": pooled, "live": live}
        return pooled @ w["out"] + w["level"][0]

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The score of each text from 0 to 1; a text without words scores as one that attention finds nothing in."""
        windows = Windows(texts)
        best = np.full(len(texts), self.weights["level"][0], np.float32)
        if len(windows.text):
            found = self.forward(self.inputs(windows)[0], windows.words)
            best[np.unique(windows.text)] = -np.inf
            np.maximum.at(best, windows.text, found)
        return sigmoid(best.astype(np.float64))

    def slopes(self, windows: Windows, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log-loss over all windows."""
        w, keep, words = self.weights, {}, windows.words
        inputs, known = self.inputs(windows)
        odds = self.forward(inputs, words, keep)
        error = ((sigmoid(odds) - truth) / len(truth)).astype(np.float32)
        out = {"out": keep["pooled"].T @ error, "level": error.sum(keepdims=True)}
        to_pooled = error[:, None] * w["out"]
        states, weight = keep["states"], keep["weight"]
        inner = np.einsum("bs,tbs->tb", to_pooled, states)
        to_weight = weight * (inner - (weight * inner).sum(0))
        out["attend"] = np.einsum("tb,tbs->s", to_weight, states)
        to_states = weight[:, :, None] * to_pooled + to_weight[:, :, None] * w["attend"]
        to_inputs = np.zeros_like(inputs)
        at = words.T.reshape(-1)
        for side, way in enumerate(("ahead", "back")):
            gates, new, to_drive = w[f"gates_{way}"], w[f"new_{way}"], np.zeros((*words.T.shape, 3 * STATE), np.float32)
            out[f"gates_{way}"], out[f"new_{way}"] = np.zeros_like(gates), np.zeros_like(new)
            carried = np.zeros((len(words), STATE), np.float32)
            for t, state, hold, reset, fresh in reversed(keep[way]):
                carried = (carried + to_states[t, :, side * STATE:(side + 1) * STATE]) * keep["live"][t]
                to_fresh = carried * (1 - hold) * (1 - fresh * fresh)
                to_reset = to_fresh @ new.T
                to_gates = np.concatenate([carried * (state - fresh) * hold * (1 - hold), to_reset * state * reset * (1 - reset)], 1)
                out[f"new_{way}"] += (reset * state).T @ to_fresh
                out[f"gates_{way}"] += state.T @ to_gates
                carried = carried * hold + to_reset * reset + to_gates @ gates.T
                to_drive[t] = np.concatenate([to_gates, to_fresh], 1)
            flat = to_drive.reshape(-1, 3 * STATE)[at >= 0]
            out[f"bias_{way}"] = flat.sum(0)
            by_word = np.zeros((len(inputs), 3 * STATE), np.float32)
            np.add.at(by_word, at[at >= 0], flat)
            out[f"in_{way}"] = inputs.T @ by_word
            to_inputs += by_word @ w[f"in_{way}"].T
        out["word"] = np.zeros_like(w["word"])
        np.add.at(out["word"], known, to_inputs[:, :WIDTH])
        out["word"][0] = 0
        out["sequence"] = np.zeros_like(w["sequence"])
        share = to_inputs[:, WIDTH:] / windows.sizes[:, None]
        np.add.at(out["sequence"], windows.sequences, np.repeat(share, windows.sizes, axis=0))
        return out


def word_leanings(batches: list[tuple[Windows, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of the words in three or more texts, and how much likelier each is in toxic texts, as log-odds."""
    hashes, labels = [np.zeros(0, np.uint64)], [np.zeros(0, np.float32)]
    for windows, truth in batches:
        row, place = np.nonzero(windows.words >= 0)
        pairs = np.unique(windows.text[row] * (len(windows.hash) + 1) + windows.words[row, place])
        hashes.append(windows.hash[pairs % (len(windows.hash) + 1)])
        labels.append(truth[pairs // (len(windows.hash) + 1)])
    vocabulary, number, counts = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
    toxic = np.bincount(number, np.concatenate(labels), minlength=len(vocabulary))
    truth = np.concatenate([truth for _, truth in batches])
    rates = (toxic + 0.5) / (truth.sum() + 1), (counts - toxic + 0.5) / (len(truth) - truth.sum() + 1)
    often = counts >= 3
    return vocabulary[often], np.log(rates[0] / rates[1])[often].astype(np.float32) / 2


def train(texts: list[str], toxic: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """A network for texts and their labels (0 or 1); with only one kind of label, its scores stay near that share."""
    if not len(texts):
        return Network(np.zeros(0, np.uint64), seed)
    groups = [np.arange(at, min(at + 128, len(texts))) for at in range(0, len(texts), 128)]
    batches = [(Windows(pa.array([texts[i] for i in g])), toxic[g].astype(np.float32)) for g in groups]
    vocabulary, leaning = word_leanings(batches)
    network = Network(vocabulary, seed)
    network.weights["word"][1:, 0] = leaning
    mean = {n: np.zeros_like(v) for n, v in network.weights.items()}
    square = {n: np.zeros_like(v) for n, v in network.weights.items()}
    draw, step, highest = np.random.default_rng(seed), 0, {}
    epochs = max(epochs, STEPS // len(batches))
    for epoch in range(epochs):
        for number in draw.permutation(len(batches)):
            windows, truth = batches[number]
            if not len(windows.text):
                continue
            if epoch % 3 == 0:
                inputs = network.inputs(windows)[0]
                if epoch:
                    odds = network.forward(inputs, windows.words)
                else:  # nothing is learned yet: the window with the word that leans most to toxic texts
                    odds = np.append(inputs[:, 0], -np.inf)[windows.words].max(1)
                order = np.lexsort((-odds, windows.text))
                highest[number] = windows.only(order[np.searchsorted(windows.text[order], np.unique(windows.text))])
            step += 1
            for name, slope in network.slopes(highest[number], truth[highest[number].text]).items():
                mean[name] += 0.1 * (slope - mean[name])
                square[name] += 0.01 * (slope * slope - square[name])
                rate = 0.02 * (1 - epoch / epochs) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
                network.weights[name] -= (rate * mean[name] / (np.sqrt(square[name]) + 1e-6)).astype(np.float32)
    return network


def trained_on(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """A network from at most ``sample`` labelled documents, chosen by the hash of their id; longer ones than LONGEST are left out."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id", F.lit(1))).limit(sample)
    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where(F.length("text") <= LONGEST)
    found = known.select("doc_id", "text", "toxic").toPandas().sort_values(["doc_id", "text"])
    return train(found["text"].tolist(), found["toxic"].to_numpy())


def add_toxicity(df: DataFrame, network: Network, text: str = "text", name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 over all windows of each whole text, as column ``name``, which it replaces if it exists.

    NULL and empty texts score as texts without words do. All rows stay, repeated ones too.
    """
    unread = broadcast_by_value(df.sparkSession, network)

    def start() -> Callable[[pa.RecordBatch], list[pa.Array]]:
        mine = unread()
        return lambda piece: [pa.array(mine.scores(piece.column(piece.schema.get_field_index(text))), pa.float64())]

    return add_columns(df, text, [StructField(name, DoubleType())], start, PIECE_BYTES)


def held_out(key: Column) -> Column:
    """The third of all rows, by the checksum of their key, whose labels are never learned."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % 3 == 1


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels of those that are not held out."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    return add_toxicity(docs, trained_on(docs, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= LIMIT).cast("int").alias("predicted"),
    )


ship_by_value(__name__)
