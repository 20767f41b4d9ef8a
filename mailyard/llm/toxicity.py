"""Toxicity scores from a small recurrent network trained in numpy.

A text is read in overlapping windows of words. Each word enters as its own
vector, if it is in the vocabulary, and as the mean of its character trigrams'
vectors. A gated recurrent network reads a window in both directions,
attention pools its states, and the document's score is that of its most toxic
window. Training fits on the driver, from a bounded sample of labelled rows;
scoring runs in the tasks over every window of every text.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyard.llm import corpus

WINDOW, STRIDE = 32, 16
UNITS, WORD_SIZE, TRIGRAM_SIZE, TRIGRAMS = 8, 8, 4, 4096
# Runs without blanks that are longer than LONGEST are read in pieces of up to PIECE characters.
LONGEST, PIECE = 24, 16
# Marks next to two letters or digits part words; those between single letters may spell one.
PARTING = re.compile(r"(?<=[^\W_]{2})(?:[^\w\u0300-\u1fff]|_)+|(?:[^\w\u0300-\u1fff]|_)+(?=[^\W_]{2})")
LETTERS = re.compile(r"[^\W\d_]+")
PADDING, HALF = "", np.float32(0.5)
# Documents are toxic from this score on.
TOXIC = 0.7
# Words whose inputs a Python worker remembers, about 100 MB, and windows scored at a time.
MOST_WORDS, BLOCK = 400_000, 4096


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def plain_word(word: str) -> str:
    """The word's letters in lower case, so marks and case don't hide it."""
    return word.lower() if word.isalpha() else "".join(LETTERS.findall(word.lower()))


def split_words(text: str) -> list[str]:
    """The text's words; very long ones, as in writing without blanks, in pieces."""
    words = text.split()
    if max(map(len, words), default=0) <= LONGEST:
        return words
    pieces = []
    for word in words:
        parts = [word] if len(word) <= LONGEST else [p[at : at + PIECE] for p in PARTING.split(word) for at in range(0, len(p), PIECE)]
        pieces += parts or [word]
    return pieces


def trigram_numbers(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of all words' character trigrams, with the words' ends marked, and the word each is in."""
    framed = [f"<{w}>".encode() for w in words]
    octets = np.frombuffer(b"".join(framed), np.uint8).astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(f) for f in framed])
    inside = word[:-2] == word[2:]
    mixed = (octets[:-2] * 31 + octets[1:-1]) * 37 + octets[2:]
    return 1 + mixed[inside] % (TRIGRAMS - 1), word[2:][inside]


def sums_by_number(numbers: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """Row k of the result is the sum of the rows with number k."""
    return np.stack([np.bincount(numbers, column, size) for column in rows.T], 1).astype(np.float32)


def window_starts(n_words: int) -> range:
    """Starts of the windows that together cover all words; one for an empty text."""
    return range(0, max(1, n_words - WINDOW + STRIDE), STRIDE)


class Network:
    """The network's weights, its vocabulary and its gradients."""

    def __init__(self, words: list[str], seed: int = 7):
        draw = np.random.default_rng(seed)
        self.words = {w: i + 1 for i, w in enumerate(words)}  # 0: any other word
        inputs = WORD_SIZE + TRIGRAM_SIZE
        self.weights = {
            "word": draw.normal(0, 0.1, (len(words) + 1, WORD_SIZE)),
            "trigram": draw.normal(0, 0.1, (TRIGRAMS, TRIGRAM_SIZE)),
            "attend": draw.normal(0, 0.1, 2 * UNITS),
            "out": draw.normal(0, 0.3, 2 * UNITS),
            "bias": np.zeros(1),
        }
        for way in ("ahead", "back"):
            self.weights[f"{way}_in"] = draw.normal(0, inputs**-0.5, (inputs, 3 * UNITS))
            self.weights[f"{way}_state"] = draw.normal(0, UNITS**-0.5, (UNITS, 3 * UNITS))
            self.weights[f"{way}_bias"] = np.zeros(3 * UNITS)
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    def word_inputs(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]:
        """Input vectors of words, with their vocabulary numbers and trigrams."""
        numbers = np.array([self.words.get(w, 0) for w in words], np.int64)
        trigrams, places = trigram_numbers(words)
        sums = sums_by_number(places, self.weights["trigram"][trigrams], len(words))
        mean = sums / np.maximum(np.bincount(places, minlength=len(words)), 1)[:, None]
        known = self.weights["word"][numbers] * (numbers > 0)[:, None]
        return np.concatenate([known, mean], 1).astype(np.float32), numbers, (trigrams, places)

    def projected(self, inputs: np.ndarray, way: str) -> np.ndarray:
        return inputs @ self.weights[f"{way}_in"] + self.weights[f"{way}_bias"]

    def read(self, projected: np.ndarray, windows: np.ndarray, way: str, training: bool = False) -> tuple[np.ndarray, list]:
        """States after each word of each window, and what training needs of every step."""
        recurrent, u = self.weights[f"{way}_state"], UNITS
        state = np.zeros((len(windows), u), np.float32)
        states, steps = np.empty((WINDOW, len(windows), u), np.float32), []
        for t in range(WINDOW) if way == "ahead" else range(WINDOW - 1, -1, -1):
            given, inner = projected[windows[:, t]], state @ recurrent
            # The logistic function as a hyperbolic tangent, which can't overflow.
            gates = np.tanh((given[:, : 2 * u] + inner[:, : 2 * u]) * HALF) * HALF + HALF
            keep, reset = gates[:, :u], gates[:, u:]
            new = np.tanh(given[:, 2 * u :] + reset * inner[:, 2 * u :])
            if training:
                steps.append((t, state, keep, reset, new, inner[:, 2 * u :]))
            state = new + keep * (state - new)
            states[t] = state
        return states, steps

    def pool(self, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Attention over the filled places: shares, pooled states and the windows' scores."""
        strength = np.where(filled.T, states @ self.weights["attend"], -1e9)
        strength[0] = np.where(filled[:, 0], strength[0], 0)
        shares = np.exp(strength - strength.max(0))
        shares /= shares.sum(0)
        pooled = (shares[:, :, None] * states).sum(0)
        return shares, pooled, sigmoid(pooled @ self.weights["out"] + self.weights["bias"][0])

    def score(self, ahead: np.ndarray, back: np.ndarray, windows: np.ndarray) -> np.ndarray:
        """Scores of windows of word numbers, given both directions' projected inputs; number 0 is padding."""
        scores = []
        for at in range(0, len(windows), BLOCK):
            block = windows[at : at + BLOCK]
            states = np.concatenate([self.read(ahead, block, "ahead")[0], self.read(back, block, "back")[0]], 2)
            scores.append(self.pool(states, block > 0)[2])
        return np.concatenate(scores)

    def gradients(self, words: list[str], windows: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss, by back-propagation through time."""
        u, weights = UNITS, self.weights
        inputs, numbers, (trigrams, places) = self.word_inputs(words)
        ways = {way: self.read(self.projected(inputs, way), windows, way, training=True) for way in ("ahead", "back")}
        states = np.concatenate([ways["ahead"][0], ways["back"][0]], 2)
        shares, pooled, scores = self.pool(states, windows > 0)
        error = ((scores - labels) / len(labels)).astype(np.float32)
        found = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
        to_pooled = error[:, None] * weights["out"]
        to_shares = (states * to_pooled).sum(2)
        to_strength = shares * (to_shares - (shares * to_shares).sum(0))
        found["attend"] = np.einsum("tw,twu->u", to_strength, states)
        to_states = shares[:, :, None] * to_pooled + to_strength[:, :, None] * weights["attend"]
        to_inputs = np.zeros_like(inputs)
        for way, part in (("ahead", slice(0, u)), ("back", slice(u, 2 * u))):
            recurrent = weights[f"{way}_state"]
            to_recurrent, later = np.zeros_like(recurrent), np.zeros((len(windows), u), np.float32)
            to_given = np.empty((WINDOW, len(windows), 3 * u), np.float32)
            for t, before, keep, reset, new, inner in reversed(ways[way][1]):
                here = to_states[t, :, part] + later
                to_new = here * (1 - keep) * (1 - new * new)
                to_keep = here * (before - new) * keep * (1 - keep)
                to_reset = to_new * inner * reset * (1 - reset)
                to_inner = np.concatenate([to_keep, to_reset, to_new * reset], 1)
                to_given[t] = np.concatenate([to_keep, to_reset, to_new], 1)
                to_recurrent += before.T @ to_inner
                later = here * keep + to_inner @ recurrent.T
            to_projected = sums_by_number(windows.T.ravel(), to_given.reshape(-1, 3 * u), len(inputs))
            found[f"{way}_state"], found[f"{way}_bias"] = to_recurrent, to_projected.sum(0)
            found[f"{way}_in"] = inputs.T @ to_projected
            to_inputs += to_projected @ weights[f"{way}_in"].T
        found["word"] = sums_by_number(numbers, to_inputs[:, :WORD_SIZE] * (numbers > 0)[:, None], len(weights["word"]))
        each = to_inputs[:, WORD_SIZE:] / np.maximum(np.bincount(places, minlength=len(words)), 1)[:, None]
        found["trigram"] = sums_by_number(trigrams, each[places], TRIGRAMS)
        return found


def numbered_windows(texts: list[str]) -> tuple[list[str], np.ndarray]:
    """Distinct words (the first is padding) and windows of their numbers."""
    numbers: dict[str, int] = defaultdict(lambda: len(numbers), {PADDING: 0})
    rows = np.zeros((len(texts), WINDOW), np.int64)
    for row, text in zip(rows, texts):
        words = [numbers[w + " "] for w in text.split(" ") if text]  # the blank keeps a word without letters apart from padding
        row[: len(words)] = words
    return [w.rstrip() for w in numbers], rows


def train_network(sample: pd.DataFrame, rounds: int = 2, epochs: int = 3, steps: int = 80, batch: int = 256, seed: int = 7) -> Network | None:
    """Fit a network to windows (document, window, label); None unless both labels occur.

    A label says that some window is toxic, not which. Each round takes every
    document's highest window as its example, and for clean ones another one
    too; it runs for ``epochs`` epochs, or more until it has made ``steps``
    steps. The vocabulary's first input starts at each word's log odds.
    """
    if sample["label"].nunique() < 2:
        return None
    sample = sample.sort_values(["document", "window"], kind="stable").reset_index(drop=True)
    by_document = sample.groupby("document")
    labels = by_document["label"].first()
    counts = {1: Counter(), 0: Counter()}
    for document, windows in by_document["window"]:
        counts[labels[document]].update({w for text in windows for w in text.split(" ") if w})
    toxic, clean = int(labels.sum()), int((1 - labels).sum())
    # Rarer words may sit in toxic documents only by chance.
    least = max(3, toxic // 80)
    words = sorted(w for w in counts[0] | counts[1] if counts[0][w] + counts[1][w] >= least)
    network, draw = Network(words, seed), np.random.default_rng(seed)
    odds = [np.log((counts[1][w] + 0.5) / (toxic + 1)) - np.log((counts[0][w] + 0.5) / (clean + 1)) for w in words]
    network.weights["word"][1:, 0] = np.clip(odds, -4, 4) / 2

    distinct, windows = numbered_windows(list(sample["window"]))
    targets, groups = sample["label"].to_numpy(np.float32), sample["document"].to_numpy()
    scores = np.array([sum(network.weights["word"][network.words.get(w, 0), 0] for w in text.split(" ")) for text in sample["window"]])
    momentum = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    made = 0
    for _ in range(rounds):
        highest = pd.Series(scores).groupby(groups).idxmax().to_numpy()
        others = pd.Series(draw.random(len(groups)))[targets == 0].groupby(groups[targets == 0]).idxmax().to_numpy()
        chosen = np.concatenate([highest, others])
        for _ in range(max(epochs, -(-steps * batch // len(chosen)))):
            draw.shuffle(chosen)
            for at in range(0, len(chosen), batch):
                rows = chosen[at : at + batch]
                used, renumbered = np.unique(np.append(windows[rows].ravel(), 0), return_inverse=True)
                found = network.gradients([distinct[i] for i in used], renumbered[:-1].reshape(-1, WINDOW), targets[rows])
                made += 1
                for name, gradient in found.items():  # Adam
                    mean, square = momentum[name]
                    mean += 0.1 * (gradient - mean)
                    square += 0.01 * (gradient * gradient - square)
                    rate = 0.02 * np.sqrt(1 - 0.99**made) / (1 - 0.9**made)
                    network.weights[name] -= (rate * mean / (np.sqrt(square) + 1e-7)).astype(np.float32)
        inputs = network.word_inputs(distinct)[0]
        scores = network.score(network.projected(inputs, "ahead"), network.projected(inputs, "back"), windows)
    return network


class Scorer(dict):
    """Scores texts; maps each word met to its number in tables of projected inputs."""

    def __init__(self, network: Network):
        self.network = network
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = [PADDING]
        self.filled = 0
        self.tables = {way: np.empty((0, 3 * UNITS), np.float32) for way in ("ahead", "back")}

    def __missing__(self, word: str) -> int:
        self[word] = number = self.filled + len(self.new)
        self.new.append(plain_word(word))
        return number

    def score(self, texts: pd.Series) -> np.ndarray:
        if len(self) > MOST_WORDS:
            self.reset()
        windows, counts = [], []
        for text in texts:
            numbers = [self[w] for w in split_words(text)]
            starts = np.array(window_starts(len(numbers)))
            padded = np.zeros(starts[-1] + WINDOW, np.int64)
            padded[: len(numbers)] = numbers
            windows.append(padded[starts[:, None] + np.arange(WINDOW)])
            counts.append(len(starts))
        if self.new:
            inputs = self.network.word_inputs(self.new)[0]
            for way, table in self.tables.items():
                self.tables[way] = np.concatenate([table, self.network.projected(inputs, way)])
            self.filled, self.new = self.filled + len(self.new), []
        scores = self.network.score(self.tables["ahead"], self.tables["back"], np.concatenate(windows))
        return np.maximum.reduceat(scores, np.cumsum([0, *counts[:-1]]))


def sample_windows(docs: DataFrame, labelled: DataFrame, most_rows: int) -> pd.DataFrame:
    """All windows of a bounded sample of labelled documents, for training: up to ``most_rows`` rows of each label."""
    chosen = [corpus.sampled(labelled.where(F.col("label") == k), most_rows) for k in (0, 1)]
    # At most 2 * most_rows ids and labels.
    texts = docs.select("doc_id", corpus.whole_text().alias("text")).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for document, text, label in zip(batch["doc_id"], batch["text"], batch["label"]):
                words = split_words(text)
                for at in window_starts(len(words)):
                    rows.append((document, " ".join(plain_word(w) for w in words[at : at + WINDOW]), label))
            yield pd.DataFrame(rows, columns=["document", "window", "label"])

    return texts.mapInPandas(cut, "document long, window string, label int").toPandas()


def text_scores(docs: DataFrame, labelled: DataFrame, most_rows: int = 2000) -> Column:
    """Scores (0 to 1) of the whole texts of ``docs``, by a network trained on ``labelled`` (doc_id, label 0 or 1).

    Missing and empty texts are one window of padding. If the labels don't hold both values, nothing
    can be learnt: every score is 0, or 1 if all labels are 1. Rows with a
    missing label or doc_id aren't learnt from; other columns are ignored.
    """
    known = labelled.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col("label").cast("int").alias("label"))
    sample = sample_windows(docs, known, most_rows)
    network = train_network(sample)
    if network is None:
        return F.lit(float(len(sample) and sample["label"].min()))

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = Scorer(network)
        for batch in texts:
            parts = [scorer.score(batch[at : at + 500]) for at in range(0, len(batch), 500)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype="float64")

    return score(corpus.whole_text())


def score_documents(docs: DataFrame, labelled: DataFrame, **options) -> DataFrame:
    """doc_id and score of every row."""
    return docs.select("doc_id", text_scores(docs, labelled, **options).alias("score"))


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by the checksum of their id, is kept from training."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def learnt_labels(labels: DataFrame) -> DataFrame:
    return labels.where(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of TOXIC on) of every document."""
    return score_documents(docs, learnt_labels(labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those predicted to be toxic."""
    return docs.where(text_scores(docs, learnt_labels(labels)) < TOXIC)


def run_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    return toxicity_scores(corpus.read_documents(spark, base_dir), corpus.read_labels(spark, base_dir))
