"""Score documents with a gated recurrent language model.

The words of all training documents are counted first. Frequent words form the model's
vocabulary; the distribution over the next word is factored into a class and a word within it:

* ``HEAD`` words: both depend on the recurrent state;
* other words of the vocabulary, by frequency: the state gives the class, counts the word;
* all rarer words, known or not: one class, whose words are looked up in the full counts.

The recurrent state is carried across windows, so a score covers the complete document. Training is
truncated backpropagation through time. Every task trains on its own documents, and the weights
are averaged after each round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.shared import share, shared
from vigil.llm.shingles import WordHashes
from vigil.session import written

END = np.uint64(0)
HEAD, HEAD_CLASSES, COUNT_CLASSES = 2048, 32, 8
STATE, LANES, TRAINING_LANES, WINDOW, STRETCH = 16, 512, 64, 16, 256
PIECE = 2**21


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def _cuts(mass: np.ndarray, parts: int) -> np.ndarray:
    """Starts of at most ``parts`` consecutive groups of about equal mass, and the end."""
    at = np.searchsorted(np.cumsum(mass), np.arange(1, parts) * mass.sum() / parts) + 1
    return np.unique(np.r_[0, at[at < len(mass)], len(mass)])


class RecurrentModel:
    """``words``: hashes of the vocabulary, most frequent first; ``counts``: how often they occur.

    ``rare`` is the sum of count + 1 over all rarer words. Word ids are places in ``words``; the id
    ``len(words)`` stands for every other word.
    """

    def __init__(self, words: np.ndarray, counts: np.ndarray, rare: float):
        self.order = np.argsort(words)
        self.words, self.sorted = words, words[self.order]
        mass = np.append(counts + 1.0, rare + 1.0)
        size, head = len(words), min(HEAD, len(words))
        self.head = _cuts(mass[:head], HEAD_CLASSES)
        tail = head + _cuts(mass[head:size], COUNT_CLASSES) if size > head else np.array([head])
        bounds = np.unique(np.r_[self.head, tail, size, size + 1])
        self.group = np.repeat(np.arange(len(bounds) - 1, dtype=np.int16), np.diff(bounds))
        self.classes = classes = np.add.reduceat(mass, bounds[:-1])
        self.within = np.log(mass / classes[self.group]).astype(np.float32)
        self.within[size] = 0  # a rarer word's share of its class comes from the full counts
        random = np.random.default_rng(3)
        small = lambda *shape: (random.standard_normal(shape) * 0.1).astype(np.float32)
        # What is learned for the state's last part, always 1, is added whatever the state is.
        self.weights = {
            "enter": small(head + len(classes), 3 * STATE), "carry": small(STATE, 3 * STATE),
            "to_class": np.zeros((STATE + 1, len(classes)), np.float32),
            "to_word": np.zeros((head, STATE + 1), np.float32)}
        self.weights["to_class"][-1] = np.log(classes / classes.sum())
        self.weights["to_word"][:, -1] = self.within[:head]
        self.seen = {}

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.sorted, hashes), len(self.sorted) - 1)
        return np.where(self.sorted[place] == hashes, self.order[place], len(self.words)).astype(np.int32)

    def _inputs(self, ids: np.ndarray) -> np.ndarray:
        """Rows of ``enter``: head words have their own, other words that of their class."""
        head = self.head[-1]
        return np.where(ids < head, ids, head + self.group[ids]).astype(np.int16)

    def _steps(self, inputs: np.ndarray, fresh: np.ndarray, state: np.ndarray):
        """States after each step of a window, above a row of ones, and what the backward pass needs.

        Lanes are the last axis throughout, so that each part of the state is contiguous.
        """
        steps, lanes = inputs.shape
        gates = np.ascontiguousarray(self.weights["enter"][inputs].transpose(0, 2, 1))
        carry = np.ascontiguousarray(self.weights["carry"].T)
        before, backs = np.empty((steps, STATE, lanes), np.float32), np.empty_like(gates)
        after = np.ones((STATE + 1, steps, lanes), np.float32)
        starts = fresh.any(axis=1)
        for step in range(steps):
            if starts[step]:
                state = np.where(fresh[step], np.float32(0), state)
            before[step] = state
            back = np.matmul(carry, state, out=backs[step])
            both, idea = gates[step, : 2 * STATE], gates[step, 2 * STATE :]
            both += back[: 2 * STATE]
            np.negative(both, out=both)
            np.exp(both, out=both)
            both += 1
            np.reciprocal(both, out=both)
            idea += both[STATE:] * back[2 * STATE :]
            np.tanh(idea, out=idea)
            state = state - idea
            state *= both[:STATE]
            state += idea
            after[:STATE, step] = state
        return state, after, (before, gates, backs[:, 2 * STATE :])

    def _output(self, states: np.ndarray, ids: np.ndarray, learn: dict | None = None):
        """Log probability of each word after its state; with ``learn``, gradients as well.

        Places with a negative id hold no word: both are 0 there.
        """
        w = self.weights
        # Places in order of the classes of their words, so that head classes come first.
        order = np.argsort(self.group[ids] + (ids < 0) * np.int16(len(self.classes)), kind="stable")
        order = order[: np.count_nonzero(ids >= 0)]
        words = ids[order]
        group, at, states = self.group[words], np.arange(len(words)), states.take(order, axis=1)
        shares = w["to_class"].T @ states
        shares -= shares.max(axis=0)
        found = shares[group, at] + self.within[words]
        np.exp(shares, out=shares)
        total = shares.sum(axis=0)
        found -= np.log(total)
        if learn is not None:
            shares *= -1 / total
            shares[group, at] += 1
            learn["to_class"], learn["to_word"] = states @ shares.T, np.zeros_like(w["to_word"])
            to_state = np.zeros((STATE + 1, len(words) + 1), np.float32)
            np.matmul(w["to_class"], shares, out=to_state[:, :-1])
        bounds = np.searchsorted(group, np.arange(len(self.head)))
        if head := bounds[-1]:
            # Each word has a stretch of ``shares`` with a value for every word of its class.
            words, group, near = words[:head], group[:head], np.ascontiguousarray(states[:, :head].T)
            width = np.diff(self.head)[group]
            ends = np.cumsum(width)
            first, shares = ends - width, np.empty(ends[-1], np.float32)
            parts = [(np.s_[a:b], np.s_[self.head[k] : self.head[k + 1]], shares[first[a] : ends[b - 1]].reshape(b - a, -1))
                     for k, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())) if a < b]
            for own, members, part in parts:
                np.dot(near[own], w["to_word"][members].T, out=part)
            shares -= np.repeat(np.maximum.reduceat(shares, first), width)
            target = first + words - self.head[group]
            found[:head] += shares[target] - self.within[words]
            np.exp(shares, out=shares)
            total = np.add.reduceat(shares, first)
            found[:head] -= np.log(total)
            if learn is not None:
                shares *= np.repeat(-1 / total, width)
                shares[target] += 1
                to_near = np.empty_like(near)
                for own, members, part in parts:
                    np.dot(part.T, near[own], out=learn["to_word"][members])
                    np.dot(part, w["to_word"][members], out=to_near[own])
                to_state[:, :head] += to_near.T
        place = np.full(len(ids), len(order))
        place[order] = at
        result = np.append(found, np.float32(0))[place]
        return result if learn is None else (result, to_state[:STATE].take(place, axis=1))

    def _lanes(self, texts: list[np.ndarray], most: int):
        """Pack documents into lanes of like length, longest lane first: ids, document, fresh."""
        lengths = np.array([len(x) for x in texts])
        # More lanes than this would only run beside the longest document for a while.
        lanes = [[] for _ in range(min(most, max(1, int(lengths.sum() / lengths.max()))))]
        filled = np.zeros(len(lanes), np.int64)
        for i in np.argsort(-lengths, kind="stable"):
            lane = int(filled.argmin())
            lanes[lane].append(i)
            filled[lane] += lengths[i]
        order = np.argsort(-filled, kind="stable")
        ids = np.full((filled.max(), len(lanes)), -1, np.int32)
        document, fresh = ids.copy(), np.zeros(ids.shape, bool)
        for column, lane in enumerate(order):
            ids[: filled[lane], column] = np.concatenate([texts[i] for i in lanes[lane]])
            document[: filled[lane], column] = np.repeat(lanes[lane], lengths[lanes[lane]])
            fresh[np.cumsum(np.r_[0, lengths[lanes[lane]][:-1]]), column] = True
        return ids, document, fresh

    def _windows(self, texts: list[np.ndarray], steps: int, lanes: int):
        """Windows over the lanes that are still running, with the inputs for each step."""
        ids, document, fresh = self._lanes(texts, lanes)
        start = self.ids(np.array([END]))[0]
        before = np.full_like(ids[:1], start)
        for at in range(0, len(ids), steps):
            running = int((ids[at] >= 0).sum())
            part = np.s_[at : at + steps, :running]
            previous = np.vstack([before[:, :running], ids[part][:-1]])
            inputs = self._inputs(np.where(fresh[part] | (previous < 0), start, previous))
            yield ids[part], document[part], fresh[part], inputs
            before = ids[at + steps - 1 : at + steps]

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log probability of each document, given as word ids."""
        total, state = np.zeros(len(texts)), np.zeros((STATE, LANES), np.float32)
        for ids, document, fresh, inputs in self._windows(texts, WINDOW, LANES):
            state, after, _ = self._steps(inputs, fresh, state[:, : ids.shape[1]])
            found = self._output(after.reshape(STATE + 1, -1), ids.ravel())
            total += np.bincount(np.maximum(document, 0).ravel(), found, len(texts))
        return total

    def train(self, texts: list[np.ndarray], rate: float) -> None:
        """One pass over the documents, with an AdaGrad step for each window.

        Long documents are cut into stretches, so that all lanes run to the end. Later calls go on
        with the sums of squared gradients of earlier ones.
        """
        texts = [x[i : i + STRETCH] for x in texts for i in range(0, len(x), STRETCH)]
        w, state = self.weights, np.zeros((STATE, TRAINING_LANES), np.float32)
        self.seen = self.seen or {name: np.full_like(value, 1e-4) for name, value in w.items()}
        for ids, _, fresh, inputs in self._windows(texts, WINDOW, TRAINING_LANES):
            state, after, kept = self._steps(inputs, fresh, state[:, : ids.shape[1]])
            learn = {}
            _, to_after = self._output(after.reshape(STATE + 1, -1), ids.ravel(), learn)
            learn["carry"], to_enter = self._back(to_after.reshape(STATE, *ids.shape), fresh, *kept)
            # Only rows of words that were read have a gradient.
            order = np.argsort(inputs, axis=None, kind="stable")
            read = inputs.ravel()[order]
            first = np.flatnonzero(np.append(True, read[1:] != read[:-1]))
            self._learn("enter", np.add.reduceat(to_enter[order], first), rate, read[first])
            for name, gradient in learn.items():
                self._learn(name, gradient, rate)

    def _learn(self, name: str, gradient: np.ndarray, rate: float, rows=np.s_[:]) -> None:
        gradient /= TRAINING_LANES * WINDOW
        seen = self.seen[name][rows] + gradient**2
        self.seen[name][rows] = seen
        gradient *= rate
        gradient /= np.sqrt(seen)
        self.weights[name][rows] += gradient

    def _back(self, to_after, fresh, before, gates, back):
        """Gradients of ``carry`` and of the row of ``enter`` that each step of each lane read."""
        update, reset, idea = np.split(gates, 3, axis=1)
        slopes = np.empty_like(gates)  # of what enters each gate, for a unit of the state after it
        slopes[:, :STATE] = (before - idea) * update * (1 - update)
        to_idea = (1 - update) * (1 - idea**2)
        slopes[:, 2 * STATE :] = to_idea * reset
        slopes[:, STATE : 2 * STATE] = slopes[:, 2 * STATE :] * back * (1 - reset)
        slopes = slopes.reshape(len(gates), 3, STATE, -1)
        later, starts = np.zeros_like(before[0]), fresh.any(axis=1)
        for step in range(len(gates) - 1, -1, -1):
            later += to_after[:, step]
            slopes[step] *= later
            to_idea[step] *= later
            later *= update[step]
            later += self.weights["carry"] @ slopes[step].reshape(3 * STATE, -1)
            if starts[step]:
                later[:, fresh[step]] = 0
        slopes = slopes.reshape(gates.shape)
        carry = (before @ slopes.transpose(0, 2, 1)).sum(axis=0)
        slopes[:, 2 * STATE :] = to_idea
        return carry, slopes.transpose(0, 2, 1).reshape(-1, 3 * STATE)


def _pieces(batches: Iterable[pd.DataFrame], most: int = PIECE) -> Iterator[tuple[pd.DataFrame, list[np.ndarray]]]:
    """Consecutive rows with the hashes of their words, about ``most`` words at a time to bound the memory."""
    hashes = WordHashes(200_000)
    for batch in batches:
        start, found, size = 0, [], 0
        for end, text in enumerate(batch["text"], 1):
            found.append(np.append(hashes.of(text), END))
            size += len(found[-1])
            if size >= most or end == len(batch):
                yield batch.iloc[start:end], found
                start, found, size = end, [], 0


def _distinct(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``words`` and how often each occurs; sorts ``words`` in place."""
    words.sort()
    first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[: len(words)])
    return words[first], np.diff(first, append=len(words))


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for _, found in _pieces(batches):
        words, counts = _distinct(np.concatenate(found))
        yield pd.DataFrame({"word": words.view(np.int64), "n": counts})


def _train(model, rate: float):
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, words = None, 0
        for batch in batches:
            if own is None:
                own = RecurrentModel.__new__(RecurrentModel)
                own.__dict__ = shared(model).__dict__ | {
                    "weights": {k: v.copy() for k, v in shared(model).weights.items()}}
            own.seen = {}  # each batch starts with large steps again, its parts go on with them
            for _, found in _pieces([batch]):
                own.train([own.ids(x) for x in found], rate)
                words += sum(map(len, found))
        if own is not None:
            flat = np.concatenate([x.ravel() for x in own.weights.values()]) * np.float32(words)
            yield pd.DataFrame({"words": [words], "weights": [flat.tobytes()]})
    return train


def _sum(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    words, total = 0, 0.0
    for batch in batches:
        for n, weights in zip(batch["words"], batch["weights"]):
            words, total = words + n, total + np.frombuffer(weights, np.float32).astype(np.float64)
    if words:
        yield pd.DataFrame({"words": [words], "weights": [total.astype(np.float32).tobytes()]})


def train_model(docs: DataFrame, counts: DataFrame, vocabulary: int = 2**18, rounds: int = 2,
                rate: float = 0.2) -> tuple[RecurrentModel, dict]:
    """The model, and ``words`` (all training words) and ``distinct`` (how many differ).

    ``counts`` holds ``word`` and ``n`` over all training documents. The weights are fitted to
    every document once. A hash of id and text deals them over the rounds, copies of a text too.
    """
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("words"), F.count("*").alias("distinct")).first()
    top = counts.where("word <> 0").orderBy(F.desc("n"), "word").limit(vocabulary).toPandas()
    ends = counts.where("word = 0").first()
    words = np.append(top["word"].to_numpy(np.int64).view(np.uint64), END)
    n = np.append(top["n"].to_numpy(np.float64), ends["n"] if ends else 0)
    order = np.argsort(-n, kind="stable")
    words, n = words[order], n[order]
    rare = total["words"] - n.sum() + max(0, total["distinct"] - len(words))
    model = RecurrentModel(words, n, float(rare))
    part = F.pmod(F.xxhash64("doc_id", "text"), F.lit(rounds))
    for i in range(rounds):
        sums = (docs.where(part == i).select("text")
                .mapInPandas(_train(share(docs.sparkSession, model), rate), "words bigint, weights binary")
                .repartition(4).mapInPandas(_sum, "words bigint, weights binary").collect())
        if sums:
            flat = sum(np.frombuffer(x["weights"], np.float32) for x in sums) / sum(x["words"] for x in sums)
            at = 0
            for name, value in model.weights.items():
                model.weights[name] = flat[at : at + value.size].reshape(value.shape).astype(np.float32)
                at += value.size
    return model, total.asDict() | {"counts": dict(zip(words.tolist(), n.tolist())), "rare": rare}


def _score(model, counts: np.ndarray):
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tool = shared(model)
        logs = np.append(np.log10(counts + 1), 0)
        known = np.append(counts > 0, False)
        for part, words in _pieces(batches):
            ids = [tool.ids(x) for x in words]
            rare = [_distinct(x[i == len(counts)]) for x, i in zip(words, ids)]
            yield pd.DataFrame({
                "doc_id": part["doc_id"].to_numpy(), "n_tokens": [len(x) for x in ids],
                "n_known": [int(known[i].sum()) for i in ids], "logs": [logs[i].sum() for i in ids],
                "score": tool.score(ids) / np.log(10), "rare": [x.view(np.int64) for x, _ in rare],
                "times": [n for _, n in rare]})
    return score


def score_documents(docs: DataFrame, held_out) -> DataFrame:
    """``doc_id``, ``held_out``, token counts, ``base_score`` and ``score`` of every document.

    ``held_out`` is a Column over ``docs``: true for documents that the model must not learn from. Both
    scores are log10 probabilities of all words and an end mark; the base score uses word counts
    alone, with one added to each. A missing text counts as empty and has only its end mark.
    ``doc_id`` may be missing or repeat: rows are scored one by one.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text",
                       F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("NOT held_out")
    counts = written(training.select("text").mapInPandas(_count, "word bigint, n bigint")
                     .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    model, total = train_model(training, counts)
    n = np.array(list(total["counts"].values()))
    scored = written(docs.mapInPandas(_score(share(docs.sparkSession, model), n), (
        "doc_id bigint, n_tokens bigint, n_known bigint, logs double, score double, "
        "rare array<bigint>, times array<bigint>")).withColumn("row", F.monotonically_increasing_id()),
        "language-model-scores")
    rare = (scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("x"))
            .select("row", F.col("x.rare").alias("word"), F.col("x.times").alias("times"))
            .join(counts, "word").groupBy("row")
            .agg(F.sum("times").alias("rare_known"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_logs")))
    unseen = F.aggregate("times", F.lit(0).cast("bigint"), lambda a, b: a + b)
    extra = F.coalesce("rare_logs", F.lit(0.0))
    whole = float(np.log10(total["words"] + total["distinct"] + 1))
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total["words"]).cast("bigint").alias("train_tokens"),
        (F.col("logs") + extra - F.col("n_tokens") * whole).alias("base_score"),
        (F.col("score") + extra - unseen * float(np.log10(total["rare"] + 1))).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all ``documents``; one in seven, by a checksum of the id, is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = score_documents(docs, held_out)
    return scores.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens",
                         "n_known", "train_tokens", "base_score", "score")
