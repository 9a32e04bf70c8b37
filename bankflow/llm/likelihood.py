"""Document scores from a network that predicts every word from the words on both sides.

A word is written as digits, the first bits of its hash.  There are as many digits as it
takes to give every distinct word of the corpus a number of its own, so the classes
follow the vocabulary.  The network predicts the first two digits from the neighbouring
words.  The rest follow from how often the corpus continues the earlier digits so.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankflow.llm.arrow_text import map_texts, slices, text_bytes, word_hashes

DIGIT_BITS, WIDTH, WINDOW = 6, 24, 2
BASE = 1 << DIGIT_BITS
#: Rows of the table of neighbouring words; one more stands for what lies before and after a text.
EDGE = BASE**2
#: Rows of each table of earlier digits: a prime, so that all digits decide the row.
PREFIXES = 4093
_AROUND = [k for k in range(2 * WINDOW + 1) if k != WINDOW]
_SHAPES = {
    "words": (EDGE + 1, WIDTH), "places": (len(_AROUND), WIDTH), "bias": (WIDTH,),
    "digit": (BASE, WIDTH), "out": (2, WIDTH, BASE), "out_bias": (2, BASE),
}


def new_network() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(17)
    net = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in _SHAPES.items()}
    net["places"] += 1
    return net


def pack(net: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([net[name].ravel() for name in _SHAPES])


def unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    ends = np.cumsum([int(np.prod(s)) for s in _SHAPES.values()])
    return {name: part.reshape(shape).astype(np.float32) for (name, shape), part in zip(_SHAPES.items(), np.split(flat, ends[:-1]))}


@dataclass
class Model:
    """The network, and the log-probabilities of each later digit after the earlier ones."""

    net: dict[str, np.ndarray]
    later: np.ndarray  # digits - 2, PREFIXES, BASE

    @property
    def digits(self) -> int:
        return len(self.later) + 2


def later_digits(codes: np.ndarray, digits: int) -> Iterator[np.ndarray]:
    """For each digit from the third, where it stands in the flat table of later digits."""
    for d in range(2, digits):
        upto = codes >> (DIGIT_BITS * (digits - 1 - d))
        yield ((d - 2) * PREFIXES + (upto >> DIGIT_BITS) % PREFIXES) * BASE + (upto & (BASE - 1))


@dataclass
class Line:
    """Texts laid out in one line with WINDOW edges before, between and after them."""

    rows: np.ndarray  # each place's row in the table of neighbouring words
    codes: np.ndarray  # each place's word as a number of ``digits`` digits
    places: np.ndarray  # where the words are
    first: np.ndarray  # index of each text's first word, with the number of words at the end

    @classmethod
    def of(cls, column: pa.Array, digits: int) -> Line:
        words, first = word_hashes(*text_bytes(column))
        places = np.arange(len(words)) + WINDOW * (1 + np.repeat(np.arange(len(column)), np.diff(first)))
        rows = np.full(len(words) + WINDOW * (len(column) + 1), EDGE, np.int16)
        codes = np.zeros(len(rows), np.int64)
        rows[places] = words >> np.uint64(52)
        codes[places] = words >> np.uint64(64 - DIGIT_BITS * digits)
        return cls(rows, codes, places, first)

    def batches(self, size: int) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Where each batch lies in the line, its rows with WINDOW more on both sides, and its codes."""
        for at in range(WINDOW, len(self.rows) - WINDOW, size):
            end = min(at + size, len(self.rows) - WINDOW)
            yield slice(at, end), self.rows[at - WINDOW : end + WINDOW], self.codes[at:end]


def _hidden(net: dict[str, np.ndarray], rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the rows, and the hidden layer of every place but the outer ones."""
    vectors, n = net["words"].take(rows, axis=0), len(rows) - 2 * WINDOW
    total = np.tile(net["bias"], (n, 1))
    for k, weight in zip(_AROUND, net["places"]):
        total += vectors[k : k + n] * weight
    return vectors, np.tanh(total)


def _predictions(net: dict[str, np.ndarray], hidden: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """For both digits: the layer that predicts it, the true digits, the chances of all digits and their sum, and the log-probability of the true ones."""
    at, first = np.arange(len(pairs)), pairs >> DIGIT_BITS
    for d, truth in enumerate((first, pairs & (BASE - 1))):
        knowing = hidden + net["digit"].take(first, axis=0) if d else hidden
        logits = knowing @ net["out"][d]
        logits += net["out_bias"][d] - logits.max(initial=0)
        true = logits[at, truth]
        chances = np.exp(logits, out=logits)
        total = np.maximum(chances @ np.ones(BASE, np.float32), np.finfo(np.float32).tiny)
        yield knowing, truth, chances, total, true - np.log(total)


def log_probabilities(model: Model, rows: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """log P(word | words on both sides) for every code; ``rows`` has WINDOW more places on both sides."""
    _, hidden = _hidden(model.net, rows)
    pairs = codes >> (DIGIT_BITS * (model.digits - 2))
    later = model.later.ravel()
    return sum(logs for *_, logs in _predictions(model.net, hidden, pairs)) + sum(later[at] for at in later_digits(codes, model.digits))


def _move(table: np.ndarray, at: np.ndarray, gradient: np.ndarray, rate: float) -> None:
    """Move each row by the sum of its gradients over the root of its uses, so that rare words learn as well."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(at[order]) != 0))
    uses = np.diff(np.append(starts, len(at)))[:, None]
    table[at[order[starts]]] -= np.add.reduceat(gradient.take(order, axis=0), starts, axis=0) * (rate / np.sqrt(uses * len(at))).astype(np.float32)


def train_step(net: dict[str, np.ndarray], rows: np.ndarray, pairs: np.ndarray, rate: float) -> None:
    """One step of gradient descent on the mean negative log-probability of the first two digits."""
    n, at = len(pairs), np.arange(len(pairs))
    vectors, hidden = _hidden(net, rows)
    is_word = (rows[WINDOW : WINDOW + n] != EDGE).astype(np.float32)[:, None]
    steps, d_hidden = [], np.zeros_like(hidden)
    for d, (knowing, truth, wrong, total, _) in enumerate(_predictions(net, hidden, pairs)):
        wrong *= is_word / total[:, None]
        wrong[at, truth] -= is_word[:, 0]
        d_knowing = wrong @ net["out"][d].T
        d_hidden += d_knowing
        steps.append((knowing.T @ wrong / n, np.ones(n, np.float32) @ wrong / n))
    _move(net["digit"], (pairs >> DIGIT_BITS).astype(np.int16), d_knowing, rate)
    for d, (out, bias) in enumerate(steps):
        net["out"][d] -= rate * out
        net["out_bias"][d] -= rate * bias
    d_hidden *= 1 - hidden**2
    d_vectors = np.zeros_like(vectors)
    for i, k in enumerate(_AROUND):
        d_vectors[k : k + n] += d_hidden * net["places"][i]
        net["places"][i] -= rate / n * np.einsum("nd,nd->d", d_hidden, vectors[k : k + n])
    net["bias"] -= rate * d_hidden.mean(axis=0)
    _move(net["words"], rows, d_vectors, rate)


def digits_needed(docs: DataFrame) -> int:
    """Digits that number all distinct words of the texts."""

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            words = np.unique(word_hashes(*text_bytes(part.column("text")))[0])
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64))], ["word"])

    distinct = map_texts(docs.select("text"), hashes, "word long").distinct().count()
    return max(2, -(-max(0, distinct - 1).bit_length() // DIGIT_BITS))


def train(docs: DataFrame, rounds: int = 1, rate: float = 0.5, batch: int = 1024) -> Model:
    """A model of every word of every text.

    In each round every task goes on from the common network over its own texts and counts
    their later digits.  Spark averages the networks, weighted by words, and adds up the
    counts, so one network and one table reach the Spark driver, whose size depends on the
    number of digits alone.  Without any word the network stays untrained.
    """
    digits = digits_needed(docs)
    start, counts = pack(new_network()), np.zeros((digits - 2) * PREFIXES * BASE)
    for _ in range(rounds):

        def learn(batches: Iterator[pa.RecordBatch], start: np.ndarray = start) -> Iterator[pa.RecordBatch]:
            own, seen, words = unpack(start.copy()), np.zeros((digits - 2) * PREFIXES * BASE), 0
            for part in slices(batches):
                line = Line.of(part.column("text"), digits)
                if len(line.places):
                    for _, rows, codes in line.batches(batch):
                        train_step(own, rows, codes >> (DIGIT_BITS * (digits - 2)), rate)
                    for at in later_digits(line.codes[line.places], digits):
                        seen += np.bincount(at, minlength=len(seen))
                words += len(line.places)
            if words:
                flat, used = pack(own).astype(np.float64) * words, np.flatnonzero(seen)
                at, value = np.append(np.arange(len(flat)), len(flat) + used), np.append(flat, seen[used])
                yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(value), pa.array(np.full(len(at), words))], ["at", "value", "words"])

        found = map_texts(docs.select("text"), learn, "at long, value double, words long").groupBy("at").agg(F.sum("value").alias("value"), F.sum("words").alias("words")).toPandas()
        at, value, size = found["at"].to_numpy(), found["value"].to_numpy(), len(start)
        mine, start = at < size, start.copy()
        start[at[mine]] = value[mine] / found["words"].to_numpy()[mine]
        counts[at[~mine] - size] = value[~mine]
    # One more word in every row, spread over its digits, keeps unseen words possible.
    table = counts.reshape(digits - 2, PREFIXES, BASE) + 1 / BASE
    return Model(unpack(start), np.log(table / table.sum(axis=2, keepdims=True)).astype(np.float32))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The masked pseudo-likelihood of every text: doc_id, n_tokens, log_likelihood, mean_log_prob.

    Each word in turn is hidden and predicted from the others near it; the logarithms of its
    probabilities add up.  A text without words has the sum 0 and a null mean.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            line = Line.of(part.column("text"), model.digits)
            logs = np.zeros(len(line.rows))
            for where, rows, codes in line.batches(1024):
                logs[where] = log_probabilities(model, rows, codes)
            sums = np.append(0.0, np.cumsum(logs[line.places]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(line.first)), pa.array(sums[line.first[1:]] - sums[line.first[:-1]])], ["doc_id", "n_tokens", "log_likelihood"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = map_texts(docs.select("doc_id", "text"), run, f"doc_id {kind}, n_tokens long, log_likelihood double")
    return scored.withColumn("mean_log_prob", F.try_divide("log_likelihood", "n_tokens"))
