"""Log-likelihood of whole documents under a gated recurrent language model.

The model reads a document word by word. Frequent words are sorted into
classes; the output is the probability of the next word's class times that of
the word in its class, both softmaxes over the recurrent state. All other
words share one more class, in which a word's probability follows from its
count in the whole training corpus. Training is truncated backpropagation
through time in NumPy, in tasks over all training documents whose weights are
averaged. Scoring carries the state from window to window, so a
document's score covers it from the first word to its end.
"""

from __future__ import annotations

import heapq
import itertools
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import words
from marketlens.llm.scratch import Scratch
from marketlens.llm.splits import held_out

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Stands for the end of a document among the word hashes.
END = 1

CLASSES = 64
CLASS_WORDS = 64
MODEL_WORDS = (CLASSES - 1) * CLASS_WORDS
STATE = 16

#: Most frequent words whose counts every task gets; the rest are joined.
COMMON_WORDS = 1 << 17

WINDOW = 16
LANES = 64
SCORING_LANES = 384
TRAINING_LANES = 256

#: Bytes of text whose documents fill the lanes together.
TEXT_BYTES = 1 << 21

#: Times that the tasks' models are averaged in one pass over all documents,
#: and tasks that do so.
TRAINING_ROUNDS = 4
MEAN_TASKS = 16


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(hash of every token, tokens per row)``: the words and then one end."""
    hashes, counts = words.word_hashes(data, offsets)
    return np.insert(hashes, np.cumsum(counts), END), counts + 1


def token_counts(documents: DataFrame) -> DataFrame:
    """``(word, n)`` over all rows; ``word`` is the hash of the token."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def counted() -> pa.RecordBatch:
            word, n = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(n)], ["word", "n"])

        for b in batches:
            for _, _, data, offsets in words.text_chunks(b.column(0), TEXT_BYTES):
                held.append(token_stream(data, offsets)[0])
                if sum(map(len, held)) > 2_000_000:
                    yield counted()
        if held:
            yield counted()

    return documents.select("text").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x = x - x.max(axis=-1, keepdims=True)
    return x - np.log(np.exp(x).sum(axis=-1, keepdims=True))


@dataclass
class RecurrentModel:
    """Weights; token ids are ranks by count, ``MODEL_WORDS`` for all rare words."""

    inputs: np.ndarray  # what each token adds to the update, reset and candidate gates
    recurrent: np.ndarray
    classes: np.ndarray
    class_bias: np.ndarray
    members: np.ndarray
    member_bias: np.ndarray

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.recurrent, self.classes, self.class_bias, self.members, self.member_bias]

    def step(self, tokens: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The next state and what its gradient needs."""
        x, u = self.inputs[tokens], state @ self.recurrent
        gates = _sigmoid(x[:, : 2 * STATE] + u[:, : 2 * STATE])
        keep, reset = gates[:, :STATE], gates[:, STATE:]
        candidate = np.tanh(x[:, 2 * STATE :] + reset * u[:, 2 * STATE :])
        return candidate + keep * (state - candidate), keep, reset, candidate, u[:, 2 * STATE :]

    def log_probabilities(self, states: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target; for a rare word, of its class."""
        group = targets // CLASS_WORDS
        out = _log_softmax(states @ self.classes + self.class_bias)[np.arange(len(targets)), group]
        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(CLASSES))
        for c in range(CLASSES - 1):
            rows = order[cuts[c] : cuts[c + 1]]
            if len(rows):
                inner = _log_softmax(states[rows] @ self.members[c].T + self.member_bias[c])
                out[rows] += inner[np.arange(len(rows)), targets[rows] % CLASS_WORDS]
        return out


def start_model(counts: np.ndarray, rare: float, seed: int = 9) -> RecurrentModel:
    """A model that predicts by frequency alone: ``counts`` of the ranked words
    and the summed count of all others set the biases."""
    rng = np.random.default_rng(seed)
    filled = np.zeros(MODEL_WORDS)
    filled[: len(counts)] = counts
    by_class = filled.reshape(CLASSES - 1, CLASS_WORDS)
    totals = np.append(by_class.sum(axis=1), rare + 1)
    with np.errstate(divide="ignore"):
        member_bias = np.maximum(np.log(by_class), -30)
    weights = [
        rng.normal(0, 0.3, (MODEL_WORDS + 1, 3 * STATE)),
        rng.normal(0, 0.25, (STATE, 3 * STATE)),
        np.zeros((STATE, CLASSES)),
        np.log(totals + 1e-9),
        np.zeros((CLASSES - 1, CLASS_WORDS, STATE)),
        member_bias,
    ]
    return RecurrentModel(*(w.astype(np.float32) for w in weights))


def _window_gradients(
    model: RecurrentModel, tokens: np.ndarray, fresh: np.ndarray, targets: np.ndarray, state: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Gradients of one window's mean loss, and the state after it.

    Arrays are steps by lanes; ``fresh`` marks where a document begins and the
    state is cleared. Gradients stop at the window's start.
    """
    steps, lanes = tokens.shape
    kept, states = [], []
    for t in range(steps):
        before = state * ~fresh[t][:, None]
        state, *inner = model.step(tokens[t], before)
        kept.append((before, *inner))
        states.append(state)
    flat, goal = np.concatenate(states), targets.ravel()
    group, slot, row = goal // CLASS_WORDS, goal % CLASS_WORDS, np.arange(len(goal))
    grads = [np.zeros_like(w) for w in model.weights()]
    error = np.exp(_log_softmax(flat @ model.classes + model.class_bias))
    error[row, group] -= 1
    error /= len(goal)
    grads[2], grads[3] = flat.T @ error, error.sum(axis=0)
    back = error @ model.classes.T
    order = np.argsort(group, kind="stable")
    cuts = np.searchsorted(group[order], np.arange(CLASSES))
    for c in np.flatnonzero(np.diff(cuts)):
        at = order[cuts[c] : cuts[c + 1]]
        inner = np.exp(_log_softmax(flat[at] @ model.members[c].T + model.member_bias[c]))
        inner[np.arange(len(at)), slot[at]] -= 1
        inner /= len(goal)
        grads[4][c], grads[5][c] = inner.T @ flat[at], inner.sum(axis=0)
        back[at] += inner @ model.members[c]
    back = back.reshape(steps, lanes, STATE)
    carried, by_input = np.zeros((lanes, STATE), dtype=np.float32), []
    for t in reversed(range(steps)):
        before, keep, reset, candidate, u = kept[t]
        d = back[t] + carried
        d_candidate = d * (1 - keep) * (1 - candidate**2)
        d_keep = d * (before - candidate) * keep * (1 - keep)
        d_reset = d_candidate * u * reset * (1 - reset)
        by_input.append(np.concatenate((d_keep, d_reset, d_candidate), axis=1))
        d_u = np.concatenate((d_keep, d_reset, d_candidate * reset), axis=1)
        grads[1] += before.T @ d_u
        carried = (d * keep + d_u @ model.recurrent.T) * ~fresh[t][:, None]
    given = tokens[::-1].ravel()
    order = np.argsort(given, kind="stable")
    different, first = np.unique(given[order], return_index=True)
    grads[0][different] = np.add.reduceat(np.concatenate(by_input)[order], first)
    return grads, state


class Adam:
    """Adam's moments of the weights, carried from one run of texts to the next."""

    def __init__(self, model: RecurrentModel):
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.weights()]
        self.steps = 0

    def update(self, model: RecurrentModel, grads: list[np.ndarray], rate: float) -> None:
        self.steps += 1
        for weight, grad, (first, second) in zip(model.weights(), grads, self.moments):
            first += 0.1 * (grad - first)
            second += 0.01 * (grad**2 - second)
            weight -= rate * (first / (1 - 0.9**self.steps)) / (np.sqrt(second / (1 - 0.99**self.steps)) + 1e-6)


def _windows(texts: list[np.ndarray], lanes: int) -> tuple[int, Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]]:
    """How many windows cover the texts, and ``(tokens before, beginnings,
    tokens)`` of one window after the other, without end. The texts run in
    lanes, one after the other."""
    stream = np.concatenate(texts)
    begins = np.zeros(len(stream), dtype=bool)
    begins[np.cumsum([0] + [len(t) for t in texts[:-1]])] = True
    before = np.where(begins, MODEL_WORDS, np.roll(stream, 1))
    length = -(-len(stream) // lanes)
    places = (np.arange(lanes) * length)[None, :]

    def cut() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for at in itertools.count(0, WINDOW):
            cells = (places + (np.arange(at, at + WINDOW) % length)[:, None]) % len(stream)
            yield before[cells], begins[cells], stream[cells]

    return -(-length // WINDOW), cut()


def train_model(model: RecurrentModel, texts: list[np.ndarray], windows: int = 500, rate: float = 0.01) -> None:
    """Train on texts of token ids, each ending with the end token, by Adam over
    ``windows`` windows."""
    adam, state = Adam(model), np.zeros((LANES, STATE), dtype=np.float32)
    for i, (before, begins, tokens) in enumerate(itertools.islice(_windows(texts, LANES)[1], windows)):
        grads, state = _window_gradients(model, before, begins, tokens, state)
        adam.update(model, grads, rate * (1 - i / windows))


def train_on_all(
    model: RecurrentModel, training: DataFrame, known: np.ndarray, ranks: np.ndarray, scratch: Scratch, rate: float = 0.004
) -> RecurrentModel:
    """The model after every word of every training document.

    Documents are dealt to ``TRAINING_ROUNDS`` rounds. In a round each task
    trains a copy of the model on its rows; the mean of the copies, weighted by
    their tokens, starts the next round.
    """
    part = F.pmod(F.xxhash64("text", "doc_id"), F.lit(TRAINING_ROUNDS))
    for turn in range(TRAINING_ROUNDS):
        pace = rate * (1 - turn / TRAINING_ROUNDS)

        def train(batches: Iterator[pa.RecordBatch], start: RecurrentModel = model, pace: float = pace) -> Iterator[pa.RecordBatch]:
            own = RecurrentModel(*(w.copy() for w in start.weights()))
            adam, seen = Adam(own), 0
            for b in batches:
                for _, _, data, offsets in words.text_chunks(b.column(0), TEXT_BYTES):
                    texts = _model_texts(data, offsets, known, ranks)
                    count, windows = _windows(texts, TRAINING_LANES)
                    state = np.zeros((TRAINING_LANES, STATE), dtype=np.float32)
                    for before, begins, tokens in itertools.islice(windows, count):
                        grads, state = _window_gradients(own, before, begins, tokens, state)
                        adam.update(own, grads, pace)
                    seen += sum(map(len, texts))
            if seen:
                flat = np.concatenate([w.ravel() for w in own.weights()])
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([flat.tobytes()], pa.binary())], ["seen", "weights"])

        def mean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, seen = 0.0, 0
            for b in batches:
                for n, flat in zip(b.column(0).to_pylist(), b.column(1)):
                    total = total + n * np.frombuffer(flat.as_buffer(), dtype=np.float32).astype(np.float64)
                    seen += n
            if seen:
                flat = (total / seen).astype(np.float32)
                yield pa.RecordBatch.from_arrays([pa.array([seen]), pa.array([flat.tobytes()], pa.binary())], ["seen", "weights"])

        schema = "seen long, weights binary"
        copies = scratch.save(training.filter(part == turn).select("text").mapInArrow(train, schema))
        means = copies.coalesce(MEAN_TASKS).mapInArrow(mean, schema).toArrow().to_batches()
        for whole in mean(iter(means)):
            flat, shapes = np.frombuffer(whole.column(1)[0].as_py(), dtype=np.float32), [w.shape for w in model.weights()]
            cuts = np.cumsum([math.prod(shape) for shape in shapes])[:-1]
            model = RecurrentModel(*(w.reshape(shape) for w, shape in zip(np.split(flat, cuts), shapes)))
        scratch.drop(copies)
    return model


def score_texts(model: RecurrentModel, tokens: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Natural log-likelihood of each text in a run of token ids.

    Texts are laid into lanes of about equal length, one after the other, and
    all lanes advance together. The state is carried through a whole text.
    """
    if not len(counts):
        return np.zeros(0)
    offsets = np.concatenate(([0], np.cumsum(counts)))
    order = np.argsort(-counts, kind="stable")
    lanes: list[list[int]] = [[] for _ in range(min(SCORING_LANES, len(counts)))]
    loads = [(0, k) for k in range(len(lanes))]
    for text in order.tolist():
        load, k = heapq.heappop(loads)
        lanes[k].append(text)
        heapq.heappush(loads, (load + int(counts[text]), k))
    lengths = np.array([counts[lane].sum() for lane in lanes])
    ranked = np.argsort(-lengths, kind="stable")
    lengths = lengths[ranked]
    # The place in the run of every step of every lane; -1 after a lane's end.
    where = np.full((int(lengths[0]), len(lanes)), -1, dtype=np.int64)
    for column, k in enumerate(ranked.tolist()):
        where[: lengths[column], column] = np.concatenate([np.arange(offsets[t], offsets[t + 1]) for t in lanes[k]])
    begins = np.zeros(len(tokens), dtype=bool)
    begins[offsets[:-1]] = True
    before = np.where(begins, MODEL_WORDS, np.roll(tokens, 1))
    running = np.searchsorted(-lengths, -np.arange(len(where)), side="left")
    logs = np.zeros(len(tokens))
    state = np.zeros((len(lanes), STATE), dtype=np.float32)
    states, places, size = [], [], 0
    for t in range(len(where)):
        at = where[t, : running[t]]
        state = model.step(before[at], state[: len(at)] * ~begins[at][:, None])[0]
        states.append(state)
        places.append(at)
        size += len(at)
        if size > 65536 or t + 1 == len(where):
            at = np.concatenate(places)
            logs[at] = model.log_probabilities(np.concatenate(states), tokens[at])
            states, places, size = [], [], 0
    return np.add.reduceat(logs, offsets[:-1])


def _ranks(hashes: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Rank of each hash by count, or -1; ``known`` is sorted."""
    if not len(known):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, ranks[at], -1)


def _model_texts(data: np.ndarray, offsets: np.ndarray, known: np.ndarray, ranks: np.ndarray) -> list[np.ndarray]:
    """The model's token ids of each text."""
    tokens, sizes = token_stream(data, offsets)
    rank = _ranks(tokens, known, ranks)
    return np.split(np.where((rank < 0) | (rank >= MODEL_WORDS), MODEL_WORDS, rank), np.cumsum(sizes)[:-1])


def score_likelihood(documents: DataFrame, folds: int = 7, sample_rows: int = 1500) -> DataFrame:
    """Log-likelihood of every whole document, learnt outside one fold.

    Reads ``doc_id`` and ``text``; other columns are ignored. Returns one row
    for each input row: ``doc_id``, ``held_out`` (the id is in the fold that
    learning leaves out), ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in training), ``train_tokens``, ``base_score`` (log10 likelihood under
    add-one unigram counts) and ``score`` (log10 likelihood under the recurrent
    model). Null texts count as empty and have one token. An empty table gives
    none; without training rows every token is unknown.

    Counts and recurrent weights come from every training document. The weights
    start from a sample of about ``sample_rows`` of them, picked by a hash of id
    and text, and then learn from all in Spark tasks; how rows are dealt to
    tasks changes them slightly.
    """
    scratch = Scratch(documents.sparkSession, "likelihood")
    source = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    training = source.filter(~held_out("doc_id", folds))
    counts = scratch.save(token_counts(training))
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = counts.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    word, n = common["word"].to_numpy(), common["n"].to_numpy()
    order = np.argsort(-n, kind="stable")
    n = n[order].astype(np.float64)
    by_hash = np.argsort(word[order], kind="stable")
    known, ranks = word[order][by_hash], by_hash
    rare_total, rare_words = total - n[:MODEL_WORDS].sum(), max(distinct - MODEL_WORDS, 0)

    documents_in_training = max(1, int(n[ranks[known == END]].sum()))
    share = min(1.0, sample_rows / documents_in_training)
    picked = training.filter(F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / float(2**53) < share)
    sample = picked.orderBy(F.xxhash64("doc_id", "text"), "doc_id").select("text").toArrow()["text"]
    texts: list[np.ndarray] = []
    for _, _, data, offsets in words.text_chunks(sample, TEXT_BYTES):
        texts += _model_texts(data, offsets, known, ranks)
    model = start_model(n[:MODEL_WORDS], rare_total)
    if texts:
        train_model(model, texts)
    model = train_on_all(model, training, known, ranks, scratch)
    log_counts = np.log10(n + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for lo, hi, data, offsets in words.text_chunks(b.column(1), 2 * TEXT_BYTES):
                tokens, sizes = token_stream(data, offsets)
                rank = _ranks(tokens, known, ranks)
                row = np.repeat(np.arange(hi - lo), sizes)
                modelled = np.where((rank < 0) | (rank >= MODEL_WORDS), MODEL_WORDS, rank)
                logs = np.where(rank >= 0, log_counts[rank] if len(n) else 0, 0)
                # Words that no task knows the count of: each once, with its repeats.
                unknown = np.flatnonzero(rank < 0)
                unknown = unknown[np.lexsort((tokens[unknown], row[unknown]))]
                fresh = np.ones(len(unknown), dtype=bool)
                fresh[1:] = (np.diff(tokens[unknown]) != 0) | (np.diff(row[unknown]) != 0)
                first = np.flatnonzero(fresh)
                ends = pa.array(np.searchsorted(row[unknown[first]], np.arange(hi - lo + 1)).astype(np.int32))
                by_row = lambda values: np.bincount(row, values, minlength=hi - lo)
                yield pa.RecordBatch.from_arrays(
                    [
                        b.column(0)[lo:hi],
                        pa.array(sizes),
                        pa.array(by_row(rank >= 0).astype(np.int64)),
                        pa.array(by_row(modelled == MODEL_WORDS).astype(np.int64)),
                        pa.array(by_row(logs)),
                        pa.array(by_row(np.where(modelled == MODEL_WORDS, logs, 0))),
                        pa.array(score_texts(model, modelled, sizes) / np.log(10)),
                        pa.ListArray.from_arrays(ends, pa.array(tokens[unknown[first]])),
                        pa.ListArray.from_arrays(ends, pa.array(np.diff(np.append(first, len(unknown))))),
                    ],
                    ["doc_id", "n_tokens", "known", "rare", "logs", "rare_logs", "modelled", "words", "times"],
                )

    scored = source.mapInArrow(
        run,
        "doc_id long, n_tokens long, known long, rare long, logs double, rare_logs double, modelled double, "
        "words array<long>, times array<long>",
    )
    scored = scratch.save(scored.withColumn("row", F.monotonically_increasing_id()))
    seldom = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w"))
    seldom = seldom.select("row", F.col("w.words").alias("word"), F.col("w.times").alias("times"))
    joined = seldom.join(counts, "word").groupBy("row").agg(
        F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("more_logs"), F.sum("times").alias("more_known")
    )
    whole = scored.drop("words", "times").join(joined, "row", "left").na.fill(0, ["more_logs", "more_known"])
    return whole.select(
        "doc_id",
        held_out("doc_id", folds).alias("held_out"),
        "n_tokens",
        (F.col("known") + F.col("more_known")).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("logs") + F.col("more_logs") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (
            F.col("modelled")
            + F.col("rare_logs")
            + F.col("more_logs")
            - F.col("rare") * float(np.log10(rare_total + rare_words + 1))
        ).alias("score"),
    )


def run_score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Log-likelihood of every row of ``documents``."""
    return score_likelihood(spark.read.parquet(f"{folder}/documents.parquet"))
