"""Scoring text with a hidden Markov language model.

Words fall into classes: each of the most frequent training words is a class
of its own, the others share classes by their last bytes.  A latent state
emits classes, and a class emits its words by their smoothed training counts.
The states' parameters first explain how often one class follows another in
all training texts, which takes a single pass.  Baum-Welch over all training
texts goes on from there: every partition returns expected counts, which are
summed and normalised, until the likelihood settles.  A text's likelihood is
exact, by the scaled forward recursion over the whole text.

The log probability of a text splits in two.  The states only see classes,
which any task can compute.  The words' counts are needed as a sum over the
text, in no order: frequent words are looked up in a table of fixed size, and
the rest meet their counts by word in a shuffle.  So nothing that grows with
the vocabulary is broadcast.

Words are runs of non-space characters with ASCII letters in lower case; every
text ends with an end token.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clockwatch.llm.scratch import written
from clockwatch.llm.texts import slices_by_size, utf8_values

END = b"\n"  # never inside a word
FREQUENT_WORDS = 1 << 17
OWN_CLASSES = 4096
SHARED_CLASSES = 1024
SUFFIX_BYTES = 3
STATES = 8
SETTLED = 1e-4
STEP = 1.9  # below 2, longer steps still lead to the same place
NEXT_GROUPS = 128
PAIRS_SETTLED = 1e-5
TEXT_BYTES_AT_ONCE = 1 << 22
COUNTED_BYTES_AT_ONCE = 1 << 24
# Every step over texts side by side has a fixed cost, and there are as many as the longest text has words.
SIDE_BY_SIDE = 1 << 22
TOKENS_AT_ONCE = 1 << 17
PORTIONS_KEPT = 8
SMOOTHING = 0.5

TEXT_SCHEMA = (
    "row bigint, id bigint, training boolean, n_tokens bigint, n_frequent bigint, log_counts double,"
    " classes binary, rare array<binary>"
)


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, end to end and without end tokens, and how many each text has."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = parts.flatten()
    # White space at either end of a text leaves an empty part there.
    full = pc.binary_length(words).to_numpy() > 0
    before = np.concatenate([[0], np.cumsum(full)])
    return words.filter(pa.array(full)), np.diff(before[parts.offsets.to_numpy()])


def shared_class(word: bytes) -> int:
    return OWN_CLASSES + crc32(word[-SUFFIX_BYTES:]) % SHARED_CLASSES


@dataclass(frozen=True)
class Frequent:
    """The most frequent training words by rank, with their counts."""

    ranks: dict[bytes, int]
    classes: np.ndarray
    log_counts: np.ndarray

    @classmethod
    def from_counts(cls, words: list[bytes], counts: list[int]) -> Frequent:
        classes = [i if i < OWN_CLASSES else shared_class(word) for i, word in enumerate(words)]
        return cls(
            {word: i for i, word in enumerate(words)}, np.array(classes, np.uint16),
            np.log10(np.array(counts, float) + SMOOTHING),
        )


@dataclass
class States:
    """Start, transition and emission probabilities of the latent states."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class by state

    @classmethod
    def first_guess(cls, class_share: np.ndarray, seed: int = 42) -> States:
        """States that differ at random around the overall class frequencies."""
        noise = np.random.default_rng(seed).gamma(2.0, size=(len(class_share), STATES))
        emits = class_share[:, None] * noise
        stay = np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), stay, emits / emits.sum(axis=0))

    @classmethod
    def from_counts(cls, counts: Counts, class_share: np.ndarray) -> States:
        start, moves = counts.start + 1, counts.moves + 1
        emits = counts.emits + SMOOTHING * len(class_share) * class_share[:, None]
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    @classmethod
    def from_pairs(cls, pairs: np.ndarray, class_share: np.ndarray) -> States:
        """States fitted to how often a class is followed by a class of each group (see ``count_pairs``).

        This is Baum-Welch for texts of two words, whose sums over all pairs
        are products of small matrices.
        """
        states, groups = cls.first_guess(class_share), next_group(np.arange(len(class_share)))
        cells, before, ratio = np.flatnonzero(pairs), -np.inf, np.zeros_like(pairs)
        seen, first = pairs.ravel()[cells], states.start
        while len(cells):
            emits = np.zeros((NEXT_GROUPS, STATES))
            np.add.at(emits, groups, states.emits)
            left, right = states.emits * first, emits @ states.moves.T
            expected = (left @ right.T).ravel()[cells]
            ratio.ravel()[cells] = seen / expected
            firsts, nexts = left * (ratio @ right), ratio.T @ left @ states.moves
            moves = states.moves * (left.T @ ratio @ emits)
            counts = Counts(np.zeros(STATES), moves, firsts + nexts[groups] * states.emits)
            states, first = cls.from_counts(counts, class_share), firsts.sum(axis=0) / seen.sum()
            now = seen @ np.log(expected)
            if now - before < PAIRS_SETTLED * seen.sum():
                break
            before = now
        return states

    def beyond(self, better: States) -> States:
        """The step from here to ``better``, made ``STEP`` times as long on a logarithmic scale."""
        start, moves, emits = (
            old * (new / old) ** STEP
            for old, new in ((self.start, better.start), (self.moves, better.moves), (self.emits, better.emits))
        )
        return States(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))

    def emitted(self, classes: np.ndarray) -> np.ndarray:
        """Each state's probability (by row) of each of some classes."""
        # Clipping changes nothing here, but is faster than checking each class.
        return self.emits.T.take(classes, axis=1, mode="clip")

    def forward(self, steps: list[np.ndarray], last: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward probabilities (state by token) and their scales, position after position.

        ``last`` has those of the position before; without it the texts start.
        """
        ahead = self.emitted(np.concatenate(steps))
        scales, at, ones = np.empty(ahead.shape[1]), 0, np.ones(STATES)
        for n in map(len, steps):
            now = ahead[:, at : at + n]
            now *= self.start[:, None] if last is None else self.moves.T @ last[:, :n]
            scale = scales[at : at + n] = ones @ now
            now *= 1 / scale
            last, at = now, at + n
        return ahead, scales

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """log10 probability of each class sequence, all texts side by side."""
        order, steps = side_by_side(texts)
        total, last = np.zeros(len(texts)), None
        for portion in portions_of(steps):
            ahead, scales = self.forward(portion, last)
            sizes = np.array([len(step) for step in portion])
            text = np.arange(len(scales)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            total += np.bincount(text, np.log10(scales), len(texts))
            last = ahead[:, -sizes[-1] :].copy()
        out = np.empty(len(texts))
        out[order] = total
        return out


@dataclass
class Counts:
    """Expected counts of one Baum-Welch round, and the natural log likelihood they were taken at."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray
    log_likelihood: float = 0.0

    @classmethod
    def expected(cls, states: States, texts: list[np.ndarray]) -> Counts:
        """Forward and backward passes over whole class sequences, all side by side.

        Long texts are worked off in portions of positions: a first forward
        pass keeps the states between portions, so memory stays bounded.  The
        last portions, which have the most positions, are kept whole.
        """
        _, steps = side_by_side(texts)
        portions, before, kept = [*portions_of(steps)], [None], {}
        for i, portion in enumerate(portions):
            if i >= len(portions) - PORTIONS_KEPT:
                kept[i] = states.forward(portion, before[-1])
                before.append(kept[i][0][:, -len(portion[-1]) :])
            else:
                before.append(states.forward(portion, before[-1])[0][:, -len(portion[-1]) :].copy())
        total = cls(np.zeros(STATES), np.zeros_like(states.moves), np.zeros_like(states.emits))
        back = np.ones((STATES, 0))
        for i in reversed(range(len(portions))):
            ahead, scales = kept.pop(i, None) or states.forward(portions[i], before[i])
            back = total.add(states, portions[i], before[i], back, ahead, scales)
        total.moves *= states.moves
        return total

    def add(
        self, states: States, steps: list[np.ndarray], last: np.ndarray | None, back: np.ndarray,
        ahead: np.ndarray, scales: np.ndarray,
    ) -> np.ndarray:
        """Add the counts of some positions, between the states ``last`` before and ``back`` after them.

        ``ahead`` and ``scales`` are what the forward pass found at these positions;
        ``ahead`` is overwritten.
        """
        classes = np.concatenate(steps)
        weighed = states.emitted(classes)
        weighed *= 1 / scales
        starts = [0, *accumulate(map(len, steps))]
        for i in reversed(range(len(steps))):
            start, end = starts[i : i + 2]
            now = weighed[:, start:end]
            # Texts that end here have nothing after them.
            reached = back.shape[1]
            now[:, :reached] *= back
            ahead[:, start : start + reached] *= back
            previous = ahead[:, starts[i - 1] : start] if i else last
            if previous is not None:
                self.moves += previous[:, : end - start] @ now.T
            back = states.moves @ now
        if last is None:
            self.start += ahead[:, : starts[1]].sum(axis=1)
        for state in range(STATES):
            self.emits[:, state] += np.bincount(classes, ahead[state], len(self.emits))
        self.log_likelihood += float(np.log(scales).sum())
        return back

    def flat(self) -> np.ndarray:
        return np.concatenate([[self.log_likelihood], self.start, self.moves.ravel(), self.emits.ravel()])

    @classmethod
    def from_flat(cls, values: np.ndarray) -> Counts:
        likelihood, start, moves, emits = np.split(values, np.cumsum([1, STATES, STATES * STATES]))
        return cls(start, moves.reshape(STATES, STATES), emits.reshape(-1, STATES), float(likelihood[0]))


def next_group(classes: np.ndarray) -> np.ndarray:
    """Groups of following classes: the most frequent stay apart, the others share."""
    half = NEXT_GROUPS // 2
    return np.where(classes < half, classes, half + classes % half).astype(np.int64)


def count_pairs(texts: list[np.ndarray], n_classes: int) -> np.ndarray:
    """How often each class is followed by each group of classes, flat."""
    flat = np.concatenate(texts)
    inside = np.ones(len(flat), bool)
    inside[np.cumsum([len(text) for text in texts]) - 1] = False
    firsts = np.flatnonzero(inside)
    pairs = flat[firsts].astype(np.int64) * NEXT_GROUPS + next_group(flat[firsts + 1])
    return np.bincount(pairs, minlength=n_classes * NEXT_GROUPS).astype(float)


def side_by_side(texts: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Texts from longest to shortest, and at each position the classes of those that reach it."""
    lengths = np.array([len(text) for text in texts])
    order = np.argsort(-lengths, kind="stable")
    place = np.empty(len(texts), np.int64)
    place[order] = np.arange(len(texts))
    flat, ends = np.concatenate(texts), np.cumsum(lengths)
    position = np.arange(len(flat)) - np.repeat(ends - lengths, lengths)
    steps = np.cumsum(np.bincount(position))
    by_step = np.empty_like(flat)
    by_step[np.concatenate([[0], steps[:-1]])[position] + np.repeat(place, lengths)] = flat
    return order, np.split(by_step, steps[:-1])


def portions_of(steps: list[np.ndarray]) -> Iterator[list[np.ndarray]]:
    """Consecutive positions with at most about ``TOKENS_AT_ONCE`` tokens."""
    start = size = 0
    for i, step in enumerate(steps):
        if size and size + len(step) > TOKENS_AT_ONCE:
            yield steps[start:i]
            start, size = i, 0
        size += len(step)
    yield steps[start:]


def sliced(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive rows with about ``most_bytes`` in a column, and the values of that column."""
    at = 0
    for values in slices_by_size(utf8_values(batch[column]), most_bytes):
        yield batch.slice(at, len(values)), values
        at += len(values)


def count_words(texts: DataFrame) -> DataFrame:
    """Training counts: ``word`` (binary) and ``n``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _ in sliced(batch, "text", COUNTED_BYTES_AT_ONCE):
                words, n = words_of(part["text"])[0].value_counts().flatten()
                yield pa.RecordBatch.from_arrays([words.cast(pa.binary()), n], ["word", "n"])
                yield pa.RecordBatch.from_pydict({"word": [END], "n": [len(part)]})

    return texts.mapInArrow(counted, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Words above a count that at most ``most`` words exceed.

    The threshold comes from a histogram with 32 steps to a doubling, so the
    driver sees a few thousand steps and never a candidate that is not used.
    """
    step = F.floor(F.log2("n") * 32)
    histogram = counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect()
    sizes = accumulate(row["count"] for row in histogram)
    fitting = [row["step"] for row, size in zip(histogram, sizes) if size <= most]
    return counts.where(step >= (fitting[-1] if fitting else 1 << 30))


def classed_texts(texts: DataFrame, frequent: Frequent) -> DataFrame:
    """Turn texts into class sequences, sums over their frequent words, and their other words."""
    table = texts.sparkSession.sparkContext.broadcast(frequent)

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, known = TaskContext.get().partitionId() << 33, table.value
        parts = (part for batch in batches for part in sliced(batch, "text", TEXT_BYTES_AT_ONCE))
        for batch, _ in parts:
            words, lengths = words_of(batch["text"])
            words = words.dictionary_encode()
            distinct = [*words.dictionary.cast(pa.binary()).to_pylist(), END]
            ranks = np.fromiter(map(known.ranks.get, distinct, repeat(-1)), np.int64, len(distinct))
            ranked = ranks >= 0
            classes, log_counts = np.empty(len(distinct), np.uint16), np.zeros(len(distinct))
            classes[ranked], log_counts[ranked] = known.classes[ranks[ranked]], known.log_counts[ranks[ranked]]
            classes[~ranked] = [shared_class(distinct[i]) for i in np.flatnonzero(~ranked).tolist()]
            flat = np.insert(words.indices.to_numpy(), np.cumsum(lengths), len(distinct) - 1)
            lengths += 1
            ends, seen = np.concatenate([[0], np.cumsum(lengths)]), ranked[flat]
            rare = pa.array(distinct, pa.binary()).take(pa.array(flat[~seen]))
            n_frequent = np.add.reduceat(seen, ends[:-1], dtype=np.int64)
            rare_ends = np.concatenate([[0], np.cumsum(lengths - n_frequent)])
            sequences = [part.tobytes() for part in np.split(classes[flat], ends[1:-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(row, row + len(batch)), pa.int64()), batch["id"], batch["training"],
                 pa.array(lengths), pa.array(n_frequent), pa.array(np.add.reduceat(log_counts[flat], ends[:-1])),
                 pa.array(sequences, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(rare_ends, pa.int32()), rare)],
                ["row", "id", "training", "n_tokens", "n_frequent", "log_counts", "classes", "rare"],
            )
            row += len(batch)

    return texts.mapInArrow(classed, TEXT_SCHEMA)


def summed(training: DataFrame, count: Callable[[list[np.ndarray]], np.ndarray], size: int) -> np.ndarray:
    """Sum of the ``size`` numbers that ``count`` finds in the class sequences of all texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in batches:
            texts, tokens = [], 0
            for value in batch["classes"]:
                texts.append(np.frombuffer(value.as_buffer(), np.uint16))
                tokens += len(texts[-1])
                if tokens >= SIDE_BY_SIDE:
                    total += count(texts)
                    texts, tokens = [], 0
            if texts:
                total += count(texts)
        places = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"place": places, "value": total[places]})

    sums = training.select("classes").mapInArrow(counted, "place bigint, value double")
    sums = sums.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    values = np.zeros(size)
    values[sums["place"]] = sums["value"]
    return values


def settle(states: States, expected: Callable[[States], Counts], class_share: np.ndarray, tokens: int) -> States:
    """Baum-Welch until a round raises the log likelihood of a token by less than ``SETTLED``.

    After the first, steps are made longer than a round suggests.  One that lowers the
    likelihood is taken back and made at its plain length.
    """
    best, plain = -np.inf, states
    while True:
        counts = expected(states)
        if counts.log_likelihood < best and states is not plain:
            states = plain
            continue
        plain = States.from_counts(counts, class_share)
        if counts.log_likelihood - best < SETTLED * tokens:
            return plain
        states = states.beyond(plain) if np.isfinite(best) else plain
        best = counts.log_likelihood


def train_states(training: DataFrame, class_share: np.ndarray) -> States:
    """States for the class sequences of all texts, in the column ``classes``."""
    tokens = training.agg(F.sum("n_tokens")).first()[0] or 0
    if not tokens:
        return States.first_guess(class_share)
    n_classes = len(class_share)
    pairs = summed(training, partial(count_pairs, n_classes=n_classes), n_classes * NEXT_GROUPS)

    def expected(states: States) -> Counts:
        size = 1 + STATES + STATES * STATES + STATES * n_classes
        return Counts.from_flat(summed(training, lambda texts: Counts.expected(states, texts).flat(), size))

    return settle(States.from_pairs(pairs.reshape(n_classes, -1), class_share), expected, class_share, tokens)


def score(docs: DataFrame, training: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log probabilities of all texts under models learned from the rows where ``training`` holds.

    Returns the id, ``n_tokens`` and ``n_known`` (tokens of the text, and those
    seen in training; the end token is one), ``train_tokens``, ``base_score``
    (log10 probability under smoothed word counts alone) and ``score`` (under
    the hidden Markov model).  A null text is an empty one, an end token alone.
    Repeated rows are scored each.  Where ``training`` holds nowhere, every
    word is unknown.
    """
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"), F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text_col).alias("text"),
    )
    counts = written(count_words(texts.where("training").select("text")), "word-counts")
    top = most_frequent(counts, FREQUENT_WORDS).toPandas().sort_values(["n", "word"], ascending=[False, True])
    frequent = Frequent.from_counts([bytes(word) for word in top["word"]], top["n"].tolist())
    own = {word: i for word, i in frequent.ranks.items() if i < OWN_CLASSES}

    def class_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            classes = [own.get(word, -1) for word in batch["word"].to_pylist()]
            classes = [c if c >= 0 else shared_class(w) for c, w in zip(classes, batch["word"].to_pylist())]
            yield pa.RecordBatch.from_arrays([pa.array(classes, pa.int64()), batch["n"]], ["class", "n"])

    sizes = counts.mapInArrow(class_sizes, "class bigint, n bigint").groupBy("class").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")
    ).toPandas()
    n, words = np.zeros((2, OWN_CLASSES + SHARED_CLASSES))
    n[sizes["class"]], words[sizes["class"]] = sizes["n"], sizes["words"]
    train_tokens, vocabulary = int(n.sum()), int(words.sum())
    class_share = (n + SMOOTHING) / (n + SMOOTHING).sum()

    classed = written(classed_texts(texts, frequent), "classed-texts")
    states = train_states(classed.where("training"), class_share)
    # A word's share of its class has the class's size below the line, so that
    # part can be charged when the class is emitted.
    states.emits = states.emits / (n + SMOOTHING * (words + 1))[:, None]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in sliced(batch, "classes", 2 * SIDE_BY_SIDE))
        for batch, values in parts:
            texts = [np.frombuffer(value, np.uint16) for value in values]
            yield pa.RecordBatch.from_arrays(
                [*(batch[name] for name in KEPT), pa.array(states.log_likelihoods(texts))], [*KEPT, "states"]
            )

    KEPT = ("row", "id", "n_tokens", "n_frequent", "log_counts")
    by_states = classed.select(*KEPT, "classes").mapInArrow(
        scored, "row bigint, id bigint, n_tokens bigint, n_frequent bigint, log_counts double, states double"
    )
    # All uses of a rare word meet, which gives its training count again.
    uses = classed.select("row", F.col("training").cast("bigint").alias("training"), F.explode("rare").alias("word"))
    seen = F.sum("training").over(Window.partitionBy("word"))
    rare = uses.select("row", seen.alias("n")).groupBy("row").agg(
        F.sum(F.log10(F.col("n") + SMOOTHING)).alias("rare_log_counts"), F.sum((F.col("n") > 0).cast("bigint")).alias("n_rare")
    )
    log_counts = F.col("log_counts") + F.coalesce("rare_log_counts", F.lit(0.0))
    return by_states.join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * float(np.log10(train_tokens + SMOOTHING * (vocabulary + 1)))).alias("base_score"),
        (log_counts + F.col("states")).alias("score"),
    )
