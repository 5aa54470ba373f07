"""Language-model scores from a hashed maximum-entropy model.

A word's probability is that of its class given the words before it, times that
of the word within its class. The most frequent words have a class each; all
others are hashed by their endings, and endings that follow similar words share
a class. Class probabilities are a softmax over the word before, the one before
that (a skip), and the classes of both. Frequent words have weights of their
own, and there are more of them the larger the corpus is; the others share those
of their endings. The weights are trained by gradient steps on all partitions
at once, whose results are averaged between rounds. Word counts cover every
training text.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.columns import blank_separated_words
from skyledger.llm.shingles import WordHashes
from skyledger.llm.storage import stored

#: Classes: single frequent words first, then groups of endings.
FREQUENT, CLASSES = 8, 32
#: Hashed word endings, in the low bits of a word's code, and groups of them that tell what stands before a word.
ENDINGS, NEIGHBOURS = 1 << 12, 32
#: Most frequent words, whose counts are broadcast; those of all others are joined.
HEAD = 1 << 17
#: Words in a gradient step, and in a block of the scorer.
TOKENS, BLOCK = 1024, 512
#: Each round trains on another part of the texts, from the mean of the round before.
ROUNDS = 2
#: Rows of weights that are averaged together.
PART = 64
END = b""
PUNCTUATION = b".,;:!?\"')"


class WordCodes(WordHashes):
    """63-bit codes of words; the low bits are a hash of the last three bytes before any punctuation."""

    def __missing__(self, word: bytes) -> int:
        value = super().__missing__(word)
        ending = xxhash.xxh3_64_intdigest(word.rstrip(PUNCTUATION)[-3:])
        value = self[word] = (value >> 1) & ~(ENDINGS - 1) | ending & (ENDINGS - 1)
        return value

    def of_text(self, text: str | None) -> np.ndarray:
        return self.of([*blank_separated_words(text), END]).astype(np.int64)


def _counted(batches):
    """Counts of words by code, and of endings by the group of the ending before, by a negative number."""
    codes, counts, pairs = WordCodes(), Counter(), np.zeros(ENDINGS * NEIGHBOURS, np.int64)

    def rows(words, n):
        return pa.RecordBatch.from_arrays([pa.array(words, pa.int64()), pa.array(n, pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text"):
            words = codes.of_text(text.as_py())
            counts.update(words.tolist())
            np.add.at(pairs, (words[1:] & (ENDINGS - 1)) * NEIGHBOURS + (words[:-1] & (NEIGHBOURS - 1)), 1)
            if len(counts) > 2_000_000:
                yield rows(list(counts), list(counts.values()))
                counts.clear()
    yield rows(list(counts), list(counts.values()))
    found = np.flatnonzero(pairs)
    yield rows(-1 - found, pairs[found])


def group_endings(pairs: np.ndarray, groups: int, rounds: int = 20) -> np.ndarray:
    """A group for each row of counts, so that rows of a group have similar shares in their columns."""
    size, overall = pairs.sum(axis=1), (pairs.sum(axis=0) + 1) / (pairs.sum() + pairs.shape[1])
    shares = (pairs + overall) / (size[:, None] + 1)
    centres = shares[np.argsort(-size, kind="stable")[:groups]]
    for _ in range(rounds):
        found = (shares @ np.log(centres.T)).argmax(axis=1)
        for k in range(groups):
            total = pairs[found == k].sum(axis=0) + overall
            centres[k] = total / total.sum()
    return found


class ClassModel:
    """Weights of the class softmax by feature.

    ``context`` holds the codes of words with weights of their own, most
    frequent first, and ``groups`` the class of each ending.
    """

    def __init__(self, context: np.ndarray, groups: np.ndarray, bias: np.ndarray):
        order = np.argsort(context)
        self.context = context[order]
        classes = np.where(order < FREQUENT, order, groups[self.context & (ENDINGS - 1)])
        #: Of endings, then context words, then the place before a text.
        self.class_of = np.concatenate([groups, classes, [CLASSES]]).astype(np.int64)
        n = len(self.class_of)
        self.weights = np.zeros((2 * n + (CLASSES + 1) ** 2, CLASSES), np.float32)
        self.squares = np.zeros(len(self.weights), np.float32)
        self.bias = bias

    def features(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Three rows of weights per word, and its class; texts begin at ``starts`` and do not look back beyond them."""
        ids = words & (ENDINGS - 1)
        if len(self.context):
            at = np.minimum(np.searchsorted(self.context, words), len(self.context) - 1)
            ids = np.where(self.context[at] == words, ENDINGS + at, ids)
        n = len(self.class_of)
        before = np.concatenate([[n - 1], ids[:-1]])
        before[starts] = n - 1
        second = np.concatenate([[n - 1], before[:-1]])
        second[starts] = n - 1
        both = self.class_of[before] * (CLASSES + 1) + self.class_of[second]
        return np.stack([before, n + second, 2 * n + both], axis=1), self.class_of[ids]

    def logits(self, features: np.ndarray) -> np.ndarray:
        """Class logits with their largest at 0."""
        logits = self.weights[features[:, 0]]
        logits += self.weights[features[:, 1]]
        logits += self.weights[features[:, 2]]
        logits += self.bias
        logits -= logits.max(axis=1, keepdims=True)
        return logits

    def log_probability(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Of each word's own class. Blocks are small enough for the matrices to stay in the cache."""
        out = np.empty(len(classes))
        for at in range(0, len(classes), BLOCK):
            logits = self.logits(features[at : at + BLOCK])
            own = logits[np.arange(len(logits)), classes[at : at + BLOCK]]
            out[at : at + BLOCK] = own - np.log(np.exp(logits, out=logits).sum(axis=1))
        return out

    def step(self, features: np.ndarray, classes: np.ndarray, rate: float) -> None:
        """One gradient step with a step size that falls where a row was updated before."""
        error = self.logits(features)
        np.exp(error, out=error)
        error /= -error.sum(axis=1, keepdims=True)
        error[np.arange(len(classes)), classes] += 1
        rows = features.ravel()
        order = np.argsort(rows, kind="stable")
        cuts = np.flatnonzero(np.diff(rows[order], prepend=-1))
        gradient = np.add.reduceat(error[order // 3], cuts, axis=0)
        used = rows[order][cuts]
        self.squares[used] += (gradient**2).mean(axis=1)
        self.weights[used] += rate * gradient / np.sqrt(self.squares[used] + 1)[:, None]


def _joined(texts, codes: WordCodes) -> tuple[np.ndarray, np.ndarray]:
    """The words of several texts in one array, and where each begins."""
    parts = [codes.of_text(t) for t in texts]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(p) for p in parts])[:-1]]).astype(int)


def _trainer(shared, turn: int, rate: float):
    """Trains on every ``ROUNDS``-th text of a partition and gives the weights, with the roots of the sums of squares, in parts."""

    def run(batches):
        model, codes, seen, place = shared.value, WordCodes(), 0, turn
        for batch in batches:
            chosen = batch.column("text").take(pa.array(range(place, batch.num_rows, ROUNDS), pa.int64()))
            place = (place - batch.num_rows) % ROUNDS
            for at in range(0, len(chosen), 64):
                words, starts = _joined(chosen.slice(at, 64).to_pylist(), codes)
                features, classes = model.features(words, starts)
                for k in range(0, len(words), TOKENS):
                    model.step(features[k : k + TOKENS], classes[k : k + TOKENS], rate)
                seen += len(words)
        if seen:
            # Two bytes a number, which is exact enough for a mean; roots keep the sums in their range.
            table = np.column_stack([model.weights, np.minimum(np.sqrt(model.squares), 60_000)]).astype("<f2")
            parts = [table[k : k + PART].tobytes() for k in range(0, len(table), PART)]
            yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()), pa.array(parts, pa.binary()), pa.array([seen] * len(parts), pa.int64())], names=["part", "weights", "seen"])

    return run


def _mean(batches):
    """The mean of each part by tokens seen, of the parts that a task holds."""
    totals: dict[int, list] = {}
    for batch in batches:
        for part, weights, seen in zip(*batch.columns):
            total = totals.setdefault(part.as_py(), [0.0, 0])
            total[0] = total[0] + np.frombuffer(weights.as_py(), "<f2").astype(float) * seen.as_py()
            total[1] += seen.as_py()
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([(w / n).astype("<f4").tobytes() for w, n in totals.values()], pa.binary())], names=["part", "weights"])


def train_classes(training: DataFrame, model: ClassModel, rate: float) -> ClassModel:
    """Fits the weights to a table of texts. Only their means come to the driver."""
    context = training.sparkSession.sparkContext
    for turn in range(ROUNDS):
        trained = training.mapInArrow(_trainer(context.broadcast(model), turn, rate), "part int, weights binary, seen long")
        parts = sorted(trained.repartition("part").mapInArrow(_mean, "part int, weights binary").collect())
        if parts:
            table = np.frombuffer(b"".join(r["weights"] for r in parts), "<f4").reshape(-1, CLASSES + 1)
            model.weights, model.squares = table[:, :CLASSES].copy(), table[:, CLASSES] ** 2
    return model


def _scorer(shared):
    def run(batches):
        model, head, head_logs, class_logs = shared.value
        codes = WordCodes()
        for batch in batches:
            out: dict[str, list] = {"n_tokens": [], "n_head": [], "head_sum": [], "class_sum": [], "rare": []}
            for at in range(0, batch.num_rows, 64):
                words, starts = _joined(batch.column("text").slice(at, 64).to_pylist(), codes)
                features, classes = model.features(words, starts)
                given = model.log_probability(features, classes)
                place = np.minimum(np.searchsorted(head, words), max(0, len(head) - 1))
                known = head[place] == words if len(head) else np.zeros(len(words), bool)
                logs = np.where(known, head_logs[place], 0) if len(head) else np.zeros(len(words))
                out["n_tokens"] += np.diff([*starts, len(words)]).tolist()
                out["n_head"] += np.add.reduceat(known.astype(int), starts).tolist()
                out["head_sum"] += np.add.reduceat(logs, starts).tolist()
                out["class_sum"] += np.add.reduceat(given / np.log(10) - class_logs[classes], starts).tolist()
                for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(words)]):
                    out["rare"].append(words[a:b][~known[a:b]])
            types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *(pa.array(v, t) for v, t in zip(out.values(), types))], names=["doc_id", "text_hash", *out])

    return run


def context_words(tokens: int) -> int:
    """How many frequent words get weights of their own: as the square root of the corpus, so that each has enough text to learn from."""
    return max(FREQUENT, int(tokens**0.5))


def score_texts(docs: DataFrame, training: DataFrame, doc_id: str = "doc_id", text: str = "text", rate: float = 0.3) -> DataFrame:
    """One row per document: its log10 probability under a model of the training texts.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens that occur in
    training), ``train_tokens``, ``base_score`` (by smoothed word counts alone)
    and ``score`` (the model's). Tokens are the lower-cased words (A-Z) between
    white space and one end; a null text is empty. With no training text, every
    word is new. Other columns are left out.
    """
    read = training.select(F.col(f"`{text}`").alias("text"))
    counted = stored(read.mapInArrow(_counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "counts")
    counts = counted.where("word >= 0")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD).collect()
    head = np.array([r["word"] for r in top], np.int64)

    pairs = np.zeros(ENDINGS * NEIGHBOURS)
    for r in counted.where("word < 0").collect():
        pairs[-1 - r["word"]] = r["n"]
    groups = FREQUENT + group_endings(pairs.reshape(ENDINGS, NEIGHBOURS), CLASSES - FREQUENT)
    # Tokens and distinct words of each class.
    sizes = np.zeros((CLASSES, 2))
    for r in counts.groupBy(F.col("word").bitwiseAND(ENDINGS - 1)).agg(F.sum("n"), F.count("*")).collect():
        sizes[groups[r[0]]] += r[1], r[2]
    for k, r in enumerate(top[:FREQUENT]):
        sizes[groups[r["word"] & (ENDINGS - 1)]] -= r["n"], 1
        sizes[k] = r["n"], 1
    model = ClassModel(head[: context_words(total)], groups, np.log(sizes[:, 0] + 0.5).astype(np.float32))
    model = train_classes(read, model, rate)
    # Each class keeps the share of one word for those not seen in training.
    class_logs = np.log10(sizes[:, 0] + 0.5 * (sizes[:, 1] + 1))
    order = np.argsort(head)
    shared = docs.sparkSession.sparkContext.broadcast((model, head[order], np.log10(np.array([r["n"] for r in top], float) + 0.5)[order], class_logs))

    source = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    parts = stored(source.mapInArrow(_scorer(shared), f"doc_id {kind}, text_hash long, n_tokens long, n_head long, head_sum double, class_sum double, rare array<long>"), "scored")
    rare = parts.dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", F.explode("rare").alias("word"))
    words = rare.join(counts, "word", "left").groupBy("doc_id", "text_hash").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_sum"), F.count("n").alias("n_rare"))
    words = words.withColumnsRenamed({"doc_id": "id", "text_hash": "hash"})
    logs = F.col("head_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return parts.join(words, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_hash") == F.col("hash")), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_head") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * F.log10(F.lit(total + 0.5 * (distinct + 1)))).alias("base_score"),
        (logs + F.col("class_sum")).alias("score"),
    )
