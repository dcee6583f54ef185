"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each word's bytes forwards and backwards and gives every
position a probability per language; a document's probabilities are pooled from
all its positions.  The state is reset at each word, so a word always gives the
same result and each distinct word is evaluated once per task.  The weights are
trained here, by backpropagation through time.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epipulse.llm.frames import broadcast_if_small, corpus_table, stored

# Bounds of the training sample: different texts per language, and words drawn from the whole of each.
ROWS_PER_LANGUAGE = 400
WORDS_PER_TEXT = 250
HIDDEN = 12
LONGEST = 20
STEPS = 500
BATCH = 512
UNKNOWN = "und"
# Words whose result a task remembers, and words that the network reads at a time.
REMEMBERED = 400_000
CHUNK = 2048

# ASCII capitals to small letters, other ASCII but letters to spaces.
LETTERS = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in bytes(range(256)).lower())


def words_of(text: str) -> list[bytes]:
    """Lower-cased words as bytes, cut after LONGEST bytes; digits and ASCII punctuation separate them."""
    words = text.lower().encode("utf-8", "replace").translate(LETTERS).split()
    if words and max(map(len, words)) > LONGEST:
        words = [w[i:i + LONGEST] for w in words for i in range(0, len(w), LONGEST)]
    return words


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


@dataclass
class Network:
    """Weights by name: ``w`` (per byte), ``u`` (recurrent) and ``b`` of the gates for each direction, then the output."""

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def new(cls, languages: list[str], seed: int = 0) -> Network:
        rng = np.random.default_rng(seed)
        shapes = {f"{n}{d}": s for d in "fb" for n, s in (
            ("w", (256, 3 * HIDDEN)), ("u", (HIDDEN, 3 * HIDDEN)), ("b", (3 * HIDDEN,)))}
        shapes |= {"out": (2 * HIDDEN, len(languages)), "bias": (len(languages),)}
        return cls(languages, {k: rng.normal(0, 0.2 if len(s) > 1 else 0, s).astype(np.float32) for k, s in shapes.items()})

    def run(self, letters: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States after each byte (bytes x words x state) of words of one length, and what training needs of each step."""
        w, u, b = (self.weights[n + way] for n in "wub")
        state, states, steps = np.zeros((len(letters), HIDDEN), dtype=np.float32), [], []
        for column in letters.T:
            given, own = w[column] + b, state @ u
            gates = sigmoid(given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            steps.append((column, state, own[:, 2 * HIDDEN:], keep, reset, new))
            state = new + keep * (state - new)
            states.append(state)
        return np.stack(states), steps

    def positions(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, tuple]:
        """Log-probabilities (languages x bytes x words) at each byte, the states there, and both directions' steps."""
        ahead, steps_f = self.run(letters, "f")
        back, steps_b = self.run(letters[:, ::-1], "b")
        states = np.concatenate([ahead, back[::-1]], axis=2)
        scores = self.weights["out"].T @ states.reshape(-1, 2 * HIDDEN).T + self.weights["bias"][:, None]
        scores -= scores.max(axis=0)
        scores -= np.log(np.exp(scores).sum(axis=0))
        return scores.reshape(-1, *states.shape[:2]), states, (steps_f, steps_b)

    def gradients(self, letters: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all positions, by backpropagation through time."""
        logs, states, steps = self.positions(letters)
        wrong = np.exp(logs)
        wrong[labels, :, np.arange(len(labels))] -= 1
        flat = wrong.reshape(len(wrong), -1) / letters.size
        found = {"out": (flat @ states.reshape(-1, 2 * HIDDEN)).T, "bias": flat.sum(axis=1)}
        to_states = (self.weights["out"] @ flat).T.reshape(states.shape)
        for way, own_steps, to_own in (
            ("f", steps[0], to_states[:, :, :HIDDEN]), ("b", steps[1], to_states[::-1, :, HIDDEN:])):
            u = self.weights["u" + way]
            gw, gu, carried = np.zeros_like(self.weights["w" + way]), np.zeros_like(u), 0.0
            for t in range(letters.shape[1] - 1, -1, -1):
                column, before, own, keep, reset, new = own_steps[t]
                to = to_own[t] + carried
                to_new = to * (1 - keep) * (1 - new * new)
                to_keep = to * (before - new) * keep * (1 - keep)
                to_reset = to_new * own * reset * (1 - reset)
                given = np.concatenate([to_keep, to_reset, to_new], axis=1)
                inner = np.concatenate([to_keep, to_reset, to_new * reset], axis=1)
                np.add.at(gw, column, given)
                gu += before.T @ inner
                carried = to * keep + inner @ u.T
            found |= {"w" + way: gw, "u" + way: gu, "b" + way: gw.sum(axis=0)}
        return found

    def train(self, words: list[bytes], labels: np.ndarray, steps: int = STEPS, rate: float = 0.02, seed: int = 0) -> None:
        """Fit the weights to labelled words with Adam, batches holding words of one length."""
        rng = np.random.default_rng(seed)
        sizes = np.array([len(w) for w in words])
        by_size = {n: np.flatnonzero(sizes == n) for n in np.unique(sizes)}
        share = np.array([n * len(x) for n, x in by_size.items()], dtype=float)  # every byte counts alike
        moved = {k: np.zeros_like(w) for k, w in self.weights.items()}
        spread = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for step in range(1, steps + 1):
            some = by_size[rng.choice(list(by_size), p=share / share.sum())]
            some = rng.choice(some, min(BATCH, len(some)), replace=False)
            letters = np.frombuffer(b"".join(words[i] for i in some), dtype=np.uint8).reshape(len(some), -1)
            for k, g in self.gradients(letters, labels[some]).items():
                moved[k] += 0.1 * (g - moved[k])
                spread[k] += 0.01 * (g * g - spread[k])
                scale = rate * (1 - step / (steps + 1)) / (1 - 0.9 ** step)
                self.weights[k] -= (scale * moved[k] / (np.sqrt(spread[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)

    def word_sums(self, words: list[bytes]) -> np.ndarray:
        """For each word the summed log-probability of each language over its bytes, then their number."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        sums = np.empty((len(words), len(self.languages) + 1), dtype=np.float32)
        sums[:, -1] = sizes
        for n in np.unique(sizes).tolist():
            alike = np.flatnonzero(sizes == n)
            for some in np.array_split(alike, -(-len(alike) // CHUNK)):
                letters = np.frombuffer(b"".join([words[i] for i in some]), dtype=np.uint8).reshape(-1, n)
                sums[some, :-1] = self.positions(letters)[0].sum(axis=1).T
        return sums


class Reader:
    """Predicts texts, remembering the result of each word."""

    def __init__(self, network: Network):
        self.network, self.known, self.sums = network, {}, np.empty((0, len(network.languages) + 1), dtype=np.float32)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        """The language of each text and its pooled probability; UNKNOWN and 0 without a letter."""
        if len(self.known) > REMEMBERED:
            self.known, self.sums = {}, self.sums[:0]
        known, places = self.known, []
        for text in texts:
            words = words_of(text) if text else []
            for w in words:
                if w not in known:
                    known[w] = len(known)
            places.append(np.fromiter(map(known.__getitem__, words), dtype=np.int64, count=len(words)))
        if len(known) > len(self.sums):
            new = list(itertools.islice(known, len(self.sums), None))
            self.sums = np.concatenate([self.sums, self.network.word_sums(new)])
        languages, scores = [], []
        for text, at in zip(texts, places):
            if not len(at) or not (text.isascii() or any(map(str.isalpha, text))):
                languages.append(UNKNOWN)
                scores.append(0.0)
                continue
            total = self.sums[at].sum(axis=0, dtype=np.float64)
            mean = np.exp(total[:-1] / total[-1])
            best = int(mean.argmax())
            languages.append(self.network.languages[best])
            scores.append(float(mean[best] / mean.sum()))
        return languages, scores


@F.pandas_udf(T.ArrayType(T.BinaryType()))
def _drawn_words(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """At most WORDS_PER_TEXT words of each text, drawn evenly from the whole of it."""
    for texts in parts:
        found = map(words_of, texts)
        yield pd.Series([
            w if len(w) <= WORDS_PER_TEXT else [w[i] for i in np.random.default_rng(len(w)).choice(len(w), WORDS_PER_TEXT, replace=False)]
            for w in found])


def trained(labelled: DataFrame, text: str = "text", lang: str = "lang", order: Column | None = None) -> Network:
    """A network fitted to a bounded sample: ROWS_PER_LANGUAGE different texts of each language in the order of a hash.

    WORDS_PER_TEXT words are drawn from the whole of each text.  Copies of a text count once.  Rows without text or language are not used.
    Without any labelled row the network knows no language.
    """
    named = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), (order if order is not None else F.xxhash64(text)).alias("order"))
    named = named.where("lang IS NOT NULL AND text IS NOT NULL").withColumn("id", F.xxhash64("text"))
    texts = named.groupBy("lang", "id").agg(F.min("order").alias("order")).withColumn("digits", F.length(F.bin("order")))
    texts = stored(texts, "labelled-texts")
    # Each binary digit less halves the texts; the fewest digits that leave enough of a language keep ranking them small.
    upto = F.sum("count").over(Window.partitionBy("lang").orderBy("digits")) - F.col("count")
    enough = texts.groupBy("lang", "digits").count().withColumn("fewer", upto).where(F.col("fewer") < ROWS_PER_LANGUAGE)
    enough = enough.groupBy(F.col("lang").alias("of")).agg(F.max("digits").alias("most"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("digits", "order", "id"))
    chosen = (
        texts.join(broadcast_if_small(stored(enough, "languages")), (F.col("lang") == F.col("of")) & (F.col("digits") <= F.col("most")))
        .withColumn("turn", turn).where(F.col("turn") <= ROWS_PER_LANGUAGE)
        .select(F.col("lang").alias("of"), F.col("id").alias("chosen"), "turn")
    )
    rows = (
        named.join(broadcast_if_small(stored(chosen, "chosen-texts")), (F.col("lang") == F.col("of")) & (F.col("id") == F.col("chosen")))
        .groupBy("lang", "turn").agg(F.min("text").alias("body"))
        .select("lang", "turn", _drawn_words("body").alias("words")).orderBy("lang", "turn").collect()
    )
    languages = sorted({r["lang"] for r in rows})
    network = Network.new(languages)
    pairs = [(w, languages.index(r["lang"])) for r in rows for w in map(bytes, r["words"])]
    if pairs and len(languages) > 1:
        labels = np.array([i for _, i in pairs])
        weight = 1 / np.bincount(labels)[labels]  # languages count alike
        drawn = np.random.default_rng(0).choice(len(pairs), 200_000, p=weight / weight.sum())
        network.train([pairs[i][0] for i in drawn], labels[drawn])
    return network


def predicted(network: Network, text: Column) -> Column:
    """A struct (``lang``, ``score``) for each text."""

    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = Reader(network)
        for texts in parts:
            found = [reader.predict(texts.iloc[i:i + 500].tolist()) for i in range(0, len(texts), 500)]
            yield pd.DataFrame({"lang": [x for a, _ in found for x in a], "score": [x for _, b in found for x in b]})

    if not network.languages:
        return F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    return F.pandas_udf(predict, "lang string, score double")(text)


def held_out(key: str) -> Column:
    """Whether a document is kept from training: the fold of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; a fold of them is held out from training."""
    docs = corpus_table(spark, root, "documents").select("doc_id", "text", "lang")
    network = trained(docs.where(~held_out("doc_id")))
    return docs.select("doc_id", held_out("doc_id").alias("held_out"), predicted(network, F.col("text")).alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


@F.pandas_udf(T.BooleanType())
def _has_letter(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in parts:
        yield pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)


def in_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in one of the languages that their labels name, with their own columns.

    Only documents without any letter are rejected: the network tells languages
    apart, and a low score alone does not show that a text is in none of them.
    So it is, too, where no document has a label to learn from.
    """
    network = trained(docs.where(~held_out("doc_id")))
    if not network.languages:
        return docs.where(_has_letter("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), predicted(network, F.col("text")).alias("found"))
    return rows.where(F.col("found.score") > 0).select("row.*")  # only texts without a letter score 0
