"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads each lower-cased word's bytes in both directions and labels every
position with language probabilities; a document's probabilities pool those of all its
positions. State does not cross white space, so a word's labels are worked out once
and reused wherever the word occurs, and whole texts cost little more than splitting them.
Training runs in numpy, by backpropagation through time: a first model learns the commonest
words, then tasks carry it on over every word of the labelled documents and their weights are averaged.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heldout.llm.storage import Run, read_table

UNDETERMINED = "und"
LONGEST = 32  # bytes read in one go; a longer word is read in several parts


def in_parts(word: str) -> list[bytes]:
    """A word's bytes, in parts that are read in one go."""
    data = word.encode("utf-8", "replace")
    return [data[at : at + LONGEST] for at in range(0, len(data), LONGEST)]


def to_matrix(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of words of up to LONGEST bytes as (time, word), padded with zeros, and their lengths."""
    sizes = np.array([len(w) for w in words])
    width = int(sizes.max())
    padded = b"".join(w.ljust(width, b"\0") for w in words)
    return np.frombuffer(padded, dtype=np.uint8).reshape(-1, width).T, sizes


class Direction:
    """One gated recurrent layer. Gates side by side: update, reset, candidate."""

    def __init__(self, inputs: np.ndarray, recurrent: np.ndarray):
        self.inputs, self.recurrent = inputs, recurrent  # (256, 3h): a byte's embedding and input weights in one; (h, 3h)

    def run(self, chars: np.ndarray, mask: np.ndarray, order, trace: list | None = None) -> np.ndarray:
        h = self.recurrent.shape[0]
        state = np.zeros((chars.shape[1], h), dtype=np.float32)
        out = np.empty((*chars.shape, h), dtype=np.float32)
        for t in order:
            x, u = self.inputs[chars[t]], state @ self.recurrent
            gates = 1 / (1 + np.exp(-(x[:, : 2 * h] + u[:, : 2 * h])))
            update, reset = gates[:, :h], gates[:, h:]
            candidate = np.tanh(x[:, 2 * h :] + reset * u[:, 2 * h :])
            new = candidate + update * (state - candidate)
            if trace is not None:
                trace.append((t, state, update, reset, candidate, u[:, 2 * h :]))
            state = np.where(mask[t], new, state)
            out[t] = state
        return out

    def gradients(self, chars: np.ndarray, mask: np.ndarray, trace: list, d_out: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: gradients of the two weight tables."""
        d_inputs, d_recurrent, d_rows = np.zeros_like(self.inputs), np.zeros_like(self.recurrent), []
        d_state = np.zeros_like(d_out[0])
        for t, before, update, reset, candidate, u in reversed(trace):
            d_state = d_state + d_out[t]
            d_new = d_state * mask[t]
            d_candidate = d_new * (1 - update) * (1 - candidate**2)
            d_update = d_new * (before - candidate) * update * (1 - update)
            d_reset = d_candidate * u * reset * (1 - reset)
            d_u = np.concatenate([d_update, d_reset, d_candidate * reset], axis=1)
            d_rows.append(np.concatenate([d_update, d_reset, d_candidate], axis=1))
            d_recurrent += before.T @ d_u
            d_state = d_state * ~mask[t] + d_new * update + d_u @ self.recurrent.T
        read = np.concatenate([chars[t] for t, *_ in reversed(trace)])
        order = np.argsort(read, kind="stable")
        seen, first = np.unique(read[order], return_index=True)
        d_inputs[seen] = np.add.reduceat(np.concatenate(d_rows)[order], first)
        return [d_inputs, d_recurrent]


class Adam:
    """Changes weights in place by gradients, each scaled by its running moments."""

    def __init__(self, weights: list[np.ndarray]):
        self.weights, self.steps = weights, 0
        self.moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]

    def step(self, gradients: list[np.ndarray], rate: float) -> None:
        self.steps += 1
        for w, g, (m, v) in zip(self.weights, gradients, self.moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9**self.steps)) / (np.sqrt(v / (1 - 0.99**self.steps)) + 1e-8)


@dataclass
class LanguageModel:
    """Weights of the network and the languages it tells apart, in order of its outputs."""

    languages: list[str]
    weights: list[np.ndarray]  # forward inputs and recurrent, backward inputs and recurrent, output, bias

    @classmethod
    def train(cls, words: list[str], labels: list[str], counts: np.ndarray, hidden: int = 24, steps: int = 350, batch: int = 384, seed: int = 7) -> LanguageModel:
        """Fit to words with the language and number of occurrences of each; languages weigh alike."""
        languages = sorted(set(labels))
        rng = np.random.default_rng(seed)
        shapes = [(256, 3 * hidden), (hidden, 3 * hidden)] * 2 + [(2 * hidden, len(languages)), (1, len(languages))]
        model = cls(languages, [rng.normal(0, 0.15, s).astype(np.float32) for s in shapes])
        if len(languages) < 2:
            return model
        parts = [in_parts(w) or [b"\0"] for w in words]
        data, sizes = [p for own in parts for p in own], [len(own) for own in parts]
        label, counts = np.repeat(np.searchsorted(languages, labels), sizes), np.repeat(counts, sizes)
        chance = counts / np.bincount(label, counts)[label]
        chance = np.cumsum(chance / chance.sum())
        adam = Adam(model.weights)
        for step in range(1, steps + 1):
            picked = np.minimum(np.searchsorted(chance, rng.random(batch)), len(data) - 1)
            gradients = model._gradients(*to_matrix([data[i] for i in picked]), label[picked])
            adam.step(gradients, 0.01 * (1 - step / (steps + 1)) + 0.0005)
        return model

    def learn(self, adam: Adam, words: list[str], labels: list[str], importance: np.ndarray, batch: int = 1024, rate: float = 0.001) -> None:
        """Carry training on over all these words, each once."""
        parts = [in_parts(w) for w in words]
        data, sizes = [p for own in parts for p in own], [len(own) for own in parts]
        label, importance = np.repeat(np.searchsorted(self.languages, labels), sizes), np.repeat(importance, sizes).astype(np.float32)
        by_size = np.argsort([len(p) for p in data], kind="stable")
        starts = range(0, len(data), batch)
        for i in np.random.default_rng(len(data)).permutation(len(starts)):
            some = by_size[starts[i] : starts[i] + batch]
            adam.step(self._gradients(*to_matrix([data[j] for j in some]), label[some], importance[some]), rate)

    def _gradients(self, chars: np.ndarray, sizes: np.ndarray, label: np.ndarray, importance: np.ndarray | None = None) -> list[np.ndarray]:
        ahead, back = Direction(*self.weights[:2]), Direction(*self.weights[2:4])
        mask = (np.arange(len(chars))[:, None] < sizes)[..., None]
        traces: tuple[list, list] = [], []
        states = np.concatenate(
            [ahead.run(chars, mask, range(len(chars)), traces[0]), back.run(chars, mask, range(len(chars) - 1, -1, -1), traces[1])], axis=2
        )
        d_scores = np.exp(self._log_probabilities(states))
        d_scores[:, np.arange(len(label)), label] -= 1
        d_scores *= mask / d_scores.dtype.type(mask.sum())
        if importance is not None:
            d_scores *= importance[:, None]
        d_states = d_scores @ self.weights[4].T
        h = states.shape[2] // 2
        flat = d_scores.reshape(-1, d_scores.shape[2])
        return [
            *ahead.gradients(chars, mask, traces[0], d_states[..., :h]),
            *back.gradients(chars, mask, traces[1], d_states[..., h:]),
            states.reshape(-1, 2 * h).T @ flat,
            flat.sum(axis=0, keepdims=True),
        ]

    def _log_probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = states @ self.weights[4] + self.weights[5]
        scores -= scores.max(axis=-1, keepdims=True)
        return scores - np.log(np.exp(scores).sum(axis=-1, keepdims=True))

    def label_words(self, words: list[str]) -> np.ndarray:
        """For each word the sum of its positions' log probabilities by language, and its number of positions."""
        parts, owner = [], []
        for i, word in enumerate(words):
            own = in_parts(word)
            parts += own
            owner += [i] * len(own)
        out = np.zeros((len(words), len(self.languages) + 1), dtype=np.float32)
        by_size, owner = np.argsort([len(p) for p in parts], kind="stable"), np.array(owner)
        for at in range(0, len(parts), 2048):
            some = by_size[at : at + 2048]
            chars, sizes = to_matrix([parts[i] for i in some])
            mask = (np.arange(len(chars))[:, None] < sizes)[..., None]
            states = [Direction(*self.weights[2 * d : 2 * d + 2]).run(chars, mask, range(len(chars))[:: 1 - 2 * d]) for d in (0, 1)]
            logs = (self._log_probabilities(np.concatenate(states, axis=2)) * mask).sum(axis=0)
            np.add.at(out, owner[some], np.column_stack([logs, sizes]))
        return out


class Reader:
    """Applies a model to texts; remembers a bounded number of words."""

    CACHED_WORDS = 500_000

    def __init__(self, model: LanguageModel):
        self.model = model
        self.forget()

    def forget(self):
        self.place: dict[str, int] = {}
        self.labels = np.zeros((0, len(self.model.languages) + 1), dtype=np.float32)

    def look_up(self, texts: list[list[str]]) -> None:
        """Label the words of these texts that are new."""
        new = list({w for words in texts for w in words}.difference(self.place))
        if new:
            self.labels = np.concatenate([self.labels[: len(self.place)], self.model.label_words(new)])
            self.place.update(zip(new, range(len(self.place), len(self.labels))))

    def read(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """Language and its probability for each text; undetermined without a letter."""
        for start in range(0, len(texts), 256):
            some = [t if t and self.model.languages and any(map(str.isalpha, t)) else "" for t in texts[start : start + 256]]
            words = [t.lower().split() for t in some]
            if len(self.place) > self.CACHED_WORDS:
                self.forget()
            self.look_up(words)
            for own in words:
                if not own:
                    yield UNDETERMINED, 0.0
                    continue
                pooled = self.labels[np.fromiter(map(self.place.__getitem__, own), np.int64, len(own))].sum(axis=0, dtype=np.float64)
                odds = np.exp((pooled[:-1] - pooled[:-1].max()) / pooled[-1])
                best = int(odds.argmax())
                yield self.model.languages[best], float(odds[best] / odds.sum())


@lru_cache(maxsize=1)
def _reader(model: bytes) -> Reader:
    """The worker process's reader for this pickled model, with the words that it has seen."""
    return Reader(pickle.loads(model))


def language_of(text: Column, model: LanguageModel) -> Column:
    """``struct(lang_pred, score)`` of a text column; ``und`` with score 0 for a null text or one without letters."""
    pickled = pickle.dumps(model)

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(_reader(pickled).read(texts.tolist())), columns=["lang_pred", "score"])

    # Spark would read every text a second time for a filter on the result of a deterministic function.
    return identify.asNondeterministic()(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, by its id alone: one in four."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train_on_corpus(docs: DataFrame, first_words: int = 15_000, words_per_task: int = 200_000) -> LanguageModel:
    """Train on every word of all labelled documents that are not held out.

    A first model learns about ``first_words`` of the commonest words of each language. From there each task goes
    through its share of all distinct words, and the model is the average of what the tasks learned. Without any
    labelled document the model has no languages and finds every text undetermined.
    """
    run = Run(docs.sparkSession, "language-model")
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    words = labelled.select(F.col("lang").alias("label"), F.explode(F.split(F.lower("text"), r"\s+")).alias("word")).where("word <> ''")
    words = run.save(words.groupBy("label", "word").agg(F.count("*").alias("n")), "words")
    # Words that occur equally often share what room the commoner ones leave.
    equal = words.groupBy("label", "n").agg(F.count("*").alias("words"))
    room = F.lit(first_words) - F.expr("sum(words) over (partition by label order by n desc)") + F.col("words")
    equal = equal.withColumn("share", room / F.col("words")).where("share > 0")
    first = words.join(F.broadcast(equal), ["label", "n"]).where(F.pmod(F.xxhash64("word"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    first = first.select("label", "word", "n").toPandas().sort_values(["label", "word"])
    model = LanguageModel.train(first["word"].tolist(), first["label"].tolist(), first["n"].to_numpy(float))
    if len(model.languages) > 1:
        model = learn_all_words(model, words, words_per_task)
    run.drop("words")
    return model


def learn_all_words(model: LanguageModel, words: DataFrame, words_per_task: int) -> LanguageModel:
    """Carry ``model`` on over all ``words (label, word, n)``; languages weigh alike, words by the logarithm of ``n``."""
    totals = {r.label: (r.words, r.weight) for r in words.groupBy("label").agg(F.count("*").alias("words"), F.sum(F.log1p("n")).alias("weight")).collect()}
    n_words = sum(n for n, _ in totals.values())
    scale = {label: n_words / len(totals) / weight for label, (_, weight) in totals.items()}

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(model.languages, [w.copy() for w in model.weights])
        adam, n = Adam(own.weights), 0
        for b in batches:
            own.learn(adam, b["word"].tolist(), b["label"].tolist(), np.log1p(b["n"].to_numpy(float)) * b["label"].map(scale).to_numpy(float))
            n += len(b)
        if n:
            yield pd.DataFrame({"n": [n], "weights": [pickle.dumps(own.weights)]})

    dealt = words.repartition(n_words // words_per_task + 1, "word").sortWithinPartitions(F.xxhash64("word"), "word", "label")
    learned = [(r.n / n_words, pickle.loads(r.weights)) for r in dealt.mapInPandas(learn, "n long, weights binary").collect()]
    return LanguageModel(model.languages, [sum(share * w[i] for share, w in learned).astype(np.float32) for i in range(len(model.weights))])


def identified_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document, by a model that never saw the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", language_of(F.col("text"), train_on_corpus(docs)).alias("language"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score")
