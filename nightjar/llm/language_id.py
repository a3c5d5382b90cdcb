"""Language identification with averaged subword embeddings and a linear softmax.

A word is the average of the embeddings of its character n-grams, hashed into buckets; a text is the
average of its words. Embeddings and softmax weights are trained together by stochastic gradient
descent in numpy, on random stretches of the sampled documents, so short texts are learned too.

The probabilities are then calibrated: a temperature is fitted on a part of the sample that training
did not see, and the rejection threshold is the score that only ``reject_rate`` of that part falls
below. Prediction needs one row of class scores per bucket, which is sent to the tasks.

The training sample is bounded: ``SAMPLE_ROWS`` labelled documents of at most ``SAMPLE_CHARS``
characters, those with the smallest id hashes. Every whole text is predicted.

Defined cases: a text that is NULL or has no letter is ``und`` with score 0 and is rejected. A
language that the sample lacks is never predicted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightjar.llm.batches import chunks, sums, words_of

SAMPLE_ROWS = 2000
SAMPLE_CHARS = 20_000
BUCKETS = 1 << 16
DIMENSIONS = 16
UNKNOWN = "und"
# Distinct words whose scores a task remembers before it starts afresh.
REMEMBERED = 300_000
NEW_WORDS = 10_000
# Texts are scored in pieces of about this many bytes.
PIECE_BYTES = 2 << 20


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # buckets x languages, embeddings times softmax weights
    bias: np.ndarray
    temperature: float
    threshold: float


def subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the character n-grams (1 to 4) of words with their ends marked.

    One row per character and one column per length, -1 where the n-gram would leave the word; and
    the rows at which the words begin and end.
    """
    marked = [f"<{w.lower()}>" for w in words]
    bounds = np.concatenate([[0], np.cumsum([len(w) for w in marked])]).astype(np.int64)
    text = np.frombuffer("".join(marked).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(text))
    out = np.full((len(text), 4), -1, dtype=np.int64)
    grams = np.zeros(len(text) + 1, dtype=np.uint64)
    for n in range(1, min(4, len(text)) + 1):
        grams = grams[:-1] * np.uint64(0x100000001B3) + text[n - 1:] + np.uint64(n)
        mixed = (grams ^ (grams >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
        out[:len(grams), n - 1] = np.where(left[:len(grams)] >= n, (mixed % np.uint64(BUCKETS)).astype(np.int64), -1)
    return out, bounds


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(texts: list[str], labels: list[str], epochs: int = 4, rate: float = 0.5, reject_rate: float = 0.002,
          seed: int = 7) -> Model:
    """Fit the model on these texts; every fifth one is left for the calibration. Without texts it knows no language."""
    languages = sorted(set(labels))
    if not languages:
        return Model([], np.zeros((BUCKETS, 0), dtype=np.float32), np.zeros(0), 1.0, 0.0)
    rng = np.random.default_rng(seed)
    docs = [(words, languages.index(label)) for text, label in zip(texts, labels) if (words := text.split())]

    def stretch(words: list[str]) -> np.ndarray:
        n = min(len(words), int(rng.integers(2, 60)))
        at = int(rng.integers(0, len(words) - n + 1))
        found = subwords(words[at:at + n])[0]
        return found[found >= 0]

    emb = rng.uniform(-1 / DIMENSIONS, 1 / DIMENSIONS, (BUCKETS, DIMENSIONS))
    out, bias = np.zeros((DIMENSIONS, len(languages))), np.zeros(len(languages))
    learn = [d for i, d in enumerate(docs) if i % 5]
    # Every language is seen equally often: texts of a rare one come round again, at other stretches.
    own = [found for y in range(len(languages)) if len(found := np.flatnonzero([label == y for _, label in learn]))]
    most = max(map(len, own), default=0)
    steps, step = max(1, epochs * most * len(own)), 0
    for _ in range(epochs):
        for i in rng.permutation(np.concatenate([np.resize(rng.permutation(found), most) for found in own] or [[]])).astype(int):
            words, y = learn[i]
            at = stretch(words)
            lr = rate * (1 - step / steps)
            hidden = emb[at].mean(axis=0)
            error = _softmax(hidden @ out + bias)
            error[y] -= 1
            back = out @ error
            out -= lr * np.outer(hidden, error)
            bias -= lr * 0.1 * error
            # Each distinct n-gram of the stretch moves once.
            emb[at] -= lr * back / DIMENSIONS
            step += 1
    scores = emb @ out
    held = [(scores[stretch(words)].mean(axis=0) + bias, y) for words, y in docs[::5] for _ in range(4)]
    if not held:
        return Model(languages, scores.astype(np.float32), bias, 1.0, 0.0)
    logits, truth = np.array([x for x, _ in held]), np.array([y for _, y in held])
    loss = {t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
    temperature = min(loss, key=loss.get)
    threshold = float(np.quantile(_softmax(logits / temperature).max(axis=1), reject_rate))
    return Model(languages, scores.astype(np.float32), bias, float(temperature), min(threshold, 0.5))


def train_on(docs: DataFrame, usable: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang",
             rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> Model:
    """Fit the model on a bounded sample of the labelled rows for which ``usable`` holds.

    The languages share the ``rows`` alike, so a rare one is learned as well as a frequent one. Of a long
    text the first ``chars`` characters are enough to learn from.
    """
    text = F.substring(text_col, 1, chars)
    labelled = (docs.where(usable & F.col(label_col).isNotNull() & F.rlike(text, F.lit(r"\p{L}")))
                .select(F.xxhash64(id_col, text_col).alias("order"), text.alias("text"), F.col(label_col).alias("label")))
    # The hashes alone find the sample; then only its texts reach the driver.
    hashes = labelled.select("label", "order").distinct()
    share = max(1, rows // max(1, hashes.select("label").distinct().count()))
    first = hashes.withColumn("place", F.row_number().over(Window.partitionBy("label").orderBy("order"))).where(F.col("place") <= share)
    last = {r[0]: r[1] for r in first.groupBy("label").agg(F.max("order")).limit(rows).collect()}
    chosen = F.lit(False)
    for label, order in last.items():
        chosen = chosen | ((F.col("label") == label) & (F.col("order") <= F.lit(order)))
    sample = labelled.where(chosen).groupBy("label", "order").agg(F.min("text").alias("text")).orderBy("order", "label").collect()
    return train([r.text for r in sample], [r.label for r in sample])


def predict(text: Column, model: Model) -> Column:
    """A struct ``language, score, accepted`` for each whole text; ``und`` where there is nothing to go by."""
    nothing = F.struct(F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    if not model.languages:
        return nothing

    @F.arrow_udf("language string, score double, accepted boolean")
    def classify(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        # Class scores and a count of 1 for each bucket. The last row, all 0, stands for "no n-gram".
        by_bucket = np.pad(np.column_stack([model.scores, np.ones(BUCKETS)]), ((0, 1), (0, 0)))
        table = nothing_known = np.zeros((0, by_bucket.shape[1]))
        names = pa.array(model.languages, type=pa.string())
        for part in parts:
            batch = pa.RecordBatch.from_arrays([part], names=["text"])
            found = [np.zeros((0, len(names)))]
            for piece in chunks([batch], "text", PIECE_BYTES):
                words = words_of(piece.column("text"))
                if len(known) > REMEMBERED:
                    known, table = {}, nothing_known
                new = [w for w in words.distinct if w not in known]
                for i in range(0, len(new), NEW_WORDS):
                    some = new[i:i + NEW_WORDS]
                    known.update(zip(some, range(len(table), len(table) + len(some))))
                    grams, ends = subwords(some)
                    table = np.concatenate([table, sums(by_bucket[grams].sum(axis=1), ends)])
                place = np.fromiter(map(known.__getitem__, words.distinct), dtype=np.int64, count=len(words.distinct))
                total = sums(table[place[words.codes]], words.bounds)
                found.append(_softmax((total[:, :-1] / np.maximum(total[:, -1:], 1) + model.bias) / model.temperature))
            p = np.concatenate(found)
            score = p.max(axis=1)
            yield pa.StructArray.from_arrays(
                [names.take(pa.array(p.argmax(axis=1))), pa.array(score), pa.array(score >= model.threshold)],
                names=["language", "score", "accepted"])

    found = classify(F.coalesce(text, F.lit("")))
    return F.when(F.rlike(text, F.lit(r"\p{L}")), found).otherwise(nothing)


def held_out(id_col: Column) -> Column:
    """True for the fifth of the documents that is never learned from; NULL ids belong to it."""
    return F.coalesce(F.pmod(F.crc32(id_col.cast("string")), F.lit(5)) == 0, F.lit(True))


def keep_recognised(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "lang") -> DataFrame:
    """The documents whose language is recognised, with all columns; the labelled ones among them teach the model.

    Where no document is labelled, nothing can be told apart and all documents stay.
    """
    model = train_on(docs, ~held_out(F.col(id_col)), id_col, text_col, label_col)
    if not model.languages:
        return docs
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    return docs.select(row, predict(F.col(text_col), model).alias("found")).where("found.accepted").select("row.*")
