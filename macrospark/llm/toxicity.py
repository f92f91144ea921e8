"""Scores texts for toxicity with a string-kernel support vector machine.

The kernel compares words by the letter triples that both contain in the same
order, gaps allowed: a triple counts less the more letters it spans. So an insult
still matches its landmark when letters are inserted into it, and marks between
its letters, or spaces that set them apart, are taken out before.

Nyström landmarks are chosen words: those that the labels tie to toxic texts most
and a spread of others. A word's kernel values with the landmarks, whitened, are
its features for a linear machine. Labels name texts, not sentences, so training
takes from each toxic text the sentence word that the machine itself finds worst,
and trains again. As the kernel is an inner product over triples, the trained
machine folds into one weight for each triple.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macrospark.llm.common import text_slices

#: Texts of either label that training reads at most.
TRAINING_TEXTS = 1_500
LANDMARKS, ROUNDS = 320, 5
#: Letters a triple may span, what each further letter leaves of its weight, and
#: letters of a word that are looked at together; longer words go in overlapping parts.
SPAN, DECAY, WORD = 5, 0.6, 16
#: Words whose values a task remembers; it starts anew beyond that.
REMEMBERED = 400_000

_ALPHABET, _TOP = 40, 6
_NOISE = re.compile(r"[^\w\s]|[\d_]")
_SPACED = re.compile(r"(?<!\w)\w(?:\s\w){3,}(?!\w)")
_STEPS = np.array([(i, j) for j in range(2, SPAN) for i in range(1, j)])


def units(text: str) -> set[str]:
    """The distinct words of a text, without marks and digits and in lower case;
    letters that stand alone in a row count as one word."""
    text = _NOISE.sub("", text.lower())
    found = set(text.split())
    for run in _SPACED.findall(text):
        found.add("".join(run.split()))
    return {part for word in found for part in
            ([word] if len(word) <= WORD else [word[i:i + WORD] for i in range(0, len(word) - WORD // 2, WORD // 2)])}


def triples(words: list[str]) -> Iterator[tuple[float, np.ndarray]]:
    """For each gap pattern its weight and, a row for each word, the codes of the
    letter triples with such gaps (0: none). Word ends count as letters."""
    width = max(map(len, words)) + 2
    letters = np.frombuffer("".join(f"`{w}`".ljust(width) for w in words).encode("utf-32-le"), "<u4")
    letters = letters.reshape(len(words), width).astype(np.int32)
    # ` and a-z have codes of their own; other letters share twelve.
    codes = np.zeros((len(words), width + SPAN), np.int32)
    codes[:, :width] = np.where(letters == 32, 0, np.where(letters < 128, letters - 95, 28 + letters % 12))
    a = codes[:, :width]
    for i, j in _STEPS:
        b, c = codes[:, i:i + width], codes[:, j:j + width]
        yield DECAY ** (j - 2), ((a * _ALPHABET + b) * _ALPHABET + c) * ((a > 0) & (b > 0) & (c > 0))


def inner_products(words: list[str], table: np.ndarray, row: np.ndarray | None = None) -> np.ndarray:
    """Of each word's weighted triples, scaled to length one, with the columns of
    ``table``. It has a row for each triple, or those that ``row`` names for them; the
    first is zero."""
    out = np.zeros((len(words), *table.shape[1:]), np.float32)
    order = sorted(range(len(words)), key=lambda i: len(words[i]))
    for at in range(0, len(order), 2000 if table.ndim == 1 else 200):
        part = order[at:at + (2000 if table.ndim == 1 else 200)]
        total, norm = 0, 0
        for weight, code in triples([words[i] for i in part]):
            total = total + weight * table[code if row is None else row[code]].sum(1)
            norm = norm + weight ** 2 * (code > 0).sum(1)
        out[part] = total / np.sqrt(np.maximum(norm, 1e-9)).reshape(-1, *[1] * (table.ndim - 1))
    return out


@dataclass
class Machine:
    """Weight of each letter triple, and how a text's features make its score."""

    weights: np.ndarray
    bias: float
    scale: np.ndarray

    def values(self, words: list[str]) -> np.ndarray:
        return inner_products(words, self.weights) + self.bias


def text_features(values: np.ndarray) -> np.ndarray:
    """Of a text's word values: a constant, the highest ones, and the number of words."""
    top = np.full(_TOP, -1.5)
    top[:min(_TOP, len(values))] = np.sort(np.partition(values, -_TOP)[-_TOP:] if len(values) > _TOP else values)[::-1]
    return np.array([1.0, *np.clip(top, -1.5, 1.5), np.log1p(len(values)) / 5])


def _svm(x: np.ndarray, y: np.ndarray, cost: float = 20.0) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps; the rarer class weighs more."""
    share = np.sqrt(len(y) / 2 / np.maximum(1, np.where(y > 0, (y > 0).sum(), (y < 0).sum())))
    w = np.zeros(x.shape[1])
    ridge = np.eye(x.shape[1])
    for _ in range(15):
        inside = y * (x @ w) < 1
        xi = x[inside] * share[inside, None]
        w = np.linalg.solve(ridge / cost + xi.T @ x[inside], xi.T @ y[inside])
    return w


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def fit(vocabulary: list[str], texts: list[np.ndarray], toxic: np.ndarray) -> Machine:
    """Trains on labelled texts, each given by the places of its distinct words in the
    vocabulary. Without texts of both labels, every text gets the same low score."""
    if not len(toxic) or toxic.all() or not toxic.any():
        return Machine(np.zeros(_ALPHABET ** 3, np.float32), 0.0, np.array([-4.0, *[0] * (_TOP + 1)]))
    count = lambda label: np.bincount(np.concatenate([t for t, x in zip(texts, toxic, strict=True) if x == label]),
                                      minlength=len(vocabulary))
    bad, good = count(True), count(False)
    tie = np.log((bad + 0.2) / (toxic.sum() + 1)) - np.log((good + 0.2) / ((~toxic).sum() + 1))
    value = np.where(bad > 0, tie, -1) * np.minimum(1, bad / 4)
    words_at = lambda places: [vocabulary[i] for i in places]
    tied = np.argsort(-value, kind="stable")[:LANDMARKS // 2]
    common = np.argsort(-good, kind="stable")[:10 * LANDMARKS:10]
    landmarks = words_at(dict.fromkeys([*tied.tolist(), *common.tolist()]))[:LANDMARKS]

    # Only triples that landmarks have need a row.
    held = np.unique(np.append(0, [c for _, code in triples(landmarks) for c in code.ravel()]))
    row = np.zeros(_ALPHABET ** 3, np.int32)
    row[held] = np.arange(len(held))
    phi = np.zeros((len(held), len(landmarks)), np.float32)
    for weight, code in triples(landmarks):
        np.add.at(phi, (row[code], np.arange(len(landmarks))[:, None]), weight)
    phi[0] = 0
    phi /= np.maximum(np.linalg.norm(phi, axis=0), 1e-9)
    size, vector = np.linalg.eigh((phi.T @ phi).astype(float))
    projected = (phi @ (vector[:, size > 1e-3] / np.sqrt(size[size > 1e-3]))).astype(np.float32)
    features = lambda words: np.column_stack([inner_products(words, projected, row), np.ones(len(words))])

    insults, mild = set(tied[value[tied] > 2].tolist()), set(common.tolist())
    for _ in range(ROUNDS):
        for text, label in zip(texts, toxic, strict=True):
            if len(text):
                worst = text[np.argsort(-value[text])[:3]].tolist()
                if label:
                    insults.update(i for i in worst[:1] if tie[i] > 2)
                else:
                    mild.update(worst)
        places = [*sorted(insults), *sorted(mild - insults)]
        w = _svm(features(words_at(places)), np.where(np.arange(len(places)) < len(insults), 1.0, -1.0))
        weights = np.zeros(_ALPHABET ** 3, np.float32)
        weights[held] = projected @ w[:-1]
        machine = Machine(weights, float(w[-1]), np.zeros(_TOP + 2))
        value = machine.values(vocabulary)
    machine.scale = _logistic(np.stack([text_features(value[t]) for t in texts]), toxic.astype(float))
    return machine


def train(docs: DataFrame, labels: DataFrame) -> Machine:
    """Trains on at most ``TRAINING_TEXTS`` texts of each label, chosen by a hash of
    doc_id. ``labels`` has doc_id and toxic (0 or 1); rows without either are left out."""
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("doc_id is not null and toxic in (0, 1)")
    order = F.xxhash64("doc_id")
    chosen = known.where("toxic = 1").orderBy(order).limit(TRAINING_TEXTS).unionByName(
        known.where("toxic = 0").orderBy(order).limit(TRAINING_TEXTS))

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [rows.column("toxic"), pa.array([sorted(units(t.decode("utf-8", "replace"))) for t in texts],
                                                pa.list_(pa.string()))], ["toxic", "words"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # a bounded number of rows
            .mapInArrow(words, "toxic int, words array<string>").toArrow().combine_chunks())
    if not len(rows):
        return fit([], [], np.zeros(0, bool))
    column = rows["words"].combine_chunks()
    coded = column.flatten().dictionary_encode()
    order = np.argsort(coded.dictionary.to_numpy(zero_copy_only=False))
    place = np.empty(len(order), np.int32)
    place[order] = np.arange(len(order), dtype=np.int32)
    ends = np.cumsum(pc.list_value_length(column).to_numpy())
    texts = np.split(place[coded.indices.to_numpy()], ends[:-1])
    # The order of rows depends on tasks; training must not.
    toxic = rows["toxic"].to_numpy() == 1
    by = sorted(range(len(texts)), key=lambda i: (toxic[i], texts[i].tobytes()))
    return fit(coded.dictionary.take(pa.array(order)).to_pylist(), [texts[i] for i in by], toxic[by])


def score(docs: DataFrame, machine: Machine) -> DataFrame:
    """``docs`` with a new last column ``score``: from 0 to 1, higher where a text is
    likelier toxic. Whole texts are read; null and empty ones get the score of no words.
    ``docs`` needs the column text and has no column score."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, float] = {}
        for rows, texts in text_slices(batches):
            words = [units(t.decode("utf-8", "replace")) for t in texts]
            if len(known) > REMEMBERED:
                known.clear()
            new = list(set().union(*words) - known.keys())
            known.update(zip(new, machine.values(new).tolist(), strict=True))
            x = np.stack([text_features(np.fromiter(map(known.__getitem__, w), float, len(w))) for w in words])
            score = 1 / (1 + np.exp(-np.clip(x @ machine.scale, -30, 30)))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(score)], [*names, "score"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{fields}, score double")
