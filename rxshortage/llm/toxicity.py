"""Toxic spans and document scores from a linear-chain conditional random field.

Documents come with one label each; tokens are labelled from them: a word is tagged toxic
if it stands in a toxic document and it, or its beginning, is found almost only in toxic
ones. The field learns from these tags, reads every token of a text and gives each the
probability of being toxic; a document scores as high as its most toxic token.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.llm.byte_bpe import grouped
from rxshortage.llm.chain_crf import fit_weights, marginals

_WORD = re.compile(r"[^\W\d_]+")
_STEMS = range(4, 8)  # lengths of word beginnings that serve as features
_SIDE = 8  # tokens on either side of a training example


def _features(word: str) -> list[str]:
    """The lower-case word itself and its beginnings."""
    return [word + "$", *[word[:n] for n in _STEMS if n <= len(word)]]


@dataclass
class ToxicityModel:
    """Log-potentials of the toxic tag: ``weights`` per feature on top of ``base`` for any
    token, the tag ``transitions``, and the ``start`` weight."""

    weights: dict
    base: float
    transitions: np.ndarray
    start: float

    def potential(self, word: str) -> float:
        get = self.weights.get
        return self.base + sum([get(f, 0.0) for f in _features(word)])


def toxic_features(texts: list[list[str]], toxic: list[bool]) -> set[str]:
    """Features that mark toxic words, from the words of labelled documents.

    A feature counts once for every different word it follows in toxic documents, so words
    that merely stand in many copies of one toxic document count little. At least nine in
    ten of its uses must be in toxic documents, and more than chance would give one
    feature among all that toxic documents have.
    """
    places = {pair for words, label in zip(texts, toxic) if label for pair in zip([""] + words, words)}
    bad = Counter(f for _, w in places for f in _features(w))
    total, bad = len(bad), {f: n for f, n in bad.items() if n > 2}
    known: dict[str, list[str]] = {}
    good = Counter()
    for words, label in zip(texts, toxic):
        if not label:
            own = set(words)
            for w in own.difference(known):
                known[w] = [f for f in _features(w) if f in bad]
            good.update({f for w in own for f in known[w]})
    share = (sum(toxic) + 1) / (len(toxic) + 2)

    def surprise(n: int, m: int) -> float:
        """Log-odds against ``n`` toxic of ``n + m`` uses arising by chance."""
        p = n / (n + m)
        return n * np.log(p / share) + (m * np.log((1 - p) / (1 - share)) if m else 0.0)
    return {f for f, n in bad.items() if n >= 9 * good[f] and surprise(n, good[f]) > np.log(total) + 3}


def fit_tokens(texts: list[str], toxic: list[bool], seed: int = 0, examples: int = 4) -> ToxicityModel:
    """Learns from whole labelled texts. Without toxic words no token is ever toxic.

    At most ``examples`` toxic words of a document, drawn at random from all it has, become
    training examples with the tokens around them, and one word from anywhere in it.
    """
    one: dict[str, str] = {}  # every word is held once, however often it occurs
    split = [[one.setdefault(w, w) for w in map(str.lower, _WORD.findall(t))] for t in texts]
    marks = toxic_features(split, toxic)
    bad = {w for own, label in zip(split, toxic) if label for w in set(own) if not marks.isdisjoint(_features(w))}
    chance, windows = np.random.default_rng(seed), []
    for words, label in zip(split, toxic):
        marked = [w in bad for w in words]
        if not words or label and not any(marked):
            continue  # the label gives no hint which token it means
        centres = chance.permutation(np.flatnonzero(marked))[:examples].tolist() + chance.integers(0, len(words), 1).tolist()
        for c in centres:
            at = range(c - _SIDE, c + _SIDE + 1)
            windows.append([(words[i], label and marked[i]) if 0 <= i < len(words) else ("", False) for i in at])
    if not any(t for window in windows for _, t in window):
        return ToxicityModel({}, -30.0, np.zeros((2, 2)), 0.0)
    # 0: no feature, 1: any token
    counts = Counter(f for window in windows for w, _ in window if w for f in _features(w))
    numbers = {f: i for i, f in enumerate(sorted(f for f, n in counts.items() if n > 2), 2)}
    rows = np.zeros((len(windows), 2 * _SIDE + 1, len(_STEMS) + 2), dtype=np.int32)
    for i, window in enumerate(windows):
        for j, (w, _) in enumerate(window):
            own = [1, *(numbers.get(f, 0) for f in _features(w) if w)]
            rows[i, j, :len(own)] = own
    truth = np.array([[t for _, t in window] for window in windows])
    weights, transitions, start = fit_weights(rows, truth, len(numbers) + 2)
    return ToxicityModel({f: float(weights[i]) for f, i in numbers.items()}, float(weights[1]), transitions, start)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label_column: str = "toxic", id_column: str = "doc_id",
                 text_column: str = "text", sample: int = 6_000, longest: int = 100_000) -> ToxicityModel:
    """Learns from at most ``sample`` labelled documents, chosen by a hash of their id.

    Rows of ``labels`` without a label or id are left out. So are texts of more than
    ``longest`` characters, which bounds what the driver holds; they are scored like others.
    """
    chosen = (labels.select(labels[id_column].alias("id"), labels[label_column].cast("boolean").alias("label"))
              .dropna().orderBy(F.xxhash64("id"), "id").limit(sample))
    texts = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    short = texts.where(F.col("text").isNull() | (F.length("text") <= longest))
    rows = short.join(F.broadcast(chosen), "id").collect()  # at most ``sample`` documents
    rows = sorted(rows, key=lambda r: (r["id"], r["label"], r["text"] or ""))
    return fit_tokens([r["text"] or "" for r in rows], [r["label"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text",
                   span_threshold: float = 0.5) -> DataFrame:
    """One row per document: id, ``score`` (0 to 1) and toxic ``spans``.

    ``spans`` lists start and end (characters, end exclusive) of every run of tokens with
    a probability of at least ``span_threshold``. Texts without words, null ones too, have
    score 0 and no spans. Repeated rows are scored each; other columns of ``docs`` are
    ignored, whatever their names.
    """
    rows = docs.select(docs[id_column], docs[text_column])

    def score(batches):
        known: dict[str, float] = {}
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in grouped(map(len, texts)):
                words = [_WORD.findall(t) for t in texts[part]]
                if len(known) > 500_000:
                    known.clear()
                for w in {w for own in words for w in own}.difference(known):
                    known[w] = model.potential(w.lower())
                lengths = np.array([len(own) for own in words], dtype=np.int64)
                u = np.fromiter((known[w] for own in words for w in own), dtype=float, count=int(lengths.sum()))
                p = marginals(u, lengths, model.transitions, model.start)
                ends, scores = np.cumsum(lengths), np.zeros(len(words))
                if len(p):
                    scores[lengths > 0] = np.maximum.reduceat(p, (ends - lengths)[lengths > 0])
                spans = [_spans(t, p[e - n:e] >= span_threshold) for t, e, n in zip(texts[part], ends, lengths)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(scores), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))],
                    names=[id_column, "score", "spans"])
    return rows.mapInArrow(
        score, f"`{id_column}` {dict(rows.dtypes)[id_column]}, score double, spans array<struct<start:int,end:int>>")


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Joins neighbouring toxic tokens into stretches of the text."""
    if not toxic.any():
        return []
    places, out = [m.span() for m in _WORD.finditer(text)], []
    for i in np.flatnonzero(toxic).tolist():
        if out and i and toxic[i - 1]:
            out[-1]["end"] = places[i][1]
        else:
            out.append({"start": places[i][0], "end": places[i][1]})
    return out
