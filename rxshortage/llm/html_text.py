"""Main text of web pages, chosen block by block with the whole page in view.

A page is read as a sequence of leaf blocks, each with the elements it stands in and its
words. Both are turned into hashed vectors; a bidirectional LSTM labels every block as
main text or not. It is trained on made-up layouts filled with phrases of a bounded
sample of the pages.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterable
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxshortage.llm.block_lstm import label, train
from rxshortage.llm.page_layouts import WORDING, layout

_VOID = set("area base br col embed hr img input link meta source track wbr".split())
_INLINE = set("a abbr b bdi bdo br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
              "strong sub sup time tt u var wbr".split())
_HIDDEN = set("head script style template noscript title textarea select svg".split())
# Elements whose start ends an open one of the same name, unless one of _HOLDERS began in between.
_REPEATED = set("p li td tr dt dd option".split())
_HOLDERS = "ul ol table dl div section article blockquote".split()
_SIZE = 48  # of the vectors of paths
INPUTS = _SIZE + len(WORDING) + 2  # of the labeller
_CELLS = 16_384  # blocks, padding included, that are labelled at a time, unless one page has more


def _hashed(tokens: Iterable[str]) -> np.ndarray:
    """The sum of a fixed random direction for each path token."""
    digests = b"".join(blake2b(t.encode(), digest_size=_SIZE // 8).digest() for t in tokens if t not in ("html", "body"))
    bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _SIZE)
    return (2.0 * bits.sum(axis=0) - len(bits)) / _SIZE ** 0.5


class _Blocks(HTMLParser):
    """Collects ``(path vector, text)`` of every block that has text.

    Every open element keeps the vector of its path, and counters tell which elements and
    tokens are open, so that the time for a tag does not depend on how deep it stands.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks, self._text, self._filled, self._hidden = [], [], False, 0
        self._open = [("", (), _hashed([]))]
        self._places, self._tokens = defaultdict(list), Counter()
        self._path = self._open[0][2]

    def _end_block(self) -> None:
        if self._filled:
            self.blocks.append((self._path, " ".join("".join(self._text).split())))
        self._text, self._filled = [], False

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self._end_block()
            if tag == "body" and self._places["head"]:
                self._close("head")
            elif tag in _REPEATED and self._places[tag]:
                if self._places[tag][-1] > max(self._places[h][-1] if self._places[h] else 0 for h in _HOLDERS):
                    self._close(tag)
        elif tag == "br":
            self._text.append(" ")
        if tag not in _VOID:
            marks = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            tokens = {tag, *("." + m for m in re.findall(r"[a-z0-9]+", marks.lower()))}
            new = [t for t in sorted(tokens) if not self._tokens[t]]
            self._tokens.update(tokens)
            self._places[tag].append(len(self._open))
            self._hidden += tag in _HIDDEN
            above = self._open[-1][2]
            self._open.append((tag, tokens, above + _hashed(new) if new else above))

    def _close(self, tag: str) -> None:
        closed = None
        while closed != tag:
            closed, tokens, _ = self._open.pop()
            self._tokens.subtract(tokens)
            self._places[closed].pop()
            self._hidden -= closed in _HIDDEN

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._end_block()
        if self._places[tag]:
            self._close(tag)

    def handle_data(self, data):
        if not self._hidden:
            if not self._filled and not data.isspace():
                self._filled, self._path = True, self._open[-1][2]
            self._text.append(data)


def blocks(html: str | None) -> list[tuple[np.ndarray, str]]:
    """Leaf blocks of a page in order: path vector and text, white space made single."""
    html, parser = html or "", _Blocks()
    last = html.rfind("<")
    if last > html.rfind(">") and re.match("[A-Za-z/!]", html[last + 1:last + 2]):
        html = html[:last]  # a tag that the page's end cuts off
    parser.feed(html)
    parser.close()
    parser._end_block()
    return parser.blocks


def _codes(text: str) -> np.ndarray:
    """A hash of every word, whatever its case and the punctuation around it."""
    return np.array([zlib.crc32(w.strip(".,;:!?()").encode()) for w in text.lower().split()], dtype=np.int64)


class WordVectors:
    """Vectors of hashed words: which kinds of page parts use a word over 30 times as often as ``phrases`` do.

    All other words have the zero vector.
    """

    def __init__(self, phrases: list[str]):
        said = [np.concatenate([_codes(t.replace("{}", " ")) for t in texts]) for texts in WORDING.values()]
        self.known = np.unique(np.concatenate(said))
        usual = self._share(np.concatenate([np.zeros(0, np.int64), *map(_codes, phrases)]))
        self.vectors = np.stack([self._share(codes) > 30 * usual for codes in said], 1).astype(float)

    def _share(self, codes: np.ndarray) -> np.ndarray:
        """How often each known word stands among ``codes``; never quite zero."""
        found = np.searchsorted(self.known, codes[np.isin(codes, self.known)])
        return np.bincount(found, minlength=len(self.known)) / max(1, len(codes)) + 2e-4

    def mean(self, codes: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, codes), len(self.known) - 1)
        return self.vectors[at[self.known[at] == codes]].sum(axis=0) / len(codes)


def _vector(path: np.ndarray, text: str, words: WordVectors) -> np.ndarray:
    """The path, the mean vector of all words, and the length and end of a block."""
    codes = _codes(text)
    return np.concatenate([path, words.mean(codes), [np.log1p(len(codes)) / 4, text[-1:] in ".!?"]])


def _padded(pages: list[list[tuple]], words: WordVectors) -> tuple[np.ndarray, np.ndarray]:
    x = np.zeros((max(map(len, pages), default=0), len(pages), INPUTS), np.float32)
    real = np.zeros(x.shape[:2], dtype=bool)
    for j, page in enumerate(pages):
        for i, (path, text, *_) in enumerate(page):
            x[i, j], real[i, j] = _vector(path, text, words), True
    return x, real


def fit_layouts(phrases: list[str], pages: int = 8000, seed: int = 0) -> tuple[WordVectors, dict[str, np.ndarray]]:
    """Word vectors, and the labeller trained on ``pages`` made-up layouts filled with ``phrases``."""
    chance = random.Random(seed)
    made = [[(_hashed(sorted(set(p))), t, y) for p, t, y in layout(chance, phrases or ["text"])] for _ in range(pages)]
    words = WordVectors(phrases)
    x, real = _padded(made, words)
    truth = np.zeros(real.shape, np.float32)
    for j, page in enumerate(made):
        truth[:len(page), j] = [y for _, _, y in page]
    return words, train(x, real, truth)


def main_text(pages: list[list[tuple]], words: WordVectors, weights: dict[str, np.ndarray]) -> list[str]:
    """The blocks labelled as main text of each page, joined by line breaks."""
    order, out = sorted(range(len(pages)), key=lambda i: -len(pages[i])), [""] * len(pages)
    while order:  # pages of similar length run side by side, a very long one alone
        count = max(1, _CELLS // max(1, len(pages[order[0]])))
        part, order = order[:count], order[count:]
        x, real = _padded([pages[i] for i in part], words)
        keep = label(x, real, weights) >= 0.5 if len(x) else real
        for j, i in enumerate(part):
            out[i] = "\n".join(text for k, (_, text) in enumerate(pages[i]) if keep[k, j])
    return out


def _phrases(batches: Iterable[pa.RecordBatch], words: int) -> Iterable[pa.RecordBatch]:
    """Up to ``words`` neighbouring words from anywhere in every block."""
    for batch in batches:
        for html in batch.column(0):
            found = []
            for _, text in blocks(html.as_py()):
                all_ = text.split()
                start = zlib.crc32(text.encode()) % max(1, len(all_) - words + 1)
                found.append(" ".join(all_[start:start + words]))
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["phrase"])


def extract_text(pages: DataFrame, id_columns: tuple[str, ...] = ("page_id", "url"), html_column: str = "html",
                 sample: int = 200, phrases: int = 4000, phrase_words: int = 60) -> DataFrame:
    """One row per page: its ``id_columns``, main ``text`` and ``n_chars``.

    Null and empty pages, and pages without an article, have an empty text. At most ``sample``
    pages, chosen by a hash of their first id, lend at most ``phrases`` phrases of up to
    ``phrase_words`` words for training. Repeated rows are read each; other columns of ``pages``
    are ignored, whatever their names.
    """
    rows = pages.select(*[pages[c] for c in id_columns], pages[html_column].alias("_html"))
    # Ids are chosen first, so that only the sampled pages travel, and of them only phrases.
    first = pages.select(pages[id_columns[0]].alias("_id"))
    chosen = F.broadcast(first.orderBy(F.xxhash64("_id"), "_id").limit(sample).distinct())
    lenders = rows.join(chosen, rows[id_columns[0]] == chosen["_id"]).select("_html")
    lent = lenders.mapInArrow(lambda batches: _phrases(batches, phrase_words), "phrase string")
    model = fit_layouts([p for p, in lent.orderBy(F.xxhash64("phrase"), "phrase").limit(phrases).collect()])
    schema = ", ".join(f"`{c}` {t}" for c, t in rows.dtypes[:-1])

    def extract(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = main_text([blocks(h.as_py()) for h in part.column(part.num_columns - 1)], *model)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    names=[*id_columns, "text", "n_chars"])
    return rows.mapInArrow(extract, f"{schema}, text string, n_chars bigint")
