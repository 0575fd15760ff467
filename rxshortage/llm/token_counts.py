"""Token counts of whole documents, huge ones included.

A document longer than one chunk is encoded in overlapping chunks. Two neighbouring
chunks are spliced at a place inside their overlap where both have a token boundary and
the text has a single space between two visible characters: the split pattern always
starts a new piece there, so what follows is encoded alike whatever came before. Where
an overlap has no such place, it is widened until it has one or the text ends.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from rxshortage.llm.byte_bpe import ByteBPE, grouped, load

_PIECE_START = regex.compile(r"(?<=\S) (?=\S)")


def _encode(bpe: ByteBPE, text: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of a chunk and their start offsets in bytes."""
    ids = bpe.encode(text)
    return ids, np.concatenate([[0], np.cumsum(bpe.token_bytes[ids])])


def count_long(bpe: ByteBPE, text: str, chunk: int, overlap: int) -> int:
    """Number of tokens of ``text`` from chunks of about ``chunk`` characters."""
    total, start = 0, 0
    while len(text) - start > chunk:
        width, end = overlap, start + chunk
        _, left = _encode(bpe, text[start:end])
        splice = None
        while splice is None and end - width > start:
            begin, stop = end - width, min(len(text), end + width)
            _, right = _encode(bpe, text[begin:stop])
            lead = len(text[start:begin].encode())
            for place in _PIECE_START.finditer(text, begin + 1, end - 1):
                at = len(text[begin:place.start()].encode())
                i, j = np.searchsorted(left, lead + at), np.searchsorted(right, at)
                if left[i] == lead + at and right[j] == at:
                    splice = (place.start(), int(i))
                    break
            width *= 2
        if splice is None:  # no piece starts in the whole chunk: take a longer one
            place = _PIECE_START.search(text, end)
            if not place:
                break
            splice = (place.start(), len(bpe.encode(text[start:place.start()])))
        start, total = splice[0], total + splice[1]
    return total + len(bpe.encode(text[start:]))


def count_tokens(docs: DataFrame, definition: bytes, id_column: str = "doc_id", text_column: str = "text",
                 chunk: int = 32_768, overlap: int = 256) -> DataFrame:
    """One row per document: its id, ``n_bytes`` (UTF-8) and ``n_tokens`` of the whole text.

    A null text counts as empty (0 and 0). Repeated rows are counted each; other columns
    of ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(docs[id_column], docs[text_column])
    kind = dict(rows.dtypes)[id_column]

    def count(batches):
        bpe = load(definition)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            counts = np.zeros(len(texts), dtype=np.int64)
            for part in grouped(map(len, texts)):
                short = [i for i in range(part.start, part.stop) if len(texts[i]) <= chunk]
                counts[short] = [len(ids) for ids in bpe.encode_batch([texts[i] for i in short])]
                for i in set(range(part.start, part.stop)).difference(short):
                    counts[i] = count_long(bpe, texts[i], chunk, overlap)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(counts)],
                names=[id_column, "n_bytes", "n_tokens"])
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes bigint, n_tokens bigint")
