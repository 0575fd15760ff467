"""Byte-level BPE encoding and decoding of whole documents.

The vocabulary comes from a tokenizer definition file (JSON, byte-level BPE with the
usual contraction/letter/number/symbol split). A text is encoded exactly as one piece:

* Texts are cut at places where the split pattern always starts a new piece, and the
  parts are encoded in parallel threads.
* Text that the pattern does not split (a long run of letters, symbols or blanks) is
  encoded by tree concatenation: both halves are encoded on their own, then a window
  around the join is encoded again, and grows until its first and last token are those
  of the left and the right half. Every pair of neighbouring tokens is then one that BPE
  itself produces side by side, which makes the joined sequence the encoding of the whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame

# The split pattern of byte-level BPE vocabularies: contractions, letters, numbers, symbols, blanks.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A single space between two visible characters always opens a new piece of that pattern.
_PIECE_START = regex.compile(r"(?<=\S) (?=\S)")
# Texts handled at a time bound the memory of a task, whatever the size of an Arrow batch.
_GROUP_CHARS = 2_000_000


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in of each byte in vocabulary files, mapped to the byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the code points
    from 256 on, in order.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _character_start(data: bytes, at: int) -> int:
    """The last start of a UTF-8 character at or before ``at``."""
    while 0 < at < len(data) and data[at] & 0xC0 == 0x80:
        at -= 1
    return int(at)


class ByteBPE:
    """Encoder and decoder of one vocabulary; ``leaf_bytes`` is the longest text encoded at once."""

    def __init__(self, definition: bytes, leaf_bytes: int = 65_536, threads: int = 2):
        spec = json.loads(definition)
        split = spec.get("pre_tokenizer") or {}
        if (spec["model"].get("type") != "BPE" or split.get("type") != "ByteLevel"
                or split.get("add_prefix_space") or not split.get("use_regex", True)
                or spec.get("normalizer")):
            raise ValueError("a byte-level BPE definition without normalizer or prefix space is needed")
        alphabet = byte_alphabet()
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        ranks = {bytes(alphabet[c] for c in token): i
                 for token, i in spec["model"]["vocab"].items() if token not in self.special}
        self._bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                      special_tokens=self.special)
        # The same merges over text taken as one piece, for what the pattern keeps together.
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})
        self._split = regex.compile(SPLIT)
        self._marks = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.leaf_bytes = leaf_bytes
        self._threads = threads
        by_id = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in self.special.items()}
        table = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.token_bytes = np.array([len(b) for b in table], dtype=np.int64)
        self._starts = np.concatenate([[0], np.cumsum(self.token_bytes)[:-1]])
        self._table = np.frombuffer(b"".join(table), dtype=np.uint8)

    # Encoding ---------------------------------------------------------------------

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one whole text; special strings in it become their own token."""
        return self.encode_batch([text])[0]

    def encode_batch(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text; the parts of long ones are encoded in parallel."""
        parts = [list(self._parts(t)) for t in texts]
        with ThreadPoolExecutor(self._threads) as pool:
            ids = pool.map(self._encode_part, [p for own in parts for p in own], chunksize=64)
            return [own[0] if len(own) == 1 else np.concatenate(own)
                    for own in ([next(ids) for _ in own] for own in parts)]

    def _parts(self, text: str) -> Iterator[str]:
        """Cuts a text where a new piece surely starts, once each part is a leaf long."""
        start = 0
        while len(text) - start > self.leaf_bytes:
            cut = _PIECE_START.search(text, start + self.leaf_bytes)
            if not cut:
                break
            yield text[start:cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def _encode_part(self, part: str) -> np.ndarray:
        if len(part) <= 2 * self.leaf_bytes:
            return self._bpe.encode_to_numpy(part, allowed_special="all").astype(np.int32)
        # Only text with hardly any piece starts comes here: encode piece by piece.
        out, at = [], 0
        for mark in [*(self._marks.finditer(part) if self._marks else ()), None]:
            for piece in self._split.finditer(part, at, mark.start() if mark else len(part)):
                out.append(self.encode_unsplit(piece.group().encode()))
            if mark:
                out.append(np.array([self.special[mark.group()]], dtype=np.int32))
                at = mark.end()
        return np.concatenate(out) if out else np.zeros(0, dtype=np.int32)

    def _merge(self, data: bytes) -> np.ndarray:
        return self._whole.encode_to_numpy(data.decode()).astype(np.int32)

    def encode_unsplit(self, data: bytes) -> np.ndarray:
        """Token ids of a text (UTF-8) that the pattern keeps together, by tree concatenation."""
        if len(data) <= self.leaf_bytes:
            return self._merge(data)
        leaves = -(-len(data) // self.leaf_bytes)
        edges = sorted({_character_start(data, len(data) * i // leaves) for i in range(leaves + 1)})
        with ThreadPoolExecutor(self._threads) as pool:
            level = list(pool.map(lambda e: self._merge(data[e[0]:e[1]]), zip(edges, edges[1:])))
        while len(level) > 1:
            joined = [self._join(data, edges[i], edges[i + 1], edges[i + 2], level[i], level[i + 1])
                      for i in range(0, len(level) - 1, 2)]
            level = joined + level[len(joined) * 2:]
            edges = edges[::2] if edges[-1] == edges[::2][-1] else [*edges[::2], edges[-1]]
        return level[0]

    def _join(self, data: bytes, start: int, seam: int, end: int, left: np.ndarray,
              right: np.ndarray) -> np.ndarray:
        """Joins the encodings of ``data[start:seam]`` and ``data[seam:end]``."""
        left_at = start + np.concatenate([[0], np.cumsum(self.token_bytes[left])])
        right_at = seam + np.concatenate([[0], np.cumsum(self.token_bytes[right])])
        reach = 64
        while True:
            i = max(0, int(np.searchsorted(left_at, seam - reach, side="right")) - 1)
            j = min(len(right), int(np.searchsorted(right_at, seam + reach)))
            while _character_start(data, left_at[i]) != left_at[i]:
                i -= 1
            while _character_start(data, right_at[j]) != right_at[j]:
                j += 1
            window = self._merge(data[left_at[i]:right_at[j]])
            if (i == 0 or window[0] == left[i]) and (j == len(right) or window[-1] == right[j - 1]) \
                    and (len(window) > 1 or (i == 0 and j == len(right))):
                return np.concatenate([left[:i], window, right[j:]])
            reach *= 2

    # Decoding ---------------------------------------------------------------------

    def decode_bytes(self, ids: np.ndarray) -> bytes:
        """The bytes of a token sequence, gathered from the vocabulary in one step."""
        sizes = self.token_bytes[ids]
        ends = np.cumsum(sizes)
        if not len(ids) or not ends[-1]:
            return b""
        return self._table[np.arange(ends[-1]) + np.repeat(self._starts[ids] - ends + sizes, sizes)].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of a token sequence, special tokens included; broken UTF-8 is replaced."""
        return self.decode_bytes(ids).decode("utf-8", "replace")


@lru_cache(maxsize=4)
def load(definition: bytes, leaf_bytes: int = 65_536) -> ByteBPE:
    """The encoder of a definition, kept for the life of the process."""
    return ByteBPE(definition, leaf_bytes)


def read_definition(path: str) -> bytes:
    """Reads a tokenizer definition where the job starts; tasks receive its content."""
    with open(path, "rb") as f:
        return f.read()


def grouped(sizes: Iterator[int], limit: int = _GROUP_CHARS) -> Iterator[slice]:
    """Slices of neighbouring rows whose sizes add up to about ``limit``."""
    start = total = end = 0
    for end, size in enumerate(sizes, 1):
        total += size
        if total >= limit:
            yield slice(start, end)
            start, total = end, 0
    if start < end:
        yield slice(start, end)


def encode_documents(docs: DataFrame, definition: bytes, id_column: str = "doc_id",
                     text_column: str = "text", leaf_bytes: int = 65_536) -> DataFrame:
    """One row per document: its id, ``n_tokens`` and the token ``ids`` of its whole text.

    A null text counts as empty and has no tokens. Repeated rows are encoded each; other
    columns of ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(docs[id_column], docs[text_column])
    kind = dict(rows.dtypes)[id_column]

    def encode(batches):
        bpe = load(definition, leaf_bytes)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for part in grouped(map(len, texts)):
                ids = bpe.encode_batch(texts[part])
                sizes = np.array([len(i) for i in ids], dtype=np.int64)
                offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part], pa.array(sizes),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))],
                    names=[id_column, "n_tokens", "ids"])
    return rows.mapInArrow(encode, f"`{id_column}` {kind}, n_tokens bigint, ids array<int>")


def decode_documents(encoded: DataFrame, definition: bytes) -> DataFrame:
    """``encoded`` with its ``ids`` decoded into a further column ``decoded``."""
    schema = ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes)

    def decode(batches):
        bpe = load(definition)
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("ids"))
            ends = column.offsets.to_numpy()
            flat = column.values.to_numpy(zero_copy_only=False)
            for part in grouped(np.diff(ends), _GROUP_CHARS // 2):
                texts = [bpe.decode(flat[a:b]) for a, b in zip(ends[part], ends[part.start + 1:part.stop + 1])]
                yield pa.RecordBatch.from_arrays([*batch.slice(part.start, part.stop - part.start).columns, pa.array(texts, pa.string())],
                                                 names=[*batch.schema.names, "decoded"])
    return encoded.mapInArrow(decode, f"{schema}, decoded string")
