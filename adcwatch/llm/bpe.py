"""Byte-level BPE: encode texts to token ids and decode ids back to text.

A text is cut into pieces (words with their leading space, digits, punctuation, white space) and
each piece is merged by a priority queue of merge ranks over a doubly linked list of symbols.
Queue entries that an earlier merge has made stale are skipped.  Decoding concatenates the
vocabulary's byte strings.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import islice

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # Unicode White_Space
PIECES = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: A space before other white space or the end: there, cutting at spaces could change the pieces.
WIDE_GAP = re.compile(rf" (?:[{WHITE}]|\Z)")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in vocabulary files, mapped to the byte:
    visible Latin-1 characters stand for themselves, the others for U+0100 onwards in order."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairVocabulary:
    """A tokenizer file's vocabulary, merge ranks and special tokens."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        to_bytes = lambda token: bytes(letters[c] for c in token)
        self.ids = {to_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.strings = [b""] * (1 + max([*self.ids.values(), *self.special.values()]))
        for token, i in self.ids.items():
            self.strings[i] = token
        for token, i in self.special.items():
            self.strings[i] = token.encode()
        self.byte_ids = [self.ids[bytes([b])] for b in range(256)]
        #: By left id * width + right id: the merge's rank. By rank: the merged id.
        self.width, self.ranks, self.merged = len(self.strings), {}, []
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(to_bytes, merge.split(" ") if isinstance(merge, str) else merge)
            self.ranks[self.ids[left] * self.width + self.ids[right]] = rank
            self.merged.append(self.ids[left + right])

    def merge(self, piece: bytes) -> list[int]:
        """Token ids of one piece."""
        if piece in self.ids and len(piece) == 1:
            return [self.ids[piece]]
        rank_of, width = self.ranks.get, self.width
        symbols = [self.byte_ids[b] for b in piece]
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        #: The rank of the pair that starts at each symbol now; a queue entry with another rank is stale.
        current = [rank_of(a * width + b, -1) for a, b in zip(symbols, symbols[1:])]
        current.append(-1)
        queue = [rank * n + i for i, rank in enumerate(current) if rank >= 0]
        heapify(queue)
        while queue:
            rank, i = divmod(heappop(queue), n)
            if current[i] != rank:
                continue
            symbols[i] = merged = self.merged[rank]
            j = after[i]
            symbols[j] = current[j] = -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                current[i] = rank = rank_of(merged * width + symbols[k], -1)
                if rank >= 0:
                    heappush(queue, rank * n + i)
            else:
                current[i] = -1
            h = before[i]
            if h >= 0:
                current[h] = rank = rank_of(symbols[h] * width + merged, -1)
                if rank >= 0:
                    heappush(queue, rank * n + h)
        return [s for s in symbols if s >= 0]


class Memory(dict):
    """A dictionary that forgets its oldest quarter when it is full."""

    def __init__(self, size: int):
        self.size = size

    def keep(self, key: str, value: bytes) -> bytes:
        if len(self) >= self.size:
            for old in list(islice(self, self.size // 4)):
                del self[old]
        self[key] = value
        return value


class Encoder:
    """Encodes texts to ids, packed as little-endian 32-bit integers.

    Words repeat, so the ids of pieces and of whole space-separated chunks are remembered."""

    def __init__(self, vocabulary: BytePairVocabulary):
        self.merge, self.special = vocabulary.merge, vocabulary.special
        self.pieces, self.chunks = Memory(600_000), Memory(300_000)
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if self.special else None

    def _piece(self, piece: str) -> bytes:
        ids = array("I", self.merge(piece.encode())).tobytes()
        return self.pieces.keep(piece, ids) if len(piece) < 64 else ids

    def _chunk(self, chunk: str) -> bytes:
        known = self.pieces.get
        ids = b"".join([known(p) or self._piece(p) for p in PIECES.findall(chunk)])
        return self.chunks.keep(chunk, ids) if len(chunk) < 64 else ids

    def _ordinary(self, text: str) -> bytes:
        if not text:
            return b""
        if WIDE_GAP.search(text):
            return b"".join([self.pieces.get(p) or self._piece(p) for p in PIECES.findall(text)])
        known, new = self.chunks.get, self._chunk
        first, *rest = text.split(" ")
        head = new(first) if first else b""
        return head + b"".join([known(c) or new(c) for c in map(" ".__add__, rest)])

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.cut is None or not any(s in text for s in self.special):
            return self._ordinary(text)
        parts = self.cut.split(text)
        return b"".join(
            array("I", [self.special[p]]).tobytes() if p in self.special else self._ordinary(p) for p in parts
        )


@lru_cache(maxsize=2)
def load_encoder(path: str) -> tuple[BytePairVocabulary, Encoder]:
    """The vocabulary and encoder of a tokenizer file, shared by all tasks of a Python worker."""
    vocabulary = BytePairVocabulary(path)
    return vocabulary, Encoder(vocabulary)


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode and decode every text: (id, token_ids array<int>, decoded string), one row per row.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file that every executor can read.
    Special tokens in a text become their own ids.  A null or empty text has no tokens and decodes
    to an empty text; null ids, repeated rows and texts of any length pass through."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, encoder = load_encoder(tokenizer)
        strings = vocabulary.strings
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.iloc[at : at + 500]
                ids = [np.frombuffer(encoder.encode(t), "<i4") for t in part["text"]]
                decoded = [b"".join([strings[i] for i in x.tolist()]).decode("utf-8", "replace") for x in ids]
                yield pd.DataFrame({"id": part["id"].array, "token_ids": ids, "decoded": decoded})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(run, f"id {kind}, token_ids array<int>, decoded string").withColumnRenamed("id", id_col)


def encoding_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document the token count and SHA-256 digests of its ids and of the decoded text, to
    compare encodings between runs, versions or libraries without moving the ids."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [hashlib.sha256(",".join(map(str, x.tolist())).encode()).hexdigest() for x in batch["token_ids"]]
            decoded = [hashlib.sha256(x.encode()).hexdigest() for x in batch["decoded"]]
            sizes = batch["token_ids"].map(len)
            yield pd.DataFrame({"id": batch["id"], "n_tokens": sizes, "ids_sha256": ids, "decoded_sha256": decoded})

    rows = encoded.withColumnRenamed(id_col, "id")
    kind = rows.schema["id"].dataType.simpleString()
    out = rows.mapInPandas(run, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("id", id_col)
