"""Token ids packed into rows of a fixed length, ready for training."""

from __future__ import annotations

import base64
import os

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from odflow.sources.tables import read_input

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"   # file in the folder that TOKENIZER_DIR names
ROW_LENGTH = 2048
BLOCK_TOKENS = 1 << 21                 # tokens packed together; bounds a task's memory
REMEMBERED = 600_000                   # words whose ids a task remembers before it starts anew
TEXTS_AT_ONCE = 500

PACKED = ("n_tokens int, ids binary, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_offsets array<int>")


class Encoder:
    """Byte-level BPE of whole texts.

    No token crosses a blank between two words, so a batch's texts are split there, each word that is new
    is encoded once, and the ids are put together from the words'. Texts in which a blank stands beside
    other white space are encoded in one piece.
    """

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(t): int(r) for t, r in (line.split() for line in ranks_file.splitlines() if line)}
        self.end_of_text = max(ranks.values()) + 1
        self._bpe = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = np.zeros(self.end_of_text, dtype=np.int64)
        self._bytes[list(ranks.values())] = [len(t) for t in ranks]
        self._known: dict[str, bytes] = {}

    def _whole(self, text: str) -> bytes:
        return np.array(self._bpe.encode_ordinary(text), dtype="<u4").tobytes()

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of each word with a blank before it."""
        ids = np.array(self._bpe.encode_ordinary(" " + " ".join(words)), dtype="<u4")
        word_ends = np.cumsum([1 + len(w.encode("utf-8", "replace")) for w in words])
        ends = 4 * (np.searchsorted(np.cumsum(self._bytes[ids]), word_ends) + 1)
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist()):
            self._known[word] = data[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        if len(self._known) > REMEMBERED:
            self._known.clear()
        split = [text.split(" ") for text in texts]
        new = set().union(*split).difference(self._known)
        odd = {w for w in new if not w or w[0].isspace() or w[-1].isspace()}
        new -= odd
        if new:
            self._learn(list(new))
        out = []
        for text, words in zip(texts, split):
            if odd and not odd.isdisjoint(words):
                ids = self._whole(text)
            else:
                ids = self._whole(words[0]) + b"".join(map(self._known.__getitem__, words[1:]))
            out.append(np.frombuffer(ids, dtype="<u4"))
        return out


class Capacities:
    """Open rows by free space. A segment tree over the possible amounts finds the tightest fit."""

    def __init__(self, length: int):
        self.size = 1 << length.bit_length()
        self.used = [False] * (2 * self.size)
        self.rows: list[list[int]] = [[] for _ in range(self.size)]

    def add(self, free: int, row: int) -> None:
        self.rows[free].append(row)
        node = free + self.size
        while node and not self.used[node]:
            self.used[node] = True
            node >>= 1

    def take(self, need: int) -> tuple[int, int] | None:
        """Removes and returns (free space, row) of the fullest row with room for ``need``."""
        node = need + self.size
        while not self.used[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.size:
            node = 2 * node + (not self.used[2 * node])
        free = node - self.size
        row = self.rows[free].pop()
        while node and not (self.rows[free] if node >= self.size else self.used[2 * node] or self.used[2 * node + 1]):
            self.used[node] = False
            node >>= 1
        return free, row


def best_fit_decreasing(lengths: list[int], length: int) -> list[list[int]]:
    """Rows of piece numbers; longest pieces first, each into the fullest row that still holds it."""
    free, rows = Capacities(length), []
    for piece in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        room, row = free.take(lengths[piece]) or (length, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > lengths[piece]:
            free.add(room - lengths[piece], row)
    return rows


def _packed(pieces: list[tuple], length: int) -> pd.DataFrame:
    out = []
    for row in best_fit_decreasing([len(p[2]) for p in pieces], length):
        ends = np.cumsum([0] + [len(pieces[i][2]) for i in row]).astype(np.int32)
        out.append((int(ends[-1]), np.concatenate([pieces[i][2] for i in row]).astype("<u4").tobytes(), ends, ends[:-1],
                    [pieces[i][0] for i in row], [pieces[i][1] for i in row]))
    return pd.DataFrame(out, columns=["n_tokens", "ids", "cu_seqlens", "position_resets", "doc_ids", "doc_offsets"])


def pack_tokens(docs: DataFrame, vocabulary: str, length: int = ROW_LENGTH, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Rows of at most ``length`` token ids in which every text appears once, whole.

    ``vocabulary`` is the path of a tiktoken rank file. Each document's ids end with one end-of-text id
    (the first id after the vocabulary); longer documents are split into pieces of ``length`` without
    loss. A row has ``ids`` (little-endian 32-bit), ``cu_seqlens`` (where its pieces begin and the last one
    ends), ``position_resets`` (where positions start again at 0), and per piece the document's id and the
    piece's offset in the document. Packing is best-fit decreasing within blocks of about
    ``BLOCK_TOKENS`` ids, so memory is bounded however long the table is.

    Null and empty texts give a lone end-of-text id; repeated rows are packed as often as they occur; a
    null id stays null. Other columns are ignored.
    """
    with open(vocabulary, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches):
        encoder, pieces, held = Encoder(ranks.value), [], 0
        for batch in batches:
            encoded = (ids for at in range(0, len(batch), TEXTS_AT_ONCE)
                       for ids in encoder.encode([t or "" for t in batch["text"][at:at + TEXTS_AT_ONCE]]))
            for doc, ids in zip(batch["id"], encoded):
                ids = np.append(ids, np.uint32(encoder.end_of_text))
                doc = None if pd.isna(doc) else int(doc)
                for at in range(0, len(ids), length):
                    pieces.append((doc, at, ids[at:at + length]))
                held += len(ids)
                if held >= BLOCK_TOKENS:
                    yield _packed(pieces, length)
                    pieces, held = [], 0
        if pieces:
            yield _packed(pieces, length)
    ids = docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text"))
    return ids.mapInPandas(run, PACKED)


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as packed rows of 2,048 token ids."""
    return pack_tokens(read_input(spark, folder, "documents"), default_vocabulary())
