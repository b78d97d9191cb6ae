"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from odflow.sources.tables import read_input

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


class CharacterIndex:
    """Converts between code-point and byte positions of UTF-8 text.

    Only characters of more than one byte are recorded: where they start, and how many bytes beyond one they
    and those before them take. Between two of them both positions advance alike, so pure ASCII text needs
    no index at all.
    """

    def __init__(self, data: np.ndarray):
        self.at = np.flatnonzero(data >= 0xC0)
        lead = data[self.at]
        self.excess = np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))
        self.chars = self.at - np.concatenate([[0], self.excess[:-1]])[:len(self.at)]

    def _before(self, starts: np.ndarray, position) -> np.ndarray:
        k = np.searchsorted(starts, position, side="left")
        return np.concatenate([[0], self.excess])[k]

    def to_chars(self, position):
        """Code points before a byte position at which a character starts, or the end."""
        return position - self._before(self.at, position)

    def to_bytes(self, position):
        """Bytes before a code-point position."""
        return position + self._before(self.chars, position)


def unit_ends(data: np.ndarray) -> np.ndarray:
    """Byte positions at which the units of a text end: words with the white space before them, and
    white space at the very end."""
    space = _IS_SPACE[data]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(data)) if len(data) else np.empty(0, np.int64)


def draws(key: str, seed: int) -> list[int]:
    """Four seeded 32-bit draws for a document."""
    digest = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(digest[k:k + 8], 16) for k in range(0, 32, 8)]


def infill(text: bytes, key: str, seed: int, rate: int, suffix_first: int):
    """The example made of one text: number of units, form, characters of prefix and middle, and the output."""
    data = np.frombuffer(text, np.uint8)
    ends = unit_ends(data)
    n = len(ends)
    a, b, chance, order = draws(key, seed)
    if not text or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)) or chance % 100 >= rate:
        return n, "plain", None, None, text
    first, second = (int(ends[k - 1]) if k else 0 for k in sorted((a % (n + 1), b % (n + 1))))
    x, y = CharacterIndex(data).to_chars(np.array([first, second])).tolist()
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if order % 100 < suffix_first:
        return n, "spm", x, y - x, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return n, "psm", x, y - x, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50,
                   suffix_first: int = 80) -> DataFrame:
    """One training example per row: the id column, ``n`` (units of the text), ``form``, ``prefix_chars``,
    ``middle_chars`` (code points) and ``output``.

    Of every 100 texts about ``rate`` are cut at two seeded places between units, of these about ``suffix_first``
    of 100 as ``spm`` (suffix, prefix, middle), the others as ``psm``. The rest stay ``plain``, and so do
    empty texts and those that hold one of the marks. A unit is a word with the white space before it, so no
    word is ever split. Whole texts are used, whatever their length, one at a time.

    Null texts count as empty. The draws depend on the id alone: repeated rows give equal examples, and rows
    without an id draw alike. Other columns are ignored; an empty table gives an empty result.
    """
    kind = docs.schema[id_col].dataType
    out = T.StructType([T.StructField("id", kind), T.StructField("n", T.LongType()), T.StructField("form", T.StringType()),
                        T.StructField("prefix_chars", T.LongType()), T.StructField("middle_chars", T.LongType()),
                        T.StructField("output", T.BinaryType())])
    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]

    def run(batches):
        for batch in batches:
            for at in range(0, len(batch), 256):
                b = batch.slice(at, 256)
                made = [infill(text or b"", key or "", seed, rate, suffix_first)
                        for text, key in zip(b.column("text").to_pylist(), b.column("key").to_pylist())]
                yield pa.RecordBatch.from_arrays([b.column("id"), *map(pa.array, zip(*made), types)], names=out.fieldNames())
    rows = docs.select(F.col(id_col).alias("id"), F.col(id_col).cast("string").alias("key"), F.col(text_col).cast("binary").alias("text"))
    made = rows.mapInArrow(run, out)
    return made.select(F.col("id").alias(id_col), "n", "form", "prefix_chars", "middle_chars", F.col("output").cast("string").alias("output"))


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made of."""
    parts = F.split(output, "<[PSM]>", -1)
    part = lambda k: F.get(parts, F.lit(k))
    return (F.when(form == "psm", F.concat(part(1), part(3), part(2)))
            .when(form == "spm", F.concat(part(2), part(3), part(1))).otherwise(output))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle examples of all documents, as digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_input(spark, folder, "documents"))
    digest = lambda c: F.sha2(c.cast("binary"), 256)
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", digest(F.col("output")).alias("output_sha256"),
                       digest(restored(F.col("output"), F.col("form"))).alias("restored_sha256"))
