"""Fill-in-the-middle examples: exact round trips, on texts made up for the test."""

import re

import numpy as np
from pyspark.sql import functions as F

from odflow.llm import infilling

UNITS = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
TEXTS = [None, "", " ", "one", "one  two\n", " é 字 \U0001F600x y", "a <S> b", "  lead and trail \t", "ü" * 50 + " z " * 40,
         " ".join(f"w{i}字" for i in range(40_000))]


def test_character_index_matches_python():
    for text in filter(None, TEXTS[:-1]):
        index = infilling.CharacterIndex(np.frombuffer(text.encode(), np.uint8))
        for k in range(len(text) + 1):
            at = len(text[:k].encode())
            assert (index.to_bytes(k), index.to_chars(at)) == (at, k)


def test_examples_match_python_and_restore_the_text(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "x") for i in range(200)] + [(3, TEXTS[3], "x"), (None, "no id", "x")]
    made = infilling.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string, form string"))
    got = made.withColumn("back", infilling.restored(F.col("output"), F.col("form"))).collect()
    texts = dict((i, t or "") for i, t, _ in rows)
    assert len(got) == len(rows) and {r.form for r in got} == {"plain", "psm", "spm"}
    for r in got:
        text = texts[r.doc_id]
        units = UNITS.findall(text)
        assert r.back == text and r.n == len(units)
        a, b, chance, order = infilling.draws("" if r.doc_id is None else str(r.doc_id), 42)
        if not text or "<S>" in text or chance % 100 >= 50:
            assert (r.form, r.output, r.prefix_chars, r.middle_chars) == ("plain", text, None, None)
            continue
        low, high = sorted((a % (len(units) + 1), b % (len(units) + 1)))
        prefix, middle, suffix = ("".join(units[x:y]) for x, y in ((0, low), (low, high), (high, None)))
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        assert r.output == (f"<S>{suffix}<P>{prefix}<M>{middle}" if order % 100 < 80 else f"<P>{prefix}<S>{suffix}<M>{middle}")
    assert infilling.fill_in_middle(made.select("doc_id", F.col("output").alias("text")).limit(0)).count() == 0
