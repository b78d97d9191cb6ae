"""The training-data operators on small tables made up for the tests, odd rows included."""

import os
import re
import textwrap
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from odflow.llm import archives, contamination, licenses, mixing, near_copies, neighbours, packing, quality, toxicity

SCHEMA = "doc_id long, text string, source string, n_shingles int, component_id string"


def _words(seed, n, vocabulary=400):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, vocabulary, n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: random words, exact and near copies, nulls, blanks, repeated rows and one long text."""
    texts = [_words(i, 40 + 7 * i) for i in range(12)]
    near = texts[5].split()
    near[3] = "changed"
    texts += [texts[4], " ".join(near), None, "", "  \n ", "one", "One", _words(99, 30_000), "two  words", texts[2] + "\n" + texts[3]]
    out = [(i, t, None if i % 7 == 3 else f"s{i % 3}", 1, "x") for i, t in enumerate(texts)]
    return out + [out[1], (None, "no id here", "s1", 1, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_near_copies_match_brute_force(docs, rows):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    sets = {i: shingles(t) for i, t, *_ in rows if i is not None}
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = group[i], group[j]
                group = {k: min(a, b) if g in (a, b) else g for k, g in group.items()}
    got = near_copies.near_copy_groups(docs, width=4, percent=85).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got if r.doc_id is not None} == {
        i: (len(sets[i]), group[i]) for i in sets}
    kept = near_copies.keep_one_per_group(docs, width=4, percent=85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(i for i in sets if group[i] == i)


def test_one_copy_stays_whatever_the_ids(spark):
    a, b, c, d = (_words(seed, 60) for seed in (201, 202, 203, 204))
    near = b.rsplit(" ", 1)[0] + " changed"
    data = [(None, a), (None, b), (None, a), (7, c), (7, d), (8, d), (9, near), (None, None), (None, ""), (5, ""), (5, None), (5, "")]
    kept = near_copies.keep_one_per_group(spark.createDataFrame(data, "doc_id long, text string")).collect()
    want = [(None, a), (7, c), (7, d), (9, near), (None, None), (None, ""), (5, ""), (5, None)]
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, want))


def test_passages_match_brute_force(spark, docs, rows):
    items = spark.createDataFrame([(1, " ".join(rows[3][1].split()[5:22])), (2, "One"), (3, None), (4, ""), (1, rows[2][1]),
                                   (10, "two words")], "item_id long, text string")
    words = lambda t: re.findall(r"[a-z0-9]+", (t or "").lower())
    windows = defaultdict(set)
    for r in items.collect():
        w = words(r.text)
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k:k + 10])].add(str(r.item_id))
    want = []
    for i, text, *_ in rows:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for k in range(len(w) - size + 1):
                if tuple(w[k:k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(w[k:k + size])]
        want.append((i, len(w), len(hit), sorted(found)))
    got = [(r.doc_id, r.n_words, r.n_hit, list(r["items"])) for r in contamination.contamination(docs, items).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert contamination.drop_contaminated(docs, items).count() == sum(1 for w in want if not w[2])


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(5).normal(size=(300, 16)).astype(np.float32)
    x[7] = x[3]
    data = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [1.0, 2.0])]
    vectors = spark.createDataFrame(data, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest(vectors, vectors.where("vec_id % 10 = 3")).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    v = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    hits = []
    for q in range(3, 300, 10):
        score = np.round(v @ v[q], 12)
        score[q] = -9
        hits.append(len(set(got[q]) & set(np.argsort(-score, kind="stable")[:5].tolist())))
    assert got[3][0] == 7 and sum(hits) / (5 * len(hits)) >= 0.9


def test_mix_meets_targets(spark, docs, rows):
    sized = mixing._sized(docs, "doc_id", "text", "source", 17)
    plan = mixing.mixing_plan(sized).collect()
    total = sum(len((t or "").split()) for _, t, *_ in rows)
    assert sum(r.target for r in plan) == pytest.approx(total)
    assert all(r.target <= 3 * r["size"] + 1e-6 for r in plan)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs).collect()))


def test_packing_round_trip(docs, rows):
    pytest.importorskip("tiktoken")
    vocabulary = packing.default_vocabulary()
    pieces = defaultdict(dict)
    for r in packing.pack_tokens(docs.where("doc_id != 1"), vocabulary, length=256).collect():
        ids = np.frombuffer(r.ids, "<u4")
        assert len(ids) == r.n_tokens <= 256
        for k, (doc, at) in enumerate(zip(r.doc_ids, r.doc_offsets)):
            pieces[doc][at] = ids[r.cu_seqlens[k]:r.cu_seqlens[k + 1]]
    with open(vocabulary, "rb") as f:
        encoder = packing.Encoder(f.read())
    for i, text, *_ in rows:
        if i not in (1, None):
            ids = np.concatenate([p for _, p in sorted(pieces[i].items())]).tolist()
            assert ids.pop() == encoder.end_of_text and encoder._bpe.decode(ids) == (text or "")


def test_split_encoding_equals_whole_encoding():
    with open(packing.default_vocabulary(), "rb") as f:
        encoder = packing.Encoder(f.read())
    texts = ["", " a", "a ", "a\n b", "x\n \ny z", "a  b", "don't go", "é ü", "plain words here"]
    assert [e.tolist() for e in encoder.encode(texts)] == [encoder._bpe.encode_ordinary(t) for t in texts]


def test_licences_are_found_in_order(spark):
    full = licenses.SENTENCES
    data = [(1, "Text. " + full["mit-grant"] + "\n" + full["mit-condition"]), (2, full["mit-condition"] + "\n" + full["mit-grant"]),
            (3, "licensed under  cc by-nc 4.0!"), (4, None), (5, "")]
    found = {r.doc_id: list(r.licences) for r in licenses.find_licences(spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert found == {1: ["MIT"], 2: [], 3: ["CC-BY-NC-4.0"], 4: [], 5: []}


def _licences(spark, *texts):
    rows = licenses.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [list(r.licences) for r in sorted(rows, key=lambda r: r.doc_id)]


def test_licences_are_found_in_wrapped_texts(spark):
    grant, condition = licenses.SENTENCES["mit-grant"], licenses.SENTENCES["mit-condition"]
    mit = "MIT License\n\nCopyright (c) 2020 A. Name\n" + textwrap.fill(grant, 78) + "\n\n" + textwrap.fill(condition, 78)
    gpl = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
           "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    comment = textwrap.fill(gpl, 60, initial_indent="# ", subsequent_indent="# ")
    assert _licences(spark, mit, mit.replace("\n", "\r\n"), gpl, comment, "It was never released under the MIT License.") == [
        ["MIT"], ["MIT"], ["GPL-3.0-or-later"], ["GPL-3.0-or-later"], []]


def test_notice_after_long_padding_is_found(spark):
    assert _licences(spark, "-" * 50_000 + " Released under the MIT License.", "Released" + " " * 50_000 + "under the MIT License.") == [["MIT"]] * 2


def test_titles_and_short_notices_are_known(spark):
    texts = {
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Everyone may copy it": ["GPL-3.0-only"],
        "GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\nPreamble": ["GPL-2.0-only"],
        "Mozilla Public License Version 2.0\n==================================\n\n1. Definitions": ["MPL-2.0"],
        "About. License: MIT": ["MIT"],
        "This project is MIT licensed.": ["MIT"],
        "It is old.\nReleased under the MIT license, see LICENSE.": ["MIT"],
        "Licensed under the GNU General Public License, version 2 or later.": ["GPL-2.0-or-later"],
        "This project is mit einem Hund. The license, in short, is long.": [],
    }
    rows = licenses.find_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {list(texts)[r.doc_id]: r.licences for r in rows} == texts


def test_common_licences_are_known(spark):
    terms = "{} is free software; you can redistribute it and/or modify\nit under the terms of the GNU {} Public License as published by\n" \
            "the Free Software Foundation; either version {} of the License, or\n(at your option) any later version."
    full = licenses.SENTENCES
    bsd = "Copyright (c) 2020, A. Name\n\n" + "\n".join(
        [full["bsd-grant"], "1. " + full["bsd-source"], "2) " + textwrap.fill(full["bsd-binary"], 70)])
    wanted = {
        terms.format("This program", "General", "2"): "GPL-2.0-or-later", terms.format("Example", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        terms.format("Example", "Affero General", "3"): "AGPL-3.0-or-later", bsd: "BSD-2-Clause",
        bsd + "\n3. Neither the name of Example nor the names of its contributors " + full["bsd-names"].strip("."): "BSD-3-Clause",
        full["isc-grant"]: "ISC", full["mpl-terms"]: "MPL-2.0", "CC0 1.0 Universal\n\nStatement of Purpose": "CC0-1.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": "CC-BY-SA-4.0",
        "SPDX-License-Identifier: GPL-2.0+": "GPL-2.0-or-later", "Licensed under the GNU General Public License, version 2.": "GPL-2.0-only",
        'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.': "Apache-2.0",
    }
    assert _licences(spark, *wanted) == [[name] for name in wanted.values()]


@pytest.mark.parametrize("job,label,least", [(quality.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.95)])
def test_held_out_accuracy(spark, job, label, least):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scored = job(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").collect()
    assert sum(r.predicted == r[label] for r in scored) / len(scored) >= least


def test_categories_labelled_on_different_documents(spark):
    # Made-up texts: "vile" marks the toxic ones, "junk" those of low quality.
    texts = [(i, f"{_words(i, 20, 30)} {'vile' if i % 4 < 2 else 'kind'} {'junk' if i % 3 else 'neat'}") for i in range(400)]
    marks = [(i, int(i % 3 > 0) if i < 200 else None, int(i % 4 < 2) if i >= 200 else None) for i, _ in texts]
    docs, names = spark.createDataFrame(texts, "doc_id long, text string"), ["low_quality", "toxic"]
    chain = toxicity.fit_chain(docs, spark.createDataFrame(marks, "doc_id long, low_quality int, toxic int"), names)
    low, toxic = chain.score(["vile neat", "kind junk"]).T
    assert toxic[0] > 0.5 > toxic[1] and low[1] > 0.5 > low[0]


def test_arc_versions_and_damage():
    # Made-up archives with one record each.
    for version, extra in ((1, ""), (2, " 200 - - 0 f.arc")):
        about = f"{version} 0 Origin\n".encode()
        head = b"filedesc://f.arc 0.0.0.0 20200101000000 text/plain %d\n" % len(about) + about
        arc = head + f"\nhttp://a.example/b c 192.0.2.1 20200102030405 text/html{extra} 3\nabc".encode()
        (fields, block), = archives.parse_arc(arc)
        assert fields["url"] == "http://a.example/b c" and block == b"abc"
        assert archives.warc_date(fields["date"]) == "2020-01-02T03:04:05Z"
        with pytest.raises(ValueError):
            list(archives.parse_arc(arc[:-1]))
