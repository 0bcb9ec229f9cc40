"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from marketlens.llm import (
    decontamination, jobs, language_id, near_duplicates, neighbour_graph, piece_codec, quality_classifier, sharding,
    warc_bundles,
)
from marketlens.llm.license_scan import license_notices
from marketlens.llm.page_text import main_text
from marketlens.llm.piece_matching import default_model

DOC = "doc_id long, text string, lang string, source string, n_chars long"


def made_docs(seed: int = 3) -> list[tuple]:
    """Random texts with copies of various closeness, nulls, empty texts and repeated rows."""
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    base = draw.choices(words, k=60)
    texts = [None, "", " \n", "one", "one", "two words", " ".join(base), " ".join(base).upper()]
    for changed in range(1, 16):
        copy = list(base)
        for at in draw.sample(range(60), changed):
            copy[at] = f"x{draw.random()}"
        texts.append(" ".join(copy))
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(20)]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, 1) for i, t in enumerate(texts)]
    return [*rows, rows[6], (None, "no id here at all", None, None, None)]


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_equal_brute_force(spark, size):
    rows = [r for r in made_docs() if r[0] is not None]
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").lower().split()
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(made_docs(), DOC), size).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        if row.doc_id is None:
            assert row.kept and row.component_id is None
        else:
            assert (row.n_shingles, row.component_id, row.kept) == (len(sets[row.doc_id]), group[row.doc_id], group[row.doc_id] == row.doc_id)


def test_reparameterised_questions(spark):
    item = "If Alice buys 3 apples for 4 dollars and Bob sells 7 pears to Alice how much money does Bob have left"
    other = "so If Carol buys 9 apples for 12 euros and Dan sells 70 pears to Carol how much money does Dan have left now"
    docs = [(1, f"before it {item} after"), (2, other), (3, other.replace("to Carol", "to Fred")), (4, None), (5, ""), (None, item)]
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame([(9, item), (9, item), (8, None)], "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.changed_slots > 0) for r in found.collect()) == [(1, 9, False), (2, 9, True)]


def test_sentences_are_no_leaks_of_short_questions(spark):
    items = ["What is the capital of France?", "What is the speed of light?", "Who wrote Hamlet?", "How many legs does a spider have?"]
    docs = ["Berlin is the capital of Germany and a large city", "This is the speed of light, roughly", "Somebody wrote Faust and Hamlet",
            "It asks what is the capital of Spain in passing", "He asked: what is the speed of light? Nobody knew"]
    found = decontamination.benchmark_matches(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                              spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.changed_slots) for r in found.collect()) == [(3, 0, 1), (4, 1, 0)]


def test_many_short_texts_are_compared_in_several_blocks(spark):
    members = spark.range(20_000).select(F.lit(1).alias("centre"), F.col("id").alias("component"), F.lit(2).alias("n_shingles"))
    found = near_duplicates._open_centres(members).first()
    assert 20_000 / found.rows <= 5000 and 20_000 / found.columns <= 5000


def test_near_duplicates_over_several_blocks(spark, monkeypatch):
    docs = spark.createDataFrame([(i, f"the same words {i // 2} here", None, None, 1) for i in range(60)], DOC)
    whole = {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 1).collect()}
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 7)
    assert {(r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, 1).collect()} == whole


def test_short_and_edited_questions(spark):
    items = ["Alice, Bob, Carol, Dave and Erin have 3, 5, 7, 9 and 11 marbles", "Why do cats purr at night?", "小明有三个苹果他又买了两个现在一共有几个",
             "A farmer named Miller walks along the river and counts all the ducks that swim near the old bridge", "What is 2 + 2?", "Why?"]
    docs = [*items, items[0].replace("Bob", "Zoe"), f"so {items[1]} then", f"他问{items[2]}吗", items[3].lower(), items[3].replace("Miller", "Anna Lena Smith"),
            items[3].replace("counts all", "slowly counts nearly all"), items[3].replace("and counts", "but counts"), "What is 3 + 9?", "Why? Nobody knows.",
            "A farmer walks to the old bridge and sees no ducks there at all"]
    found = decontamination.benchmark_matches(spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string"),
                                              spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == \
        [*((i, i) for i in range(6)), (6, 0), (7, 1), (8, 2), (9, 3), (10, 3), (11, 3), (12, 3)]


def test_long_lists_of_names(spark):
    asked = "Some farmer sells eggs at the market for 2 dollars each and keeps the rest"
    # A made-up list of names, as an index or a register has it.
    docs = [(1, "Alice Bob " * 100_000), (2, "Alice Bob " * 100_000 + ". " + asked), (3, "1,2.3," * 100_000)]
    found = decontamination.benchmark_matches(spark.createDataFrame(docs, "doc_id long, text string"),
                                              spark.createDataFrame([(7, asked)], "item_id long, text string"))
    assert [(row.doc_id, row.item_id) for row in found.collect()] == [(2, 7)]


def test_shards_match_the_mixture(spark):
    docs = spark.createDataFrame(made_docs(), DOC)
    rows = sharding.interleaved_shards(docs, shards=4).collect()
    shards = {k: [r for r in rows if r.shard == k] for k in range(4)}
    sizes = [len(s) for s in shards.values()]
    assert sum(sizes) == docs.count() and max(sizes) - min(sizes) <= 1
    assert all(sorted(r.slot for r in s) == list(range(len(s))) for s in shards.values())
    for source in ("s0", "s1", "s2", None):
        counts = [sum(r.source == source for r in s) for s in shards.values()]
        assert max(counts) - min(counts) <= 2
    assert sharding.interleaved_shards(docs.limit(0)).count() == 0


def test_archive_round_trip(spark, scratch):
    pages = [(1, "http://a.example/é x", "<p>ä</p>"), (2, None, "<p>ä</p>"), (3, "u", None), (4, "u", ""), (None, "u", "<i>"), (5, "u", "y" * 3_000_000)]
    index = warc_bundles.write_bundles(spark.createDataFrame(pages, "page_id long, url string, html string"), f"file://{scratch}/warc")
    read = {r.page_id: r for r in warc_bundles.read_bundles(spark, index).collect()}
    html = {p: (h or "").encode() for p, _, h in pages}
    assert {p: r.payload_bytes for p, r in read.items()} == {p: len(h) for p, h in html.items()}
    assert all(r.payload_digest == warc_bundles.digest(html[p]) for p, r in read.items())
    assert {p: r.refers_to for p, r in read.items() if r.record_type == "revisit"} == {1: 2, 3: 4}
    for row in index.collect():
        one = warc_bundles.read_record(*row[1:])
        assert one[0] == row.page_id and one[5] in (None, html[row.page_id])


def test_graph_search_finds_the_nearest(spark):
    draw = np.random.default_rng(5)
    points = draw.normal(size=(1500, 16)) + draw.integers(0, 5, (1500, 1)) * 4
    points[100:140] = points[100]
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    rows += [(2000, None, 0), (2001, [0.0] * 16, 0), (2002, [float("nan")] * 16, 0), (2003, [None] * 16, 0)]
    vectors = neighbour_graph.usable(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    queries = vectors.where("vec_id % 100 = 0").select(F.col("vec_id").alias("query_id"), "embedding")
    found = neighbour_graph.search(neighbour_graph.build_graph(vectors, 11), queries).collect()
    hits = 0
    for query in range(0, 1500, 100):
        gaps = np.sqrt(((points - points[query]) ** 2).sum(1))
        best = [i for i in np.lexsort((np.arange(1500), gaps)) if i != query][:10]
        hits += len(set(best) & {r.vec_id for r in found if r.query_id == query})
    assert hits >= 0.9 * 150 and len(found) == 150


def test_licences(spark):
    docs = [(1, "x y z. Licensed under the apache license version 2.0!"), (2, None), (3, "licensed under nothing"),
            (4, "Released under the MIT License. " + "word " * 500 + "Licensed under CC BY-NC 4.0.")]
    found = license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(1, "Apache-2.0"), (4, "CC-BY-NC-4.0"), (4, "MIT")]


def test_short_notices_in_common_wordings(spark):
    wanted = {
        "This project is licensed under the MIT License": "MIT", "SPDX-License-Identifier: MIT": "MIT", "SPDX-License-Identifier: MIT-0": "MIT-0",
        "Licensed under the Apache License 2.0": "Apache-2.0", "Licensed under the GPLv3": "GPL-3.0-only",
        "Licensed under the GNU General Public License v3.0": "GPL-3.0-only", "Licensed under the GNU General Public License v2": "GPL-2.0-only",
        "You may use it under the terms of the GNU Lesser General Public License v3.": "LGPL-3.0-only",
        "// SPDX-License-Identifier: GPL-2.0-or-later": "GPL-2.0-or-later", "// SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1-only",
        "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/": "Apache-2.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": "LGPL-3.0-only",
        "Released under the BSD 3-Clause License.": "BSD-3-Clause",
        "It was sold under the terms of the contract": None, "He studied at MIT under the new license scheme": None,
        "Work went on under the general public": None}
    docs = spark.createDataFrame([(i, f"Some words before. {text} And after it.") for i, text in enumerate(wanted)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in license_notices(docs).collect())
    assert found == [(i, name) for i, name in enumerate(wanted.values()) if name]


def test_related_licences_are_told_apart(spark):
    gnu = ("This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
           "as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version.")
    clauses = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
        conditions are met: * Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. * Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
        disclaimer in the documentation and/or other materials provided with the distribution. """
    third = """* Neither the name of Example Inc. nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission. """
    warranty = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES'
    texts = {"AGPL-3.0-or-later": gnu.format("program", ":", "Affero", ",", 3), "LGPL-3.0-or-later": gnu.format("program", ":", "Lesser", ",", 3),
             "LGPL-2.1-or-later": gnu.format("library", ";", "Lesser", ";", 2.1), "GPL-3.0-or-later": gnu.format("program", ":", "", ",", 3),
             "GPL-2.0-or-later": gnu.format("program", ";", "", ";", 2), "BSD-2-Clause": clauses + warranty, "BSD-3-Clause": clauses + third + warranty}
    docs = [(i, f"Some words before. {text} Some words after.") for i, text in enumerate(texts.values())]
    found = license_notices(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == list(enumerate(texts))


def test_ids_equal_the_library_and_decode(spark):
    texts = [None, "", " ", "  a b ", "\n\tx", "你好 мир é́ 😀", "a" * 300, "<s></s><0x41>", "\x00a b",
             "Tokenization of internationalisation, responsibilities  and 1,000.5 %%% $$$"]
    texts += [t for _, t, *_ in made_docs()]
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    assert piece_codec.Encoder(default_model()).encode(pa.array(texts)).to_pylist() == [None if t is None else library.encode(t) for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    back = piece_codec.decode_texts(piece_codec.encode_texts(docs, default_model()), default_model())
    assert dict(back.collect()) == dict(enumerate(texts))


def test_encoded_documents_are_restored(spark, sf0001):
    rows = jobs.encoded_documents(spark, sf0001).select("n_pieces", "restored").collect()
    assert len(rows) == spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert all(r.restored for r in rows if r.restored is not None) and any(r.restored for r in rows)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "a\u2581b"), (4, " é 😀\n")], "doc_id long, text string")
    assert {r.doc_id: r.restored for r in piece_codec.encode_and_restore(odd, default_model()).collect()} == {1: None, 2: True, 3: False, 4: True}


def test_main_text():
    page = """<html><body class="has-sidebar"><header><h1>Site</h1></header><main><article><header><h2>Title</h2></header>
    <p>First   para &amp; more, with text. It goes on.<p>Be.</p><ul><li>one<li>two, and it is</ul>
    <div class="share-buttons">Share</div></article></main><div id="comments"><p>I think, this is a long comment.</p></div>
    <div class="cookie-notice">We use cookies.</div><footer>c</footer>"""
    assert main_text(page) == "Title\nFirst para & more, with text. It goes on.\nBe.\none\ntwo, and it is"
    assert main_text(None) == main_text("") == main_text("<script>var a = '<p>x</p>'</script>") == ""


def test_marked_elements_that_hold_the_article():
    text = "<h1>Title</h1><p>This is the text, and it goes on. It has two sentences.</p>"
    plain = "Title\nThis is the text, and it goes on. It has two sentences."
    talk = '<div id="comments"><article><p>A reader writes, at far greater length than the text. ' + "And on. " * 40 + "</p></article></div>"
    for start, end in (('<div class="content no-sidebar"><article>', "</article></div>"), ('<main class="has-sidebar">', "</main>"),
                       ('<article class="post social">', "</article>"), ('<div class="search related"><main>', "</main></div>")):
        assert main_text(f'<body>{start}{text}{end}<div class="sidebar"><p>Other things.</p></div>{talk}') == plain
    assert main_text(f'<body><div class="share page">{text}</div><div class="ad">Buy this.</div>') == plain
    assert main_text(f'<body><div>{text}</div><div class="related"><article>More</article></div>') == plain


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_long_tables_and_lists_stay(around):
    lines = ["This sentence has about fifty characters, all told. " * 10] * 12
    cells = [f"cell{i:02}" for i in range(90)]
    table = "<table>" + "".join(f"<tr><td>{a}<td><p>{b}</p></tr>" for a, b in zip(cells[::2], cells[1::2])) + "</table>"
    items = "<ul>" + "".join(f"<li>{cell}</li>" for cell in cells) + "</ul>"
    menu = "<div><ul>" + "".join(f'<li><a href="/{cell}">{cell}</a></li>' for cell in cells) + "</ul></div>"
    body = "".join(f"<p>{line}</p>" for line in lines)
    assert main_text(f"<body>{menu}<{around}>{body}{table}{body}{items}</{around}>").split("\n") == \
        [line.strip() for line in lines] + cells + [line.strip() for line in lines] + cells


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    languages = jobs.document_languages(spark, sf001).join(docs, "doc_id").where("held_out").collect()
    assert sum(r.lang == r.lang_pred for r in languages) >= 0.97 * len(languages)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    quality = jobs.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert sum(r.quality == r.predicted for r in quality) >= 0.95 * len(quality)


def test_texts_in_no_learned_language_go(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    model = language_id.learn_languages(docs.where("doc_id % 3 <> 0"), default_model())
    clean = docs.where("doc_id % 3 = 0 AND text RLIKE '[a-zA-Z]'")
    kept = {r.lang: r["count"] for r in language_id.keep_identified(clean, model).groupBy("lang").count().collect()}
    assert kept == {r.lang: r["count"] for r in clean.groupBy("lang").count().collect()} and len(kept) == 4
    draw = random.Random(2)
    noise = " ".join("".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40))
    other = ["Это предложение написано на русском языке, и в нём больше ничего нет.", "这个句子是用中文写的，没有别的内容。", noise, "123 !!"]
    assert language_id.keep_identified(spark.createDataFrame([(i, t, None) for i, t in enumerate(other)], docs.schema), model).count() == 0


def test_models_without_training_rows(spark):
    docs = spark.createDataFrame([(1, "text", None, None, 1), (2, None, None, None, 1)], DOC)
    model = language_id.learn_languages(docs, default_model())
    assert {r.lang_pred for r in language_id.identify_languages(docs, model).collect()} == {"und"}
    labels = spark.createDataFrame([], "doc_id long, quality int")
    scores = quality_classifier.score_quality(docs, quality_classifier.learn_quality(docs, labels)).collect()
    assert {round(r.score, 6) for r in scores} == {0.5}


def test_pipeline_keeps_clean_documents_and_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf0001)
        assert kept.columns == docs.columns and kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, sf0001).where("n_pieces > 0").count() > 100
