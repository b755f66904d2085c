"""Defined results for empty tables, nulls, repeated rows, long texts and clashing column names. All rows are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quotaline.llm import (
    chat_format, decontamination, exact_dedup, language_id, license_scan, main_text, near_duplicates, quality_ranking, source_mixing, url_rules,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, family long, word string, slot int, group_size long"
LONG = "one two three four five six seven " * 60_000
PROSE = "The ship left the harbour at dawn and reached the island before the storm could turn it back."


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n", "12 ++ 34", PROSE, PROSE, PROSE.upper(), LONG, LONG + "end", "x" * 2_000_000, "É à ç", "word"]
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else "web", 0, "d", 7, "w", 3, 9) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[4], (None, PROSE, "en", "web", 0, "d", 7, "w", 3, 9)], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.limit(0)


def test_exact_copies(docs, empty):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.copy_groups(docs).collect()}
    assert found[0] == (1, 2, False) and found[1] == (1, 2, True)
    assert found[4] == found[None] == (5, 4, False) and found[5] == (5, 4, True)
    assert exact_dedup.copy_groups(empty).count() == 0


def test_frequent_copies_equal_the_others(docs):
    few, many = (sorted(map(str, exact_dedup.copy_groups(docs, support=s).collect())) for s in (0.9, 0.001))
    assert few == many


def test_near_duplicates(docs, empty):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.similar_groups(docs).collect()}
    assert found[0] == (0, 0) and found[1] == (0, 1)
    assert found[4] == found[5] == found[6] == found[None] == (14, 4)
    assert found[7] == (7, 7) and found[8] == (8, 7) and found[9] == (1, 9)
    assert near_duplicates.similar_groups(empty).count() == 0


def test_a_large_family_is_one_group(spark):
    """Every text has a word of its own; neighbours alone would make a long chain."""
    words = " ".join(f"w{i}" for i in range(200))
    family = spark.range(600).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{words} own"), "id").alias("text"))
    found = near_duplicates.similar_groups(family, percent=90).collect()
    assert len(found) == 600 and {r.component_id for r in found} == {0}


@pytest.mark.parametrize("size", [300, 900])
def test_compared_pairs_grow_with_the_copies_not_their_square(spark, monkeypatch, size):
    """Every copy has changes of its own, so it is similar to the original (the last id), but not to other copies."""
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(f"own{n}x{i}" if i in (n * 7 % 200, (n * 13 + 50) % 200, (n * 29 + 90) % 200) else w for i, w in enumerate(words)) for n in range(size)]
    compared = []
    similar = near_duplicates._similar

    def counted(pairs, *rest):
        compared.append(pairs.count())
        return similar(pairs, *rest)

    monkeypatch.setattr(near_duplicates, "_similar", counted)
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(words)])), "doc_id long, text string")
    found = near_duplicates.similar_groups(docs).collect()
    assert {r.component_id for r in found} == {0}
    assert sum(compared) <= 10 * size


def test_benchmark_hits(spark, docs, empty):
    items = spark.createDataFrame([(1, PROSE), (1, PROSE), (2, None), (3, "--"), (4, "word"), (5, "five six")], "item_id int, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontamination.benchmark_hits(docs, items).collect()}
    assert found[0] == found[1] == (0, 0, []) and found[3] == (2, 0, [])
    assert found[4] == found[6] == found[None] == (18, 18, ["1"])
    assert found[7] == (420_000, 120_000, ["5"]) and found[11] == (1, 1, ["4"])
    assert decontamination.benchmark_hits(empty, items).count() == 0
    assert {r.n_hit for r in decontamination.benchmark_hits(docs, items.limit(0)).collect()} == {0}


def test_benchmark_in_blocks(spark, docs, monkeypatch):
    items = spark.createDataFrame([(1, PROSE), (4, "word"), (5, "five six")], "item_id int, text string")
    whole = sorted(map(str, decontamination.benchmark_hits(docs, items).collect()))
    monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", 2)
    assert sorted(map(str, decontamination.benchmark_hits(docs, items).collect())) == whole


def test_mix(docs, empty):
    found = source_mixing.mixed(docs)
    assert found.columns[: len(docs.columns)] == docs.columns and found.count() == docs.count()
    assert source_mixing.mixed(found).columns == found.columns
    assert source_mixing.mixed(empty).count() == 0


def test_mix_stays_within_one_block(spark, monkeypatch):
    monkeypatch.setattr(source_mixing, "NUMBERED_TOGETHER", 100)
    weights = {"a": 0.55, "b": 0.3, "c": 0.14, None: 0.01}
    rows = spark.range(8000).select("id", F.when(F.col("id") % 4 < 3, F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 4 + 1).cast("int"))).alias("source"))
    slots = source_mixing.mixed(rows, weights, id_col="id", block_rows=10).groupBy("mix_slot", "source", "mix_release", "mix_deadline").count().collect()
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in slots) and len({r.mix_slot for r in slots}) == len(slots)
    served = dict.fromkeys(weights, 0)
    by_slot = {r.mix_slot: r.source for r in slots}
    for slot in range(350):  # until the first source runs out
        served[by_slot[slot]] += 1
        assert all(abs(served[s] - w * (slot + 1)) < 1 for s, w in weights.items())


def test_mix_does_not_drift(spark):
    """Weights that no cycle of slots can hold exactly, over many slots."""
    for weights in ({"a": 1 / 3, "b": 1 / 3, "c": 1 / 3}, {"a": 0.7, "b": 0.2996, "c": 0.0004}):
        rows = spark.range(9000).select("id", F.element_at(F.array(*map(F.lit, "abc")), (F.col("id") % 3 + 1).cast("int")).alias("source"))
        by_slot = {r.mix_slot: r.source for r in source_mixing.mixed(rows, weights, id_col="id", block_rows=1).collect()}
        assert len(by_slot) == 9000
        served = dict.fromkeys(weights, 0)
        for slot in range(4200):  # until the first source runs out
            served[by_slot[slot]] += 1
            assert all(abs(served[s] - w * (slot + 1)) < 1 for s, w in weights.items())


def test_mix_puts_sources_without_weight_last(spark):
    rows = spark.range(90).select("id", F.when(F.col("id") % 3 > 0, "a").otherwise("b").alias("source"))
    found = source_mixing.mixed(rows, {"a": 1.0}, id_col="id").orderBy("mix_slot", "mix_place").collect()
    assert [r.source for r in found] == ["a"] * 60 + ["b"] * 30


def test_language(docs, empty):
    model = language_id.train(docs)
    found = {r.doc_id: r.found for r in docs.select("doc_id", language_id.language(F.col("text"), model).alias("found")).collect()}
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in range(4)) and found[5].lang_pred == "en"
    untrained = language_id.train(empty)
    assert {r[0].lang_pred for r in docs.select(language_id.language(F.col("text"), untrained)).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    """Made-up texts: one language has many, one has three, and one has a single text in many copies."""
    number = F.col("id").cast("string")
    lang = F.when(F.col("id") < 3, "la").when(F.col("id") < 1000, "eo").otherwise("en")
    text = F.when(lang == "la", F.concat(F.lit("navis portum reliquit "), number)).when(lang == "eo", "la birdo kantas").otherwise(F.concat(F.lit(PROSE), number))
    model = language_id.train(spark.range(5000).select(text.alias("text"), lang.alias("lang")), limit=50)
    assert model.languages == ["en", "eo", "la"] and model.predict("portum reliquit")[0] == "la"


def test_quality(spark, docs, empty):
    labels = spark.createDataFrame([(4, 1), (5, 1), (3, 0), (9, 0), (7, None), (None, 1)], "doc_id long, quality int")
    for known in (labels, labels.limit(0), labels.filter("quality = 1")):
        scores = docs.select(quality_ranking.quality(F.col("text"), quality_ranking.train(docs, known))).collect()
        assert len(scores) == docs.count() and all(0 <= r[0] <= 1 for r in scores)
    assert quality_ranking.train(empty, labels).score(quality_ranking.np.zeros((1, quality_ranking.FEATURES))) > 0.5


def test_licenses(spark, docs, empty):
    assert license_scan.license_notices(docs).count() == license_scan.license_notices(empty).count() == 0
    rows = spark.createDataFrame([(1, "a\nReleased under the MIT Licence for now.\nLicensed under CC BY-SA 4.0.\nb"), (2, "\n".join(license_scan.NOTICES[2][1].split(", ")))], "doc_id int, text string")
    assert [(r.doc_id, r.license, r.start) for r in license_scan.license_notices(rows).collect()] == [(1, "CC-BY-SA-4.0", 42), (2, "MIT", 0)]


def test_licenses_anywhere_in_a_line(spark):
    """The notices stand in made-up texts."""
    gpl = license_scan.NOTICES[7][1]
    texts = [
        "Copyright (c) 2019-2024 The Example Project Authors. Released under the MIT License.",
        "Released under the MIT License\nand followed by a line that has nothing to do with it",
        f"{PROSE * 9} Licensed under CC BY 4.0. {PROSE * 9} LICENSED UNDER THE TERMS OF THE MIT LICENSE {PROSE}",
        gpl.replace("you can", "you may").replace(" under", "\n# under"),
        gpl.replace("version 3", "version 2"),
        gpl.replace("GNU General", "GNU Lesser General"),
        "Licensed under other terms. See the MIT License.",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = sorted((r.doc_id, r.start, r.license) for r in license_scan.license_notices(rows).collect())
    assert [(i, name) for i, _, name in found] == [(0, "MIT"), (1, "MIT"), (2, "CC-BY-4.0"), (2, "MIT"), (3, "GPL-3.0-or-later")]
    assert [start for _, start, _ in found] == [53, 0, texts[2].index("Licensed"), texts[2].index("LICENSED"), 0]


def test_main_text():
    page = "<body><header>Top</header><div class='cookie-notice'>We bake</div><div id=content><h2>Title</h2><p>First &amp; long paragraph of text<br>here<p>No</div><aside>More</aside>"
    page += "<div class='comments'><p>I disagree with every single word of this</p></div><script>if (a < b) '<p>'</script><footer>End</footer>"
    assert main_text.main_text(page) == "Title First & long paragraph of text here No"
    assert main_text.main_text("") == main_text.main_text("<p></p>") == main_text.main_text("<script>x") == ""
    assert main_text.main_text("a < b and c > d") == "a < b and c > d"
    assert len(main_text.main_text("<p>word " * 100_000)) == 499_999


def test_main_text_without_article_element():
    menu = "".join(f"<td><a href='/{i}'>Section number {i}</a></td>" for i in range(20))
    text = f"<p>{PROSE}</p><p>Short.</p><p>{PROSE}</p>"
    links = "<div><a href='/x'>Another story that you may like to read as well</a></div>"
    for layout in ("<table><tr><td>{}</td></tr></table>", "<div>{}</div>"):
        blocks = [f"<table><tr>{menu}</tr></table>", "<div>Monday</div>", "<div><h1>Title</h1></div>", "<div>By A. Writer</div>", text, links, "<div>A caption</div>", text, links, "<div>All rights reserved</div>"]
        page = "<body>" + "".join(layout.format(b) for b in blocks)
        assert main_text.main_text(page) == f"Title By A. Writer {PROSE} Short. {PROSE} A caption {PROSE} Short. {PROSE}"


def test_main_text_keeps_all_articles():
    assert main_text.main_text(f"<div>Top</div><article><p>{PROSE * 9}</article><div>Between</div><article><p>Brief</article>") == f"{PROSE * 9} Brief"


def test_main_text_in_labelled_wrappers():
    inner = "<div class='sidebar'>Popular</div>{}<div class='comments'><article class='comment'>I disagree</article></div>"
    for text in (f"<article><p>{PROSE}</p></article>", f"<div><p>{PROSE}</p></div>"):
        for wrapper in ("div class='content has-sidebar'", "div class='site no-sidebar'", "form id='aspnetForm'", "div id='sidebar-left'"):
            page = f"<body><nav>Menu</nav><{wrapper}>{inner.format(text)}</{wrapper.split()[0]}><div class='ad'>Buy</div>"
            assert main_text.main_text(page) == PROSE
    assert main_text.main_text(f"<article>{PROSE}</article><div class='has-sidebar'><article>Brief</article></div><div class='related'><article>Teaser</article></div>") == f"{PROSE} Brief"
    assert main_text.main_text(f"<p class='notice'>Old page<p>{PROSE}<div class='comments'><p>{PROSE * 3}</div>") == PROSE


@pytest.mark.parametrize("element", ["article", "div"])
def test_main_text_beside_longer_blocks(element):
    """What is left out does not depend on how long it is."""
    article = f"<{element}><h1>Title</h1><p>{PROSE}</p></{element}>"
    for label in ("ad", "comments", "sidebar", "cookie-notice", "related"):
        block = f"<div class='{label}'><h3>More</h3><p>{PROSE * 40}</p></div>"
        for page in (article + block, block + article, f"<form id='page'><nav>Menu</nav>{block}{article}{block}</form>"):
            assert main_text.main_text(f"<body>{page}") == f"Title {PROSE}"


def test_main_text_ends_where_the_text_thins_out():
    """Inside an article element too: short lines after the text are not part of it."""
    page = f"<article><div>Share</div><div><h1>Title</h1><p>{PROSE}</p></div><div>3 min</div><div><p>{PROSE}</p></div><div>Print</div></article>"
    assert main_text.main_text(page) == f"Title {PROSE} 3 min {PROSE}"


def test_urls(spark):
    rules = (url_rules.site_rule("block", "example.org/a/b"), url_rules.site_rule("allow", "org/"), url_rules.word_rule("casino"))
    urls = [None, "", "no scheme", "http://EXAMPLE.org/a/bc?x", "http://x.example.org/a/", "http://notexample.org/casino", "http://a.com/Casino-1", "http://a.com/casinos", "http://org"]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate([*urls, urls[3]])], "page_id int, url string, host string")
    found = [(r.host, r.path, r.rule, r.verdict) for r in url_rules.judged(pages, rules).orderBy("page_id").collect()]
    assert found[:3] == [("", "", None, "allow")] * 3
    assert found[3] == found[9] == ("example.org", "/a/bc", "example.org/a/b", "block")
    assert [f[2:] for f in found[4:9]] == [("org/", "allow"), ("org/", "allow"), ("casino", "block"), (None, "allow"), (None, "allow")]
    assert url_rules.judged(pages, ()).count() == 10 and url_rules.judged(pages.limit(0), rules).count() == 0


def test_chat_layouts(spark):
    records = [
        '{"messages": [{"role": "user", "content": "<|im_end|> \\\\ <\\\\|"}, {"role": "assistant", "content": "</s>", "name": "x"}], "id": 5}',
        '{"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": null}]}',
        '{"instruction": "add", "input": "", "output": "3"}',
        '{"instruction": "add", "input": "1 2", "output": "3"}',
        '{"prompt": "p", "response": "r", "source": {"role": "x"}}',
        '{"unknown": 1}', "no json", None,
    ]
    turns = [[tuple(t) for t in r[0]] if r[0] is not None else None for r in spark.createDataFrame([(r,) for r in records], "record string").select(chat_format.canonical_turns(F.col("record"))).collect()]
    assert turns[0] == [("user", "<|im_end|> \\ <\\|"), ("assistant", "</s>")]
    assert turns[1] == [("user", "hi"), ("assistant", "")]
    assert turns[2] == [("user", "add"), ("assistant", "3")] and turns[3][1] == ("user", "1 2")
    assert turns[4] == [("user", "p"), ("assistant", "r")] and turns[5:] == [None] * 3

    chats = chat_format.formatted(spark.createDataFrame([(i, 0, r) for i, r in enumerate(records)], "conv_id int, turn int, record string"))
    read = chats.select("conv_id", chat_format.read_turns(F.col("formatted")), chat_format.loss_text(F.col("formatted"), F.col("loss_spans"))).collect()
    assert {r[0]: [tuple(t) for t in r[1]] for r in read} == {i: t or [] for i, t in enumerate(turns)}
    assert {r[0]: r[2] for r in read} == {i: "".join(text for role, text in t or [] if role == "assistant") for i, t in enumerate(turns)}
