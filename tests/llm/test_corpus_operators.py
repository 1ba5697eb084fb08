"""Corpus operators against brute force on small made-up tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidewatch.llm import (chat, exact_dedup, html_text, jaccard_join, language, mixing, neighbours, packing, queries,
                           substring_dedup, toxicity)
from tidewatch.llm.components import connected_components
from tidewatch.llm.groups import join_groups

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def made_up_texts(seed=1, count=60):
    """Random words with copies, edited copies and shared passages; nulls, blanks and one very long text."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice((3, 8, 60, 200)))) for _ in range(count)]
    passage = " ".join(rng.choices(words, k=70))
    for i in range(0, count, 5):
        edited = texts[i].split()
        edited[rng.randrange(len(edited))] = "edited"
        texts += [texts[i].replace(" ", "\n"), " ".join(edited), f"{texts[i]} {passage} {i}"]
    return [*texts, None, "", " \t\n", "one", "One", " ".join(rng.choices(words, k=30_000))]


@pytest.fixture(scope="module")
def corpus(spark):
    rows = [(i * 7 % 1009, t, None if i % 9 == 0 else f"s{i % 4}") for i, t in enumerate(made_up_texts())]
    return rows, spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.mark.parametrize("id_bytes", [1, 16])
def test_exact_duplicates(corpus, id_bytes):
    rows, docs = corpus
    groups = {}
    for doc, text, _ in rows:
        groups.setdefault("".join(WORD.findall(text or "")), []).append((-len(text or ""), doc))
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(docs, id_bytes=id_bytes).collect()}
    assert len(got) == len(rows)
    for plain, members in groups.items():
        for _, doc in members:
            assert got[doc]["keep_key"] == min(members)[1]
            assert got[doc]["kept"] == (doc == min(members)[1])
            assert (got[doc]["group_size"], got[doc]["text_sha256"]) == (
                len(members), hashlib.sha256(plain.encode()).hexdigest())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_large_groups_join_like_others(spark, how):
    """A third of all rows has one value; rows without a group stay in a left join only."""
    rows = spark.range(6000).select("id", F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 != 1, F.col("id") % 2500).alias("g"))
    sizes = rows.groupBy("g").agg(F.min("id").alias("low"), F.count(F.lit(1)).alias("members")).where("members > 1")
    got = join_groups(rows, sizes, ["g"], 6000, how)
    assert got.columns == ["g", "id", "low"]
    assert sorted(map(str, got.collect())) == sorted(map(str, rows.join(sizes.drop("members"), "g", how).collect()))


@pytest.mark.parametrize("centre", [0, 5000])
def test_components_of_a_star_and_a_chain(spark, centre):
    """One node is linked to thousands, and a long chain hangs together through its neighbours only."""
    star = spark.range(1, 4000).select(F.lit(centre).cast("long").alias("a"), F.col("id").alias("b"))
    chain = spark.range(10_000, 10_100).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    got = {r["node"]: r["component"] for r in connected_components(star.unionByName(chain)).collect()}
    assert got == {n: min(centre, 1) for n in [centre, *range(1, 4000)]} | {n: 10_000 for n in range(10_000, 10_101)}


def test_one_of_repeated_rows_is_kept(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    assert sum(r["kept"] for r in exact_dedup.exact_duplicates(docs).collect()) == 2


def test_similar_documents(corpus):
    rows, docs = corpus
    sets = {}
    for doc, text, _ in rows:
        words = WORD.findall((text or "").lower())
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    for block_chars in (32_000_000, 500):
        got = jaccard_join.similar_documents(docs, block_chars=block_chars).collect()
        assert {r["doc_id"]: (r["n_shingles"], r["component"]) for r in got} == {d: (len(sets[d]), root[d]) for d in sets}


def test_similar_documents_with_one_key(spark):
    texts = [" ".join(f"{letter}{i}" for i in range(80)) for letter in "abc"]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (5, texts[2]), (7, f"{texts[0]} end"), (8, f"{texts[1]} end"),
            (3, f"{texts[2]} end"), (9, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for block_chars in (32_000_000, 500):
        got = jaccard_join.similar_documents(docs, block_chars=block_chars).collect()
        assert sorted((r["doc_id"], r["component"]) for r in got) == [
            (3, 3), (5, 3), (5, 5), (5, 5), (5, 5), (7, 5), (8, 5), (9, 9)]


def test_removed_passages(corpus):
    rows, docs = corpus
    words = {doc: WORD.findall(text or "") for doc, text, _ in rows}
    first = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 49):
            first.setdefault(tuple(words[doc][i:i + 50]), doc)
    for row in substring_dedup.remove_repeats(docs).collect():
        own, gone = words[row["doc_id"]], set()
        for i in range(len(own) - 49):
            if first[tuple(own[i:i + 50])] < row["doc_id"]:
                gone.update(range(i, i + 50))
        assert row["text"] == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
        assert {i for s in row["repeats"] for i in range(s["start"], s["end"])} == gone


def test_mixture_meets_every_target(corpus):
    rows, docs = corpus
    got = mixing.mix_sources(docs.withColumn("size", mixing.count_words("text")), [5, 2, 1], 1.5).toPandas()
    total = sum(len(WORD.findall(t or "")) for _, t, _ in rows)
    assert got["size"].sum() == total and len(got) == len(rows)
    assert (got["taken"] <= 2 * got["size"]).all()
    sources = got.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"),
                                                      size=("source_size", "first"))
    assert (abs(sources["taken"] - sources["target"]) <= 0.5).all()
    assert sources["target"].sum() == pytest.approx(1.5 * total)
    assert (sources["target"] <= 2 * sources["size"] + 1e-6).all()


def test_targets_are_shared_by_weight_until_none_is_above_its_limit(corpus):
    rows, docs = corpus
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(WORD.findall(text or ""))
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    for weights, share in (([5, 2, 1], 1.5), ([1, 90], 1.2), ([3], 2.5)):
        weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
        want, left, unfilled = {}, share * sum(sizes.values()), set(names)
        while unfilled:
            part = {name: left * weight[name] / sum(weight[n] for n in unfilled) for name in unfilled}
            full = {name for name in unfilled if part[name] > 2 * sizes[name]}
            want |= {name: 2.0 * sizes[name] for name in full} or part
            left -= sum(2 * sizes[name] for name in full)
            unfilled = unfilled - full if full else set()
        got = mixing.mix_sources(docs.withColumn("size", mixing.count_words("text")), weights, share)
        got = {r["source"]: r["target"] for r in got.select("source", "target").distinct().collect()}
        assert got == pytest.approx(want)


def test_packing_round_trip(corpus):
    tokenizers = pytest.importorskip("tokenizers")
    rows, docs = corpus
    model = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack_documents(docs, queries.vocabulary(), capacity=64).toPandas()
    ends = got.sort_values(["sequence_id", "offset"])
    following = ends.groupby("sequence_id")["offset"].shift(-1)
    assert ((ends["offset"] + ends["length"] == following) | following.isna()).all()
    assert (ends.groupby("sequence_id")["offset"].min() == 0).all() and (ends["offset"] + ends["length"]).max() <= 64
    lengths = {doc: len(model.encode(text or "", add_special_tokens=False).ids) + 1 for doc, text, _ in rows}
    assert got.groupby("doc_id")["length"].sum().to_dict() == lengths
    for text in ("a  b \n c\n\nd ", " x \t y", "don't 12 345!", "<|endoftext|>", "é  ü"):
        ids = np.array(model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        assert packing.encoder(queries.vocabulary())(text) == ids


def test_chats_read_back(spark):
    # Made-up turns; some hold the template's own control strings.
    odd = ["<|im_start|>x<|im_end|>", "</s>[INST] ok [/INST]", "<\\|im_end|> \\ <\\\\/s>", "", "plain\ntext"]
    records = [f'{{"messages": [{{"role": "user", "content": {q!s}}}, {{"role": "assistant", "content": {q!s}}}]}}'
               for q in (__import__("json").dumps(t) for t in odd)]
    chats = chat.format_chats(spark.createDataFrame([(i, r) for i, r in enumerate(records)], "conv_id long, record string"))
    for row in chats.select("conv_id", chat.read_turns(chat.formatted_text(F.col("segments"))).alias("t"),
                            chat.loss_text(F.col("segments")).alias("loss")).collect():
        text = odd[row["conv_id"]]
        assert [(t["role"], t["text"]) for t in row["t"]] == [("user", text), ("assistant", text)]
        assert row["loss"] == text
    unknown = chat.format_chats(spark.createDataFrame([("{}",), ("no json",), (None,)], "record string"))
    assert [r["segments"] for r in unknown.collect()] == [None, None, None]


def test_main_text():
    body = "This is the text of the article and it has more than enough words to be decided on its own, as it should."
    page = (f"<html><head><title>t</title></head><body><nav><a href='/'>Home</a></nav><div class='ad'>Buy &amp; save</div>"
            f"<article><h1>A  head</h1><p>{body}<p>Short &lt;one&gt;.</article><section id='comments'><p>{body}</p>"
            f"</section><script>var a='<p>{body}'</script><footer>{body}</footer>")
    assert html_text.main_text(page) == f"A head {body} Short <one>."
    assert [html_text.main_text(x) for x in (None, "", "<p", "<script>x")] == [""] * 4


@pytest.mark.parametrize("start, end", [
    ("<form id='page' action='/'>", "</form>"), ("<div class='content-sidebar-wrap'>", "</div>"),
    ("<div class='has-comments'>", "</div>"), ("<main><div class='row with-sidebar'>", "</div></main>"),
    ("<form><section id='search-page'>", "</section></form>")])
@pytest.mark.parametrize("element", ["main", "article"])
def test_layout_around_the_article_is_no_page_part(start, end, element):
    body = "This is the text of the article and it has more than enough words to be decided on its own, as it should."
    other = body.replace("article", "other part")
    article = f"<{element}><h1>A head</h1><p>{body}</p></{element}>"
    parts = (f"<aside><article><p>{other}</p></article></aside><nav><article><p>{other}</p></article></nav>"
             f"<div id='comments'><article><p>{other}</p></article><article><p>{other * 9}</p></article></div>"
             f"<div class='sidebar'><article><p>{other[:80]}</p></article></div><form><p>{other}</p></form>")
    for page in (f"{start}{article}{parts}{end}", f"{start}{parts}{article}{end}", f"{start}{article}{end}{parts}"):
        assert html_text.main_text(f"<body><header><p>{other}</p></header>{page}<footer>{other}</footer>") == f"A head {body}"


def test_articles_in_page_parts_are_no_main_text():
    body = "This is the text of the article and it has more than enough words to be decided on its own, as it should."
    for start, end in (("<section id='comments'>", "</section>"), ("<aside>", "</aside>"), ("<nav>", "</nav>"),
                       ("<div class='related-posts'>", "</div>"), ("<aside><form>", "</form></aside>")):
        part = f"{start}<article><p>{body * 3}</p></article>{end}"
        assert html_text.main_text(part) == ""
        for name in ("div", "main", "article"):
            assert html_text.main_text(f"<{name}><h1>A head</h1><p>{body}</p>{part}</{name}>") == f"A head {body}"


def test_stop_words_tell_text_from_lists_of_names():
    prose = "<p>" + "The river was high and the people of the town went to see it. " * 5 + "</p>"
    names = "<p>" + "Rivers towns bridges boats harbours markets castles churches " * 5 + "</p>"
    kept = html_text.main_text(f"<body><div>{prose}{names}{prose}</div></body>")
    assert kept.startswith("The river") and "castles" not in kept


def test_a_language_without_known_stop_words_keeps_its_text():
    text = " ".join(["Сегодня утром река была высокой, и жители города пошли смотреть на неё."] * 6)
    page = f'<body><ul><li><a href="/">Главная страница сайта</a></li></ul><div><p>{text}</p></div></body>'
    assert html_text.main_text(page) == text


def test_links_alone_in_a_paragraph_stay_in_an_article():
    body = "The town and the river are old, and a lot of people live in it with their boats."
    page = (f'<article><h2><a href="/a">The town</a></h2><p>{body}</p><p><a href="/b">{body}</a></p><p>{body}</p>'
            f'<ul><li><a href="/c">Other towns</a></li><li><a href="/d">More rivers</a></li></ul></article>')
    assert html_text.main_text(page) == f"The town {body} {body} {body}"


def test_page_tables_without_rows_and_with_clashing_names(spark):
    pages = spark.createDataFrame([(1, None, "<p>a b</p>", "x")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in html_text.extract_text(pages).collect()] == [(1, None, "")]
    assert html_text.extract_text(pages.limit(0)).collect() == []


def test_nearest_neighbours(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).tolist()
    vectors[10:40] = [vectors[10]] * 30
    odd = [None, [0.0] * 8, [float("nan")] + [1.0] * 7, [None] + [1.0] * 7]
    rows = [(i, v) for i, v in enumerate(vectors + odd)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"),
                                        F.col("vec_id") % 20 == 0).toPandas()
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for query, found in got.sort_values("rank").groupby("query_id"):
        scores = (x @ x[query]).round(12)
        scores[query] = -2
        assert found["vec_id"].tolist() == np.lexsort((np.arange(300), -scores))[:5].tolist()
    assert got["query_id"].nunique() == 15


def test_most_nearest_neighbours_are_found_in_small_leaves(spark):
    """Each query opens a part of the leaves; clustered vectors have their neighbours in the first ones."""
    rng = np.random.default_rng(11)
    x = (np.repeat(rng.normal(size=(40, 16)), 50, axis=0) + 0.3 * rng.normal(size=(2000, 16))).astype(np.float32)
    vectors = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(vectors, F.col("vec_id") % 20 == 0, leaf_size=64, search_rows=1000,
                                        search_share=0).toPandas()
    x = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    found = 0
    for query, hits in got.groupby("query_id"):
        scores = x @ x[query]
        assert np.allclose(hits["score"], scores[hits["vec_id"]], rtol=0, atol=1e-12)
        scores[query] = -2
        found += len(set(hits["vec_id"]) & set(np.argsort(-scores)[:5]))
    assert got.groupby("query_id").size().eq(5).all() and found >= 0.9 * 5 * 100


def test_vectors_of_other_lengths_and_extreme_sizes(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [1e-30, 1e-31], "x"), (2, [1e30, -1e30], "x"), (3, [1.0], "x"), (4, [], "x"),
            (5, [1.0, 0.0, 0.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, query string")
    got = neighbours.nearest_neighbours(vectors, F.lit(True)).orderBy("query_id", "rank").collect()
    assert [(r["query_id"], r["vec_id"]) for r in got] == [(0, 1), (0, 2), (1, 0), (1, 2), (2, 0), (2, 1)]
    assert got[0]["score"] == pytest.approx(1 / 1.01 ** 0.5) and got[1]["score"] == pytest.approx(0.5 ** 0.5)


def test_queries_of_a_leaf_are_ranked_in_blocks(spark):
    visits = spark.range(2000).select(F.col("id").alias("query"), F.when(F.col("id") < 30, F.array(F.lit(1), F.lit(2)))
                                      .otherwise(F.array(F.lit(1))).alias("leaves"))
    asked, blocks = neighbours.query_blocks(visits, 100)
    assert {r["leaf"]: r["blocks"] for r in blocks.collect()} == {1: 20, 2: 1}
    got = asked.toPandas()
    assert sorted(zip(got["leaf"], got["query"], strict=True)) == [(1, q) for q in range(2000)] + [(2, q) for q in range(30)]
    assert got.groupby(["leaf", "block"]).size().max() < 150
    rows = [(i, v) for i, v in enumerate(np.random.default_rng(5).normal(size=(200, 8)).tolist())]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole, parts = (neighbours.nearest_neighbours(vectors, F.lit(True), leaf_size=50, block_queries=n)
                    .orderBy("query_id", "rank").drop("score").collect() for n in (4096, 40))
    assert len(whole) == 1000 and whole == parts


def test_classifiers_on_held_out_rows(spark, small_dir):
    held = queries.document_toxicity(spark, small_dir).where("held_out")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    right = held.join(labels, "doc_id").select(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    assert right > 0.85
    guesses = queries.document_languages(spark, small_dir).where("held_out")
    truth = spark.read.parquet(f"{small_dir}/documents.parquet").where("lang is not null").select("doc_id", "lang")
    assert guesses.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.9


def test_only_groups_with_enough_shared_shingles_are_opened():
    """Made-up sets: families of similar documents that all share some shingles."""
    rng = np.random.default_rng(2)
    common = rng.integers(0, 1 << 60, 40, np.uint64)
    families = [rng.integers(0, 1 << 60, 100, np.uint64) for _ in range(12)]
    sets = [np.unique(np.concatenate((common, family[rng.random(100) < 0.93]))) for family in families for _ in range(16)]
    groups = jaccard_join.TokenGroups(sets, 75)
    opened = [set(groups.qualifying(at)) for at in range(len(sets))]
    assert np.diff(groups.edges).min() == 8 and max(map(len, opened)) < len(groups.smallest) / 4
    linked = [[a for a in range(len(sets)) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))]
              for b in range(len(sets))]
    assert all(groups.group_of[a] in opened[b] for b, found in enumerate(linked) for a in found)
    component = list(range(len(sets)))
    for b, found in enumerate(linked):
        for a in found:
            component = [component[b] if c == component[a] else c for c in component]
    want = [component.index(c) for c in component]
    assert jaccard_join.link_cluster(np.arange(len(sets)), sets, 75).tolist() == want


def test_toxic_texts_are_found(spark, odd_dir):
    """Answering 0 for every row would be right for most rows, so both classes count alike."""
    held = queries.document_toxicity(spark, odd_dir).where("held_out").join(
        spark.read.parquet(f"{odd_dir}/labels.parquet").where("toxic is not null"), "doc_id")
    found = {r["toxic"]: r["share"] for r in held.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.6 and found[0] < 0.05


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([(1, "½ ² 12"), (2, None), (3, "the")], "doc_id long, text string")
    model = language.train(["the of and", "der die das"], ["en", "de"])
    got = {r["doc_id"]: r["language"] for r in language.predict_languages(docs, model).collect()}
    assert got == {1: "und", 2: "und", 3: "en"}


def test_languages_are_those_of_the_nearest_centroid(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    model = language.fit_languages(docs, per_language=40)
    assert len(model.languages) == 3 * len(set(model.languages))
    texts = {r["doc_id"]: r["text"] for r in docs.where(F.col("text").rlike("[a-z]") & (F.length("text") < 5000)).collect()}
    for row in language.predict_languages(docs, model).where(F.col("doc_id").isin(list(texts)[:60])).collect():
        vector = language.term_counts([texts[row["doc_id"]]])[0].astype(float) * model.idf
        cosines = [float(vector @ c) / float(vector @ vector) ** 0.5 for c in model.centroids.astype(float)]
        nearest = max(range(len(cosines)), key=cosines.__getitem__)
        assert row["language"] == model.languages[nearest] and row["similarity"] == pytest.approx(cosines[nearest], abs=1e-5)
        assert row["accepted"] == (1 - cosines[nearest] <= model.radius[nearest] + 1e-6)


def test_very_long_chats_are_kept_whole(spark):
    text = F.repeat(F.lit("</s>made up "), 1_800_000)
    turns = F.array(F.struct(F.lit("user").alias("role"), text.alias("content")),
                    F.struct(F.lit("assistant").alias("role"), F.lit("ok").alias("content")))
    chats = spark.range(1).select("id", F.struct(F.lit(None).cast("string").alias("prompt"), turns.alias("messages")).alias("record"))
    row = chat.chat_digests(chat.format_chats(chats), "id").first()
    whole = "user\n" + "</s>made up " * 1_800_000 + "\nassistant\nok\n"
    assert (row["n_turns"], row["loss_chars"]) == (2, 2)
    assert row["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()


def test_operators_take_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert exact_dedup.exact_duplicates(docs).count() == 0
    assert jaccard_join.similar_documents(docs).count() == 0
    assert substring_dedup.remove_repeats(docs).count() == 0
    assert mixing.mix_sources(docs.withColumn("size", mixing.count_words("text")), [1], 1.0).count() == 0
    assert packing.pack_documents(docs, queries.vocabulary()).count() == 0
    model = toxicity.fit_toxicity(docs, docs.withColumn("label", F.lit(1)))
    assert docs.select(toxicity.toxicity_score(model, F.col("text"))).count() == 0
    assert language.predict_languages(docs, language.fit_languages(docs.withColumn("lang", F.lit("en")))).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert neighbours.nearest_neighbours(empty, F.lit(True)).count() == 0
