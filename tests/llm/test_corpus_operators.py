"""Corpus operators on small made-up rows, against brute force, round trips or held-out accuracy."""

import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sparkfin.llm import decontamination, language, packing, quality, toxicity, url_filter, vector_search
from sparkfin.llm.near_duplicates import near_duplicate_groups, signatures
from sparkfin.llm.repeated_lines import lines_with_centres, repeated_lines, sketched_lines, without_repeated_lines
from sparkfin.llm.repeated_passages import context_rows, crowded_anchors, repeated_spans, without_spans

TEXT = "doc_id long, text string, group_id string"


def sentences(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghiklmnoprstuvw") for _ in range(pick.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def documents(spark):
    """Odd texts among plain ones; the extra column's name clashes with an output."""
    long = sentences(1, 400)
    edited = " ".join("new" if k in (50, 200, 333) else w for k, w in enumerate(long.split()))
    rows = [(1, long, "x"), (2, edited, None), (3, long.upper(), "x"), (4, None, None), (5, "", ""), (6, "!!!", "a"),
            (7, "é\u0301 Ünï 42 don't <|endoftext|> a\u2014b", "a"), (8, sentences(2, 30), None), (9, sentences(3, 5000), None),
            (10, "first " + sentences(4, 12) + "\n" + sentences(2, 30), None)]
    return spark.createDataFrame(rows, TEXT)


def test_near_duplicates_group_edited_copies(documents):
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(documents).collect()}
    assert [groups[k] for k in (1, 2, 3)] == [1, 1, 1]
    assert all(groups[k] == k for k in range(4, 11))


def test_near_duplicates_are_linked_whatever_else_shares_their_key(spark):
    """Made-up triples: a longer text with the smallest id, its beginning, and that with every tenth word changed."""
    rows = []
    for k in range(150):
        words = sentences(k, 300).split()
        edited = [f"new{j}" if j % 10 == 5 else w for j, w in enumerate(words)]
        rows += [(3 * k, " ".join([*words, *sentences(7000 + k, 120).split()])), (3 * k + 1, " ".join(words)), (3 * k + 2, " ".join(edited))]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    keys = {r.doc_id: set(r["keys"]) for r in signatures(documents).collect()}
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(documents).collect()}
    sharing = [k for k in range(1, 450, 3) if keys[k] & keys[k + 1]]
    assert len(sharing) > 50 and all(groups[k] == groups[k + 1] for k in sharing)


def test_copies_are_found_among_documents_that_quote_one_passage(spark):
    """Made-up texts, half of each a passage that all share; every text has a copy with two other words."""
    passage, rows = sentences(50, 60), []
    for k in range(250):
        words = f"{sentences(20_000 + k, 30)} {passage} {sentences(30_000 + k, 30)}".split()
        rows += [(k, " ".join(words)), (1000 + k, " ".join("new" if j in (7, 99) else w for j, w in enumerate(words)))]
    groups = {r.doc_id: r.group_id for r in near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(groups[k] == k and groups[1000 + k] in (k, 1000 + k) for k in range(250))
    assert sum(groups[1000 + k] == k for k in range(250)) >= 0.99 * 250


def assert_passages_match_brute_force(documents):
    kept = {r.doc_id: bytes(r.kept) for r in without_spans(documents, repeated_spans(documents)).collect()}
    first: dict[bytes, int] = {}
    rows = sorted((r.doc_id, (r.text or "").encode()) for r in documents.collect())
    for doc, text in rows:
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], doc)
    for doc, text in rows:
        covered = {j for k in range(len(text) - 49) if first[text[k:k + 50]] < doc for j in range(k, k + 50)}
        assert kept[doc] == bytes(b for j, b in enumerate(text) if j not in covered)


def test_repeated_passages_match_brute_force(documents):
    assert_passages_match_brute_force(documents)


def test_passages_repeated_within_a_later_document_all_go(spark):
    """Every document is read by a task of its own; the last ones only share parts of a context."""
    line, other = sentences(21, 40), sentences(22, 40)
    rows = [(1, f"{line}\n{sentences(23, 30)}"), (2, "\n".join([line, sentences(24, 9), line, line])), (3, other),
            (4, "\n".join(f"{k} {other[40:95]} {k}" for k in (1, 2, 1, 2, 1)))]
    parts = [spark.createDataFrame([row], "doc_id long, text string").coalesce(1) for row in rows]
    assert_passages_match_brute_force(parts[0].union(parts[1]).union(parts[2]).union(parts[3]))


def test_a_passage_in_many_documents_is_dealt_over_tasks(spark):
    """Made-up documents that share a passage and go on differently after it."""
    passage = sentences(31, 12)
    rows = [(k, f"{sentences(40 + k, 4)} {passage} {sentences(9000 + k, 12)}") for k in range(4000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(8)
    dealt = context_rows(documents, crowded_anchors(documents)).groupBy(F.shiftright("key", 24)).count()
    assert dealt.agg(F.max("count")).first()[0] < 400
    assert_passages_match_brute_force(documents)


def test_packing_keeps_every_token_once(documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        rows = packing.pack_pieces(packing.token_pieces(documents, file.read())).collect()
    for doc in documents.collect():
        ids = np.array([*tokenizer.encode(doc.text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc.doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        held = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in held] == [sum(n for _, n in held[:k]) for k in range(len(held))]
        assert sum(n for _, n in held) <= 2048


def test_patterns_reach_the_least_number_of_sequences():
    sizes, demand = np.array([3, 4, 5, 7]), np.array([300, 100, 200, 100])
    plan = packing.plan_sequences(sizes, demand, 10)
    held = {s: sum(uses * held.get(s, 0) for uses, held in plan) for s in sizes.tolist()}
    assert held == dict(zip(sizes.tolist(), demand.tolist()))
    assert all(sum(s * n for s, n in held.items()) <= 10 for _, held in plan)
    assert sum(uses for uses, _ in plan) <= 1.01 * (sizes * demand).sum() / 10 + 2


def test_contamination_finds_phrases_and_short_items(spark):
    item = sentences(7, 14)
    benchmark = spark.createDataFrame([(1, item), (2, "two Words"), (3, None), (4, ""), (1, item)], "item_id long, text string")
    words = item.split()
    rows = [(1, "x " + item.upper() + " y"), (2, " ".join(words[:9])), (3, "two, words; two words"), (4, None), (5, " ".join(reversed(words)))]
    found = decontamination.contamination(spark.createDataFrame(rows, "doc_id long, text string"), benchmark)
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == {
        1: (16, 14, ["1"]), 2: (9, 0, []), 3: (4, 4, ["2"]), 4: (0, 0, []), 5: (14, 0, [])}


def test_repeated_lines_go_and_first_ones_stay(spark):
    line = sentences(11, 300)
    rows = [(1, f"{line}\nown {sentences(12, 9)}"), (2, f"{sentences(13, 9)}\n{line.upper()}!\n\nok"), (3, sentences(14, 300)), (4, None), (5, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    removed = repeated_lines(documents)
    assert {r.doc_id: r.removed for r in removed.collect()} == {2: [1]}
    kept = {r.doc_id: r.text for r in without_repeated_lines(documents, removed).collect()}
    assert kept == {1: rows[0][1], 2: f"{sentences(13, 9)}\n\nok", 3: rows[2][1], 4: None, 5: ""}


def test_most_lines_with_one_changed_word_are_found(spark):
    """Forty made-up lines of each length; the new word takes up at most a fifth of its line."""
    pick, rows, sizes = random.Random(5), [], (5, 8, 12, 20, 40, 300)
    for n in sizes:
        for k in range(40):
            words = sentences(100 * n + k, n).split()
            at = pick.choice([j for j, w in enumerate(words) if 5 * max(len(w), 3) <= len(" ".join(words))])
            rows += [(1000 * n + k, " ".join(words)), (1_000_000 + 1000 * n + k, " ".join([*words[:at], "zzz", *words[at + 1:]]))]
    found = {r.doc_id for r in repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(found) >= 1_000_000
    for n in sizes:
        assert sum(1_000_000 + 1000 * n + k in found for k in range(40)) >= 39


def test_short_and_unspaced_lines_are_compared(spark):
    """Copies of one word, of symbols and of Chinese text go; so does a long Chinese line with one other character."""
    chinese = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏"
    rows = [(1, f"Menu\n***\n{chinese}\npage 1\n \n"), (2, f"menu\n***\n{chinese}\npage 2\n \n"), (3, chinese.replace("日", "火"))]
    removed = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.removed for r in removed.collect()} == {2: [0, 1, 2], 3: [0]}


def test_lines_that_share_a_key_by_chance_are_not_carried_on(spark):
    """Made-up SimHashes that agree on two blocks only; two of them are alike but not like the smallest name."""
    pick = random.Random(8)
    rows = [(k, (pick.getrandbits(37) << 26) + 5, list(range(-8 * k - 8, -8 * k))) for k in range(20)]
    rows += [(20, rows[7][1] ^ (1 << 40), list(range(-168, -160)))]
    met = lines_with_centres(spark.createDataFrame(rows, "name long, simhash long, outer array<long>"), 3).where("key = 5 * 8192").collect()
    assert {(r.name, r.centre, r.close, r.crowded) for r in met} == {(7, 0, False, True), (20, 0, False, True)}


def test_near_copies_of_one_line_are_each_compared_with_few_others(spark):
    """Made-up copies of one line, each with another word changed."""
    words = sentences(61, 40).split()
    rows = [(k, " ".join([*words[:k % 40], f"new{k}", *words[k % 40 + 1:]])) for k in range(600)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    assert lines_with_centres(sketched_lines(documents, 10), 12).select("name", "centre").distinct().count() <= 18 * 600
    assert {r.doc_id for r in repeated_lines(documents).collect()} == set(range(1, 600))


def test_url_cascade_is_exact(spark):
    hosts = [f"h{k}.example.net" for k in range(3000)]
    rows = spark.createDataFrame([(h,) for h in [*hosts, None, ""]], "host string")
    listed = spark.createDataFrame([(h,) for h in hosts[::7]], "key string")
    judged = {r.host: r.listed for r in url_filter.is_listed(rows, "host", listed, "listed").collect()}
    assert judged == {h: h in set(hosts[::7]) for h in [*hosts, None, ""]}
    urls = spark.createDataFrame([("http://A.Org?x=/b",), ("no url",), (None,), ("s://h/p/q?u://v#z",)], "url string")
    got = [tuple(r) for r in urls.select(url_filter.host_of("url"), url_filter.path_of("url")).collect()]
    assert got == [("a.org", ""), ("", ""), ("", ""), ("h", "/p/q")]


def test_vector_search_recall_and_ties(spark):
    x = np.random.default_rng(3).normal(size=(1500, 16)) * np.linspace(0.5, 2, 1500)[:, None]
    x[700:740] = x[20]
    rows = [(k, v.tolist()) for k, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16), (2003, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for query in range(0, 1500, 20):
        best = [k for k in np.lexsort((np.arange(1500), -np.round(x @ x[query], 9))) if k != query][:20]
        hits += len(set(best) & set(found[found.query_id == query].vec_id))
    assert hits >= 0.9 * 75 * 20 and set(found.query_id) == set(range(0, 1500, 20))


def test_classifiers_on_unseen_rows(spark):
    """Invented 'toxic' words, junk made of symbols and two invented languages."""
    rows = []
    for k in range(400):
        text = sentences(1000 + k, 60)
        toxic, junk = k % 4 == 0, k % 5 == 0
        text = text.replace(" ", " zgrobax ", 2) if toxic else text
        text = re.sub(" ", "### ", text) if junk else text
        rows.append((k, text, int(toxic), int(not junk), "aa" if k % 2 else "bb"))
    rows = [(k, t if lang == "aa" else re.sub("[aeiou]", "oy", t), x, q, lang) for k, t, x, q, lang in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int, lang string")
    learn, odd = table.where("doc_id < 300"), spark.createDataFrame([(900, None), (901, ""), (902, "12 !")], "doc_id long, text string")
    truth = {r[0]: r for r in rows}
    everything = table.select("doc_id", "text").unionByName(odd)
    quality_scores = quality.score_quality(quality.measured(everything), quality.fit_quality(quality.measured(learn), learn))
    for name, scores in ((3, quality_scores), (4, None)):
        if scores is not None:
            got = {r.doc_id: r.score for r in scores.collect()}
            assert len(got) == 403 and all(0 <= v <= 1 for v in got.values())
            assert np.mean([(got[k] >= 0.5) == truth[k][name] for k in range(300, 400)]) > 0.95
    languages = {r.doc_id: r.lang_pred for r in language.identify_language(everything, language.fit_languages(learn)).collect()}
    assert np.mean([languages[k] == truth[k][4] for k in range(300, 400)]) > 0.95
    assert {languages[k] for k in (900, 901, 902)} == {"und"}
    tagged = {r.doc_id: r for r in toxicity.tag_toxicity(everything, toxicity.fit_tagger(learn, learn)).collect()}
    assert np.mean([(tagged[k].score >= 0.5) == truth[k][2] for k in range(300, 400)]) > 0.95
    assert tagged[900].score < 0.5 and tagged[901].spans == []


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, toxic int, quality int, lang string")
    assert near_duplicate_groups(empty).count() == repeated_lines(empty).count() == repeated_spans(empty).count() == 0
    assert toxicity.tag_toxicity(empty, toxicity.fit_tagger(empty, empty)).count() == 0
    assert language.identify_language(empty, language.fit_languages(empty)).count() == 0
    assert quality.score_quality(quality.measured(empty), quality.fit_quality(quality.measured(empty), empty)).count() == 0
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        assert packing.pack_pieces(packing.token_pieces(empty, file.read())).count() == 0
    items = empty.select(F.col("doc_id").alias("item_id"), "text")
    assert decontamination.contamination(empty, items).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_search.nearest_vectors(vectors, vectors).count() == 0
