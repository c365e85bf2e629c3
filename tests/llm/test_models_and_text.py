"""Classifiers on held-out rows, BPE round trips, mixing, quotes and vector search."""

from __future__ import annotations

import hashlib
import os
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reelmart.llm import ball_tree, bpe, mixing, quality, quotes, toxicity

DOCS = "doc_id long, text string, source string, score string"


@pytest.fixture(scope="module")
def tokenizer():
    with open(bpe.default_tokenizer(), encoding="utf-8") as file:
        return bpe.Tokenizer(file.read())


def odd_texts() -> list[str]:
    """Texts made up to be hard to cut."""
    rng = random.Random(3)
    letters = ["a", "B", " ", "  ", "\n", "'s", "é", "漢", " ", "\t", "7", "!", "<|endoftext|>", "😀", "the "]
    mixed = ["".join(rng.choices(letters, k=k)) for k in (1, 300, 3000, 9000)]
    return ["", " ", "x" * 5000, " " * 3000, "word " * 2000, "漢字" * 2000, *mixed]


def test_chunked_encoding_equals_the_tokenizers_library(tokenizer):
    library = pytest.importorskip("tokenizers").Tokenizer.from_file(bpe.default_tokenizer())
    for text in odd_texts():
        ids = tokenizer.encode(text)
        assert ids.tolist() == library.encode(text, add_special_tokens=False).ids
        assert tokenizer.decode(ids) == text == library.decode(ids.tolist(), skip_special_tokens=False)
        assert tokenizer.printed(ids) == ",".join(map(str, ids.tolist())).encode()


def test_shared_passages_are_encoded_once(tokenizer):
    rng = random.Random(1)
    passage = " ".join(str(rng.random()) for _ in range(1500))
    tokenizer.encode(f"one {passage}")
    before = len(tokenizer._chunks)
    tokenizer.encode(f"quite another start {passage}")
    assert len(tokenizer._chunks) - before <= 3


def test_documents_are_encoded_with_nulls_and_repeats(spark):
    rows = spark.createDataFrame([(1, "a b", None, ""), (1, "a b", None, ""), (None, None, None, "")], DOCS)
    found = bpe.encode_documents(rows, bpe.default_tokenizer()).orderBy("n_tokens").collect()
    assert [(r.doc_id, r.n_tokens, len(r.ids)) for r in found] == [(None, 0, 0), (1, 2, 2), (1, 2, 2)]


@pytest.mark.parametrize("weights", [
    {"a": 5, "b": 1.3, "c": 0.01, "d": 2}, dict.fromkeys("abc", 1), dict.fromkeys("abcdefghijklmnopqrs", 0.1),
    {"a": 0.9999, "b": 0.0001}, {"a": 1 / 3, "b": 0.123456789, "c": 2 ** 0.5}])
def test_mix_stays_within_a_block_of_the_exact_weights(weights):
    total, many = sum(map(Fraction, map(str, weights.values()))), 20000
    owners = {}
    for source, first, until, start, length, slots in mixing.schedule_phases(dict.fromkeys(weights, many), weights):
        for at in range(until - first):
            slot = start + at // len(slots) * length + slots[at % len(slots)]
            assert owners.setdefault(slot, source) == source
    assert sorted(owners) == list(range(many * len(weights)))
    placed = dict.fromkeys(weights, 0)
    for now in range(many):  # no source can have ended yet
        placed[owners[now]] += 1
        if now % 7 == 0 or now > many - 100:
            assert all(abs(n - (now + 1) * Fraction(str(weights[s])) / total) < 1 for s, n in placed.items())


def test_sources_without_weight_come_last():
    rows = mixing.schedule_phases({"a": 3, "b": 2, "c": 0}, {"a": 0, "b": 1, "c": 1})
    assert [(r[0], r[2] - r[1], r[3]) for r in rows] == [("b", 2, 0), ("a", 3, 2)]


def test_mix_keeps_every_row_and_follows_weights(spark):
    rows = [(i, "x" * 99, "big" if i % 3 else "small", "") for i in range(3000)] + [(None, None, None, ""), (None, None, None, "")]
    docs = spark.createDataFrame(rows, DOCS)
    placed = mixing.with_mix_slots(docs, {"big": 3, "small": 1}, block_bytes=1000)
    slots = placed.where("source is not null and slot < 200").groupBy("source").agg(F.count_distinct("slot")).collect()
    shares = dict(map(tuple, slots))
    assert placed.count() == 3002 and abs(shares["big"] / shares["small"] - 3) < 1
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.exceptAll(docs).count() == 0 == docs.exceptAll(mixed).count()
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_mix_leaves_columns_with_its_own_names_alone(spark):
    rows = [(i, "x" * 99, "ab"[i % 2], i, i, i, i) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _first int, mix_source int, slot int, mix_slot int")
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and sorted(map(tuple, mixed.collect())) == rows
    assert sorted(mixing.mix_sources(docs, keep_order=True).columns) == sorted([*docs.columns, "mix_place"])
    assert mixing.with_mix_slots(docs).columns == [*(c for c in docs.columns if c != "slot"), "slot", "place"]


def test_mixed_order_outlives_files_of_unequal_size(spark, scratch):
    # Documents made up for the test: the later ones are longer, so later files are larger.
    rows = [(i, f"{i} " * (20 + i), "abc"[i % 3], "") for i in range(900)] + [(None, None, None, "")] * 2
    docs = spark.createDataFrame(rows, DOCS)
    expected = [r.doc_id for r in mixing.with_mix_slots(docs).orderBy("slot", "place").collect()]
    mixed = corpus_pipeline.mix(spark, docs, "").repartitionByRange(7, F.sqrt("mix_slot"), "mix_place")
    mixed.write.parquet(f"{scratch}/mixed")
    encoded = corpus_pipeline.encode(spark, spark.read.parquet(f"{scratch}/mixed"), "")
    encoded.write.parquet(f"{scratch}/encoded")
    found = spark.read.parquet(f"{scratch}/encoded").orderBy("mix_slot", "mix_place").collect()
    assert [r.doc_id for r in found] == expected
    texts = {r[0]: r[1] or "" for r in rows}
    assert all(r.decoded_sha256 == hashlib.sha256(texts[r.doc_id].encode()).hexdigest() for r in found)


def labelled(spark, bad: str):
    rng = random.Random(9)
    rows = []
    for i in range(600):
        words = rng.choices(["pan", "lor", "mi", "tes", "quo", "ven"], k=60)
        words[::9] = [w + "." for w in words[::9]]
        if i % 3 == 0:
            words[20] = bad
        rows.append((i, " ".join(words), "s", ""))
    docs = spark.createDataFrame([*rows, (900, None, None, None), (None, "", None, None)], DOCS)
    return docs, spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 > 0)) for i in range(600)],
                                       "doc_id long, toxic int, quality int")


def test_toxic_sentences_are_found_from_document_labels(spark):
    docs, labels = labelled(spark, "grobian")  # a made-up insult
    scored = toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, labels)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert len(scored) == 602 and all(0 <= r.score <= 1 for r in scored)
    for row in (r for r in scored if r.held_out and (r.doc_id or 0) < 600):
        assert row.predicted == int(row.doc_id % 3 == 0)
        for span in row.offending:
            assert "grobian" in texts[row.doc_id][span.start:span.end]
    left = toxicity.drop_toxic(docs, labels)
    assert left.columns == docs.columns and left.count() == 402
    assert toxicity.score_toxicity(docs.limit(0), toxicity.SentenceModel({}, -9.0)).count() == 0


def test_only_words_that_begin_like_a_term_are_weighed(monkeypatch):
    weights = {"grobian": 2.0, "gro*": 1.5, "lümmel*": 0.75, "ab": 0.5}  # made-up insults
    model, weighed = toxicity.SentenceModel(weights, -3.0), []
    word_terms = toxicity.word_terms
    monkeypatch.setattr(toxicity, "word_terms", lambda word: weighed.append(word) or word_terms(word))
    text = "Grobian, gross! pan lor ab a. 12 _ .\nLÜMMELHAFT abc mi gr\n\nTes x9ab"
    assert model.sentences(text) == [(0, 14, 2.0), (15, 28, -2.5), (37, 57, -2.25), (59, 67, -2.5)]
    assert set(weighed) == {"grobian", "gross", "ab", "lümmelhaft"} and model.sentences("") == model.sentences("12. _") == []
    words = {"a", "gro", "gross", "grobian", "lümmelhaft"}
    assert toxicity.terms_of(words) == {t for w in words for t in word_terms(w)} and toxicity.terms_of(set()) == set()


def test_toxic_rows_go_by_themselves(spark):
    docs, labels = labelled(spark, "grobian")  # a made-up insult
    bad, good = "ven. tes grobian pan. mi", "ven. tes quo pan. mi"
    odd = [(None, bad), (None, good), (None, None), (7, bad), (7, good), (7, good)]
    rows = spark.createDataFrame([(i, t, "s", "") for i, t in odd], DOCS)
    assert [r.text for r in toxicity.drop_toxic(docs.unionByName(rows), labels).where("doc_id is null or doc_id = 7").collect()
            if r.text is None or r.text.startswith("ven. tes")] == [good, None, good, good]


def test_quality_trees_learn_the_shape_of_texts(spark):
    docs, labels = labelled(spark, "#### $$$$ ####")
    scored = quality.score_quality(docs, quality.train_quality(docs, labels)).collect()
    assert len(scored) == 602
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in scored if r.held_out and r.doc_id < 600)
    nothing = quality.train_quality(docs, labels.limit(0))
    assert quality.score_quality(docs, nothing).where("score between 0 and 1").count() == 602


def test_quotes_lead_to_their_authors(spark):
    # Messages made up for the test.
    rows = [(1, 1, "a", "Shall we meet?\n\nOn Monday."), (1, 2, "b", ">  shall we MEET?\n\nYes."),
            (1, 3, "a", "> > Shall we meet?\n> Yes.\n\nGood."), (1, 4, "c", "> Never written\n\nWhat?"),
            (2, 5, "b", "> Yes.\n\nOther thread."), (None, 6, None, None), (1, 3, "a", "> > Shall we meet?\n> Yes.\n\nGood.")]
    messages = spark.createDataFrame(rows, "thread_id long, message_id long, role string, text string")
    found = [(r.conversation_id, r.depth, r.message_id, r.parent_id, r.text) for r in quotes.build_conversations(messages).collect()]
    assert found == [
        (1, 0, 1, None, "Shall we meet?\n\nOn Monday."), (1, 1, 2, 1, "Yes."), (1, 2, 3, 2, "Good."),
        (4, 0, 4, None, "What?"), (5, 0, 5, None, "Other thread."), (6, 0, 6, None, "")]
    assert quotes.build_conversations(messages.limit(0)).count() == 0


def test_quotes_lead_to_the_latest_earlier_author(spark):
    # Messages made up for the test: few sentences, often repeated, in one long and some short threads.
    rng = random.Random(4)
    rows = []
    for i in range(300):
        quoted = [f"{'> ' * rng.randint(1, 2)}say {rng.randrange(9)}" for _ in range(rng.randrange(3))]
        rows.append((rng.choice([1, 1, 1, 2, 3]), i, "u", "\n\n".join([*quoted, f"Say  {rng.randrange(9)}"])))
    rng.shuffle(rows)
    found = quotes.build_conversations(spark.createDataFrame(rows, "thread_id long, message_id long, role string, text string"))
    parent = {}
    for thread, i, _, text in rows:
        links = []
        for passage in text.split("\n\n")[:-1]:
            said = [j for other, j, _, t in rows if other == thread and j < i and t.split("\n\n")[-1][-1] == passage[-1]]
            links += [(passage.count(">"), -max(said))] if said else []
        parent[i] = -min(links)[1] if links else None
    assert {r.message_id: r.parent_id for r in found.collect()} == parent


def test_long_reply_chains_are_followed(spark):
    ids = spark.range(0, 40).select("id")
    parents = spark.range(1, 40).select("id", (F.col("id") - 1).alias("parent_id"))
    assert {(r.id, r.conversation_id, r.depth) for r in quotes.reply_places(ids, parents).collect()} == {(i, 0, i) for i in range(40)}


@pytest.mark.parametrize("leaf", [4, 256])
def test_nearest_vectors_match_brute_force(spark, monkeypatch, leaf):
    monkeypatch.setattr(ball_tree, "LEAF_ROWS", leaf)
    monkeypatch.setattr(ball_tree, "SHARD_ROWS", 60)
    monkeypatch.setattr(ball_tree, "BLOCK_ROWS", 3)
    monkeypatch.setattr(ball_tree, "TURN_BLOCKS", 2)
    rng = np.random.default_rng(leaf)
    vectors = np.round(rng.normal(size=(200, 5)), 1)
    vectors[50:90] = vectors[3]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(200, None), (220, [None] * 5), (240, [float("nan")] * 5), (None, [1.0] * 5), (260, [1.0]), (7, rows[7][1])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    whole = np.floor(64 * vectors).astype(int)
    expected = set()
    for q in range(0, 200, 20):
        score = whole @ whole[q]
        best = sorted((-int(s), i) for i, s in enumerate(score) if i != q)[:20]
        expected |= {(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)}
    found = ball_tree.nearest_by_inner_product(table, F.col("id") % 20 == 0)
    assert {tuple(r) for r in found.collect()} == expected
    assert ball_tree.nearest_by_inner_product(table.limit(0), F.lit(True)).count() == 0


def test_default_tokenizer_lies_in_the_named_folder():
    assert bpe.default_tokenizer().startswith(os.environ["TOKENIZER_DIR"])
