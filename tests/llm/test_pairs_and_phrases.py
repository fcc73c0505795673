"""Similarity join and benchmark matches against brute force on small rows."""

import itertools
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from corpus_pipeline import drop_contaminated, keep_first_of_similar
from diaspark.llm.decontamination import document_matches, phrase_matches, positional_index
from diaspark.llm.jaccard_join import similar_components
from diaspark.llm.words import NOT_SPACE, PIECE, hashed_words

VOCABULARY = [f"w{i}" for i in range(60)] + ["the", "é", "of"]


def low(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    out = [None, "", " \n", "one", "ONE", "one two", "a b c", "A b  C"]
    for _ in range(12):
        words = [rng.choice(VOCABULARY) for _ in range(rng.randint(5, 150))]
        for _ in range(rng.randint(1, 9)):  # copies that drift apart, so that links form chains
            out.append(" ".join(words))
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(VOCABULARY)
    return out


def brute_components(texts, n, numerator, denominator):
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", low(t))
        sets.append({tuple(w[i : i + n]) for i in range(len(w) - n + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and denominator * both >= numerator * len(sets[i] | sets[j]):
            a, b = sorted((root[i], root[j]))
            root = [a if r == b else r for r in root]
    return {i: (len(s), r) for i, (s, r) in enumerate(zip(sets, root))}


@pytest.mark.parametrize("n,threshold,block", [(3, "0.9", 2_000_000), (5, "0.8", 2_000_000), (3, "0.9", 150), (2, "0.5", 2_000_000)])
def test_components_equal_brute_force(spark, texts, n, threshold, block):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, component string")
    found = {r.doc_id: (r.n_grams, r.component) for r in similar_components(docs, n, threshold, block_grams=block).collect()}
    assert found == brute_components(texts, n, int(threshold[2:]), 10)


def test_small_sets_are_linked_with_large_ones(spark):
    words = [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(words[:size])) for i, size in enumerate((40, 20, 10, 5, 3))] + [(9, "other words only")]
    found = {r.doc_id: r.component for r in similar_components(spark.createDataFrame(docs, "doc_id long, text string"), 1, "0.5").collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 0, 4: 0, 9: 9}


def test_components_of_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(4, "a b c d"), (4, "a b c d"), (2, None)], "doc_id long, text string")
    assert sorted(map(tuple, similar_components(docs).collect())) == [(2, 0, 2), (4, 1, 4), (4, 1, 4)]
    assert similar_components(docs.where("doc_id < 0")).count() == 0


def test_near_duplicates_go_by_row(spark):
    one, two, three = (" ".join(f"{w}{i}" for i in range(40)) for w in "abc")
    given = [(1, one), (1, one), (2, two), (3, one + " x"), (3, three), (4, two), (4, two), (5, None), (5, None), (2, two + " x")]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in given], "doc_id long, text string, lang string, source string, n_chars long")
    kept = sorted((r.doc_id, r.text or "") for r in keep_first_of_similar(spark, docs, "").collect())
    assert [i for i, _ in kept] == [1, 2, 3, 5] and kept[0][1] == one and kept[1][1] in (two, two + " x") and kept[2][1] == three


def brute_matches(text, items, n):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words, hit, found = word.findall(low(text)), set(), set()
    for item, t in items:
        w = word.findall(low(t))
        for k in range(max(1, len(w) - n + 1) if w else 0):
            window = w[k : k + n]
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= set(range(i, i + len(window)))
                    found.add(item)
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("block", [8_000_000, 60])
def test_phrases_equal_brute_force(spark, texts, block):
    items = [("a", texts[20]), ("b", texts[-1]), ("c", "w1 W2"), ("d", None), ("e", "..."), ("f", texts[20]), ("g", "the")]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    found = phrase_matches(positional_index(docs), spark.createDataFrame(items, "item_id string, text string"), n=6, block_chars=block).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found} == {i: brute_matches(t, items, 6) for i, t in enumerate(texts)}
    assert all(sum(p.end - p.start for p in r.passages) == r.n_hit for r in found)


def test_documents_are_indexed_and_searched_by_one_python_process(spark, texts, capsys):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[20])], "doc_id long, text string")
    items = spark.createDataFrame([("a", texts[20]), ("b", texts[-1]), ("c", "w1 W2"), ("d", None)], "item_id string, text string")
    kept = sorted(map(str, phrase_matches(positional_index(docs), items, n=6).collect()))
    for block in (8_000_000, 60):
        found = document_matches(docs, items, n=6, block_chars=block)
        assert sorted(map(str, found.select("doc_id", "n_words", "n_hit").collect())) == sorted(map(str, phrase_matches(positional_index(docs), items, n=6).select("doc_id", "n_words", "n_hit").collect()))
    found = document_matches(docs, items, n=6)
    assert sorted(map(str, found.collect())) == kept
    found.explain()
    assert capsys.readouterr().out.count("MapInArrow") == 1


def test_contaminated_documents_go_by_row(spark, tmp_path):
    passage = " ".join(f"b{i}" for i in range(12))
    spark.createDataFrame([("x", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    given = [(1, "clean text"), (1, "before " + passage), (None, "clean too"), (None, passage), (3, None)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in given], "doc_id long, text string, lang string, source string, n_chars long")
    assert {(r.doc_id, r.text) for r in drop_contaminated(spark, docs, str(tmp_path)).collect()} == {(1, "clean text"), (None, "clean too"), (3, None)}


@pytest.mark.parametrize("block", [8_000_000, 10])
def test_repeated_benchmark_rows_name_an_item_once(spark, block):
    docs = spark.createDataFrame([(1, "one two three four")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "one two"), ("a", "one two"), ("a", "three four"), ("b", "two three")], "item_id string, text string")
    found = phrase_matches(positional_index(docs), items, n=2, block_chars=block).first()
    assert (sorted(found["items"]), found.n_hit) == (["a", "b"], 4)


def test_slack_finds_words_that_moved(spark):
    docs = spark.createDataFrame([(1, "one two x three four"), (2, "one x x x x two three four")], "doc_id long, text string")
    item = spark.createDataFrame([(9, "one two three four")], "item_id long, text string")
    index = positional_index(docs)
    assert {r.doc_id: r.n_hit > 0 for r in phrase_matches(index, item, n=4, slack=1).collect()} == {1: True, 2: False}
    assert all(r.n_hit == 0 for r in phrase_matches(index, item, n=4).collect())
    assert phrase_matches(index, item.where("item_id < 0")).count() == 2


def test_words_of_long_texts_are_hashed_in_little_memory():
    words = [f"w{i % 5000}" for i in range(700_000)] + ["x" * (3 * PIECE), "w1"]
    text = pa.array([" ".join(words), None, "w1 w2"])
    tracemalloc.start()
    hashes, offsets = hashed_words(text, NOT_SPACE)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert offsets.tolist() == [0, len(words), len(words), len(words) + 2] and peak < 16 * text.nbytes
    assert (hashes[:5000] == hashes[5000:10_000]).all() and len(set(hashes.tolist())) == 5001
    assert hashes[-3] == hashes[-2] == hashes[1] and hashes[-1] == hashes[2]
