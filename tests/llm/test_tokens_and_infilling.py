"""Byte-level encoding and rearranged texts, against the library and a plain version."""

import hashlib
import os
import random

import numpy as np
import tiktoken

from diaspark.llm import byte_bpe, fill_in_middle, queries

TEXTS = [
    None, "", " ", "It's 'RE'll ''s x'd 42½", "ΑΣ İ é Ⅷ 漢字仮名交じり文 \U0001f600", "a<|endoftext|> B\r\n\n  \tb  ", "ab" * 3000, "a" * 5000, "͸ x\U00010ee7a\x1c\x85",
    "Donaudampfschifffahrtselektrizitätenhauptbetriebswerkbauunterbeamtengesellschaft", "==========" * 90, "<P>x", "a<S>b", "ends with <", "P> <M", "é", "S>" * 40,
]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, ids string, n int")


def library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    return ranks, tiktoken.Encoding("test", pat_str=byte_bpe.split_pattern(), mergeable_ranks=ranks, special_tokens={})


def test_tree_equals_the_library_on_random_pieces():
    ranks, known = library()
    encoder, draw = byte_bpe.TreeEncoder(ranks), random.Random(5)
    for _ in range(3000):
        piece = "".join(draw.choices(draw.choice(["ab", "aA", "etaoinshrdlu", "äöüéè", "漢字仮名交", "=-#", " "]), k=draw.randrange(1, 300)))
        assert np.frombuffer(encoder[piece], "<u4").tolist() == known.encode_ordinary(piece) or " " in piece  # blanks split
    assert np.frombuffer(encoder[" " * 777], "<u4").tolist() == known.encode_ordinary(" " * 777)


def test_whole_texts_are_encoded_and_restored(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    _, known = library()
    out = byte_bpe.decode(byte_bpe.encode(docs_of(spark, TEXTS), path), path).collect()
    assert len(out) == len(TEXTS)
    for r in out:
        assert np.frombuffer(r.ids, "<u4").tolist() == known.encode_ordinary(TEXTS[r.doc_id] or "")
        assert bytes(r.decoded).decode() == (TEXTS[r.doc_id] or "")
    assert byte_bpe.encode(docs_of(spark, TEXTS).where("false"), path).count() == 0


def plain_version(doc_id, text):
    text = text or ""
    digest, n = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest(), len(text)
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    if h[3] % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_rearranged_texts_equal_a_plain_version(spark):
    texts = TEXTS * 12
    made = fill_in_middle.rearrange(docs_of(spark, texts))
    made = made.withColumn("text", fill_in_middle.restored(made.output, made.form)).collect()
    assert {r.form for r in made} == {"plain", "psm", "spm"} and len(made) == len(texts)
    for r in made:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plain_version(r.doc_id, texts[r.doc_id])
        assert r.text == (texts[r.doc_id] or "")
    assert fill_in_middle.rearrange(docs_of(spark, texts).where("false")).count() == 0
    nulls = spark.createDataFrame([(None, "abc"), (None, None)], "doc_id long, text string")
    assert fill_in_middle.rearrange(nulls).count() == 2


def test_digests_over_tables(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        path = os.path.join(data_dir, folder)
        docs = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{path}/documents.parquet").collect()}
        _, known = library()
        sha = lambda data: hashlib.sha256(data).hexdigest()
        for r in queries.byte_token_digests(spark, path).collect():
            ids = known.encode_ordinary(docs[r.doc_id])
            assert tuple(r)[1:] == (len(ids), sha(np.array(ids, "<u4").tobytes()), sha(docs[r.doc_id].encode()))
        for r in queries.infilling_digests(spark, path).collect():
            *sizes, output = plain_version(r.doc_id, docs[r.doc_id])
            assert tuple(r)[1:] == (*sizes, sha(output.encode()), sha(docs[r.doc_id].encode()))
