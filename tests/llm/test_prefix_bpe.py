import hashlib
import os
import random

import pytest
import tiktoken

from controlscope.llm import prefix_bpe, queries

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module", params=["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"])
def ranks(request):
    return prefix_bpe.read_ranks(queries.tokenizer(request.param))


def library(ranks):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(odd, odd_rows, nothing, ranks):
    encoding = library(ranks)
    found = prefix_bpe.decode(prefix_bpe.encode(odd, ranks), ranks)
    assert found.columns == [*odd.columns, "ids", "decoded"]
    rows = {(r.doc_id, r.text): r for r in found.collect()}
    for doc_id, text, *_ in odd_rows:
        assert rows[doc_id, text].ids == encoding.encode_ordinary(text or "")
        assert rows[doc_id, text].decoded == (text or "").encode()
    assert prefix_bpe.encode(nothing, ranks).count() == 0


def test_edited_texts_are_encoded_as_if_anew(spark, ranks):
    # made-up texts and edits: appended, removed and inserted characters
    rng, encoding = random.Random(3), library(ranks)
    letters = "aábst'' \n re vellm'd12½日本.,  !"
    some = lambda most: "".join(rng.choice(letters) for _ in range(rng.randint(0, most)))
    rows = [(i, some(80)) for i in range(300)]
    edited = []
    for i, text in rows:
        a, b = sorted(rng.randint(0, len(text)) for _ in range(2))
        edited.append((i, text, rng.choice([text + some(9), text[:a] + some(5) + text[b:], text, None, text[a:]])))
    table = spark.createDataFrame(edited, "id long, text string, edited string")
    stored = prefix_bpe.encode(table, ranks, "prefixes")
    now = prefix_bpe.encode_edited(stored, ranks, "prefixes", "edited")
    anew = {r.id: r for r in prefix_bpe.encode(table.selectExpr("id", "edited as text"), ranks, "prefixes").collect()}
    for r in now.collect():
        assert r.ids == encoding.encode_ordinary(r.edited or "") and r.text == r.edited and r.prefixes == anew[r.id].prefixes


def test_only_prefixes_near_an_edit_are_computed(ranks):
    vocabulary = prefix_bpe.Vocabulary.of(ranks)
    import pyarrow as pa
    from controlscope.llm.textgrams import blocks
    old, new = (next(iter(blocks(pa.array([text])))) for text in ("one two three four five", "one two thrice four five six"))
    stored = vocabulary.encode(old, keep=True)[2].astype("<i4").tobytes()
    known = prefix_bpe._unchanged(vocabulary, old, new, [stored])
    assert bytes(new.data[known < 0]) == b"ice four five six"  # nothing after the edit equals the old end
    new = next(iter(blocks(pa.array(["one two thrice four five"]))))
    assert bytes(new.data[prefix_bpe._unchanged(vocabulary, old, new, [stored]) < 0]) == b"ice"


def test_unreachable_tokens_are_given_to_whole_pieces_only():
    # a made-up vocabulary: "abc" can't be merged, for "ab" and "bc" are missing
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"xy": 257}
    import pyarrow as pa
    from controlscope.llm.textgrams import blocks
    texts = ["abc", "abcd", "xyabc xy", "abc abc"]
    ids, first, _ = prefix_bpe.Vocabulary.of(ranks).encode(next(iter(blocks(pa.array(texts)))))
    assert [ids[a:b].tolist() for a, b in zip(first, first[1:])] == [library(ranks).encode_ordinary(t) for t in texts]
    with pytest.raises(ValueError, match="lacks 1 of"):
        prefix_bpe.Vocabulary.of({bytes([b]): b for b in range(255)})


def test_query_returns_digests_of_ids_and_bytes(spark, sf01):
    encoding = library(prefix_bpe.read_ranks(queries.tokenizer("byte_bpe_50k.tiktoken")))
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    found = queries.prefix_token_roundtrip(spark, sf01).collect()
    assert len(found) == len(texts)
    for r in found:
        ids = encoding.encode_ordinary(texts[r.doc_id])
        assert tuple(r)[1:] == (len(ids), digest(" ".join(map(str, ids)).encode()), digest(texts[r.doc_id].encode()))
