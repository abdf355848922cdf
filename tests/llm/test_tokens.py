import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from controlscope.llm import bpe_codec, corpus_words, packing


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("table_words", [1 << 18, 40])
def test_ids_and_texts_equal_the_library(odd, odd_rows, nothing, table_words):
    source = definition("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(source)
    found = bpe_codec.decode(bpe_codec.encode(odd, source, table_words), source)
    assert found.columns == [*odd.columns, "ids", "decoded"]
    rows = {(r.doc_id, r.text): r for r in found.collect()}
    for doc_id, text, *_ in odd_rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        assert rows[doc_id, text].ids == ids
        assert rows[doc_id, text].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert bpe_codec.encode(nothing, source).count() == 0


def test_table_holds_the_frequent_words(spark):
    source = definition("byte_bpe_50k.json")
    rows = spark.createDataFrame([("the cat the dog",), ("the" + " the" * 6,), (None,)], "text string")
    held = bpe_codec.frequent_words(rows, spark.sparkContext.broadcast(source), 4)
    assert held == {" the": np.array(Tokenizer.from_str(source).encode(" the").ids, dtype="<u4").tobytes()}


def test_tables_of_words_start_afresh(monkeypatch):
    source = definition("byte_bpe_50k.json")
    monkeypatch.setattr(corpus_words, "MOST_CHARACTERS", 10)
    monkeypatch.setattr(corpus_words, "_TOGETHER", 10)
    table, tokenizer = corpus_words.WordTable(source), Tokenizer.from_str(source)
    texts = ["some words here", "others there", "some words again", "x" * 100]
    assert list(table.encode(texts)) == [np.array(tokenizer.encode(t).ids, dtype="<u4").tobytes() for t in texts]
    assert len(table.words) == 1


@pytest.mark.parametrize("config", [packing.PackingConfig(), packing.PackingConfig(length=64, windows=2, shortest_cut=4, merge_group=3)])
def test_every_token_lies_in_one_place(odd, odd_rows, config):
    source = definition("word_bpe_49k.json")
    tokenizer = Tokenizer.from_str(source)
    pieces = packing.pack(odd, source, config).collect()
    sequences, documents = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, len(p.ids) // 4))
        documents[p.doc_id, p.doc_tokens].append((p.start, bytes(p.ids)))
    for parts in sequences.values():
        ends = 0
        for offset, length in sorted(parts):
            assert offset == ends and length > 0
            ends += length
        assert ends <= config.length
    total = 0
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4").tobytes()
        total += len(ids) // 4
        own = sorted(set(documents[doc_id, len(ids) // 4]))
        assert b"".join(part for _, part in own) == ids or doc_id in (0, None)
    assert sum(len(p.ids) // 4 for p in pieces) == total
    assert len(sequences) * config.length <= 1.15 * total + 2 * config.length


def test_no_documents_give_no_sequences(nothing):
    assert packing.pack(nothing, definition("word_bpe_49k.json")).count() == 0
