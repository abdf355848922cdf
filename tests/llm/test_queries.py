"""Digests and checksums that the ready-made jobs return, computed anew."""

import base64
import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from controlscope.llm import queries


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def texts(spark, folder):
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_digests(spark, folder, texts):
    tokenizer = Tokenizer.from_str(queries.tokenizer("byte_bpe_50k.json"))
    for r in queries.token_roundtrip(spark, folder).collect():
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(tokenizer.decode(ids, skip_special_tokens=False)))


def test_checksums_of_packed_pieces(spark, folder, texts):
    tokenizer = Tokenizer.from_str(queries.tokenizer("word_bpe_49k.json"))
    held = defaultdict(int)
    for r in queries.packed_sequences(spark, folder).collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids, 2], dtype="<u4")
        assert r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes())
        held[r.doc_id] += r.length
    assert held.keys() == texts.keys()


def test_digests_of_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    last = {}
    for page in sorted(pages):
        last[pages[page]] = page
    for r in queries.archived_pages(spark, folder).collect():
        data = pages[r.page_id]
        first = last[data] == r.page_id
        assert tuple(r)[1:] == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), "response" if first else "revisit", None if first else last[data])


def test_digests_of_equal_texts_and_kept_lines(spark, folder, texts):
    for r in queries.exact_duplicates(spark, folder).collect():
        assert r.text_sha256 == sha(re.sub(r"[\x20\x09-\x0D]", "", texts[r.doc_id]))
    for r in queries.shared_line_removal(spark, folder).collect():
        assert r.n_lines == texts[r.doc_id].count("\n") + 1 and (r.n_dropped or r.kept_sha256 == sha(texts[r.doc_id]))


def test_verdicts_and_scores_cover_all_documents(spark, folder, texts):
    for r in queries.rule_verdicts(spark, folder).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r.doc_id])
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = defaultdict(int)
        for window in windows:
            counts[window] += 1
        inside = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(inside))
        assert r.base_failed == (len(words) < 50 or 100 * len(inside) > 50 * len(words)) and not (r.base_failed and r.kept)
    scores = queries.quality_scores(spark, folder).collect()
    assert {r.doc_id for r in scores} == texts.keys()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) and r.predicted == (r.score >= 0.7) for r in scores)
