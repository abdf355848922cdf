import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from controlscope.llm import exact_dedup, forest, line_dedup, ngram_join

SPACE = " \t\n\x0b\x0c\r"


def test_longest_of_equal_texts_stays(odd, odd_rows, nothing):
    groups = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    for seen in (F.lit(False), F.lit(True), F.col("doc_id") < 2):
        rows = exact_dedup.deduplicate(odd, seen, shard_size=3).collect()
        assert len(rows) == len(odd_rows) and sum(r.kept for r in rows) == len(groups)
        best = {r.doc_id: (r.keep_id, r.group_size) for r in rows if r.doc_id is not None}
        for members in groups.values():
            for _, missing, doc_id in members:
                assert missing or best[doc_id] == (min(members)[2], len(members))
    assert exact_dedup.deduplicate(nothing, F.lit(True)).count() == 0


def test_shared_lines_stay_in_the_first_document(odd, odd_rows, nothing):
    key = lambda line: line.strip(SPACE).translate({c: c + 32 for c in range(65, 91)})
    holders = {}
    for doc_id, text, *_ in odd_rows:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc_id)
    found = {(r.doc_id, r["a b"]): r for r in line_dedup.drop_repeated_lines(odd).collect() if r.doc_id is not None}
    for doc_id, text, *_ in odd_rows:
        if doc_id is not None:
            lines = (text or "").split("\n")
            own = [x for x in lines if len(key(x)) < 10 or len(holders[key(x)]) < 2 or doc_id == min(h for h in holders[key(x)] if h is not None)]
            row = found[doc_id, "kept"]
            assert (row.text, row.n_lines, row.n_dropped) == ("\n".join(own), len(lines), len(lines) - len(own))
    assert line_dedup.drop_repeated_lines(nothing).count() == 0


def test_a_full_filter_changes_no_result(odd):
    small = line_dedup.LineConfig(seen_twice_bytes=64, seen_once_bytes=64)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(line_dedup.drop_repeated_lines(odd, small)) == rows(line_dedup.drop_repeated_lines(odd))


def shingles(text):
    words = re.findall(r"[a-z0-9]+", text.lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}


def test_links_equal_brute_force_over_cut_groups(spark):
    # made-up variants of one text: each differs from the first in one place
    base = [f"word{i}" for i in range(60)]
    texts = [" ".join([*base[:i], f"other{i}", *base[i + 1 :]]) for i in range(0, 60, 2)]
    sets = [shingles(t) for t in texts]
    want = [sum(a is not b and len(a & b) / len(a | b) >= 0.8 for b in sets) for a in sets]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for config in (ngram_join.JoinConfig(), ngram_join.JoinConfig(chunk_rows=7)):
        rows = ngram_join.similar_texts(df, config).orderBy("doc_id").collect()
        assert [r.n_links for r in rows] == want
        assert {r.group_id for r in rows if r.n_links} == {next(r.doc_id for r in rows if r.n_links)}


def test_one_near_duplicate_stays(odd, nothing):
    rows = {r.doc_id: r for r in ngram_join.similar_texts(odd).collect() if r.doc_id is not None}
    assert {rows[i].class_id for i in (0, 2, 3)} == {0} and rows[0].class_size == 5
    assert {rows[i].group_id for i in (0, 1, 2, 3)} == {0} and rows[1].n_links == 1
    assert all(rows[i].group_id == i for i in (4, 5, 6, 7, 8, 9, 16)) and rows[10].group_id == 9
    stay = {r.doc_id for r in ngram_join.one_of_each_group(odd).collect()}
    assert {1, 2, 3, 10}.isdisjoint(stay) and {None, 0, 4, 5, 6, 7, 9, 13, 16} <= stay
    assert ngram_join.similar_texts(nothing).count() == 0


def test_recall_over_real_documents(spark):
    """Links of every text, counted by brute force through an index of shingles.
    Near copies close to the threshold are made up: every fiftieth word changes."""
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    texts = [r.text for r in documents.orderBy("doc_id").collect() if r.text and r.text.isascii() and len(r.text.split()) > 4]
    texts += [" ".join(f"changed{i}" if i % 50 == 25 else word for i, word in enumerate(text.split())) for text in texts]
    classes = {frozenset(shingles(text)): doc_id for doc_id, text in reversed(list(enumerate(texts)))}
    where = defaultdict(list)
    for own, doc_id in classes.items():
        for shingle in own:
            where[shingle].append(doc_id)
    size = {doc_id: len(own) for own, doc_id in classes.items()}
    want = {}
    for own, doc_id in classes.items():
        shared = Counter(other for shingle in own for other in where[shingle])
        want[doc_id] = sum(n >= 0.8 * (len(own) + size[other] - n) for other, n in shared.items()) - 1
    found = {r.doc_id: r.n_links for r in ngram_join.similar_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert sum(want.values()) > 200
    assert all(found[i] <= n for i, n in want.items())
    assert sum(found[i] for i in want) >= 0.99 * sum(want.values())


def test_crowded_texts_keep_long_prefixes():
    config = forest.JoinConfig()
    assert config.chance(config.shortest_prefix) >= config.recall > config.chance(config.shortest_prefix + 1)
    many = config.enough(config.longest_prefix) + 1
    rng = np.random.default_rng(1)
    crowd, pair, alone = rng.integers(0, 1 << 16, (3, 1, config.trees * config.longest_prefix), dtype=np.uint16)
    rows = np.concatenate([np.repeat(crowd, many, 0), np.repeat(pair, 2, 0), alone])
    table = pa.table({"task": pa.array([0] * many + [1, 1, 2], pa.int64()), "node": pa.array(range(len(rows)), pa.int64()), "tree": pa.array([0] * len(rows), pa.int32()), "signature": [r.tobytes() for r in rows]})
    kept = pa.Table.from_batches(forest.kept_lengths(config)(iter(table.to_batches()))).to_pydict()
    lengths = dict(zip(kept["node"], kept["length"], strict=True))
    assert [lengths.get(i) for i in range(many)] == [config.longest_prefix] * many
    assert lengths[many] == lengths[many + 1] == config.longest_prefix - 1 and many + 2 not in lengths
