import random
import re
from collections import Counter

from controlscope.llm import spelling

LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute_force(texts):
    counts = Counter(run.translate(LOWER) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    n = {word: count for word, count in counts.items() if len(word) >= 5 and count >= 3}
    near = {word: [other for other in n if one_edit(word, other)] for word in n}
    best = {word: min(others, key=lambda w: (-n[w], w)) for word, others in near.items() if others}
    form = {word: other for word, other in best.items() if n[other] >= 2 * n[word]}

    def root(word):
        return root(form[word]) if word in form else word

    return {word: (form.get(word), root(word), n[word], len(near[word]), n.get(form.get(word))) for word in n}


def made_up_texts():
    """Words over few letters, so that many are one edit apart, with chains of
    ever rarer forms, repeated letters, accents and very long words."""
    rng = random.Random(4)
    words = ["".join(rng.choice("aábB") for _ in range(rng.randint(4, 8))) for _ in range(150)]
    long = "long" * 100
    texts = [" ".join(rng.choice(words[: rng.randint(1, 150)]) for _ in range(40)) for _ in range(120)]
    return [*texts, None, "", "aaaaa-aaaaaa,aaaaaaa " * 5, f"{long} {long}s {long}ss " * 3, f"{long}s " * 9, "chain " * 50 + "chein " * 20 + "cheim " * 8 + "cheims " * 3, "naïve naive naïve naive naïve naive×"]


def rows(df):
    return {r.word: tuple(r)[1:] for r in df.collect()}


def test_variants_equal_brute_force(spark, nothing):
    texts = made_up_texts()
    df = spark.createDataFrame([(text, 1) for text in texts], "text string, word int").repartition(5)
    want = brute_force(texts)
    assert any(root != form and form for form, root, *_ in want.values())
    assert rows(spelling.variants(df)) == want
    assert rows(spelling.variants(df, spelling.SpellingConfig(chunk_rows=5))) == want
    assert spelling.variants(nothing).count() == 0
