"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

from crashframe.llm.spelling import group_spellings, words_of


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def by_all_pairs(occurrences: list[str]) -> dict:
    count = {w: n for w, n in Counter(occurrences).items() if len(w) >= 7 and n >= 2}
    found = {}
    for word, n in count.items():
        others = sorted((-count[o], o) for o in count if near(word, o))
        form = others[0] if others and -others[0][0] >= 10 * n else (None, None)
        found[word] = (form[1], n, len(others), form[0] and -form[0])

    def root(word):
        return word if found[word][0] is None else root(found[word][0])

    return {word: (form, root(word), n, n_near, form_n) for word, (form, n, n_near, form_n) in found.items()}


def test_equals_all_pairs(spark):
    pick = random.Random(3)
    words = ["".join(pick.choices("abé", k=pick.choice((6, 7, 8)))) for _ in range(250)]
    occurrences = [w for w in words for _ in range(pick.choice((1, 2, 3, 25, 300)))]
    occurrences += ["letterbox"] * 2000 + ["leterbox"] * 150 + ["leterbo"] * 12 + ["eterbo", "leterb0"] * 2 + ["lettterbox", "ttttttt", "tttttttt"] * 2
    df = spark.createDataFrame([(w, "x", 1) for w in occurrences] + [(None, "x", 1)] * 3, "word string, root string, n int").repartition(4)
    got = {r.word: tuple(r)[1:] for r in group_spellings(df).collect()}
    assert got == by_all_pairs(occurrences)
    assert got["leterbo"][1] == "letterbox"


def test_words_are_runs_of_latin_letters(spark):
    texts = ["Straße ÉCOLE's 3rd naïve-looking", None, "", "中文 x2y", "Word " * 50_000]
    got = words_of(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    want = [(i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], "word string")).count() == 0
