"""Repeated passages against a comparison of every unit with every other one."""

from __future__ import annotations

import random
from itertools import groupby

from crashframe.llm import passages


def plain_units(text: str) -> list[tuple[int, int, str]]:
    """(start, end, words) of each line or sentence with a letter or digit, found character by character."""
    units, start = [], 0
    for at, c in enumerate(text):
        last = at + 1 == len(text)
        if last or c == "\n" or (c in ".!?" and text[at + 1].isspace()):
            words = ["".join(part) for known, part in groupby(text[start:at + 1].lower(), str.isalnum) if known]
            if words:
                units.append((start, at + 1, " ".join(words)))
            start = at + 1
    return units


def plain_passages(texts: dict[int, str | None]) -> set[tuple]:
    """Runs of units that stand at an earlier place too, where one has 8 words or all have 25."""
    places = [(doc, start, words) for doc, text in texts.items() for start, _, words in plain_units(text or "")]
    found = set()
    for doc, text in texts.items():
        marked = []
        for start, end, words in plain_units(text or ""):
            first = min((d, s) for d, s, w in places if w == words)
            marked.append((first != (doc, start), start, end, len(words.split()), first))
        for later, run in groupby(marked, lambda unit: unit[0]):
            run = list(run)
            sizes = [unit[3] for unit in run]
            if later and (sum(sizes) >= 25 or max(sizes) >= 8):
                found.add((doc, run[0][1], run[-1][2], sum(sizes), *run[0][4]))
    return found


def test_equals_a_comparison_of_all_units(spark):
    rng = random.Random(3)
    words = ["alpha", "Beta", "été", "中文", "x_1", "it's", "12.5", "gamma", "ß", "delta"]
    pool = [" ".join(rng.choices(words, k=rng.choice([1, 3, 5, 7, 8, 9, 14]))) for _ in range(60)]
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\n.!? \n", 3: "same line of a few words\n" * 30}
    for doc in range(4, 90):
        parts = [rng.choice([str.upper, str.lower, str])(rng.choice(pool)) + rng.choice([". ", "! ", "\n", ".\n\n", " ... ", "?"])
                 for _ in range(rng.randint(1, 14))]
        texts[doc] = "".join(parts)
    rows = [*texts.items()]
    docs = spark.createDataFrame([*rows, *rows[5:9], (None, texts[5])], "doc_id long, text string").repartition(5)
    found = [tuple(r) for r in passages.repeated_passages(docs).collect()]
    wanted = plain_passages(texts)
    assert len(wanted) > 50 and len(found) == len(set(found)) and set(found) == wanted
