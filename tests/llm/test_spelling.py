"""Spelling variants against a comparison of all pairs, on words made up for the tests."""

from __future__ import annotations

import random

import pytest

from panelspark.llm import spelling


def near(a, b):
    """Whether exactly one code point is inserted, deleted or replaced."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(words, ratio=10):
    neighbours = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v), default=None) for w, vs in neighbours.items()}
    form = {w: v if v and words[v] >= ratio * words[w] else None for w, v in best.items()}
    rows = []
    for w, n in words.items():
        root = w
        while form[root]:
            root = form[root]
        rows.append((w, form[w], root, n, len(neighbours[w]), words.get(form[w])))
    return sorted(rows, key=str)


@pytest.mark.parametrize("letters", ["ab", "abcdeéüÿ", "aabbbcdefghijklmnop"])
def test_all_near_pairs_are_found_once(spark, letters):
    draw = random.Random(letters)
    words = {"".join(draw.choices(letters, k=draw.randint(7, 9))): 2 * 10 ** draw.randint(0, 6) for _ in range(400)}
    for word in draw.sample(sorted(words), 60):
        words.setdefault(word[:3] + word[4:], 2)
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_variants(table).collect()), key=str) == expected(words)


def test_very_long_words(spark):
    long = "aé" * 20_000
    words = {long: 500, long + "b": 40, long[:-7] + "x" + long[-6:]: 3, long[1:]: 2, "b" + long[2:]: 2}
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    assert sorted(map(tuple, spelling.spelling_variants(table).collect()), key=str) == expected(words)


def test_forms_are_followed_to_the_last(spark):
    chain = ["aaaaaaa" + "b" * i for i in range(9)]
    words = {w: 2 * 10 ** i for i, w in enumerate(chain)}
    found = spelling.spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()
    assert {r.root for r in found} == {chain[-1]}


def test_words_are_letter_runs_of_whole_texts(spark):
    rows = [(1, "Straßen straßen, ÄPFELCHEN9äpfelchen"), (2, None), (3, ""), (4, "STRASSE-strasse short ÄPFELCHEN"), (4, "x")]
    words = spelling.count_words(spark.createDataFrame(rows, "n long, text string"))
    assert {(r.word, r.n) for r in words.collect()} == {("straßen", 2), ("strasse", 2), ("Äpfelchen", 2)}
    assert spelling.spelling_variants(words.where("false")).collect() == []
