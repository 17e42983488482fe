"""Spelling variants against all pairs of words."""
import random
from collections import Counter

import pytest

from strata.llm import spelling
from strata.llm.spelling import Letters, near_words, one_edit_apart, spelling_variants


def plain_edits(a, b):
    """Whether b is among all words made from a by one edit."""
    letters = set(a + b)
    made = {a[:i] + a[i + 1:] for i in range(len(a))} | {a[:i] + x + a[i + k:] for i in range(len(a) + 1) for x in letters for k in (0, 1)}
    return a != b and b in made


def plain_variants(counts):
    near = {w: [(-counts[x], x) for x in counts if plain_edits(w, x)] for w in counts}
    form = {w: min(x)[1] for w, x in near.items() if x and -min(x)[0] >= 2 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word
    return {w: (n, len(near[w]), form.get(w), counts.get(form.get(w)), root(w)) for w, n in counts.items()}


def made_up_words(n, seed, letters="abcéz", longest=9):
    rng = random.Random(seed)
    return ["".join(rng.choice(letters) for _ in range(rng.randint(5, longest))) for _ in range(n)]


def test_edits():
    words = ["abcde", "abcd", "abde", "abcdef", "xabcde", "abxde", "abcde", "bacde", "aaaaa", "aaaa", "aaaaaa"]
    words += ["k" * 40, "k" * 41, "k" * 39 + "x", "k" * 38 + "xx"]
    pairs = [(i, j) for i in range(len(words)) for j in range(len(words))]
    expected = [plain_edits(words[i], words[j]) for i, j in pairs]
    import numpy as np
    assert Letters(words).one_edit_apart(*np.array(pairs).T).tolist() == expected
    assert [one_edit_apart(words[i], words[j]) for i, j in pairs] == expected


@pytest.mark.parametrize("shard_words", [50_000, 4])  # the small one divides shards by letter counts
def test_variants_match_all_pairs(documents, monkeypatch, shard_words):
    monkeypatch.setattr(spelling, "SHARD_WORDS", shard_words)
    rng = random.Random(5)
    words = made_up_words(250, 7) + ["k" * 60, "k" * 61, "K" * 59 + "x"]
    text = [w.upper() if "é" not in w and rng.random() < 0.3 else w for w in words for _ in range(rng.choice([1, 3, 4, 7, 20, 50]))]
    rng.shuffle(text)
    docs = documents([(i, "1 ".join(text[i::7])) for i in range(7)] + [(8, None), (9, ""), (None, "two")])
    counts = {w: n for w, n in Counter(w.lower() for w in text).items() if n >= 3}
    rows = spelling_variants(docs).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in rows} == plain_variants(counts)
    assert len(rows) == len(counts)


def test_chain_of_forms_and_empty_table(documents):
    chain = {"aaaaa": 3, "aaaab": 6, "aaabb": 12, "aabbb": 24, "abbbb": 48, "bbbbb": 96}
    rows = spelling_variants(documents([(1, " ".join(w for w, n in chain.items() for _ in range(n)))])).collect()
    assert {r.root for r in rows} == {"bbbbb"} and len(rows) == 6
    assert spelling_variants(documents([])).collect() == []


def test_one_half_shared_by_many_words(spark, monkeypatch):
    monkeypatch.setattr(spelling, "SHARD_WORDS", 50)
    words = sorted({"kkkk" + w for w in made_up_words(600, 9, "abcd", 5)})
    rows = near_words(spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")).collect()
    assert {r.word: r.n_near for r in rows} == {w: k for w in words if (k := sum(plain_edits(w, x) for x in words))}
