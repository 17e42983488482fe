"""Duplicate removal against plain versions on small random texts, and odd rows."""
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from strata.llm.components import connected_components
from strata.llm.line_dedup import near_duplicate_lines, probes, segments, within_edits
from strata.llm.simhash_dedup import bucket_links, covering_masks, keep_one_per_group, near_duplicate_groups
from strata.llm.substring_dedup import remove_repeated_passages
from strata.llm.suffix_dedup import remove_repeated_strings, repeated_starts


def random_texts(n, words, vocabulary, seed):
    """Texts of random words; about half share passages with an earlier one."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        text = [rng.choice(vocabulary) for _ in range(rng.randint(0, words))]
        if texts and rng.random() < 0.5:
            other = rng.choice(texts)
            a = rng.randint(0, len(other))
            text[len(text) // 2:len(text) // 2] = other[a:a + rng.randint(0, words)]
        texts.append(text)
    return texts


def covered(length, starts, window):
    return {j for i in starts for j in range(i, i + window) if j < length}


def test_repeated_passages_match_a_plain_scan(documents):
    texts = random_texts(60, 40, [f"w{i}é" for i in range(30)], 1)
    seen, expected = set(), {}
    for i, words in enumerate(texts):
        starts = []
        for k in range(len(words) - 4):
            run = tuple(words[k:k + 5])
            starts += [k] if run in seen else []
            seen.add(run)
        gone = covered(len(words), starts, 5)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    rows = remove_repeated_passages(documents([(i, "\n".join(t)) for i, t in enumerate(texts)]), window=5).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in rows} == expected
    assert all(r.n_removed == sum(s.end - s.start for s in r.removed) for r in rows)


def test_strings_of_the_usual_length_match_a_plain_scan(documents):
    rng = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz é"

    def new(n):
        return "".join(rng.choices(letters, k=n))
    shared, longer = new(365), new(1500)
    texts = [new(300) + longer + new(200), longer[200:900] + new(50) + longer[700:], new(500) + shared, shared + new(500),
             "abc" * 900, new(100) + "abc" * 150, "a" * 401, "a" * 399, new(2_200_000) + longer[:500] + new(30) + "a" * 500, new(399), ""]
    whole, seen = [t.encode() for t in texts], {}
    for t in whole:
        for k in range(len(t) - 399):
            h = hash(t[k:k + 400])
            seen[h] = h in seen
    rows = {r.doc_id: r for r in remove_repeated_strings(documents([*enumerate(texts)])).collect()}
    for i, t in enumerate(whole):
        gone = covered(len(t), [k for k in range(len(t) - 399) if seen[hash(t[k:k + 400])]], 400)
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(t) if k not in gone), i
    assert rows[0].n_removed >= 1500 and rows[2].n_removed == 0 and rows[8].n_removed >= 1000


def test_repeated_strings_match_a_plain_scan(documents):
    texts = [" ".join(t).encode() for t in random_texts(60, 30, ["ab", "cé", "d", "abc"], 2)]
    counts = {}
    for t in texts:
        for k in range(len(t) - 19):
            counts[t[k:k + 20]] = counts.get(t[k:k + 20], 0) + 1
    rows = {r.doc_id: r for r in remove_repeated_strings(documents([(i, t.decode()) for i, t in enumerate(texts)]), 20).collect()}
    for i, t in enumerate(texts):
        gone = covered(len(t), [k for k in range(len(t) - 19) if counts[t[k:k + 20]] > 1], 20)
        assert bytes(rows[i].kept) == bytes(b for k, b in enumerate(t) if k not in gone)
        assert (rows[i].n_bytes, rows[i].n_removed) == (len(t), len(gone))


@pytest.mark.parametrize("length", [1, 3, 9, 30])
def test_transform_finds_repeats(length):
    rng = np.random.default_rng(length)
    text = np.concatenate([np.tile(rng.integers(1, 4, 50), 3), rng.integers(1, 4, 400), [255]]).astype(np.uint8)
    counted = np.arange(len(text)) + length < len(text)
    raw = text.tobytes()
    strings = [raw[i:i + length] for i in np.nonzero(counted)[0]]
    expected = [strings.count(s) > 1 for s in strings]
    assert repeated_starts(text, counted, length)[counted].tolist() == expected


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_all_pairs(documents):
    rng, texts = random.Random(3), []
    for i in range(60):
        base = [rng.choice("abcdefgh") for _ in range(200)]
        for _ in range(3):
            base[rng.randrange(200)] = rng.choice("ABC")
            texts.append(" ".join(base))
    marks = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (marks[a] ^ marks[b]).bit_count() <= 2 and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicate_groups(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: (r.fp % 2**64, r.component_id) for r in rows} == {i: (marks[i], group[i]) for i in range(len(texts))}


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_some_mask_hides_any_difference(radius):
    rng, masks = random.Random(radius), covering_masks(radius)
    for _ in range(2000):
        difference = sum(1 << b for b in rng.sample(range(64), radius))
        assert any(not difference & m for m in masks)


def test_large_buckets_link_like_small_ones():
    rng = np.random.default_rng(4)
    values = np.unique(rng.integers(0, 2**14, 1500, dtype=np.uint64))
    free = np.uint64(1) << np.arange(14, dtype=np.uint64)
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 2
    label = np.arange(len(values))
    while True:
        new = np.where(near, label[None, :], len(values)).min(axis=1)
        if (new == label).all():
            break
        label = new
    assert (bucket_links(values, free, 2)[1] == values[label]).all()


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(200, 260)]
    rows = connected_components(spark.createDataFrame([*path, *star, (5, 5)], "a long, b long")).collect()
    assert {r.node: r.root for r in rows} == {i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(200, 260)}


def plain_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return row[-1]


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", "yz"]) + text[at + rng.randint(0, 1):]
    return text


def test_edit_check_and_probes():
    rng = random.Random(5)
    for _ in range(3000):
        a = "".join(rng.choice("abc") for _ in range(rng.randint(6, 30)))
        b = edited(rng, a, rng.randint(0, 3))
        distance = plain_distance(a, b)
        for limit in (1, 2, 3):
            assert within_edits(a, b, limit) == (distance <= limit)
            short, long = sorted((a, b), key=len)
            if distance <= limit and len(short) > limit:
                parts = segments(len(short), limit + 1)
                assert any(length == len(short) and long[at:at + size] == short[parts[i][0]:parts[i][0] + size]
                           for length, i, at, size in probes(len(long), limit))


def test_near_lines_match_all_pairs(documents):
    rng = random.Random(6)
    bases = ["".join(rng.choice("abcdefgh ") for _ in range(length)) for length in (3, 4, 5, 6, 8, 9, 10, 11, 15, 23, *[30] * 8)]
    texts = ["\n".join(edited(rng, rng.choice(bases), rng.randint(0, 3)) for _ in range(4)) for _ in range(60)]
    lines = sorted({x for t in texts for x in t.split("\n") if x.strip()})
    group = {x: x for x in lines}
    for a in lines:
        for b in lines:
            if a < b and plain_distance(a, b) <= min(2, max(len(a), len(b)) // 5) and group[a] != group[b]:
                old, new = group[b], group[a]
                group = {x: new if g == old else g for x, g in group.items()}
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        expected[i] = []
        for k, line in enumerate(text.split("\n")):
            if line in group:
                expected[i] += [k] if group[line] in seen else []
                seen.add(group[line])
    rows = near_duplicate_lines(documents(list(enumerate(texts)))).collect()
    assert {r.doc_id: list(r.removed_lines) for r in rows} == expected


def test_short_lines_that_repeat_are_removed(documents):
    rows = near_duplicate_lines(documents([(1, "All rights reserved.\n\nOne"), (2, "Two\n\nAll rights reserved.\nTwo")])).collect()
    assert {r.doc_id: list(r.removed_lines) for r in rows} == {1: [], 2: [2, 3]}


def test_short_lines_link_by_fewer_edits(documents):
    rows = near_duplicate_lines(documents([(1, "Page 12 of 90\nPage 7\nyes"), (2, "Page 13 of 91\nPage 8\nyet"), (3, "Pace 9")])).collect()
    assert {r.doc_id: list(r.removed_lines) for r in rows} == {1: [], 2: [0, 1], 3: []}


def test_near_lines_share_a_class(documents):
    line = "a line that is long enough to link, number "
    rows = {r.doc_id: r for r in near_duplicate_lines(documents([
        (1, f"{line}1\nother"), (2, f"{line}2\n{line}2\nmore")])).collect()}
    classes = {i: {c.no: c.class_id for c in r.classes} for i, r in rows.items()}
    assert classes[1][0] == classes[2][0] == classes[2][1]
    assert len({classes[1][0], classes[1][1], classes[2][2]}) == 3
    assert (rows[1].n_links, rows[2].n_links) == (1, 1)


OPERATORS = [lambda d: remove_repeated_passages(d, 3), lambda d: remove_repeated_strings(d, 10), near_duplicate_groups,
             near_duplicate_lines]


@pytest.mark.parametrize("operator", OPERATORS)
def test_odd_rows_each_give_a_row(documents, odd_rows, operator):
    docs = documents(odd_rows)
    rows = operator(docs.withColumns({"id": docs.doc_id, "check": docs.text, "spans": docs.text, "row": docs.text})).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(str(r[0]) for r in odd_rows)
    assert operator(documents([])).count() == 0


def test_one_document_of_each_group_stays(documents, odd_rows):
    text = " ".join(f"w{i}" for i in range(100))
    docs = documents([*odd_rows, (20, text), (21, text), (22, text + "\n")])
    left = [r.doc_id for r in keep_one_per_group(docs).collect()]
    assert 20 in left and not {21, 22} & set(left)
    assert len(left) == len(odd_rows) + 1
    assert keep_one_per_group(docs).columns == docs.columns


def test_kept_text_digest_of_an_untouched_text(documents):
    row = remove_repeated_passages(documents([(1, " Some  words here ")])).first()
    assert hashlib.sha256(row.kept_text.encode()).hexdigest() == hashlib.sha256("Some words here".encode()).hexdigest()
