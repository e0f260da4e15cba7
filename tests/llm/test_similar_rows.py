"""Near fingerprints, misspelled words and hard negatives against brute force, on small made-up rows."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from panelcast.llm import hard_negatives, simhash, spelling


def least_reachable(keys, linked):
    """The least key that each key reaches by links, by brute force."""
    found = {k: k for k in keys}
    changed = True
    while changed:
        changed = False
        for a in keys:
            for b in keys:
                if linked(a, b) and found[b] < found[a]:
                    found[a], changed = found[b], True
    return found


def majority_bits(text, size=3):
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = [b" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))]
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprint_groups_match_brute_force(spark):
    draw = random.Random(1)
    texts = [None, "", " \t", "one", "ONE", "two words", "Ünï çödé 漢字", "x" * 5000, "a " * 4000]
    for _ in range(12):
        words = [draw.choice("abcdefghijkl") * draw.randint(1, 3) for _ in range(150)]
        for _ in range(6):
            words[draw.randrange(150)] = draw.choice("xyz")
            texts.append(" ".join(words))
    bits = [majority_bits(t) for t in texts]
    least = least_reachable(range(len(texts)), lambda a, b: (bits[a] ^ bits[b]).bit_count() <= 3)
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, print string")
    got = sorted(map(tuple, simhash.group_by_fingerprint(rows).collect()))
    assert got == [(i, f"{bits[i]:016x}", least[i]) for i in range(len(texts))]
    assert len(set(least.values())) < len(set(bits))


@pytest.mark.parametrize("limit", [2048, 3])
def test_close_fingerprints_are_linked_at_every_level(spark, monkeypatch, limit):
    monkeypatch.setattr(simhash, "FILE_LIMIT", limit)
    draw, prints = random.Random(2), set()
    for centre in (0, draw.getrandbits(64), (1 << 64) - 1):
        for _ in range(40):
            value = centre
            for bit in draw.sample(range(64), draw.randint(0, 5)):
                value ^= 1 << bit
            prints.add(value)
    prints = sorted(prints)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(prints)]
    links = simhash.close_links(spark.createDataFrame(rows, "print long, doc long")).collect()
    assert all((prints[r["a"]] ^ prints[r["b"]]).bit_count() <= 3 for r in links)
    pairs = {(r["a"], r["b"]) for r in links} | {(r["b"], r["a"]) for r in links}
    if limit == 2048:
        keys = range(len(prints))
        want = least_reachable(keys, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
        assert least_reachable(keys, lambda a, b: (a, b) in pairs) == want


def test_rows_without_a_key_or_with_a_repeated_one(spark):
    rows = [(5, "same text here"), (3, "Same text here"), (None, "same text here"), (3, "quite another text"), (9, "quite another text"), (None, None)]
    got = simhash.group_by_fingerprint(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"] or -1, r["component_id"]) for r in got) == [(-1, None), (-1, None), (3, 3), (3, 3), (5, 3), (9, 3)]


def one_letter_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


@pytest.mark.parametrize("tile", [2048, 4])
def test_spellings_match_brute_force(spark, monkeypatch, tile):
    monkeypatch.setattr(spelling, "TILE", tile)
    draw, words = random.Random(3), ["committee"] * 300 + ["comittee"] * 30 + ["comitee"] * 3
    for base in ("necessary", "separate", "aaaaaaa", "straße", "übergröße", "definitely", "a" * 40):
        words += [base] * 300
        for _ in range(25):
            at, kind = draw.randrange(len(base) + 1), draw.choice("idr")
            spoiled = base[:at] + ("" if kind == "d" else draw.choice("abé")) + base[at + (kind != "i") :]
            words += [spoiled] * draw.choice((1, 2, 3, 30))
    draw.shuffle(words)
    counts = {w: n for w, n in Counter(words).items() if n >= 2 and len(w) >= 7}
    form, want = {}, set()
    for word, n in counts.items():
        near = [w for w in counts if one_letter_apart(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form[word] = (best if best and counts[best] >= 10 * n else None), len(near)
    for word, n in counts.items():
        root = word
        while form[root][0]:
            root = form[root][0]
        want.add((word, form[word][0], root, n, form[word][1], counts.get(form[word][0])))
    texts = [" ".join(words[i::7]) for i in range(7)] + [None, "", "1234567 ... short"]
    docs = spark.createDataFrame([(t and t.replace("committee", "COMMITTEE"), i) for i, t in enumerate(texts)], "text string, word int")
    assert set(map(tuple, spelling.group_spellings(docs).collect())) == want
    assert ("comitee", "comittee", "committee", 3, 1, 30) in want


def best_negatives(rows):
    """The same search by brute force; rows are (id, label, vector)."""
    out = set()
    for a, label, v in rows:
        if a % 10:
            continue
        score = {i: sum(x * y for x, y in zip(v, w)) for i, _, w in rows}
        order = sorted((i for i in score if i != a), key=lambda i: (-score[i], i))
        labels = {i: l for i, l, _ in rows}
        for p in [i for i in order if labels[i] == label][:5]:
            fits = [i for i in order if labels[i] != label and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            out |= {(a, p, rank, n, score[p], score[n]) for rank, n in enumerate(fits[:5], 1)}
    return out


@pytest.mark.parametrize("step,block", [(1024, 16_384), (8, 100)])
def test_hard_negatives_match_brute_force(spark, monkeypatch, step, block):
    monkeypatch.setattr(hard_negatives, "STEP", step)
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 8)
    draw = np.random.default_rng(4)
    middles = draw.integers(-40, 40, (4, 6))
    rows = []
    for i in range(300):
        vector = np.zeros(6, int) if i % 50 == 0 else middles[i % 4] + draw.integers(-6, 7, 6)
        rows.append((i, int(draw.integers(0, 3)), [float(x) for x in vector]))
    rows += [(300 + i, label, rows[11][2]) for i, label in enumerate((0, 0, 1, 1, 2))]  # equal scores
    odd = [(900, None, [1.0] * 6), (910, 1, None), (920, 1, [1.0, None, 1.0]), (930, 1, [float("nan")] * 6), (940, 1, [float("inf")] * 6), (None, 1, [1.0] * 6)]
    table = spark.createDataFrame([(*r, 0.5) for r in rows + rows[:20] + odd], "vec_id long, label int, embedding array<double>, score double")
    got = hard_negatives.mine_hard_negatives(table, "vec_id % 10 = 0").collect()
    assert set(map(tuple, got)) == best_negatives(rows) and len(got) == len(set(got))


def test_empty_tables_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert simhash.group_by_fingerprint(docs).count() == 0
    assert spelling.group_spellings(docs).count() == 0
    assert hard_negatives.mine_hard_negatives(vectors, "vec_id % 10 = 0").count() == 0
