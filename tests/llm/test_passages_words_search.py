"""Repeated passages, spelling variants and ranked search against brute force."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
from texts import prose

from meterline.llm.lexical_search import rank_documents
from meterline.llm.passage_dedup import WINDOW, remove_repeated_passages
from meterline.llm.spelling import equal_parts, pivots, spelling_variants


def kept_words(rows):
    """Per row the words left once every window of an earlier document is taken out."""
    split = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - WINDOW + 1) if i is not None else ():
            window = tuple(words[at : at + WINDOW])
            first[window] = min(i, first.get(window, i))
    for i, words in split:
        gone = set()
        for at in range(len(words) - WINDOW + 1) if i is not None else ():
            if first[tuple(words[at : at + WINDOW])] < i:
                gone |= set(range(at, at + WINDOW))
        yield i, b" ".join(w for at, w in enumerate(words) if at not in gone).decode(), len(words), len(gone)


def test_repeated_passages_match_brute_force(documents):
    rng = random.Random(5)
    passages = [prose(900 + k, 40) for k in range(4)]
    rows = []
    for i in range(60):
        words = prose(i, rng.choice([5, 13, 60, 200])).split(" ")
        at = rng.randrange(len(words))
        rows.append((i, "\n ".join([*words[:at], *rng.sample(passages, rng.randint(0, 2)), *words[at:]])))
    rows += [(100 + k, rows[3][1]) for k in range(20)]
    rows += [(200, None), (201, ""), (202, " \t"), (None, rows[3][1]), (3, rows[3][1]), (3, rows[7][1]), (203, "é " * 30), (204, "é " * 30)]
    rows += [(205, prose(77, 30_000)), (206, "Other start " + prose(77, 30_000))]
    rng.shuffle(rows)
    got = remove_repeated_passages(documents(rows).repartition(5)).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[1], r[2])
    assert sorted(map(tuple, got), key=key) == sorted(kept_words(rows), key=key)
    assert remove_repeated_passages(documents([])).count() == 0


def one_edit(a, b):
    short, long = sorted((a, b), key=len)
    if len(short) == len(long):
        return sum(x != y for x, y in zip(short, long)) == 1
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_spelling_variants_match_brute_force(documents):
    rng, words = random.Random(8), []
    for k in range(120):
        word = "".join(rng.choices(["an", "ber", "é", "to", "ll", "ÿz"], k=5))
        words += [word] * rng.choice([2, 3, 25, 250])
        for _ in range(3):
            at, how = rng.randrange(len(word)), rng.randrange(3)
            changed = word[:at] + ["", "q", "r" + word[at]][how] + word[at + 1 :]
            words += [changed] * rng.choice([1, 2, 3, 20])
    words += ["bertollan"] * 300 + ["bertolla"] * 30 + ["bertoll"] * 3  # a chain of two steps
    rng.shuffle(words)
    texts = [" ".join(words[i::40]) for i in range(40)] + [None, "", "SHORTEST shortest", "漢字 aaaaaaa1aaaaaaa"]
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if n >= 2 and len(w) >= 7}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: v[0] if v and counts[v[0]] >= 10 * counts[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    expected = {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}
    got = spelling_variants(documents(list(enumerate(texts)))).collect()
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in got} == expected
    assert len(got) == len(expected) and any(form.values()) and any(root(w) != form[w] for w in counts if form[w])
    assert spelling_variants(documents([])).count() == 0


def test_near_words_share_a_key_at_a_common_gram():
    assert pivots([(0, 5), (1, 1), (2, 2), (4, 3)]) == (1, 4)
    for a, b in (("abcdefgh", "abcdxfgh"), ("abcdefgh", "abcdefghi"), ("abcdefgh", "xabcdefgh"), ("abcdefgh", "abdefgh")):
        a, b = a.encode(), b.encode()
        for i in range(len(a) - 1):
            at = {i, i + len(b) - len(a)} & {j for j in range(len(b) - 1) if b[j : j + 2] == a[i : i + 2]}
            if at:
                assert set(equal_parts(a, i)) & {p for j in at for p in equal_parts(b, j)}


def scores(rows, item):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    held = [(i, Counter(terms(t))) for i, t in rows if i is not None]
    held = [(i, c) for i, c in held if c]
    n_all, l_all = len(held), sum(c.total() for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for i, c in held:
        m = 75 + 25 * c.total() * n_all // l_all
        s = sum(
            math.floor(1000 * math.log((2 * n_all + 2) / (2 * df[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
            for t in terms(item)
        )
        out += [(-s, i)] if s else []
    return [(rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(out)[:20])]


def test_ranked_search_matches_brute_force(documents, spark):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(prose(1, 80).split(" "), k=rng.randint(1, 90)))) for i in range(700)]
    rows += [(1000 + i, rows[4][1]) for i in range(30)] + [(5, rows[5][1]), (None, "x"), (2000, None), (2001, ""), (2002, "Éa éa z9_z9")]
    rows.append((2003, prose(1, 40_000)))
    items = [(1, prose(1, 12)), (2, rows[4][1]), (3, "éa Z9 z9"), (4, "unknownword"), (5, None), (6, ""), (7, prose(1, 80))]
    asked = spark.createDataFrame([(*item, 1) for item in [*items, items[0]]], "item_id long, text string, score int")
    got = rank_documents(documents(rows).repartition(3), asked).collect()
    for item_id, text in items:
        found = sorted((r.rank, r.doc_id, r.score) for r in got if r.item_id == item_id)
        assert found == scores(rows, text), item_id
    assert rank_documents(documents([]), asked).count() == 0
    assert rank_documents(documents(rows), asked.limit(0)).count() == 0


def test_search_over_an_unevenly_filled_grid():
    from meterline.llm.lexical_search import K2Treap

    rng = np.random.default_rng(4)
    grid = rng.integers(1, 1000, (37, 3000)) * (rng.random((37, 3000)) < 0.05)
    rows, columns = np.nonzero(grid)
    wanted, weights, found = np.array([0, 5, 36]), np.array([3, 1, 7]), []
    K2Treap(rows, columns, grid[rows, columns]).best(wanted, weights, found, np.arange(3000), 20)
    totals = weights @ grid[wanted]
    assert sorted((-s, -i) for s, i in found) == sorted((-int(s), i) for i, s in enumerate(totals))[:20]
