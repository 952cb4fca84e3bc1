"""Spelling variants, collocations and chosen-path groups against brute-force versions, on made-up texts
with missing, empty and repeated rows and with columns named like the operators' own."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from delivery_scorecard.llm.chosen_paths import chosen_path_groups
from delivery_scorecard.llm.phrases import collocations
from delivery_scorecard.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node long, path string, word string, label int"


def documents(spark, rows):
    """Rows (doc_id, text, lang) as a table of documents with columns that clash."""
    return spark.createDataFrame([(i, text, lang, "s", 1, 7, "p", "w", 0) for i, text, lang in rows], SCHEMA)


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def prose():
    """Texts over few words, so that words, slips and phrases repeat."""
    draw = random.Random(5)
    words = ["straßen", "Straßen", "strasen", "analyse", "analyze", "analyzes", "catalogue", "catalog", "Étages", "étages", "tone", "the", "of"]
    words += [w[:k] + draw.choice("aeimx") + w[k + 1:] for w in words[:9] for k in (1, 3)] + ["x" * 5000]
    weights = [3 ** -(k % 7) for k in range(len(words))]
    rows = [(i, draw.choice(["", ". ", "! "]).join(" ".join(draw.choices(words, weights, k=draw.randint(0, 30))) + draw.choice(["", "\n", "\t,"])
                             for _ in range(6)), draw.choice(["de", "fr", None])) for i in range(400)]
    return [*rows, rows[3], (500, None, "de"), (501, "", None), (None, rows[9][1], "de"), (502, "lonely", "eo"), (503, " .,;\n ", "de")]


def test_spelling_variants(spark, prose):
    n = Counter()
    for i, text, _ in prose:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = lower(word)
            code = zlib.crc32(f"{'' if i is None else i}:{word}".encode())
            n[word if code % 199 else word[:code % len(word)] + word[code % len(word) + 1:]] += 1
    n = {word: k for word, k in n.items() if len(word) >= 6 and k >= 5}

    def near(a, b):
        short, long = sorted((a, b), key=len)
        cuts = {long[:k] + long[k + 1:] for k in range(len(long))} if len(long) < 100 else ()
        return short in cuts if len(short) < len(long) else sum(x != y for x, y in zip(a, b)) == 1

    expected, forms = {}, {}
    for word in n:
        around = sorted((-n[other], other) for other in n if abs(len(other) - len(word)) <= 1 and near(word, other))
        if around and -around[0][0] >= 5 * n[word]:
            forms[word] = around[0][1]
        expected[word] = len(around)
    got = {r["word"]: r for r in spelling_variants(documents(spark, prose)).collect()}
    assert got.keys() == n.keys() and len(forms) > 3 and any(f in forms for f in forms.values())
    for word, r in got.items():
        root = word
        while root in forms:
            root = forms[root]
        assert (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) == (forms.get(word), root, n[word], expected[word], n.get(forms.get(word)))


def test_collocations(spark, prose):
    counts = defaultdict(Counter)
    for _, text, lang in prose:
        for piece in re.split("[.,;:!?\n-\r]", lower(text)):
            words = re.findall("[^ \t]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(zip(*(words[k:] for k in range(size))))
    expected = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        inside = {part for p, a in phrases.items() if len(p) == 3 for part in (p[:2], p[1:]) if 100 * a >= 50 * f[part]}
        scored = []
        for p, a in phrases.items():
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            if p not in inside:
                scored.append((-score, -a, " ".join(p), left, right))
        words = sum(a for p, a in f.items() if len(p) == 1)
        expected += [(lang, k, p, -a, left, right, words, -score) for k, (score, a, p, left, right) in enumerate(sorted(scored)[:2000], 1)]
    got = list(map(tuple, collocations(documents(spark, prose)).collect()))
    assert sorted(got) == sorted(expected) and len(got) > 100


def groups(rows):
    """The smallest doc_id that each row's links lead to, by comparing all sets."""
    sets = {}
    for i, text, _ in rows:
        words = lower(text).split()
        sets[i] = frozenset(zip(*(words[k:] for k in range(4)))) if len(words) > 3 else frozenset([tuple(words)] if words else [])
    members = defaultdict(list)
    for i, held in sets.items():
        members[held if held else i].append(i)
    distinct = [(held, min(ids)) for held, ids in members.items() if isinstance(held, frozenset)]
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for k, (one, i) in enumerate(distinct):
        for other, j in distinct[:k]:
            shared = len(one & other)
            if 100 * shared >= 80 * (len(one) + len(other) - shared):
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return sets, {i: root(min(members[held]) if held else i) for i, held in sets.items()}


def test_groups_of_all_sizes(spark):
    draw = random.Random(6)

    def text(size):
        return [f"w{draw.randrange(9999)}" for _ in range(size)]

    rows = [(i, " ".join(text(draw.randint(0, 60))), None) for i in range(100, 300)]
    # One large group with copies of every degree of likeness, and a passage that many other texts share.
    base, passage = text(80), text(40)
    for i in range(1000, 2100):
        copy = list(base)
        for _ in range(draw.randint(0, 4)):
            copy[draw.randrange(80)] = draw.choice(["x", "y", f"w{i}"])
        rows.append((i, " ".join(copy).upper() if i % 7 == 0 else "\n".join(copy), None))
    rows += [(i, " ".join(passage + text(30)), None) for i in range(3000, 3700)]
    rows += [(5000, None, None), (5001, "", None), (5002, " \n", None), (5003, "one two", None), (5004, "One  two", None), (5005, "one", None)]
    sets, expected = groups(rows)
    got = chosen_path_groups(documents(spark, [*rows, rows[0]])).collect()
    assert len(got) == len(rows) + 1
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(held) for i, held in sets.items()}
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)
    assert 500 < Counter(expected.values()).most_common(1)[0][1] < 1100 and expected[5004] == 5003


@pytest.mark.parametrize("operator", [spelling_variants, collocations, chosen_path_groups])
def test_empty_table(spark, operator):
    assert operator(documents(spark, [])).collect() == []
