import random
import re

import pytest

from tarmac.llm import near_duplicates as nd
from tarmac.llm.components import connected_components


def shingles(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    size = min(size, len(words))
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()


def brute_force(texts, size, percent):
    sets = {i: shingles(t, size) for i, t in texts.items()}
    group = {i: i for i in sets}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and min(len(sets[a]), len(sets[b])) * 100 >= percent * max(len(sets[a]), len(sets[b])):
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                    x, y = sorted((root(a), root(b)))
                    group[y] = x
    return {i: (len(s), root(i), root(i) == i) for i, s in sets.items()}


def result(docs, **options):
    return {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in nd.near_duplicates(docs, **options).collect()}


@pytest.fixture(scope="module")
def copies():
    """Made-up texts: edited copies of a few originals, some changed word by word in long chains."""
    random.seed(3)
    word = lambda: "".join(random.choices("abcdefgh", k=3))
    texts = []
    for copies in (1, 1, 2, 3, 40, 150):
        text = [word() for _ in range(random.randint(40, 160))]
        for _ in range(copies):
            changed = list(text)
            for _ in range(random.randint(0, 4)):
                changed[random.randrange(len(changed))] = word()
            texts.append(" ".join(changed))
            if random.random() < 0.3:
                text = changed
    random.shuffle(texts)
    texts += [None, "", " \n", "One", "one", "two words", "TWO\twords", "a b c", "a b c d", "é b c", "É b c"]
    return {i * 2 + 5: t for i, t in enumerate(texts)}


@pytest.mark.parametrize("size,percent", [(3, 85), (5, 80)])
def test_groups_equal_brute_force(spark, copies, size, percent):
    docs = spark.createDataFrame([(i, t, None) for i, t in copies.items()], "doc_id long, text string, id string")
    assert result(docs, size=size, percent=percent) == brute_force(copies, size, percent)


def test_supplied_documents_equal_brute_force(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert result(docs, size=3, percent=85) == brute_force(texts, 3, 85)


def test_odd_and_empty_tables(odd_docs, no_docs):
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert result(odd_docs) == brute_force(texts, 5, 80)
    assert result(no_docs) == {}


def test_bands_and_bounds():
    number, width = nd.bands(0.85, 1e-5)
    assert (1 - 0.85 ** width) ** number <= 1e-5 and number * width <= nd.HASHES
    needed = nd.least_matches(0.85, 1e-5)
    assert list(needed) == sorted(needed) and 0 < needed[0] < nd.BATCH * 0.85


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(0, 60)] + [(500, i) for i in range(501, 700)] + [(7, 7)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {i: 500 for i in range(500, 700)}
