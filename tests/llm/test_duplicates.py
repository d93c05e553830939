"""Near-duplicate texts and embeddings, repeated lines and components, against brute force."""

import random
from collections import Counter

import numpy as np
import pytest

from climetrics.llm.blocks import group_links
from climetrics.llm.components import connected_components
from climetrics.llm.embedding_duplicates import cosine_kernel, embedding_classes
from climetrics.llm.near_duplicates import near_duplicate_classes, signatures, without_near_duplicates
from climetrics.llm.repeated_lines import remove_repeated_lines


def classes(pairs, nodes=()):
    parent = {n: n for n in nodes}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in pairs:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {x: find(x) for x in parent}


def words(random_, n):
    return [f"w{random_.randrange(10_000)}" for _ in range(n)]


@pytest.mark.parametrize(
    "links",
    [[], [(4, 4)], [(k, k + 1) for k in range(40)], [(9, 1), (9, 2), (2, 1), (7, 5), (7, 5)]],
    ids=["none", "self", "chain", "mixed"],
)
def test_components(spark, links):
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in found} == classes([p for p in links if p[0] != p[1]])


def test_signature_agreement_estimates_weighted_similarity():
    rng = np.random.default_rng(1)
    errors = []
    for _ in range(60):
        elements = rng.integers(0, 2**63, 50).astype(np.uint64)
        a, b = rng.integers(1, 40, 50), rng.integers(1, 40, 50)
        one, two = signatures([(elements, a), (elements, b)], 120)
        errors.append((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.02
    assert np.sqrt(np.mean(np.square(errors))) < 0.06


def test_near_duplicates_match_brute_force(docs):
    random_ = random.Random(4)
    rows = []
    for base in range(12):
        text = words(random_, 150)
        for _ in range(random_.randrange(1, 6)):
            copy = list(text)
            for _ in range(random_.choice([0, 1, 3, 8])):
                copy[random_.randrange(len(copy))] = "new"
            rows.append((len(rows), " ".join(copy)))
    rows += [(100, None), (101, ""), (102, " \n "), (103, "two words"), (104, "two\nwords"), (105, "two"), (106, "a " * 5000)]
    bags = {i: Counter(zip(*((t or "").split()[k:] for k in range(5)))) for i, t in rows if len((t or "").split()) >= 5}
    pairs = [(103, 104)]
    for i in bags:
        for j in bags:
            if i < j and sum((bags[i] & bags[j]).values()) >= 0.8 * sum((bags[i] | bags[j]).values()):
                pairs.append((i, j))
    found = near_duplicate_classes(docs(rows).withColumnRenamed("source", "id")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == classes(pairs, [i for i, _ in rows])
    assert all(r["kept"] == (r["doc_id"] == r["class_id"]) for r in found)


def test_one_of_each_class_stays_with_its_columns(docs):
    text = " ".join(words(random.Random(2), 60))
    left = without_near_duplicates(docs([(5, text, "a"), (3, text, "b"), (9, "other", None)])).collect()
    assert sorted(tuple(r) for r in left) == [(3, text, "b"), (9, "other", None)]
    assert without_near_duplicates(docs([])).count() == 0


def test_large_groups_keep_every_link(spark):
    """A hot group of near copies with stragglers that only link to some of its rows."""
    rng = np.random.default_rng(3)
    centre = rng.normal(size=16)
    rows = np.concatenate([centre + 0.25 * rng.normal(size=(150, 16)), rng.normal(size=(30, 16))])
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    table = spark.createDataFrame([(1, k, bytearray(v.tobytes())) for k, v in enumerate(unit)], "group long, id long, payload binary")
    links = connected_components(group_links(table, cosine_kernel(0.95), block=32, pivots=4)).collect()
    near = np.triu(unit @ unit.T >= 0.95, 1)
    assert {r["node"]: r["component"] for r in links} == classes([tuple(map(int, p)) for p in np.argwhere(near)])


def test_embedding_classes_match_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(40, 12))
    vectors = [(c + 0.2 * rng.normal(size=12)).tolist() for c in centres for _ in range(5)]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0], []]
    table = spark.createDataFrame([(k, v, k) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, id long")
    usable = [k for k, v in enumerate(vectors) if v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v)]
    unit = np.array([vectors[k] for k in usable])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = classes([(usable[a], usable[b]) for a, b in np.argwhere(near)], range(len(vectors)))
    links = dict.fromkeys(range(len(vectors)), 0) | {k: int(n) for k, n in zip(usable, near.sum(axis=1))}
    found = embedding_classes(table).collect()
    assert {r["vec_id"]: r["component_id"] for r in found} == expected
    assert {r["vec_id"]: r["n_links"] for r in found} == links
    assert embedding_classes(table.limit(0)).count() == 0


def test_repeated_passages_go_and_first_copies_stay(docs):
    passage = [" ".join(words(random.Random(k), 20)) for k in range(4)]
    own = ["first own line", "another line of one text", "third own line"]
    rows = [
        (1, "\n".join([own[0], *passage, "end"])),
        (2, "\n".join([own[1], *passage, own[2]])),
        (3, "\n".join([*passage[:2], own[2]])),
        (4, "\n".join(passage)),
        (5, None),
        (6, ""),
    ]
    found = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in remove_repeated_lines(docs(rows)).collect()}
    assert found == {
        1: (rows[0][1], 0),
        2: (f"{own[1]}\n{own[2]}", 4),
        3: (rows[2][1], 0),
        4: ("", 4),
        5: (None, 0),
        6: ("", 0),
    }


def test_repeated_passages_inside_lines_match_brute_force(docs):
    """Passages of at least 12 words go to the word, wherever their lines begin and end."""
    random_ = random.Random(6)
    passages = [words(random_, n) for n in (11, 12, 13, 30, 90)] + [["x"] * 40, ["x", "y\u00e9"] * 20]
    texts = []
    for _ in range(150):
        parts = [words(random_, random_.randrange(15))]
        for _ in range(random_.randrange(4)):
            passage = random_.choice(passages)
            start = random_.randrange(len(passage) // 2)
            parts += [passage[start : random_.randrange(start, len(passage) + 1)], words(random_, random_.randrange(3))]
        texts.append([word for part in parts for word in part])
    expected, seen = {}, {}
    for doc_id, text in enumerate(texts):
        gone = set()
        for k in range(len(text) - 11):
            origin = seen.setdefault(tuple(text[k : k + 12]), (doc_id, k))
            if origin != (doc_id, k):
                gone |= set(range(max(k, origin[1] + 12) if origin[0] == doc_id else k, k + 12))
        expected[doc_id] = [word for k, word in enumerate(text) if k not in gone]
    rows = [(k, "".join(word + random_.choice([" ", " ", "\n", "\u2003 "]) for word in text)) for k, text in enumerate(texts)]
    found = {r["doc_id"]: r["text"].split() for r in remove_repeated_lines(docs(rows), 12).collect()}
    assert found == expected


def test_text_around_a_repeated_passage_keeps_its_lines(docs):
    passage = " ".join(words(random.Random(3), 55))
    rows = [(1, f"one {passage} two"), (2, f"three\nfour {passage}\nfive"), (3, f"six {passage} seven")]
    found = {r["doc_id"]: (r["text"], r["n_removed_lines"]) for r in remove_repeated_lines(docs(rows)).collect()}
    assert found == {1: (rows[0][1], 0), 2: ("three\nfour\nfive", 1), 3: ("six seven", 1)}
