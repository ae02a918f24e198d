"""Near duplicates and benchmark passages on rows made up for the tests, against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sparkfold.llm.decontamination import MASKS, SHORT_MASK, contaminated, placed_seeds
from sparkfold.llm.embedding_dedup import linked_vectors
from sparkfold.llm.groups import connected_components
from sparkfold.llm.minhash_dedup import duplicate_groups


def components(nodes, links):
    """Smallest node reachable from each node."""
    low = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            least = min(low[a], low[b])
            changed |= low[a] != least or low[b] != least
            low[a] = low[b] = least
    return low


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(9)] + [(50, i) for i in range(40, 50)] + [(70, 70)]
    found = connected_components(spark.createDataFrame(links, "node long, other long")).collect()
    want = components([*range(10), *range(40, 51)], links[:-1])
    assert {row.node: row.component for row in found} == want and len(found) == len(want)


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((40, 32))
    rows = np.concatenate([centres, centres[:15] + rng.normal(0, 0.2, (15, 32)),
                           centres[:5] + rng.normal(0, 0.1, (5, 32)), centres[:3]]).astype(np.float32)
    unit = rows.astype(np.float64) / np.linalg.norm(rows.astype(np.float64), axis=1, keepdims=True)
    links = [(i, j) for i in range(len(rows)) for j in range(len(rows)) if i != j and unit[i] @ unit[j] >= 0.95]
    bad = [None, [], [0.0] * 32, [float("nan")] * 32, [None] * 32, [1.0]]
    data = [(i, row.tolist(), 0) for i, row in enumerate(rows)] + [(100 + i, v, 1) for i, v in enumerate(bad)]
    frame = spark.createDataFrame(data, "vec_id long, embedding array<float>, node int")
    found = {row.vec_id: (row.n_links, row.component_id, row.kept) for row in linked_vectors(frame).collect()}
    low = components([i for i, _, _ in data], links)
    assert found == {i: (sum(a == i for a, _ in links), low[i], low[i] == i) for i, _, _ in data}
    assert linked_vectors(frame.limit(0)).count() == 0


def test_documents_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vocabulary = [f"word{i}" for i in range(500)]
    texts = [list(rng.choice(vocabulary, 120)) for _ in range(12)]
    for source in range(6):
        for changes in (0, 1, 2, 6):
            copy = list(texts[source])
            for at in rng.choice(len(copy), changes, replace=False):
                copy[at] = "other"
            texts.append(copy)
    data = [(i, " ".join(words)) for i, words in enumerate(texts)] + [
        (90, None), (91, ""), (92, "!!"), (93, "!!"), (94, "two words"), (95, "Two, words")]
    shingles = {i: {tuple(text.split()[k:k + 5]) for k in range(116)} for i, text in data[:len(texts)]}
    links = [(i, j) for i in shingles for j in shingles
             if i < j and len(shingles[i] & shingles[j]) / len(shingles[i] | shingles[j]) >= 0.8] + [(94, 95)]
    found = {row.doc_id: row.group_id for row in duplicate_groups(
        spark.createDataFrame(data, "doc_id long, text string")).collect()}
    assert found == components([i for i, _ in data], links)
    assert duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_passages_with_replaced_words_are_found(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"term{i}" for i in range(3000)]
    item = list(rng.choice(vocabulary, 30))
    changed = [word if i % 8 else "changed" for i, word in enumerate(item)]
    filler = list(rng.choice(vocabulary, 200))
    data = [(1, filler[:50] + item + filler[50:]), (2, filler[:7] + changed), (3, filler),
            (4, item[:6] + filler), (5, []), (6, item[5:])]
    docs = spark.createDataFrame([(i, " ".join(words), 0) for i, words in data] + [(7, None, 0)],
                                 "doc_id long, text string, item_id int")
    items = spark.createDataFrame([(9, " ".join(item).upper()), (10, None), (11, "short one")],
                                  "item_id long, text string")
    found = {row.doc_id: (row.item_id, row.position, row.overlap) for row in contaminated(docs, items).collect()}
    assert set(found) == {1, 2, 6}
    assert found[1] == (9, 50, 1.0) and found[2][:2] == (9, 7) and found[6][:2] == (9, -5)
    assert contaminated(docs.limit(0), items).count() == 0 == contaminated(docs, items.limit(0)).count()


def test_seeds_are_placed_wherever_their_mask_fits(spark):
    # Rows without words, with fewer than some or all masks need, and one that comes twice.
    rows = [(i, list(range(100, 100 + n))) for i, n in enumerate([0, 1, 2, 3, 8, 9, 30, 30])] + [(7, list(range(100, 130)))]
    for short in (True, False):
        placed = placed_seeds(spark.createDataFrame(rows, "doc_id long, words array<long>"), "doc_id", "words", F.lit(short))
        want = [(i, at) for i, words in rows for mask in [*MASKS, *[SHORT_MASK] * short] for at in range(len(words) - mask[-1])]
        found = placed.collect()
        assert sorted((row.doc_id, row.position) for row in found) == sorted(want)
        assert len({row.seed for row in found if row.doc_id == 6}) == sum(i == 6 for i, _ in want)
        # Functions on the elements of an array are not compiled.
        assert "lambda" not in placed._jdf.queryExecution().optimizedPlan().toString()


def test_passages_in_rows_that_repeat_an_id_or_lack_one(spark):
    item = " ".join(f"term{i}" for i in range(30))
    docs = [(1, "other words"), (1, item), (1, item), (2, None), (2, ""), (None, item), (3, "term1 term2 term3")]
    found = contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                         spark.createDataFrame([(9, item), (9, item), (9, "x"), (None, item)], "item_id long, text string"))
    assert [tuple(row) for row in found.collect()] == [(1, 9, 0, 1.0)]


def best_overlap(item, words):
    """Largest share of equal words in a window of the item, at any place of the document."""
    best = 0
    for shift in range(-len(item), len(words)):
        equal = np.array([0 <= i + shift < len(words) and word == words[i + shift] for i, word in enumerate(item)])
        width = min(len(item), 20)
        best = max(best, np.convolve(equal, np.ones(width), "valid").max() / width)
    return best


def test_passages_of_all_lengths_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    vocabulary = np.array([f"term{i}" for i in range(500)])
    items = {n: list(rng.choice(vocabulary, n)) for n in [1, 2, 3, 5, 7, *range(8, 26), 40]}
    docs = {}
    for n, item in items.items():
        # Made-up passages with none to a quarter of their words replaced, anywhere in the text.
        for wrong in {0, 1, n // 5, n // 4}:
            for _ in range(4):
                passage = np.array(item, dtype=object)
                passage[rng.choice(n, wrong, replace=False)] = "changed"
                filler = list(rng.choice(vocabulary, 30))
                at = int(rng.integers(0, 30))
                docs[len(docs)] = filler[:at] + list(passage) + filler[at:]
    found = {(row.doc_id, row.item_id): row.overlap for row in contaminated(
        spark.createDataFrame([(i, " ".join(words)) for i, words in docs.items()], "doc_id long, text string"),
        spark.createDataFrame([(n, " ".join(item)) for n, item in items.items()], "item_id long, text string")).collect()}
    want = {(i, n): best_overlap(item, words) for i, words in docs.items() for n, item in items.items() if n > 2}
    want = {pair: overlap for pair, overlap in want.items() if overlap >= (1 if pair[1] < 8 else 0.8)}
    assert found.keys() == want.keys()
    assert all(abs(found[pair] - overlap) < 1e-9 for pair, overlap in want.items())
