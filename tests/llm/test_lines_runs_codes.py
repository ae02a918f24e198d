"""Repeated lines, periodic passages and vector codes against brute force, on rows made up for the
tests."""

from __future__ import annotations

from collections import defaultdict
from math import inf, nan

import numpy as np
from pyspark.sql import functions as F

from sparkfold.llm import line_dedup, periodic_runs, vector_codes

BLANKS = " \t\n\v\f\r"


def test_lines_equal_brute_force(spark):
    common, rare = "A line that many documents share", "É line of twenty characters and more"
    rows = [(i, "\n".join([f" {common.upper() if i % 2 else common}\t", f"own line number {i} of this text", "short",
                           *([rare] * (i % 3)), ""])) for i in range(1, 40)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, f"{common}\n{common}"), (54, rare.replace("É", "é")),
             (7, common), (None, common), (None, "nothing"), (60, "x" * 19), (61, "x" * 19), (62, "x" * 19),
             (55, "long " * 50_000)]
    held = defaultdict(list)
    lower = str.maketrans(line_dedup.ascii_uppercase, line_dedup.ascii_lowercase)
    for doc, text in rows:
        for key in {line.strip(BLANKS).translate(lower) for line in (text or "").split("\n")}:
            held[key].append(-1 if doc is None else doc)
    keeper = {key: max(docs) for key, docs in held.items() if len(key) >= 20 and len(docs) >= 3}
    want = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines if keeper.get(line.strip(BLANKS).translate(lower), doc) == doc]
        want.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, lines int").repartition(5)
    got = [tuple(row) for row in line_dedup.without_repeated_lines(docs).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert [tuple(row) for row in line_dedup.without_repeated_lines(docs.limit(0)).collect()] == []


def test_runs_of_lines_take_batches_in_any_order(spark):
    seen = defaultdict(set)
    runs, rng = line_dedup.LineRuns(), np.random.default_rng(0)
    for _ in range(7):
        batch = {(int(doc), int(line)) for doc, line in zip(rng.integers(0, 1000, 60), rng.integers(0, 40, 60))}
        batch = {(doc, line) for doc, line in batch if doc not in seen[line]}
        for doc, line in batch:
            seen[line].add(doc)
        runs.add(spark.createDataFrame([(d, n, 0) for d, n in batch], "doc_id long, print long, check int"))
    assert max(map(len, runs.levels)) < line_dedup.FANOUT and len(runs.levels) == 2
    found = {row["print"]: row.keeper for row in runs.repeated().collect()}
    assert found == {line: max(docs) for line, docs in seen.items() if len(docs) >= 3}


def brute_runs(words):
    """Start, period and length of all runs, by comparing every word with that one period on."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i < len(words) - period and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + period
                if length >= max(24, 3 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


def test_periodic_passages_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    texts = [None, "", " \n", "a " * 23, "a " * 24, "  " * 30, "a b " * 400, "x " * 2000]
    for period in (1, 2, 7, 8, 15, 16, 17, 31, 64, 100):
        for times in (2.9, 3, 3.4, 9):
            part = list(rng.choice(list("abcdef"), period))
            body = (part * 10)[:max(int(period * times), 20)]
            texts.append("\t".join([*rng.choice(list("abc"), rng.integers(0, 40)), *body, *rng.choice(list("abc"), 9)]))
    texts += ["a b a b a b a b c " * 9, " ".join(list("aab" * 9 + "aab" * 12 + "b" * 30) * 4)]
    rows = [(i, text, 0) for i, text in enumerate(texts)] + [(5, "a " * 30, 0), (5, "a " * 30, 0), (None, "b " * 40, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = periodic_runs.periodic_runs(docs).withColumn("collapsed", periodic_runs.collapsed(F.col("text"), F.col("runs")))
    want = []
    for doc, text, _ in rows:
        words = [word for word in (text or "").encode().split()]
        runs = brute_runs(words)
        gone = {i for start, period, length in runs for i in range(start + period, start + length)}
        want.append((doc, runs, b" ".join(word for i, word in enumerate(words) if i not in gone).decode()))
    found = [(row.doc_id, [tuple(run) for run in row.runs], row.collapsed) for row in got.collect()]
    assert sorted(found, key=repr) == sorted(want, key=repr)
    assert periodic_runs.run_digest(docs.limit(0)).count() == 0
    # Texts stay where they are, whatever the size of the table.
    assert "Exchange" not in periodic_runs.run_digest(docs)._jdf.queryExecution().executedPlan().toString()


def brute_codes(rows, rounds):
    """Plain rounds over all parts at once."""
    parts = np.floor(np.array([row for _, row in rows], np.float64) * 1024).astype(np.int64).reshape(len(rows), 4, -1)
    book = parts[:256].copy()
    for step in range(rounds + 1):
        far = ((parts[:, None] - book[None]) ** 2).sum(axis=3)
        entry = far.argmin(axis=1)
        if step < rounds:
            for position in range(4):
                for one in range(len(book)):
                    own = entry[:, position] == one
                    if own.any():
                        book[one, position] = parts[own, position].sum(axis=0) // own.sum()
    return {doc: (list(entry[i]), int(far[i].min(axis=0).sum())) for i, (doc, _) in enumerate(rows)}


def test_codes_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "RESIDENTS", 20)    # so that entries are spread over owners
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 1, 8).round(1).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 400)]
    rows.append((400, [9000.7] * 8))
    bad = [(500, None), (501, []), (502, [nan] * 8), (503, [None] * 8), (504, [inf] * 8)]
    frame = spark.createDataFrame([(*row, i % 3, i) for i, row in enumerate(rows + bad)],
                                  "vec_id long, embedding array<double>, label int, row int")
    codes, _ = vector_codes.compressed(frame, ("label",), rounds=3)
    assert {row.vec_id: (row.entries, row.error) for row in codes.collect()} == brute_codes(rows, 3)
    codes, book = vector_codes.compressed(frame.where("vec_id >= 500"))
    assert codes.count() == 0 and book.text() == ""


def test_few_vectors_of_odd_length(spark):
    frame = spark.createDataFrame([(1, [1.0] * 5), (1, [1.0] * 5), (2, [-0.0001] * 5)], "vec_id long, embedding array<float>")
    codes, book = vector_codes.compressed(frame)
    assert book.entries.shape == (4, 3, 2)
    assert sorted((row.vec_id, row.entries, row.error) for row in codes.collect()) == [
        (1, [0] * 4, 0), (1, [0] * 4, 0), (2, [2, 2, 2, 0], 0)]
