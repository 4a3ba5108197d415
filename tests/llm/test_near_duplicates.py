"""Near-duplicate groups against all-pairs comparison of small texts."""

import random
import re

import pytest

from ridewell.llm.near_duplicates import near_duplicates
from ridewell.llm.staging import Staging
from ridewell.operators.components import connected_components


def brute_force(texts, size, percent):
    sets = []
    for text in texts:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall("[^\x20\x09-\x0d]+", low)
        grams = {tuple(found[i : i + size]) for i in range(len(found) - size + 1)}
        sets.append(grams or ({tuple(found)} if found else set()))
    label = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    return {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def sample_texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [None, "", " \n\t ", "one two", "ONE two", "one  two three", "É é", "x" * 5000, "y " * 3000, "same " * 40]
    for _ in range(8):
        base = rng.choices(vocabulary, k=rng.randint(60, 300))
        for _ in range(rng.randint(1, 7)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4, 6, 9])):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            texts.append(rng.choice([" ", "\n", "  "]).join(copy))
    shared = rng.choices(vocabulary, k=80)  # a passage in many otherwise different texts
    texts += [" ".join(shared + rng.choices(vocabulary, k=rng.randint(15, 90))) for _ in range(25)]
    return texts


@pytest.mark.parametrize("size", [4, 5])
def test_groups_equal_all_pairs(documents, size):
    texts = sample_texts()
    got = near_duplicates(documents(texts), shingle=size, percent=80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == brute_force(texts, size, 80)


def test_repeated_rows_missing_ids_and_empty_table(documents, spark):
    rows = [(3, "a b c d e f", "en", "s")] * 2 + [(None, "a b c d e f", None, None), (1, "a b c d e f", None, "s"), (9, None, None, None)]
    got = near_duplicates(documents(rows).withColumnRenamed("lang", "component_id"))
    assert sorted(map(tuple, got.collect()), key=str) == [
        (1, 2, 1, True), (3, 2, 1, False), (3, 2, 1, False), (9, 0, 9, True), (None, 2, None, True),
    ]
    assert near_duplicates(documents([])).count() == 0


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 700)] + [(7, 7), (8, None)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), Staging(spark, "test-components").write)
    assert {r.node: r.low for r in found.collect()} == {i: 100 for i in range(101, 161)} | {i: 500 for i in range(501, 700)}
