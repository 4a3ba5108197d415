"""Removed passages against a direct look-up of every window."""

import random
import re

from ridewell.llm.repeated_passages import remove_repeated_passages


def brute_force(rows, window):
    found = {i: re.findall("[^\x20\x09-\x0d]+", text or "") for i, text in rows}
    first = {}
    for i in sorted(found):
        for at in range(len(found[i]) - window + 1):
            first.setdefault(tuple(found[i][at : at + window]), i)
    result = {}
    for i, w in found.items():
        gone = {at + j for at in range(len(w) - window + 1) if first[tuple(w[at : at + window])] < i for j in range(window)}
        result[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    return result


def sample_rows():
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdé,.", k=rng.randint(1, 6))) for _ in range(300)]
    passages = [rng.choices(vocabulary, k=n) for n in (9, 10, 11, 14, 30, 80)]
    texts = [None, "", "\n \t", "one", "same " * 60, "same " * 45, "x" * 9000]
    for _ in range(60):
        parts = [rng.choices(vocabulary, k=rng.randint(0, 40)) for _ in range(rng.randint(1, 4))]
        parts += [rng.choice(passages)[rng.randint(0, 5) :] for _ in range(rng.randint(0, 3))]
        rng.shuffle(parts)
        texts.append(rng.choice([" ", "\n", "\t "]).join(x for p in parts for x in p))
    texts += [texts[20], texts[21] + " tail", " ".join(texts[22].split()[5:])]
    rng.shuffle(texts)
    return [(7 * i % 101 - 9, text) for i, text in enumerate(texts)]


def test_equals_direct_lookup(documents):
    rows = sample_rows()
    for window in (10, 50):
        got = remove_repeated_passages(documents([(*r, "en", None) for r in rows]), window).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == brute_force(rows, window)


def test_repeated_rows_missing_ids_and_empty_table(documents):
    text = " ".join(map(str, range(60)))
    rows = [(2, text, None, None), (2, text, None, None), (None, text, None, None), (5, text, None, None)]
    got = remove_repeated_passages(documents(rows).withColumnRenamed("source", "spans"))
    assert sorted((r.n_removed, r.doc_id is None) for r in got.collect()) == [(0, False), (0, False), (0, True), (60, False)]
    assert remove_repeated_passages(documents([])).count() == 0
