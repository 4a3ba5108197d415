"""Boilerplate lines, quality rules and mixing, each against a direct computation."""

import functools
import math
import random
import re
from collections import Counter

import pytest

from ridewell.llm.boilerplate import drop_boilerplate
from ridewell.llm.mixing import mix, position, steps, tempered_weights, whole_weights
from ridewell.llm.quality import SHARED_TEXTS, judge_quality


def test_boilerplate_is_judged_per_host(documents):
    menu = "Home | News"
    rows = [(i, f"{menu}\nown text {i}\n\nown text {i}", "en", "a") for i in range(20)]
    rows += [(100 + i, f"{menu if i < 2 else 'x'}{i}\nbody {i}" if i else menu, "en", "b") for i in range(30)]
    rows += [(200 + i, "copied page\nwith two lines", "en", "b") for i in range(50)]
    rows += [(300, None, None, None), (301, "", None, None), (302, menu, None, None)]
    got = {r.doc_id: r for r in drop_boilerplate(documents(rows).withColumnRenamed("lang", "lines")).collect()}
    assert got[3].text == "own text 3\n\nown text 3" and got[3].n_dropped_lines == 1
    for i, text, _, source in rows[20:]:
        assert (got[i].text, got[i].n_dropped_lines, got[i].source) == (text, 0, source)
    assert drop_boilerplate(documents([])).count() == 0


def test_headers_and_footers_go_and_near_copies_stay(documents):
    # Made-up pages: a header on 3 % and a footer on 2 % of them, and 40 copies of a page that differ in one line.
    header, footer = "Home | News | About", "All rights reserved."
    bodies = [f"first line of page {i}\nsecond line of page {i}\nlast line of page {i}" for i in range(1000)]
    pages = ["\n".join([header] * (i < 30) + [body] + [footer] * (10 <= i < 30)) for i, body in enumerate(bodies)]
    story = [f"sentence {j} of a story that was copied" for j in range(6)]
    copies = ["\n".join([*story[: i % 6], f"changed sentence {i}", *story[i % 6 + 1 :]]) for i in range(40)]
    got = {r.doc_id: r.text for r in drop_boilerplate(documents(pages + copies)).collect()}
    assert [got[i] for i in range(1040)] == bodies + copies


def plain_boilerplate(rows, ratio, added_pages):
    """Boilerplate lines of each source by the stated rule."""
    found = {}
    for source in {r[3] for r in rows}:
        pages = {r[1] for r in rows if r[3] == source and r[1] is not None}
        least = ratio * (len(pages) + added_pages)
        times = Counter(line for page in pages for line in set(page.split("\n")) if line.strip())
        often = {line for line, n in times.items() if n > least}
        counted = [p for p in pages if 2 * sum(len(x) for x in p.split("\n") if x in often) < sum(map(len, p.split("\n")))]
        found[source] = {line for line in often if sum(line in p.split("\n") for p in counted) > least}
    return found


def test_boilerplate_follows_the_stated_rule(documents):
    rng = random.Random(3)
    menu = [f"menu {i} " + "x" * rng.randint(0, 30) for i in range(12)]
    rows = []
    for i in range(1500):
        lines = [line for j, line in enumerate(menu) if rng.random() < 0.4 / (j + 1)] + [f"text {rng.randint(0, 900)}" + "y" * rng.randint(0, 60) for _ in range(rng.randint(0, 3))]
        rows.append((i, "\n".join(lines), "en", rng.choice([None, "a", "a", "a", "b"])))
    want = plain_boilerplate(rows, 0.03, 50)
    assert 0 < sum(map(len, want.values())) < 3 * len(menu)
    got = {r.doc_id: r.text for r in drop_boilerplate(documents(rows), ratio=0.03, added_pages=50).collect()}
    assert got == {i: "\n".join(x for x in text.split("\n") if x not in want[source]) for i, text, _, source in rows}


def counts(text):
    words = re.findall("[^\x20\x09-\x0d]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    grams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(grams)
    repeated = {i + j for i, g in enumerate(grams) if times[g] > 1 for j in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_and_outliers(documents):
    rng = random.Random(2)

    def sentence(n):
        return " ".join(rng.choices("alpha beta gamma delta epsilon zeta eta theta 🙂 é iota".split(), k=n))

    texts = [None, "", "a b", "a " * 8, "a " * 9, "x\n\n x\nx\n" * 4, "w" * 20_000, "a b c d e f g h i a b c d e f g h z " + sentence(40)]
    texts += [sentence(rng.randint(20, 90)).replace(" ", rng.choice(" \n\t\r"), 3) for _ in range(300)]
    texts += [" ".join(f"#{w}|&" for w in sentence(60).split()), sentence(5000)]
    got = {r.doc_id: r for r in judge_quality(documents(texts).withColumnRenamed("n_chars", "own")).collect()}
    for i, text in enumerate(texts):
        want = counts(text)
        assert tuple(got[i][1:6]) == want, text
        assert got[i].base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert got[i].kept == (not got[i].base_failed and i != len(texts) - 2)
    assert judge_quality(documents([])).count() == 0


def test_quality_limits_follow_texts_without_symbols_or_repeats(documents):
    # Made-up texts of distinct words; the last four get symbols or a passage that is repeated.
    plain = [" ".join(f"w{i:03}x{j:03}" for j in range(100)) for i in range(304)]
    passage = " ".join(f"again{j:03}" for j in range(10))
    changed = [plain[300] + " # &", plain[301] + " #" * 7 + " &" * 7 + " |" * 7, f"{plain[302]} {passage} {passage}", f"{plain[303]} {passage} {passage} {plain[303][:81]}"]
    got = {r.doc_id: r for r in judge_quality(documents(plain[:300] + changed)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert [i for i in range(304) if not got[i].kept] == [301, 303]


def ratios(text):
    """The four judged ratios of a text, each with the distance that is always allowed."""
    n, chars, symbols, same, repeated = counts(text)
    lines = sum(1 for x in text.split("\n") if x.strip())
    return [
        (chars / n, 1.0), (symbols / (chars + 1), 3 / min(chars + 1, 1000)),
        (same / (lines + 5), 3 / min(lines + 5, 100)), (repeated / n, 32 / min(n, 1000)),
    ]


@functools.cache
def limits_of(group):
    """Median and usual bounds of each ratio among texts."""
    found = []
    for values in zip(*([r[0] for r in ratios(text)] for text in group), strict=True):
        low, middle, high = (sorted(values)[math.ceil(p * len(values)) - 1] for p in (0.1, 0.5, 0.9))
        found.append((middle, middle - 8 * (middle - low), middle + 8 * (high - middle)))
    return found


def test_quality_verdicts_follow_the_blended_limits(documents):
    rng, rows = random.Random(7), []
    for lang, source, n, longest in [("en", "big", 400, 5), ("en", "small", 9, 14), (None, "small", 30, 6), ("en", None, 150, 9), ("fr", "one", 1, 30)]:
        for _ in range(n):
            stretch = rng.choice([1] * 30 + [2, 4, 9])
            words = ["w" * stretch * rng.randint(2, longest) + str(j) for j in range(rng.randint(20, 60))]
            text = " ".join(words) + "#" * rng.choice([0] * 30 + [1, 9, 40]) + "\nsame" * rng.choice([0] * 30 + [2, 5, 15])
            rows.append((len(rows), text, lang, source))
    rows.append(rows[0])
    passed = [r for r in rows if 100 * counts(r[1])[4] <= 30 * counts(r[1])[0]]
    want = {}
    for doc_id, text, lang, source in passed:
        own, shared = tuple(r[1] for r in passed if r[2:] == (lang, source)), tuple(r[1] for r in passed if r[2] == lang)
        want[doc_id] = True
        for (value, slack), a, b in zip(ratios(text), limits_of(own), limits_of(shared), strict=True):
            middle, least, most = ((len(own) * x + SHARED_TEXTS * y) / (len(own) + SHARED_TEXTS) for x, y in zip(a, b, strict=True))
            want[doc_id] &= least <= value <= most or abs(value - middle) <= slack
    got = judge_quality(documents(rows)).collect()
    assert len(got) == len(rows) and 10 < sum(not kept for kept in want.values()) < 200
    assert {r.doc_id: r.kept for r in got} == {r[0]: want.get(r[0], False) for r in rows}


@pytest.mark.parametrize("weights", [[1], [5, 3, 2], [0.9, 0.05, 0.05], [1 / i for i in range(1, 120)], [1] * 256, [9.5] + [1] * 19])
def test_sources_stay_within_two_rows_of_their_exact_share(spark, weights):
    n, total = 20_000, sum(weights)
    paths = spark.createDataFrame(list(enumerate(steps(whole_weights(weights)))), "source int, path array<struct<part: long, whole: long, first: long>>")
    places = paths.crossJoin(spark.range(n).withColumnRenamed("id", "place")).withColumn("at", position("place", "path")).where(f"at < {n}")
    order = sorted((r["at"], r.source) for r in places.select("at", "source").collect())
    assert [at for at, _ in order] == list(range(n))
    given = Counter()
    for at, source in order:
        assert abs(given[source] - weights[source] / total * at) < 2
        given[source] += 1
        assert abs(given[source] - weights[source] / total * (at + 1)) < 2


def test_rounding_does_not_add_up_over_a_long_mix(spark):
    weights = [9.5] + [1] * 19
    paths = spark.createDataFrame(list(enumerate(steps(whole_weights(weights)))), "source int, path array<struct<part: long, whole: long, first: long>>")
    places = paths.crossJoin(spark.range(0, 10_000_000, 99_991).withColumnRenamed("id", "place")).withColumn("at", position("place", "path"))
    for r in places.select("source", "place", "at").collect():
        assert abs(r.place - weights[r.source] / sum(weights) * r["at"]) < 2


def test_every_one_of_many_sources_keeps_its_weight(documents):
    docs = documents([(i, f"t{i}", "en", f"s{i % 1000}") for i in range(10_000)])
    weights = tempered_weights(docs)
    assert len(weights) == 1000
    got = mix(docs, weights).collect()
    assert len(got) == 10_000
    half = Counter(r.source for r in got[:5000])
    assert len(half) == 1000 and all(abs(n - 5) < 2 for n in half.values())


def scheduled(weights, n):
    """Places of two sources by stepping through them: of the released rows the one with the earliest deadline."""
    whole, done = sum(weights), [0, 0]
    for at in range(n):
        ready = [i for i in (0, 1) if done[i] * whole // weights[i] <= at]
        i = min(ready, key=lambda i: (-((done[i] + 1) * -whole // weights[i]), i != 1))
        yield i
        done[i] += 1


@pytest.mark.parametrize("weights", [(1, 1), (2, 3), (1, 9), (37, 63), (250, 251), (1, 10_000)])
def test_two_sources_go_by_release_and_deadline(spark, weights):
    paths = spark.createDataFrame(list(enumerate(steps(list(weights)))), "source int, path array<struct<part: long, whole: long, first: long>>")
    places = paths.crossJoin(spark.range(3000).withColumnRenamed("id", "place")).withColumn("at", position("place", "path")).where("at < 3000")
    assert [r.source for r in places.orderBy("at").collect()] == list(scheduled(weights, 3000))


def test_order_does_not_depend_on_that_of_rows_or_weights(documents):
    docs = documents([(i, f"t{i}", "en", f"s{i % 20}" if i % 20 else None) for i in range(1000)])
    weights = tempered_weights(docs)
    want = [r.doc_id for r in mix(docs, weights).collect()]
    assert [r.doc_id for r in mix(docs.orderBy("text").repartition(7), dict(reversed(weights.items()))).collect()] == want


def test_mix_keeps_all_rows_and_the_weights(documents):
    rows = [(i, f"t{i}", "en", ["a", "b", None, "rare"][min(i % 7, 3) if i % 7 > 3 else i % 3]) for i in range(4000)] + [(1, "t1", "en", "b")] * 2
    docs = documents(rows).withColumnRenamed("lang", "mix_slot")
    got = mix(docs, {"a": 2, "b": 1, None: 1}, block_rows=4).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert got == sorted(got, key=lambda r: (r.mix_slot, r.mix_row))
    assert all(r.mix_release <= r.mix_slot < r.mix_deadline for r in got)
    assert len({(r.mix_slot, r.mix_row) for r in got}) == len(got)
    first = [r.source for r in got if r.mix_slot < 200]
    assert abs(first.count("a") - 400) <= 8 and abs(first.count("b") - 200) <= 8
    assert set(tempered_weights(docs)) == {"a", "b", None, "rare"}
    assert mix(documents([]), {"a": 1}).count() == 0 and mix(docs, {}).count() == len(rows)
