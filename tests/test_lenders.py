"""Lender page statistics: golden cases and brute-force Python comparisons."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridewell.config import METRIC_COLUMNS
from ridewell.functions.pages import amounts, parse_headings
from ridewell.jobs import lenders as jobs
from ridewell.plans import lenders as L
from ridewell.sources.tables import Sources

# A made-up page for the test: the marked block holds a nested div, inner tags,
# an upper-case heading tag and a non-breaking space; a decoy heading follows.
PAGE = (
    "<html><body><h3>outside before</h3>"
    "<div class='x' data-v-5c2e91d0=''><h3> 1,5 jt </h3>"
    "<div><H3>Rp <b>4.2</b>&nbsp;T</H3></div><p>x</p><h3>830 ribu</h3></div>"
    "<h3>Hubungi 24 jam</h3></body></html>"
)


def test_headings_of_marked_block_only():
    assert parse_headings(PAGE) == (True, ["1,5 jt", "Rp 4.2\xa0T", "830 ribu"])


def test_page_without_block():
    assert parse_headings("<div><h3>5 jt</h3></div>") == (False, [])


GOLDEN = [
    ("Rp 1,5 T", [1500000000000]),
    ("2 Miliar", [2000000000]),
    ("7jt / 250 ribu", [7000000, 250000]),
    ("1.250 ribu", [1250]),
    ("1.234.567", [1, 567]),
    ("5 Tahun", [5000000000000]),
    ("3 juta", [3]),
    ("4,1 jt", [4099999]),
    ("none", []),
    ("٣٫ ٢٥ ribu", [3, 25000]),
    ("१२,५ jt", [12500000]),
    ("0,5 M dan 12", [500000000, 12]),
    ("7.T8,ribu", [7000000000000, 8000]),
    ("1\u00a0000\u00a0jt", [1, 0]),
]


@pytest.mark.parametrize("heading,expected", GOLDEN)
def test_golden_amounts(spark, heading, expected):
    df = spark.createDataFrame([([heading],)], "h array<string>")
    assert df.select(amounts(F.col("h"))).first()[0] == expected


def test_amounts_are_tokens_times_units_on_all_pages(spark, odd):
    """Each amount lies within one of the exact decimal product of its token."""
    exact = {"jt": Decimal(10**6), "ribu": Decimal(1000), "M": Decimal(10**9), "T": Decimal(10**12), None: Decimal(1)}
    tokens = {}
    for t in jobs.page_number_tokens(spark, odd).collect():
        tokens.setdefault(t["page_id"], {})[t["position"]] = Decimal(t["number"].replace(",", ".")) * exact[t["unit"]]
    pages = jobs.page_amounts(spark, odd).collect()
    assert len(pages) == Sources(spark, odd).lender_pages.select("page_id").distinct().count()
    for page in pages:
        want = tokens.get(page["page_id"], {})
        assert sorted(want) == list(range(len(page["amounts"])))
        assert all(-1 <= amount - want[i] <= 0 for i, amount in enumerate(page["amounts"]))


def test_pages_are_parsed_once_and_not_shuffled(spark, odd):
    plan = jobs.lender_metric_changes(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1
    assert not any("html" in line for line in plan.splitlines() if "Exchange" in line)


def test_tokens_positions_and_units(spark, odd):
    toks = jobs.page_number_tokens(spark, odd)
    amts = {r["page_id"]: len(r["amounts"]) for r in jobs.page_amounts(spark, odd).collect()}
    counts = {r["page_id"]: r["n"] for r in toks.groupBy("page_id").agg(F.count("*").alias("n")).collect()}
    assert counts == {k: v for k, v in amts.items() if v}
    units = {r["unit"] for r in toks.select("unit").distinct().collect()}
    assert units <= {None, "jt", "ribu", "M", "T"}


def test_metrics_and_rejects_partition_pages(spark, odd):
    ok = jobs.page_metrics(spark, odd)
    bad = jobs.page_rejects(spark, odd)
    total = Sources(spark, odd).lender_pages.select("page_id").distinct().count()
    assert ok.count() + bad.count() == total
    assert ok.join(bad, "page_id").count() == 0
    assert {r["reason"] for r in bad.select("reason").distinct().collect()} <= {"no_block", "wrong_count"}
    assert bad.where("reason = 'no_block' AND amounts_found <> 0").count() == 0


def _stats_rows(df):
    return sorted(tuple(r) for r in df.select(*L.STATS_COLUMNS).collect())


def test_refresh_lender_stats_matches_merge_by_hand(spark, odd):
    s = Sources(spark, odd)
    metrics = L.page_metrics(s.lender_pages).collect()
    newest = {}
    for m in metrics:
        k = (m["fetched_at"], m["page_id"])
        if m["organization_name"] not in newest or k > newest[m["organization_name"]][0]:
            newest[m["organization_name"]] = (k, m)
    table = [list(r) for r in s.lender_stats.select(*L.STATS_COLUMNS).collect()]
    seen = set()
    for row in table:
        org = row[0]
        if row[-1] and org in newest:
            m = newest[org][1]
            row[1:10] = [m[c] for c in METRIC_COLUMNS]
            row[10] = row[11] = m["fetched_at"]
            seen.add(org)
    for org, (_, m) in newest.items():
        if org not in seen:
            table.append([org, *[m[c] for c in METRIC_COLUMNS], m["fetched_at"], m["fetched_at"], True])
    assert _stats_rows(jobs.refresh_lender_stats(spark, odd)) == sorted(tuple(r) for r in table)


def test_history_matches_sequential_replay(spark, odd):
    s = Sources(spark, odd)
    metrics = sorted(L.page_metrics(s.lender_pages).collect(), key=lambda m: (m["fetched_at"], m["page_id"]))
    table = [list(r) for r in s.lender_stats.select(*L.STATS_COLUMNS).collect()]
    for m in metrics:
        org, vals = m["organization_name"], [m[c] for c in METRIC_COLUMNS]
        active = [r for r in table if r[0] == org and r[-1]]
        current = max(active, key=lambda r: r[10])[1:10] if active else None
        if current == vals:
            continue
        for r in active:
            r[-1], r[11] = False, m["fetched_at"]
        table.append([org, *vals, m["fetched_at"], m["fetched_at"], True])
    assert _stats_rows(jobs.lender_stats_history(spark, odd)) == sorted(tuple(r) for r in table)


def test_market_totals_carry_each_lender_forward(spark):
    names = ["page_id", "organization_name", "fetched_at", *METRIC_COLUMNS]
    pages = [  # made-up lenders: page, lender, day, hour, amount; A's pages of day 2 tie on time, day 3 has none
        (1, "A", 1, 9, 10), (2, "B", 2, 8, 100), (3, "A", 2, 9, 5), (4, "A", 2, 9, 20), (5, "a", 4, 1, 1), (6, "B", 4, 2, 2**62), (7, "A", 4, 2, 2**62),
    ]
    rows = [(p, org, dt.datetime(2024, 5, day, hour), *[amount] * 9) for p, org, day, hour, amount in pages]
    types = ["bigint", "string", "timestamp_ntz", *["bigint"] * 9]
    metrics = spark.createDataFrame(rows, ", ".join(f"{n} {t}" for n, t in zip(names, types, strict=True)))
    got = sorted((r.stat_date.day, r.lenders, r.updated, int(r.fund_recipients), int(r.funding_disbursed_rp)) for r in L.market_daily(metrics).collect())
    assert got == [(1, 1, 1, 10, 10), (2, 2, 2, 120, 120), (3, 2, 0, 120, 120), (4, 3, 3, 2**63 + 1, 2**63 + 1)]
    assert L.market_daily(metrics.limit(0)).count() == 0
