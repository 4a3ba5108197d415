"""Quality rules whose thresholds follow each language and source.

Plain counts describe every text.  Quantile sketches of their ratios, which merge from
partial ones, give each source of each language its own limits; a text is dropped if it
lies far outside what is usual among its neighbours.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewell.llm.staging import Staging

SEPARATORS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: The limits of a language weigh as much as this many texts of each of its sources.
SHARED_TEXTS = 2000
#: How far beyond the middle a ratio may lie, in distances from the median to the 90th percentile.
REACH = 8.0
#: Ratios judged, each with a distance that is always allowed: a letter a word, three symbols in a
#: text or in each thousand characters, three lines in a text or in each hundred, and four windows
#: of words in a text or in each thousand words.
RATIOS = {
    "word_length": ("word_chars / n_words", "1.0D"),
    "symbol_share": ("n_symbols / (word_chars + 1)", "3 / least(word_chars + 1, 1000)"),
    "repeated_lines": ("n_dup_lines / (n_lines + 5)", "3 / least(n_lines + 5, 100)"),
    "repeated_words": ("n_repeat_words / n_words", f"{4 * WINDOW} / least(n_words, 1000)"),
}


def let(value: Column, body) -> Column:
    """``body`` of a value that is worked out once for each row."""
    return F.transform(F.array(value), body)[0]


def repeat_words(words: Column) -> Column:
    """How many words lie in a window of eight that occurs twice or more among ``words``.

    Windows are told apart by 64-bit hashes.
    """

    def covered(grams: Column) -> Column:
        ordered = F.sort_array(F.transform(grams, lambda gram, at: F.struct(gram.alias("gram"), at.alias("at"))))
        places = let(ordered, lambda o: F.sort_array(F.transform(
            F.filter(o, lambda x, i: (F.get(o, i - 1)["gram"] == x["gram"]).eqNullSafe(True) | (F.get(o, i + 1)["gram"] == x["gram"]).eqNullSafe(True)),
            lambda x: x["at"],
        )))
        return let(places, lambda p: F.aggregate(
            F.transform(p, lambda x, i: F.least(F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW)), F.lit(WINDOW))), F.lit(0), lambda a, b: a + b
        ))

    grams = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda at: F.xxhash64(F.slice(words, at, WINDOW)))
    counted = let(grams, lambda g: F.when(F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def measures(docs: DataFrame) -> DataFrame:
    """Word, symbol and repeat counts of every text; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), text.alias("text"),
        F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.translate("text", SEPARATORS, "")),
        "n_symbols": F.length("text") - F.length(F.translate("text", SYMBOLS, "")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": repeat_words(F.col("words")),
        "n_lines": F.size("lines"),
    }
    return split.select("doc_id", "lang", "source", *(count.cast("long").alias(name) for name, count in counts.items()))


def limits(judged: DataFrame) -> DataFrame:
    """Per language and source the median, lowest and highest usual value of each ratio.

    Each is the mean of the group's own value and that of its language, weighted by the group's
    texts and ``SHARED_TEXTS``, so that small groups lean on their language.

    The sketches are those of ``percentile_approx``, built where the rows are and merged.
    """
    sketches = [F.percentile_approx(name, [0.1, 0.5, 0.9], 1000).alias(name) for name in RATIOS]
    groups = judged.groupingSets([["lang", "source"], ["lang"]], "lang", "source").agg(
        F.grouping("source").alias("whole"), F.count("n_words").alias("n"), *sketches
    )
    names = [f"{side}_{name}" for name in RATIOS for side in ("middle", "least", "most")]
    values = []
    for name in RATIOS:
        low, middle, high = (F.col(name)[i] for i in range(3))
        values += [middle, middle - REACH * (middle - low), middle + REACH * (high - middle)]
    found = groups.select("lang", "source", "whole", "n", F.array(*values).alias("own"))
    of_lang = found.where("whole = 1").select(F.col("lang").alias("lang_all"), F.col("own").alias("shared"))
    chosen = found.where("whole = 0").join(of_lang, F.col("lang").eqNullSafe(F.col("lang_all")))
    blended = F.zip_with("own", "shared", lambda own, shared: (F.col("n") * own + SHARED_TEXTS * shared) / (F.col("n") + SHARED_TEXTS))
    return chosen.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), blended.alias("l")).select(
        "of_lang", "of_source", *(F.col("l")[i].alias(name) for i, name in enumerate(names))
    )


def judge_quality(docs: DataFrame, min_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Measure every text and keep those that pass the base rules and their group's limits.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored, and
    nulls in ``lang`` or ``source`` form groups of their own.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed`` (under ``min_words`` words, or over ``most_repeated`` percent of them in
    repeated windows) and ``kept``.  A null or empty text has no words and fails.
    """
    measured = Staging(docs.sparkSession, "quality").write(measures(docs))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    ratios = measured.withColumn("base_failed", failed).withColumns(
        {name: F.when(~F.col("base_failed"), F.expr(rule)) for name, (rule, _) in RATIOS.items()}
    )
    usual = reduce(lambda a, b: a & b, (
        F.col(name).between(F.col(f"least_{name}"), F.col(f"most_{name}")) | (F.abs(F.col(name) - F.col(f"middle_{name}")) <= F.when(~F.col("base_failed"), F.expr(slack)))
        for name, (_, slack) in RATIOS.items()
    ))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    return ratios.join(limits(ratios.where("NOT base_failed")), same, "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(usual, F.lit(True))).alias("kept"),
    )
