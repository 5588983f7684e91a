"""Rules that set aside low-quality documents, with limits learned for each language and source.

Fixed rules come first: too few words, or too many in passages that repeat.  The others ask
whether a measure of a text is usual where it comes from.  Each language and source has a
quantile sketch of each measure: how many texts fall into each bin, bins being so narrow that
a quantile is off by SKETCH_ERROR of its value at most.  Sketches merge by adding their counts,
so texts are counted where they lie, and a source with few texts takes the limits of its
language, or else those of all texts.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from encore.session import cut

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50

SKETCH_ERROR = 0.01
#: A group with fewer texts takes the limits of the next larger one.
LEAST_TEXTS = 100
#: A text may stray from its group's median by SPREADS times the distance from the median to the
#: tenth part of texts on the other side, and always by the distance given for a measure.
SPREADS = 5
#: For each measure, how far a text may always be above the median, and below it (None: any distance).
TOLERANCE = {
    "word_length": (2.0, 2.0),
    "symbols_a_word": (0.15, None),
    "repeated_lines": (0.5, None),
    "repeated_words": (0.45, None),
}


def _windows_twice(windows: Column) -> Column:
    """Places of the windows that occur more than once, ascending."""
    # a binding by transform, so that the sorted array is made once
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = F.transform(
        F.array(placed),
        lambda s: F.filter(s, lambda x, k: (F.get(s, k - 1)["h"] == x["h"]).eqNullSafe(True) | (F.get(s, k + 1)["h"] == x["h"]).eqNullSafe(True)),
    )[0]
    return F.sort_array(F.transform(twice, lambda x: x["i"]))


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words to ``docs``.

    A null text has no words and no lines; lines without a word don't count.  Repeated words are
    those in runs of three words that the text holds twice or more, told by 64-bit hashes.  All of
    it grows with the length of the text, but for a sort of the runs of texts that repeat any.
    """
    space = F.lit(WHITE_SPACE)
    text = F.coalesce(F.col(text_col), F.lit(""))
    trimmed = F.btrim(text, space)
    words = F.when(trimmed != "", F.split(trimmed, "[ \\t-\\r]+")).otherwise(F.array().cast("array<string>"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, space) != "")
    hashed = docs.withColumns(
        {
            "_hashes": F.transform(words, lambda w: F.xxhash64(w)),
            "_lines": lines,
            "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
            "n_symbols": (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long"),
        }
    )
    n = F.size("_hashes")
    windows = F.transform(
        F.slice("_hashes", 1, F.greatest(n - 2, F.lit(0))), lambda h, i: F.xxhash64(h, F.get("_hashes", i + 1), F.get("_hashes", i + 2))
    )
    counted = hashed.withColumns(
        {
            "n_words": n.cast("long"),
            "n_lines": F.size("_lines").cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "_windows": windows,
        }
    )
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    placed = counted.withColumn("_twice", F.when(repeats, _windows_twice(F.col("_windows"))))
    # a window adds the words that the one before it doesn't cover
    fresh = F.transform("_twice", lambda p, k: F.when(k == 0, 3).otherwise(F.least(F.lit(3), p - F.get("_twice", k - 1))))
    covered = F.aggregate(fresh, F.lit(0).cast("long"), lambda total, x: total + x)
    return placed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_hashes", "_lines", "_windows", "_twice")


def _measures() -> dict[str, Column]:
    words = F.greatest("n_words", F.lit(1))
    return {
        "word_length": F.col("word_chars") / words,
        "symbols_a_word": F.col("n_symbols") / words,
        "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def sketch(measured: DataFrame, groups: list[str]) -> DataFrame:
    """Texts of each group in each bin of each measure: groups, measure, bin (null for the value 0) and n."""
    width = math.log((1 + SKETCH_ERROR) / (1 - SKETCH_ERROR))
    values = F.array(*[F.struct(F.lit(name).alias("measure"), value.alias("value")) for name, value in _measures().items()])
    bins = F.when(F.col("x.value") > 0, F.ceil(F.log("x.value") / width).cast("int"))
    rows = measured.select(*groups, F.explode(values).alias("x")).select(*groups, "x.measure", bins.alias("bin"))
    return rows.groupBy(*groups, "measure", "bin").agg(F.count("*").alias("n"))


def limits(sketches: DataFrame, groups: list[str]) -> DataFrame:
    """For each group: its number of ``texts``, and a map ``limits`` from each measure to the least and largest usual value."""
    merged = sketches.groupBy(*groups, "measure", "bin").agg(F.sum("n").alias("n"))
    own = W.partitionBy(*groups, "measure")
    width = math.log((1 + SKETCH_ERROR) / (1 - SKETCH_ERROR))
    value = F.coalesce(F.exp((F.col("bin") - 0.5) * width), F.lit(0.0))
    ranked = merged.select(
        *groups, "measure", value.alias("value"),
        F.sum("n").over(own.orderBy(F.col("bin").asc_nulls_first())).alias("upto"), F.sum("n").over(own).alias("texts"),
    )
    low, mid, high = (F.min(F.when(F.col("upto") >= share * F.col("texts"), F.col("value"))) for share in (0.1, 0.5, 0.9))
    quantiles = ranked.groupBy(*groups, "measure", "texts").agg(low.alias("low"), mid.alias("mid"), high.alias("high"))
    above = F.create_map(*[F.lit(x) for name, (up, _) in TOLERANCE.items() for x in (name, up)])
    below = F.create_map(*[F.lit(x) for name, (_, down) in TOLERANCE.items() for x in (name, math.inf if down is None else down)])
    most = F.col("mid") + F.greatest(SPREADS * (F.col("mid") - F.col("low")), above[F.col("measure")])
    least = F.col("mid") - F.greatest(SPREADS * (F.col("high") - F.col("mid")), below[F.col("measure")])
    entry = F.struct("measure", F.struct(least.alias("least"), most.alias("most")))
    return quantiles.groupBy(*groups).agg(F.max("texts").alias("texts"), F.map_from_entries(F.collect_list(entry)).alias("limits"))


def judge_documents(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source"), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measures of every document, ``base_failed`` by the fixed rules, and whether it is ``kept``.

    Every row gets a row, repeated ones too.  Null and empty texts fail the fixed rules; null
    groups are groups like others.  ``groups`` go from the widest to the narrowest.
    """
    names = [f"_group{i}" for i in range(len(groups) + 1)]  # the first holds all texts
    keys = [F.lit(0), *[F.col(g) for g in groups]]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), *[k.alias(n) for k, n in zip(keys, names)])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    measured = cut(measure_texts(rows).drop("text").withColumn("base_failed", failed), "quality")
    sketches = cut(sketch(measured.where(~F.col("base_failed")), names), "sketches")
    judged = measured
    for depth in range(len(names), 0, -1):
        found = limits(sketches, names[:depth]).select(
            *[F.col(n).alias(f"_of{n}") for n in names[:depth]], F.struct("texts", "limits").alias(f"_limits{depth}")
        )
        same = reduce(lambda a, b: a & b, [F.col(n).eqNullSafe(F.col(f"_of{n}")) for n in names[:depth]])
        judged = judged.join(found, same, "left").drop(*[f"_of{n}" for n in names[:depth]])
    enough = [F.when(F.col(f"_limits{d}.texts") >= LEAST_TEXTS, F.col(f"_limits{d}.limits")) for d in range(len(names), 1, -1)]
    usual = judged.withColumn("_usual", F.coalesce(*enough, F.col("_limits1.limits")))
    fits = reduce(lambda a, b: a & b, [value.between(F.col("_usual")[m]["least"], F.col("_usual")[m]["most"]) for m, value in _measures().items()])
    return usual.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(fits, F.lit(True))).alias("kept"),
    )
