"""Keyword search as the service does it: '+' is a space, '%' and '_' are wildcards."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.session import cut


def keyword_pattern(keyword: Column) -> Column:
    """A LIKE pattern matching any text that contains ``keyword``.

    '+' becomes a space and '%' and '_' keep their wildcard meaning.  A backslash
    makes the next character literal: before '%', '_' or another backslash it stays
    as LIKE's escape, before any other character it is dropped (that character is
    literal anyway), and a final unpaired backslash becomes an escaped backslash.
    The result is therefore always a valid LIKE pattern.
    """
    spaced = F.regexp_replace(keyword, r"\+", " ")
    closed = F.regexp_replace(spaced, r"((?:^|[^\\])(?:\\\\)*\\)$", r"$1\\")
    cleaned = F.regexp_replace(closed, r"(\\[%_\\])|\\([^%_\\])", "$1$2")
    return F.concat(F.lit("%"), cleaned, F.lit("%"))


def contains_keyword(text: Column, keyword: Column) -> Column:
    """Case-insensitive (Unicode lower case) containment with LIKE wildcards."""
    return F.like(F.lower(text), F.lower(keyword_pattern(keyword)))


def _search_key(keyword: Column) -> Column:
    """Join key of a keyword: up to three leading characters of its longest literal run.

    Any text containing the keyword contains every literal run of it, so it also
    holds this key among its n-grams.  Keywords with a backslash or without
    literal characters get the empty key, which every text carries.
    """
    lowered = F.lower(F.regexp_replace(keyword, r"\+", " "))
    runs = F.split(lowered, "[%_]")
    longest = F.aggregate(runs, F.lit(""), lambda acc, r: F.when(F.length(r) > F.length(acc), r).otherwise(acc))
    key = F.substring(longest, 1, 3)
    return F.when(F.instr(keyword, "\\") > 0, F.lit("")).otherwise(key)


def _text_grams(text: Column) -> Column:
    """Distinct lower-case 1-, 2- and 3-grams of a text, plus the empty gram."""
    lt = F.lower(text)
    n = F.greatest(F.length(lt), F.lit(1))
    grams = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.array(F.substring(lt, i, 1), F.substring(lt, i, 2), F.substring(lt, i, 3)),
    )
    return F.array_distinct(F.concat(F.flatten(grams), F.array(F.lit(""))))


def keyword_matches(keywords: DataFrame, texts: DataFrame, text_col: str) -> DataFrame:
    """The rows of ``texts`` that contain a keyword, with the ``keyword``.

    Instead of testing every keyword against every text, each keyword is equi-joined to
    the texts that hold its key gram; the exact LIKE test then runs only on those
    candidates.  Of a text's many grams only those that some keyword asks for are kept.
    The grams take far more room than the texts' size tells, so they are never the side
    of a join that is sent to all tasks: the keywords are written first, which shows how few
    they are, and the candidates are merged.
    """
    kw = cut(keywords.select("keyword").distinct().withColumn("gram", _search_key(F.col("keyword"))), "keywords")
    grams = texts.withColumn("gram", F.explode(_text_grams(F.col(text_col))))
    candidates = grams.join(kw.select("gram").distinct(), "gram", "left_semi")
    return kw.join(candidates.hint("merge"), "gram").filter(contains_keyword(F.col(text_col), F.col("keyword"))).drop("gram")
