"""Line-first cleaning: rules look at single lines, failing lines go, and a document is
rejected when it loses too much of its text or fails the document rules. Spark SQL only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

_SPACE = r"\\x20\\x09-\\x0D"
#: Phrases of page furniture; a short line with one of them is no content.
BOILERPLATE = (
    "all rights reserved", "accept cookies", "cookie policy", "privacy policy", "terms of service",
    "terms of use", "enable javascript", "subscribe to our newsletter", "skip to content", "back to top",
)
#: Words of a phrase that must repeat to count, and the limits of the document rules.
PHRASE, LEAST_WORDS, MOST_REPEATED = 8, 20, 30


def _expr(template: str) -> Column:
    return F.expr(template.replace("{s}", _SPACE).replace("{p}", str(PHRASE)))


def _line_passes() -> str:
    """Whether a line (lambda variable ``l``) is content.

    It fails when more than a third of its words carry symbols or exclamation marks
    (punctuation), when three separators or more stand between at least a quarter of its
    words (navigation), or when it has a boilerplate phrase and fewer than 200 characters.
    Blank lines pass. Cheap tests come first, since most lines need no other."""
    words = f"regexp_count(l, '[^{_SPACE}]+')"
    phrases = " or ".join(f"contains(x, '{p}')" for p in BOILERPLATE)
    return (f"(not l rlike '[#*$%&<>!|»›·•]' or 3 * regexp_count(l, '[#*$%&<>!]+') <= {words}"
            f" and (regexp_count(l, '[|»›·•]') < 3 or 4 * regexp_count(l, '[|»›·•]') < {words}))"
            f" and (length(l) >= 200 or not exists(array(lower(l)), x -> {phrases}))")


def clean_lines(docs: DataFrame, text: str = "text", most_lost: int = 50) -> DataFrame:
    """Add the measures, the cleaned text and the verdict to each row of ``docs``.

    New columns: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    inside phrases of eight words that occur twice or more), ``base_failed`` (under 20 words,
    or more than 30 % repeated), ``clean_text`` (without the failing lines) and ``kept``
    (false if ``base_failed``, or if more than ``most_lost`` % of the characters in words were
    in failing lines). Columns of ``docs`` with these names are replaced, others stay.

    A null text counts as empty; an empty text has no words and is rejected. Every row gets
    its own verdict, repeated rows too.
    """
    # Arrays are bound to lambda variables, so that each is computed once per row.
    parts = (docs.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
             .withColumn("_words", _expr("array_remove(split(_text, '[{s}]+'), '')"))
             .withColumn("_lines", F.split("_text", "\n"))
             .withColumn("_good", F.expr(f"filter(_lines, l -> {_line_passes()})"))
             .withColumn("_spoken", _expr("filter(_lines, l -> l rlike '[^{s}]')"))
             .withColumn("_phrases", _expr(
                 "transform(array(transform(_words, w -> xxhash64(w))), h -> if(size(h) < {p}, array(), "
                 "transform(sequence(1, size(h) - {p} + 1), i -> xxhash64(slice(h, i, {p})))))[0]")))
    repeated = _expr("""
        if(size(array_distinct(_phrases)) = size(_phrases), 0L,
           transform(array(array_sort(transform(_phrases, (h, i) -> struct(h, i)))), s ->
             aggregate(
               array_sort(transform(
                 filter(s, (e, k) -> e.h <=> get(s, k - 1).h or e.h <=> get(s, k + 1).h), e -> e.i)),
               struct(0L as n, 0 as free),
               (a, i) -> struct(a.n + {p} - greatest(0, a.free - i) as n, i + {p} as free),
               a -> a.n))[0])""")
    size = lambda c: F.size(c).cast("bigint")
    solid = lambda c: F.length(F.regexp_replace(c, r"[\x20\x09-\x0D]+", "")).cast("bigint")
    measured = parts.withColumns({
        "n_words": size("_words"),
        "word_chars": F.length(F.array_join("_words", "")).cast("bigint"),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("bigint"),
        "n_dup_lines": size("_spoken") - F.size(F.array_distinct("_spoken")),
        "n_repeat_words": repeated.cast("bigint"),
        "clean_text": F.array_join("_good", "\n"),
    })
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    lost = F.col("word_chars") - solid("clean_text")
    return (measured.withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (100 * lost <= most_lost * F.col("word_chars")))
            .drop("_text", "_words", "_lines", "_good", "_spoken", "_phrases"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every row of the ``documents`` table."""
    return clean_lines(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
