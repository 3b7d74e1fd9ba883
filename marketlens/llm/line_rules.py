"""Line-first cleaning of documents with built-in column functions only.

Every line is judged alone: too many symbols, navigation, or legal and site
boilerplate. Failing lines go, and a document that loses too much of its text
with them is rejected. Nothing is shuffled: each document is judged in its row.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.common import WORD, keeps_underscored, let, total, windows, with_replaced

SYMBOLS = r"[#*$%&|<>]"
# Marks that prose uses a few times a line at most.
NOISE = r"[#*$%&|<>!?]"
# Separators between the entries of a menu or breadcrumb trail.
SEPARATORS = r"[|»›·•>]"
# Phrases of site and licence boilerplate, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "terms of service",
    "terms of use",
    "privacy policy",
    "cookie policy",
    "we use cookies",
    "accept cookies",
    "subscribe to our newsletter",
    "sign up for our newsletter",
    "enable javascript",
    "skip to content",
    "click here to",
    "copyright ©",
)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD), F.lit(0))


def repeated_words(words: Column, size: int = 5) -> Column:
    """How many words lie in a run of ``size`` words that occurs twice or more in the array."""

    def covered(starts: Column) -> Column:
        # Each start covers its run up to where the next repeated run begins.
        return total(
            F.transform(starts, lambda s, k: F.least(F.lit(size), F.coalesce(F.get(starts, k + 1) - s, F.lit(size))))
        )

    def repeated_starts(runs: Column) -> Column:
        ordered = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(
            ordered,
            lambda o: F.sort_array(
                F.transform(
                    F.filter(
                        o,
                        lambda x, k: (F.get(o, k + 1)["h"] == x["h"])
                        | F.when(k > 0, F.get(o, k - 1)["h"] == x["h"]).otherwise(False),
                    ),
                    lambda x: x["i"],
                )
            ),
        )

    return let(
        windows(F.transform(words, lambda w: F.xxhash64(w)), size),
        lambda runs: F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(
            let(repeated_starts(runs), covered)
        ),
    )


def line_passes(line: Column, max_noise: float = 0.08, min_entries: int = 4, entry_words: int = 3) -> Column:
    """Whether a line is text: none of the punctuation, navigation and boilerplate rules fails it.

    * punctuation: marks of noise number at most ``max_noise`` per character;
    * navigation: not a list of ``min_entries`` or more separated entries that
      hold ``entry_words`` words or fewer on average;
    * boilerplate: none of the known phrases.
    """
    entries = F.regexp_count(line, F.lit(SEPARATORS)) + 1
    noisy = F.regexp_count(line, F.lit(NOISE)) > F.length(line) * max_noise
    navigation = (entries >= min_entries) & (F.regexp_count(line, F.lit(WORD)) <= entries * (entry_words + 1))
    boilerplate = let(F.lower(line), lambda x: reduce(or_, [x.contains(phrase) for phrase in BOILERPLATE]))
    return ~(noisy | navigation | boilerplate)


@keeps_underscored
def clean_lines(docs: DataFrame, text: str = "text", max_loss: float = 0.5, min_words: int = 10) -> DataFrame:
    """Judge documents by their lines; adds the columns below after those of ``docs``.

    ``clean_text`` holds the passing lines, ``lost_share`` the share of the
    text's characters on failing lines. ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the whole
    text; ``base_failed`` marks texts under ``min_words`` words and those with
    over a fifth of their words in repeated runs of five. ``kept`` is true for
    documents that pass that and lose at most ``max_loss`` of their characters.

    A null text counts as empty: no words, not kept. Repeated rows are judged
    alike; input columns that carry a result's name are replaced.
    """
    source = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(source, "\n", -1), lambda x: x.rlike(WORD))
    staged = with_replaced(
        docs,
        {
            "_words": _words(source),
            "_lines": lines,
            "n_symbols": F.regexp_count(source, F.lit(SYMBOLS)).cast("long"),
        },
    )
    def chars(xs: Column) -> Column:
        return total(F.transform(xs, lambda x: F.length(x)))

    staged = with_replaced(
        staged,
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.col("n_symbols"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "_all": chars(F.col("_lines")),
            "_good": F.filter("_lines", lambda x: line_passes(x)),
        },
    )
    staged = with_replaced(
        staged,
        {
            "clean_text": F.array_join("_good", "\n"),
            "lost_share": F.when(F.col("_all") > 0, 1 - chars(F.col("_good")) / F.col("_all")).otherwise(0.0),
            "base_failed": (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        },
    )
    judged = with_replaced(staged, {"kept": ~F.col("base_failed") & (F.col("lost_share") <= max_loss)})
    return judged.drop("_words", "_lines", "_all", "_good")
