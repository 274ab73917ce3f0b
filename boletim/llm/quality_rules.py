"""Rejection rules whose cutoffs come with a guarantee.

Each document gets a handful of plain measures (symbols per word, repeated
lines, ...).  A rule rejects documents above a cutoff of one measure.  Which
cutoff is safe is decided per stratum on labelled documents: a cutoff is used
only if an exact binomial test shows that it rejects at most the allowed share
of good documents, at a confidence that holds for all strata at once.

Everything here is a DataFrame expression: no Python runs on the executors.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boletim.llm.storage import Intermediates

#: The white space that separates words: space and the control characters tab to carriage return.
BLANKS = " \t\n\x0b\x0c\r"
BLANK_RUN = "[\\x20\\x09-\\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

#: Per measure, the cutoffs that are tried, from the mildest to the strictest.
CUTOFFS = {
    "symbols_per_word": (2.0, 1.0, 0.5, 0.25),
    "exclamations_per_word": (1.0, 0.5, 0.25),
    "duplicate_line_share": (0.8, 0.6, 0.4, 0.3),
    "repeated_word_share": (0.4, 0.3, 0.2),
    "mean_word_length": (40.0, 20.0, 15.0),
}
#: Positions of words take the low bits of a packed window, its hash the others.
POSITION_BITS = 28


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once instead of once for each use."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Number of words that lie in a three-word window found twice or more.

    Windows are packed with their position into one integer and sorted, which
    brings equal ones together.  Only those whose hash occurs twice are then
    compared as words, so a clash of hashes cannot count.
    """
    mask = (1 << POSITION_BITS) - 1

    def packed(w: Column) -> Column:
        window = lambda i: F.shiftleft(F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)), POSITION_BITS)
        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: window(i).bitwiseOR(i.cast("long"))))

    def twins(same):
        """Keep the entries of a sorted array that equal a neighbour."""
        return lambda s: F.filter(s, lambda x, i: F.coalesce(same(x, F.get(s, i - 1)), F.lit(False)) | F.coalesce(same(x, F.get(s, i + 1)), F.lit(False)))

    def exact(w: Column, candidates: Column) -> Column:
        as_words = lambda x: _let(
            x.bitwiseAND(F.lit(mask)).cast("int"),
            lambda p: F.struct(F.get(w, p).alias("a"), F.get(w, p + 1).alias("b"), F.get(w, p + 2).alias("c"), p.alias("p")),
        )
        found = _let(F.sort_array(F.transform(candidates, as_words)), twins(lambda x, y: (x.a == y.a) & (x.b == y.b) & (x.c == y.c)))
        covered = F.flatten(F.transform(found, lambda x: F.array(x.p, x.p + 1, x.p + 2)))
        return F.size(F.array_distinct(covered))

    near = lambda w: _let(packed(w), twins(lambda x, y: F.shiftright(x, POSITION_BITS) == F.shiftright(y, POSITION_BITS)))
    count = _let(words, lambda w: _let(near(w), lambda c: F.when(F.size(c) == 0, 0).otherwise(exact(w, c))))
    return F.when(F.size(words) < 4, 0).otherwise(count)


def measures(documents: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts of every whole text: doc_id, stratum, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words.

    A NULL text counts as an empty one; a NULL stratum as the stratum ''.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANK_RUN))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    marks = F.regexp_replace(text, f"[^{SYMBOLS}!]+", "")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
        _let(marks, lambda m: F.struct(F.length(m).alias("all"), F.length(F.translate(m, "!", "")).alias("symbols"))).alias("marks"),
        _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))).alias("lines"),
        _let(words, lambda w: F.struct(F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"), _repeated_words(w).alias("repeated"))).alias("words"),
    )
    return counted.select(
        "doc_id",
        "stratum",
        F.col("words.n").cast("long").alias("n_words"),
        F.col("words.chars").cast("long").alias("word_chars"),
        F.col("marks.symbols").cast("long").alias("n_symbols"),
        (F.col("marks.all") - F.col("marks.symbols")).cast("long").alias("n_exclamations"),
        F.col("lines.n").cast("long").alias("n_lines"),
        (F.col("lines.n") - F.col("lines.distinct")).cast("long").alias("n_dup_lines"),
        F.col("words.repeated").cast("long").alias("n_repeat_words"),
    )


def _rates() -> dict[str, Column]:
    per = lambda count, total: F.coalesce(F.try_divide(F.col(count).cast("double"), F.col(total).cast("double")), F.lit(0.0))
    return {
        "symbols_per_word": per("n_symbols", "n_words"),
        "exclamations_per_word": per("n_exclamations", "n_words"),
        "duplicate_line_share": per("n_dup_lines", "n_lines"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "mean_word_length": per("word_chars", "n_words"),
    }


def _log_factorial(n: Column) -> Column:
    """ln n!, from the factorial itself up to 20 and Stirling's series (error under 1e-15) above."""
    n = n.cast("double")
    series = n * F.log(n) - n + 0.5 * F.log(2 * math.pi * n) + 1 / (12 * n) - 1 / (360 * F.pow(n, F.lit(3))) + 1 / (1260 * F.pow(n, F.lit(5)))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20.0)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(trials: Column, hits: Column, rate: float, exact_terms: int = 4096) -> Column:
    """P(X <= hits) for X binomial with ``trials`` and ``rate``; 1 where hits >= trials * rate.

    The terms are summed from the largest down.  Where there are more than
    ``exact_terms`` of them, the rest is replaced by a geometric series that
    is never smaller, so the result never claims too much.
    """
    n, k = trials.cast("double"), hits.cast("double")
    top = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k) + k * math.log(rate) + (n - k) * math.log1p(-rate))
    ratio = lambda j: j * (1 - rate) / ((n - j + 1) * rate)
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))

    def add(state: Column, i: Column) -> Column:
        term = state.term * ratio(k - i)
        return F.struct(term.alias("term"), (state.total + term).alias("total"))

    terms = F.least(k, F.lit(float(exact_terms))).cast("int")
    steps = F.when(terms > 0, F.sequence(F.lit(0), terms - 1)).otherwise(F.array().cast("array<int>"))
    summed = F.aggregate(steps, start, add)
    rest = F.when(k > exact_terms, summed.term * ratio(k - exact_terms) / (1 - ratio(k - exact_terms))).otherwise(0.0)
    return F.when(k >= n * rate, 1.0).otherwise(F.least(F.lit(1.0), top * (summed.total + rest)))


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """Per stratum, the strictest safe cutoff of each measure (NULL: none is safe).

    ``labelled`` holds the measures of good documents.  With probability
    ``1 - error`` no stratum loses more than ``max_false_rejection`` of its
    good documents to all rules together.  Cutoffs are tested in two ways, each
    with half of the error: all rules together, level by level, which needs few
    labels; and each rule alone against an equal part of the share, which
    spares the others where one rule would reject good documents.  Tests go from the
    mildest cutoff to the strictest and stop at the first failure, so that a
    sequence needs no correction for its length.  The stricter outcome counts.
    """
    rates = _rates()
    levels = range(max(map(len, CUTOFFS.values())))
    over = [F.count_if(rates[name] > cut).alias(f"{name}:{i}") for name, cuts in CUTOFFS.items() for i, cut in enumerate(cuts)]
    any_over = [F.count_if(reduce(Column.__or__, [rates[name] > cuts[min(i, len(cuts) - 1)] for name, cuts in CUTOFFS.items()])).alias(f"all:{i}") for i in levels]
    counts = labelled.groupBy("stratum").agg(F.count("*").alias("good"), *over, *any_over)
    strata = counts.agg(F.count("*").alias("strata"))
    tested = counts.crossJoin(F.broadcast(strata))  # one row: the number of strata

    def passed(name: str, tests: int, share: float, sequences: int) -> Column:
        """Number of tests passed before the first failure."""
        limit = F.lit(error / 2 / sequences) / F.col("strata")
        failed = [binomial_tail(F.col("good"), F.col(f"`{name}:{i}`"), share) > limit for i in range(tests)]
        return F.coalesce(*[F.when(f, i) for i, f in enumerate(failed)], F.lit(tests))

    alone = [passed(name, len(cuts), max_false_rejection / len(CUTOFFS), len(CUTOFFS)).alias(name) for name, cuts in CUTOFFS.items()]
    reached = tested.select("stratum", passed("all", len(levels), max_false_rejection, 1).alias("together"), *alone)
    together = {name: F.least("together", F.lit(len(cuts))) for name, cuts in CUTOFFS.items()}
    stricter = reduce(Column.__add__, together.values()) >= reduce(Column.__add__, map(F.col, CUTOFFS))
    cutoff = lambda name: F.get(F.array(*map(F.lit, CUTOFFS[name])), F.when(F.col("stricter"), together[name]).otherwise(F.col(name)) - 1)
    return reached.withColumn("stricter", stricter).select("stratum", *[cutoff(name).alias(name) for name in CUTOFFS])


def apply_quality_rules(documents: DataFrame, labels: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """Judge every document: its counts, ``base_failed`` and ``kept``.

    ``documents`` needs doc_id, text and the stratum column, ``labels`` doc_id
    and quality (1: good).  The base rules reject texts of under 50 words and
    those with over half of their words in repeated three-word windows; the
    certified cutoffs then judge the rest.  Rows of labels that are repeated,
    NULL or without a document have no effect beyond their document; without
    labels only the base rules act.  Repeated documents are judged alike.
    """
    store = Intermediates(documents.sparkSession, "quality-rules")
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    measured = store.write(measures(documents, stratum).withColumn("base_failed", base_failed))
    good = labels.where("quality = 1").select("doc_id").distinct()
    cutoffs = certified_cutoffs(measured.where("NOT base_failed").join(good, "doc_id", "left_semi"), max_false_rejection, error)
    limits = cutoffs.select("stratum", *[F.col(name).alias(f"max_{name}") for name in CUTOFFS])
    rates = _rates()
    broken = reduce(Column.__or__, [F.coalesce(rates[name] > F.col(f"max_{name}"), F.lit(False)) for name in CUTOFFS])
    return measured.join(limits, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~broken).alias("kept")
    )
