"""Quality rules whose cutoffs are chosen so that few good documents are lost."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bankflow.llm.words import SPACE

#: Candidate cutoffs per signal, strictest first: a document above the chosen cutoff is rejected.
CUTOFFS: dict[str, Sequence[float]] = {
    "symbol_ratio": (0.02, 0.05, 0.1, 0.2, 0.5),
    "duplicate_line_ratio": (0.005, 0.01, 0.02, 0.05, 0.1, 0.2),
    "repeat_ratio": (0.02, 0.05, 0.1, 0.15),
    "long_word_ratio": (12.0, 15.0, 20.0, 40.0),
    "upper_ratio": (0.1, 0.2, 0.3, 0.5, 0.8),
    "short_text": (0.02, 0.04, 0.06, 0.08),
}


def text_counts(text: Column) -> dict[str, Column]:
    """The parts that :func:`with_counts` adds up, computed from one text."""
    text = F.coalesce(text, F.lit(""))
    return {
        "__words": F.filter(F.split(text, SPACE + "+"), lambda w: w != ""),
        "__lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_upper": F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long"),
    }


def repeated_words(words: Column, width: int = 5) -> Column:
    """Number of words inside windows of ``width`` words that occur at least twice in the array.

    Windows are compared by 64-bit hash.  Most texts repeat nothing; one distinct
    count shows that.  Otherwise the windows are sorted by hash, so that equal ones
    are neighbours, and each repeated window adds the words that the previous
    repeated window did not cover.
    """
    last = F.size(words) - F.lit(width)
    hashes = F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(width)]))

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(pairs: Column) -> Column:
            same = F.filter(
                F.transform(
                    pairs,
                    lambda p, j: F.when(
                        (F.get(pairs, j - 1)["h"] == p["h"]) | (F.get(pairs, j + 1)["h"] == p["h"]), p["i"]
                    ),
                ),
                lambda i: i.isNotNull(),
            )
            return F.array_sort(same)

        def total(at: Column) -> Column:
            gaps = F.transform(at, lambda i, j: F.least(F.lit(width), F.coalesce(F.get(at, j + 1) - i, F.lit(width))))
            return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, g: a + g)

        return let(let(ordered, starts), total)

    count = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))
    return F.when(last >= 1, count).otherwise(F.lit(0).cast("long"))


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def with_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by its counts: n_words, word_chars, n_symbols, n_upper, n_dup_lines, n_repeat_words.

    Null text counts as empty.  Duplicate lines are lines holding a word that equal
    an earlier line of the text.
    """
    counted = docs.withColumns(text_counts(F.col("text"))).drop("text")
    return counted.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("__words")),
    }).drop("__words", "__lines")


def base_failed(min_words: int = 10, max_repeat_percent: int = 20) -> Column:
    """True for texts that are too short or mostly repeat themselves."""
    return (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))


def signals() -> dict[str, Column]:
    """The rated signals from the counts; a higher value is worse.  All are 0 without words."""
    words = F.col("n_words")
    per_word = lambda c: F.coalesce(F.try_divide(c, words), F.lit(0.0)).cast("double")
    return {
        "symbol_ratio": per_word(F.col("n_symbols")),
        "duplicate_line_ratio": per_word(F.col("n_dup_lines")),
        "repeat_ratio": per_word(F.col("n_repeat_words")),
        "long_word_ratio": per_word(F.col("word_chars")),
        "upper_ratio": F.coalesce(F.try_divide(F.col("n_upper"), F.col("word_chars")), F.lit(0.0)),
        "short_text": per_word(F.lit(1.0)),
    }


def log_factorial(x: Column) -> Column:
    """log(x!) by Stirling's series, taken eight steps further on, where it is exact to ten digits."""
    z = x + F.lit(9.0)
    series = (z - 0.5) * F.log(z) - z + 0.9189385332046727 + 1 / (12 * z) - 1 / (360 * z * z * z) + 1 / (1260 * z * z * z * z * z)
    return series - sum((F.log(x + F.lit(float(i))) for i in range(2, 9)), F.log(x + F.lit(1.0)))


def binomial_at_most(k: Column, n: Column, p: float) -> Column:
    """Chance of at most ``k`` successes in ``n`` trials of chance ``p``.

    The terms follow from one another in logarithms, from k downwards, so large n does not
    underflow.  Terms over 12 standard deviations below the mean and k are too small to
    count, so their number grows only with the root of n.
    """
    log_term = log_factorial(n) - log_factorial(k) - log_factorial(n - k) + k * F.log(F.lit(p)) + (n - k) * F.log1p(F.lit(-p))
    odds = F.log(F.lit(p / (1 - p)))
    last = F.greatest(F.lit(0).cast("long"), F.floor(F.least(k, n * p) - 12 * F.sqrt(n * p) - 50).cast("long"))
    return F.aggregate(
        F.sequence(k, last, F.lit(-1).cast("long")),
        F.struct(log_term.alias("log_term"), F.lit(0.0).alias("total")),
        lambda s, i: F.struct(
            (s["log_term"] - odds + F.when(i > 0, F.log(i / (n - i + 1))).otherwise(F.lit(0.0))).alias("log_term"),
            (s["total"] + F.exp(s["log_term"])).alias("total"),
        ),
        lambda s: F.least(s["total"], F.lit(1.0)),
    )


def safe_cutoffs(
    good: DataFrame, stratum: str, max_loss: float = 0.02, error: float = 0.05,
    cutoffs: Mapping[str, Sequence[float]] = CUTOFFS,
) -> DataFrame:
    """The strictest proven cutoff of each signal in each stratum: stratum, signal, cutoff.

    ``good`` holds doc_id, the stratum and the signals of documents labelled good.
    A stratum may lose ``max_loss`` of its good documents, shared evenly by the
    signals.  A cutoff is proven if so few good documents as observed would be above
    it with a chance of at most ``error`` were its true loss larger than its share.
    That chance is divided by the number of all tests (strata, signals, cutoffs), so
    all chosen cutoffs hold together with confidence 1 - ``error``.  A stratum with
    too few labels gets no cutoff and loses nothing.
    """
    share = max_loss / len(cutoffs)
    lost = [F.count_if(F.col(s) > c).alias(f"{s} {i}") for s, cs in cutoffs.items() for i, c in enumerate(cs)]
    table = good.groupBy(stratum).agg(F.count(F.lit(1)).alias("n"), *lost)
    tests = F.explode(F.array(*[
        F.struct(F.lit(s).alias("signal"), F.lit(float(c)).alias("cutoff"), F.col(f"{s} {i}").alias("k"))
        for s, cs in cutoffs.items() for i, c in enumerate(cs)
    ]))
    n_tests = sum(len(cs) for cs in cutoffs.values())
    strata = F.count(F.lit(1)).over(Window.partitionBy(F.lit(0)))
    tested = table.select(stratum, "n", strata.alias("strata"), tests.alias("t")).select(stratum, "n", "strata", "t.*")
    # Above the expected loss no test can succeed, so its terms need no adding up.
    proven = F.when(F.col("k") <= F.col("n") * share, binomial_at_most(F.col("k"), F.col("n"), share) * F.col("strata") * n_tests <= error)
    return tested.filter(proven).groupBy(stratum, "signal").agg(F.min("cutoff").alias("cutoff"))


def judge(rated: DataFrame, cutoffs: DataFrame, stratum: str, names: Sequence[str] = tuple(CUTOFFS)) -> DataFrame:
    """Add ``rejected_by``: the signals above their stratum's cutoff, in the order of ``names``."""
    wide = cutoffs.groupBy(stratum).pivot("signal", list(names)).agg(F.min("cutoff"))
    wide = wide.select(stratum, *[F.col(s).alias(f"__max_{s}") for s in names])
    over = F.array_compact(F.array(*[F.when(F.col(s) > F.col(f"__max_{s}"), F.lit(s)) for s in names]))
    return rated.join(wide, stratum, "left").withColumn("rejected_by", over).drop(*[f"__max_{s}" for s in names])
