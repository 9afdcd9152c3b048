"""Quality rules whose cutoffs are chosen so that few good documents are lost.

Each document gets a few plain measures (symbols, repeated lines, repeated word triples, capitals). All rules share
one scale of strictness: at step 1 only extreme values are rejected, at the last step mild ones too. A document has
one number, the first step at which some rule rejects it. For every stratum (language) the labelled good documents
tell how many of them each step would reject; the strictest step is taken for which the exact binomial test still
shows a false-rejection rate below `max_loss`. Steps are tested in order from lenient to strict and testing stops at
the first failure, which needs no correction inside a stratum; the error level is divided by the number of strata.
A stratum with too few labels to prove anything keeps all its documents.

Everything is DataFrame functions: measures are computed per row, and only counts are shuffled.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from outletlens.llm.common import ASCII_BREAKS, stage

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

#: Rule: (measure, value rejected at the first step, value rejected at the last step).
RULES = (
    ("symbol_rate", 1.0, 0.1),         # symbols per word
    ("duplicate_line_rate", 0.9, 0.2),  # lines equal to an earlier one, per line with a word
    ("repeat_rate", 0.5, 0.1),         # words inside repeated word triples
    ("capital_rate", 0.9, 0.2),        # A-Z per character of words
)


@dataclass(frozen=True)
class RiskLimits:
    """`max_loss`: share of good documents a stratum may lose; `error`: chance that any stratum breaks this."""

    max_loss: float = 0.02
    error: float = 0.1
    steps: int = 20
    strata: tuple[str, ...] = ("de", "en", "es", "fr")  # other languages form one more stratum


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text. A null text counts as empty; other columns, whatever their names, stay."""
    clean = F.coalesce(F.col(text), F.lit(""))
    m = docs.withColumns({
        "_parts": F.split(clean, f"[ {ASCII_BREAKS}]"),  # one more than there are white-space characters
        "_lines": F.filter(F.split(clean, "\n"), lambda line: F.btrim(line, F.lit(" " + ASCII_BREAKS)) != ""),
        "_marks": F.regexp_replace(clean, f"[^{SYMBOLS}A-Z]+", ""),
        "_n_chars": F.length(clean),
    })
    m = m.withColumns({
        "_words": F.filter("_parts", lambda w: w != ""),
        "word_chars": (F.col("_n_chars") - F.size("_parts") + 1).cast("long"),
        "n_symbols": F.length(F.translate("_marks", CAPITALS, "")).cast("long"),
        "_capitals": F.length(F.translate("_marks", SYMBOLS, "")),
        "_n_lines": F.size("_lines"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
    }).drop("_parts", "_lines", "_marks", "_n_chars")
    # The last two words start no triple; their hashes, of fewer words, match none.
    m = m.withColumns({
        "n_words": F.size("_words").cast("long"),
        "_triples": F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
    }).drop("_words")
    # Only texts that repeat a triple need the positions of its occurrences: sorted by hash, equal ones are neighbours.
    m = m.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_triples")) < F.size("_triples"),
        F.sort_array(F.transform("_triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    twice = F.filter("_sorted", lambda g, k: F.coalesce(g["h"] == F.get("_sorted", k + 1)["h"], F.lit(False))
                     | F.coalesce((k > 0) & (g["h"] == F.get("_sorted", k - 1)["h"]), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda g: F.array(g["i"], g["i"] + 1, g["i"] + 2))))
    m = m.withColumn("n_repeat_words", F.coalesce(F.when(F.col("_sorted").isNotNull(), F.size(covered)),
                                                  F.lit(0)).cast("long"))
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0))
    return m.withColumns({
        "symbol_rate": per("n_symbols", "n_words"),
        "duplicate_line_rate": per("n_dup_lines", "_n_lines"),
        "repeat_rate": per("n_repeat_words", "n_words"),
        "capital_rate": per("_capitals", "word_chars"),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    }).drop("_triples", "_sorted", "_capitals", "_n_lines")


def rejecting_step(limits: RiskLimits) -> Column:
    """The first step of strictness at which some rule rejects the document; null if none does."""
    steps = []
    for name, lenient, strict in RULES:
        scale = (limits.steps - 1) / math.log(strict / lenient)
        step = 1 + F.ceil(F.log(F.col(name) / lenient) * scale)
        steps.append(F.when(F.col(name) > strict, F.greatest(F.lit(1), step)).cast("int"))
    return F.least(*steps)


def stratum(limits: RiskLimits, lang: str = "lang") -> Column:
    return F.when(F.col(lang).isin(*limits.strata), F.col(lang)).otherwise("other")


def _ln_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series for n + 10, less the ten factors put in."""
    x = n + 11.0
    series = ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * x) - 1 / (360 * x * x * x) + 1 / (1260 * x * x * x * x * x))
    for i in range(1, 11):
        series = series - F.log(n + float(i))
    return series


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(at most k of n) at rate p, for k below n * p; 1 elsewhere, where it could prove nothing.

    The terms fall off from k downwards; those beyond ten standard deviations are below double precision.
    """
    log_top = (_ln_factorial(n) - _ln_factorial(k) - _ln_factorial(n - k)
               + k * math.log(p) + (n - k) * math.log1p(-p))
    lowest = F.greatest(F.lit(0), k - F.ceil(10 * F.sqrt(n * p)) - 50).cast("long")
    terms = F.aggregate(
        F.sequence(k.cast("long"), lowest), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("total")),
        lambda acc, j: F.struct((acc["term"] * j * (1 - p) / ((n - j + 1) * p)).alias("term"),
                                (acc["total"] + acc["term"]).alias("total")),
        lambda acc: acc["total"])
    return F.when(k < n * p, F.exp(log_top) * terms).otherwise(1.0)


def choose_cutoffs(measured: DataFrame, labels: DataFrame, limits: RiskLimits) -> DataFrame:
    """(stratum, max_step): the strictest step of each stratum that the labelled good documents allow.

    `measured` has doc_id, stratum, step and base_failed; `labels` has doc_id and quality (1: good). Strata without
    a provable step are absent. At most one row per stratum.
    """
    good = labels.where("quality = 1").select("doc_id").distinct()
    counts = (measured.where("not base_failed").join(good, "doc_id")
              .groupBy("stratum", F.coalesce("step", F.lit(limits.steps + 1)).alias("step")).count())
    grid = (counts.groupBy("stratum").agg(F.sum("count").alias("n"), F.collect_list(F.struct("step", "count")).alias("c"))
            .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(limits.steps))))
            .withColumn("k", F.aggregate("c", F.lit(0).cast("long"), lambda acc, x: acc + F.when(
                x["step"] <= F.col("step"), x["count"]).otherwise(0))))
    error = limits.error / (len(limits.strata) + 1)
    tested = grid.withColumn("fails", (binomial_tail(F.col("k").cast("double"), F.col("n").cast("double"),
                                                     limits.max_loss) > error).cast("int"))
    upto = Window.partitionBy("stratum").orderBy("step")
    return (tested.withColumn("failed", F.max("fails").over(upto)).where("failed = 0")
            .groupBy("stratum").agg(F.max("step").alias("max_step")))


def judge(docs: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add `kept`. The cutoffs have one row per stratum of a fixed list, so they are always small enough to send."""
    return (docs.join(F.broadcast(cutoffs), "stratum", "left")
            .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(F.col("step") <= F.col("max_step"), F.lit(False))))


def rated(rows: DataFrame, limits: RiskLimits) -> DataFrame:
    """Add measures, stratum and rejecting step to rows with `lang` and `text`."""
    return measure(rows).withColumn("step", rejecting_step(limits)).withColumn("stratum", stratum(limits))


def quality_measures(docs: DataFrame, limits: RiskLimits) -> DataFrame:
    """doc_id and measures of every document, written once; the texts stay where they are."""
    return stage(rated(docs.select("doc_id", "lang", "text"), limits).drop("text", "lang"), "quality_measures")


def quality_verdicts(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """doc_id, measures, base_failed and kept of every document.

    Null or empty texts have no words and fail the base rule. Repeated rows are judged each; a null doc_id has no label.
    """
    rows = quality_measures(docs, limits)
    return judge(rows, choose_cutoffs(rows, labels, limits))


def keep_good(docs: DataFrame, labels: DataFrame, limits: RiskLimits = RiskLimits()) -> DataFrame:
    """The rows of `docs` that pass, with their columns unchanged.

    Only measures travel to choose the cutoffs; the texts are then judged where they are read.
    """
    cutoffs = choose_cutoffs(quality_measures(docs, limits), labels, limits)
    # A filter on computed columns would be moved below them and compute each several times over; one that also
    # names a row number stays where it is.
    whole = rated(docs.select(F.struct(*docs.columns).alias("row"), "lang", "text"), limits)
    whole = whole.select("row", "stratum", "step", "base_failed", F.monotonically_increasing_id().alias("at"))
    return judge(whole, cutoffs).where("kept and at >= 0").select("row.*")
