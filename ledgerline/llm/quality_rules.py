"""Quality rules whose cutoffs are chosen with a proven limit on false rejections.

Every text gets a few counts and, from them, one value for each rule; a rule rejects
texts whose value is above its cutoff. Cutoffs are not guessed: texts that people
labelled as good are held out to test them. ``STEPS`` is a fixed list of cutoffs, and each
step adds one to those before it, so that the rules together grow stricter. With k of n good
texts rejected by all cutoffs up to a step, the step passes if so few would come with a
probability of at most ``alpha``, divided by the number of strata, even if ``limit`` of all good
texts were rejected (the exact lower tail of the binomial distribution). The first step that
fails ends the list. As the order is fixed, the tests of a stratum need no further division of
``alpha``: with confidence 1 - alpha, the rules together reject at most ``limit`` of the good
texts of each stratum.

Strata are bands of length. With the default limits, one needs 203 labelled good texts before
any rule works there; with fewer, no such limit can be proven and the rules reject nothing.

All steps are DataFrame expressions. Words are runs of characters other than the six ASCII
white-space characters. A null text counts as empty; it has no words and fails the base rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.sources.tables import checkpoint_dir, read_table

BLANKS = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Candidate cutoffs of each rule, strictest first.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.2, 0.4),
    "dup_line_share": (0.05, 0.1, 0.2, 0.3, 0.5),
    "repeat_share": (0.05, 0.1, 0.2, 0.3, 0.4),
    "mean_word_chars": (8.0, 10.0, 12.0, 15.0, 20.0),
}
#: Cutoffs in the order of their tests, each rule's loosest first. Good lists, forms and verse repeat
#: themselves, so the rules on repetition come last, in turns, and cannot hold up the others.
STEPS = [
    (rule, CUTOFFS[rule][-1 - level])
    for rules in (["symbol_share"], ["mean_word_chars"], ["repeat_share", "dup_line_share"])
    for level in range(5)
    for rule in rules
]
#: Lower ends of the strata, in words.
STRATA = (0, 200, 1000)


def text_counts(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): the counts the rules work on."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    counted = docs.select("doc_id", text.alias("text")).select(
        "doc_id",
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0).alias("lines"),
        F.filter(F.split("text", "[ \\t-\\r]+"), lambda word: word != "").alias("words"),
    )
    sized = counted.select(
        "doc_id", "word_chars", "n_symbols", "words", F.size("words").cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
    )
    # Windows of three words with their places; after sorting, equal ones are neighbours.
    windows = sized.withColumn("windows", F.expr("""
        sort_array(transform(if(n_words < 3, array(), sequence(0, int(n_words) - 3)),
                             i -> struct(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)) AS h, i AS i)))""")).drop("words")
    again = windows.withColumn("places", F.expr("""
        sort_array(transform(filter(transform(windows, (w, j) -> struct(w.i AS i, j AS j)),
                                    p -> coalesce(get(windows, p.j).h = get(windows, p.j - 1).h, false)
                                      OR coalesce(get(windows, p.j).h = get(windows, p.j + 1).h, false)),
                             p -> p.i))""")).drop("windows")
    return again.withColumn("n_repeat_words", F.expr("""
        aggregate(transform(places, (p, k) -> least(3, coalesce(get(places, k + 1) - p, 3))), 0L, (a, x) -> a + x)""")).drop("places")


def _value(rule: str) -> Column:
    """A rule's value; null, which no cutoff rejects, where there is nothing to measure."""
    top, below = {
        "symbol_share": ("n_symbols", "word_chars"), "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_share": ("n_repeat_words", "n_words"), "mean_word_chars": ("word_chars", "n_words"),
    }[rule]
    return F.when(F.col(below) > 0, F.col(top) / F.col(below))


def _lower_tail(k: str, n: str, p: float) -> Column:
    """P(X <= k) of a binomial variable, for k below its mean; 1 otherwise.

    Terms are added up by their logarithms, each from the one before.
    """
    return F.expr(f"""
        CASE WHEN {k} >= {p} * {n} THEN 1D ELSE aggregate(
            if({k} = 0, array(), sequence(1L, {k})),
            struct({n} * ln(1 - {p}D) AS term, exp({n} * ln(1 - {p}D)) AS total),
            (s, i) -> struct(s.term + ln(({n} - i + 1) / i * {p / (1 - p)}D) AS term,
                             s.total + exp(s.term + ln(({n} - i + 1) / i * {p / (1 - p)}D)) AS total),
            s -> s.total) END""")


def safe_steps(good: DataFrame, limit: float, alpha: float) -> DataFrame:
    """Per ``stratum``: how many steps are safe; none is without a row. ``good`` has the ``step`` that rejects each good text."""
    tested = good.groupBy("stratum").agg(
        F.count("*").alias("n"), F.array(*(F.count_if(F.col("step") <= i) for i in range(len(STEPS)))).alias("rejected")
    ).select("stratum", "n", F.explode("rejected").alias("k"))
    # k never falls from step to step, so no step passes after one that failed.
    return tested.where(_lower_tail("k", "n", limit) <= alpha / len(STRATA)).groupBy("stratum").agg(F.count("*").alias("safe"))


def apply_quality_rules(docs: DataFrame, labels: DataFrame, limit: float = 0.02, alpha: float = 0.05) -> DataFrame:
    """Per row of ``docs``: its counts, ``base_failed`` and ``kept``. ``labels`` has ``doc_id`` and ``quality`` (1 is good)."""
    checkpoint_dir(docs.sparkSession)
    stratum = sum((F.when(F.col("n_words") >= low, 1).otherwise(0) for low in STRATA), F.lit(0))
    valued = text_counts(docs).select(
        "*", stratum.alias("stratum"), *(_value(rule).alias(rule) for rule in CUTOFFS),
        ((F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))).alias("base_failed"),
    ).checkpoint().withColumn("step", F.least(F.lit(len(STEPS)), *(F.when(F.col(rule) > cutoff, i) for i, (rule, cutoff) in enumerate(STEPS))))
    good = valued.where("NOT base_failed").join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id", "left_semi")
    safe = F.broadcast(safe_steps(good, limit, alpha))  # a row for each stratum
    return valued.join(safe, "stratum", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.col("step") >= F.coalesce("safe", F.lit(0)))).alias("kept"),
    )


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdict on every document, at most 2 % of good ones rejected by the learned cutoffs."""
    return apply_quality_rules(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
