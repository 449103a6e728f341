"""Quality filter by weak supervision, in DataFrame expressions only.

Hard limits first drop texts that are very short or mostly repeat themselves. All others are judged by rules
that each vote for good or bad, or abstain. No rule is trusted in full: expectation-maximisation estimates, for good and for
bad documents, how often each rule gives each vote. A document is kept when the probability of being
good, given its votes, is at least one half.

The estimation needs only how often each combination of votes occurs, at most 3 to the number of
rules, counted over all documents. Long texts are handled in linear space: repeated word windows are found by
sorting their hashes within the document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigil.sources.store import run_folder, stored

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW = 5
ROUNDS = 100
WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Per rule: the measure, then where it votes bad and where it votes good; it abstains elsewhere.
RULES = {
    "symbols": ("n_symbols / word_chars", "x > 0.05", "x < 0.01"),
    "capitals": ("n_capitals / word_chars", "x > 0.3", "x < 0.1"),
    "repeats": ("n_repeat_words / n_words", "x > 0.1", "x < 0.02"),
    "lines": ("n_dup_lines / n_lines", "x > 0.2", "x = 0"),
    "variety": ("n_distinct_words / sqrt(n_words)", "x < 2.5", "x > 4"),
    "word_length": ("word_chars / n_words", "x < 2.5 or x > 12", "x between 3.5 and 9"),
    "marks": ("n_marks / n_words", "x > 0.5", "x < 0.1"),
}


def _repeated_windows() -> Column:
    """Places, in order, of the windows whose hash stands beside an equal one in the sorted ``_s``."""
    twice = F.expr("filter(_s, (s, k) -> s.h <=> get(_s, k - 1).h or s.h <=> get(_s, k + 1).h)")
    return F.array_sort(F.transform(twice, lambda s: s.i))


def measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text, one row per input row; a null text has no words."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    has_word = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    step = docs.select(F.col(id_col).alias("doc_id"), text.alias("_text"))
    step = step.withColumn("_words", F.filter(F.split("_text", WHITE_SPACE), lambda w: w != ""))
    step = step.withColumn("_lines", F.filter(F.split("_text", "\n"), has_word))
    step = step.select(
        "doc_id",
        F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("_text", F.lit(r"[^\p{L}\p{N}\s.,]")).cast("long").alias("n_marks"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct("_words")).cast("long").alias("n_distinct_words"),
        F.expr(
            f"if(size(_words) < {WINDOW}, array(), transform(sequence(0, greatest(size(_words) - {WINDOW}, 0)), "
            f"i -> xxhash64({', '.join(f'_words[i + {k}]' for k in range(WINDOW))})))"
        ).alias("_windows"),
    )
    step = step.withColumn("_s", F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.expr("array_sort(transform(_windows, (h, i) -> struct(h as h, i as i)))")))
    step = step.withColumn("_at", F.coalesce(_repeated_windows(), F.array().cast("array<int>"))).drop("_s", "_windows")
    covered = F.expr(f"aggregate(transform(_at, (p, k) -> least({WINDOW}, coalesce(get(_at, k + 1), p + {WINDOW}) - p)), 0L, (a, n) -> a + n)")
    return step.withColumn("n_repeat_words", covered).drop("_at")


def with_votes(measured: DataFrame) -> DataFrame:
    """One column ``vote_<rule>`` per rule: 1 good, -1 bad, 0 abstain (also where nothing can be measured)."""
    votes = []
    for name, (measure, bad, good) in RULES.items():
        above, below = measure.split(" / ")
        x = f"try_divide({above}, {below})"
        votes.append(F.expr(f"case when {bad.replace('x', x)} then -1 when {good.replace('x', x)} then 1 else 0 end").alias(f"vote_{name}"))
    return measured.select("*", *votes)


def estimate_rules(combinations: list[tuple[tuple[int, ...], int]], rounds: int = ROUNDS) -> tuple[float, list[dict[int, float]]]:
    """Weights from the number of documents per combination of votes, by expectation-maximisation.

    Returns the log-odds of a good document and, per rule, what each vote adds to them. The first
    guess is the majority of votes. One document of each kind is added to every count, so no
    vote is ever certain.
    """
    good = [0.5 if not sum(votes) else 0.95 if sum(votes) > 0 else 0.05 for votes, _ in combinations]
    rules = range(len(combinations[0][0])) if combinations else ()
    prior, adds = 0.0, []
    for _ in range(rounds):
        n_good = sum(p * n for p, (_, n) in zip(good, combinations, strict=True))
        n_bad = sum(n for _, n in combinations) - n_good
        prior = math.log((n_good + 1) / (n_bad + 1))
        adds = []
        for rule in rules:
            of_good, of_bad = dict.fromkeys((-1, 0, 1), 1.0), dict.fromkeys((-1, 0, 1), 1.0)
            for p, (votes, n) in zip(good, combinations, strict=True):
                of_good[votes[rule]] += p * n
                of_bad[votes[rule]] += (1 - p) * n
            adds.append({v: math.log(of_good[v] / (n_good + 3)) - math.log(of_bad[v] / (n_bad + 3)) for v in of_good})
        odds = [prior + sum(add[v] for add, v in zip(adds, votes, strict=True)) for votes, _ in combinations]
        good = [1 / (1 + math.exp(-max(-500.0, min(500.0, o)))) for o in odds]
    return prior, adds


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its counts, ``base_failed``, ``quality`` (probability) and ``kept``.

    ``base_failed`` marks fewer than ``MIN_WORDS`` words or more than ``MAX_REPEAT_PERCENT`` percent of words
    in repeated windows; such documents are never kept and do not take part in the estimation. Null
    and empty texts have zero counts and fail. An empty table gives an empty result.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    voted = with_votes(measures(docs, id_col, text_col)).withColumn("base_failed", failed)
    voted = stored(voted, run_folder(docs.sparkSession, "quality_rules"))
    columns = [f"vote_{name}" for name in RULES]
    counted = voted.where(~F.col("base_failed")).groupBy(*columns).count().collect()
    prior, adds = estimate_rules([(tuple(row[c] for c in columns), row["count"]) for row in counted])
    odds = F.lit(prior)
    for column, add in zip(columns, adds, strict=False):
        odds = odds + F.when(F.col(column) == 1, add[1]).when(F.col(column) == -1, add[-1]).otherwise(add[0])
    judged = voted.withColumn("quality", 1 / (1 + F.exp(-odds)))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
