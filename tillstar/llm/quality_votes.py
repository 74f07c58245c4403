"""Document quality by weak supervision: rules vote or abstain, EM weighs the votes.

Each rule looks at one measure of a text and votes "good", "bad" or not at all.
No rule decides alone.  Expectation-maximisation over the counts of all vote
patterns estimates how often each rule is right about good and about bad texts,
and the posterior probability of being good decides what is kept.

A fixed floor comes first: texts under 20 words, and texts of which over 30% of
the words lie in eight-word passages found twice or more, always fail.

Defined cases: a NULL or blank text has no words and fails the floor; repeated
rows are judged alike; an empty table stays empty.  Only the text is read; an
existing column named as ``into`` is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstar.llm.texts import count_chars, without_spaces, words

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


@dataclass(frozen=True)
class Rule:
    """Votes good while ``part`` is at most ``good`` times ``of``, bad from ``bad`` times on."""
    name: str
    part: str
    of: str
    good: float
    bad: float


RULES = (
    Rule("symbols", "n_symbols", "n_words", 0.1, 0.4),
    Rule("shouting", "n_shouts", "n_words", 0.1, 0.4),
    Rule("repeated_words", "n_repeat_words", "n_words", 0.05, 0.25),
    Rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.3),
    Rule("long_words", "word_chars", "n_words", 10, 14),
    Rule("unended_sentences", "n_words", "n_stops", 60, 200),
)


def _repeated_words(runs: Column) -> Column:
    """How many words the given windows (hash, start) cover that occur at least twice; they are sorted."""
    starts = F.sort_array(F.transform(runs, lambda run: run["at"]))
    step = F.aggregate(
        starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda seen, at: F.struct((seen["n"] + at + WINDOW - F.greatest(seen["end"], at)).alias("n"),
                                  (at + WINDOW).alias("end")))
    return step["n"].cast("long")


def measure(documents: DataFrame, text: str = "text", into: str = "quality") -> DataFrame:
    """Add a struct of counts over the whole text: words, symbols, repeated lines and passages."""
    own = [c for c in documents.columns if c.lower() != into.lower()]
    body = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(without_spaces(line)) > 0)
    out = documents.select(*[f"`{c}`" for c in own], words(body).alias("__words"), lines.alias("__lines"))
    out = out.withColumn("__hashes", F.transform("__words", lambda word: F.xxhash64(word)))
    out = out.withColumn("__n", F.greatest(F.size("__hashes") - (WINDOW - 1), F.lit(0)))
    windows = F.transform(
        F.arrays_zip(*[F.slice("__hashes", k + 1, F.col("__n")).alias(f"h{k}") for k in range(WINDOW)]),
        lambda run, at: F.struct(F.xxhash64(run).alias("hash"), at.alias("at")))
    out = out.withColumn("__runs", F.sort_array(windows))
    # Equal hashes are neighbours now.
    twice = F.filter("__runs", lambda run, k: (
        run["hash"].eqNullSafe(F.try_element_at("__runs", k + 2)["hash"])
        | ((k > 0) & run["hash"].eqNullSafe(F.try_element_at("__runs", F.greatest(k, F.lit(1)))["hash"]))))
    return out.withColumn("__twice", twice).select(*[f"`{c}`" for c in own], F.struct(
        F.size("__words").cast("long").alias("n_words"),
        F.length(without_spaces(body)).cast("long").alias("word_chars"),
        count_chars(body, SYMBOLS).cast("long").alias("n_symbols"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("__twice")).alias("n_repeat_words"),
        F.size("__lines").cast("long").alias("n_lines"),
        count_chars(body, "!").cast("long").alias("n_shouts"),
        count_chars(body, ".?!").cast("long").alias("n_stops"),
    ).alias(into))


def below_floor(quality: Column) -> Column:
    return ((quality["n_words"] < MIN_WORDS)
            | (100 * quality["n_repeat_words"] > MAX_REPEATED_PERCENT * quality["n_words"]))


def vote(rule: Rule, quality: Column) -> Column:
    """1 for good, -1 for bad, 0 for no vote."""
    return (F.when(quality[rule.part] <= rule.good * quality[rule.of], 1)
            .when(quality[rule.part] >= rule.bad * quality[rule.of], -1).otherwise(0))


def estimate(patterns: list[tuple[tuple[int, ...], int]], rounds: int = 50) -> tuple[float, list[dict[int, float]]]:
    """Accuracies by expectation-maximisation over vote patterns and how often each occurs.

    Returns the log odds of "good" before any vote, and for each rule what its
    vote adds.  The first guess takes any "bad" vote for right.
    """
    if not patterns:
        return 0.0, []
    rules = range(len(patterns[0][0]))
    good = [0.1 if -1 in votes else 0.9 for votes, _ in patterns]
    prior, weights = 0.0, [{1: 0.0, 0: 0.0, -1: 0.0} for _ in rules]
    for _ in range(rounds):
        total = sum(n for _, n in patterns)
        share = (sum(g * n for g, (_, n) in zip(good, patterns)) + 1) / (total + 2)
        prior = log(share / (1 - share))
        for k in rules:
            rates = []  # of the texts on which the rule votes, the share it calls good: if good, if bad
            for belief in (good, [1 - g for g in good]):
                voted = sum(b * n for b, (v, n) in zip(belief, patterns) if v[k])
                said = sum(b * n for b, (v, n) in zip(belief, patterns) if v[k] == 1)
                rates.append((said + 1) / (voted + 2))
            if rates[0] >= rates[1]:
                weights[k] = {1: log(rates[0] / rates[1]), 0: 0.0, -1: log((1 - rates[0]) / (1 - rates[1]))}
            else:  # a rule is never taken to mean the opposite of what it says
                weights[k] = {1: 0.0, 0: 0.0, -1: 0.0}
        odds = [prior + sum(w[v] for w, v in zip(weights, votes)) for votes, _ in patterns]
        good = [1 / (1 + 2.718281828459045 ** -max(-50.0, min(50.0, o))) for o in odds]
    return prior, weights


def judge(measured: DataFrame, into: str = "quality", least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``posterior`` and ``kept`` to the struct that :func:`measure` made.

    Scans ``measured`` once to count vote patterns (at most three to the power
    of the number of rules), so pass a stored table.
    """
    quality = F.col(into)
    votes = [vote(rule, quality).alias(rule.name) for rule in RULES]
    counted = measured.filter(~below_floor(quality)).select(*votes).groupBy(*[r.name for r in RULES]).count()
    prior, weights = estimate([(tuple(row[:-1]), row[-1]) for row in sorted(counted.collect())])
    odds = reduce(lambda total, part: total + part, [
        F.when(vote(rule, quality) == 1, weight[1]).when(vote(rule, quality) == -1, weight[-1]).otherwise(0.0)
        for rule, weight in zip(RULES, weights)], F.lit(prior))
    posterior = F.when(below_floor(quality), 0.0).otherwise(1 / (1 + F.exp(-odds)))
    return measured.withColumn(into, quality.withField("base_failed", below_floor(quality))
                               .withField("posterior", posterior)
                               .withField("kept", ~below_floor(quality) & (posterior >= least)))
