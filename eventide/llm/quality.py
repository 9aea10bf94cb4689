"""Document quality from a sparse set of rules, learnt from labelled documents.

Shallow trees are grown on simple statistics of the text. Every path from a root to a node is
a rule: a conjunction of thresholds. Logistic regression with a lasso penalty weighs the rules
and drops most of them. What remains is compiled into one Spark column expression, so scoring
is plain arithmetic inside the scan, and each decision can be read off the rules.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import table_path

SAMPLE_ROWS = 10_000
FOLDS = 5
THRESHOLD = 0.3
TREES, DEPTH, CUTS = 40, 3, 24
LEAST_ROWS = 20
PENALTY = 0.002
STEPS = 400


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a whole text, by name. Null and empty texts have 0 in all of them."""
    text = F.coalesce(text, F.lit(""))
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    n_words, n_chars = F.greatest(F.size(words), F.lit(1)), F.greatest(F.length(text), F.lit(1))
    share = lambda pattern, of: F.regexp_count(text, F.lit(pattern)) / of
    return {
        "log_words": F.log1p(F.size(words).cast("double")),
        "distinct_words": F.size(F.array_distinct(words)) / n_words,
        "word_length": F.length(F.regexp_replace(text, r"\s+", "")) / n_words,
        "capitals": share(r"\p{Lu}", n_chars),
        "digits": share(r"\p{N}", n_chars),
        "signs": share(r"[^\p{L}\p{N}\s.,]", n_chars),
        "sentence_ends": share(r"[.!?](\s|$)", n_words),
        "lines": share(r"\n", n_words),
    }


class Condition(NamedTuple):
    """``statistic > limit`` if ``above``, else ``statistic <= limit``."""
    statistic: int
    limit: float
    above: bool


Rule = tuple[Condition, ...]


class RuleModel(NamedTuple):
    """Score = 1 / (1 + exp(-(bias + the weights of the rules that hold)))."""
    statistics: tuple[str, ...]
    bias: float
    rules: tuple[tuple[Rule, float], ...]

    def score(self, text: Column) -> Column:
        """The score of a text, as a column expression over its statistics."""
        known = text_statistics(text)
        values = F.struct(*[known[name].alias(name) for name in self.statistics])
        return F.element_at(F.transform(F.array(values), self._score_of), 1)

    def _score_of(self, values: Column) -> Column:
        def holds(condition: Condition) -> Column:
            value = values[self.statistics[condition.statistic]]
            return value > condition.limit if condition.above else value <= condition.limit

        total = F.lit(self.bias)
        for rule, weight in self.rules:
            test = holds(rule[0])
            for condition in rule[1:]:
                test = test & holds(condition)
            total = total + F.when(test, F.lit(weight)).otherwise(F.lit(0.0))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


def tree_rules(values: np.ndarray, target: np.ndarray, random: np.random.Generator) -> list[Rule]:
    """The paths to all nodes of one tree, grown on a random half of the rows and statistics.

    Each node takes the split with the lowest squared error among evenly spaced quantiles.
    """
    rules: list[Rule] = []
    used = random.choice(values.shape[1], max(2, values.shape[1] // 2), replace=False)

    def grow(rows: np.ndarray, path: Rule) -> None:
        if path:
            rules.append(path)
        if len(path) == DEPTH or len(rows) < 2 * LEAST_ROWS or np.ptp(target[rows]) == 0:
            return
        best = (0.0, None)
        for statistic in used.tolist():
            column = values[rows, statistic]
            for limit in np.unique(np.quantile(column, np.linspace(0, 1, CUTS + 2)[1:-1])).tolist():
                above = column > limit
                n = int(above.sum())
                if min(n, len(rows) - n) >= LEAST_ROWS:
                    gain = (target[rows][above].mean() - target[rows][~above].mean()) ** 2 * n * (len(rows) - n)
                    if gain > best[0]:
                        best = (gain, (statistic, limit, above))
        if best[1]:
            statistic, limit, above = best[1]
            grow(rows[above], (*path, Condition(statistic, limit, True)))
            grow(rows[~above], (*path, Condition(statistic, limit, False)))

    grow(np.flatnonzero(random.random(len(values)) < 0.5), ())
    return rules


def rule_matrix(rules: list[Rule], values: np.ndarray) -> np.ndarray:
    """1 where a rule (column) holds for a row, else 0."""
    out = np.ones((len(values), len(rules)))
    for column, rule in zip(out.T, rules):
        for statistic, limit, above in rule:
            column *= (values[:, statistic] > limit) == above
    return out


def lasso_logistic(features: np.ndarray, target: np.ndarray, penalty: float) -> tuple[float, np.ndarray]:
    """Bias and weights of logistic regression with an L1 penalty, by accelerated proximal steps."""
    design = np.column_stack([np.ones(len(features)), features])
    vector = np.ones(design.shape[1])
    for _ in range(20):
        vector = design.T @ (design @ vector)
        vector /= np.linalg.norm(vector)
    rate = 4 * len(design) / np.linalg.norm(design @ vector) ** 2
    weights = ahead = np.zeros(design.shape[1])
    for step in range(STEPS):
        error = 1 / (1 + np.exp(-design @ ahead)) - target
        moved = ahead - rate * (design.T @ error) / len(design)
        moved[1:] = np.sign(moved[1:]) * np.maximum(np.abs(moved[1:]) - rate * penalty, 0)
        ahead = moved + step / (step + 3) * (moved - weights)
        weights = moved
    return float(weights[0]), weights[1:]


def fit_rules(values: np.ndarray, target: np.ndarray, statistics: tuple[str, ...], seed: int = 0) -> RuleModel:
    """A rule model for 0/1 targets. Without two classes to tell apart it has no rules."""
    if len(target) == 0 or np.ptp(target) == 0:
        share = (float(target.sum()) + 0.5) / (len(target) + 1)
        return RuleModel(statistics, float(np.log(share / (1 - share))), ())
    random = np.random.default_rng(seed)
    rules = list(dict.fromkeys(rule for _ in range(TREES) for rule in tree_rules(values, target, random)))
    bias, weights = lasso_logistic(rule_matrix(rules, values), target, PENALTY)
    return RuleModel(statistics, bias, tuple((r, float(w)) for r, w in zip(rules, weights) if abs(w) > 1e-6))


def held_out(doc_id: Column) -> Column:
    """True for the fifth of the documents whose labels are never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def learn_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> RuleModel:
    """Rules that tell documents with ``quality`` 1 from those with 0.

    Learns from at most ``sample_rows`` labelled documents outside the held-out fifth, picked
    by a hash of their ids. Rows with a null label or id are left out. Only the sample's
    statistics reach the driver.
    """
    picked = (labels.select("doc_id", "quality").where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
              .where(~held_out(F.col("doc_id"))).distinct().orderBy(F.xxhash64("doc_id"), "quality").limit(sample_rows))
    known = text_statistics(F.col("text"))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").dropDuplicates(["doc_id", "quality"])
    rows = sample.select("doc_id", "quality", *[column.alias(name) for name, column in known.items()]).collect()
    table = np.array(sorted(tuple(map(float, row)) for row in rows)).reshape(-1, 2 + len(known))
    return fit_rules(table[:, 2:], table[:, 1], tuple(known))


def score_quality(docs: DataFrame, model: RuleModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 to 1; all rows are kept, null and empty texts too."""
    return docs.withColumn("score", model.score(F.col(text)))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` whose score reaches ``threshold``, with their own columns only."""
    return docs.where(learn_quality(docs, labels).score(F.col("text")) >= threshold)


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and decision for every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    scored = score_quality(docs, learn_quality(docs, spark.read.parquet(table_path(tables_dir, "labels"))))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
