"""Quality filtering with weak supervision, implemented entirely in Spark SQL.

Each rule is a labelling function that votes good, votes bad or abstains. Expectation-maximisation
(EM) estimates each rule's accuracy on good and bad texts without labelled data (Dawid and Skene,
1979), and texts are filtered on their posterior probability of being good. A single failed rule
therefore rejects a text only if good texts in the corpus rarely fail that rule.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from courtcast.functions import double, to_aliased_columns
from courtcast.operators.skew import max_task_rows
from courtcast.session import written

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

BASE_SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Label model priors and their strength, expressed as a pseudocount of texts.
_PRIOR_GOOD_RATE = 0.8
_PRIOR_ACCURACY_IF_GOOD = 0.99
_PRIOR_ACCURACY_IF_BAD = 0.4
_PRIOR_PSEUDOCOUNT = 20

_TOLERANCE = 1e-4


@dataclass(frozen=True)
class Rule:
    """A rule that votes by SQL conditions on ``compute_text_signals``, abstaining if neither holds."""

    name: str
    good: str
    bad: str

    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


RULES = (
    Rule("symbols", "n_symbols < 0.02 * n_words", "n_symbols > 0.1 * n_words + 2"),
    Rule(
        "letters",
        "n_non_letters < 0.08 * word_chars",
        "n_non_letters > 0.2 * word_chars + 20",
    ),
    Rule(
        "plain_words", "n_odd_words < 0.1 * n_words", "n_odd_words > 0.3 * n_words + 2"
    ),
    Rule("capitals", "n_capitals < 0.15 * word_chars", "n_capitals > 0.5 * word_chars"),
    Rule(
        "exclamations",
        "n_exclamations < 0.03 * n_words",
        "n_exclamations > 0.2 * n_words + 2",
    ),
    Rule(
        "repeats", "n_repeat_words < 0.05 * n_words", "n_repeat_words > 0.2 * n_words"
    ),
    Rule(
        "repeated_lines",
        "n_lines > 3 AND n_dup_lines = 0",
        "n_dup_lines > 0.3 * n_lines + 1",
    ),
    Rule("variety", "n_distinct > pow(n_words, 0.8)", "n_distinct < pow(n_words, 0.6)"),
    Rule(
        "sentences",
        "n_words BETWEEN 3 * n_sentences + 1 AND 60 * n_sentences",
        "n_words > 150 * (n_sentences + 1) OR n_sentences > 0.5 * n_words + 2",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene parameters: the fraction of good texts and each rule's per-class accuracy."""

    good_share: float
    right_if_good: Sequence[float]
    right_if_bad: Sequence[float]

    def probability(self, votes_col: str) -> Column:
        """Return the posterior probability that a text is good, given its array of votes."""
        log_ratios = [
            [
                math.log((1 - good_accuracy) / bad_accuracy),
                0.0,
                math.log(good_accuracy / (1 - bad_accuracy)),
            ]
            for good_accuracy, bad_accuracy in zip(
                self.right_if_good, self.right_if_bad
            )
        ]
        lookup_sql = ", ".join(
            f"array({', '.join(map(double, rule_ratios))})"
            for rule_ratios in log_ratios
        )
        vote_weights_sql = f"zip_with({votes_col}, array({lookup_sql}), (vote, rule) -> rule[vote + 1])"
        prior_log_odds = double(math.log(self.good_share / (1 - self.good_share)))
        return expr(
            f"1 / (1 + exp(-aggregate({vote_weights_sql}, {prior_log_odds}, (sum, term) -> sum + term)))"
        )

    def distance(self, other: "LabelModel") -> float:
        a, b = (
            [m.good_share, *m.right_if_good, *m.right_if_bad] for m in (self, other)
        )
        return math.dist(a, b)


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, threshold: float = 0.5
) -> DataFrame:
    """Return each row's text signals, ``votes``, ``quality`` probability and filter decision.

    ``base_failed`` flags texts that are too short or repetitive, including null and empty ones.
    ``kept`` is true for other texts whose probability is at least ``threshold``. Every row is used
    to fit the model and is scored regardless of its id, including duplicates.
    """
    votes_sql = f"array({', '.join(rule.vote() for rule in rules)})"
    votes_df = written(
        compute_text_signals(docs).select("*", *to_aliased_columns(votes=votes_sql))
    )
    model = fit_label_model(votes_df, len(rules))
    failed_sql = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return votes_df.withColumn("quality", model.probability("votes")).select(
        "*",
        *to_aliased_columns(
            base_failed=failed_sql,
            kept=f"NOT ({failed_sql}) AND quality >= {double(threshold)}",
        ),
    )


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and count features over the full text, splitting words on ASCII whitespace.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by repeated 5-grams. ``n_odd_words`` counts words that end in a symbol or in
    multiple exclamation or question marks.
    """
    ngram_words_sql = ", ".join(
        f"words[i + {offset}]" for offset in range(REPEAT_WINDOW)
    )
    ngram_hashes_sql = f"""if(size(words) < {REPEAT_WINDOW}, array(),
        transform(sequence(0, size(words) - {REPEAT_WINDOW}), i -> xxhash64({ngram_words_sql})))"""
    # Sort to make duplicate n-grams adjacent. Most texts have no duplicates and skip the sort.
    sorted_ngrams_sql = """if(size(array_distinct(windows)) = size(windows), array(),
        sort_array(transform(windows, (hash, start) -> struct(hash, start))))"""
    repeat_starts_sql = """sort_array(filter(ordered, (w, i) ->
        w.hash = get(ordered, i - 1).hash OR w.hash = get(ordered, i + 1).hash).start)"""
    repeat_words_sql = f"""aggregate(
        transform(repeated, (start, i) -> least({REPEAT_WINDOW}, start - get(repeated, i - 1))),
        0, (sum, added) -> sum + added)"""
    signal_exprs = dict(
        n_words="size(words)",
        word_chars="length(concat_ws('', words))",
        n_symbols="regexp_count(text, '[#*$%&|<>]')",
        n_dup_lines="size(lines) - size(array_distinct(lines))",
        n_repeat_words=repeat_words_sql,
        n_lines="size(lines)",
        n_distinct="size(array_distinct(words))",
        n_non_letters=r"regexp_count(text, r'[^\p{L}\p{M}\s]')",
        n_odd_words=r"""regexp_count(text, r'(?:[\p{S}#*%&@/\\_-]|[!?]{2})(?!\S)')""",
        n_capitals=r"regexp_count(text, r'\p{Lu}')",
        n_exclamations="regexp_count(text, '!')",
        n_sentences=r"regexp_count(text, r'[.!?](?!\S)|。')",
    )
    return (
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .selectExpr(
            "*",
            r"regexp_extract_all(text, r'\S+', 0) AS words",
            r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
        )
        .select("*", *to_aliased_columns(windows=ngram_hashes_sql))
        .select("*", *to_aliased_columns(ordered=sorted_ngrams_sql))
        .select("*", *to_aliased_columns(repeated=repeat_starts_sql))
        .select(
            "doc_id",
            *to_aliased_columns(
                **{name: f"bigint({sql})" for name, sql in signal_exprs.items()}
            ),
        )
    )


def fit_label_model(votes_df: DataFrame, n_rules: int) -> LabelModel:
    """Fit a ``LabelModel`` to the ``votes`` of all rows using EM.

    The corpus is scanned once to count vote patterns. There are at most ``3 ** n_rules`` patterns,
    so the cost per iteration is independent of corpus size. Each iteration increases the posterior
    density of the estimate, and the loop runs until convergence.
    """
    pattern_counts = votes_df.groupBy("votes").count()
    # Use one file and one partition when there are few patterns, to avoid a shuffle per iteration.
    fits_one_task = 3**n_rules <= max_task_rows(votes_df)
    patterns = (
        written(pattern_counts.repartition(1)).coalesce(1)
        if fits_one_task
        else written(pattern_counts)
    )

    def build_smoothed_rate_sql(
        weight: str, event: str, population: str, prior: float
    ) -> str:
        def build_sum_sql(condition: str) -> str:
            return f"coalesce(sum({weight} * count) FILTER (WHERE {condition}), 0)"

        return f"({build_sum_sql(event)} + {prior * _PRIOR_PSEUDOCOUNT}D) / ({build_sum_sql(population)} + {_PRIOR_PSEUDOCOUNT})"

    def build_accuracies_sql(weight: str, correct_vote: int, prior: float) -> str:
        votes = [f"votes[{i}]" for i in range(n_rules)]
        rates = (
            build_smoothed_rate_sql(
                weight, f"{vote} = {correct_vote}", f"{vote} != 0", prior
            )
            for vote in votes
        )
        return f"array({', '.join(rates)})"

    estimates = to_aliased_columns(
        good_share=f"(coalesce(sum(good * count), 0) + {_PRIOR_GOOD_RATE * _PRIOR_PSEUDOCOUNT}D)"
        f" / (coalesce(sum(count), 0) + {_PRIOR_PSEUDOCOUNT})",
        right_if_good=build_accuracies_sql("good", 1, _PRIOR_ACCURACY_IF_GOOD),
        right_if_bad=build_accuracies_sql("(1 - good)", -1, _PRIOR_ACCURACY_IF_BAD),
    )
    model = LabelModel(
        _PRIOR_GOOD_RATE,
        [_PRIOR_ACCURACY_IF_GOOD] * n_rules,
        [_PRIOR_ACCURACY_IF_BAD] * n_rules,
    )
    while True:
        posteriors = patterns.withColumn("good", model.probability("votes"))
        previous_model = model
        model = LabelModel(*posteriors.agg(*estimates).first())
        if model.distance(previous_model) < _TOLERANCE:
            return model
