"""Weakly supervised PII detection using only built-in Spark functions.

Regular expressions extract candidate spans, and regex, gazetteer and context labellers vote on
them. Spark counts each combination of votes and shape features over the full corpus. From that
small table, expectation-maximisation estimates each labeller's reliability, and the posteriors
train a logistic span classifier per PII kind. Inference is a column expression with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    exp,
    inline,
    left,
    lit,
    regexp_extract_all,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from roamlens.llm.columns import let, prefix_scan, unique_column_name, sanitize_text
from roamlens.llm.label_model import LabelModel
from roamlens.llm.linear import sigmoid
from roamlens.llm.pii_labellers import KINDS, SHAPE_FEATURES, Candidate, PiiKind
from roamlens.llm.spans import running_max_end, redacted

CONTEXT_CHARS = 32

_L2_PENALTY = 1.0
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class SpanClassifier:
    """The label model and span feature weights for one PII kind."""

    kind: PiiKind
    label_model: LabelModel
    weights: np.ndarray


def train(docs: DataFrame, kinds: Sequence[PiiKind] = KINDS) -> list[SpanClassifier]:
    """Fit one classifier per PII kind on all candidates in the `text` column of `docs`.

    A kind with no candidates keeps its labellers' prior rates.
    """
    candidates_df = docs.select(inline(_find_candidates(kinds)))
    pattern_counts = sorted(
        candidates_df.groupBy("number", "signals").count().collect()
    )
    return [
        _fit_span_classifier(
            kind,
            [
                [*row.signals, row["count"]]
                for row in pattern_counts
                if row.number == kind_index
            ],
        )
        for kind_index, kind in enumerate(kinds)
    ]


def detect_pii_spans(classifiers: Sequence[SpanClassifier]) -> Column:
    """Return the PII spans in the `text` column, sorted by classifier order, then start offset.

    Spans that pass their kind's validator are marked `validated` and always reported. Other spans
    need a `score` of at least 0.5 and must not be contained in another reported span.
    """
    kind_names = lit([classifier.kind.name for classifier in classifiers])
    weights = array(*(lit(classifier.weights) for classifier in classifiers))

    def score_candidate(candidate: Column) -> Column:
        terms = zip_with(
            candidate.signals,
            weights[candidate.number],
            lambda feature, weight: feature * weight,
        )
        margin = aggregate(terms, lit(0.0), lambda acc, x: acc + x)
        return _fields(
            start=candidate.start,
            longest_first=-candidate.end,
            doubtful=~candidate.validated,
            end=candidate.end,
            number=candidate.number,
            score=1 / (1 + exp(-margin)),
        )

    def drop_nested_spans(spans: Column) -> Column:
        return let(
            running_max_end(spans),
            lambda max_ends: F.filter(
                spans, lambda span, i: ~span.doubtful | (span.end > max_ends[i])
            ),
        )

    def format_span(span: Column) -> Column:
        output_span = _fields(
            kind=kind_names[span.number],
            start=span.start,
            end=span.end,
            validated=~span.doubtful,
            score=span.score,
        )
        return _fields(number=span.number, span=output_span)

    spans = transform(
        _find_candidates([classifier.kind for classifier in classifiers]),
        score_candidate,
    )
    accepted = sort_array(
        F.filter(spans, lambda span: ~span.doubtful | (span.score >= 0.5))
    )
    return sort_array(transform(let(accepted, drop_nested_spans), format_span)).span


def find_pii(docs: DataFrame, classifiers: Sequence[SpanClassifier]) -> DataFrame:
    """Add or replace `spans` with the result of `detect_pii_spans` on each full text.

    Rows are processed independently, so duplicate rows and null ids are preserved. Null or empty
    text yields an empty array.
    """
    return docs.withColumn("spans", detect_pii_spans(classifiers))


def redact_pii(docs: DataFrame, classifiers: Sequence[SpanClassifier]) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    All rows and columns are preserved, and null text stays null. If `n_chars` exists, it is
    recomputed for rows whose text changes.
    """
    redacted_col = unique_column_name(docs, "clean")
    text = col("text").cast("string")
    redacted_df = docs.withColumn(
        redacted_col, redacted(text, detect_pii_spans(classifiers))
    )
    updates = {"text": col(redacted_col)}
    if "n_chars" in docs.columns:
        length = F.length(redacted_col).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = when(col(redacted_col) != text, length).otherwise(
            col("n_chars")
        )
    return redacted_df.withColumns(updates).drop(redacted_col)


def _fields(**columns: Column) -> Column:
    return struct(*(column.alias(name) for name, column in columns.items()))


def _find_candidates(kinds: Sequence[PiiKind]) -> Column:
    """Return candidates of all kinds. One scan for required characters lets most texts skip patterns."""
    required_chars = "".join(dict.fromkeys(kind.needs for kind in kinds))

    def match_all_kinds(text: Column, present_chars: Column) -> Column:
        prefilters = (
            present_chars.rlike(f"[{kind.needs}]" if kind.needs else "")
            for kind in kinds
        )
        return concat(
            *(
                coalesce(
                    when(may_match, _find_candidates_for_kind(kind_index, kind, text)),
                    array(),
                )
                for kind_index, (kind, may_match) in enumerate(zip(kinds, prefilters))
            )
        )

    def scan_text(text: Column) -> Column:
        char_matches = (
            regexp_extract_all(text, lit(f"[{required_chars}]"), 0)
            if required_chars
            else array()
        )
        return let(
            array_join(char_matches, ""),
            lambda present_chars: match_all_kinds(text, present_chars),
        )

    return let(sanitize_text(), scan_text)


def _find_candidates_for_kind(kind_index: int, kind: PiiKind, text: Column) -> Column:
    """Return one kind's matches with their features (`signals`), or null if there are none.

    Spark does not return match offsets, so they are computed from cumulative match and gap lengths.
    """
    predicates = [*(labeller.test for labeller in kind.labellers), *SHAPE_FEATURES]

    def extract_features(match: Column) -> Column:
        candidate = Candidate(match.value, match.before, match.after)
        return _fields(
            number=lit(kind_index),
            start=match.end - F.length(match.value),
            end=match.end,
            validated=kind.validator(candidate) if kind.validator else lit(False),
            signals=array(
                lit(1), *(predicate(candidate).cast("int") for predicate in predicates)
            ),
        )

    def locate_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return transform(
            prefix_scan(segment_lengths, lambda acc, x: acc + x),
            lambda end, i: _fields(
                value=values[i],
                before=right(gaps[i], lit(CONTEXT_CHARS)),
                after=left(gaps[i + 1], lit(1)),
                end=end,
            ),
        )

    def build_candidates(values: Column) -> Column:
        matches = let(
            split(text, kind.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return when(size(values) > 0, transform(matches, extract_features))

    return let(regexp_extract_all(text, lit(kind.pattern), 0), build_candidates)


def _fit_span_classifier(
    kind: PiiKind, pattern_counts: list[list[int]]
) -> SpanClassifier:
    """Fit the label model and classifier on rows of `[1, *votes, *shape_features, count]`."""
    n_labellers = len(kind.labellers)
    table = np.array(pattern_counts, float).reshape(
        -1, n_labellers + len(SHAPE_FEATURES) + 2
    )
    features = table[:, :-1]
    votes = table[:, 1 : 1 + n_labellers]
    counts = table[:, -1]
    prior_model = LabelModel(
        kind.share,
        np.array([labeller.on_personal for labeller in kind.labellers]),
        np.array([labeller.on_other for labeller in kind.labellers]),
    )
    fitted_model = prior_model.fitted(votes, counts)
    # Regularise towards the prior so that features absent from the corpus keep their prior weights.
    prior_weights, weights = (
        np.hstack([*model.log_odds(), np.zeros(len(SHAPE_FEATURES))])
        for model in (prior_model, fitted_model)
    )
    soft_labels = fitted_model.posterior(votes)
    for _ in range(_NEWTON_STEPS):
        predicted = sigmoid(features @ weights)
        gradient = (counts * (predicted - soft_labels)) @ features + _L2_PENALTY * (
            weights - prior_weights
        )
        hessian = (counts * predicted * (1 - predicted) * features.T) @ features
        step = np.linalg.solve(hessian + _L2_PENALTY * np.eye(len(weights)), gradient)
        weights = weights - step / max(1, np.abs(step).max())
    return SpanClassifier(kind, fitted_model, weights)
