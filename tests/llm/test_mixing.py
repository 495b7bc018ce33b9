import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from roamlens.llm import mixing
from roamlens.llm.mixing import cyclic_weights, fit_budget, named_weights, plan_mix
from roamlens.operators import skew
from tests.builders import get_physical_plan
from tests.compare import assert_rows_equal

DOC_SIZE_SCHEMA = "doc_id long, source string, size long"


@settings(deadline=None, database=None)
@given(
    st.dictionaries(st.integers(0, 60), st.integers(1, 4), min_size=1, max_size=5),
    st.data(),
)
def test_fit_budget_minimises_absolute_error(histogram, data):
    lengths, counts = np.array(list(histogram.items())).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected_counts = fit_budget(lengths, counts, budget)
    candidates = itertools.product(*(range(count + 1) for count in counts))
    assert ((0 <= selected_counts) & (selected_counts <= counts)).all()
    assert abs(lengths @ selected_counts - budget) == min(
        abs(lengths @ candidate - budget) for candidate in candidates
    )


def test_large_budget_is_met_exactly_and_preserves_length_distribution():
    lengths = np.arange(1, 20_000)
    counts = 1 + 10**9 // lengths**2
    budget = int(lengths @ counts) * 3 // 10
    selected_counts = fit_budget(lengths, counts, budget)
    assert lengths @ selected_counts == budget
    for bucket in np.array_split(np.arange(len(lengths)), 5):
        assert selected_counts[bucket].sum() / counts[bucket].sum() == pytest.approx(
            0.3, abs=0.01
        )


def test_mix_meets_source_targets_and_is_deterministic(spark):
    rng = random.Random(2)
    docs_per_source = {"B": 4, "a": 200, "b": 100, "é": 12, None: 150}
    rows = [
        (source, rng.randint(1, 90))
        for source, count in docs_per_source.items()
        for _ in range(count)
    ]
    rows = [
        (n, *row)
        for n, row in enumerate(rows + [("a", 7)] * 400 + [("b", 0), ("b", None)])
    ]
    rows += [rows[10], rows[10], (None, "a", 7)]
    docs_df = spark.createDataFrame(rows, DOC_SIZE_SCHEMA).withColumns(
        {"lot": lit(1), "Taken": lit("mine")}
    )

    mix_rows = plan_mix(docs_df, cyclic_weights([5, 2, 1])).collect()

    source_sizes, sampled_sizes = Counter(), Counter()
    for row in mix_rows:
        source_sizes[row.source] += row.size or 0
        sampled_sizes[row.source] += row.taken
        assert (
            row.lot == 1
            and 0 <= row.copies <= 3
            and row.taken == row.copies * (row.size or 0)
        )
    capped_targets = {source: 3 * source_sizes[source] for source in "Bé"}
    size_per_weight = (source_sizes.total() - sum(capped_targets.values())) / 5
    targets = capped_targets | {
        "a": 2 * size_per_weight,
        "b": size_per_weight,
        None: 2 * size_per_weight,
    }
    assert len(mix_rows) == len(rows)
    assert {row.source: row.target for row in mix_rows} == pytest.approx(targets)
    assert {row.source: row.source_size for row in mix_rows} == source_sizes
    assert sampled_sizes == {
        source: round(target) for source, target in targets.items()
    }
    assert_rows_equal(
        plan_mix(docs_df.repartition(7), cyclic_weights([5, 2, 1])), mix_rows
    )


def test_named_weights_exclude_unlisted_sources_and_upsample_rows(spark):
    docs_df = spark.createDataFrame(
        [(1, "a", 10), (2, None, 10), (3, "unnamed", 20)], DOC_SIZE_SCHEMA
    )
    mix_df = mixing.explode_copies(plan_mix(docs_df, named_weights({"a": 3, None: 1})))
    assert_rows_equal(mix_df.select("doc_id", "copy"), [(1, 1), (1, 2), (1, 3), (2, 1)])


def test_texts_are_shuffled_only_when_cutoffs_exceed_broadcast_limit(
    spark, monkeypatch
):
    docs_df = spark.range(30_000).selectExpr(
        "id AS doc_id", "'a' AS source", "1 + id % 2 AS size", "string(id) AS text"
    )
    mix_df = plan_mix(docs_df, lit(1), share=0.4)
    assert " Exchange" not in get_physical_plan(mix_df)
    rows = mix_df.collect()
    assert sum(row.taken for row in rows) == 18_000

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 1)
    monkeypatch.setattr(skew, "ROWS_PER_PIECE", 2_000)
    assert sorted(plan_mix(docs_df, lit(1), share=0.4).collect()) == sorted(rows)


@pytest.mark.parametrize("doc_id", [7, None])
def test_quota_cutoff_can_split_duplicate_rows(spark, doc_id):
    docs_df = spark.createDataFrame([(doc_id, "a", 5)] * 10, DOC_SIZE_SCHEMA)
    mix_df = plan_mix(docs_df, lit(1), share=1.3)
    assert_rows_equal(mix_df.groupBy("copies").count(), [(1, 7), (2, 3)])


def test_duplicate_id_sampling_is_partition_independent_and_avoids_windows(spark):
    docs_df = spark.range(3_000).selectExpr(
        "7 AS doc_id", "'a' AS source", "5 AS size", "id % 7 AS n"
    )
    first_df, second_df = (
        plan_mix(docs_df.repartition(n), lit(1), share=0.5) for n in (2, 5)
    )
    assert "Window" not in get_physical_plan(first_df)
    rows = sorted(first_df.collect())
    assert sum(row.copies for row in rows) == 1_500
    assert sorted(second_df.collect()) == rows


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(
            spark.createDataFrame([], DOC_SIZE_SCHEMA), cyclic_weights([1])
        ).collect()
        == []
    )
