"""Test packing layouts token by token and compare their cost with single-capacity packing."""

import random
from collections import Counter, defaultdict

import pyarrow as pa

from tests.compare import assert_rows_equal, assert_results_equal, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    read_sample_rows,
    table,
    get_tokenizer_path,
    with_conflicting_columns,
)
from tests.llm.test_token_files import reference_token_ids
from tillflow.llm import packing, queries

COSTS = {4: 6, 10: 11, 16: 20}


def make_lengths_df(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), n_tokens=pa.int64())


def assert_valid_packing(result, lengths, costs):
    """Assert each token is packed once into gap-free, minimal-size bins; return the utilization."""
    max_capacity = max(costs)
    rows = collect_rows(result)
    bins = defaultdict(list)
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, start, min(max_capacity, n_tokens - start))
        for doc_id, n_tokens in lengths
        for start in range(0, n_tokens or 0, max_capacity)
    )
    for _, _, n_tokens, bin_id, offset, load, capacity in rows:
        bins[bin_id, load, capacity] += range(offset, offset + n_tokens)
    assert len(bins) == len({bin_id for bin_id, _, _ in bins})
    for (_, load, capacity), positions in bins.items():
        assert sorted(positions) == list(range(load))
        assert capacity == min(size for size in costs if size >= load)
    return sum(load for _, load, _ in bins) / sum(capacity for _, _, capacity in bins)


def test_best_fit_opens_cheapest_capacity_fills_tightest_bin_and_keeps_last_bin_small():
    bins, capacities = packing.best_fit_decreasing([12, 7, 6, 4, 4, 3, 2], COSTS)
    assert (bins, capacities) == ([0, 1, 2, 2, 0, 1, 3], [16, 10, 10, 4])


def test_partially_filled_bins_are_downsized():
    assert packing.best_fit_decreasing([6, 6, 6], {6: 9, 10: 10}) == (
        [0, 1, 2],
        [6, 6, 6],
    )


def test_multiple_capacities_cost_less_than_max_capacity_alone():
    rng = random.Random(7)
    sizes = sorted(
        min(int(rng.lognormvariate(6.5, 1.1)) + 1, 8192) for _ in range(3000)
    )[::-1]
    costs = packing.SEQUENCE_COSTS

    def total_cost(allowed_costs):
        return sum(
            costs[capacity]
            for capacity in packing.best_fit_decreasing(sizes, allowed_costs)[1]
        )

    assert total_cost(costs) < total_cost({8192: costs[8192]})
    assert total_cost(costs) < 1.015 * sum(sizes) * min(
        cost / size for size, cost in costs.items()
    )


def test_packing_edge_cases_is_independent_of_row_order(spark):
    rng = random.Random(8)
    rows = [(doc_id, rng.randint(1, 40)) for doc_id in range(300)] + [(5, 3)] * 200
    rows += [(None, 17), (400, None), (401, 0), (402, 16), (403, 5000)]
    packed_df = packing.pack(
        with_conflicting_columns(make_lengths_df(spark, rows), "shard", "copy"),
        COSTS,
        100,
    )
    assert assert_valid_packing(packed_df, rows, COSTS) > 0.95
    assert_results_equal(
        packed_df,
        packing.pack(make_lengths_df(spark, rows[::-1]).repartition(3), COSTS, 100),
    )


def test_token_counts_include_eos_for_edge_case_texts(spark):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    counts_df = packing.count_tokens(
        docs_df, get_tokenizer_path(queries.WORD_TOKENIZER)
    )
    assert_rows_equal(
        counts_df,
        [
            (doc_id, len(ids) + 1)
            for doc_id, ids in enumerate(reference_token_ids(EDGE_CASE_TEXTS))
        ],
    )


def test_empty_input_produces_no_bins(spark):
    assert collect_rows(packing.pack(make_lengths_df(spark, []))) == []


def test_query_packs_all_tokens_with_high_utilization(spark, sample_dir):
    doc_ids, texts = zip(*read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    lengths = [
        (doc_id, len(tokens) + 1)
        for doc_id, tokens in zip(doc_ids, reference_token_ids(texts))
    ]
    packed_df = queries.packed_sequences(spark, sample_dir)
    assert assert_valid_packing(packed_df, lengths, packing.SEQUENCE_COSTS) > 0.99
