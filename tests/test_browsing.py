"""Test the random-walk reports against Markov chain solutions computed with NumPy."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows, run_sql
from tillflow.plans import sql
from tillflow.plans.affinity import category_purchase_chance, product_browse_rank

pytestmark = pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])


def get_session_transitions(rows: list[tuple]):
    """Yield (state, next state in the session or None) for sorted (user, timestamp, *state) rows."""
    for row, next_row in pairwise([*rows, (None, None)]):
        is_same_session = next_row[0] == row[0] and next_row[1] - row[1] <= timedelta(
            minutes=30
        )
        yield row[2:], next_row[2:] if is_same_session else None


def test_browse_rank_matches_stationary_distribution(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    views_sql = f"""WITH {sql.HISTORY} SELECT user_id, event_ts, product_id FROM history
    WHERE event_type = 'page_view' AND product_id IS NOT NULL ORDER BY ALL"""
    transitions = list(
        get_session_transitions(collect_rows(run_sql(data_dir, views_sql)))
    )
    index = {product: i for i, product in enumerate(dict(transitions))}
    weights = np.zeros((len(index), len(index)))
    for source, target in transitions:
        if target not in (None, source):
            weights[index[source], index[target]] += 1

    adjusted_weights = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix = 0.85 * adjusted_weights / adjusted_weights.sum(
        axis=1, keepdims=True
    ) + 0.15 / len(index)
    scores = np.linalg.matrix_power(transition_matrix, 256)[0]
    expected = [
        (*product, int(weights[:, i].sum()), int(weights[i].sum()), float(scores[i]))
        for product, i in index.items()
    ]
    assert_rows_equal(product_browse_rank(spark, data_dir), expected, tolerance=1e-10)


def test_purchase_chance_matches_absorption_probability(request, spark, tables):
    data_dir = request.getfixturevalue(tables)
    events_sql = f"""WITH {sql.HISTORY} SELECT user_id, event_ts, event_type, category FROM history
    WHERE {sql.IS_SHOP_EVENT_TYPE}
    ORDER BY user_id, event_ts, list_position(['page_view', 'add_to_cart', 'purchase'], event_type),
             category NULLS FIRST"""
    all_transitions = get_session_transitions(
        collect_rows(run_sql(data_dir, events_sql))
    )
    transitions = [
        (state, target) for state, target in all_transitions if state[0] != "purchase"
    ]
    state_counts = Counter(state for state, _ in transitions)
    index = {state: i for i, state in enumerate(state_counts)}
    coefficients = np.eye(len(index))
    direct_purchase_probs = np.zeros(len(index))
    for state, target in transitions:
        if target in index:
            coefficients[index[state], index[target]] -= 1 / state_counts[state]
        elif target is not None:
            direct_purchase_probs[index[state]] += 1 / state_counts[state]

    absorption_probs = np.linalg.solve(coefficients, direct_purchase_probs).tolist()
    expected = [
        (*state, state_counts[state], absorption_probs[i]) for state, i in index.items()
    ]
    assert_rows_equal(
        category_purchase_chance(spark, data_dir), expected, tolerance=1e-8
    )
