"""Arrow functions that count and score the unigrams and bigrams in one block of complaint narratives."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value with the task closure, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def count_terms(accounts: pa.Table) -> pa.Table:
    """Return the number `n` of complaints in the block for each `term` and `component`. The component may be null."""
    terms, row_ids, term_ids = _build_term_index(accounts)
    components = (
        accounts["component"].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    n_components = len(components.dictionary)
    pair_keys, counts = np.unique(
        term_ids * n_components + components.indices.to_numpy()[row_ids],
        return_counts=True,
    )
    block = pa.repeat(accounts["block"][0], len(pair_keys))
    columns = [
        block,
        terms.take(pair_keys // n_components),
        components.dictionary.take(pair_keys % n_components),
        counts,
    ]
    return pa.table(columns, ["block", "term", "component", "n"])


def elect_components(accounts: pa.Table, weights: pa.Table) -> pa.Table:
    """Add the highest-scoring `component` to each complaint, summing `votes` minus `cost` over its known terms.

    Ties are broken by component name, ascending. Complaints with no known terms get null.
    """
    terms, row_ids, term_ids = _build_term_index(accounts)
    weight_term_ids = (
        pc.index_in(weights["term"], terms).fill_null(len(terms)).to_numpy()
    )
    is_known = np.isin(term_ids, weight_term_ids, kind="table")
    term_ids = term_ids[is_known]
    row_offsets = np.searchsorted(row_ids[is_known], np.arange(len(accounts) + 1))
    n_terms = np.diff(row_offsets)

    component_names = weights["component"].unique().sort()
    component_ids = pc.index_in(weights["component"], component_names).to_numpy()
    votes = weights["votes"].to_numpy()
    costs = weights["cost"].to_numpy()
    best_scores = np.full(len(accounts), np.iinfo(np.int64).min)
    best_component_ids = np.zeros(len(accounts), np.int64)
    for component_id in range(len(component_names)):
        mask = component_ids == component_id
        votes_by_term = np.zeros(len(terms) + 1, np.int64)
        votes_by_term[weight_term_ids[mask]] = votes[mask]
        scores = (
            np.diff(np.append(0, votes_by_term[term_ids].cumsum())[row_offsets])
            - n_terms * costs[mask][0]
        )
        best_component_ids[scores > best_scores] = component_id
        best_scores = np.maximum(best_scores, scores)
    predictions = component_names.take(pa.array(best_component_ids, mask=n_terms == 0))
    return accounts.drop_columns("words").append_column("component", predictions)


def _build_term_index(accounts: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary and the row and term indices of each distinct (row, term) pair, sorted by row."""
    word_lists = accounts["words"].combine_chunks()
    row_ids = np.repeat(
        np.arange(len(word_lists)), word_lists.value_lengths().to_numpy()
    )
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    unigrams = encoded.dictionary
    is_same_row = row_ids[1:] == row_ids[:-1]
    bigrams = pa.array(
        (word_ids[:-1] * len(unigrams) + word_ids[1:])[is_same_row]
    ).dictionary_encode()
    bigram_words = map(
        unigrams.take, np.divmod(bigrams.dictionary.to_numpy(), len(unigrams))
    )
    terms = pa.concat_arrays(
        [
            unigrams,
            pc.binary_join_element_wise(*bigram_words, pa.scalar(" ", unigrams.type)),
        ]
    )
    term_ids = np.append(word_ids, len(unigrams) + bigrams.indices.to_numpy())
    keys = np.sort(np.append(row_ids, row_ids[1:][is_same_row]) * len(terms) + term_ids)
    return terms, *np.divmod(keys[np.diff(keys, prepend=-1) > 0], len(terms))
