"""Build suffix automata over word hashes and compute matching statistics of passages against them.

Uses the online construction from Blumer et al., "The Smallest Automaton Recognizing the Subwords
of a Text", 1985. Each state also tracks the smallest document id in which its substrings occur, so
a single automaton can check any document for matches in earlier documents.
"""

import io
from itertools import chain

import numpy as np


def build_automaton(
    word_hashes: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
) -> bytes:
    """Build and serialize a suffix automaton. Passages must be sorted by ascending document id."""
    alphabet, symbols = np.unique(word_hashes, return_inverse=True)
    transitions = [{}]
    suffix_links = [0]
    lengths = [0]
    first_passages = [0]
    last = 0
    for passage_idx, passage in enumerate(np.split(symbols, offsets[1:-1])):
        # Append a separator outside the alphabet so that matches cannot cross passage boundaries.
        for symbol in (*passage.tolist(), len(alphabet)):
            state, last = last, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            lengths.append(lengths[state] + 1)
            first_passages.append(passage_idx)
            while (
                target := transitions[state].setdefault(symbol, last)
            ) == last and state:
                state = suffix_links[state]
            if target == last:
                continue
            if lengths[target] == lengths[state] + 1:
                suffix_links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            suffix_links.append(suffix_links[target])
            lengths.append(lengths[state] + 1)
            first_passages.append(first_passages[target])
            suffix_links[target] = suffix_links[last] = clone
            while transitions[state].get(symbol) == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]

    tables = {
        "links": suffix_links,
        "lengths": lengths,
        "sources": first_passages,
        "degrees": list(map(len, transitions)),
        "symbols": list(chain.from_iterable(transitions)),
        "targets": list(chain.from_iterable(map(dict.values, transitions))),
    }
    downcast_tables = {
        name: np.array(values, np.min_scalar_type(max(values, default=0)))
        for name, values in tables.items()
    }
    buffer = io.BytesIO()
    np.savez(buffer, alphabet=alphabet, ids=doc_ids, **downcast_tables)
    return buffer.getvalue()


def matching_statistics(
    automaton: bytes, word_hashes: np.ndarray, offsets: np.ndarray, doc_ids: np.ndarray
) -> np.ndarray:
    """Return the length of the longest match ending at each word of a passage, against documents with a smaller id."""
    tables = np.load(io.BytesIO(automaton))
    alphabet = tables["alphabet"]
    suffix_links = tables["links"].tolist()
    lengths = tables["lengths"].tolist()
    min_doc_ids = tables["ids"][tables["sources"]].tolist()
    keys = np.repeat(np.arange(len(suffix_links)), tables["degrees"]) + tables[
        "symbols"
    ].astype(np.int64) * len(suffix_links)
    get_transition = dict(zip(keys.tolist(), tables["targets"].tolist())).get

    alphabet_idx = np.searchsorted(alphabet, word_hashes).clip(max=len(alphabet) - 1)
    symbols = np.where(alphabet[alphabet_idx] == word_hashes, alphabet_idx, -1) * len(
        suffix_links
    )
    match_lengths = []
    for doc_id, passage in zip(doc_ids.tolist(), np.split(symbols, offsets[1:-1])):
        state = length = 0
        for symbol in passage.tolist():
            while (target := get_transition(state + symbol)) is None or min_doc_ids[
                target
            ] >= doc_id:
                if not state:
                    break
                state = suffix_links[state]
                length = lengths[state]
            else:
                state, length = target, length + 1
            match_lengths.append(length)
    return np.array(match_lengths, np.int64)
