"""Pure-Python reference implementation of benchmark matching, without hashing, a latent space or an index."""

import math
import re
from collections import Counter, defaultdict


def split_words(text):
    return tuple(re.findall(r"[^\W_]+", (text or "").lower()))


def split_into_sections(words):
    n_sections = math.ceil(len(words) / 32)
    return [
        words[i * len(words) // n_sections : (i + 1) * len(words) // n_sections]
        for i in range(n_sections)
    ]


def holds(words, phrase):
    return f" {' '.join(phrase)} " in f" {' '.join(words)} "


def max_common_subsequence_weight(section, window):
    prev_row = [0.0] * (len(window) + 1)
    for word, weight in section:
        row = [0.0]
        for j, window_word in enumerate(window):
            row.append(
                max(
                    row[-1],
                    prev_row[j + 1],
                    prev_row[j] + weight * (word == window_word),
                )
            )
        prev_row = row
    return prev_row[-1]


def reference_matches(rows, items, corpus=None, counted_as=str):
    """Return the overlap of every (doc_id, item_id) pair that matches under the default settings.

    IDF is computed from ``corpus`` (default: ``rows``). Words that ``counted_as`` maps to the same key share an IDF.
    """
    passages = [
        set(map(counted_as, section))
        for _, text in corpus or rows
        for section in split_into_sections(split_words(text))
    ]
    passage_frequency = Counter(word for passage in passages for word in passage)
    distinct_items = {split_words(text) for _, text in items}
    ngram_frequency = Counter(
        ngram
        for words in distinct_items
        for ngram in {words[i : i + 6] for i in range(len(words) - 5)}
    )
    tokenized_docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    locations = [
        (doc_id, words, start)
        for doc_id, words in tokenized_docs
        for start in range(0, max(1, len(words) - 16), 16)
    ]
    windows = [words[max(0, start - 16) : start + 48] for _, words, start in locations]
    inverted_index = defaultdict(set)
    for window_id, window in enumerate(windows):
        for word in window:
            inverted_index[word].add(window_id)

    def align_section(section):
        """Return the aligned weight of each window matching at least 40% of the section, skipping those that lack the words."""
        min_weight, skipped_weight, candidates = (
            0.4 * sum(weight for _, weight in section),
            0.0,
            Counter(),
        )
        for word, weight in sorted(section, key=lambda pair: pair[1]):
            if skipped_weight + weight < min_weight / 2:
                skipped_weight += weight
            else:
                candidates.update(dict.fromkeys(inverted_index[word], weight))
        aligned_weights = {
            i: max_common_subsequence_weight(section, windows[i])
            for i in candidates
            if candidates[i] + skipped_weight >= min_weight
        }
        return {
            window_id: weight
            for window_id, weight in aligned_weights.items()
            if weight >= min_weight
        }

    matches = {}
    for item_id, text in items:
        item_words = split_words(text)
        ngram_counts = [
            ngram_frequency[item_words[i : i + 6]] for i in range(len(item_words))
        ]
        uniqueness = [
            1 / max(1, *ngram_counts[max(0, i - 5) : i + 1])
            for i in range(len(item_words))
        ]
        idfs = [
            math.log((len(passages) + 2) / (passage_frequency[counted_as(word)] + 1))
            for word in item_words
        ]
        weights = [factor * idf for factor, idf in zip(uniqueness, idfs)]
        if sum(uniqueness) < 8 or sum(weights) < 12:
            matches |= {
                (doc_id, item_id): 1.0
                for doc_id, words in tokenized_docs
                if item_words and holds(words, item_words)
            }
            continue
        weights_by_doc = defaultdict(Counter)
        docs_with_answer = set()
        for section_id, section in enumerate(
            split_into_sections(list(zip(item_words, weights)))
        ):
            for window_id, weight in align_section(section).items():
                doc_id, words, start = locations[window_id]
                weights_by_doc[doc_id][section_id] = max(
                    weights_by_doc[doc_id][section_id], weight
                )
                if holds(words[max(0, start - 68) : start + 100], item_words[-4:]):
                    docs_with_answer.add(doc_id)
        for doc_id, section_weights in weights_by_doc.items():
            overlap = section_weights.total() / sum(weights)
            if (
                overlap >= (0.4 if doc_id in docs_with_answer else 0.55)
                or overlap * sum(uniqueness) >= 40
            ):
                matches[doc_id, item_id] = overlap
    return matches
