"""Brute-force reference implementations that share no code with the corpus operators. Texts are keyed by id."""

from __future__ import annotations

import base64
import heapq
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import tiktoken

_ASCII_LOWERCASE_MAP = str.maketrans(ascii_uppercase, ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def line_dedup(texts):
    """Deduplicate lines across documents; return (line count, dropped line count, remaining text) by id."""
    lines = {doc_id: (text or "").split("\n") for doc_id, text in texts.items()}
    keys = {
        doc_id: [
            line.strip(" \t\n\x0b\x0c\r").translate(_ASCII_LOWERCASE_MAP)
            for line in doc_lines
        ]
        for doc_id, doc_lines in lines.items()
    }
    docs_by_key = defaultdict(set)
    for doc_id, doc_keys in keys.items():
        for key in doc_keys:
            docs_by_key[key].add(doc_id)
    canonical_ids = {
        key: max(doc_ids)
        for key, doc_ids in docs_by_key.items()
        if len(key) >= 20 and len(doc_ids) >= 3
    }
    kept_lines = {
        doc_id: [
            line
            for line, key in zip(lines[doc_id], keys[doc_id])
            if canonical_ids.get(key, doc_id) == doc_id
        ]
        for doc_id in lines
    }
    return {
        doc_id: (
            len(lines[doc_id]),
            len(lines[doc_id]) - len(kept_lines[doc_id]),
            "\n".join(kept_lines[doc_id]),
        )
        for doc_id in lines
    }


def find_candidate_spans(text):
    """Return valid PII matches as (kind, start, end), sorted by start and then by rule order."""

    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_luhn_valid(digits):
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 14 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def build_bpe_encoder(vocabulary):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary.rank_lines.splitlines())
    }
    return tiktoken.Encoding(
        "test", pat_str=vocabulary.pattern, mergeable_ranks=ranks, special_tokens={}
    )


def compute_mix_targets(sizes, weights, budget_ratio=1.5, max_epochs=2):
    """Allocate the budget across sources by weight, capping each at ``max_epochs`` times its size."""
    targets, budget, uncapped_sources = (
        {},
        budget_ratio * sum(sizes.values()),
        set(sizes),
    )
    while uncapped_sources:
        budget_per_weight = budget / sum(weights[source] for source in uncapped_sources)
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        budget -= sum(targets[source] for source in capped_sources)
        uncapped_sources -= capped_sources
    return targets


def highest_quotients(votes, seats):
    """Allocate seats one at a time using the Sainte-Laguë method."""
    allocation = Counter()
    queue = sorted((-Fraction(count), party) for party, count in votes.items())
    for _ in range(seats):
        _, party = heapq.heappop(queue)
        allocation[party] += 1
        heapq.heappush(
            queue, (-Fraction(votes[party], 2 * allocation[party] + 1), party)
        )
    return {party: allocation[party] for party in votes}


def find_connected_components(adjacency):
    """Return (smallest id in the connected component, degree) by node id."""
    component_ids = {}
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += adjacency[node]
    return {
        node: (component_ids[node], len(neighbours))
        for node, neighbours in adjacency.items()
    }


def cluster_by_jaccard(texts, shingle_size=5, threshold_percent=80):
    """Cluster documents by Jaccard similarity; return (shingle count, cluster id, degree) by id."""
    shingle_sets = {}
    docs_by_shingle = defaultdict(list)
    for doc_id, text in texts.items():
        tokens = words((text or "").translate(_ASCII_LOWERCASE_MAP))
        shingle_sets[doc_id] = {
            " ".join(tokens[start : start + shingle_size])
            for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
        for shingle in shingle_sets[doc_id]:
            docs_by_shingle[shingle].append(doc_id)
    adjacency = {
        doc_id: [
            other_id
            for other_id, overlap in Counter(
                other_id
                for shingle in shingles
                for other_id in docs_by_shingle[shingle]
            ).items()
            if other_id != doc_id
            and 100 * overlap
            >= threshold_percent
            * (len(shingles) + len(shingle_sets[other_id]) - overlap)
        ]
        for doc_id, shingles in shingle_sets.items()
    }
    return {
        doc_id: (len(shingle_sets[doc_id]), *cluster_info)
        for doc_id, cluster_info in find_connected_components(adjacency).items()
    }


def find_repeated_word_positions(texts, window_size=50):
    """Return two sets of word positions by id: in windows shared with any other document, and with an earlier one."""
    windows = {
        doc_id: [
            " ".join(tokens[start : start + window_size])
            for start in range(len(tokens) - window_size + 1)
        ]
        for doc_id, tokens in ((doc_id, words(text)) for doc_id, text in texts.items())
    }
    first_doc, last_doc = {}, {}
    for doc_id in sorted(windows):
        for window in windows[doc_id]:
            first_doc.setdefault(window, doc_id)
            last_doc[window] = doc_id

    def get_covered_positions(doc_id, predicate):
        return {
            start + offset
            for start, window in enumerate(windows[doc_id])
            if predicate(window)
            for offset in range(window_size)
        }

    return {
        doc_id: (
            get_covered_positions(doc_id, lambda w: first_doc[w] < last_doc[w]),
            get_covered_positions(
                doc_id, lambda w, doc_id=doc_id: first_doc[w] < doc_id
            ),
        )
        for doc_id in texts
    }


def cluster_by_cosine(ids, embeddings, labels, min_cosine=0.93):
    unit_vectors = embeddings / np.linalg.norm(embeddings, axis=1, keepdims=True)
    ids, labels = np.asarray(ids), np.asarray(labels)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= min_cosine)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    return find_connected_components(
        {int(node): ids[row].tolist() for node, row in zip(ids, adjacency)}
    )


def nearest(ids, embeddings, query_ids, limit=20):
    """Return each query's nearest neighbour ids, ordered by descending dot product."""
    ids = np.asarray(ids)
    rankings = {
        query_id: ids[
            np.lexsort((ids, -(embeddings * embeddings[ids == query_id]).sum(axis=1)))
        ]
        for query_id in query_ids
    }
    return {
        query_id: ranked_ids[ranked_ids != query_id][:limit].tolist()
        for query_id, ranked_ids in rankings.items()
    }


def compute_filter_audit(rows, good_ids=(), toxic_ids=()):
    """Build the audit report for (id, text, source) rows by applying the filters in every possible order."""
    docs_by_source = defaultdict(list)
    for doc_id, text, source in rows:
        text, tokens = text or "", words(text)
        filter_results = {
            "A": len(tokens) < 50,
            "B": 100 * len(set(tokens)) < 65 * len(tokens),
            "C": 100 * sum(character in ascii_uppercase for character in text)
            > 5 * len(text),
            "D": any(symbol in text for symbol in "#$%&*|"),
            "E": any(
                None not in (doc_id, other_id)
                and other_id < doc_id
                and (other_text or "") == text
                for other_id, other_text, _ in rows
            ),
        }
        docs_by_source[source or ""].append(
            (
                doc_id,
                {filter_id for filter_id, failed in filter_results.items() if failed},
            )
        )

    report, shapley = [], Counter()
    for source_key, docs in docs_by_source.items():
        for order in permutations("ABCDE"):
            remaining = docs
            for step, filter_id in enumerate(order, 1):
                removed = [
                    doc_id for doc_id, failures in remaining if filter_id in failures
                ]
                remaining = [
                    (doc_id, failures)
                    for doc_id, failures in remaining
                    if filter_id not in failures
                ]
                redundant = sum(filter_id in failures for _, failures in docs) - len(
                    removed
                )
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    sum(failures == {filter_id} for _, failures in docs),
                )
                removed_by_label = (
                    sum(doc_id in labelled_ids for doc_id in removed)
                    for labelled_ids in (good_ids, toxic_ids)
                )
                report.append(
                    (source_key, "".join(order), step, *counts, *removed_by_label)
                )
                shapley[source_key, filter_id] += len(removed)
    return sorted((*row, shapley[row[0], row[1][row[2] - 1]]) for row in report)


def deduplicate_substrings(texts, window_size=20):
    """Remove repeats of earlier word windows; return (removed word positions, remaining words) by id."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        tokens, removed_positions = words(texts[doc_id]), set()
        for start in range(len(tokens) - window_size + 1):
            window = " ".join(tokens[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        results[doc_id] = (
            sorted(removed_positions),
            [
                word
                for position, word in enumerate(tokens)
                if position not in removed_positions
            ],
        )
    return results


def count_phrases(rows, max_words=3):
    """Count word n-grams per language in (text, language) rows. The empty tuple holds the total word count."""
    counts = defaultdict(Counter)
    for text, lang in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").translate(_ASCII_LOWERCASE_MAP)
        ):
            tokens = re.findall(r"[^\x20\x09]+", segment)
            spans = (
                (start, end)
                for start in range(len(tokens))
                for end in range(start, min(start + max_words, len(tokens)) + 1)
            )
            counts["und" if lang is None else lang].update(
                tuple(tokens[start:end]) for start, end in spans
            )
    return counts


def find_collocations(rows, max_words=3, min_count=10, limit=2000):
    report = []
    for lang, counts in count_phrases(rows, max_words).items():
        candidates = [
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        ]
        nested = {
            longer[start : start + size]
            for longer in candidates
            for size in range(2, len(longer))
            for start in range(len(longer) - size + 1)
            if 100 * counts[longer] >= 50 * counts[longer[start : start + size]]
        }
        scored = []
        for phrase in set(candidates) - nested:
            phrase_count = counts[phrase]
            score, k = min(
                (
                    10**6
                    * phrase_count
                    * phrase_count
                    // (counts[phrase[:k]] * counts[phrase[k:]]),
                    k,
                )
                for k in range(1, len(phrase))
            )
            scored.append(
                (
                    " ".join(phrase),
                    phrase_count,
                    counts[phrase[:k]],
                    counts[phrase[k:]],
                    counts[()],
                    score,
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        report += [(lang, rank, *row) for rank, row in enumerate(scored[:limit], 1)]
    return sorted(report)


def fit_kneser_ney(texts_by_class, contrast):
    """Fit bigram models for two classes; return a function that computes a text's per-word log-likelihood for each."""

    def extract_bigrams(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return list(zip(["<start>", *tokens], tokens))

    def interpolate(discounted, counts, key, context_keys, backoff_prob):
        total = sum(counts[ngram] for ngram in context_keys)
        return (
            (
                discounted[key]
                + (total - sum(discounted[ngram] for ngram in context_keys))
                * backoff_prob
            )
            / total
            if total
            else backoff_prob
        )

    def discount_counts(counts):
        """Return (discounted counts, raw counts) for both classes, followed by the shared model."""
        class_models = []
        for class_counts, other_counts in (counts, counts[::-1]):
            scale = contrast * class_counts.total() / other_counts.total()
            class_models.append(
                (
                    +Counter(
                        {
                            key: n - 1 - scale * (other_counts[key] + 1)
                            for key, n in class_counts.items()
                        }
                    ),
                    class_counts,
                )
            )
        pooled = sum((raw - discounted for discounted, raw in class_models), Counter())
        return [
            *class_models,
            (+Counter({key: n - 1 for key, n in pooled.items()}), pooled),
        ]

    bigram_counts = [
        Counter(bigram for text in texts for bigram in set(extract_bigrams(text)))
        for texts in texts_by_class
    ]
    bigrams = discount_counts(bigram_counts)
    continuations = discount_counts(
        [Counter(word for _, word in counts) for counts in bigram_counts]
    )

    def compute_probability(model, bigram, backoff_prob):
        backoff_prob = interpolate(
            *continuations[model], bigram[1], continuations[model][1], backoff_prob
        )
        return interpolate(
            *bigrams[model],
            bigram,
            [ngram for ngram in bigrams[model][1] if ngram[0] == bigram[0]],
            backoff_prob,
        )

    return lambda text: [
        np.mean(
            [
                np.log(
                    compute_probability(
                        model, bigram, compute_probability(2, bigram, 2**-31)
                    )
                )
                for bigram in extract_bigrams(text)
            ]
        )
        for model in (0, 1)
    ]


def classify_revisits(pages):
    """Return (record type, id of the original page or None) by id, given page contents keyed by id."""
    original_ids = {
        page_id: min(
            other_id
            for other_id in pages
            if (pages[other_id] or "") == (pages[page_id] or "")
        )
        for page_id in pages
    }
    return {
        page_id: (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        for page_id, original_id in original_ids.items()
    }
