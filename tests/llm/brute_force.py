"""Brute-force reference implementations of the corpus operators."""

import hashlib
import math
import re
import zlib
from collections import Counter

import xxhash


def sort_rows(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def sha256(data):
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def lowercase_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def held_out(doc_id, n_folds):
    return doc_id is None or zlib.crc32(str(doc_id).encode()) % n_folds == 0


def find_overlap(text, items, max_words=10, max_coverage=1.0):
    """Return a text's words, the positions covered by benchmark n-grams, and the matched item IDs."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        width = min(max_words, math.ceil(max_coverage * len(item_words)))
        item_ngrams = set(sliding_windows(item_words, width)) if item_words else set()
        for start, ngram in enumerate(sliding_windows(words, width)):
            if ngram in item_ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return words, matched_positions, sorted(matched_ids)


def compute_quality_counts(text):
    words, text = split_words(text), text or ""
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def compute_simhash(text):
    words = split_words(lowercase_ascii(text))
    shingles = sliding_windows(words, min(3, len(words))) if words else []
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_connected_components(n_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(n_nodes)]
    for left, right in edges:
        merged = components[left] | components[right]
        for node in merged:
            components[node] = merged
    return components


def compute_mix_targets(sizes, weights):
    targets, total = {}, sum(sizes.values())
    while True:
        uncapped = [source for source in sizes if source not in targets]
        per_weight = (total - sum(targets.values())) / (
            sum(weights[s] for s in uncapped) or 1
        )
        over_cap = [
            source
            for source in uncapped
            if weights[source] * per_weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: weights[source] * per_weight for source in uncapped
            }
        targets |= {source: 3 * sizes[source] for source in over_cap}


def find_base_secrets(text):
    keywords = "password|passwd|secret|token|api_?key"
    assignment_pattern = (
        rf"""({keywords})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def deduplicate_substrings(docs, length):
    """Map each distinct ``(doc_id, text)`` to its substring deduplication result.

    A result holds the total byte count, removed byte count, removed span count and remaining bytes.
    """
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(docs), key=lambda doc: (doc[0] is None, doc[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        remaining = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = (
            len(data),
            sum(duplicate_mask),
            len(re.findall(b"\1+", duplicate_mask)),
            remaining,
        )
    return results


def is_one_edit_apart(first, second):
    shorter, longer = sorted((first, second), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer)) == 1
    deletions = (longer[:i] + longer[i + 1 :] for i in range(len(longer)))
    return len(longer) == len(shorter) + 1 and shorter in deletions


def group_spelling_variants(texts, min_length=7, min_count=2, ratio=10):
    """Group spelling variants by comparing all word pairs.

    Return rows of word, canonical form, root, word count, neighbor count and canonical form count.
    """
    token_counts = Counter(
        token
        for text in texts
        for token in re.findall("[a-zÀ-ÿ]+", lowercase_ascii(text))
    )
    counts = {
        word: n
        for word, n in token_counts.items()
        if len(word) >= min_length and n >= min_count
    }
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbors = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w))
        for word in counts
        if neighbors[word]
    }
    canonical_forms = {
        word: form
        for word, form in top_neighbors.items()
        if counts[form] >= ratio * counts[word]
    }

    def find_root(word):
        return find_root(canonical_forms[word]) if word in canonical_forms else word

    return sorted(
        (
            word,
            canonical_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(canonical_forms.get(word)),
        )
        for word, n in counts.items()
    )


def hard_negatives(rows, anchors, scale=256):
    """Mine triplets from ``(id, label, vector)`` rows by ranking all rows against each anchor."""
    points = {
        key: (label, [math.floor(scale * x) for x in vector])
        for key, label, vector in rows
    }
    triplets = []
    for anchor in anchors:
        anchor_label, anchor_vector = points[anchor]
        ranked = sorted(
            (
                -sum(a * b for a, b in zip(anchor_vector, vector)),
                key,
                label == anchor_label,
            )
            for key, (label, vector) in points.items()
            if key != anchor
        )
        positives = [
            (key, -score) for score, key, is_positive in ranked if is_positive
        ][:5]
        negatives = [
            (key, -score) for score, key, is_positive in ranked if not is_positive
        ]
        for positive, positive_score in positives:
            within_margin = [
                candidate
                for candidate in negatives
                if 80 * positive_score <= 100 * candidate[1] <= 100 * positive_score
            ]
            for rank, (negative, score) in enumerate(within_margin[:5], start=1):
                triplets.append(
                    (anchor, positive, rank, negative, positive_score, score)
                )
    return sorted(triplets)
