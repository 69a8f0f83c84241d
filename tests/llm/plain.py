"""Naive reference implementations for verifying the text operators."""

import hashlib
import math
import re
import string
from collections import Counter
from itertools import combinations

import zstandard

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(words, width):
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def quality_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    windows = ngrams(words, 5)
    counts = Counter(windows)
    repeated = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def jaccard_components(docs, width, min_percent):
    """Return ``doc_id, n_shingles, component_id, n_links`` by comparing all document pairs. Ids must be unique."""
    shingles = {}
    for doc_id, text in docs:
        words = split_on_whitespace((text or "").translate(ASCII_LOWER))
        shingles[doc_id] = (
            set(ngrams(words, min(width, len(words)))) if words else set()
        )
    components = {doc_id: {doc_id} for doc_id in shingles}
    degrees = Counter()
    for a, b in combinations(shingles, 2):
        min_size, max_size = sorted((len(shingles[a]), len(shingles[b])))
        if min_size and 100 * min_size >= min_percent * max_size:
            overlap = len(shingles[a] & shingles[b])
            if 100 * overlap >= min_percent * (min_size + max_size - overlap):
                degrees.update((a, b))
                if components[a] is not components[b]:
                    merged = components[a] | components[b]
                    components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in shingles
    )


def contamination(texts, items, window=10):
    """Yield each text's word count, contaminated word positions and matching item ids."""

    def tokenize(text):
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
        )

    items_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for ngram in ngrams(words, min(window, len(words))) if words else []:
            items_by_ngram.setdefault(ngram, set()).add(item_id)
    widths = set(map(len, items_by_ngram))
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for width in widths:
            for start, ngram in enumerate(ngrams(words, width)):
                if ngram in items_by_ngram:
                    matched_positions.update(range(start, start + width))
                    matched_ids |= items_by_ngram[ngram]
        yield len(words), sorted(matched_positions), sorted(
            str(item_id) for item_id in matched_ids - {None}
        )


def cross_entropies(texts, in_target, order, min_documents, prior):
    """Yield each text's bits per token under the target (text held out) and background (token held out) models."""
    words = [split_on_whitespace((text or "").lower()) for text in texts]
    doc_freq = Counter(
        word
        for doc, is_target in zip(words, in_target)
        if is_target
        for word in set(doc)
    )
    tokens = [
        [word if doc_freq[word] >= min_documents else 0 for word in doc]
        + [None] * bool(doc)
        for doc in words
    ]
    token_counts = Counter(token for doc in tokens for token in doc)
    doc_ngrams = [ngrams([None] * (order - 1) + doc, order) for doc in tokens]

    def cross_entropy(doc_id, train_ids, n_held_out, prior_weight):
        ngram_counts = Counter(
            ngram[-n:]
            for i in train_ids
            for ngram in doc_ngrams[i]
            for n in range(1, order + 1)
        )
        context_counts = Counter()
        for gram, count in ngram_counts.items():
            context_counts[gram[:-1]] += count
        bits = 0
        for ngram in doc_ngrams[doc_id]:
            probability = token_counts[ngram[-1]] / token_counts.total()
            for n in range(1, order + 1):
                n_matches = ngram_counts[ngram[-n:]] - n_held_out
                n_contexts = context_counts[ngram[-n:-1]] - n_held_out
                probability = (n_matches + prior_weight * probability) / (
                    n_contexts + prior_weight
                )
            bits -= math.log2(probability)
        return bits / len(doc_ngrams[doc_id]) if doc_ngrams[doc_id] else math.nan

    doc_ids = range(len(texts))
    size_ratio = token_counts.total() / sum(
        len(doc) for doc, is_target in zip(tokens, in_target) if is_target
    )
    for doc_id in doc_ids:
        target_ids = [
            other_id
            for other_id in doc_ids
            if in_target[other_id] and other_id != doc_id
        ]
        yield cross_entropy(doc_id, target_ids, 0, prior), cross_entropy(
            doc_id, doc_ids, 1, prior * size_ratio
        )


def prefix_trie(conversations):
    """Build prefix trie rows with end digests from a mapping of conversation id to a list of (role, text)."""
    ids_by_prefix = {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix.setdefault(tuple(turns[:depth]), []).append(conv_id)
    n_children = Counter(node[:-1] for node in ids_by_prefix if node)
    n_leaves, words_saved = Counter(), Counter()
    for node, ids in ids_by_prefix.items():
        for depth in range(len(node) + 1):
            n_leaves[node[:depth]] += not n_children[node]
            words_saved[node[:depth]] += (
                (len(ids) - 1) * len(split_on_whitespace(node[-1][1])) if node else 0
            )
    rows = []
    for node, ids in ids_by_prefix.items():
        end_ids = ",".join(
            str(conv_id) for conv_id in ids if len(conversations[conv_id]) == len(node)
        )
        stats = (
            len(ids),
            n_children[node],
            n_leaves[node],
            words_saved[node],
            hashlib.sha256(end_ids.encode()).hexdigest(),
        )
        rows.append(
            (ids[0], len(node), ids_by_prefix[node[:-1]][0] if node else None, *stats)
        )
    return sorted(rows)


def group_conversations(rows):
    """Group (conv_id, turn, role, text) rows into an ordered list of (role, text) per conversation."""
    conversations = {}
    sortable_rows = [
        (conv_id, turn is not None, turn, role or "", text or "")
        for conv_id, turn, role, text in rows
    ]
    for conv_id, _, _, role, text in sorted(sortable_rows):
        conversations.setdefault(conv_id, []).append((role, text))
    return conversations


def shard_places(sizes, n_shards):
    """Return ``shard, slot, byte_offset`` for each record, in input order."""
    assignments = []
    bytes_before = 0
    cursors = {}
    total_bytes = sum(sizes)
    for size in sizes:
        shard = (2 * bytes_before + size) * n_shards // (2 * total_bytes)
        slot, offset = cursors.get(shard, (0, 0))
        assignments.append((shard, slot, offset))
        bytes_before, cursors[shard] = bytes_before + size, (slot + 1, offset + size)
    return assignments


def passes_compression_bounds(text, rules):
    """Return whether the compression ratios of a text and at least 70% of its chunks are within bounds."""

    def is_within_bounds(data):
        min_ratio, max_ratio = rules.band(len(data))
        compressed = zstandard.ZstdCompressor(
            level=3, write_content_size=False
        ).compress(data)
        return min_ratio <= len(compressed) / len(data) <= max_ratio

    data, size = text.encode(), rules.chunk_bytes
    chunks = (
        [data[: start + size][-size:] for start in range(0, len(data), size)]
        if len(data) > size
        else []
    )
    return is_within_bounds(data) and sum(
        not is_within_bounds(chunk) for chunk in chunks
    ) <= 0.3 * len(chunks)
