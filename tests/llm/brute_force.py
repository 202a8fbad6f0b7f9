"""Brute-force reference implementations of the deduplication operators, taking ``{doc_id: text}`` as input."""

from collections import defaultdict
from itertools import combinations, groupby


def _encode_texts(texts):
    return {doc_id: (texts[doc_id] or "").encode() for doc_id in sorted(texts)}


def _group_into_spans(positions):
    runs = (
        [pos for _, pos in run]
        for _, run in groupby(enumerate(sorted(positions)), lambda x: x[1] - x[0])
    )
    return [(run[0], run[-1] + 1) for run in runs]


def repeated_words(texts, width):
    """Remove every window of ``width`` words already seen in the same or an earlier document.

    Return ``{doc_id: (n_words, n_removed, spans, kept_text)}``.
    """
    seen, result = set(), {}
    for doc_id, text in _encode_texts(texts).items():
        words, removed = tuple(text.split()), set()
        for start in range(len(words) - width + 1):
            if (window := b" ".join(words[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        kept_text = b" ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        result[doc_id] = (
            len(words),
            len(removed),
            _group_into_spans(removed),
            kept_text.decode(),
        )
    return result


def repeated_bytes(texts, width):
    """Remove every window of ``width`` bytes already seen in an earlier document.

    Return ``{doc_id: (n_bytes, n_removed, spans, kept_bytes)}``.
    """
    seen, result = set(), {}
    for doc_id, text in _encode_texts(texts).items():
        windows, removed = [
            text[start : start + width] for start in range(len(text) - width + 1)
        ], set()
        for start, window in enumerate(windows):
            if window in seen:
                removed.update(range(start, start + width))
        seen.update(windows)
        kept_bytes = bytes(byte for pos, byte in enumerate(text) if pos not in removed)
        result[doc_id] = (
            len(text),
            len(removed),
            _group_into_spans(removed),
            kept_bytes,
        )
    return result


def find_near_duplicate_components(texts, threshold_pct):
    """Find connected components of documents linked by a shingle Jaccard similarity of at least ``threshold_pct``.

    Return ``{doc_id: (n_shingles, component_id, kept)}``.
    """
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in _encode_texts(texts).items():
        words = text.lower().split()
        shingles[doc_id] = {
            b" ".join(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        n_shared = len(shingles[a] & shingles[b])
        if components[a] != components[b] and 100 * n_shared >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            min_id, max_id = sorted([components[a], components[b]])
            components = {
                doc_id: min_id if label == max_id else label
                for doc_id, label in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in components.items()
    }
