"""Pure-Python reference implementations of the text operators."""

import itertools
import math
import re
import string
from collections import Counter

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_PATTERNS = {
    "assign": re.compile(
        r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.ASCII | re.IGNORECASE,
    ),
    "access": re.compile("AKIA[A-Z0-9]+"),
    "hex": re.compile("[0-9a-f]+"),
}


def words(text):
    return re.findall(r"[^ \t-\r]+", (text or "").translate(_LOWER))


def plain_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def find_benchmark_matches(texts, items, window=10):
    """Return the word count, matched word positions and matched item ids for each text."""
    ngram_index = {}
    for item_id, text in items:
        item_words = plain_words(text)
        for start in range(max(len(item_words) - window + 1, bool(item_words))):
            item_key = "" if item_id is None else str(item_id)
            ngram_index.setdefault(
                tuple(item_words[start : start + window]), set()
            ).add(item_key)
    lengths, results = set(map(len, ngram_index)), []
    for text in map(plain_words, texts):
        positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(text) - length + 1):
                if item_ids := ngram_index.get(tuple(text[start : start + length])):
                    positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results.append((len(text), sorted(positions), sorted(matched_ids)))
    return results


def compute_mix_targets(sizes, weights, budget_ratio=1.5, max_copies=2):
    targets, budget = {}, budget_ratio * sum(sizes.values())
    caps = {source: max_copies * size for source, size in sizes.items()}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = {
            name: caps[name] for name in remaining if scale * weights[name] > caps[name]
        }
        targets |= capped or {source: scale * weights[source] for source in remaining}
    return targets


def find_base_secrets(text):
    spans = [
        (kind, *match.span())
        for kind, pattern in _SECRET_PATTERNS.items()
        for match in pattern.finditer(text or "")
        if len(match[2 if kind == "assign" else 0])
        >= {"assign": 8, "access": 16, "hex": 32}[kind]
    ]
    return sorted(spans, key=lambda span: span[1])


def unigram_scores(training_texts, texts):
    """Return each text's token count, in-vocabulary token count and smoothed log10 likelihood."""
    counts = Counter(token for text in training_texts for token in [*words(text), None])
    total = counts.total() + len(counts) + 1
    freqs = ([counts[token] for token in [*words(text), None]] for text in texts)
    return [
        (len(f), sum(map(bool, f)), sum(math.log10((c + 1) / total) for c in f))
        for f in freqs
    ]


def top_k_by_dot_product(vectors, queries, k=5):
    def quantize_valid_vectors(rows):
        return [
            (key, [math.floor(256 * x) for x in vector])
            for key, vector in rows
            if None not in (key, vector)
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    hits = []
    candidates = quantize_valid_vectors(vectors)
    for query_id, query in quantize_valid_vectors(queries):
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in candidates
            if key != query_id
        )
        hits += [
            (query_id, rank, key, -cost)
            for rank, (cost, key) in enumerate(scored[:k], 1)
        ]
    return hits


def jaccard_groups(rows, n=5, threshold_pct=75):
    """Return (id, shingle count, connected component id, degree) for each (id, text) row."""
    shingles = [
        {tuple(text[i : i + n]) for i in range(max(len(text) - n + 1, bool(text)))}
        for text in (words(text) for _, text in rows)
    ]
    components = [{i} for i in range(len(rows))]
    degrees = Counter()
    for a, b in itertools.combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees.update([a, b])
            if components[a] is not components[b]:
                components[a] |= components[b]
                for member in components[b]:
                    components[member] = components[a]
    min_ids = (
        min({rows[i][0] for i in members} - {None}, default=None)
        for members in components
    )
    return [
        (rows[i][0], len(shingles[i]), min_id, degrees[i])
        for i, min_id in enumerate(min_ids)
    ]
