"""Python reference implementations that share no code with the corpus operators they verify."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import numpy as np
import xxhash

Span = tuple[str, int, int]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def format_spans(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def text_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines and words in repeated trigrams."""
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    covered = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        symbols,
        len(lines) - len(set(lines)),
        len(covered),
    )


def simhash(text: str | None, shingle_size: int = 4) -> int:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(tokens) - shingle_size, 0) + 1) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(
            " ".join(tokens[start : start + shingle_size]).encode(), 42
        )
        for start in starts
    ]
    values = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * ((values >> bit) & 1).sum() > len(values)
    )


def connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Link fingerprints by Hamming distance and map each ID to the smallest ID in its component."""
    labels = {}
    for root_id in sorted(fingerprints):
        stack = [] if root_id in labels else [root_id]
        labels.setdefault(root_id, root_id)
        while stack:
            current = fingerprints[stack.pop()]
            for node, other in fingerprints.items():
                if (
                    node not in labels
                    and ((current ^ other) % 2**64).bit_count() <= max_distance
                ):
                    labels[node] = root_id
                    stack.append(node)
    return labels


def find_secrets(text: str | None) -> list[Span]:
    key_pattern = "(?ai)(password|passwd|secret|token|api_?key)"
    assignment_pattern = (
        key_pattern + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    )
    detectors = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii(text: str | None) -> list[Span]:
    def get_digits(value: str) -> list[int]:
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits: list[int]) -> bool:
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: all(int(octet) <= 255 for octet in value.split(".")),
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 16 <= len(get_digits(value)) <= 19
            and passes_luhn(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(get_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def target_word_counts(word_counts: dict[str | None, int]) -> dict[str | None, float]:
    """Compute target word counts per source, cycling weights 1, 2, 3 and capping at 3 epochs."""
    sources = sorted(word_counts, key=lambda source: (source is None, source or ""))
    weights = {source: 1 + i % 3 for i, source in enumerate(sources)}
    capped = {}
    while True:
        budget = sum(word_counts.values()) - sum(capped.values())
        targets = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        over_cap = [
            source
            for source, count in targets.items()
            if count > 3 * word_counts[source]
        ]
        if not over_cap:
            return capped | targets
        for source in over_cap:
            capped[source] = 3.0 * word_counts[source]
            del weights[source]


def neighbours(
    vectors: dict[int, list[float]], queries: list[int], k: int
) -> dict[int, list[int]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    nearest = {}
    for query_id in queries:
        ranked_ids = ids[np.lexsort((ids, -(matrix * vectors[query_id]).sum(axis=1)))]
        nearest[query_id] = ranked_ids[ranked_ids != query_id][:k].tolist()
    return nearest
