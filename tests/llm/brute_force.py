"""Brute-force reference implementations of the operators. They share no code with the library."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
HIGH_CONFIDENCE_SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def sha256(content):
    return hashlib.sha256(
        content if isinstance(content, bytes) else content.encode()
    ).hexdigest()


def lower(text):
    return (text or "").encode().lower().decode()


def windows(items, size):
    return [
        tuple(items[start : start + size]) for start in range(len(items) - size + 1)
    ]


def repeated_passages(texts, length):
    """Yield the removed byte spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    passage_counts = Counter(
        content[start : start + length]
        for content in contents
        for start in range(len(content) - length + 1)
    )
    for content in contents:
        removal_mask = bytearray(len(content))
        for start in range(len(content) - length + 1):
            if passage_counts[content[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        yield spans, bytes(
            byte for byte, is_removed in zip(content, removal_mask) if not is_removed
        )


def quality_measures(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed)."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    trigram_counts = Counter(windows(words, 3))
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(windows(words, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def cluster_by_jaccard(texts, n, threshold):
    """Map each document ID in the ``texts`` dict to its (shingle count, component ID, link count)."""
    words_by_id = {
        doc_id: WORD_PATTERN.findall(lower(text)) for doc_id, text in texts.items()
    }
    shingles = {
        doc_id: set(windows(words, min(n, len(words)))) if words else set()
        for doc_id, words in words_by_id.items()
    }
    components, link_counts, exact_threshold = (
        {doc_id: doc_id for doc_id in texts},
        Counter(),
        Fraction(str(threshold)),
    )
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and overlap >= exact_threshold * (
            len(shingles[left_id]) + len(shingles[right_id]) - overlap
        ):
            link_counts.update([left_id, right_id])
            low, high = sorted([components[left_id], components[right_id]])
            components = {
                doc_id: low if component_id == high else component_id
                for doc_id, component_id in components.items()
            }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], link_counts[doc_id])
        for doc_id in texts
    }


def contamination(text, items, ngram_size):
    """Return the word count, matched word positions and sorted IDs of the matching ``items`` (item_id, text)."""
    words = PLAIN_WORD.findall(lower(text))
    hit_positions = set()
    matched_ids = set()
    tokenized_items = sorted(
        (
            (PLAIN_WORD.findall(lower(item_text)), item_id)
            for item_id, item_text in items
        ),
        key=lambda item: len(item[0]),
    )
    for width, group in groupby(
        tokenized_items, key=lambda item: min(ngram_size, len(item[0]))
    ):
        doc_ngrams = windows(words, width) if width else []
        for item_words, item_id in group:
            if shared_ngrams := set(windows(item_words, width)).intersection(
                doc_ngrams
            ):
                hit_positions |= {
                    start + offset
                    for start, ngram in enumerate(doc_ngrams)
                    if ngram in shared_ngrams
                    for offset in range(width)
                }
                matched_ids.add(item_id)
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def find_high_confidence_secrets(text, whole=False):
    """Return (kind, start, end) for each secret value, or full match if ``whole``, sorted by start and pattern order."""
    matches = [
        (match.start(0 if whole else group), rank, kind, match.end(group))
        for rank, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_SECRET_PATTERNS
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def compute_roc_auc(scores, labels):
    """Return the probability that a positive example (label 1) scores higher than a negative one (label 0)."""
    positives, negatives = (
        [score for score, label in zip(scores, labels) if label == target]
        for target in (1, 0)
    )
    return (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
    )
