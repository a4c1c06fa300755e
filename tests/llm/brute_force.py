"""Brute-force reference implementations of the operators, for small inputs only."""

import re
from collections import Counter, defaultdict

import numpy as np
import xxhash
from tokenizers import Tokenizer

from hailstone.llm.tokens import Vocabulary


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def encode_texts(vocabulary: Vocabulary, texts: list[str | None]) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(vocabulary.path)
    tokenizer.encode_special_tokens = vocabulary.specials_as_text
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def remove_repeated_spans(
    texts: dict[int, str | None], min_length: int
) -> dict[int, tuple[list, bytes]]:
    """Remove spans seen in earlier documents; return each document's removed spans and remaining bytes."""
    seen_windows, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + min_length]
            for start in range(len(data) - min_length + 1)
        ]
        removal_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen_windows:
                removal_mask[start : start + min_length] = b"x" * min_length
        seen_windows.update(windows)
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
    return results


def find_maximal_repeats(texts: dict[int, str], min_length: int) -> dict[bytes, list]:
    """Return the occurrences of each cross-document repeat that cannot be extended left or right."""
    occurrences_by_substring = defaultdict(list)
    for doc_id, text in texts.items():
        data = text.encode()
        for start in range(len(data)):
            for end in range(start + min_length, len(data) + 1):
                left = data[start - 1] if start else ("edge", doc_id)
                right = data[end] if end < len(data) else ("edge", doc_id)
                occurrences_by_substring[data[start:end]].append(
                    (doc_id, left, right, start)
                )
    return {
        repeat: sorted((doc_id, start) for doc_id, _, _, start in occurrences)
        for repeat, occurrences in occurrences_by_substring.items()
        if all(
            len({occurrence[field] for occurrence in occurrences}) > 1
            for field in range(3)
        )
    }


def compute_quality_metrics(text: str | None) -> tuple[int, ...]:
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def simhash(text: str | None) -> int:
    tokens = split_words((text or "").encode().lower().decode())
    shingles = [
        " ".join(tokens[start : start + 3])
        for start in range(max(len(tokens) - 2, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    """Map each key to the smallest key in its connected component, linking fingerprints within ``radius`` bits."""
    keys = sorted(fingerprints)
    values = np.array([fingerprints[key] % 2**64 for key in keys], np.uint64)
    labels = {}
    for root in range(len(keys)):
        frontier = [root]
        while frontier:
            node = frontier.pop()
            if keys[node] not in labels:
                labels[keys[node]] = keys[root]
                frontier += np.flatnonzero(
                    np.bitwise_count(values ^ values[node]) <= radius
                ).tolist()
    return labels


def nearest(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[tuple[int, float]]:
    ids = np.array([vec_id for vec_id in sorted(vectors) if vec_id != query_id])
    products = np.array([vectors[vec_id] for vec_id in ids], float) * np.array(
        vectors[query_id], float
    )
    scores = products.cumsum(axis=1)[:, -1]
    return [
        (int(ids[i]), float(scores[i])) for i in np.argsort(-scores, kind="stable")[:k]
    ]
