"""Brute-force, pure-Python reference implementations of the exact operators."""

import hashlib
import re
import string
from collections import Counter, defaultdict

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ngrams(sequence: list, length: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def find_exact_duplicates(docs) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[(text or "").translate(ASCII_LOWER)].append(doc_id)
    return [
        (doc_id, max(ids), len(ids), rank == 0, sha256(text))
        for text, ids in groups.items()
        for rank, doc_id in enumerate(sorted(ids, reverse=True))
    ]


def shingle_set(text: str | None) -> set[tuple]:
    tokens = words((text or "").translate(ASCII_LOWER))
    return set(ngrams(tokens, min(5, len(tokens)))) if tokens else set()


def find_near_duplicates(docs) -> list[tuple]:
    shingles_by_id = {doc_id: shingle_set(text) for doc_id, text in docs}
    inverted_index = defaultdict(list)
    groups = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for doc_id, shingles in shingles_by_id.items():
        for other_id, overlap in Counter(
            other_id for shingle in shingles for other_id in inverted_index[shingle]
        ).items():
            if (
                100 * overlap
                >= 75 * (len(shingles) + len(shingles_by_id[other_id]) - overlap)
                and other_id not in groups[doc_id]
            ):
                merged = groups[doc_id] | groups[other_id]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def remove_repeated_substrings(docs, window: int = 50) -> list[tuple]:
    first_id_by_ngram, results = {}, []
    for doc_id, text in sorted(docs, key=lambda doc: doc[0]):
        tokens, removed_positions = words(text), set()
        for start, ngram in enumerate(ngrams(tokens, window)):
            if first_id_by_ngram.setdefault(ngram, doc_id) < doc_id:
                removed_positions.update(range(start, start + window))
        cleaned_text = " ".join(
            token
            for position, token in enumerate(tokens)
            if position not in removed_positions
        )
        results.append((doc_id, len(tokens), len(removed_positions), cleaned_text))
    return results


def find_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_sum = sum(digits[-1::-2]) + sum(
                sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
            )
            return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = (
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def find_contamination(docs, items, min_similarity: float = 0.75) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+", (text or "").upper())

    def count_chars(shingles: set[tuple]) -> int:
        return sum(len(" ".join(shingle)) for shingle in shingles)

    benchmark = [
        (item_id, len(tokenize(text)), set(ngrams(tokenize(text), 5)))
        for item_id, text in items
    ]
    results = []
    for doc_id, text in docs:
        doc_shingles = ngrams(tokenize(text), 5)
        for item_id, num_tokens, item_shingles in benchmark:
            if not item_shingles.isdisjoint(doc_shingles):
                windows = map(
                    set, ngrams(doc_shingles, min(num_tokens - 4, len(doc_shingles)))
                )
                scores = [
                    count_chars(window & item_shingles)
                    / count_chars(window | item_shingles)
                    for window in windows
                ]
                if max(scores) >= min_similarity:
                    results.append(
                        (doc_id, item_id, max(scores), scores.index(max(scores)))
                    )
    return results
