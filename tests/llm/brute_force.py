"""Brute-force reference implementations of the operators."""

import re
from itertools import combinations

_BASE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_base_pii_spans(text):
    """Return the PII type, start and end of every email, IP address, card number and phone number."""
    matches = (
        (pii_type, match)
        for pii_type, pattern in _BASE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (pii_type, *match.span())
        for pii_type, match in matches
        if _is_valid(pii_type, match[0])
    ]


def _is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 8 <= len(digits) <= 15


def cluster_by_jaccard(texts, shingle_size=5, threshold_pct=80):
    """Map each document ID to its shingle count, the smallest ID in its connected component, and its degree."""
    shingles = {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components, degrees = {doc_id: doc_id for doc_id in texts}, dict.fromkeys(texts, 0)
    for left, right in combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            min_id, max_id = sorted((components[left], components[right]))
            if min_id != max_id:
                components = {
                    doc_id: min_id if label == max_id else label
                    for doc_id, label in components.items()
                }
    return {
        doc_id: (len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in texts
    }


def edit_distance(left, right):
    """Return the Levenshtein distance between two strings."""
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def repeated_lines(texts, max_edits, chars_per_edit):
    """Return each duplicate line's location, the location of the earlier line it matches, and their edit distance."""
    first_seen, duplicates = {}, []
    for doc_id in sorted(texts):
        for line_no, line in enumerate((texts[doc_id] or "").split("\n")):
            if line in first_seen:
                duplicates.append((doc_id, line_no, *first_seen[line], 0))
            elif line.strip():
                for candidate, location in first_seen.items():
                    limit = min(
                        max_edits, min(len(line), len(candidate)) // chars_per_edit
                    )
                    if (
                        abs(len(line) - len(candidate)) <= limit
                        and (distance := edit_distance(line, candidate)) <= limit
                    ):
                        duplicates.append((doc_id, line_no, *location, distance))
                        break
                first_seen[line] = doc_id, line_no
    return duplicates
