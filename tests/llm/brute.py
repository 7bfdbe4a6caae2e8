"""Brute-force reference implementations of the corpus operators, written from their definitions."""

import hashlib
import html
import re
import struct
from collections import Counter, defaultdict

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(value):
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def extract_article_text(page):
    """Extract the text of a page's ``<article>``. Supports only a heading, paragraphs, line breaks and bold text."""
    article = re.search(r"<article>(.*)</article>", page or "", re.DOTALL)
    blocks = (
        re.split(r"</?(?:h1|p|br)>", article[1].replace("<b>", "")) if article else []
    )
    return "\n".join(
        filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
    )


def longest_common_length(left, right):
    row = [0] * (len(right) + 1)
    for left_item in left:
        prev_row, row = row, [0]
        for i, right_item in enumerate(right):
            row.append(
                prev_row[i] + 1
                if left_item == right_item
                else max(row[-1], prev_row[i + 1])
            )
    return row[-1]


def find_base_spans(text):
    def extract_digits(span):
        return [int(digit) for digit in re.findall("[0-9]", span)]

    def is_card_number(span):
        luhn_terms = (
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(span)))
        )
        return 14 <= len(extract_digits(span)) <= 19 and sum(luhn_terms) % 10 == 0

    pii_rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda span: max(map(float, span.split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", is_card_number),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda span: 10 <= len(extract_digits(span)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in pii_rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def remove_repeated_spans(texts, length):
    """Remove repeated ``length``-byte substrings, returning the merged removed spans and remaining bytes per text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return results


def min_edit_distance(passage, words):
    """Return the minimum edit distance between ``passage`` and any contiguous subsequence of ``words``."""
    row = [0] * (len(words) + 1)
    for passage_word in passage:
        prev_row, row = row, [row[0] + 1]
        for i, word in enumerate(words):
            row.append(
                min(
                    prev_row[i] + (passage_word != word),
                    prev_row[i + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def compute_text_metrics(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def compute_token_digests(processor, text):
    token_ids = processor.encode(text or "", add_bos=True, add_eos=True)
    return (
        len(token_ids),
        sha256(struct.pack(f"<{len(token_ids)}I", *token_ids)),
        sha256(processor.decode(token_ids)),
    )


def shingles(text, width):
    words = WORD_PATTERN.findall((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, min(len(words), 1)))
    )


def find_duplicate_groups(texts, width, min_jaccard_percent):
    """Map each id in ``{doc_id: text}`` to its shingle count and the smallest id in its near-duplicate group."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    inverted_index = defaultdict(list)
    parents = {doc_id: doc_id for doc_id in texts}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for doc_id, doc_shingles in shingle_sets.items():
        for other_id, n_shared in Counter(
            other_id for shingle in doc_shingles for other_id in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= min_jaccard_percent * (
                len(doc_shingles) + len(shingle_sets[other_id]) - n_shared
            ):
                low, high = sorted([find_root(doc_id), find_root(other_id)])
                parents[high] = low
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    return {doc_id: (len(shingle_sets[doc_id]), find_root(doc_id)) for doc_id in texts}


def compute_conversation_digests(rows):
    """Group ``(conv_id, turn, role, text)`` rows and yield id, turn count, digest, and assistant text length and digest."""
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(
        rows, key=lambda row: [(value is None, value) for value in row[1:]]
    ):
        conversations[conv_id].append((role or "", text or ""))
    for conv_id, turns in conversations.items():
        loss_text = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(
            "".join(f"{role}\n{text}\n" for role, text in turns)
        ), len(loss_text), sha256(loss_text)
