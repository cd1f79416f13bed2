"""Exact pure-Python reference implementations of the corpus operators, row by row or pairwise."""

import base64
import os
import re
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer

from wiresift.llm.queries import BYTE_RANKS_FILE

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def quality_counts(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(sliding_windows(tokens, 8))
    starts = [
        start
        for start, ngram in enumerate(sliding_windows(tokens, 8))
        if ngram_counts[ngram] > 1
    ]
    n_repeat_words = len({start + offset for start in starts for offset in range(8)})
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat_words,
        "base_failed": len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens),
    }


def similar_pairs(sets, percent):
    """Return all key pairs whose sets have a Jaccard similarity of at least ``percent`` / 100."""
    return [
        (a, b)
        for (a, left), (b, right) in combinations(sets.items(), 2)
        if 0 < percent * max(len(left), len(right)) <= 100 * min(len(left), len(right))
        and 100 * len(left & right) >= percent * len(left | right)
    ]


def connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(members) for node, members in components.items()}


def jaccard_components(texts, width=5, percent=80):
    """Return ``(n_shingles, component_id, n_links)`` keyed by document ID."""
    words_by_doc = {doc_id: words(lower(text)) for doc_id, text in texts.items()}
    shingles = {
        i: set(sliding_windows(w, min(width, len(w)) or 1))
        for i, w in words_by_doc.items()
    }
    edges = similar_pairs(shingles, percent)
    roots = connected_components(shingles, edges)
    degrees = Counter(node for edge in edges for node in edge)
    return {i: (len(shingles[i]), roots[i], degrees[i]) for i in shingles}


def deduplicated_lines(texts, width=8, percent=80):
    lines_by_doc = {
        i: text.split("\n") for i, text in texts.items() if text is not None
    }
    shingles = {
        (i, line_no): set(sliding_windows(line, min(width, len(line))))
        for i in lines_by_doc
        for line_no, line in enumerate(lines_by_doc[i])
        if words(line)
    }
    roots = connected_components(shingles, similar_pairs(shingles, percent))
    return dict.fromkeys(texts) | {
        i: "\n".join(
            line for n, line in enumerate(lines) if roots.get((i, n), (i, n)) == (i, n)
        )
        for i, lines in lines_by_doc.items()
    }


def benchmark_hits(texts, items, width=10):
    """Return ``(n_words, n_hit, matched item IDs)`` keyed by document ID."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        for ngram in sliding_windows(
            tokenize(text), min(width, len(tokenize(text))) or 1
        ):
            ngram_index[ngram].add("" if item_id is None else str(item_id))
    ngram_sizes = set(map(len, ngram_index))
    results = {}
    for doc_id, text in texts.items():
        hit_positions, matched_item_ids = set(), set()
        for size in ngram_sizes:
            for start, ngram in enumerate(sliding_windows(tokenize(text), size)):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + size))
                    matched_item_ids |= ngram_index[ngram]
        results[doc_id] = (
            len(tokenize(text)),
            len(hit_positions),
            sorted(matched_item_ids),
        )
    return results


def find_base_spans(text):
    """Return ``kind:start:end`` for each valid email, IPv4 address, card and phone number."""

    def extract_digits(value):
        return [int(character) for character in value if character.isdigit()]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(reversed_digits[::2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
        )
        return 13 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def match_url_rule(url, rules):
    """Return the URL's host and path, the longest matching rule and its verdict."""
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower(parts[1]), parts[2]) if parts else ("", "")
    matching_rules = [
        (len(domain + prefix), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    _, verdict, rule = max(matching_rules, default=(0, None, None))
    return host, path, rule, verdict


@cache
def byte_encoding(name=BYTE_RANKS_FILE):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@cache
def tokenizer(name):
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
