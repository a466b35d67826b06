"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations, groupby

from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from kioskflow.llm.tokens.words import resolve_tokenizer_path


def find_repeated_passages(texts: list[str | None], size: int) -> dict:
    """Map each text to its retained bytes and the repeated spans removed from it."""
    contents = [(text or "").encode() for text in texts]
    windows = [
        [data[i : i + size] for i in range(len(data) - size + 1)] for data in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    results = {}
    for text, content, doc_windows in zip(texts, contents, windows):
        repeat_starts = (
            i for i, window in enumerate(doc_windows) if counts[window] > 1
        )
        removed = {i for start in repeat_starts for i in range(start, start + size)}
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(content)), removed.__contains__)
            if is_removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        results[text] = (
            bytes(byte for i, byte in enumerate(content) if i not in removed),
            spans,
        )
    return results


def deduplicate_lines(texts: list[str | None], size: int = 3) -> list[str]:
    """Remove previously seen windows of `size` non-blank lines. `texts` must be ordered by ID."""
    seen, deduplicated = set(), []
    for text in texts:
        lines, removed = (text or "").split("\n"), set()
        non_blank = [i for i, line in enumerate(lines) if line.strip()]
        for indices in zip(*(non_blank[i:] for i in range(size))):
            window = tuple(lines[i].strip() for i in indices)
            if window in seen:
                removed.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return deduplicated


def words_of(text: str | None) -> tuple[str, ...]:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered))


def find_benchmark_hits(
    texts: list[str | None], items: list[tuple], size: int
) -> list[tuple]:
    """Return the word count, matched word count and matching benchmark item IDs for each text."""
    ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, words_of(text)) for item_id, text in items):
        for i in range(max(len(words) - size + 1, bool(words))):
            ids_by_ngram[words[i : i + size]].add(str(item_id))
    results, lengths = [], set(map(len, ids_by_ngram))
    for words in map(words_of, texts):
        hit_positions, item_ids = set(), set()
        for i, length in ((i, n) for n in lengths for i in range(len(words) - n + 1)):
            if matched_ids := ids_by_ngram.get(words[i : i + length]):
                hit_positions.update(range(i, i + length))
                item_ids |= matched_ids
        results.append((len(words), len(hit_positions), sorted(item_ids)))
    return results


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    majority_bits = (
        str(int(2 * column.count("1") > len(hash_bits))) for column in zip(*hash_bits)
    )
    return int("0" + "".join(majority_bits), 2)


def find_close_pairs(values: list[int], max_distance: int) -> list[tuple[int, int]]:
    pairs = combinations(range(len(values)), 2)
    return [
        (a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= max_distance
    ]


def count_reference_tokens(tokenizer_name: str, texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    """Label each node with the smallest node ID in its connected component."""
    labels, edges = list(range(num_nodes)), list(edges)
    while unmerged := [
        (left, right) for left, right in edges if labels[left] != labels[right]
    ]:
        for left, right in unmerged:
            labels[left] = labels[right] = min(labels[left], labels[right])
    return labels
