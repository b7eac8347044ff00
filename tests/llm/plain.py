"""Naive pure-Python reference implementations used to verify the operators."""

import hashlib
import re
from collections import Counter
from functools import reduce
from itertools import combinations, groupby

import pyarrow.parquet as pq

DOCS_SCHEMA = "doc_id long, text string"


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(data_dir):
    return [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def windows(sequence, width):
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            small, large = sorted([components[left], components[right]], key=len)
            large |= small
            components.update(dict.fromkeys(small, large))
    return {node: min(component) for node, component in components.items()}


def quality_signals(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigram_counts = Counter(windows(tokens, 3))
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(windows(tokens, 3))
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def without_repeats(docs, width):
    """Remove n-grams seen in an earlier document, yielding (doc_id, n_words, n_removed, remaining text) per row."""
    first_doc_ids = {}
    for doc_id, text in docs:
        for ngram in windows(words(text), width) if doc_id is not None else []:
            first_doc_ids[ngram] = min(first_doc_ids.get(ngram, doc_id), doc_id)
    for doc_id, text in docs:
        tokens = words(text)
        starts = [
            i
            for i, ngram in enumerate(windows(tokens, width))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(tokens), len(removed), " ".join(
            word for i, word in enumerate(tokens) if i not in removed
        )


def near_duplicates(docs, width):
    """Return each document's id, shingle count, component id and whether it has the component's lowest id."""
    shingles = {}
    for doc_id, text in docs:
        tokens = words((text or "").encode().lower().decode())
        shingles[doc_id] = (
            set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        )
    ids_by_size = sorted(
        (doc_id for doc_id in shingles if shingles[doc_id]),
        key=lambda doc_id: len(shingles[doc_id]),
    )
    edges = [
        (small, large)
        for small, large in combinations(ids_by_size, 2)
        if 100 * len(shingles[small]) >= 80 * len(shingles[large])
        and 100 * (n_shared := len(shingles[small] & shingles[large]))
        >= 80 * (len(shingles[small]) + len(shingles[large]) - n_shared)
    ]
    return [
        (doc_id, len(shingles[doc_id]), min_id, min_id == doc_id)
        for doc_id, min_id in find_connected_components(shingles, edges).items()
    ]


def find_strict_spans(text):
    """Return (kind, start, end) for each PII match that passes strict validation."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def passes_luhn(digits):
        return (
            sum(digits[-1::-2])
            + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
        ) % 10 == 0

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and passes_luhn(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def leaf(values):
    return sha256(
        "".join(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in values
        )
    )


def build_merkle_tree(leaves, fanout):
    """Return the Merkle root and each leaf's proof path, as (left siblings, right siblings) per level."""
    level, paths, leaves_per_node = leaves, [[] for _ in leaves], 1
    while len(level) > 1:
        for leaf_index, path in enumerate(paths):
            node_index = leaf_index // leaves_per_node
            start = node_index - node_index % fanout
            path.append(
                (
                    "".join(level[start:node_index]),
                    "".join(level[node_index + 1 : start + fanout]),
                )
            )
        level = [
            sha256("".join(level[start : start + fanout]))
            for start in range(0, len(level), fanout)
        ]
        leaves_per_node *= fanout
    return level[0], paths


def manifest(docs, fanout=3):
    """Return the root and each (row, leaf, subroot, path) in tree order. Rows must start with key and source."""

    def nulls_first(value):
        return value is not None, value

    sorted_docs = sorted(
        docs, key=lambda row: (nulls_first(row[1]), nulls_first(row[0]), leaf(row))
    )
    source_groups = [list(rows) for _, rows in groupby(sorted_docs, lambda row: row[1])]
    subtrees = [
        build_merkle_tree(list(map(leaf, rows)), fanout) for rows in source_groups
    ]
    root, subroot_paths = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    return root, [
        (row, leaf(row), subroot, path + subroot_path)
        for rows, (subroot, paths), subroot_path in zip(
            source_groups, subtrees, subroot_paths
        )
        for row, path in zip(rows, paths)
    ]


def manifest_audit(docs, edit):
    """Yield one audit record per row, verifying ``edit(row)`` against the original row's Merkle proof."""
    root, proofs = manifest(docs)
    for row, digest, subroot, path in proofs:
        computed_root = reduce(
            lambda node, siblings: sha256(siblings[0] + node + siblings[1]),
            path,
            leaf(edit(row)),
        )
        yield row[0], digest, subroot, root, sha256(
            "".join(map("".join, path))
        ), computed_root, computed_root == root
