"""Brute-force reference implementations of the operators, written for clarity over speed."""

import heapq
import math
import re
from collections import Counter
from collections.abc import Collection, Iterable, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import xxhash


def read(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir) / f"{table}.parquet").to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> list[str]:
    tokens = words(text)
    count = max(len(tokens) - width + 1, min(len(tokens), 1))
    return [" ".join(tokens[start : start + width]) for start in range(count)]


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[int]:
    """Bin-pack ``lengths`` into sequences and return the remaining capacity of each."""
    remaining: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidates = [space for space in remaining if space >= length]
        if candidates:
            remaining[remaining.index(min(candidates))] -= length
        else:
            remaining.append(capacity - length)
    return remaining


def count_word_pieces(word: str, vocabulary: Collection[str]) -> int:
    count, start = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(len(word), start + 64), start, -1)
        end = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if end is None:
            return 1
        count, start = count + 1, end
    return count


def compute_mixture_targets(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: float
) -> dict:
    capped: dict = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(weights[source] for source in uncapped) or 1
        targets = {
            source: remaining_budget * weights[source] / total_weight
            for source in uncapped
        }
        newly_capped = {
            s: max_epochs * sizes[s]
            for s in uncapped
            if targets[s] > max_epochs * sizes[s]
        }
        if not newly_capped:
            return capped | targets
        capped |= newly_capped


def quality_counts(text: str | None) -> dict[str, int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def simhash(text: str | None, width: int = 4) -> int:
    lowercased = (text or "").encode().lower().decode()
    hashes = [
        xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles(lowercased, width)
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(
        1 << bit for bit, ones in enumerate(bits.sum(axis=0)) if 2 * ones > len(hashes)
    )


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while active_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in active_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def simhash_components(
    fingerprints: Mapping[int, int], max_distance: int
) -> dict[int, int]:
    def is_near_duplicate(a: int, b: int) -> bool:
        return ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance

    return components(
        fingerprints,
        (
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if a < b and is_near_duplicate(a, b)
        ),
    )


def is_within_edit_distance(a: str, b: str, max_edits: int) -> bool:
    if abs(len(a) - len(b)) > max_edits:
        return False
    first_mismatch = next(
        (i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), None
    )
    if first_mismatch is None:
        return True
    a, b = a[first_mismatch:], b[first_mismatch:]
    suffix_pairs = ((a[1:], b[1:]), (a[1:], b), (a, b[1:]))
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def remove_duplicate_lines(
    texts: Sequence[str | None],
    max_edits: int,
    min_chars: int = 1,
    min_near_chars: int = 1,
) -> list[str]:
    """Drop exact and near duplicates of earlier lines. ``texts`` must be ordered earliest first."""
    seen_by_length: dict[int, set[str]] = {}
    short_line_counts = Counter()

    def should_keep(line: str) -> bool:
        stripped_length = len(line.strip(" \t\n\x0b\x0c\r"))
        if not words(line) or stripped_length < min_chars:
            return True
        if stripped_length < min_near_chars:
            short_line_counts[line] += 1
            return short_line_counts[line] == 1
        lengths = range(len(line) - max_edits, len(line) + max_edits + 1)
        candidates = (
            other for length in lengths for other in seen_by_length.get(length, ())
        )
        is_duplicate = any(
            is_within_edit_distance(line, other, max_edits) for other in candidates
        )
        seen_by_length.setdefault(len(line), set()).add(line)
        return not is_duplicate

    return ["\n".join(filter(should_keep, (text or "").split("\n"))) for text in texts]


def passes_luhn(digits: str) -> bool:
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def find_core_pii_spans(text: str | None) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> str:
        return re.sub("[^0-9]", "", match)

    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 14 <= len(extract_digits(m)) <= 19
            and passes_luhn(extract_digits(m)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda m: 10 <= len(extract_digits(m)) <= 15,
        ),
    }
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_duplicate_spans(
    texts: Sequence[str | None], length: int
) -> list[list[tuple[int, int]]]:
    """Return the duplicate byte ranges in each text. ``texts`` must be ordered earliest first."""
    seen, spans_per_text = set(), []
    for text in texts:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window not in seen:
                seen.add(window)
            elif spans and spans[-1][1] >= start:
                spans[-1] = (spans[-1][0], start + length)
            else:
                spans.append((start, start + length))
        spans_per_text.append(spans)
    return spans_per_text


def without_runs(text: str | None, runs: Sequence[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(runs):
        del data[start:end]
    return bytes(data)


def product_quantize(
    vectors: Sequence[Sequence[float]],
    n_subspaces: int,
    n_centroids: int,
    n_iterations: int,
    dtype=np.int64,
) -> tuple[list[bytes], list[int], np.ndarray]:
    """Return the codes, squared errors and codebooks. ``vectors`` must be sorted by ID."""
    scaled = np.array(
        [[math.floor(1024 * x) for x in vector] for vector in vectors], dtype
    )
    subvectors = scaled.reshape(len(vectors), n_subspaces, -1).swapaxes(0, 1)
    codebooks = subvectors[:, :n_centroids].copy()
    for iteration in range(n_iterations + 1):
        distances = ((subvectors[:, :, None] - codebooks[:, None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for subspace in range(n_subspaces * (iteration < n_iterations)):
            for code in set(codes[subspace]):
                members = subvectors[subspace, codes[subspace] == code]
                codebooks[subspace, code] = members.sum(axis=0) // len(members)
    return (
        list(map(bytes, codes.T.tolist())),
        distances.min(axis=2).sum(axis=0).tolist(),
        codebooks,
    )


def classify_turn_faults(rows: Sequence[tuple[str, str]]) -> str:
    """Label each ``(role, text)`` as b (blank), d (duplicate), t (truncated) or - (no fault)."""
    seen, faults = set(), []
    for role, text in rows:
        last_char = "".join(words(text))[-1:]
        is_duplicate = (role, text) in seen
        faults.append(
            "b"
            if not last_char
            else "d" if is_duplicate else "-" if last_char in ".!?" else "t"
        )
        seen.add((role, text))
    return "".join(faults)


def find_min_cost_repair(
    rows: Sequence[tuple[str, str]], faults: str, costs: Sequence[int] = (1, 2, 5, 5)
) -> tuple[int, str, tuple]:
    """Find the optimal ``(cost, audit, turns)`` by uniform-cost search, breaking ties by audit."""
    rerole_cost, delete_cost, insert_cost, truncation_cost = costs
    frontier, visited = [(0, "", (), 0)], set()
    while True:
        cost, audit, turns, position = heapq.heappop(frontier)
        role_codes = "".join(role[:1] or "?" for role, _ in turns)
        state = position, role_codes[-1:], audit[len(audit.rstrip("I")) :]
        if not re.fullmatch("s?(ua)*u?", role_codes) or state in visited:
            continue
        if position == len(rows) and re.fullmatch("(s?(ua)+)?", role_codes):
            return cost, audit, turns
        visited.add(state)
        transitions = [
            (insert_cost, "I", ((role, ""),), 0) for role in ("user", "assistant")
        ]
        if position < len(rows):
            transitions.append((delete_cost, "D", (), 1))
        if position < len(rows) and faults[position] in "-t":
            penalty, text = (
                truncation_cost * (faults[position] == "t"),
                rows[position][1],
            )
            transitions.append((penalty, "K", (rows[position],), 1))
            transitions += [
                (penalty + rerole_cost, "R", ((role, text),), 1)
                for role in ("user", "assistant")
            ]
        for edit_cost, edit, new_turns, consumed in transitions:
            heapq.heappush(
                frontier,
                (
                    cost + edit_cost,
                    audit + edit,
                    turns + new_turns,
                    position + consumed,
                ),
            )


def conversation_report(
    rows: Iterable[tuple[int | None, str, str]], costs=(1, 2, 5, 5)
) -> tuple:
    """Return the fault counts and minimum-cost repair for one conversation.

    The tuple holds the counts of missing, blank, duplicate and truncated turns and of invalid
    role transitions, followed by the repair's cost, audit string and turns.
    """
    rows = sorted(rows, key=lambda row: (row[0] is not None, row))
    turn_numbers = {row[0] for row in rows} - {None}
    turns = [row[1:] for row in rows]
    n_missing = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    role_pairs = (a[:1] + b[:1] for (a, _), (b, _) in pairwise(turns))
    n_invalid = sum(pair not in ("su", "ua", "au") for pair in role_pairs)
    faults = classify_turn_faults(turns)
    return (
        n_missing,
        *map(faults.count, "bdt"),
        n_invalid,
        *find_min_cost_repair(turns, faults, costs),
    )
