"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import groupby

import xxhash

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def ascii_lowercase(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    return WORD.findall(ascii_lowercase(text))


def ngrams(items: Sequence, n: int) -> list[tuple]:
    return [tuple(items[start : start + n]) for start in range(len(items) - n + 1)]


def positions_to_spans(positions: Iterable[int]) -> list[dict]:
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(positions)), lambda pair: pair[1] - pair[0]
        )
    ]
    return [{"start": run[0][1], "end": run[-1][1] + 1} for run in runs]


def spans_to_positions(spans: Iterable[dict]) -> set[int]:
    return {
        position for span in spans for position in range(span["start"], span["end"])
    }


def contamination(
    texts: Sequence[str | None], items: Sequence[tuple], ngram_size: int = 10
) -> list[tuple]:
    """Return the word count, contaminated word spans and sorted matching benchmark item ids for each text."""
    ids_by_ngram = defaultdict(set)
    for item_id, item in items:
        for ngram in (
            ngrams(words_of(item), min(ngram_size, len(words_of(item))))
            if words_of(item)
            else []
        ):
            ids_by_ngram[ngram].add(item_id)
    sizes = {len(ngram) for ngram in ids_by_ngram}
    results = []
    for words in map(words_of, texts):
        matches = [
            (start, ngram)
            for size in sizes
            for start, ngram in enumerate(ngrams(words, size))
            if ngram in ids_by_ngram
        ]
        positions = {
            start + offset for start, ngram in matches for offset in range(len(ngram))
        }
        ids = {
            str(item_id)
            for _, ngram in matches
            for item_id in ids_by_ngram[ngram]
            if item_id is not None
        }
        results.append((len(words), positions_to_spans(positions), sorted(ids)))
    return results


def simhash(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lowercase(text))
    shingles = ngrams(words, 3) or ([words] if words else [])
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def cluster_fingerprints(
    fingerprints: Iterable[int], radius: int = 3
) -> list[set[int]]:
    unvisited, clusters = set(fingerprints), []
    while unvisited:
        cluster = [unvisited.pop()]
        for member in cluster:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= radius
            }
            unvisited -= neighbours
            cluster += neighbours
        clusters.append(set(cluster))
    return clusters


def find_pii(text: str | None) -> list[tuple[str, int, int]]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "ip":
            return all(float(octet) <= 255 for octet in value.split("."))
        if kind == "card":
            luhn_digits = "".join(
                str(digit * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
            )
            return 16 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def find_repeated_spans(texts: Sequence[str | None], length: int) -> list[tuple]:
    """Return the byte count, removed spans and remaining bytes for each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[start : start + length]
        for data in encoded
        for start in range(len(data) - length + 1)
    )
    results = []
    for data in encoded:
        removed_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if counts[data[start : start + length]] > 1:
                removed_mask[start : start + length] = b"\1" * length
        spans = positions_to_spans(
            position for position, flag in enumerate(removed_mask) if flag
        )
        results.append(
            (
                len(data),
                spans,
                bytes(byte for byte, flag in zip(data, removed_mask) if not flag),
            )
        )
    return results


def find_near_duplicate_positions(
    texts: Sequence[str | None], passage_length: int, similarity: float
) -> list[set[int]]:
    """Return each text's word positions in near-duplicates of passages from earlier texts or well before in its own."""
    n_shingles = passage_length - 4
    passages = [
        (doc_index, start, frozenset(window))
        for doc_index, text in enumerate(texts)
        for start, window in enumerate(ngrams(ngrams(words_of(text), 5), n_shingles))
    ]
    positions = [set() for _ in texts]
    postings = defaultdict(list)
    for passage_id, (doc_index, start, shingles) in enumerate(passages):
        for candidate_id, n_common in Counter(
            other_id for shingle in shingles for other_id in postings[shingle]
        ).items():
            other_doc_index, other_start, other_shingles = passages[candidate_id]
            non_overlapping = (
                other_doc_index < doc_index or other_start + n_shingles <= start
            )
            if (
                non_overlapping
                and n_common / (len(shingles) + len(other_shingles) - n_common)
                >= similarity
            ):
                positions[doc_index].update(range(start, start + passage_length))
        for shingle in shingles:
            postings[shingle].append(passage_id)
    return positions


def find_exact_duplicate_positions(
    texts: Sequence[str | None], passage_length: int
) -> list[set[int]]:
    """Return each text's word positions in passages that appear verbatim in an earlier text."""
    first_doc_by_hash = {}
    positions = [set() for _ in texts]
    for doc_index, text in enumerate(texts):
        for start, window in enumerate(ngrams(words_of(text), passage_length)):
            if first_doc_by_hash.setdefault(hash(window), doc_index) < doc_index:
                positions[doc_index].update(range(start, start + passage_length))
    return positions
