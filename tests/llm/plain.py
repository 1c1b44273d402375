"""Pure-Python reference implementations used to verify the Spark corpus operators."""

import random
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Inputs every operator must handle: null, empty, whitespace, non-ASCII, control characters and markup.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "İstanbul ǅ ß ﬁ K",
    "no break em\u0085next\x1cfile",
    "😀 𝔘𝔫𝔦 漢字かな é �",
    "nul\x00byte \x7f",
    "  two  spaces ▁ mark▁▁ ",
    "<s></s><unk><0x41>",
    "12345 !!! ...",
    "line\r\nline\r\nline\n\n\nline",
]


def generate_text(
    seed: int, n_words: int, alphabet: str = "abcdefghiklmnoprstué"
) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 11 == 10) for i, word in enumerate(words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{rng.getrandbits(24)}"
    return " ".join(words)


def find_consecutive_runs(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open ``(start, end)`` ranges."""
    grouped = groupby(enumerate(sorted(positions)), lambda pair: pair[1] - pair[0])
    return [
        (run[0][1], run[-1][1] + 1) for run in (list(group) for _, group in grouped)
    ]


def shingle_set(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)) if words}


def near_duplicates(docs: list[tuple]) -> list[tuple]:
    shingles = {doc_id: shingle_set(text) for doc_id, text in docs}
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 75 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            merged = groups[a] | groups[b]
            groups |= dict.fromkeys(merged, merged)
    return [
        (i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in shingles
    ]


def repeated_spans(texts: list[str | None], length: int) -> list[list[tuple[int, int]]]:
    encoded = [(text or "").encode() for text in texts]
    window_hashes = [
        [hash(b[i : i + length]) for i in range(len(b) - length + 1)] for b in encoded
    ]
    counts = Counter(h for hashes in window_hashes for h in hashes)
    starts = [
        find_consecutive_runs({i for i, h in enumerate(hashes) if counts[h] > 1})
        for hashes in window_hashes
    ]
    return [
        find_consecutive_runs({i for a, b in runs for i in range(a, b - 1 + length)})
        for runs in starts
    ]


def without(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    remaining = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del remaining[start:end]
    return bytes(remaining)


def quality_measurements(text: str | None) -> tuple[int, ...]:
    word_pattern, text = re.compile(r"[^\x20\x09-\x0D]+"), text or ""
    words = word_pattern.findall(text)
    line_counts = Counter(
        line for line in text.split("\n") if word_pattern.search(line)
    )
    trigram_starts = defaultdict(list)
    for i in range(len(words) - 2):
        trigram_starts[tuple(words[i : i + 3])].append(i)
    repeated = {
        i + k
        for starts in trigram_starts.values()
        if starts[1:]
        for i in starts
        for k in range(3)
    }
    n_symbols, n_dup_lines = len(
        re.findall("[#*$%&|<>]", text)
    ), line_counts.total() - len(line_counts)
    return len(words), sum(map(len, words)), n_symbols, n_dup_lines, len(repeated)


def index_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def contamination(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return ``(doc_id, n_words, n_hit, item_ids, contaminated)`` for each document."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = index_words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            items_by_ngram[tuple(words[i : i + 13])].add(item_id)
    ngram_sizes = set(map(len, items_by_ngram))
    report = []
    for doc_id, text in docs:
        words, hit_positions, matched_ids = index_words(text), set(), set()
        for i, size in (
            (i, size) for size in ngram_sizes for i in range(len(words) - size + 1)
        ):
            if ids := items_by_ngram.get(tuple(words[i : i + size])):
                hit_positions.update(range(i, i + size))
                matched_ids |= ids - {None}
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        report.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(matched_ids),
                is_contaminated,
            )
        )
    return report
