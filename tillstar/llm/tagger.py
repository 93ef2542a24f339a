"""Character-level span tagging for texts of any length.

Texts are processed in overlapping windows. Each character is tagged by the window that gives it the most context,
and spans are decoded from the tag sequence of the full text, so a span can cross any number of windows.
Tags use BIO encoding: the kind at index k has begin tag 2k + 1 and inside tag 2k + 2.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self
from zlib import crc32

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tillstar.llm.arrays import lengths_to_bounds, changes
from tillstar.llm.learning import Weights, train_adamw, init_weights
from tillstar.llm.lstm_crf import LstmCrf
from tillstar.llm.pii_patterns import Finding

EMBEDDING, HIDDEN = 8, 12
# Each window tags STRIDE characters, with MARGIN characters of context on either side.
STRIDE, MARGIN = 448, 32
# Training uses a random crop of CROP characters from an excerpt.
EXCERPT, CROP = 128, 80

# The vocabulary is ASCII, with all digits mapped to one symbol and all non-ASCII characters to another.
_SYMBOL_TABLE = np.frombuffer(bytes.maketrans(b"123456789", b"000000000"), np.uint8)[
    :129
]
_PADDING_SYMBOL = ord("\n")


@dataclass(frozen=True)
class Tagger:
    kinds: tuple[str, ...]
    network: LstmCrf

    @classmethod
    def fit(
        cls,
        kinds: Sequence[str],
        examples: np.ndarray,
        steps: int = 500,
        batch_size: int = 48,
        seed: int = 0,
    ) -> Self:
        """Train on stacked :func:`build_training_excerpts` output. With no labelled spans, the tagger finds nothing."""
        rng = np.random.default_rng(seed)
        embedding = init_weights(rng, EMBEDDING, len(_SYMBOL_TABLE), fan_in=1)
        # Initialize letters of the same case identically, so the model generalizes from a few examples of a format.
        # Their embeddings diverge during training as the labels require.
        for letters in (
            string.ascii_lowercase.encode() + b"\x80",
            string.ascii_uppercase.encode(),
        ):
            embedding[:, list(letters)] = embedding[:, [letters[0]]]
        network = LstmCrf.initial(embedding, HIDDEN, 2 * len(kinds) + 1, rng)

        def compute_gradients() -> Weights:
            rows = rng.integers(len(examples), size=batch_size)
            positions = np.arange(CROP)[:, None] + rng.integers(
                EXCERPT - CROP + 1, size=batch_size
            )
            return network.loss_and_gradients(
                examples[rows, 0, positions], examples[rows, 1, positions]
            )[1]

        if examples[:, 1].any():
            train_adamw(
                network.weights, compute_gradients, steps, rate=0.02, decay=0.01
            )
        return cls(tuple(kinds), network)

    def find(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the predicted spans for each text, ordered by position."""
        windows_by_text = [_sliding_windows(text) for text in texts]
        windows = np.concatenate(windows_by_text)
        bounds = lengths_to_bounds([len(w) for w in windows_by_text])
        tags = self.network.decode(windows.T)[MARGIN:-MARGIN].T
        return [
            self._spans(tags[start:end].ravel()[: len(text)])
            for text, start, end in zip(texts, bounds, bounds[1:])
        ]

    def _spans(self, tags: np.ndarray) -> list[Finding]:
        if not tags.any():
            return []
        kind_ids = (tags + 1) // 2
        boundaries = [
            *np.flatnonzero(changes(kind_ids) | (tags % 2 == 1)).tolist(),
            len(tags),
        ]
        runs = zip(boundaries, boundaries[1:])
        return [
            Finding(self.kinds[kind_ids[start] - 1], start, end)
            for start, end in runs
            if kind_ids[start]
        ]


def build_training_excerpts(
    text: str, spans: Sequence[Finding], kinds: Sequence[str]
) -> np.ndarray:
    """Build training examples from a labelled text, each consisting of a row of symbols and a row of tags.

    One excerpt is centered on each span, one on a pseudorandom position, and one on an unlabelled digit if there is
    one. The last is a hard negative, since non-PII numbers are the most likely false positives. Spans whose kind is
    not in ``kinds`` get the outside tag.
    """
    half_width, tags = EXCERPT // 2, bytearray(len(text))
    valid_spans = [
        span
        for span in spans
        if span.kind in kinds and 0 <= span.start < span.end <= len(text)
    ]
    for kind, start, end in valid_spans:
        begin_tag = 2 * kinds.index(kind) + 1
        tags[start:end] = [begin_tag, *[begin_tag + 1] * (end - start - 1)]
    random_position = crc32(text[:EXCERPT].encode()) % (len(text) + 1)
    digit_positions = [
        text.find(digit, offset)
        for offset in (random_position, 0)
        for digit in string.digits
    ]
    hard_negatives = [pos for pos in digit_positions if pos >= 0 and not tags[pos]]
    centers = [
        *[(span.start + span.end) // 2 for span in valid_spans],
        random_position,
        *hard_negatives[:1],
    ]
    text, tags = chr(_PADDING_SYMBOL) * half_width + text + chr(
        _PADDING_SYMBOL
    ) * half_width, bytes(half_width) + tags + bytes(half_width)
    rows = b"".join(
        _encode_symbols(text[pos : pos + EXCERPT]).tobytes() + tags[pos : pos + EXCERPT]
        for pos in centers
    )
    return np.frombuffer(rows, np.uint8).reshape(-1, 2, EXCERPT)


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOL_TABLE.take(
        np.frombuffer(text.encode("utf-32-le"), "<i4"), mode="clip"
    )


def _sliding_windows(text: str) -> np.ndarray:
    padded = np.full(
        max(-(-len(text) // STRIDE), 1) * STRIDE + 2 * MARGIN, _PADDING_SYMBOL, np.uint8
    )
    padded[MARGIN : MARGIN + len(text)] = _encode_symbols(text)
    return sliding_window_view(padded, STRIDE + 2 * MARGIN)[::STRIDE]
