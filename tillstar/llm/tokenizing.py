"""SentencePiece encoding and decoding of full texts, built on the ``tokenizers`` library.

The rebuilt model is checked for parity with the ``sentencepiece`` library before a job starts, and again on every
text at runtime. Any mismatch fails the job. Use :func:`find_parity_mismatches` to list the affected texts.
"""

import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from pathlib import Path

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce

from tillstar.llm.arrays import release_memory, slice_batches, slice_by_size
from tillstar.llm.documents import doc_id, text_or_empty
from tillstar.llm.piece_model import CONTROL, SPACE_MARKER, PieceModel

MODEL_FILE = "piece_bpe_32k.model"
THREADS = 2
# An encoding uses roughly 50x the memory of its input text.
ENCODE_BATCH_SIZE = 512 << 10
CHUNK_CHARS = 2048

_WORD_SEPARATOR_PATTERN = re.compile("(?<=[!-~]) (?=[!-~])")
_PROBE_TEXTS = (
    "",
    " ",
    " a  b ",
    "a\tb\n\nc\r\n",
    "<s></s><unk><0x41>",
    "éﬁ \U0001f9ea\0",
    "a" + " " * 37 + "b",
)


class PieceCodec:
    """Encodes and decodes batches of texts using ``threads`` threads in a single process."""

    def __init__(self, model_bytes: bytes, threads: int = THREADS):
        os.environ.update(
            TOKENIZERS_PARALLELISM=str(threads > 1).lower(),
            RAYON_NUM_THREADS=str(threads),
        )
        self._model = PieceModel.parse(model_bytes)
        self._encoder, self._decoder = self._model.encoder(), self._model.decoder()
        self._original = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)
        self._may_cut = self._model.keeps_words_apart()

    def encode(self, texts: Sequence[str]) -> list[list[int]]:
        """Encode texts as token ids. To bound memory use, long texts are chunked where that yields the same ids."""
        chunks_by_text = [self._parts(text) for text in texts]
        all_chunks = list(chain.from_iterable(chunks_by_text))
        batches = (
            all_chunks[rows]
            for rows in slice_by_size(
                pa.array(all_chunks, pa.string()), ENCODE_BATCH_SIZE
            )
        )
        encoded = (
            encoding.ids
            for batch in batches
            for encoding in self._encoder.encode_batch_fast(batch)
        )
        return [
            list(chain.from_iterable(islice(encoded, len(chunks))))
            for chunks in chunks_by_text
        ]

    def decode(self, encodings: Sequence[Sequence[int]]) -> list[str]:
        texts = self._decoder.decode_batch(encodings, skip_special_tokens=False)
        return [
            text[1:] if self._begins_with_prefix(ids) else text
            for text, ids in zip(texts, encodings)
        ]

    def agrees(
        self, texts: Sequence[str], encodings: Sequence[Sequence[int]]
    ) -> list[bool]:
        return [
            ids == self._original.encode(text) for text, ids in zip(texts, encodings)
        ]

    def require_parity(
        self, texts: Sequence[str], encodings: Sequence[Sequence[int]]
    ) -> None:
        for text, is_match in zip(texts, self.agrees(texts, encodings)):
            if not is_match:
                raise ValueError(
                    f"The rebuilt model encodes {text[:80]!r} differently from SentencePiece"
                )

    def probes(self) -> list[str]:
        """Return the inputs for the parity check: a few edge cases, plus the text of every vocabulary piece."""
        return [
            *_PROBE_TEXTS,
            *[piece.text.replace(SPACE_MARKER, " ") for piece in self._model.pieces],
        ]

    def _parts(self, text: str) -> list[str]:
        chunks, start = [], 0
        while self._may_cut and (
            separator := _WORD_SEPARATOR_PATTERN.search(text, start + CHUNK_CHARS)
        ):
            chunks.append(text[start : separator.start()])
            start = separator.end()
        return [*chunks, text[start:]]

    def _begins_with_prefix(self, ids: Sequence[int]) -> bool:
        pieces = (
            self._model.pieces[token_id]
            for token_id in ids
            if token_id < len(self._model.pieces)
        )
        first_piece = next(
            (piece.text for piece in pieces if piece.kind != CONTROL), ""
        )
        return first_piece.startswith(SPACE_MARKER) and (
            self._model.adds_prefix or self._model.squeezes_spaces
        )


def load_model(path: str | None = None) -> bytes:
    """Read a model file, check parity and return its bytes. Defaults to ``MODEL_FILE`` in ``TOKENIZER_DIR``."""
    model_bytes = Path(
        path or Path(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    ).read_bytes()
    codec = PieceCodec(model_bytes)
    probes = codec.probes()
    codec.require_parity(probes, codec.encode(probes))
    return model_bytes


def encode_documents(
    docs: DataFrame, model: bytes, threads: int = THREADS
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``token_ids`` and ``round_trip``.

    Null and empty texts have no tokens. ``round_trip`` is true if the ids decode to the original text. It is false
    if the model normalizes the text, or if the text contains the space marker U+2581, which decodes as a space.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = None
        for batch in slice_batches(batches, limit=ENCODE_BATCH_SIZE):
            codec, texts = (
                codec or PieceCodec(model, threads),
                batch["text"].to_pylist(),
            )
            encodings = codec.encode(texts)
            codec.require_parity(texts, encodings)
            round_trips = [
                text == decoded for text, decoded in zip(texts, codec.decode(encodings))
            ]
            token_ids = pa.array(encodings, pa.list_(pa.int32()))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "token_ids": token_ids,
                    "round_trip": round_trips,
                }
            )
        del codec
        release_memory()

    input_df = docs.select(doc_id(), text_or_empty())
    return input_df.mapInArrow(
        encode, "doc_id long, token_ids array<int>, round_trip boolean"
    )


def decode_tokens(
    token_ids: str | Column, model: bytes, threads: int = THREADS
) -> Column:
    """Decode an array of token ids to text, treating null as empty. Control and out-of-vocabulary ids are skipped."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = PieceCodec(model, threads)
        for batch in batches:
            chunks = (
                [ids.tolist() for ids in batch[rows].to_numpy(False)]
                for rows in slice_by_size(batch, ENCODE_BATCH_SIZE)
            )
            yield pa.array(
                [text for chunk in chunks for text in codec.decode(chunk)], pa.string()
            )

    return decode(
        coalesce(F.filter(token_ids, lambda token_id: token_id >= 0), array())
    )


def find_parity_mismatches(
    docs: DataFrame, model: bytes, threads: int = THREADS
) -> DataFrame:
    """Return ``doc_id`` and ``text`` for every row that the ``sentencepiece`` library encodes differently."""

    def filter_mismatches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model, threads)
        for batch in slice_batches(batches, limit=ENCODE_BATCH_SIZE):
            texts = batch["text"].to_pylist()
            yield batch.filter(
                [not is_match for is_match in codec.agrees(texts, codec.encode(texts))]
            )

    return docs.select(doc_id(), text_or_empty()).mapInArrow(
        filter_mismatches, "doc_id long, text string"
    )
