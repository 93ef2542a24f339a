import random
import struct

import pytest
import sentencepiece
from pyspark.errors import PythonException

from tests.compare import assert_rows_equal
from tests.llm.samples import documents, edge_case_rows, read_sorted_rows
from tillstar.llm import tokenizing
from tillstar.llm.piece_model import BYTE, CONTROL, NORMAL, UNIGRAM, UNKNOWN, PieceModel
from tillstar.llm.queries import piece_tokens
from tillstar.llm.tokenizing import (
    PieceCodec,
    decode_tokens,
    encode_documents,
    load_model,
    find_parity_mismatches,
)
from tillstar.sources.literals import create_literal_df


@pytest.fixture(scope="module")
def model() -> bytes:
    return load_model()


def encode_message(*fields: tuple[int, int | float | bytes]) -> bytes:
    def encode_varint(value: int) -> bytes:
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    def encode_field(field_number: int, value: int | float | bytes) -> bytes:
        if isinstance(value, bytes):
            return (
                encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
            )
        if isinstance(value, float):
            return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
        return encode_varint(field_number << 3) + encode_varint(value)

    return b"".join(encode_field(*field) for field in fields)


def build_unigram_model(byte_fallback: bool, normalization_rule: str | None) -> bytes:
    """Build a small serialized SentencePiece unigram model from a hard-coded vocabulary."""
    rng = random.Random(0)
    pieces = [("<unk>", UNKNOWN), ("<s>", CONTROL), ("</s>", CONTROL)]
    pieces += [(f"<0x{byte:02X}>", BYTE) for byte in range(256) if byte_fallback]
    pieces += [
        (text, NORMAL)
        for text in (*"▁abefhistx<>/014é", "▁the", "he", "▁a", "ab", "fi", "▁t", "bab")
    ]
    piece_fields = [
        (
            1,
            encode_message(
                (1, text.encode()), (2, -rng.uniform(1, 9)), (3, piece_type)
            ),
        )
        for text, piece_type in pieces
    ]
    normalizer_spec = encode_message((4, 0))
    if normalization_rule:
        normalizer_spec = sentencepiece.SentencePieceNormalizer(
            rule_name=normalization_rule
        ).serialized_normalizer_spec()
        normalizer_spec += encode_message((3, 1), (4, 1), (5, 1))
    return encode_message(
        *piece_fields,
        (2, encode_message((3, UNIGRAM), (35, int(byte_fallback)))),
        (3, normalizer_spec),
    )


def edge_case_texts() -> list[str]:
    fragments = [
        *" \t\nabé▁😀ﬁ\xa0漢",
        "  ",
        " " * 13,
        "the",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "2024",
    ]
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(fragments, k=length)) for length in [6] * 3000 + [3000]
    ]
    return [*[" " * count for count in range(70)], *random_texts]


@pytest.mark.parametrize(
    "kind", [None, (True, None), (False, None), (True, "nmt_nfkc")]
)
def test_encode_and_decode_match_sentencepiece(model, kind):
    model_proto = build_unigram_model(*kind) if kind else model
    texts = edge_case_texts()
    codec = PieceCodec(model_proto)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
    encodings = reference.encode(texts)
    assert [
        text
        for text, actual, expected in zip(texts, codec.encode(texts), encodings)
        if actual != expected
    ] == []
    with_bos_eos = [[1, *ids, 2] for ids in encodings]
    assert [
        pair
        for pair in zip(codec.decode(with_bos_eos), reference.decode(with_bos_eos))
        if len(set(pair)) > 1
    ] == []


def test_sample_documents_match_sentencepiece_and_round_trip(
    spark, medium_tables, model
):
    reference = sentencepiece.SentencePieceProcessor(model_proto=model)
    expected_ids = {
        doc_id: reference.encode(text)
        for doc_id, text in read_sorted_rows(
            medium_tables, "documents", "doc_id", "text"
        )
    }
    assert_rows_equal(
        piece_tokens(spark, medium_tables),
        [(doc_id, len(ids), ids, True) for doc_id, ids in expected_ids.items()],
    )


def test_edge_case_rows_round_trip(spark, model):
    docs = documents(spark, [*edge_case_rows(), (20, "a▁b")])
    decoded_df = encode_documents(docs, model).select(
        "doc_id", decode_tokens("token_ids", model), "round_trip"
    )
    assert_rows_equal(
        decoded_df,
        [
            *[(doc_id, text or "", True) for doc_id, text in edge_case_rows()],
            (20, "a b", False),
        ],
    )
    assert find_parity_mismatches(docs, model).isEmpty()
    assert encode_documents(documents(spark, []), model).isEmpty()


def test_null_and_out_of_range_ids_decode_to_empty_string(spark, model):
    ids_df = create_literal_df(
        spark, [(None,), ([None, -1, 1, 10**6],)], "ids array<int>"
    )
    assert_rows_equal(ids_df.select(decode_tokens("ids", model)), [("",), ("",)])


def test_rejects_parity_mismatch_and_corrupt_model(model):
    with pytest.raises(ValueError, match="differently"):
        PieceCodec(model).require_parity(["text"], [[5]])
    for corrupt_model in (b"", model[:1001], b"\xff"):
        with pytest.raises(ValueError, match="Not a SentencePiece model"):
            PieceModel.parse(corrupt_model)


def test_segmentation_mismatch_in_any_row_fails_job(spark, model, monkeypatch):
    class FaultyCodec(PieceCodec):
        """Test codec that encodes one word character by character. The result still decodes to that word."""

        def encode(self, texts):
            char_ids = self._original.piece_to_id(list("▁the"))
            return [
                char_ids if text == "the" else ids
                for text, ids in zip(texts, PieceCodec.encode(self, texts))
            ]

    codec = FaultyCodec(model)
    assert codec.decode(codec.encode(["the"])) == ["the"]
    monkeypatch.setattr(tokenizing, "PieceCodec", FaultyCodec)
    docs = documents(
        spark, enumerate(["one", "the", "two"]), partitions=1
    ).sortWithinPartitions("doc_id")
    with pytest.raises(PythonException, match="encodes 'the' differently"):
        encode_documents(docs, model).collect()
