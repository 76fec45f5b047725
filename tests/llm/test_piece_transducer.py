import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from chronomart.llm.piece_transducer import (
    SPACE_MARK,
    Transducer,
    decode_pieces,
    encode_pieces,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, tokenizer_path
from tests.support import rows

MODEL = "piece_bpe_32k.model"
TEXTS = st.one_of(
    st.text(max_size=40), st.text(f"aeinrstAﬁ½\u0301  .=-\n{SPACE_MARK}", max_size=80)
)


def load_model_proto():
    return ModelProto.FromString(Path(tokenizer_path(MODEL)).read_bytes())


@pytest.fixture(
    scope="module",
    params=["as stored", "trimming", "character map", "no prefix", "unigram"],
)
def both(request):
    model = load_model_proto()
    model.normalizer_spec.remove_extra_whitespaces = request.param == "trimming"
    model.normalizer_spec.add_dummy_prefix = request.param != "no prefix"
    if request.param == "character map":
        normalizer = SentencePieceNormalizer(rule_name="nmt_nfkc_cf")
        model.normalizer_spec.ParseFromString(normalizer.serialized_normalizer_spec())
        for option in (
            "add_dummy_prefix",
            "remove_extra_whitespaces",
            "escape_whitespaces",
        ):
            setattr(model.normalizer_spec, option, True)
    if request.param == "unigram":
        # Use synthetic piece scores for the unigram model.
        model.trainer_spec.model_type, rng = TrainerSpec.UNIGRAM, random.Random(0)
        for piece in model.pieces:
            piece.score = -rng.uniform(3, 12)
    serialized = model.SerializeToString()
    return (
        Transducer(serialized),
        SentencePieceProcessor(model_proto=serialized),
        request.param == "unigram",
    )


@settings(deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=4))
def test_shortest_path_encoding_matches_sentencepiece(both, texts):
    transducer, processor, is_unigram = both
    ids = transducer.encode(pa.array(texts))
    expected = processor.encode(texts)
    # Ignore order for unigram models: reordered pieces, e.g. in a run of one character, have the same path cost.
    canonicalize = sorted if is_unigram else list
    assert list(map(canonicalize, ids.to_pylist())) == list(map(canonicalize, expected))
    assert transducer.decode(ids) == transducer.normalise(pa.array(texts))


def test_document_encode_decode_round_trip(spark):
    input_rows = [
        (None, None),
        *enumerate([*EDGE_CASE_TEXTS, generate_text(0, 50_000)]),
        *[(99, f"a{SPACE_MARK}b")] * 2,
    ]
    encoded_df = encode_pieces(
        documents(spark, input_rows, "ids", "other"), tokenizer_path(MODEL)
    )
    encode = SentencePieceProcessor(model_file=tokenizer_path(MODEL)).encode
    assert rows(
        decode_pieces(encoded_df, tokenizer_path(MODEL)),
        "doc_id",
        "ids",
        "lossless",
        "text",
        "other",
    ) == [
        (
            doc_id,
            encode(text or ""),
            doc_id != 99,
            (text or "").replace(SPACE_MARK, " "),
            "mine",
        )
        for doc_id, text in input_rows
    ]
    assert encode_pieces(documents(spark, []), tokenizer_path(MODEL)).collect() == []


def test_decodes_edge_case_token_ids(spark):
    ids_df = spark.createDataFrame(
        [(0, None), (1, []), (2, [1, None, 2]), (3, [3 + 0xC3])],
        "id int, ids array<int>",
    )
    assert rows(decode_pieces(ids_df, tokenizer_path(MODEL)), "id", "text") == [
        (0, ""),
        (1, ""),
        (2, ""),
        (3, "�"),
    ]


def test_rejects_model_without_byte_fallback():
    model = load_model_proto()
    model.trainer_spec.byte_fallback = False
    with pytest.raises(ValueError, match="byte fallback"):
        Transducer(model.SerializeToString())
