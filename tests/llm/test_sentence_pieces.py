"""Test encoding, token spans and decoding against the ``sentencepiece`` library."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.support import to_multiset, create_dataframe, with_conflicting_columns
from tillstar.llm.arrays import Texts, sizes_to_offsets
from tillstar.llm.piece_model import PieceModel
from tillstar.llm.sentence_pieces import decode_pieces, encode_pieces

pytestmark = pytest.mark.usefixtures("few_rows")
_FRAGMENTS = [*"   \n\t\0\x01\xa0　▁̣́각eａ①ﬁ㍿¨ｶﾞ漢😀", "the"]
_TEXTS = st.text() | st.lists(st.sampled_from(_FRAGMENTS), max_size=30).map("".join)


@pytest.fixture(scope="module")
def model_file(tokenizer_dir):
    return tokenizer_dir / "piece_bpe_32k.model"


def _with_normalizer(model_file, **options):
    """Return the serialized model with SentencePiece's built-in NFKC normalizer spec appended."""
    normalizer = SentencePieceNormalizer(
        rule_name="nmt_nfkc", escape_whitespaces=True, **options
    )
    spec = normalizer.serialized_normalizer_spec()
    length_varint = bytes(
        [len(spec) & 0x7F | 0x80, len(spec) >> 7 & 0x7F | 0x80, len(spec) >> 14]
    )
    return model_file.read_bytes() + b"\x1a" + length_varint + spec


@pytest.fixture(
    scope="module", params=[None, (True, True), (True, False), (False, True)]
)
def models(request, model_file):
    model_proto = model_file.read_bytes()
    if request.param:
        option_names = ("add_dummy_prefix", "remove_extra_whitespaces")
        model_proto = _with_normalizer(
            model_file, **dict(zip(option_names, request.param))
        )
    return PieceModel(model_proto), SentencePieceProcessor(model_proto=model_proto)


@settings(deadline=None, max_examples=300)
@given(texts=st.lists(_TEXTS, min_size=1, max_size=4))
def test_token_ids_and_round_trips_match_reference(models, texts):
    model, reference = models
    ids, offsets, starts, ends = model.encode(Texts.of(pa.array(texts)))
    for text, first, end, decoded in zip(
        texts, offsets, offsets[1:], model.decode(ids, offsets)
    ):
        assert ids[first:end].tolist() == reference.encode(text)
        assert decoded == reference.decode(reference.encode(text))
        assert (starts[first:end][1:] == ends[first:end][:-1]).all()
        boundaries = [0, *starts[first:end], *ends[first:end][-1:], len(text.encode())]
        assert boundaries == sorted(boundaries)


@settings(deadline=None, max_examples=300)
@given(
    ids=st.lists(
        st.integers(0, 280) | st.sampled_from([1, 198, 172, 28705]), max_size=8
    )
)
def test_decoding_arbitrary_ids_matches_reference(models, ids):
    model, reference = models
    assert model.decode(np.array(ids, int), sizes_to_offsets([len(ids)])) == [
        reference.decode(ids)
    ]


def test_spans_map_normalized_pieces_to_original_text(model_file):
    model_proto = _with_normalizer(
        model_file, add_dummy_prefix=True, remove_extra_whitespaces=True
    )
    text = "  ｔｈｅ   ﬁrst café \U0001fae0 "
    ids, _, starts, ends = PieceModel(model_proto).encode(
        Texts.of(pa.array(["", text]))
    )
    pieces = SentencePieceProcessor(model_proto=model_proto).id_to_piece(ids.tolist())
    substrings = [text.encode()[start:end].decode() for start, end in zip(starts, ends)]
    assert list(zip(pieces, substrings)) == [
        ("▁the", "ｔｈｅ"),
        ("▁first", "   ﬁrst"),
        ("▁café", " café"),
        ("▁", " "),
        *[(byte, "") for byte in ("<0xF0>", "<0x9F>", "<0xAB>")],
        ("<0xA0>", "\U0001fae0"),
    ]


def test_handles_edge_case_rows_and_conflicting_columns(odd_docs, odd_rows, model_file):
    reference = SentencePieceProcessor(model_file=str(model_file))
    texts = [(doc_id, text or "") for doc_id, text, *_ in odd_rows]
    encoded_df = encode_pieces(
        with_conflicting_columns(odd_docs), model_file, round_trip=True
    )
    rows = encoded_df.collect()
    assert to_multiset((row.doc_id, row.decoded) for row in rows) == to_multiset(texts)
    for row in rows:
        assert row.ids == reference.encode(row.decoded)
        assert [0, *row.ends] == [*row.starts, len(row.decoded.encode())]
    assert to_multiset(decode_pieces(encoded_df, model_file).collect()) == to_multiset(
        texts
    )


def test_null_and_out_of_range_ids_decode_as_unknown(spark, model_file):
    df = create_dataframe(
        spark, [(1, None), (2, [None, -1, 32_000])], "doc_id long, ids array<int>"
    )
    assert to_multiset(decode_pieces(df, model_file).collect()) == to_multiset(
        [(1, ""), (2, " ⁇ " * 3)]
    )


def test_empty_input_returns_no_rows(odd_docs, model_file):
    assert (
        decode_pieces(
            encode_pieces(odd_docs.limit(0), model_file), model_file
        ).collect()
        == []
    )
