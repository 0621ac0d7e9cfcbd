import itertools
import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from loanstrata.llm import queries, sentence_pieces
from loanstrata.llm.piece_model import PieceModel, PieceType
from loanstrata.llm.prefix_table import PrefixTableEncoder
from loanstrata.sources.tables import create_small_table
from tests.llm import plain
from tests.support import get_data_dir

MODEL_FILE = Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=str(MODEL_FILE))
MODEL = PieceModel.load(queries.TOKENIZER)
CODEC = sentence_pieces.Codec(MODEL)

# Unknown and control tokens, byte tokens forming valid and invalid UTF-8, and pieces with a leading space.
SPECIAL_IDS = [0, 1, 2, 35, 132, 153, 198, 229, 259, 264, 28705]
TEXT_FRAGMENTS = st.one_of(
    st.text(max_size=6),
    st.sampled_from(MODEL.pieces),
    st.builds(str.__mul__, st.sampled_from(" ▁\n\r=-.a0"), st.integers(1, 70)),
)


@settings(deadline=None, max_examples=400)
@given(st.lists(TEXT_FRAGMENTS, max_size=12).map("".join))
def test_encode_matches_sentencepiece(text):
    assert CODEC.encode(pa.array([text])).to_pylist() == [
        REFERENCE_TOKENIZER.encode(text)
    ]


@settings(deadline=None, max_examples=400)
@given(st.lists(st.sampled_from(SPECIAL_IDS) | st.integers(0, 31_999), max_size=8))
def test_decode_matches_sentencepiece(ids):
    assert CODEC.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        REFERENCE_TOKENIZER.decode(ids) or ""
    ]


@settings(deadline=None, max_examples=200)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=4), st.integers(0, 3)),
    st.text("ab", max_size=25),
)
def test_prefix_table_matches_naive_bpe_with_tied_scores(merges, text):
    scores = {"a": 0, "b": 0, **merges}
    symbols = list(text)
    while pairs := [
        (scores[a + b], -idx)
        for idx, (a, b) in enumerate(itertools.pairwise(symbols))
        if a + b in scores
    ]:
        idx = -max(pairs)[1]
        symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]
    pieces = (*scores, *(f"<0x{value:02X}>" for value in range(256)))
    types = (PieceType.NORMAL,) * len(scores) + (PieceType.BYTE,) * 256
    encoder = PrefixTableEncoder(
        PieceModel(pieces, (*scores.values(), *[0] * 256), types, dummy_prefix=False)
    )
    assert [
        pieces[token_id] for token_id in encoder.encode([text])[0].as_py()
    ] == symbols


def test_sample_corpus_matches_sentencepiece(spark):
    ids_by_doc = {
        doc_id: REFERENCE_TOKENIZER.encode(text)
        for doc_id, text in plain.load_sample_texts().items()
    }
    assert set(queries.token_digests(spark, get_data_dir("sf0.001")).collect()) == {
        (
            doc_id,
            len(ids),
            plain.sha256(",".join(map(str, ids))),
            plain.sha256(REFERENCE_TOKENIZER.decode(ids)),
        )
        for doc_id, ids in ids_by_doc.items()
    }


def test_edge_case_rows_round_trip(spark):
    texts = [*plain.EDGE_CASE_TEXTS, "one", plain.generate_prose(1, 200_000)]
    docs_df = plain.with_clashing_columns(
        plain.documents(spark, [(None, text) for text in texts])
    )
    docs_df = docs_df.selectExpr("*", "0 AS ids")
    result_rows = sentence_pieces.decode(
        sentence_pieces.encode(docs_df, MODEL), MODEL
    ).collect()
    assert len(result_rows) == len(texts)
    assert all(
        row.ids == REFERENCE_TOKENIZER.encode(row.text or "")
        and row.decoded == (row.text or "")
        for row in result_rows
    )
    invalid_ids_df = create_small_table(
        spark, [(None,), ([None, -1, 32_000],)], "ids array<int>"
    )
    assert sorted(
        row.decoded for row in sentence_pieces.decode(invalid_ids_df, MODEL).collect()
    ) == ["", " ⁇ " * 3]


def test_load_rejects_non_bpe_model(tmp_path):
    (tmp_path / "other.model").write_bytes(b"")
    with pytest.raises(ValueError, match="not of the merge type"):
        PieceModel.load("other.model", str(tmp_path))
