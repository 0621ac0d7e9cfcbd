import threading

from loanstrata.llm import queries
from loanstrata.llm.piece_model import PieceModel
from loanstrata.llm.prefix_table import PrefixTableEncoder
from loanstrata.llm.workers import IdleCleanup
from tests.llm import plain


def test_idle_cleanup_runs_after_last_use_and_never_during_use():
    cleanup_called = threading.Event()
    idle_cleanup = IdleCleanup(cleanup_called.set, seconds=0.05)
    with idle_cleanup:
        assert not cleanup_called.is_set()
    with idle_cleanup:
        cleanup_called.clear()
        assert not cleanup_called.wait(0.2)
    assert cleanup_called.wait(10)


def test_clearing_encoder_cache_does_not_change_token_ids():
    encoder = PrefixTableEncoder(PieceModel.load(queries.TOKENIZER))
    texts = [plain.generate_prose(1, 200), "", "é 𝄞"]
    expected_ids = encoder.encode(texts)
    encoder.forget()
    assert encoder.encode(texts) == expected_ids
