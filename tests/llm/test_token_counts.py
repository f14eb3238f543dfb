from __future__ import annotations

import base64
from collections import defaultdict

import pytest
import tiktoken

from tests.llm.support import make_corpus, random_text, with_clashing_columns
from tests.support import collect_rows
from tillhouse.llm.token_counts import JOURNAL, TOTALS, TokenLedger
from tillhouse.llm.vocabularies import Vocabulary
from tillhouse.sources.store import LoadTransaction

TIKTOKEN_VOCAB = Vocabulary.read("byte_bpe_50k.tiktoken")
SENTENCEPIECE_VOCAB = Vocabulary.read("piece_bpe_32k.model")
# The published pre-tokenization regex for byte-level BPE.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def compute_expected_totals(rows, vocabularies) -> dict:
    totals = defaultdict(lambda: (0, 0, 0))
    for vocabulary in vocabularies:
        count_tokens = vocabulary.counter()
        for _, text, lang, source in rows:
            key = (source, lang, vocabulary.version)
            text = text or ""
            totals[key] = tuple(
                map(sum, zip(totals[key], (1, count_tokens(text), len(text.encode()))))
            )
    return dict(totals)


def collect_totals(ledger: TokenLedger) -> dict:
    return {row[:3]: row[3:] for row in collect_rows(ledger.totals())}


def test_token_counts_match_across_vocabulary_formats():
    lines = map(bytes.split, TIKTOKEN_VOCAB.content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        "test", pat_str=PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    counters = [
        TIKTOKEN_VOCAB.counter(),
        Vocabulary.read("byte_bpe_50k.json").counter(),
    ]
    mixed_text = "It's 12,5 €  \n\n they'll  say: naïve 😀 <|endoftext|>  "
    for text in ["", " ", mixed_text, mixed_text * 12_000]:
        assert {count_tokens(text) for count_tokens in counters} == {
            len(reference.encode_ordinary(text))
        }


def test_counts_tokens_in_very_long_whitespace_run():
    assert TIKTOKEN_VOCAB.counter()(" " * 1_200_000 + "a") == 1_200_000


def test_totals_reflect_inserts_updates_and_deletes(spark, store):
    ledger = TokenLedger(store, [TIKTOKEN_VOCAB, SENTENCEPIECE_VOCAB])
    initial_rows = [
        (n, random_text(n, 10 + n), "en" if n % 2 else "de", f"s{n % 3}")
        for n in range(12)
    ]
    upserts = [
        (1, "short", "fr", "s0"),
        (2, random_text(99, 300), "de", "s2"),
        (40, "new", "en", "x"),
    ]
    ledger.commit("a", make_corpus(spark, initial_rows))
    assert collect_totals(ledger) == compute_expected_totals(
        initial_rows, [TIKTOKEN_VOCAB, SENTENCEPIECE_VOCAB]
    )

    ledger.commit(
        "b",
        make_corpus(spark, upserts),
        deletes=make_corpus(spark, [initial_rows[0], initial_rows[6]]),
    )
    current_rows = [row for row in initial_rows if row[0] not in (0, 1, 2, 6)] + upserts
    assert collect_totals(ledger) == compute_expected_totals(
        current_rows, [TIKTOKEN_VOCAB, SENTENCEPIECE_VOCAB]
    )
    assert ledger.document_counts().count() == 2 * len(current_rows)
    sign_counts_df = (
        store.read(JOURNAL).filter("batch_id = 'b'").groupBy("n_docs").count()
    )
    assert dict(collect_rows(sign_counts_df)) == {-1: 8, 1: 6}


def test_batch_commits_exactly_once_after_failure_or_late_replay(
    spark, store, monkeypatch
):
    ledger = TokenLedger(store, [TIKTOKEN_VOCAB])
    rows = [(1, "one two", "en", "web"), (2, "x", "en", "web")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(LoadTransaction, "replace", lambda *args: 1 / 0)
        ledger.commit("a", make_corpus(spark, rows))
    assert store.read(JOURNAL).isEmpty() and store.read(TOTALS).isEmpty()

    assert ledger.commit("a", make_corpus(spark, rows))
    assert ledger.commit("b", deletes=make_corpus(spark, rows[1:]))
    assert not TokenLedger(store, [TIKTOKEN_VOCAB]).commit(
        "a", make_corpus(spark, rows)
    )
    assert collect_totals(ledger) == compute_expected_totals(rows[:1], [TIKTOKEN_VOCAB])


def test_new_tokenizer_version_applies_only_to_upserted_documents(spark, store):
    rows = [(1, "one two", "en", "web"), (2, "three", "en", "web")]
    TokenLedger(store, [TIKTOKEN_VOCAB]).commit("a", make_corpus(spark, rows))
    upgraded = TokenLedger(store, [SENTENCEPIECE_VOCAB])
    upgraded.commit("b", make_corpus(spark, rows[:1]))
    assert collect_totals(upgraded) == compute_expected_totals(
        rows[:1], [SENTENCEPIECE_VOCAB]
    ) | compute_expected_totals(rows[1:], [TIKTOKEN_VOCAB])


def test_handles_edge_case_rows_and_empty_batches(spark, store):
    ledger = TokenLedger(store, [TIKTOKEN_VOCAB])
    assert ledger.commit("nothing") and ledger.commit("no rows", make_corpus(spark, []))
    assert collect_totals(ledger) == {}

    counted_rows = [(1, None, None, None), (2, "", "en", None), (3, "b", "en", "web")]
    counted_rows.append((4, random_text(4, 120_000), "en", "web"))
    ignored_rows = [counted_rows[2], (3, "a"), (None, "no id"), (5, "gone")]
    deletes_df = make_corpus(spark, [(5, ""), (5, ""), (None, ""), (77, "")])
    ledger.commit(
        "odd",
        with_clashing_columns(make_corpus(spark, counted_rows + ignored_rows)),
        deletes_df,
    )
    assert collect_totals(ledger) == compute_expected_totals(
        counted_rows, [TIKTOKEN_VOCAB]
    )
