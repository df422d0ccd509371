from collections import Counter

import numpy as np
import pytest

from simledger.llm import arrays, exchange
from simledger.llm.words import WHITESPACE_TABLE, Words
from tests.llm.corpora import make_documents_df, random_text, collect_sorted_tuples


@pytest.mark.parametrize("packets_per_sender", [2, 10_000], ids=["relayed", "direct"])
def test_exchange_aggregates_keys_across_all_chunks(
    spark, monkeypatch, packets_per_sender
):
    class WordFrequencies(exchange.KeyExchange):
        """Sum the corpus-wide frequencies of the words in each document."""

        question = np.dtype([("key", "u8"), ("row", "u4")])
        reply = np.dtype([("row", "u4"), ("frequency", "i8")])
        result = "doc_id long, total double"
        questions_per_byte = 1

        def ask(self, chunk):
            words = Words(chunk["text"], WHITESPACE_TABLE)
            row_indices = arrays.offsets_to_segment_ids(words.offsets)
            state = {"ids": chunk["doc_id"].to_numpy()}
            return (
                arrays.records(self.question, key=words.hashes, row=row_indices),
                state,
            )

        def answer(self, requests, chunk_ids):
            key_counts = np.diff(arrays.run_offsets(requests["key"]))
            frequency = np.repeat(key_counts, key_counts)
            return (
                arrays.records(self.reply, row=requests["row"], frequency=frequency),
                chunk_ids,
            )

        def conclude(self, state, responses):
            totals = np.bincount(
                responses["row"], responses["frequency"], len(state["ids"])
            )
            return {"doc_id": state["ids"], "total": totals}

    monkeypatch.setattr(exchange, "MAX_PACKETS_PER_SENDER", packets_per_sender)
    texts = [random_text(seed, seed, vocabulary=200) for seed in range(60)]
    word_counts = Counter(" ".join(texts).split())
    totals_df = WordFrequencies().run(
        make_documents_df(spark, enumerate(texts)).select("doc_id", "text")
    )
    assert collect_sorted_tuples(totals_df) == [
        (i, sum(map(word_counts.get, t.split()))) for i, t in enumerate(texts)
    ]
