import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from simledger.llm import components
from simledger.llm.tasks import chunks
from simledger.llm.words import ALPHANUMERIC_TABLE, WHITESPACE_TABLE, Words
from tests.llm.corpora import EDGE_CASE_TEXTS, make_df, lower, min_id_by_component

TOKEN_PATTERNS = {
    WHITESPACE_TABLE: r"[^\x20\x09-\x0D]+",
    ALPHANUMERIC_TABLE: r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
}
TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    " ",
    " ",
    "\n",
    "\x00",
    "é",
    "É",
    "_",
    "abcdefgh",
    "\xa0",
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join)
)


@pytest.mark.parametrize("alphabet", TOKEN_PATTERNS, ids=["spaced", "alphanumeric"])
@settings(max_examples=100)
@given(texts=TEXTS_STRATEGY)
def test_tokens_and_shingles_match_regex_reference(alphabet, texts):
    texts = [*texts, *EDGE_CASE_TEXTS]
    expected = [re.findall(TOKEN_PATTERNS[alphabet], lower(text)) for text in texts]
    actual = Words(pa.array(["skipped", *texts], pa.string())[1:], alphabet)
    assert actual.counts.tolist() == list(map(len, expected))
    assert [word.decode() for word in actual.strings().to_pylist()] == sum(expected, [])

    shingles = [
        tuple(words[i : i + 3])
        for words in expected
        if words
        for i in range(max(len(words) - 2, 1))
    ]
    hashes = actual.shingles(3)[0].tolist()
    assert (
        len(set(zip(shingles, hashes, strict=True)))
        == len(set(shingles))
        == len(set(hashes))
    )


def test_chunks_preserve_all_rows_without_splitting_text():
    batch = pa.record_batch({"text": ["ab", None, "c" * 50, "", "de", "fgh"]})
    chunk_texts = [
        chunk["text"].to_pylist()
        for chunk in chunks([batch, batch.slice(0, 0)], limit=4)
    ]
    assert chunk_texts == [["ab", None, "c" * 50], ["", "de", "fgh"]]


@pytest.mark.parametrize("links_per_task", [10, 1000])
def test_connected_components_are_independent_of_task_count(
    spark, monkeypatch, links_per_task
):
    monkeypatch.setattr(components, "MAX_TASK_LINKS", links_per_task)
    edges = [
        tuple(pair)
        for pair in np.random.default_rng(0).integers(-20, 20, (25, 2)).tolist()
    ]
    roots_df = components.find_connected_components(
        make_df(spark, edges, "a long, b long")
    )
    expected = min_id_by_component(range(-20, 20), edges)
    assert dict(roots_df.collect()) == {
        node: root for node, root in expected.items() if node != root
    }
