import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakeprep.llm.queries import token_counts
from lakeprep.llm.token_counts import DEFAULT_VOCABULARY, ByteBpe, with_token_counts
from tests.helpers import assert_rows_equal, read_source_rows
from tests.llm.corpus import make_edge_case_rows

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
VOCABULARY = ByteBpe.load()
LIBRARY = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_VOCABULARY))

EDGE_CASE_FRAGMENTS = [
    *"'stlrevmd \n\t\xa0\x85\x1c 1²!é😀",
    "aaa",
    "  ",
    "<|endoftext|>",
    "<|",
    "the",
]
TEXTS = (
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join) | st.text()
)


def library_count(text):
    return len(LIBRARY.encode(text or "", add_special_tokens=False))


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, min_size=1, max_size=8))
def test_counts_match_reference_tokenizer(texts):
    assert VOCABULARY.count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_splitting_long_words_preserves_bpe_merges(dice):
    vocab_tokens = sorted(
        token for token in LIBRARY.get_vocab() if token.isascii() and token.isalpha()
    )
    alphabets = [
        vocab_tokens,
        "ab",
        "ACGT",
        "0123456789",
        "0001",
        "-=*",
        " \n",
        "é中😀",
        "日本語",
    ]
    texts = [
        "".join(dice.choices(alphabet, k=size))
        for alphabet in alphabets
        for size in (257, 9_000)
    ]
    for unit in ("a", "ab", "the", "0", "-", "=-", " ", "中"):
        texts += [unit[-1] * offset + unit * (2_000 + offset) for offset in range(5)]
    assert VOCABULARY.count(pa.array(texts)).to_pylist() == list(
        map(library_count, texts)
    )


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(str(TOKENIZER_DIR / "word_bpe_49k.json"))


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    counts_df = with_token_counts(odd_docs, VOCABULARY)
    assert counts_df.columns == odd_docs.columns
    expected = [(doc_id, library_count(text)) for doc_id, text in make_edge_case_rows()]
    assert_rows_equal(counts_df.select("doc_id", "n_tokens"), expected)
    assert with_token_counts(no_docs, VOCABULARY).collect() == []


def test_corpus_counts_match_reference_tokenizer(spark, data_dir):
    expected = [
        (row["doc_id"], len((row["text"] or "").encode()), count, count > 512)
        for row in read_source_rows(data_dir, "documents")
        for count in [library_count(row["text"])]
    ]
    assert_rows_equal(token_counts(spark, data_dir), expected)
