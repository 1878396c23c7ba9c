"""Compare the WordPiece automaton with naive greedy matching and an independent tokenizer."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tallyworks.llm.corpus import get_tokenizer_path
from tallyworks.llm.wordpiece import WordPieceAutomaton, count_tokens, read_vocabulary
from tests.llm.support import (
    make_documents,
    edge_case_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_rows

VOCABULARY_STRATEGY = st.sets(st.text("abc", min_size=1, max_size=4), max_size=14)


def reference_token_count(
    word: str, vocabulary: set[str], max_token_length: int = 20
) -> int:
    start, token_count = 0, 0
    while start < len(word):
        prefix = "##" if start else ""
        ends = range(min(len(word), start + max_token_length), start, -1)
        start = next(
            (end for end in ends if prefix + word[start:end] in vocabulary), None
        )
        if start is None:
            return 0
        token_count += 1
    return token_count


@settings(max_examples=400, deadline=None, database=None)
@given(
    VOCABULARY_STRATEGY,
    VOCABULARY_STRATEGY,
    st.lists(st.text("abc", min_size=1, max_size=12), max_size=8),
)
def test_counts_match_greedy_reference(initial_tokens, continuation_tokens, words):
    vocabulary = initial_tokens | {
        f"##{token}" for token in continuation_tokens | {"a", "b"}
    }
    automaton = WordPieceAutomaton(vocabulary)
    assert list(map(automaton.count, words)) == [
        reference_token_count(w, vocabulary) for w in words
    ]


def test_failure_transition_pops_multiple_tokens():
    automaton = WordPieceAutomaton(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [automaton.count(w) for w in ("abcdz", "abcdx", "abcd", "abcdy", "b")] == [
        4,
        1,
        0,
        3,
        0,
    ]


def test_counts_match_huggingface_tokenizer():
    vocabulary = read_vocabulary(get_tokenizer_path("piece_bpe_32k.model"))
    model = WordPiece(
        {token: token_id for token_id, token in enumerate(["[UNK]", *vocabulary])}
    )
    automaton = WordPieceAutomaton(vocabulary)
    for (
        word
    ) in (
        "the unbelievably Straßenbahn, naïveté? 12345 (x+y)=z 漢字 a\U000e0001".split()
    ):
        assert automaton.count(word) == sum(
            token.id > 0 for token in model.tokenize(word)
        )


def test_document_counts_match_per_word_totals(spark, tmp_path):
    vocabulary = (
        "x ##x ##xxx one ka kalo ##lo ##mi ##ne ##ru mi ne ru ##sa ##ti ##vo ##w ##en"
    )
    (path := tmp_path / "pieces.txt").write_text(vocabulary.replace(" ", "\n"))
    rows = edge_case_rows()
    tokens = set(vocabulary.split())
    expected = []
    for doc_id, text in rows:
        counts = [reference_token_count(word, tokens) for word in split_words(text)]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    docs_df = with_conflicting_columns(make_documents(spark, rows))
    assert_rows(count_tokens(docs_df, read_vocabulary(str(path))), expected)
