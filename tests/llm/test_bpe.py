import hashlib
import json
import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from jobmart.llm.bpe import BytePairCodec, resolve_tokenizer_path
from jobmart.llm.queries import token_digests
from jobmart.llm.transducers import (
    StreamingDecoder,
    StreamingEncoder,
    Vocabulary,
    compute_lookahead_bytes,
)
from jobmart.operators.frames import create_small_df
from tests.llm.corpus import TextGenerator, documents, read_sample_rows, write_corpus
from tests.support import assert_rows_equal

WORD_LEVEL = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"

# Inputs sensitive to chunk boundaries: contractions, combining marks, special tokens, case mapping and long runs.
FRAGMENTS = (
    *"a e r l s T ' 're 'll ! 7 ² é ́ ̣ Σ İ ß ǅ 한 ᄀ ᅡ ᆨ 漢 😀 < ̸ |> </w>".split(),
    *" \n\t\x1c\x85\xa0 ​\0",
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
        "text|>",
        "ha" * 400,
        "!" * 700,
        " " * 700,
    ),
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "a" * 70_000,
    TextGenerator().prose(30_000),
    "Éa <|endoftext|>ΟΔΟΣ it's 漢字😀",
    "same",
    "same",
]


@pytest.fixture(scope="module", params=[WORD_LEVEL, BYTE_LEVEL])
def both(request):
    path = resolve_tokenizer_path(request.param)
    return Vocabulary(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def feed_in_chunks(transducer, items, chunk_size):
    for start in range(0, len(items), chunk_size):
        yield from transducer.feed(items[start : start + chunk_size])
    yield from transducer.feed(items[:0], final=True)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=25).map(
        "".join
    ),
    st.integers(1, 40),
)
def test_encode_and_decode_match_reference_for_any_chunk_size(both, text, chunk_size):
    vocabulary, reference = both
    ids = reference.encode(text, add_special_tokens=False).ids
    assert list(StreamingEncoder(vocabulary).feed(text, final=True)) == ids
    assert list(feed_in_chunks(StreamingEncoder(vocabulary), text, chunk_size)) == ids
    decoded = feed_in_chunks(
        StreamingDecoder(vocabulary, vocabulary.decodes_bytes), ids, chunk_size
    )
    assert "".join(decoded) == reference.decode(ids, skip_special_tokens=False)


def test_latin_character_classes_match_reference(both):
    vocabulary, reference = both
    for character in map(chr, [*range(0x250), *range(0x2010, 0x2028)]):
        text = f"a{character}b {character}!{character}1 {character}"
        assert (
            list(StreamingEncoder(vocabulary).feed(text, final=True))
            == reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize(
    "alphabet", ["a", "ha", "etaoinshr", "!=-.", " \n", "漢字かな"]
)
def test_encodes_very_long_word_in_constant_memory(both, alphabet):
    vocabulary, reference = both
    text = "".join(random.Random(0).choices(alphabet, k=20_000))
    encoder = StreamingEncoder(vocabulary)
    ids = []
    for start in range(0, len(text), 100):
        ids += encoder.feed(text[start : start + 100])
        assert encoder.held() <= vocabulary.window + 32
    assert [*ids, *encoder.feed("", final=True)] == reference.encode(
        text, add_special_tokens=False
    ).ids


def test_lookahead_follows_merge_chains():
    """With merge order cd, bc, ab, a trailing d determines whether a and b merge. The reverse order does not cascade."""
    a, b, c, d, lengths = *range(4), [1, 1, 1, 1, 2, 2, 2]
    assert compute_lookahead_bytes([(c, d, 4), (b, c, 5), (a, b, 6)], lengths) == 3
    assert compute_lookahead_bytes([(a, b, 4), (b, c, 5), (c, d, 6)], lengths) == 1
    with pytest.raises(ValueError, match="no lookahead"):
        compute_lookahead_bytes([(4, c, 5), (a, b, 4)], lengths)


def test_decoding_arbitrary_ids_matches_reference(both):
    vocabulary, reference = both
    ids = random.Random(1).choices([*range(90, 300), 49406, 99_999], k=2000)
    decoded = feed_in_chunks(
        StreamingDecoder(vocabulary, vocabulary.decodes_bytes), ids, 1
    )
    assert "".join(decoded) == reference.decode(ids, skip_special_tokens=False)


def test_rejects_unsupported_vocabulary():
    tokenizer_config = json.loads(
        Path(resolve_tokenizer_path(BYTE_LEVEL)).read_text("utf-8")
    ) | {"normalizer": {"type": "NFKD"}}
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary(json.dumps(tokenizer_config))


def test_token_digests_match_reference_for_sample_and_edge_case_documents(
    spark, tmp_path
):
    reference = Tokenizer.from_file(resolve_tokenizer_path(WORD_LEVEL))
    rows = [
        *enumerate(
            EDGE_CASE_TEXTS
            + [row["text"] for row in read_sample_rows("documents", "sf0.001")]
        ),
        (None, "x"),
        (1, ""),
    ]

    def build_expected_row(doc_id, text):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        hash_inputs = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs),
        )

    assert_rows_equal(
        token_digests(spark, write_corpus(tmp_path, documents=rows)),
        [build_expected_row(*row) for row in rows],
    )


def test_byte_level_round_trip_is_lossless(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(BYTE_LEVEL))
    decoded_df = documents(spark, EDGE_CASE_TEXTS).select(
        "doc_id", codec.decode(codec.encode("text"))
    )
    assert_rows_equal(
        decoded_df,
        [(doc_id, text or "") for doc_id, text in enumerate(EDGE_CASE_TEXTS)],
    )


def test_decode_replaces_end_of_word_markers_with_spaces_and_skips_invalid_ids(spark):
    codec = BytePairCodec(spark, resolve_tokenizer_path(WORD_LEVEL))
    ids = list(StreamingEncoder(codec.vocabulary).feed("Héllo,  WÖRLD 😀", final=True))
    ids_df = create_small_df(
        spark,
        [(0, [None, -1, *ids, 10**6]), (1, None), (2, [])],
        "n int, ids array<int>",
    )
    assert_rows_equal(
        ids_df.select("n", codec.decode("ids", as_text=True)),
        [(0, "héllo , wörld 😀"), (1, ""), (2, "")],
    )
