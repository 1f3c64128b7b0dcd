import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from jobmart.llm import queries
from jobmart.llm.bpe import resolve_tokenizer_path
from jobmart.sources.workspace import stage
from tests.llm.corpus import TextGenerator, add_conflicting_columns, write_corpus


def test_each_stage_filters_or_transforms_expected_rows(spark, tmp_path):
    generator = TextGenerator(8)
    texts = [
        generator.prose(60 + n) if n % 4 else "BUY!! NOW!! " * (20 + n)
        for n in range(80)
    ]
    benchmark_item = generator.prose(30)
    message_body = generator.prose(100)
    # The spam text and email address are synthetic.
    texts_to_drop = [
        texts[1],
        f"{texts[2]} More.",
        f"{generator.prose(80)} {generator.edited(benchmark_item, 3)}",
        None,
        "",
    ]
    rows = [
        *enumerate(
            [
                *texts,
                *texts_to_drop,
                f"{message_body} jo [at] example [dot] org",
                generator.prose(40_000),
            ]
        ),
        (3, texts[3]),
    ]
    labels = [(n, int(n % 4 > 0), 0) for n in range(60)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*rows, (None, message_body[::-1])],
        labels=labels,
        benchmark=[(0, benchmark_item)],
    )

    docs_df = add_conflicting_columns(
        queries.read_table(spark, corpus_dir, "documents")
    )
    input_dtypes = docs_df.dtypes
    remaining_ids = {None, *range(87)}
    dropped_per_stage = []
    for _, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(transform(spark, docs_df, corpus_dir))
        dropped_per_stage.append(
            remaining_ids
            - (
                remaining_ids := {
                    row.doc_id for row in docs_df.select("doc_id").collect()
                }
            )
        )
    assert dropped_per_stage == [
        {*range(0, 80, 4), 83, 84},
        {80, 81},
        {82},
        set(),
        set(),
    ]

    result = docs_df.collect()
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(queries.TOKEN_VOCABULARY)
    )
    assert len(result) == len(remaining_ids)
    assert all(
        row.token_ids
        == reference_tokenizer.encode(row.text, add_special_tokens=False).ids
        for row in result
    )
    (redacted_row,) = (row for row in result if row.doc_id == 85)
    assert (redacted_row.text, redacted_row.n_chars) == (
        f"{message_body} <EMAIL>",
        len(message_body) + 8,
    )
    assert redacted_row.decoded.replace(" ", "") == redacted_row.text.lower().replace(
        " ", ""
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.benchmark_contamination,
        queries.token_digests,
        queries.document_quality,
        queries.document_languages,
        queries.near_duplicate_groups,
        queries.nearest_embeddings,
        queries.personal_data_spans,
        queries.shuffled_shards,
        queries.toxicity_scores,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, job):
    assert (
        job(
            spark, write_corpus(tmp_path, benchmark=[(0, "one item of five words")])
        ).collect()
        == []
    )


def test_models_without_training_data_return_neutral_predictions(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, documents=[(1, "Some words.")])
    assert queries.document_quality(spark, corpus_dir).first().keep
    assert queries.document_languages(spark, corpus_dir).first().lang_pred == "und"
    assert queries.toxicity_scores(spark, corpus_dir).first().score == 0.5
