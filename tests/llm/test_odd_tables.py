"""Test every operator and stage with empty input, nulls, duplicates and column name collisions."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
)
from tests.support import create_df
from wiresift.llm import byte_bpe, language_id, quality_classifier, quality_rules
from wiresift.llm.decontamination import find_contamination
from wiresift.llm.jaccard_join import jaccard_join
from wiresift.llm.line_dedup import dedupe_lines
from wiresift.llm.pii import find_pii
from wiresift.llm.queries import (
    BYTE_RANKS_FILE,
    URL_RULES,
    WORD_TOKENIZER_FILE,
    tokenizer_file,
)
from wiresift.llm.token_files import read_token_files, write_token_files
from wiresift.llm.url_filter import filter_urls
from wiresift.storage import unique_folder_path

# Names that collide with the operators' internal columns and output columns, respectively.
PASSTHROUGH_COLUMNS = "key id hash line node root size rank chunk block limits level a.b count value".split()
OVERWRITTEN_COLUMNS = "n_lines n_words kept score host verdict passages n_links component_id n_tokens".split()


def quality_verdicts(docs):
    metrics_df = quality_rules.compute_quality_metrics(docs)
    return quality_rules.apply_thresholds(
        metrics_df, quality_rules.fit_thresholds(metrics_df)
    )


def quality_scores(docs):
    model = quality_classifier.fit(docs.withColumn("label", F.col("doc_id") % 2))
    return quality_classifier.classify(docs, model)


def languages(docs):
    return language_id.identify_language(
        docs, language_id.fit(docs.withColumn("label", F.col("lang")))
    )


def url_verdicts(docs):
    return filter_urls(
        docs.withColumn("url", F.col("text")), docs.sparkSession.sql(URL_RULES)
    )


def contamination(docs):
    short_docs = docs.where("text IS NULL OR length(text) < 500")
    return find_contamination(docs, short_docs.withColumnRenamed("doc_id", "item_id"))


def tokens(docs):
    return byte_bpe.round_trip(docs, tokenizer_file(BYTE_RANKS_FILE))


OPERATORS = [
    dedupe_lines,
    jaccard_join,
    find_pii,
    url_verdicts,
    quality_verdicts,
    quality_scores,
    languages,
    contamination,
    tokens,
]
STAGES = [stage for _, stage in corpus_pipeline.STAGES]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 90),
        replace_random_words(generate_text(0, 90), 0, 1),
        generate_text(1, 30_000),
    ]
    rows = [(n, text, "en", None) for n, text in enumerate(texts)] * 2
    rows += [(None, None, None, None), (None, generate_text(2, 40), None, "web")]
    base_df = create_df(spark, DOCUMENT_SCHEMA, rows if request.param == "odd" else [])
    extra_columns = dict.fromkeys(
        PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS, F.lit("mine")
    )
    return base_df.withColumns({"n_chars": F.lit(None).cast("long"), **extra_columns})


@pytest.fixture(scope="module")
def results(spark, docs, data_dir):
    """Yield an Arrow table future per step. Steps run concurrently, as each leaves cores idle."""

    def run_step(step):
        return (step(spark, docs, data_dir) if step in STAGES else step(docs)).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {step: pool.submit(run_step, step) for step in OPERATORS + STAGES}


@pytest.mark.parametrize("operator", OPERATORS)
def test_operator_preserves_row_count_and_passthrough_columns(docs, results, operator):
    result = results[operator].result()
    assert len(result) == docs.count()
    assert len(set(result.column_names)) == len(result.column_names)
    assert all(
        result[name].to_pylist() == ["mine"] * len(result)
        for name in PASSTHROUGH_COLUMNS
    )


@pytest.mark.parametrize("stage", STAGES[:-1])
def test_filter_stage_preserves_input_columns(docs, results, stage):
    result = results[stage].result()
    assert result.column_names == docs.columns and (len(result) == 0) == docs.isEmpty()
    assert all(
        result[name].to_pylist() == ["mine"] * len(result)
        for name in PASSTHROUGH_COLUMNS + OVERWRITTEN_COLUMNS
    )


def test_final_stage_encodes_every_row_losslessly(docs, results):
    assert results[STAGES[-1]].result()["lossless"].to_pylist() == [True] * docs.count()


def test_token_files_preserve_row_count(spark, docs):
    output_dir = unique_folder_path(spark, "tokens")
    write_token_files(
        docs, output_dir, tokenizer_file(WORD_TOKENIZER_FILE), 1, word_by_word=True
    )
    assert read_token_files(spark, output_dir).count() == docs.count()
