"""Test the predefined corpus queries on the sample tables, and the pipeline on a synthetic corpus."""

from functools import partial
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import (
    DOCS_SCHEMA,
    INSULTS,
    replace_random_words,
    docs,
    edge_case_rows,
    generate_prose,
)
from tests.samples import make_arrow_table
from tests.support import (
    assert_tables_equal,
    collect_sorted,
    side_by_side,
    load_source_database,
    run_reference_sql,
)
from tillhouse.llm import queries
from tillhouse.llm.tokenizing import read_tokenizer
from tillhouse.plain_sql import load_definitions

QUERY_NAMES = [
    "near_duplicate_groups",
    "language_model_scores",
    "toxicity_scores",
    "quality_scores",
    "exact_duplicate_groups",
    "bpe_round_trip",
    "packed_pieces",
    "page_texts",
    "quality_verdicts",
]


@pytest.fixture(scope="module")
def results(spark, sample_folder):
    def run_query(name):
        return getattr(queries, name)(spark, sample_folder).toArrow()

    return {
        name: future.result()
        for name, future in side_by_side(
            {name: partial(run_query, name) for name in QUERY_NAMES}
        ).items()
    }


@pytest.fixture(scope="module")
def ask(results, sample_folder):
    database = load_source_database(sample_folder)
    for name, table in results.items():
        database.register(name, table)
    return lambda sql: database.sql(sql).fetchall()


@pytest.mark.parametrize("name", ["exact_duplicate_groups", "near_duplicate_groups"])
def test_duplicate_groups_match_reference_sql(results, sample_folder, name):
    assert_tables_equal(results[name], run_reference_sql(name, sample_folder))


def test_unigram_baseline_matches_sql_and_trigram_model_beats_it_on_held_out_data(
    ask, sample_folder
):
    documents = pq.read_table(f"{sample_folder}/documents.parquet")
    database = duckdb.connect()
    held_out_mask = [
        crc32(str(doc_id).encode()) % 7 == 2
        for doc_id in documents["doc_id"].to_pylist()
    ]
    database.register("documents", documents.append_column("held_out", [held_out_mask]))
    expected = sorted(database.sql(load_definitions()["unigram_scores"]).fetchall())
    actual = ask("SELECT * EXCLUDE score FROM language_model_scores ORDER BY doc_id")
    assert np.array(actual) == pytest.approx(np.array(expected), rel=1e-10)
    assert ask(
        "SELECT sum(score) > sum(base_score) FROM language_model_scores WHERE held_out"
    ) == [(True,)]


@pytest.mark.parametrize(
    "scores, label, least",
    [("quality_scores", "quality", 0.98), ("toxicity_scores", "toxic", 0.95)],
)
def test_held_out_accuracy(ask, scores, label, least):
    held_out_sql = f"{scores} JOIN labels USING (doc_id) WHERE held_out"
    ((accuracy,),) = ask(f"SELECT avg((predicted = {label})::int) FROM {held_out_sql}")
    assert accuracy >= least


def test_token_digests_match_reference_tokenizer(ask):
    def encode(name, text):
        return tokenizers[name].encode(text, add_special_tokens=False).ids

    tokenizer_files = [queries.BYTE_TOKENIZER, queries.WORD_TOKENIZER]
    tokenizers = {
        name: Tokenizer.from_str(read_tokenizer(name)) for name in tokenizer_files
    }
    round_trip_sql = "SELECT text, ids_sha256, decoded_sha256 = sha256(text) FROM bpe_round_trip JOIN documents USING (doc_id)"
    for text, digest, text_matches in ask(round_trip_sql):
        assert (
            text_matches
            and digest
            == sha256(np.array(encode(queries.BYTE_TOKENIZER, text), "<u4")).hexdigest()
        )
    pieces_sql = "SELECT text, start, length, ids_crc32 FROM packed_pieces JOIN documents USING (doc_id)"
    for text, start, length, checksum in ask(pieces_sql):
        assert checksum == crc32(
            np.array(
                [*encode(queries.WORD_TOKENIZER, text), 2][start : start + length],
                "<u4",
            )
        )


def test_compression_thresholds_reject_only_low_quality_documents(ask):
    passed_base_rules_sql = (
        "quality_verdicts JOIN labels USING (doc_id) WHERE NOT base_failed"
    )
    pass_rates = dict(
        ask(
            f"SELECT quality, avg(kept::int) FROM {passed_base_rules_sql} GROUP BY quality"
        )
    )
    assert pass_rates[1] == 1 and pass_rates[0] < 1


def test_every_page_yields_text_without_footer(ask):
    extracted_count = ask(
        "SELECT count(*) FROM page_texts WHERE n_chars > 0 AND text NOT LIKE '%©%'"
    )
    assert extracted_count == ask("SELECT count(*) FROM pages")


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """Write a synthetic corpus and return its path. IDs below 300 are clean; all others should be dropped."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rows = [(doc_id, generate_prose(doc_id, 200)) for doc_id in range(300)]
    rows += [
        (doc_id, replace_random_words(generate_prose(doc_id, 200), 5, doc_id, INSULTS))
        for doc_id in range(300, 360)
    ]
    rows += enumerate(
        [
            None,
            "too short",
            "buy now " * 50,
            generate_prose(1, 200),
            replace_random_words(generate_prose(2, 200), 2, 0),
        ],
        400,
    )
    labels = [(doc_id, 1, int(doc_id >= 300)) for doc_id in range(350)]
    pq.write_table(
        make_arrow_table(rows, DOCS_SCHEMA), corpus_dir / "documents.parquet"
    )
    pq.write_table(
        make_arrow_table(labels, "doc_id bigint, quality int, toxic int"),
        corpus_dir / "labels.parquet",
    )
    return str(corpus_dir)


def test_pipeline_packs_only_clean_documents(spark, planted):
    assert collect_sorted(corpus_pipeline.run(spark, planted), "doc_id") == [
        (doc_id,) for doc_id in range(300)
    ]


@pytest.mark.parametrize("rows", [[], edge_case_rows()], ids=["empty", "odd"])
def test_every_stage_handles_empty_and_edge_case_input(spark, planted, rows):
    def check_stage(stage):
        result_df = stage(spark, docs_df, planted)
        assert bool(result_df.count()) == bool(rows)
        if stage is not corpus_pipeline.pack:
            assert result_df.columns == docs_df.columns and set(
                collect_sorted(result_df)
            ) <= set(collect_sorted(docs_df))

    docs_df = docs(
        spark, rows, "kept", "score", "document", "digest", "node", "length", "_salt"
    )
    for future in side_by_side(
        {name: partial(check_stage, stage) for name, stage in corpus_pipeline.STAGES}
    ).values():
        future.result()
