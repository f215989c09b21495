"""Tests comparing query and pipeline results on the sample tables with Python references."""

import hashlib
import math
import zlib
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from airloom.llm import jaccard, queries, queries_sql
from airloom.llm.staging import stage_to_parquet
from airloom.llm.token_ids import Vocabulary
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    connected_components,
    make_df,
    split_lowercase_words,
    split_words,
)
from tests.llm.test_jaccard import brute_force
from tests.llm.test_line_quality import statistics
from tests.llm.test_mixing import expected_targets
from tests.llm.test_repeats import brute_force_removal

result_of = pytest.mark.result_of


@pytest.fixture(scope="module")
def documents(data_sets):
    return pd.read_parquet(f"{data_sets['tiny'].folder}/documents.parquet").set_index(
        "doc_id"
    )


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(Vocabulary.load(queries.VOCABULARY_FILE).definition)


@pytest.fixture
def rows(result, documents):
    """Check that the result has one row per document and return it aligned with `documents`."""
    assert result.num_rows == len(documents)
    return result.to_pandas().set_index("doc_id").loc[documents.index]


def hash_buckets(doc_ids, n_buckets):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % n_buckets for doc_id in doc_ids]
    )


@result_of(queries.language_predictions, "tiny")
def test_predicts_language_of_held_out_documents(rows, documents):
    assert (rows.held_out == (hash_buckets(rows.index, 4) == 2)).all()
    assert (rows.lang_pred == documents.lang)[rows.held_out].mean() >= 0.95
    assert rows.score.between(0, 1).all()


@result_of(queries.archive_round_trip, "tiny")
def test_archived_pages_match_reference_sql(result, data_sets):
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{data_sets['tiny'].folder}/pages.parquet"
        ).create_view("pages")
        assert_same_rows(
            result, connection.sql(queries_sql.ARCHIVED_PAYLOADS).to_arrow_table()
        )


@result_of(queries.quality_verdicts, "tiny")
def test_quality_verdicts_match_statistics_and_labels(rows, documents, data_sets):
    counts = pd.DataFrame(map(statistics, documents.text), documents.index)
    pd.testing.assert_frame_equal(rows[counts.columns], counts)
    assert rows.base_failed.equals(
        counts.eval("n_words < 50 or 2 * n_repeat_words > n_words")
    )
    assert not rows.kept[rows.base_failed].any()
    labels = pd.read_parquet(f"{data_sets['tiny'].folder}/labels.parquet").join(
        rows, on="doc_id"
    )
    keep_rate_by_quality = labels[~labels.base_failed].groupby("quality").kept.mean()
    assert keep_rate_by_quality[1] >= 0.95 > keep_rate_by_quality[0]


@result_of(queries.embedding_near_duplicates, "tiny")
def test_keeps_embeddings_without_near_duplicates(result, data_sets):
    vectors = pd.read_parquet(f"{data_sets['tiny'].folder}/embeddings.parquet")
    matrix = np.stack(vectors.embedding)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    joined = vectors.merge(result.to_pandas(), how="left", validate="one_to_one")
    singletons = joined[(matrix @ matrix.T >= 0.9).sum(axis=1) == 1]
    assert singletons.eval("kept and n_links == 0 and component_id == vec_id").all()


@result_of(queries.source_mix, "tiny")
def test_source_mix_approximately_preserves_corpus_size(rows, documents):
    sizes = documents.text.map(lambda text: len(split_words(text)))
    expected = expected_targets(sizes.groupby(documents.source).sum().to_dict())
    assert np.allclose(rows.target, documents.source.map(expected))
    assert (rows["size"] == sizes).all() and (rows.taken <= 3 * sizes).all()
    assert rows.taken.sum() == pytest.approx(sizes.sum(), rel=0.1)


@result_of(queries.repeated_passage_removal, "tiny")
def test_removed_passages_match_brute_force(rows, documents):
    for doc_id, (size, spans, kept_bytes) in brute_force_removal(
        documents.text.items(), 50
    ).items():
        expected = (
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        assert tuple(rows.loc[doc_id]) == expected


@result_of(queries.packed_pieces, "tiny")
def test_pieces_cover_documents_and_sequences_without_gaps_or_overlaps(
    result, documents, tokenizer
):
    pieces = result.to_pandas()
    for doc_id, text in documents.text.items():
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4"
        )
        group = pieces[pieces.doc_id == doc_id].sort_values("start")
        chunks = np.split(token_ids, group.start)[1:]
        assert list(group.ids_crc32) == list(map(zlib.crc32, chunks))
        assert {group.length.sum(), *group.doc_tokens} == {len(token_ids)}
    for _, group in pieces.sort_values("offset").groupby("sequence_id"):
        assert (
            group.offset == group.length.cumsum() - group.length
        ).all() and group.length.sum() <= 4096
    assert pieces.sequence_id.nunique() <= math.ceil(pieces.length.sum() / 4080)


@result_of(queries.template_line_removal, "tiny")
def test_removes_frequent_lines_and_preserves_most_text(rows, documents):
    def max_document_frequency(texts):
        return max(
            Counter(
                line for text in texts for line in {*text.split("\n")} - {""}
            ).values()
        )

    assert (
        max_document_frequency(rows.text) < 10 <= max_document_frequency(documents.text)
    )
    assert rows.text.str.len().sum() > 0.95 * documents.text.str.len().sum()


@result_of(queries.language_model_scores, "tiny")
def test_held_out_perplexity_exceeds_training_perplexity(rows, documents):
    assert (rows.held_out == (hash_buckets(rows.index, 5) == 1)).all()
    assert (
        rows.n_tokens
        == documents.text.map(lambda text: len(split_lowercase_words(text)) + 1)
    ).all()
    train = rows[~rows.held_out]
    held_out = rows[rows.held_out]
    assert set(rows.train_tokens) == {train.n_tokens.sum()} == {train.n_known.sum()}
    assert 1 < train.perplexity.median() < held_out.perplexity.median() < math.inf


@result_of(queries.shingle_near_duplicates, "tiny")
def test_near_duplicate_clusters_match_brute_force(rows, documents):
    shingle_sets, edges = brute_force(
        documents.text.items(), jaccard.SimilarityConfig(4, 0.85)
    )
    assert edges and rows.component_id.to_dict() == connected_components(
        shingle_sets, edges
    )
    assert rows.n_shingles.to_dict() == {
        doc_id: len(shingles) for doc_id, shingles in shingle_sets.items()
    }


@result_of(corpus_pipeline.run, "tiny")
def test_pipeline_outputs_full_sequences_without_duplicate_documents(result, documents):
    sequences = result.to_pandas().sort_values("sequence_id")
    assert sequences.n_tokens.iloc[:-1].between(4080, 4096).all()
    assert (sequences.ids.map(len) == 2 * sequences.n_tokens).all()
    packed_docs = documents.loc[np.unique(np.concatenate(list(sequences.doc_ids)))]
    assert len(packed_docs) > len(documents) / 2 and packed_docs.text.is_unique


@pytest.mark.parametrize("is_empty", [False, True])
def test_every_stage_handles_edge_case_rows(spark, documents, is_empty):
    sample_docs = (
        documents[documents.text.str.len() > 1000].drop_duplicates("text").head(12)
    )
    texts = [f"{text}\nAll rights reserved." for text in sample_docs.text]
    rows = [
        (doc_id, text, lang)
        for doc_id, (text, lang) in enumerate(zip(texts, sample_docs.lang))
    ]
    rows += [
        (20, f"{sample_docs.text.iloc[3]} again"),
        (21, "All rights reserved."),
        rows[1],
    ]
    rows += [(None, texts[0][:300]), (22, " ".join(split_words(texts[0])[:50] * 8000))]
    rows += enumerate(EDGE_CASE_TEXTS[:4], start=30)
    input_df = docs = make_df(spark, [] if is_empty else rows)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_parquet(stage(spark, docs, ""))
        assert docs.dtypes == input_df.dtypes
        ids_by_stage[name] = Counter(
            row.doc_id for row in docs.select("doc_id").collect()
        )
    sequences = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()

    expected_ids = Counter() if is_empty else Counter([*range(12), 1, None, 22])
    assert ids_by_stage["near_duplicates"] == ids_by_stage["source_mix"] == expected_ids
    assert set(ids_by_stage["line_dedup"] - expected_ids) == (
        set() if is_empty else {20}
    )
    assert not set(ids_by_stage["language_id"]) & set(range(30, 40))
    assert {doc_id for row in sequences for doc_id in row.doc_ids} == set(expected_ids)
