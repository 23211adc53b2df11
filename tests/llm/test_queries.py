"""Test the built-in corpus queries on the sample tables against brute-force references, SQL or held-out labels."""

import zlib
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from claimloom.llm import queries, queries_sql
from claimloom.llm.containment import shingle_set
from tests.compare import assert_matches_sql, to_multiset
from tests.llm.test_quality import COUNT_COLUMNS, reference_counts
from tests.llm.test_simhash import reference_clusters, reference_simhash
from tests.llm.test_suffix_dedup import reference_suffix_dedup
from tests.llm.test_token_files import reference_token_ids


def read_column_by_key(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(sorted(zip(table[0].to_pylist(), table[column].to_pylist())))


def read_held_out_labels(data_dir: str, label_col: str) -> dict[int, int]:
    labels = read_column_by_key(data_dir, "labels", label_col)
    return {
        doc_id: label
        for doc_id, label in labels.items()
        if zlib.crc32(b"%d" % doc_id) % 3 == 1
    }


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return read_column_by_key(sample_dir, "documents", "text")


def test_sentence_piece_ids(spark, sample_dir, texts):
    processor = SentencePieceProcessor(
        model_file=queries.get_tokenizer_path(queries.SENTENCE_PIECE_MODEL)
    )
    expected = [
        (doc_id, len(ids), True, ids)
        for doc_id, ids in zip(texts, processor.encode(list(texts.values())))
    ]
    assert sorted(queries.sentence_piece_ids(spark, sample_dir).collect()) == expected


def test_benchmark_contamination(spark, sample_dir, texts):
    item_shingles = [
        shingle_set(item, 5)
        for item in read_column_by_key(sample_dir, "benchmark", "text").values()
    ]
    doc_shingles = {doc_id: shingle_set(text, 5) for doc_id, text in texts.items()}
    n_items = {
        doc_id: sum(len(item & shingles) / len(item) >= 0.8 for item in item_shingles)
        for doc_id, shingles in doc_shingles.items()
    }
    result = queries.benchmark_contamination(spark, sample_dir).select(
        "doc_id", "contaminated", "n_items"
    )
    assert any(n_items.values()) and to_multiset(result) == to_multiset(
        (doc_id, n > 0, n) for doc_id, n in n_items.items()
    )


def test_token_file_index(spark, sample_dir, texts):
    ids = [np.array([*reference_token_ids(text), 0], "<u4") for text in texts.values()]
    offsets = np.cumsum([0, *map(len, ids)]).tolist()
    expected = zip(texts, offsets, map(len, ids), map(zlib.crc32, ids))
    assert to_multiset(queries.token_file_index(spark, sample_dir)) == to_multiset(
        expected
    )


def test_pseudonymized_texts(spark, sample_dir, texts):
    rows = queries.pseudonymized_texts(spark, sample_dir).collect()
    assert (
        len(rows) == len(texts)
        and any(row.n_email for row in rows)
        and any(row.n_phone for row in rows)
    )
    assert all((row.text != texts[row.doc_id]) == (row.n_replaced > 0) for row in rows)
    assert not any("example.com" in row.text for row in rows)


def test_texts_without_boilerplate(spark, sample_dir):
    result = queries.texts_without_boilerplate(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.TEXTS_WITHOUT_BOILERPLATE)


def test_quality_verdicts(spark, sample_dir, texts):
    result = queries.quality_verdicts(spark, sample_dir)
    assert to_multiset(result.select("doc_id", *COUNT_COLUMNS)) == to_multiset(
        (doc_id, *reference_counts(text)) for doc_id, text in texts.items()
    )
    predicted = dict(result.where("NOT base_failed").select("doc_id", "kept").collect())
    is_correct = [
        predicted[doc_id] == label
        for doc_id, label in read_held_out_labels(sample_dir, "quality").items()
        if doc_id in predicted
    ]
    assert np.mean(is_correct) >= 0.95


def test_toxicity_scores(spark, sample_dir):
    scored = queries.toxicity_scores(spark, sample_dir)
    predicted = dict(scored.where("held_out").select("doc_id", "predicted").collect())
    confusion_matrix = to_multiset(
        (label, predicted[doc_id])
        for doc_id, label in read_held_out_labels(sample_dir, "toxic").items()
    )
    assert (
        confusion_matrix[1, 1] >= confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_repeated_passages(spark, sample_dir, texts):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(removed_spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, removed_spans, kept_bytes in reference_suffix_dedup(
            list(texts.items()), 100
        )
    ]
    assert to_multiset(queries.repeated_passages(spark, sample_dir)) == to_multiset(
        expected
    )


def test_near_duplicates(spark, sample_dir, texts):
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    min_doc_ids = {
        fingerprint: doc_id for doc_id, fingerprint in reversed(fingerprints.items())
    }
    component_ids = {
        fingerprint: min(map(min_doc_ids.get, cluster))
        for cluster in reference_clusters(min_doc_ids)
        for fingerprint in cluster
    }
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[fingerprint])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert to_multiset(queries.near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )
