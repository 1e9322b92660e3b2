"""Word-stream jobs against DuckDB statements of their results."""

import os

import pytest

from eddy.plans import words, words_sql
from tests.oracle import assert_same

CASES = [
    (words.rolling_top_words, words_sql.ROLLING_TOP_WORDS_SQL),
    (words.slot_count, words_sql.SLOT_COUNT_SQL),
    (words.rolling_count, words_sql.ROLLING_COUNT_SQL),
    (words.rolling_count_expiry, words_sql.ROLLING_COUNT_EXPIRY_SQL),
    (words.window_span, words_sql.WINDOW_SPAN_SQL),
    (words.top_words, words_sql.TOP_N_SQL),
    (words.exclamation_chain, words_sql.EXCLAMATION_CHAIN_SQL),
    (words.normalize_words, words_sql.NORMALIZE_TEXT_SQL),
    (words.word_batches, words_sql.ASSIGN_BATCHES_SQL),
    (words.transactional_global_count, words_sql.TRANSACTIONAL_GLOBAL_COUNT_SQL),
    (words.keyed_count_with_prev, words_sql.KEYED_COUNT_WITH_PREV_SQL),
    (words.word_bucket_deltas, words_sql.BUCKET_DELTAS_SQL),
    (words.transactional_word_histogram, words_sql.TRANSACTIONAL_WORD_HISTOGRAM_SQL),
    (words.word_count_histogram, words_sql.COUNT_HISTOGRAM_SQL),
    (words.partition_stats, words_sql.STREAM_TAP_PARTITION_STATS_SQL),
    (words.late_word_events, words_sql.LATE_WORD_EVENTS_SQL),
    (words.union_text_streams, words_sql.UNION_STREAMS_SQL),
    (words.word_stream_ingest, words_sql.WORD_STREAM_INGEST_SQL),
    (words.word_stream_replay_audit, words_sql.WORD_STREAM_REPLAY_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_oracle(spark, data_root, folder, job, sql):
    path = os.path.join(data_root, folder)
    assert_same(job(spark, path), path, sql)
