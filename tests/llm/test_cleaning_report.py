"""The cleaning report adds up, and its last stage counts what the pipeline returns."""

import os
from collections import Counter, defaultdict

import pytest

import corpus_pipeline


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_counts_add_up(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    kept = Counter((r.source, r.lang) for r in corpus_pipeline.run(spark, small_dir).collect())
    groups = defaultdict(dict)
    for r in corpus_pipeline.cleaning_report(spark, small_dir).collect():
        groups[r.source, r.lang][r.stage] = r
    given, words = Counter((d.source, d.lang) for d in docs), Counter()
    for d in docs:
        words[d.source, d.lang] += len((d.text or "").split())
    assert set(groups) == set(given)
    for group, stages in groups.items():
        assert list(sorted(stages)) == list(range(1, len(corpus_pipeline.STAGES) + 1))
        left = given[group], words[group]
        for n in sorted(stages):
            r = stages[n]
            assert (r.documents_given, r.words_given) == (given[group], words[group])
            assert (r.documents_left + r.documents_removed, r.words_left + r.words_removed) == left
            assert r.stage_name == corpus_pipeline.STAGES[n - 1][0]
            left = r.documents_left, r.words_left
        assert left[0] == kept[group]
