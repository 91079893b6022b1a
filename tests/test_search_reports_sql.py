"""Search, classifier and report-display jobs against their reference SQL."""

import pytest

from signal_tables import assert_same, data_dir, duck
from sigfuse.plans import classifier as K
from sigfuse.plans import correlation as C
from sigfuse.plans import search as Q

SCALES = ["sf0.001", "odd"]

CASES = [
    (Q.threshold_matches, Q.THRESHOLD_MATCHES_SQL, ["query_id", "id", "similarity"]),
    (Q.similar_to_queries, Q.SIMILAR_TO_QUERIES_SQL, ["query_id", "rank", "id", "similarity"]),
    (Q.best_match_cluster, Q.BEST_MATCH_CLUSTER_SQL, ["query_id", "best_id", "similarity", "cluster_key"]),
    (K.classify_signals, K.CLASSIFY_SIGNALS_SQL, ["id", "label", "confidence"]),
    (K.class_probabilities, K.CLASS_PROBABILITIES_SQL, ["id", "probs"]),
    (C.escalate_members, C.ESCALATE_MEMBERS_SQL, ["id", "cluster_key", "source_type", "escalated", "priority"]),
    (C.three_source_check, C.THREE_SOURCE_CHECK_SQL, ["three_source", "three_source_high", "passed"]),
    (C.health_counts, C.HEALTH_COUNTS_SQL, ["status", "total_signals", "total_clusters"]),
    (C.report_preview, C.REPORT_PREVIEW_SQL, ["cluster_key", "type", "priority", "signal_count"]),
    (C.report_listing, C.REPORT_LISTING_SQL,
     ["cluster_key", "position", "type_display", "priority_display", "sources_display", "signal_count"]),
    (C.cluster_details, C.CLUSTER_DETAILS_SQL, ["cluster_key", "type", "priority", "confidence", "members"]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,cols", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql, cols):
    base = data_dir(scale)
    assert_same(job(spark, base), duck(base), sql, cols)
