"""The correlation jobs against their reference SQL on the small tables."""

import pytest

from signal_tables import assert_same, data_dir, duck
from sigfuse.operators.simjoin import similarity_edges as linked_pairs
from sigfuse.plans import correlation as C

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_edges_match_sql(spark, scale):
    base = data_dir(scale)
    columns = ["id_a", "id_b", "cosine", "gap_seconds"]
    assert_same(C.similarity_edges(spark, base), duck(base), C.SIMILARITY_EDGES_SQL, columns)
    # The same links when every hour is crowded and dealt over many blocks.
    split = linked_pairs(C.written_points(spark, base), block_rows=3)
    assert_same(split, duck(base), C.SIMILARITY_EDGES_SQL, columns)


@pytest.mark.parametrize("scale", SCALES)
def test_clusters_match_sql(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    assert_same(C.temporal_clusters(spark, base), con, C.TEMPORAL_CLUSTERS_SQL, ["id", "cluster_key", "cluster_id"])
    assert_same(C.cluster_counts(spark, base), con, C.CLUSTER_COUNTS_SQL, ["clusters", "clustered", "noise", "largest"])


@pytest.mark.parametrize("scale", SCALES)
def test_reports_match_sql(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    cols = ["cluster_key", "cluster_id", "type", "priority", "sources", "signal_count", "confidence", "incident_ids"]
    assert_same(C.fused_reports(spark, base), con, C.FUSED_REPORTS_SQL, cols)
    assert_same(C.report_kpis(spark, base), con, C.REPORT_KPIS_SQL,
                ["clusters", "singletons", "high_priority", "clustered"])


@pytest.mark.parametrize("scale", SCALES)
def test_correlate_and_sessions_match_sql(spark, scale):
    base = data_dir(scale)
    con = duck(base)
    assert_same(C.correlate_signals(spark, base), con, C.CORRELATE_SIGNALS_SQL,
                ["id", "related_ids", "max_similarity", "cluster_key"])
    assert_same(C.time_sessions(spark, base), con, C.TIME_SESSIONS_SQL,
                ["session_key", "session_start", "session_end", "signals"])
