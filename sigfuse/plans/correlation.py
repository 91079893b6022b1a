"""The batch correlation job and the queries that read its clustering.

Stages: correlatable signals (distinct, parsed event time, usable vector,
unit-normalised) -> time-gated similarity edges -> connected components
(density clustering with min_samples 2 is exactly the components of size
>= 2) -> dense cluster numbers -> fused reports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sigfuse import schemas
from sigfuse.functions.text import title_words
from sigfuse.operators.components import connected_components
from sigfuse.operators.fusion import (escalate_members as _escalate, majority_type, max_pair_cosine,
                                      ordered_sources, report_core)
from sigfuse.operators.numbering import dense_index
from sigfuse.operators.simjoin import similarity_edges as _edges
from sigfuse.plans._sql import CLUSTERS_CTE, POINTS_EDGES_CTE
from sigfuse.published import published
from sigfuse.session import new_work_dir, table_path, write_and_read
from sigfuse.sources.signals import distinct_signals, read_signals, with_event_time
from sigfuse.sources.vectors import read_vectors, unit_vectors

THRESHOLD = 0.8
WINDOW = 3600


def correlatable_signals(spark: SparkSession, base_dir: str, variant: str = "base") -> DataFrame:
    """Distinct signals with an event time and a usable vector, with its unit vector."""
    sig = with_event_time(distinct_signals(read_signals(spark, base_dir))).filter(F.col("t").isNotNull())
    vec = unit_vectors(read_vectors(spark, base_dir), variant).select("id", "unit")
    return sig.join(vec, "id")


@dataclass
class Clustering:
    points: DataFrame      # correlatable signals (+ t, event_time, unit)
    edges: DataFrame       # id_a, id_b, cosine, gap_seconds
    membership: DataFrame  # id, cluster_key for clustered signals only
    numbers: DataFrame | None = None  # cluster_key, cluster_id


def cluster_signals(points: DataFrame, threshold: float = THRESHOLD, window: int = WINDOW,
                    out_dir: str | None = None) -> Clustering:
    """Edges and component membership of ``points``, written as tables under ``out_dir``."""
    spark = points.sparkSession
    out_dir = out_dir or new_work_dir(spark, "clustering")
    points = write_and_read(points, f"{out_dir}/points")
    edges = write_and_read(_edges(points, threshold, window, dim=schemas.VECTOR_DIM), f"{out_dir}/edges")
    comp = connected_components(edges.select(F.col("id_b").alias("src"), F.col("id_a").alias("dst")))
    membership = write_and_read(comp.select("id", F.col("component").alias("cluster_key")),
                                f"{out_dir}/membership")
    return Clustering(points, edges, membership)


def run_clustering(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD,
                   window: int = WINDOW) -> Clustering:
    """The published clustering of the tables in ``base_dir``, made now if there is none for their present files."""
    def build(out_dir: str) -> None:
        # The published points omit the free text (the widest column); the jobs that show it join it back.
        c = cluster_signals(correlatable_signals(spark, base_dir).drop("text", "timestamp"), threshold, window, out_dir)
        number_clusters(c.membership).write.parquet(f"{out_dir}/numbers")

    folder = published(spark, "clustering", [table_path(base_dir, "signals"), table_path(base_dir, "signal_vectors")],
                       {"threshold": threshold, "window": window}, build)
    return Clustering(*[spark.read.parquet(f"{folder}/{t}") for t in ("points", "edges", "membership", "numbers")])


def number_clusters(membership: DataFrame) -> DataFrame:
    """(cluster_key, cluster_id): 0.. in ascending key order."""
    keys = membership.select("cluster_key").distinct()
    return dense_index(keys, ["cluster_key"], out_col="cluster_id")


def _numbered(c: Clustering) -> DataFrame:
    return number_clusters(c.membership) if c.numbers is None else c.numbers


def assignments(c: Clustering) -> DataFrame:
    """One row per correlatable signal: id, cluster_key (null = noise), cluster_id (-1 = noise)."""
    ids = _numbered(c)
    return (c.points.select("id").join(c.membership, "id", "left").join(ids, "cluster_key", "left")
            .select("id", "cluster_key", F.coalesce("cluster_id", F.lit(-1)).cast("long").alias("cluster_id")))


def members(c: Clustering) -> DataFrame:
    """Clustered signals with their cluster_key and signal columns."""
    return c.points.join(c.membership, "id")


def cluster_confidence(c: Clustering, m: DataFrame, sizes: DataFrame) -> DataFrame:
    """(cluster_key, confidence): best cosine over all member pairs.

    A two-member cluster's only pair is its one link, whose cosine the edge
    table already holds; only clusters of three or more go through the
    all-pairs kernel (their best pair may join two members more than a
    window apart).
    """
    pairs = sizes.filter(F.col("signal_count") == 2).select("cluster_key")
    linked = (c.edges.select(F.col("id_a").alias("id"), "cosine").join(c.membership, "id")
              .join(pairs, "cluster_key", "left_semi")
              .groupBy("cluster_key").agg(F.max("cosine").alias("confidence")))
    larger = m.join(sizes.filter(F.col("signal_count") > 2).select("cluster_key"), "cluster_key", "left_semi")
    return linked.unionByName(max_pair_cosine(larger, schemas.VECTOR_DIM))


def fuse_clusters(c: Clustering) -> DataFrame:
    """Fused report per cluster: majority type, priority with escalation, sources, size, members, confidence."""
    m = members(c).persist(StorageLevel.MEMORY_AND_DISK)
    core = report_core(m)
    rep = (core.join(majority_type(m), "cluster_key")
           .join(ordered_sources(m), "cluster_key", "left")
           .join(cluster_confidence(c, m, core.select("cluster_key", "signal_count")), "cluster_key"))
    return rep.select(
        "cluster_key", "type", "priority", F.coalesce("sources", F.array().cast("array<string>")).alias("sources"),
        F.col("signal_count").cast("long"), F.round("confidence", 4).alias("confidence"), "incident_ids")


def number_reports(reports: DataFrame, ids: DataFrame) -> DataFrame:
    """Reports with their cluster numbers, in the column order of the reports table."""
    return reports.join(ids, "cluster_key").select("cluster_key", "cluster_id", "type", "priority", "sources", "signal_count",
                                                   "confidence", "incident_ids")


def build_reports(c: Clustering) -> DataFrame:
    """The fused report of every cluster with its number."""
    return number_reports(fuse_clusters(c), _numbered(c))


# ---------------------------------------------------------------- queries

def written_points(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Correlatable signals (id, t, unit and the named columns) as a written table, for jobs that read them several times."""
    return write_and_read(correlatable_signals(spark, base_dir).select("id", "t", "unit", *columns), new_work_dir(spark, "points"))


def similarity_edges(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD, window: int = WINDOW) -> DataFrame:
    """Every linked pair (id_a < id_b) with its cosine and whole-second gap."""
    return _edges(written_points(spark, base_dir), threshold, window, dim=schemas.VECTOR_DIM)


def temporal_clusters(spark: SparkSession, base_dir: str, threshold: float = THRESHOLD,
                      window: int = WINDOW, out_dir: str | None = None) -> DataFrame:
    """Cluster membership of every correlatable signal, written as a table."""
    c = run_clustering(spark, base_dir, threshold, window)
    out_dir = out_dir or new_work_dir(spark, "clusters")
    return write_and_read(assignments(c), f"{out_dir}/membership")


def cluster_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """clusters, clustered, noise, largest."""
    c = run_clustering(spark, base_dir)
    sizes = c.membership.groupBy("cluster_key").agg(F.count("*").alias("n"))
    points = c.points.count()
    stats = sizes.agg(F.count("*").alias("clusters"), F.coalesce(F.sum("n"), F.lit(0)).alias("clustered"),
                      F.coalesce(F.max("n"), F.lit(0)).alias("largest"))
    return stats.select(
        F.col("clusters").cast("long"), F.col("clustered").cast("long"),
        (F.lit(points) - F.col("clustered")).cast("long").alias("noise"), F.col("largest").cast("long"))


def fused_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The batch correlation job: membership and reports tables, reports returned."""
    c = run_clustering(spark, base_dir)
    out_dir = out_dir or new_work_dir(spark, "reports")
    assignments(c).write.mode("overwrite").parquet(f"{out_dir}/membership")
    return write_and_read(build_reports(c), f"{out_dir}/reports")


def correlate_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per correlatable signal: related ids, best similarity, cluster (null when unrelated)."""
    c = run_clustering(spark, base_dir)
    both = c.edges.select(F.col("id_a").alias("id"), F.col("id_b").alias("other"), "cosine").unionByName(
        c.edges.select(F.col("id_b").alias("id"), F.col("id_a").alias("other"), "cosine"))
    rel = both.groupBy("id").agg(F.sort_array(F.collect_list("other")).alias("related_ids"),
                                 F.max("cosine").alias("max_similarity"))
    return (c.points.select("id").join(rel, "id", "left").join(c.membership, "id", "left")
            .select("id", F.coalesce("related_ids", F.array().cast("array<bigint>")).alias("related_ids"),
                    "max_similarity",
                    F.when(F.col("related_ids").isNotNull(), F.col("cluster_key")).alias("cluster_key")))


def cluster_details(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each cluster's report fields with its members in time order."""
    c = run_clustering(spark, base_dir)
    rep = build_reports(c)
    texts = distinct_signals(read_signals(spark, base_dir)).select("id", "text")
    m = members(c).join(texts, "id")
    lists = m.groupBy("cluster_key").agg(F.sort_array(F.collect_list(F.struct(
        "event_time", "id", "source_type", "text", "label", "priority"))).alias("ms"))
    lists = lists.select("cluster_key", F.transform("ms", lambda s: F.struct(
        s["id"].alias("id"), s["event_time"].alias("event_time"), s["source_type"].alias("source_type"),
        s["text"].alias("text"), s["label"].alias("label"), s["priority"].alias("priority"))).alias("members"))
    return rep.join(lists, "cluster_key").select("cluster_key", "type", "priority", "confidence", "members")


def cluster_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cluster: first and last event time, span, and the order in which sources reported.

    Sources are listed once each (raw, non-null) in the order of their first
    member by event time, then id; ``lead_source`` is the source of the
    earliest member (null when that member has none).
    """
    c = run_clustering(spark, base_dir)
    m = members(c)
    per_src = (m.filter(F.col("source_type").isNotNull()).groupBy("cluster_key", "source_type")
               .agg(F.min(F.struct("t", "id")).alias("first")))
    order = per_src.groupBy("cluster_key").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("first", "source_type"))),
                    lambda s: s["source_type"]).alias("source_order"))
    span = m.groupBy("cluster_key").agg(
        F.min("event_time").alias("first_event"), F.max("event_time").alias("last_event"),
        (F.max("t") - F.min("t")).cast("long").alias("span_seconds"), F.count("*").cast("long").alias("signal_count"),
        F.min_by("source_type", F.struct("t", "id")).alias("lead_source"))
    return (span.join(order, "cluster_key", "left")
            .select("cluster_key", "first_event", "last_event", "span_seconds", "signal_count", "lead_source",
                    F.coalesce("source_order", F.array().cast("array<string>")).alias("source_order")))


def source_pair_lag(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """For clusters holding two sources, how long after one source's first signal the other's arrives.

    One row per pair of raw sources (source_a < source_b alphabetically):
    clusters holding both, and the mean and approximate p50 / p90 of
    lag = first event time of source_b minus that of source_a in seconds
    (negative when source_b reports first).  Each cluster contributes one
    row per distinct source, so the pair join is bounded by the number of
    source values, not by cluster size.
    """
    c = run_clustering(spark, base_dir)
    firsts = (members(c).filter(F.col("source_type").isNotNull())
              .groupBy("cluster_key", "source_type").agg(F.min("t").alias("t")))
    a = firsts.select("cluster_key", F.col("source_type").alias("source_a"), F.col("t").alias("ta"))
    b = firsts.select("cluster_key", F.col("source_type").alias("source_b"), F.col("t").alias("tb"))
    lag = (a.join(b, "cluster_key").filter(F.col("source_a") < F.col("source_b"))
           .select("source_a", "source_b", (F.col("tb") - F.col("ta")).cast("double").alias("lag")))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (lag.groupBy("source_a", "source_b")
            .agg(F.count("*").cast("long").alias("clusters"), F.avg("lag").alias("mean_seconds"), q.alias("q"))
            .select("source_a", "source_b", "clusters", "mean_seconds",
                    F.col("q")[0].alias("p50_seconds"), F.col("q")[1].alias("p90_seconds")))


def _light_reports(c: Clustering) -> DataFrame:
    """Report fields that need no pairwise work: type, priority, sources, size."""
    m = members(c)
    return (report_core(m).join(majority_type(m), "cluster_key")
            .join(ordered_sources(m), "cluster_key", "left"))


def report_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline numbers of the report view: clusters, unclustered signals, high-priority clusters, clustered signals."""
    c = run_clustering(spark, base_dir)
    rep = report_core(members(c))
    stats = rep.agg(F.count("*").alias("clusters"),
                    F.coalesce(F.sum(F.when(F.col("priority") == "high", 1).otherwise(0)), F.lit(0)).alias("high_priority"),
                    F.coalesce(F.sum("signal_count"), F.lit(0)).alias("clustered"))
    points = c.points.count()
    return stats.select(
        F.col("clusters").cast("long"), (F.lit(points) - F.col("clustered")).cast("long").alias("singletons"),
        F.col("high_priority").cast("long"), F.col("clustered").cast("long"))


def report_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reports for display, positioned by priority, then size, then key."""
    c = run_clustering(spark, base_dir)
    rep = _light_reports(c)
    prank = (F.when(F.col("priority") == "high", 0).when(F.col("priority") == "medium", 1)
             .when(F.col("priority") == "low", 2).otherwise(3))
    rep = rep.withColumn("_prank", prank).withColumn("_neg_size", -F.col("signal_count"))
    pos = dense_index(rep, ["_prank", "_neg_size", "cluster_key"], out_col="_pos")
    return pos.select("cluster_key", (F.col("_pos") + 1).alias("position"),
                      title_words("type").alias("type_display"),
                      F.upper("priority").alias("priority_display"),
                      F.array_join(F.coalesce("sources", F.array().cast("array<string>")), ", ").alias("sources_display"),
                      F.col("signal_count").cast("long"))


def report_preview(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` reports by cluster key (a top-n preview)."""
    c = run_clustering(spark, base_dir)
    first = c.membership.select("cluster_key").distinct().orderBy("cluster_key").limit(n)
    m = members(c).join(first, "cluster_key", "left_semi")
    rep = report_core(m).join(majority_type(m), "cluster_key")
    return rep.select("cluster_key", "type", "priority", F.col("signal_count").cast("long"))


def escalate_members(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clustered signal with its cluster's escalation: high when the cluster spans two or more sources."""
    c = run_clustering(spark, base_dir)
    return _escalate(members(c)).select("id", "cluster_key", "source_type", "escalated", "priority")


def three_source_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether every cluster reported by ticket, log and alert alike is reported as high priority."""
    c = run_clustering(spark, base_dir)
    m = members(c)
    has3 = m.groupBy("cluster_key").agg(
        (F.max((F.col("source_type") == "ticket").cast("int")) * F.max((F.col("source_type") == "log").cast("int"))
         * F.max((F.col("source_type") == "alert").cast("int"))).alias("all3"))
    rep = report_core(m).join(has3, "cluster_key")
    out = rep.agg(F.coalesce(F.sum(F.coalesce("all3", F.lit(0))), F.lit(0)).alias("three_source"),
                  F.coalesce(F.sum(F.when((F.col("all3") == 1) & (F.col("priority") == "high"), 1).otherwise(0)),
                             F.lit(0)).alias("three_source_high"))
    return out.select(F.col("three_source").cast("long"), F.col("three_source_high").cast("long"),
                      (F.col("three_source") == F.col("three_source_high")).alias("passed"))


def health_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Service health: total signals and current clusters."""
    c = run_clustering(spark, base_dir)
    total = distinct_signals(read_signals(spark, base_dir)).count()
    clusters = c.membership.agg(F.countDistinct("cluster_key").alias("total_clusters"))
    return clusters.select(F.lit("ok").alias("status"), F.lit(total).cast("long").alias("total_signals"),
                           F.col("total_clusters").cast("long"))


def time_sessions(spark: SparkSession, base_dir: str, window: int = WINDOW) -> DataFrame:
    """Sessions of correlatable signals split at gaps over ``window`` seconds.

    No gap inside one ``window``-wide bucket can exceed the window, so a
    session boundary can only fall between consecutive non-empty buckets.
    The ordered pass therefore runs over the per-bucket summary, whose size
    is bounded by the time span (one row per bucket), not by the data.
    """
    pts = correlatable_signals(spark, base_dir)
    return sessions_of(pts, window).select("session_key", "session_start", "session_end", "signals")


def bucket_sessions(pts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per non-empty time bucket: its summary and the session (sid) it belongs to."""
    per_bucket = (pts.groupBy(F.floor(F.col("t") / F.lit(window)).cast("long").alias("bucket"))
                  .agg(F.min("t").alias("t0"), F.max("t").alias("t1"), F.count("*").alias("n"),
                       F.min("id").alias("min_id")))
    w = Window.orderBy("bucket")
    return (per_bucket.withColumn("gap", F.col("t0") - F.lag("t1").over(w))
            .withColumn("new", F.when(F.col("gap").isNull() | (F.col("gap") > window), 1).otherwise(0))
            .withColumn("sid", F.sum("new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .drop("gap", "new"))


def sessions_of(pts: DataFrame, window: int = WINDOW) -> DataFrame:
    """Time sessions of the points: runs of signals with no gap over ``window`` seconds."""
    return (bucket_sessions(pts, window).groupBy("sid")
            .agg(F.min("min_id").alias("session_key"), F.min("t0").alias("t0"),
                 F.max("t1").alias("t1"), F.sum("n").alias("signals"))
            .select("sid", "session_key", F.timestamp_seconds("t0").alias("session_start"),
                    F.timestamp_seconds("t1").alias("session_end"), F.col("signals").cast("long")))


# ---------------------------------------------------------------- reference SQL

SIMILARITY_EDGES_SQL = "WITH " + POINTS_EDGES_CTE + "\nSELECT * FROM edges"

TEMPORAL_CLUSTERS_SQL = "WITH " + CLUSTERS_CTE + r"""
SELECT p.id, r.cluster_key,
       CASE WHEN r.cluster_key IS NULL THEN -1
            ELSE dense_rank() OVER (ORDER BY r.cluster_key) - 1 END AS cluster_id
FROM pts p LEFT JOIN reach r USING (id)"""

CLUSTER_COUNTS_SQL = "WITH " + CLUSTERS_CTE + r"""
, sizes AS (SELECT cluster_key, count(*) AS n FROM mem GROUP BY cluster_key)
SELECT (SELECT count(*) FROM sizes) AS clusters, (SELECT coalesce(sum(n), 0) FROM sizes) AS clustered,
       (SELECT count(*) FROM pts) - (SELECT coalesce(sum(n), 0) FROM sizes) AS noise,
       (SELECT coalesce(max(n), 0) FROM sizes) AS largest"""

# Report fields; confidence from every member pair.
REPORTS_BODY_SQL = r"""
, lab AS (
  SELECT cluster_key, label, count(*) AS n, min(id) AS first_id FROM mem GROUP BY ALL
),
typ AS (
  SELECT cluster_key, label AS type FROM lab
  QUALIFY row_number() OVER (PARTITION BY cluster_key ORDER BY n DESC, first_id) = 1
),
src AS (
  SELECT cluster_key, list(source_type ORDER BY first_id) AS sources FROM (
    SELECT cluster_key, source_type, min(id) AS first_id FROM mem WHERE source_type IS NOT NULL GROUP BY ALL)
  GROUP BY cluster_key
),
core AS (
  SELECT cluster_key, count(DISTINCT coalesce(source_type, chr(0))) >= 2 AS escalated,
         arg_min_null(priority, id) AS first_priority, count(*) AS signal_count, list(id ORDER BY id) AS incident_ids
  FROM mem GROUP BY cluster_key
),
conf AS (
  SELECT a.cluster_key, max(list_dot_product(a.u, b.u)) AS confidence
  FROM mem a JOIN mem b ON a.cluster_key = b.cluster_key AND a.id < b.id GROUP BY a.cluster_key
),
reports AS (
  SELECT c.cluster_key, dense_rank() OVER (ORDER BY c.cluster_key) - 1 AS cluster_id, t.type,
         CASE WHEN c.escalated THEN 'high' ELSE c.first_priority END AS priority,
         coalesce(s.sources, []) AS sources, c.signal_count, round(f.confidence, 4) AS confidence, c.incident_ids
  FROM core c JOIN typ t USING (cluster_key) LEFT JOIN src s USING (cluster_key) JOIN conf f USING (cluster_key)
)"""

FUSED_REPORTS_SQL = "WITH " + CLUSTERS_CTE + REPORTS_BODY_SQL + "\nSELECT * FROM reports"

REPORT_KPIS_SQL = "WITH " + CLUSTERS_CTE + REPORTS_BODY_SQL + r"""
SELECT count(*) AS clusters, (SELECT count(*) FROM pts) - coalesce(sum(signal_count), 0) AS singletons,
       count(*) FILTER (WHERE priority = 'high') AS high_priority, coalesce(sum(signal_count), 0) AS clustered
FROM reports"""

CORRELATE_SIGNALS_SQL = "WITH " + CLUSTERS_CTE + r"""
, rel AS (
  SELECT id, list(other ORDER BY other) AS related_ids, max(cosine) AS max_similarity FROM (
    SELECT id_a AS id, id_b AS other, cosine FROM edges UNION ALL SELECT id_b, id_a, cosine FROM edges)
  GROUP BY id
)
SELECT p.id, coalesce(rel.related_ids, []) AS related_ids, rel.max_similarity,
       CASE WHEN rel.related_ids IS NOT NULL THEN r.cluster_key END AS cluster_key
FROM pts p LEFT JOIN rel USING (id) LEFT JOIN reach r USING (id)"""

TIME_SESSIONS_SQL = "WITH " + POINTS_EDGES_CTE + r"""
, ordered AS (
  SELECT id, t, CASE WHEN t - lag(t) OVER (ORDER BY t, id) > 3600 OR lag(t) OVER (ORDER BY t, id) IS NULL
                     THEN 1 ELSE 0 END AS new FROM pts
),
numbered AS (SELECT *, sum(new) OVER (ORDER BY t, id) AS sid FROM ordered)
SELECT min(id) AS session_key, to_timestamp(min(t))::TIMESTAMP AS session_start,
       to_timestamp(max(t))::TIMESTAMP AS session_end, count(*) AS signals
FROM numbered GROUP BY sid"""

ESCALATE_MEMBERS_SQL = "WITH " + CLUSTERS_CTE + REPORTS_BODY_SQL + r"""
SELECT m.id, m.cluster_key, m.source_type, c.escalated,
       CASE WHEN c.escalated THEN 'high' ELSE m.priority END AS priority
FROM mem m JOIN core c USING (cluster_key)"""

THREE_SOURCE_CHECK_SQL = "WITH " + CLUSTERS_CTE + REPORTS_BODY_SQL + r"""
, three AS (
  SELECT cluster_key FROM mem GROUP BY cluster_key
  HAVING count(DISTINCT source_type) FILTER (WHERE source_type IN ('ticket', 'log', 'alert')) = 3
)
SELECT count(*) AS three_source, count(*) FILTER (WHERE r.priority = 'high') AS three_source_high,
       count(*) = count(*) FILTER (WHERE r.priority = 'high') AS passed
FROM three JOIN reports r USING (cluster_key)"""

HEALTH_COUNTS_SQL = "WITH " + CLUSTERS_CTE + r"""
SELECT 'ok' AS status, (SELECT count(DISTINCT id) FROM signals) AS total_signals,
       (SELECT count(DISTINCT cluster_key) FROM mem) AS total_clusters"""

REPORT_PREVIEW_SQL = "WITH " + CLUSTERS_CTE + REPORTS_BODY_SQL + r"""
SELECT cluster_key, type, priority, signal_count FROM reports ORDER BY cluster_key LIMIT 5"""

REPORT_LISTING_SQL = "WITH " + CLUSTERS_CTE + REPORTS_BODY_SQL + r"""
SELECT cluster_key,
       row_number() OVER (ORDER BY CASE priority WHEN 'high' THEN 0 WHEN 'medium' THEN 1 WHEN 'low' THEN 2 ELSE 3 END,
                          signal_count DESC, cluster_key) AS position,
       array_to_string(list_transform(string_split(replace(type, '_', ' '), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS type_display,
       upper(priority) AS priority_display, array_to_string(sources, ', ') AS sources_display, signal_count
FROM reports"""

CLUSTER_DETAILS_SQL = "WITH " + CLUSTERS_CTE + REPORTS_BODY_SQL + r"""
, lists AS (
  SELECT cluster_key,
         list({'id': id, 'event_time': event_time, 'source_type': source_type, 'text': text,
               'label': label, 'priority': priority} ORDER BY event_time, id) AS members
  FROM mem GROUP BY cluster_key
)
SELECT r.cluster_key, r.type, r.priority, r.confidence, l.members FROM reports r JOIN lists l USING (cluster_key)"""

CLUSTER_TIMELINE_SQL = "WITH " + CLUSTERS_CTE + r"""
, first_src AS (
  SELECT cluster_key, source_type, min((t, id)) AS first FROM mem WHERE source_type IS NOT NULL GROUP BY ALL
),
src_order AS (SELECT cluster_key, list(source_type ORDER BY first) AS source_order FROM first_src GROUP BY cluster_key)
SELECT m.cluster_key, min(m.event_time) AS first_event, max(m.event_time) AS last_event, max(m.t) - min(m.t) AS span_seconds,
       count(*) AS signal_count, arg_min_null(m.source_type, (m.t, m.id)) AS lead_source,
       coalesce(any_value(o.source_order), []) AS source_order
FROM mem m LEFT JOIN src_order o USING (cluster_key) GROUP BY m.cluster_key"""
