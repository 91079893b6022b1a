"""Template expansion: incidents into one to three source signals.

Incidents come from a table of (incident id, label, start time) - for
example the distinct true incidents of an existing signal table, so the
output grows with the input.  Each incident keeps 3, 2 or 1 sources with
given coverage weights, each source gets a source-specific time offset and
a text rendered from a (label, source) template with context values; label
quotas give the class imbalance.  All choices are hashes of the incident
id and a seed, so the result is repeatable and needs no driver-side random
stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigfuse.functions.priority import truth_priority
from sigfuse.sources import signals as S

SOURCES = ["log", "alert", "ticket"]
# Probability of an incident keeping 3, 2 or 1 of its sources.
COVERAGE_WEIGHTS = (0.60, 0.25, 0.15)
# Relative number of incidents per label (class imbalance).
LABEL_SHARES = {"authentication_failure": 100, "network_issue": 70, "deployment_issue": 55,
                "database_failure": 35, "certificate_expiry": 20}
# Offset window per source in seconds relative to the incident start: logs first, tickets last.
SOURCE_OFFSETS = {"log": (-300, 0), "alert": (0, 300), "ticket": (600, 7200)}
# Text templates per (label, source); %s is replaced by a service name.
TEMPLATES = {
    ("authentication_failure", "log"): "auth error on %s: token validation failed for session",
    ("authentication_failure", "alert"): "ALERT login failure rate high on %s",
    ("authentication_failure", "ticket"): "Users cannot sign in to %s, access denied",
    ("network_issue", "log"): "%s upstream timeout, retry scheduled",
    ("network_issue", "alert"): "ALERT packet loss on %s link",
    ("network_issue", "ticket"): "%s is slow for customers, pages load with latency",
    ("deployment_issue", "log"): "%s rollout: readiness probe failed after release",
    ("deployment_issue", "alert"): "ALERT error ratio on %s after deploy",
    ("deployment_issue", "ticket"): "New release of %s broke the checkout flow",
    ("database_failure", "log"): "%s connection pool exhausted, queries failing",
    ("database_failure", "alert"): "CRITICAL %s primary unavailable, failover pending",
    ("database_failure", "ticket"): "Writes are not saved on %s",
    ("certificate_expiry", "log"): "%s TLS handshake failed: certificate expired",
    ("certificate_expiry", "alert"): "ALERT certificate for %s expires in 2 days",
    ("certificate_expiry", "ticket"): "Browser warns about an invalid certificate on %s",
}
SERVICES = ["auth-gateway", "billing-api", "search-edge", "profile-store", "notify-worker", "geo-router"]


def _unit_hash(*cols, seed: int):
    return (F.pmod(F.xxhash64(F.lit(seed), *cols), F.lit(1_000_000)) / F.lit(1_000_000.0))


def incidents_from_signals(signals: DataFrame) -> DataFrame:
    """Distinct true incidents of a signal table with their earliest event time."""
    sig = S.with_event_time(S.distinct_signals(signals)).filter(
        (F.col("incident_group_id") != -1) & F.col("event_time").isNotNull())
    return sig.groupBy("incident_group_id").agg(F.min_by("label", "id").alias("label"),
                                                F.min("event_time").alias("start"))


def expand_incidents(incidents: DataFrame, seed: int = 42, label_shares: dict[str, float] | None = None) -> DataFrame:
    """(incident_group_id, label, start) -> signal rows in the signal schema (without received_at).

    Every incident is expanded.  For incidents made up evenly,
    ``label_shares`` thins each label out to its share of the commonest one.
    """
    spark = incidents.sparkSession
    quota = F.lit(1.0)
    for lab, share in (label_shares or {}).items():
        quota = F.when(F.col("label") == lab, F.lit(share / max(label_shares.values()))).otherwise(quota)
    kept = incidents.filter(_unit_hash("incident_group_id", seed=seed + 1) < quota)
    u = _unit_hash("incident_group_id", seed=seed)
    n_src = F.when(u < COVERAGE_WEIGHTS[0], 3).when(u < COVERAGE_WEIGHTS[0] + COVERAGE_WEIGHTS[1], 2).otherwise(1)
    ranked_sources = F.transform(
        F.array_sort(F.transform(F.array(*[F.lit(s) for s in SOURCES]), lambda s: F.struct(
            F.xxhash64(F.lit(seed), F.col("incident_group_id"), s).alias("h"), s.alias("s")))),
        lambda x: x["s"])
    rows = kept.withColumn("src", F.explode(F.slice(ranked_sources, 1, n_src)))
    lo = F.lit(0); hi = F.lit(0)
    for s, (a, b) in SOURCE_OFFSETS.items():
        lo = F.when(F.col("src") == s, F.lit(a)).otherwise(lo)
        hi = F.when(F.col("src") == s, F.lit(b)).otherwise(hi)
    offset = (lo + F.floor(_unit_hash("incident_group_id", "src", seed=seed + 2) * (hi - lo))).cast("long")
    tmpl = F.lit(None).cast("string")
    for (lab, s), text in TEMPLATES.items():
        tmpl = F.when((F.col("label") == lab) & (F.col("src") == s), F.lit(text)).otherwise(tmpl)
    service = F.element_at(F.array(*[F.lit(x) for x in SERVICES]),
                           (F.pmod(F.xxhash64(F.lit(seed + 3), "incident_group_id"), F.lit(len(SERVICES))) + 1).cast("int"))
    ts = F.timestamp_seconds(F.unix_seconds("start") + offset)
    out = rows.select(
        (F.col("incident_group_id") * 3 + F.array_position(F.array(*[F.lit(s) for s in SOURCES]), F.col("src"))).alias("id"),
        "incident_group_id", F.col("src").alias("source_type"),
        F.replace(tmpl, F.lit("%s"), service).alias("text"), "label", ts.alias("event_time"))
    out = out.withColumn("priority", truth_priority("text", "source_type", "label"))
    return out.select("id", "incident_group_id", "source_type", "text", "label", "priority",
                      F.date_format("event_time", "yyyy-MM-dd HH:mm:ss").alias("timestamp"))


def generate_incident_signals(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    """Regenerate signals from the true incidents of the stored signal table."""
    return expand_incidents(incidents_from_signals(S.read_signals(spark, base_dir)), seed)
