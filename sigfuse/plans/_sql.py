"""Shared building blocks of the reference SQL (DuckDB dialect).

The reference SQL statements restate each job's definition in plain SQL over the
same tables (registered as views under their table names): brute-force
pair predicates instead of bucketed joins, recursive reachability instead
of star contraction.  Tests compare the jobs with them.
"""

# A character that is not Unicode white space (RE2's \S alone is ASCII-only).
NON_BLANK = r"[^\s\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{0085}]"

# Distinct signals with their parsed UTC event time and whole epoch seconds.
SIGNALS_CTE = r"""
sig AS (
  SELECT DISTINCT ON (id) * FROM signals ORDER BY id
),
sig_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}|T\d{2}:\d{2}:\d{2}Z)')
         THEN try_strptime(replace(substr(timestamp, 1, 19), 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS event_time
  FROM sig
)"""

# Usable vectors of one variant as unit vectors (zero stays zero), named vec<suffix> and unit<suffix>.
def units_cte(variant: str = "base", suffix: str = "") -> str:
    return f"""
vec{suffix} AS (
  SELECT DISTINCT ON (id) id, embedding FROM signal_vectors
  WHERE variant = '{variant}' AND len(embedding) = 32 AND list_count(embedding) = 32
  ORDER BY id
),
unit{suffix} AS (
  SELECT id, list_transform(embedding, lambda x: CASE WHEN nrm > 0 THEN x::DOUBLE / nrm ELSE 0::DOUBLE END) AS u
  FROM (SELECT id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: x::DOUBLE * x::DOUBLE))) AS nrm
        FROM vec{suffix})
)"""


UNITS_CTE = units_cte()

# Correlatable signals and their links (brute force over the pair predicate).
POINTS_EDGES_CTE = SIGNALS_CTE + "," + UNITS_CTE + r""",
pts AS (
  SELECT s.*, epoch(s.event_time)::BIGINT AS t, unit.u FROM sig_t s JOIN unit USING (id)
  WHERE s.event_time IS NOT NULL
),
edges AS (
  SELECT a.id AS id_a, b.id AS id_b, list_dot_product(a.u, b.u) AS cosine, abs(a.t - b.t) AS gap_seconds
  FROM pts a JOIN pts b ON a.id < b.id AND abs(a.t - b.t) <= 3600
  WHERE list_dot_product(a.u, b.u) >= 0.8
)"""

# Cluster membership by recursive reachability; key = smallest reachable id.
CLUSTERS_CTE = POINTS_EDGES_CTE + r""",
links AS (
  SELECT id_a AS src, id_b AS dst FROM edges UNION SELECT id_b, id_a FROM edges
),
reach AS (
  WITH RECURSIVE r(node, root) AS (
    SELECT src, src FROM links
    UNION
    SELECT l.dst, r.root FROM r JOIN links l ON l.src = r.node
  )
  SELECT node AS id, min(root) AS cluster_key FROM r GROUP BY node
),
mem AS (
  SELECT p.*, reach.cluster_key FROM pts p JOIN reach USING (id)
)"""
