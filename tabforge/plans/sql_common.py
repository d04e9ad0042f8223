"""SQL building blocks shared by the reference SQL of the jobs (DuckDB dialect).

The current-table reductions below state in SQL what ``latest_versions`` computes; the jobs'
reference SQL starts from them.
"""

# Per passenger, the labelled version with the greatest (updated_at, received_at, record_id).
CURRENT_MANIFEST_CTE = """cur AS (
  SELECT * FROM manifest
  QUALIFY row_number() OVER (PARTITION BY PassengerId
                             ORDER BY updated_at DESC, received_at DESC, record_id DESC) = 1)"""

# The same reduction over the scoring feed.
CURRENT_SCORING_CTE = """cur_s AS (
  SELECT * FROM manifest_score
  QUALIFY row_number() OVER (PARTITION BY PassengerId
                             ORDER BY updated_at DESC, received_at DESC, record_id DESC) = 1)"""
