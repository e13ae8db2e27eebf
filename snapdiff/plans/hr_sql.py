"""Reference SQL for the HR jobs of :mod:`snapdiff.plans.hr`.

Each constant states, in plain SQL over the tables registered as views under
their own names, the rows a job must return. It compares values column by
column with ``IS NOT DISTINCT FROM`` instead of digests, so it checks the
fingerprint design independently. The run-dependent ``load_timestamp`` is left
out. The SQL runs on DuckDB.
"""

from __future__ import annotations

# The employee record and its payload (all columns after the key), in order.
STAFF_COLUMNS = [
    "emp_id", "first_name", "last_name", "dept", "role", "location", "salary", "bonus", "age",
    "years_exp", "manager_id", "team_size", "rating", "status", "email", "skills", "contact",
    "hired_on", "updated_at", "notes",
]
STAFF_PAYLOAD = STAFF_COLUMNS[1:]
ROSTER_PAYLOAD = ["assignment_role", "alloc_pct", "cost_center", "start_date", "end_date", "updated_at"]


def _same(cols, left="c", right="p"):
    return " AND ".join(f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in cols)


def _select(cols, alias="c"):
    return ", ".join(f"{alias}.{c}" for c in cols)


_STAFF_LABELLED = f"""
SELECT {_select(STAFF_COLUMNS)},
       CASE WHEN p.emp_id IS NULL THEN 'I'
            WHEN {_same(STAFF_PAYLOAD)} THEN 'NC' ELSE 'U' END AS cdc_flag
FROM staff_curr c LEFT JOIN staff_prev p ON c.emp_id = p.emp_id
"""

STAFF_SNAPSHOT_DIFF_SQL = _STAFF_LABELLED
STAFF_INSERTS_SQL = f"SELECT * FROM ({_STAFF_LABELLED}) WHERE cdc_flag = 'I'"
STAFF_UPDATES_SQL = f"SELECT * FROM ({_STAFF_LABELLED}) WHERE cdc_flag = 'U'"
STAFF_UNCHANGED_SQL = f"SELECT * FROM ({_STAFF_LABELLED}) WHERE cdc_flag = 'NC'"

STAFF_DIFF_WITH_DELETES_SQL = f"""
{_STAFF_LABELLED}
UNION ALL
SELECT {_select(STAFF_COLUMNS, 'p')}, 'D' AS cdc_flag
FROM staff_prev p
WHERE p.emp_id IS NULL OR NOT EXISTS (SELECT 1 FROM staff_curr c WHERE c.emp_id = p.emp_id)
"""

ROSTER_DIFF_SQL = f"""
SELECT c.dept_id, c.emp_id, {_select(ROSTER_PAYLOAD)},
       CASE WHEN p.dept_id IS NULL THEN 'I'
            WHEN {_same(ROSTER_PAYLOAD)} THEN 'NC' ELSE 'U' END AS cdc_flag
FROM roster_curr c LEFT JOIN roster_prev p ON c.dept_id = p.dept_id AND c.emp_id = p.emp_id
"""

STAFF_ROW_COUNTS_SQL = """
SELECT 'prev' AS side, count(*) AS row_count FROM staff_prev
UNION ALL
SELECT 'curr' AS side, count(*) AS row_count FROM staff_curr
"""

VERSION_PAIR_COUNTS_SQL = f"""
WITH c AS (SELECT *, row_number() OVER () AS row_no FROM versions_curr),
pairs AS (
  SELECT row_no, CASE WHEN p.emp_id IS NULL THEN 'I' WHEN {_same(STAFF_PAYLOAD)} THEN 'NC' ELSE 'U' END AS cdc_flag, count(*) AS pair_count
  FROM c LEFT JOIN versions_prev p ON c.emp_id = p.emp_id GROUP BY ALL
)
SELECT {_select(STAFF_COLUMNS)}, cdc_flag, pair_count FROM c JOIN pairs USING (row_no)
"""

STAFF_CHANGE_COUNTS_SQL = f"""
WITH labelled AS ({_STAFF_LABELLED}),
flags(cdc_flag, ord) AS (VALUES ('I', 0), ('U', 1), ('NC', 2), ('D', 3)),
counts AS (
  SELECT cdc_flag, count(*) AS n FROM labelled GROUP BY cdc_flag
  UNION ALL
  SELECT 'D', count(*) FROM staff_prev p
  WHERE p.emp_id IS NULL OR NOT EXISTS (SELECT 1 FROM staff_curr c WHERE c.emp_id = p.emp_id)
)
SELECT f.cdc_flag, coalesce(sum(n), 0)::BIGINT AS row_count
FROM flags f LEFT JOIN counts USING (cdc_flag)
GROUP BY f.cdc_flag, f.ord
"""

STAFF_CHANGE_SUMMARY_BY_DEPARTMENT_SQL = f"""
SELECT lower(regexp_replace(dept, '^\\s+|\\s+$', '', 'g')) AS dept_key,
       count(*) FILTER (WHERE cdc_flag = 'I') AS inserted,
       count(*) FILTER (WHERE cdc_flag = 'U') AS updated,
       count(*) FILTER (WHERE cdc_flag = 'NC') AS unchanged
FROM ({_STAFF_LABELLED}) GROUP BY 1
"""

ROSTER_CHANGE_SUMMARY_SQL = f"""
WITH labelled AS ({ROSTER_DIFF_SQL}),
removed AS (
  SELECT p.dept_id, count(*) AS removed FROM roster_prev p
  WHERE NOT EXISTS (SELECT 1 FROM roster_curr c WHERE c.dept_id = p.dept_id AND c.emp_id = p.emp_id)
  GROUP BY p.dept_id
),
counts AS (
  SELECT dept_id,
         count(*) FILTER (WHERE cdc_flag = 'I') AS inserted,
         count(*) FILTER (WHERE cdc_flag = 'U') AS updated,
         count(*) FILTER (WHERE cdc_flag = 'NC') AS unchanged
  FROM labelled GROUP BY dept_id
)
SELECT d.dept_id, d.dept_name,
       coalesce(c.inserted, 0)::BIGINT AS inserted, coalesce(c.updated, 0)::BIGINT AS updated,
       coalesce(c.unchanged, 0)::BIGINT AS unchanged, coalesce(r.removed, 0)::BIGINT AS removed
FROM departments d LEFT JOIN counts c ON c.dept_id = d.dept_id LEFT JOIN removed r ON r.dept_id = d.dept_id
"""

STAFF_CHANGED_KEYS_SQL = f"""
SELECT emp_id, max(cdc_flag) AS change
FROM ({_STAFF_LABELLED}) WHERE cdc_flag IN ('I', 'U') AND emp_id IS NOT NULL GROUP BY emp_id
"""

STAFF_KEY_AUDIT_SQL = f"""
SELECT 'staff_prev' AS table_name, emp_id, count(*) AS row_count,
       count(DISTINCT ({_select(STAFF_COLUMNS, 't')})) AS distinct_rows
FROM staff_prev t GROUP BY emp_id HAVING emp_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'staff_curr', emp_id, count(*),
       count(DISTINCT ({_select(STAFF_COLUMNS, 't')}))
FROM staff_curr t GROUP BY emp_id HAVING emp_id IS NULL OR count(*) > 1
"""

_CHANGED_PAIRS = f"""
SELECT c.emp_id, c.updated_at AS curr_updated_at, p.updated_at AS prev_updated_at,
       {", ".join(f"(c.{x} IS DISTINCT FROM p.{x}) AS ch_{x}" for x in STAFF_PAYLOAD)}
FROM staff_curr c JOIN staff_prev p ON c.emp_id = p.emp_id
WHERE NOT ({_same(STAFF_PAYLOAD)})
"""

STAFF_CHANGED_COLUMNS_SQL = f"""
SELECT emp_id,
       list_filter([{", ".join(f"CASE WHEN ch_{x} THEN '{x}' END" for x in STAFF_PAYLOAD)}],
                   lambda x: x IS NOT NULL) AS changed_columns,
       prev_updated_at, curr_updated_at
FROM ({_CHANGED_PAIRS})
"""

STAFF_COLUMN_CHANGE_FREQUENCY_SQL = " UNION ALL ".join(
    f"SELECT '{x}' AS column_name, count(*) FILTER (WHERE ch_{x})::BIGINT AS changed_rows FROM ({_CHANGED_PAIRS})"
    for x in STAFF_PAYLOAD
)

STAFF_NEXT_SNAPSHOT_SQL = f"""
SELECT * FROM staff_curr
UNION ALL
SELECT * FROM staff_prev p
WHERE p.emp_id IS NULL OR NOT EXISTS (SELECT 1 FROM staff_curr c WHERE c.emp_id = p.emp_id)
"""

_LATEST = """
SELECT DISTINCT t.* FROM {table} t
WHERE t.emp_id IS NULL
   OR t.updated_at IS NOT DISTINCT FROM (SELECT max(u.updated_at) FROM {table} u WHERE u.emp_id = t.emp_id)
"""

STAFF_LATEST_THEN_DIFF_SQL = f"""
WITH p AS ({_LATEST.format(table='staff_prev')}), c AS ({_LATEST.format(table='staff_curr')})
SELECT {_select(STAFF_COLUMNS)},
       CASE WHEN p.emp_id IS NULL THEN 'I'
            WHEN {_same(STAFF_PAYLOAD)} THEN 'NC' ELSE 'U' END AS cdc_flag
FROM c LEFT JOIN p ON c.emp_id = p.emp_id
"""

STAFF_DIMENSION_SQL = f"""
WITH p AS (SELECT * FROM ({_LATEST.format(table='staff_prev')}) WHERE emp_id IS NOT NULL),
     c AS (SELECT * FROM ({_LATEST.format(table='staff_curr')}) WHERE emp_id IS NOT NULL)
SELECT *, DATE '2026-09-01' AS valid_from, NULL::DATE AS valid_to, NULL::VARCHAR AS end_reason FROM (FROM p INTERSECT FROM c)
UNION ALL
SELECT *, DATE '2026-10-31', NULL, NULL FROM (FROM c EXCEPT FROM p)
UNION ALL
SELECT *, DATE '2026-09-01', DATE '2026-10-31', CASE WHEN emp_id IN (SELECT emp_id FROM c) THEN 'changed' ELSE 'left' END
FROM (FROM p EXCEPT FROM c)
"""

_LISTED = "dept_id, r.emp_id, assignment_role, alloc_pct, first_name, last_name, role, status"

ASSIGNMENT_LIST_CHANGES_SQL = f"""
WITH both_lists AS (
  SELECT {_LISTED}, 1 AS n FROM roster_curr r JOIN staff_curr s ON r.emp_id = s.emp_id
  UNION ALL
  SELECT {_LISTED}, -1 FROM roster_prev r JOIN staff_prev s ON r.emp_id = s.emp_id
)
SELECT {_LISTED.replace('r.', '')}, CASE WHEN sum(n) > 0 THEN 'add' ELSE 'remove' END AS action, abs(sum(n))::BIGINT AS copies
FROM both_lists GROUP BY ALL HAVING sum(n) <> 0
"""

FEED_BATCH_DIFF_SQL = f"""
WITH c AS (SELECT {", ".join(STAFF_COLUMNS)} FROM staff_batches
           WHERE batch_no = (SELECT max(batch_no) FROM staff_batches))
SELECT {_select(STAFF_COLUMNS)},
       CASE WHEN p.emp_id IS NULL THEN 'I'
            WHEN {_same(STAFF_PAYLOAD)} THEN 'NC' ELSE 'U' END AS cdc_flag
FROM c LEFT JOIN staff_prev p ON c.emp_id = p.emp_id
"""

FEED_HISTORY_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY emp_id, updated_at
                               ORDER BY batch_no DESC, ingested_at DESC) AS rn
  FROM staff_batches WHERE emp_id IS NOT NULL AND updated_at IS NOT NULL
)
SELECT {", ".join(STAFF_COLUMNS)}, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY emp_id ORDER BY updated_at) AS valid_to,
       lead(updated_at) OVER (PARTITION BY emp_id ORDER BY updated_at) IS NULL AS is_current
FROM ranked WHERE rn = 1
"""

# The state before each batch is the greatest candidate of the earlier
# batches, the previous export counting as batch 0.
FEED_REPLAY_LABELS_SQL = f"""
WITH cand AS (
  SELECT emp_id, 0::BIGINT AS b, updated_at AS t, NULL::TIMESTAMPTZ AS i, {", ".join(STAFF_PAYLOAD)}
  FROM staff_prev WHERE emp_id IS NOT NULL
  UNION ALL
  SELECT emp_id, batch_no, updated_at, ingested_at, {", ".join(STAFF_PAYLOAD)}
  FROM staff_batches WHERE emp_id IS NOT NULL
),
feed AS (SELECT row_number() OVER () AS rid, * FROM staff_batches),
best AS (
  SELECT f.rid, s.*, row_number() OVER (
           PARTITION BY f.rid ORDER BY s.t DESC NULLS LAST, s.b DESC, s.i DESC NULLS LAST) AS rn
  FROM feed f JOIN cand s ON s.emp_id = f.emp_id AND s.b < f.batch_no
)
SELECT f.batch_no, {_select(STAFF_COLUMNS, 'f')},
       CASE WHEN s.emp_id IS NULL THEN 'I'
            WHEN {_same(STAFF_PAYLOAD, 'f', 's')} THEN 'NC' ELSE 'U' END AS cdc_flag
FROM feed f LEFT JOIN (SELECT * FROM best WHERE rn = 1) s ON s.rid = f.rid
"""

FEED_REPLAY_VS_SNAPSHOT_SQL = f"""
WITH cand AS (
  SELECT emp_id, 0::BIGINT AS b, updated_at AS t, NULL::TIMESTAMPTZ AS i, {", ".join(STAFF_PAYLOAD)}
  FROM staff_prev WHERE emp_id IS NOT NULL
  UNION ALL
  SELECT emp_id, batch_no, updated_at, ingested_at, {", ".join(STAFF_PAYLOAD)}
  FROM staff_batches WHERE emp_id IS NOT NULL
),
state AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY emp_id
                                 ORDER BY t DESC NULLS LAST, b DESC, i DESC NULLS LAST) AS rn
    FROM cand) WHERE rn = 1
)
SELECT {_select(STAFF_COLUMNS)},
       CASE WHEN s.emp_id IS NULL THEN 'I'
            WHEN {_same(STAFF_PAYLOAD, 'c', 's')} THEN 'NC' ELSE 'U' END AS cdc_flag
FROM staff_curr c LEFT JOIN state s ON s.emp_id = c.emp_id
"""

DOCUMENT_FINGERPRINTS_SQL = """
SELECT doc_id, text, lang,
       sha256(CASE WHEN text IS NULL THEN 'N' ELSE length(text)::VARCHAR || ':' || text END
              || CASE WHEN lang IS NULL THEN 'N' ELSE length(lang)::VARCHAR || ':' || lang END) AS row_hash
FROM documents
"""

CUSTOMER_LEGACY_FINGERPRINTS_SQL = """
SELECT c_custkey, c_name, c_nationkey, c_mktsegment,
       sha256(coalesce(c_name, '__NULL__') || '|' || coalesce(c_nationkey::VARCHAR, '__NULL__')
              || '|' || coalesce(c_mktsegment, '__NULL__')) AS row_hash
FROM customer
"""

HEADCOUNT_BY_DAY_SQL = """
WITH states AS (
  SELECT emp_id, updated_at, 0 AS batch_no, salary, dept, status FROM staff_prev
  UNION ALL SELECT emp_id, updated_at, batch_no, salary, dept, status FROM staff_batches
),
keyed AS (SELECT *, lower(regexp_replace(dept, '^\\s+|\\s+$', '', 'g')) AS dept_key FROM states WHERE emp_id IS NOT NULL),
days AS (SELECT unnest(range(DATE '2026-09-01', DATE '2026-11-01', INTERVAL 1 DAY))::DATE AS day),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY day, emp_id ORDER BY updated_at DESC, batch_no DESC, salary DESC NULLS LAST,
                               dept_key DESC NULLS LAST, status DESC NULLS LAST) AS place
  FROM keyed JOIN days ON epoch_us(updated_at) < epoch_us((day + 1)::TIMESTAMP)
)
SELECT day, dept_key, status, count(*) AS headcount, sum(salary)::BIGINT AS payroll
FROM ranked WHERE place = 1 GROUP BY ALL
"""


def _profile(export, column):
    prev, curr = (f"(SELECT DISTINCT {column} AS v FROM {export}_{side} WHERE {column} IS NOT NULL)" for side in ("prev", "curr"))
    return f"""
SELECT '{export}' AS export_name, '{column}' AS column_name,
       (SELECT count(*) FROM {export}_prev WHERE {column} IS NULL) AS nulls_prev,
       (SELECT count(*) FROM {export}_curr WHERE {column} IS NULL) AS nulls_curr,
       (SELECT count(*) FROM {prev}) AS distinct_prev, (SELECT count(*) FROM {curr}) AS distinct_curr,
       (SELECT count(*) FROM ({curr} EXCEPT {prev})) AS new_values,
       (SELECT count(*) FROM ({prev} EXCEPT {curr})) AS gone_values
"""


DELIVERY_PROFILE_SQL = " UNION ALL ".join(
    [_profile("staff", c) for c in STAFF_COLUMNS] + [_profile("roster", c) for c in ("dept_id", "emp_id", *ROSTER_PAYLOAD)]
)
