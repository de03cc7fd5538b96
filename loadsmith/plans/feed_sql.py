"""Expected-result SQL (DuckDB dialect) for the feed jobs, over the warehouse tables registered as views
under their own names.  Tests run these next to the Spark jobs and compare the rows.

The replay of delta batches is written here as a recursive query that applies one batch per
step, independently of the closed form the Spark jobs use.
"""

RESOLVED = """
resolved AS (
    SELECT f.st_id, f.name, d.dept_name AS department_name, f.batch_id
    FROM student_feed f JOIN departments d ON f.department = d.dept_id
)"""

# state(b, marker, ...): the target after batch b, plus one marker row per step that carries
# the step forward even when the target is empty.
REPLAY_STATES = RESOLVED + """,
last_batch AS (SELECT max(batch_id) AS m FROM student_feed),
marked AS (
    SELECT batch_id, false AS marker, st_id, name, department_name FROM resolved
    UNION ALL
    SELECT b, true, NULL, NULL, NULL
    FROM (SELECT unnest(generate_series(0, (SELECT m FROM last_batch))) AS b)
),
state AS (
    SELECT 0::BIGINT AS b, marker, st_id, name, department_name FROM marked WHERE batch_id = 0
    UNION ALL
    SELECT s.b + 1, u.marker, u.st_id, u.name, u.department_name
    FROM state s, LATERAL (
        SELECT m.marker, m.st_id, m.name, m.department_name
        FROM marked m WHERE s.marker AND m.batch_id = s.b + 1
        UNION ALL
        SELECT false, s.st_id, s.name, s.department_name
        WHERE NOT s.marker AND NOT EXISTS (
            SELECT 1 FROM resolved r WHERE r.batch_id = s.b + 1 AND r.st_id = s.st_id)
    ) u
    WHERE s.b < (SELECT m FROM last_batch)
),
target AS (SELECT b, st_id, name, department_name FROM state WHERE NOT marker)"""

RESOLVED_STUDENTS = """
SELECT f.st_id, f.name, d.dept_name AS department_name
FROM student_feed f JOIN departments d ON f.department = d.dept_id
"""

STUDENTS_WITH_DEPARTMENT = """
SELECT f.st_id, f.name AS student_name, d.dept_name AS department_name, d.faculty
FROM student_feed f JOIN departments d ON f.department = d.dept_id
"""

BASE_WITHOUT_DELTA = """
SELECT t.st_id, t.name, t.department FROM student_feed t
WHERE t.batch_id = 0
  AND NOT EXISTS (SELECT 1 FROM student_feed d WHERE d.batch_id = 1 AND d.st_id = t.st_id)
"""

BASE_UPSERTED_WITH_DELTA = """
SELECT t.st_id, t.batch_id, t.name, t.department, t.updated_at FROM student_feed t
WHERE t.batch_id = 0
  AND NOT EXISTS (SELECT 1 FROM student_feed d WHERE d.batch_id = 1 AND d.st_id = t.st_id)
UNION ALL
SELECT st_id, batch_id, name, department, updated_at FROM student_feed WHERE batch_id = 1
"""

BASE_AND_DELTA_ROWS = """
SELECT st_id, name, department FROM student_feed WHERE batch_id = 0
UNION ALL
SELECT st_id, name, department FROM student_feed WHERE batch_id = 1
"""

FEED_ROW_COUNT = "SELECT count(*) AS n FROM student_feed"

BATCH_ZERO_ROWS = "SELECT st_id, name, department FROM student_feed WHERE batch_id = 0"

FEED_WITHOUT_LISTS = """
SELECT batch_id, file_name, received_at, st_id, updated_at, name, department, email, address
FROM student_feed
"""

FEED_WITH_FLAT_ADDRESS = """
SELECT batch_id, file_name, received_at, st_id, updated_at, name, department, email,
       enrolments, phones,
       address.street AS address_street, address.city AS address_city,
       address.postcode AS address_postcode
FROM student_feed
"""

FEED_BY_ENROLMENT = """
SELECT f.batch_id, f.file_name, f.received_at, f.st_id, f.updated_at, f.name, f.department,
       f.email, f.address, f.phones,
       CASE WHEN len(f.enrolments) > 0 THEN CAST(g.i - 1 AS INTEGER) END AS enrolments_pos,
       CASE WHEN len(f.enrolments) > 0 THEN f.enrolments[g.i] END AS enrolments
FROM student_feed f,
     LATERAL (SELECT unnest(generate_series(1, greatest(coalesce(len(f.enrolments), 0), 1))) AS i) g
"""

FEED_FLATTENED = """
SELECT f.batch_id, f.file_name, f.received_at, f.st_id, f.updated_at, f.name, f.department,
       f.email,
       f.address.street AS address_street, f.address.city AS address_city,
       f.address.postcode AS address_postcode,
       CASE WHEN len(f.enrolments) > 0 THEN CAST(g.i - 1 AS INTEGER) END AS enrolments_pos,
       CASE WHEN len(f.phones) > 0 THEN CAST(h.j - 1 AS INTEGER) END AS phones_pos,
       CASE WHEN len(f.phones) > 0 THEN f.phones[h.j] END AS phones,
       CASE WHEN len(f.enrolments) > 0 THEN f.enrolments[g.i].course END AS enrolments_course,
       CASE WHEN len(f.enrolments) > 0 THEN f.enrolments[g.i].term END AS enrolments_term,
       CASE WHEN len(f.enrolments) > 0 THEN f.enrolments[g.i].credits END AS enrolments_credits,
       CASE WHEN len(f.enrolments) > 0 THEN f.enrolments[g.i].grade END AS enrolments_grade
FROM student_feed f,
     LATERAL (SELECT unnest(generate_series(1, greatest(coalesce(len(f.enrolments), 0), 1))) AS i) g,
     LATERAL (SELECT unnest(generate_series(1, greatest(coalesce(len(f.phones), 0), 1))) AS j) h
"""

UNKNOWN_DEPARTMENTS = """
SELECT batch_id, department, count(*) AS "rows", count(DISTINCT st_id) AS students
FROM student_feed f
WHERE department IS NULL
   OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = f.department)
GROUP BY batch_id, department
"""

REPLAYED_TARGET = "WITH RECURSIVE " + REPLAY_STATES + """
SELECT st_id, name, department_name FROM target WHERE b = (SELECT m FROM last_batch)
"""

TARGET_WITHOUT_FAULTY_BATCH = """
WITH resolved AS (
    SELECT f.batch_id, f.st_id, f.name, d.dept_name AS department_name
    FROM student_feed f JOIN departments d ON d.dept_id = f.department
    WHERE f.batch_id <> 12
)
SELECT st_id, name, department_name FROM resolved r
WHERE NOT EXISTS (SELECT 1 FROM resolved n WHERE n.st_id = r.st_id AND n.batch_id > r.batch_id)
"""

LOST_UPDATES = "WITH RECURSIVE " + REPLAY_STATES + """,
unresolved AS (
    SELECT f.batch_id, f.st_id FROM student_feed f
    WHERE f.batch_id >= 1 AND f.st_id IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM departments d WHERE d.dept_id = f.department)
)
SELECT u.batch_id, u.st_id, count(*) AS "rows",
       bool_or(EXISTS (SELECT 1 FROM resolved r WHERE r.batch_id = u.batch_id AND r.st_id = u.st_id))
           AS resolved_in_batch
FROM unresolved u
WHERE EXISTS (SELECT 1 FROM target t WHERE t.b = u.batch_id - 1 AND t.st_id = u.st_id)
GROUP BY u.batch_id, u.st_id
"""

LOAD_CHANGE_SUMMARY = "WITH RECURSIVE " + REPLAY_STATES + """,
batches AS (SELECT unnest(generate_series(1, (SELECT m FROM last_batch))) AS batch_id),
before AS (SELECT b + 1 AS batch_id, st_id FROM target),
res_keys AS (SELECT DISTINCT batch_id, st_id FROM resolved WHERE st_id IS NOT NULL),
prior_keys AS (SELECT DISTINCT batch_id, st_id FROM before WHERE st_id IS NOT NULL)
SELECT x.batch_id,
       (SELECT count(*) FROM student_feed f WHERE f.batch_id = x.batch_id) AS delta_rows,
       (SELECT count(*) FROM resolved r WHERE r.batch_id = x.batch_id) AS resolved_rows,
       (SELECT count(*) FROM res_keys k WHERE k.batch_id = x.batch_id
          AND EXISTS (SELECT 1 FROM prior_keys p WHERE p.batch_id = x.batch_id AND p.st_id = k.st_id))
          AS updated_keys,
       (SELECT count(*) FROM res_keys k WHERE k.batch_id = x.batch_id
          AND NOT EXISTS (SELECT 1 FROM prior_keys p WHERE p.batch_id = x.batch_id AND p.st_id = k.st_id))
          AS inserted_keys,
       (SELECT count(*) FROM resolved r WHERE r.batch_id = x.batch_id AND r.st_id IS NULL)
          AS null_key_rows,
       (SELECT count(*) FROM before t WHERE t.batch_id = x.batch_id
          AND EXISTS (SELECT 1 FROM res_keys k WHERE k.batch_id = x.batch_id AND k.st_id = t.st_id))
          AS replaced_rows,
       (SELECT count(*) FROM before t WHERE t.batch_id = x.batch_id
          AND NOT EXISTS (SELECT 1 FROM res_keys k WHERE k.batch_id = x.batch_id AND k.st_id = t.st_id))
          AS kept_rows,
       (SELECT count(*) FROM target t WHERE t.b = x.batch_id) AS rows_after
FROM batches x
"""

FIRST_DELTA_DIFF = "WITH " + RESOLVED + """,
before AS (SELECT st_id, name, department_name FROM resolved WHERE batch_id = 0),
after AS (
    SELECT st_id, name, department_name FROM before b
    WHERE NOT EXISTS (SELECT 1 FROM resolved r WHERE r.batch_id = 1 AND r.st_id = b.st_id)
    UNION ALL
    SELECT st_id, name, department_name FROM resolved WHERE batch_id = 1
),
cb AS (SELECT st_id, name, department_name, count(*) AS n FROM before
       WHERE st_id IS NOT NULL GROUP BY st_id, name, department_name),
ca AS (SELECT st_id, name, department_name, count(*) AS n FROM after
       WHERE st_id IS NOT NULL GROUP BY st_id, name, department_name),
j AS (
    SELECT coalesce(cb.st_id, ca.st_id) AS st_id, coalesce(cb.n, 0) AS nb, coalesce(ca.n, 0) AS na
    FROM cb FULL JOIN ca
      ON cb.st_id = ca.st_id AND cb.name IS NOT DISTINCT FROM ca.name
     AND cb.department_name IS NOT DISTINCT FROM ca.department_name
),
k AS (SELECT st_id, sum(nb) AS rb, sum(na) AS ra, bool_or(nb <> na) AS differs FROM j GROUP BY st_id)
SELECT st_id,
       CASE WHEN rb = 0 THEN 'inserted' WHEN ra = 0 THEN 'deleted' ELSE 'changed' END AS status,
       CAST(rb AS BIGINT) AS rows_before, CAST(ra AS BIGINT) AS rows_after
FROM k WHERE rb = 0 OR ra = 0 OR differs
"""

DUPLICATE_FEED_RECORDS = """
SELECT st_id, batch_id, file_name, updated_at, count(*) AS copies
FROM student_feed
GROUP BY batch_id, file_name, received_at, st_id, updated_at, name, department, email, address,
         enrolments, phones
HAVING count(*) >= 2
"""

NEWEST_RECORD_TARGET = """
SELECT st_id, batch_id, name, department, email, updated_at FROM (
    SELECT *, row_number() OVER (
        PARTITION BY st_id
        ORDER BY updated_at DESC NULLS LAST, batch_id, file_name NULLS FIRST, name NULLS FIRST,
                 department NULLS FIRST, email NULLS FIRST) AS rn
    FROM student_feed WHERE st_id IS NOT NULL
) WHERE rn = 1
"""

FEED_VALIDATION = """
SELECT st_id, batch_id, file_name, reasons, len(reasons) = 0 AS is_valid FROM (
    SELECT f.st_id, f.batch_id, f.file_name,
           list_filter([
               CASE WHEN f.st_id IS NULL THEN 'null_id' END,
               CASE WHEN f.st_id IS NOT NULL AND NOT regexp_full_match(f.st_id, 'st[0-9]{10}')
                    THEN 'bad_id' END,
               CASE WHEN f.department IS NULL THEN 'null_department' END,
               CASE WHEN f.department IS NOT NULL AND NOT EXISTS (
                        SELECT 1 FROM departments d WHERE d.dept_id = f.department)
                    THEN 'unknown_department' END,
               CASE WHEN f.name IS NULL OR regexp_full_match(f.name, '\\s*') THEN 'null_name' END
           ], lambda x: x IS NOT NULL) AS reasons
    FROM student_feed f
)
"""

STUDENT_HISTORY = """
WITH r AS (
    SELECT st_id, updated_at, batch_id, name, department, email,
           lag(name) OVER w AS pn, lag(department) OVER w AS pd, lag(email) OVER w AS pe,
           row_number() OVER w AS rn
    FROM student_feed WHERE st_id IS NOT NULL
    WINDOW w AS (PARTITION BY st_id ORDER BY updated_at NULLS FIRST, batch_id NULLS FIRST,
                 name NULLS FIRST, department NULLS FIRST, email NULLS FIRST)
),
s AS (
    SELECT * FROM r
    WHERE rn = 1 OR pn IS DISTINCT FROM name OR pd IS DISTINCT FROM department
       OR pe IS DISTINCT FROM email
),
v AS (
    SELECT st_id, name, department, email, updated_at AS valid_from,
           row_number() OVER (PARTITION BY st_id ORDER BY updated_at NULLS FIRST,
                              batch_id NULLS FIRST, name NULLS FIRST, department NULLS FIRST,
                              email NULLS FIRST) AS version_no
    FROM s
)
SELECT st_id, CAST(version_no AS INTEGER) AS version_no, name, department, email, valid_from,
       lead(valid_from) OVER (PARTITION BY st_id ORDER BY version_no) AS valid_to,
       version_no = max(version_no) OVER (PARTITION BY st_id) AS is_current
FROM v
"""

FIRST_VERSION = "WITH " + RESOLVED + """
SELECT CAST(1 AS INTEGER) AS version, st_id, name, department_name FROM resolved WHERE batch_id = 0
"""

SECOND_PUBLISHED_BATCH = "SELECT st_id, batch_id, name, department FROM student_feed WHERE batch_id = 1"

BATCH_ONE_APPLIED = "WITH " + RESOLVED + """
SELECT st_id, name, department_name FROM resolved t
WHERE t.batch_id = 0
  AND NOT EXISTS (SELECT 1 FROM resolved r WHERE r.batch_id = 1 AND r.st_id = t.st_id)
UNION ALL
SELECT st_id, name, department_name FROM resolved WHERE batch_id = 1
"""

# Rows of the target after each batch, numbered as the versions a fresh replay publishes.
REPLAY_VERSION_ROWS = "WITH RECURSIVE " + REPLAY_STATES + """
SELECT CAST(b + 1 AS INTEGER) AS version, b AS batch_id, count(*) AS "rows"
FROM state WHERE NOT marker GROUP BY b
"""
