"""Expected-result SQL (DuckDB dialect) for the enrichment jobs, over the warehouse tables registered
as views under their own names."""

# Enrichment of the profiles selected by {profile_filter}, with the source of each field.
_ENRICHMENT = """
seg AS (SELECT DISTINCT marketing_primary_segment_code AS code,
                        marketing_primary_segment AS label FROM segment_hierarchy),
j AS (
    SELECT p.cust_id, p.cust_id_type,
           coalesce(e.duns, p.hq_duns) AS hq_duns,
           coalesce(a.gu_duns_number, regexp_extract(e.duns_lineage, '([0-9]+)', 1), p.gu_duns)
               AS gu_duns,
           p.rev_profile,
           coalesce(a.cus_seg, p.pre_seg_cd) AS segment_code,
           CASE WHEN e.duns IS NOT NULL THEN 'legal_entity'
                WHEN p.hq_duns IS NOT NULL THEN 'profile' ELSE 'none' END AS src_hq,
           CASE WHEN a.gu_duns_number IS NOT NULL THEN 'account'
                WHEN e.duns_lineage IS NOT NULL THEN 'legal_entity'
                WHEN p.gu_duns IS NOT NULL THEN 'profile' ELSE 'none' END AS src_gu,
           CASE WHEN a.cus_seg IS NOT NULL THEN 'account'
                WHEN p.pre_seg_cd IS NOT NULL THEN 'profile' ELSE 'none' END AS src_seg,
           p.hq_duns AS profile_hq_duns, p.gu_duns AS profile_gu_duns,
           p.pre_seg_cd AS profile_segment_code
    FROM (SELECT * FROM business_profile WHERE {profile_filter}) p
    LEFT JOIN legal_entities e ON p.cust_id = CAST(e.le_id AS VARCHAR)
    LEFT JOIN accounts a ON p.cust_id = a.naspl
),
enriched AS (
    SELECT j.*, s.label AS marketing_primary_segment
    FROM j LEFT JOIN seg s ON j.segment_code = s.code
)"""

_COLUMNS = ("cust_id, cust_id_type, hq_duns, gu_duns, rev_profile, segment_code, "
            "marketing_primary_segment")

ENRICHED_CUSTOMERS = ("WITH " + _ENRICHMENT.format(profile_filter="true")
                      + f"\nSELECT {_COLUMNS} FROM enriched\n")

ENRICHMENT_COVERAGE = "WITH " + _ENRICHMENT.format(profile_filter="true") + """
SELECT field, source, count(*) AS "rows" FROM (
    SELECT 'hq_duns' AS field, src_hq AS source FROM enriched
    UNION ALL SELECT 'gu_duns', src_gu FROM enriched
    UNION ALL SELECT 'segment_code', src_seg FROM enriched
) GROUP BY field, source
"""

# Profiles changed at or after this moment are the refresh; the rest make the first table.
REFRESH_CUTOFF = "TIMESTAMPTZ '2026-07-01 00:00:00+00'"

REFRESHED_ENRICHMENT = (
    "WITH old_rows AS (WITH " + _ENRICHMENT.format(
        profile_filter=f"updated_at IS NULL OR updated_at < {REFRESH_CUTOFF}")
    + f" SELECT {_COLUMNS} FROM enriched),\n"
    + "new_rows AS (WITH " + _ENRICHMENT.format(profile_filter=f"updated_at >= {REFRESH_CUTOFF}")
    + f" SELECT {_COLUMNS} FROM enriched)\n"
    + "SELECT * FROM old_rows o WHERE NOT EXISTS (SELECT 1 FROM new_rows n WHERE n.cust_id = o.cust_id)\n"
    + "UNION ALL SELECT * FROM new_rows\n")

LABEL_CONFLICTS = """
SELECT marketing_primary_segment_code AS code,
       CAST(count(DISTINCT marketing_primary_segment)
            + max(CASE WHEN marketing_primary_segment IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_labels,
       list_sort(list(DISTINCT marketing_primary_segment)
                 FILTER (WHERE marketing_primary_segment IS NOT NULL)) AS labels,
       count(*) AS "rows"
FROM segment_hierarchy
WHERE marketing_primary_segment_code IS NOT NULL
GROUP BY marketing_primary_segment_code
HAVING count(DISTINCT marketing_primary_segment)
       + max(CASE WHEN marketing_primary_segment IS NULL THEN 1 ELSE 0 END) >= 2
"""

PROFILE_WITH_ENTITY = """
SELECT p.cust_id, e.le_id, e.duns, e.duns_lineage, e.entity_country
FROM business_profile p LEFT JOIN legal_entities e ON p.cust_id = CAST(e.le_id AS VARCHAR)
"""

PROFILE_WITH_ACCOUNT = """
SELECT p.cust_id, a.naspl, a.gu_duns_number, a.cus_seg
FROM business_profile p LEFT JOIN accounts a ON p.cust_id = a.naspl
"""

PROFILE_WITH_SEGMENT_LABEL = """
SELECT p.cust_id, p.pre_seg_cd, s.marketing_primary_segment
FROM business_profile p
LEFT JOIN (SELECT DISTINCT marketing_primary_segment_code, marketing_primary_segment
           FROM segment_hierarchy) s
  ON p.pre_seg_cd = s.marketing_primary_segment_code
"""

ENTITY_ID_TEXT = "SELECT le_id, CAST(le_id AS VARCHAR) AS le_id_text FROM legal_entities"

ENTITY_LINEAGE_DIGITS = """
SELECT le_id, duns_lineage, regexp_extract(duns_lineage, '([0-9]+)', 1) AS lineage_digits
FROM legal_entities
"""

PROFILE_PRIORITY_DUNS = """
SELECT p.cust_id, coalesce(e.duns, p.hq_duns) AS hq_duns,
       coalesce(regexp_extract(e.duns_lineage, '([0-9]+)', 1), p.gu_duns) AS gu_duns
FROM business_profile p LEFT JOIN legal_entities e ON p.cust_id = CAST(e.le_id AS VARCHAR)
"""

PROFILE_DERIVED_COLUMNS = """
SELECT cust_id, hq_duns AS bp_hqduns, gu_duns AS bp_guduns, pre_seg_cd AS cle_segment,
       regexp_extract(cust_id, '([0-9]+)', 1) AS cust_id_digits
FROM business_profile
"""

DISTINCT_SEGMENT_PAIRS = """
SELECT DISTINCT marketing_primary_segment_code, marketing_primary_segment FROM segment_hierarchy
"""

# What the refresh changed per customer: rows before and after, bags compared by counting.
REFRESH_DIFF = (
    "WITH old_rows AS (WITH " + _ENRICHMENT.format(
        profile_filter=f"updated_at IS NULL OR updated_at < {REFRESH_CUTOFF}")
    + f" SELECT {_COLUMNS} FROM enriched),\n"
    + "new_rows AS (WITH " + _ENRICHMENT.format(profile_filter=f"updated_at >= {REFRESH_CUTOFF}")
    + f" SELECT {_COLUMNS} FROM enriched),\n"
    + "refreshed AS (SELECT * FROM old_rows o WHERE NOT EXISTS "
    + "(SELECT 1 FROM new_rows n WHERE n.cust_id = o.cust_id) UNION ALL SELECT * FROM new_rows),\n"
    + """before_bag AS (SELECT cust_id, count(*) AS n FROM old_rows GROUP BY cust_id),
after_bag AS (SELECT cust_id, count(*) AS n FROM refreshed GROUP BY cust_id),
removed AS (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM refreshed),
added AS (SELECT * FROM refreshed EXCEPT ALL SELECT * FROM old_rows),
moved AS (SELECT cust_id FROM removed UNION SELECT cust_id FROM added)
SELECT m.cust_id,
       CASE WHEN b.n IS NULL THEN 'inserted' WHEN a.n IS NULL THEN 'deleted' ELSE 'changed' END AS status,
       CAST(coalesce(b.n, 0) AS BIGINT) AS rows_before, CAST(coalesce(a.n, 0) AS BIGINT) AS rows_after
FROM moved m LEFT JOIN before_bag b ON b.cust_id = m.cust_id LEFT JOIN after_bag a ON a.cust_id = m.cust_id
""")

PRIORITY_CONFLICTS = "WITH " + _ENRICHMENT.format(profile_filter="true") + """,
stacked AS (
    SELECT cust_id, 'hq_duns' AS field, src_hq AS source, hq_duns AS value, profile_hq_duns AS profile_value FROM enriched
    UNION ALL SELECT cust_id, 'gu_duns', src_gu, gu_duns, profile_gu_duns FROM enriched
    UNION ALL SELECT cust_id, 'segment_code', src_seg, segment_code, profile_segment_code FROM enriched
)
SELECT field, source, count(*) AS "rows", count(DISTINCT cust_id) AS customers
FROM stacked
WHERE source <> 'profile' AND profile_value IS NOT NULL AND value IS NOT NULL AND value <> profile_value
GROUP BY field, source
"""
