"""Reference SQL (DuckDB dialect) stating what some queries return.

The statements read the landing tables registered as views under their names
(``fhir_ndjson_lines``, ``fhir_json_files``) and rebuild documents and resources
without Spark, so they share no code with the engine. Tests compare the engine's
queries with them.

DuckDB's ``json_valid`` also accepts duplicate object keys and ``NaN``, which the
engine rejects as invalid JSON; on input without those the two agree.
"""

from __future__ import annotations

from clinicflow.functions.json import WHITESPACE

_WS = "'" + WHITESPACE.replace("'", "''") + "'"

# Documents and unbundled resources, rebuilt in SQL.
RESOURCES_CTE = f"""
WITH nd AS (
  SELECT source_file, line_number AS position, line_text AS doc_text,
         json_valid(trim(line_text, {_WS})) AS is_valid, 'ndjson' AS kind
  FROM fhir_ndjson_lines
  WHERE lower(source_file) LIKE '%.ndjson' AND trim(line_text, {_WS}) <> ''
),
jf AS (
  SELECT source_file, file_text, json_valid(trim(file_text, {_WS})) AS whole_ok,
         string_split_regex(file_text, '\\r\\n|\\n|\\r') AS ls
  FROM fhir_json_files
  WHERE lower(source_file) LIKE '%.json' AND trim(file_text, {_WS}) <> ''
),
jm AS (
  SELECT *, json_valid(trim(list_filter(ls, lambda x: trim(x, {_WS}) <> '')[1], {_WS})) AS first_ok FROM jf
),
jl AS (
  SELECT source_file, unnest(ls) AS line, unnest(generate_series(1, len(ls))) AS idx
  FROM jm WHERE NOT whole_ok AND coalesce(first_ok, false)
),
jd AS (
  SELECT source_file, 1 AS position, file_text AS doc_text, whole_ok AS is_valid, 'json' AS kind
  FROM jm WHERE whole_ok OR NOT coalesce(first_ok, false)
  UNION ALL
  SELECT source_file, idx, line, json_valid(trim(line, {_WS})), 'json-line'
  FROM jl WHERE trim(line, {_WS}) <> ''
),
docs AS (SELECT * FROM nd UNION ALL SELECT * FROM jd),
parsed AS (
  SELECT *, CAST(trim(doc_text, {_WS}) AS JSON) AS j FROM docs WHERE is_valid
),
bundles AS (
  SELECT * FROM parsed
  WHERE json_type(j, '$.resourceType') = 'VARCHAR' AND json_extract_string(j, '$.resourceType') = 'Bundle'
    AND json_type(j, '$.entry') = 'ARRAY'
),
entries AS (
  SELECT source_file, position, kind, unnest(json_extract(j, '$.entry[*]')) AS e,
         unnest(generate_series(0, CAST(json_array_length(j, '$.entry') AS BIGINT) - 1)) AS entry_index
  FROM bundles
),
resources AS (
  SELECT source_file, position, CAST(entry_index AS INTEGER) AS entry_index, json_extract(e, '$.resource') AS r, kind
  FROM entries
  WHERE json_type(e, '$.resource') = 'OBJECT' AND CAST(json_extract(e, '$.resource') AS VARCHAR) <> '{{}}'
  UNION ALL
  SELECT source_file, position, NULL, j, kind FROM parsed
  WHERE NOT coalesce(json_type(j, '$.resourceType') = 'VARCHAR' AND json_extract_string(j, '$.resourceType') = 'Bundle'
                      AND json_type(j, '$.entry') = 'ARRAY', false)
),
typed AS (
  SELECT *, CASE WHEN json_type(r, '$.resourceType') = 'VARCHAR' THEN json_extract_string(r, '$.resourceType') END
              AS resource_type,
         json_extract_string(r, '$.id') AS resource_id
  FROM resources
),
rejects AS (
  SELECT source_file FROM docs WHERE NOT is_valid
  UNION ALL
  SELECT source_file FROM typed WHERE resource_type IS NULL
)
"""

# Condition rows with their patient, display and source order, rebuilt in SQL.
CONDITIONS_CTE = """,
conditions AS (
  SELECT string_split(coalesce(
           CASE WHEN json_type(r, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(r, '$.subject.reference') END,
           CASE WHEN json_type(r, '$.subject') = 'VARCHAR' THEN json_extract_string(r, '$.subject') END), '/')[-1]
           AS patient_id,
         CASE WHEN json_type(c, '$.coding[0]') IS NOT NULL THEN json_extract_string(c, '$.coding[0].display')
              ELSE json_extract_string(c, '$.text') END AS condition_display,
         source_file, position, coalesce(entry_index, -1) AS entry_index
  FROM (SELECT *, CASE WHEN json_type(r, '$.code') = 'ARRAY' THEN json_extract(r, '$.code[0]')
                       ELSE json_extract(r, '$.code') END AS c
        FROM typed WHERE resource_type = 'Condition')
),
patients AS (
  SELECT json_extract_string(r, '$.id') AS patient_id, json_extract_string(r, '$.birthDate') AS birth_date,
         source_file, position, coalesce(entry_index, -1) AS entry_index
  FROM typed WHERE resource_type = 'Patient'
),
latest AS (
  SELECT patient_id, arg_max({'b': birth_date}, (source_file, position, entry_index)).b AS birth_date
  FROM patients WHERE coalesce(patient_id, '') <> '' GROUP BY patient_id
),
ages AS (
  SELECT patient_id,
         CASE WHEN y IS NULL THEN 'unknown' WHEN 2026 - y < 18 THEN '0-17' WHEN 2026 - y < 35 THEN '18-34'
              WHEN 2026 - y < 50 THEN '35-49' WHEN 2026 - y < 65 THEN '50-64' ELSE '65+' END AS age_group
  FROM (SELECT patient_id,
               CASE WHEN regexp_full_match(substr(birth_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND substr(birth_date, 1, 4) <> '0000'
                    THEN year(try_cast(substr(birth_date, 1, 10) AS DATE)) END AS y
        FROM latest)
)
"""
