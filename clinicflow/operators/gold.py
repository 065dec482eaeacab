"""Gold analytics built from Silver tables.

Scale notes. Every table here is keyed by patient before it meets another table:
facts are first aggregated per patient (or per patient and display), so a patient
holding a large share of all rows becomes a handful of rows before any shuffle join,
and no join ever pairs individual rows of one patient. "All conditions" attribution
multiplies per-patient counts instead of emitting claim-condition pairs.

"Last loaded" follows the source order carried by Silver: file path, then line or
document index, then Bundle entry, greatest wins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.dates import age_group, month_bucket
from clinicflow.functions.money import as_money, full_mean, full_total, large_amount
from clinicflow.operators.bronze import ORDER
from clinicflow.sql import CONDITIONS_CTE, RESOURCES_CTE

PATIENT_COLUMNS = [
    "patient_id",
    "mrn",
    "first_name",
    "last_name",
    "gender",
    "birth_date",
    "deceased",
    "city",
    "state",
    "postal_code",
]

UNMAPPED_CONDITION = "unmapped condition"
NO_LINKED_CONDITION = "no linked condition"
UNKNOWN_DISPLAY = "unknown"
UNKNOWN_MEDICATION = "unknown medication"

# Lower-cased substrings that put a condition in the population health cohort.
COHORT_TERMS = ["diabetes", "hypertens"]


def _present(col: str):
    return F.nullif(F.col(col), F.lit("")).isNotNull()


def row_total(df: DataFrame) -> Column:
    """The number of rows, where a row of a summary (with ``row_count``) stands for several."""
    return F.sum("row_count") if "row_count" in df.columns else F.count(F.lit(1))


def summarised(silver: Mapping) -> dict[str, DataFrame]:
    """What the Gold tables need of the Silver tables, with equal facts of a patient in one row: counts,
    exact sums, and the greatest source order. Each summary can take its table's place in the Gold
    functions, and so can the summaries of several loads together."""
    greatest = F.max(ORDER).alias(ORDER)
    count = F.count(F.lit(1)).alias("row_count")
    patient = silver["silver_patient"].groupBy("patient_id").agg(F.max_by(F.struct(*PATIENT_COLUMNS[1:]), F.col(ORDER)).alias("latest"), greatest)
    month = month_bucket(F.col("start_datetime"))
    return {
        "silver_patient": patient.select("patient_id", "latest.*", ORDER),
        "silver_condition": silver["silver_condition"].groupBy("patient_id", "condition_display").agg(count, greatest),
        "silver_encounter": silver["silver_encounter"].groupBy("patient_id", month.alias("month")).agg(count, F.max("start_datetime").alias("start_datetime")).drop("month"),
        "silver_medication": silver["silver_medication"].groupBy("patient_id", "medication_display").agg(count),
        "silver_claim": _claims_per_patient(silver["silver_claim"]),
    }


def latest_patient_record(patient: DataFrame) -> DataFrame:
    """One row per non-empty ``patient_id``: the copy loaded last."""
    latest = (
        patient.where(_present("patient_id"))
        .groupBy("patient_id")
        .agg(F.max_by(F.struct(*PATIENT_COLUMNS[1:]), F.col(ORDER)).alias("latest"))
    )
    return latest.select("patient_id", *[F.col("latest")[c].alias(c) for c in PATIENT_COLUMNS[1:]])


def patient_linked_condition(condition: DataFrame) -> DataFrame:
    """Per non-empty ``patient_id`` of the condition table, the display of the condition
    loaded last (not the latest by clinical date), ``unmapped condition`` if empty."""
    last = (
        condition.where(_present("patient_id"))
        .groupBy("patient_id")
        .agg(F.max_by(F.col("condition_display"), F.col(ORDER)).alias("display"))
    )
    return last.select(
        "patient_id",
        F.coalesce(F.nullif(F.col("display"), F.lit("")), F.lit(UNMAPPED_CONDITION)).alias("condition_display"),
    )


def _patients_with_age(latest: DataFrame, as_of: dt.date) -> DataFrame:
    return latest.select("patient_id", "gender", age_group(F.col("birth_date"), as_of).alias("age_group"))


def gold_patient_summary(
    latest: DataFrame,
    condition: DataFrame,
    encounter: DataFrame,
    medication: DataFrame,
    claim: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Per latest patient: age group, gender, independent row counts of conditions,
    encounters and medications, and the sum of non-negative claim amounts.

    The four fact tables are narrowed to ``(patient_id, flags, amount)``, unioned and
    aggregated once per patient, then joined once to the patients."""
    zero = F.lit(0).cast("bigint")

    def facts(df: DataFrame, c: int, e: int, m: int, amount=None, large=None) -> DataFrame:
        rows = F.col("row_count") if "row_count" in df.columns else F.lit(1)
        return df.where(_present("patient_id")).select(
            "patient_id",
            (c * rows).cast("bigint").alias("c"),
            (e * rows).cast("bigint").alias("e"),
            (m * rows).cast("bigint").alias("m"),
            (as_money(F.lit(None).cast("double")) if amount is None else amount).alias("amount"),
            (F.lit(None).cast("double") if large is None else large).alias("large"),
        )

    if "claims" in claim.columns:
        amounts = facts(claim, 0, 0, 0, F.col("amount"), F.col("large"))
    else:
        valid = claim.where(F.col("amount") >= 0)
        amounts = facts(valid, 0, 0, 0, as_money(F.col("amount")), large_amount(F.col("amount")))
    per_patient = (
        facts(condition, 1, 0, 0)
        .unionByName(facts(encounter, 0, 1, 0))
        .unionByName(facts(medication, 0, 0, 1))
        .unionByName(amounts)
        .groupBy("patient_id")
        .agg(
            F.sum("c").alias("condition_count"),
            F.sum("e").alias("encounter_count"),
            F.sum("m").alias("medication_count"),
            F.sum("amount").alias("claim_total"),
            F.sum("large").alias("large_total"),
        )
    )
    return _patients_with_age(latest, as_of).join(per_patient, "patient_id", "left").select(
        "patient_id",
        "age_group",
        "gender",
        F.coalesce("condition_count", zero).alias("condition_count"),
        F.coalesce("encounter_count", zero).alias("encounter_count"),
        F.coalesce("medication_count", zero).alias("medication_count"),
        F.coalesce(full_total(F.col("claim_total"), F.col("large_total")), F.lit(0.0)).alias("valid_claim_amount"),
    )


def gold_patient_summary_by_currency(claim: DataFrame, latest: DataFrame) -> DataFrame:
    """Per latest patient and currency, the number and sum of claims with a non-negative
    amount. The currency is the claim's text as it is; NULL and empty are one group."""
    totals = (
        claim.where(_present("patient_id") & (F.col("amount") >= 0))
        .groupBy("patient_id", F.nullif(F.col("currency"), F.lit("")).alias("currency"))
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            F.sum(as_money(F.col("amount"))).alias("total"),
            F.sum(large_amount(F.col("amount"))).alias("large"),
        )
    )
    return totals.join(latest.select("patient_id"), "patient_id").select(
        "patient_id", "currency", "claim_count", full_total(F.col("total"), F.col("large")).alias("valid_claim_amount")
    )


def gold_condition_prevalence(condition: DataFrame, latest: DataFrame, as_of: dt.date) -> DataFrame:
    """Condition rows per display (``unknown`` if empty) and patient age group; rows of
    unknown patients fall in age group ``unknown``."""
    display = F.coalesce(F.nullif(F.col("condition_display"), F.lit("")), F.lit(UNKNOWN_DISPLAY))
    per_patient = condition.groupBy("patient_id", display.alias("condition_display")).agg(
        row_total(condition).alias("rows")
    )
    ages = _patients_with_age(latest, as_of).select("patient_id", "age_group")
    return (
        per_patient.join(ages, "patient_id", "left")
        .groupBy("condition_display", F.coalesce(F.col("age_group"), F.lit("unknown")).alias("age_group"))
        .agg(F.sum("rows").alias("patient_count"))
    )


def _distinct_patient_displays(condition: DataFrame, latest: DataFrame, as_of: dt.date) -> DataFrame:
    pairs = condition.where(_present("patient_id")).select("patient_id", "condition_display").distinct()
    ages = _patients_with_age(latest, as_of).select("patient_id", "age_group")
    return pairs.join(ages, "patient_id")


def gold_condition_prevalence_by_patients(condition: DataFrame, latest: DataFrame, as_of: dt.date) -> DataFrame:
    """Distinct known patients per display (kept exactly, NULL its own group) and age."""
    return (
        _distinct_patient_displays(condition, latest, as_of)
        .groupBy("condition_display", "age_group")
        .agg(F.count(F.lit(1)).alias("patient_count"))
    )


def condition_patient_sketches(condition: DataFrame, latest: DataFrame, as_of: dt.date, log2_size: int = 14) -> DataFrame:
    """A HyperLogLog sketch of the known patients per display (kept exactly, NULL its own group) and age
    group. Sketches of several loads can be stored and put together with ``unionByName``:
    a patient in more than one of them counts once. A patient whose birth date is corrected between
    loads counts in both age groups until the older sketches are made anew.

    Each row goes into its sketch as it is, so pass ``latest`` as a stored table: Spark can
    then split the join of a patient with very many rows."""
    ages = _patients_with_age(latest, as_of).select("patient_id", "age_group")
    known = condition.where(_present("patient_id")).select("patient_id", "condition_display").join(ages, "patient_id")
    return known.groupBy("condition_display", "age_group").agg(
        F.hll_sketch_agg("patient_id", F.lit(log2_size)).alias("patients")
    )


def approx_condition_prevalence_patients(sketches: DataFrame) -> DataFrame:
    """As ``gold_condition_prevalence_by_patients``, estimated from ``condition_patient_sketches`` of one
    or more loads. The standard error is below 1 % at the default size."""
    return sketches.groupBy("condition_display", "age_group").agg(
        F.hll_sketch_estimate(F.hll_union_agg("patients")).cast("double").alias("patient_count_estimate")
    )


def gold_encounter_utilization(encounter: DataFrame) -> DataFrame:
    """Encounter rows per month of their start text."""
    return encounter.groupBy(month_bucket(F.col("start_datetime")).alias("encounter_month")).agg(
        row_total(encounter).alias("encounter_count")
    )


def _cost_rows(grouped: DataFrame) -> DataFrame:
    total, large = F.col("total"), F.col("large")
    return grouped.select(
        "condition_display",
        "claim_count",
        full_total(total, large).alias("total_claim_amount"),
        full_mean(total, large, F.col("claim_count")).alias("average_claim_amount"),
    )


def _claims_per_patient(claim: DataFrame) -> DataFrame:
    if "claims" in claim.columns:  # summaries
        return claim.groupBy("patient_id").agg(*[F.sum(c).alias(c) for c in ("claims", "large", "amount")])
    return (
        claim.where(F.col("amount") >= 0)
        .groupBy("patient_id")
        .agg(
            F.count(F.lit(1)).alias("claims"),
            F.sum(large_amount(F.col("amount"))).alias("large"),
            F.sum(as_money(F.col("amount"))).alias("amount"),
        )
    )


def gold_claim_cost_summary(claim: DataFrame, linked: DataFrame) -> DataFrame:
    """Claims with a non-negative amount per the patient's last loaded condition, or
    ``no linked condition``; count, exact total and mean in cents."""
    per_patient = _claims_per_patient(claim)
    attributed = per_patient.join(linked, "patient_id", "left").select(
        F.coalesce(F.col("condition_display"), F.lit(NO_LINKED_CONDITION)).alias("condition_display"),
        "claims",
        "amount",
        "large",
    )
    grouped = attributed.groupBy("condition_display").agg(
        F.sum("claims").alias("claim_count"), F.sum("amount").alias("total"), F.sum("large").alias("large")
    )
    return _cost_rows(grouped)


def _condition_rows_per_patient(condition: DataFrame) -> DataFrame:
    display = F.coalesce(F.nullif(F.col("condition_display"), F.lit("")), F.lit(UNMAPPED_CONDITION))
    return (
        condition.where(_present("patient_id"))
        .groupBy("patient_id", display.alias("condition_display"))
        .agg(F.count(F.lit(1)).alias("condition_rows"))
    )


def gold_claim_cost_all_conditions(claim: DataFrame, condition: DataFrame) -> DataFrame:
    """Each claim counted once per condition row of its patient: a patient with ``n``
    claims and ``k`` rows of a display adds ``n * k`` pairs and ``k`` times its total."""
    per_patient = _claims_per_patient(claim)
    rows = _condition_rows_per_patient(condition)
    k = F.coalesce(F.col("condition_rows"), F.lit(1))
    attributed = per_patient.join(rows, "patient_id", "left").select(
        F.coalesce(F.col("condition_display"), F.lit(NO_LINKED_CONDITION)).alias("condition_display"),
        (F.col("claims") * k).alias("claims"),
        (F.col("amount").cast("decimal(28,12)") * k.cast("decimal(10,0)")).alias("amount"),
        (F.col("large") * k).alias("large"),
    )
    grouped = attributed.groupBy("condition_display").agg(
        F.sum("claims").alias("claim_count"), F.sum("amount").alias("total"), F.sum("large").alias("large")
    )
    return _cost_rows(grouped)


def _medication_rows_per_patient(medication: DataFrame) -> DataFrame:
    display = F.coalesce(F.nullif(F.col("medication_display"), F.lit("")), F.lit(UNKNOWN_MEDICATION))
    return medication.groupBy("patient_id", display.alias("medication_display")).agg(
        row_total(medication).alias("requests")
    )


def gold_medication_usage(medication: DataFrame, linked: DataFrame) -> DataFrame:
    """Requests per drug display and the patient's last loaded condition."""
    per_patient = _medication_rows_per_patient(medication)
    return (
        per_patient.join(linked, "patient_id", "left")
        .groupBy(
            "medication_display",
            F.coalesce(F.col("condition_display"), F.lit(NO_LINKED_CONDITION)).alias("condition_display"),
        )
        .agg(F.sum("requests").alias("request_count"))
    )


def gold_medication_usage_all_conditions(medication: DataFrame, condition: DataFrame) -> DataFrame:
    """Requests counted once per condition row of the patient, as count products;
    requests of patients without condition rows go to ``no linked condition``."""
    per_patient = _medication_rows_per_patient(medication)
    rows = _condition_rows_per_patient(condition)
    k = F.coalesce(F.col("condition_rows"), F.lit(1))
    return (
        per_patient.join(rows, "patient_id", "left")
        .groupBy(
            "medication_display",
            F.coalesce(F.col("condition_display"), F.lit(NO_LINKED_CONDITION)).alias("condition_display"),
        )
        .agg(F.sum(F.col("requests") * k).alias("request_count"))
    )


def _matches_cohort(name):
    test = None
    for term in COHORT_TERMS:
        hit = name.contains(term)
        test = hit if test is None else (test | hit)
    return test


def gold_population_health_cohort(
    latest: DataFrame, condition: DataFrame, as_of: dt.date, reasons: str = "all"
) -> DataFrame:
    """Latest patients with a condition display containing a cohort term (lower-cased,
    plain substring). ``reasons="all"``: the reason lists all the patient's distinct
    lower-cased displays (NULL as ``''``); ``"matching"``: only the matching ones.
    Sorted by code point and joined by ``, ``.

    Displays are made distinct per patient before they are collected, so a list holds
    at most the number of distinct diagnoses, not the patient's row count."""
    lowered = F.lower(F.coalesce(F.col("condition_display"), F.lit("")))
    distinct_names = (
        condition.where(_present("patient_id")).select("patient_id", lowered.alias("name")).distinct()
    )
    per_patient = distinct_names.groupBy("patient_id").agg(
        F.array_sort(F.collect_list("name")).alias("names"),
        F.max(_matches_cohort(F.col("name")).cast("int")).alias("qualifies"),
    )
    qualifying = per_patient.where(F.col("qualifies") == 1)
    chosen = F.col("names") if reasons == "all" else F.filter(F.col("names"), _matches_cohort)
    patients = _patients_with_age(latest, as_of)
    return patients.join(qualifying, "patient_id").select(
        "patient_id", "age_group", "gender", F.array_join(chosen, ", ").alias("cohort_reason")
    )


# Reference SQL: encounters per month of their start text.
GOLD_ENCOUNTER_UTILIZATION_SQL = RESOURCES_CTE + """
SELECT substr(coalesce(nullif(json_extract_string(r, '$.period.start'), ''), 'unknown'), 1, 7) AS encounter_month,
       count(*) AS encounter_count
FROM typed WHERE resource_type = 'Encounter' GROUP BY 1
"""

# Reference SQL: each patient's last loaded condition display.
PATIENT_LINKED_CONDITION_SQL = RESOURCES_CTE + CONDITIONS_CTE + """
SELECT patient_id,
       coalesce(nullif(arg_max({'d': condition_display}, (source_file, position, entry_index)).d, ''),
                'unmapped condition') AS condition_display
FROM conditions WHERE coalesce(patient_id, '') <> '' GROUP BY patient_id
"""

# Reference SQL: condition rows per display and age group of the latest patient record.
GOLD_CONDITION_PREVALENCE_SQL = RESOURCES_CTE + CONDITIONS_CTE + """
SELECT coalesce(nullif(c.condition_display, ''), 'unknown') AS condition_display,
       coalesce(a.age_group, 'unknown') AS age_group, count(*) AS patient_count
FROM conditions c LEFT JOIN ages a ON c.patient_id = a.patient_id
GROUP BY 1, 2
"""

# Reference SQL: distinct known patients per display and age group.
GOLD_CONDITION_PREVALENCE_BY_PATIENTS_SQL = RESOURCES_CTE + CONDITIONS_CTE + """
SELECT c.condition_display, a.age_group, count(DISTINCT c.patient_id) AS patient_count
FROM conditions c JOIN ages a ON c.patient_id = a.patient_id
GROUP BY 1, 2
"""


# Reference SQL: non-negative claim cost per patient's last loaded condition.
GOLD_CLAIM_COST_SUMMARY_SQL = RESOURCES_CTE + CONDITIONS_CTE + """,
claims AS (
  SELECT string_split(coalesce(
           CASE WHEN json_type(r, '$.patient.reference') = 'VARCHAR' THEN json_extract_string(r, '$.patient.reference') END,
           CASE WHEN json_type(r, '$.patient') = 'VARCHAR' THEN json_extract_string(r, '$.patient') END), '/')[-1]
           AS patient_id,
         CASE WHEN json_type(r, '$.total.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(r, '$.total.value') AS DOUBLE)
              WHEN json_type(r, '$.total.value') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(r, '$.total.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(json_extract_string(r, '$.total.value') AS DOUBLE) END AS amount
  FROM typed WHERE resource_type = 'Claim'
),
linked AS (
  SELECT patient_id,
         coalesce(nullif(arg_max({'d': condition_display}, (source_file, position, entry_index)).d, ''),
                  'unmapped condition') AS condition_display
  FROM conditions WHERE coalesce(patient_id, '') <> '' GROUP BY patient_id
),
grouped AS (
  SELECT coalesce(l.condition_display, 'no linked condition') AS condition_display, count(*) AS claim_count,
         round(sum(CAST(CAST(c.amount AS VARCHAR) AS DECIMAL(38, 12))), 2) AS total
  FROM claims c LEFT JOIN linked l ON c.patient_id = l.patient_id
  WHERE c.amount >= 0 GROUP BY 1
)
SELECT condition_display, claim_count, CAST(total AS DOUBLE) AS total_claim_amount,
       CAST((2 * CAST(total * 100 AS BIGINT) + claim_count) // (2 * claim_count) AS DOUBLE) / 100 AS average_claim_amount
FROM grouped
"""


# Reference SQL: medication requests per drug and the patient's last loaded condition.
GOLD_MEDICATION_USAGE_SQL = RESOURCES_CTE + CONDITIONS_CTE + """,
meds AS (
  SELECT string_split(coalesce(
           CASE WHEN json_type(r, '$.subject.reference') = 'VARCHAR' THEN json_extract_string(r, '$.subject.reference') END,
           CASE WHEN json_type(r, '$.subject') = 'VARCHAR' THEN json_extract_string(r, '$.subject') END), '/')[-1]
           AS patient_id,
         coalesce(nullif(CASE WHEN json_type(m, '$.coding[0]') IS NOT NULL THEN json_extract_string(m, '$.coding[0].display')
                              ELSE json_extract_string(m, '$.text') END, ''),
                  json_extract_string(r, '$.medicationCodeableConcept.text')) AS medication_display
  FROM (SELECT *, CASE WHEN json_type(r, '$.medicationCodeableConcept') = 'ARRAY'
                       THEN json_extract(r, '$.medicationCodeableConcept[0]')
                       ELSE json_extract(r, '$.medicationCodeableConcept') END AS m
        FROM typed WHERE resource_type = 'MedicationRequest')
),
linked AS (
  SELECT patient_id,
         coalesce(nullif(arg_max({'d': condition_display}, (source_file, position, entry_index)).d, ''),
                  'unmapped condition') AS condition_display
  FROM conditions WHERE coalesce(patient_id, '') <> '' GROUP BY patient_id
)
SELECT coalesce(nullif(m.medication_display, ''), 'unknown medication') AS medication_display,
       coalesce(l.condition_display, 'no linked condition') AS condition_display, count(*) AS request_count
FROM meds m LEFT JOIN linked l ON m.patient_id = l.patient_id
GROUP BY 1, 2
"""


# Reference SQL: per latest patient, independent row counts and the non-negative claim sum.
GOLD_PATIENT_SUMMARY_SQL = RESOURCES_CTE + CONDITIONS_CTE + """,
genders AS (
  SELECT json_extract_string(r, '$.id') AS patient_id,
         arg_max({'g': json_extract_string(r, '$.gender')}, (source_file, position, coalesce(entry_index, -1))).g AS gender
  FROM typed WHERE resource_type = 'Patient' AND coalesce(json_extract_string(r, '$.id'), '') <> ''
  GROUP BY 1
),
facts AS (
  SELECT resource_type,
         string_split(coalesce(
           CASE WHEN json_type(r, p || '.reference') = 'VARCHAR' THEN json_extract_string(r, p || '.reference') END,
           CASE WHEN json_type(r, p) = 'VARCHAR' THEN json_extract_string(r, p) END), '/')[-1] AS patient_id,
         CASE WHEN json_type(r, '$.total.value') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
                THEN CAST(json_extract(r, '$.total.value') AS DOUBLE)
              WHEN json_type(r, '$.total.value') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(r, '$.total.value'), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
                THEN CAST(json_extract_string(r, '$.total.value') AS DOUBLE) END AS amount
  FROM (SELECT *, CASE WHEN resource_type = 'Claim' THEN '$.patient' ELSE '$.subject' END AS p FROM typed
        WHERE resource_type IN ('Condition', 'Encounter', 'MedicationRequest', 'Claim'))
),
per_patient AS (
  SELECT patient_id,
         count(*) FILTER (WHERE resource_type = 'Condition') AS condition_count,
         count(*) FILTER (WHERE resource_type = 'Encounter') AS encounter_count,
         count(*) FILTER (WHERE resource_type = 'MedicationRequest') AS medication_count,
         round(sum(CAST(CAST(amount AS VARCHAR) AS DECIMAL(38, 12)))
               FILTER (WHERE resource_type = 'Claim' AND amount >= 0), 2) AS claim_total
  FROM facts GROUP BY patient_id
)
SELECT a.patient_id, a.age_group, g.gender,
       coalesce(p.condition_count, 0) AS condition_count, coalesce(p.encounter_count, 0) AS encounter_count,
       coalesce(p.medication_count, 0) AS medication_count,
       coalesce(CAST(p.claim_total AS DOUBLE), 0.0) AS valid_claim_amount
FROM ages a JOIN genders g ON a.patient_id = g.patient_id LEFT JOIN per_patient p ON a.patient_id = p.patient_id
"""


# Reference SQL: latest patients with a diabetes or hypertension condition, all reasons.
GOLD_POPULATION_HEALTH_COHORT_SQL = RESOURCES_CTE + CONDITIONS_CTE + """,
genders AS (
  SELECT json_extract_string(r, '$.id') AS patient_id,
         arg_max({'g': json_extract_string(r, '$.gender')}, (source_file, position, coalesce(entry_index, -1))).g AS gender
  FROM typed WHERE resource_type = 'Patient' AND coalesce(json_extract_string(r, '$.id'), '') <> ''
  GROUP BY 1
),
names AS (
  SELECT patient_id, string_agg(name, ', ' ORDER BY name) AS reason,
         bool_or(contains(name, 'diabetes') OR contains(name, 'hypertens')) AS qualifies
  FROM (SELECT DISTINCT patient_id, lower(coalesce(condition_display, '')) AS name
        FROM conditions WHERE coalesce(patient_id, '') <> '')
  GROUP BY patient_id
)
SELECT a.patient_id, a.age_group, g.gender, n.reason AS cohort_reason
FROM ages a JOIN genders g ON a.patient_id = g.patient_id JOIN names n ON a.patient_id = n.patient_id
WHERE n.qualifies
"""
