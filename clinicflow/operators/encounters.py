"""Encounter length of stay per encounter class, and readmissions of inpatients.

Only period ends written with a time and an explicit offset (``Z`` or ``+hh:mm``)
are timed, so the result names real instants and does not depend on the session
time zone. An end before its start is kept: it is a data problem worth seeing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.bronze import ORDER

# Date, time and explicit offset, as written in FHIR instants.
ZONED_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:[0-9]{2})$"

MICROS_PER_HOUR = 3_600_000_000


def instant_micros(text: Column) -> Column:
    return F.when(text.rlike(ZONED_INSTANT), F.unix_micros(F.try_to_timestamp(text)))


def encounter_length_of_stay(encounter: DataFrame) -> DataFrame:
    """Per ``encounter_class``: encounters, encounters with both period ends timed,
    and the minimum, maximum and exact mean stay in hours (4 places, half-up)."""
    stay = instant_micros(F.col("end_datetime")) - instant_micros(F.col("start_datetime"))
    grouped = encounter.select("encounter_class", stay.alias("stay")).groupBy("encounter_class").agg(
        F.count(F.lit(1)).alias("encounter_count"),
        F.count("stay").alias("timed_count"),
        F.min("stay").alias("min_stay"),
        F.max("stay").alias("max_stay"),
        F.sum(F.col("stay").cast("decimal(38,0)")).alias("total_stay"),
    )
    hours = F.lit(MICROS_PER_HOUR).cast("decimal(20,0)")

    def in_hours(col: Column) -> Column:
        return F.round(col.cast("decimal(38,0)") / hours, 4).cast("double")

    mean = F.round(F.col("total_stay") / (F.col("timed_count").cast("decimal(20,0)") * hours), 4).cast("double")
    return grouped.select(
        "encounter_class",
        "encounter_count",
        "timed_count",
        in_hours(F.col("min_stay")).alias("min_hours"),
        in_hours(F.col("max_stay")).alias("max_hours"),
        F.when(F.col("timed_count") > 0, mean).alias("mean_hours"),
    )


READMISSION_HOURS = 720


def inpatient_readmissions(encounter: DataFrame) -> DataFrame:
    """Each completed inpatient stay with the patient's next inpatient admission from discharge
    up to 30 days (720 hours) later, both ends included; NULL if there is none.

    Of repeated encounters the copy loaded last counts. Time is cut into slots of 30 days, and
    each admission is also put into the slot before its own, so that a discharge finds all its
    candidates in its own slot. Windows then hold two slots of one patient, never a whole history.
    """
    last = (
        encounter.where(F.nullif("encounter_id", F.lit("")).isNotNull())
        .groupBy("encounter_id")
        .agg(F.max_by(F.struct("patient_id", "encounter_class", "start_datetime", "end_datetime"), ORDER).alias("e"))
        .select("encounter_id", "e.*")
    )
    stays = last.where(
        (F.upper("encounter_class") == F.lit("IMP")) & F.nullif("patient_id", F.lit("")).isNotNull()
    ).select(
        "encounter_id",
        "patient_id",
        instant_micros(F.col("start_datetime")).alias("start"),
        instant_micros(F.col("end_datetime")).alias("end"),
    )
    span = READMISSION_HOURS * MICROS_PER_HOUR

    def slot(at: Column) -> Column:
        return F.floor(at / F.lit(span)).cast("bigint")

    # One event for each discharge and two for each admission; at equal times, discharges come first.
    discharge = F.struct(slot(F.col("end")).alias("slot"), F.col("end").alias("at"), F.lit(0).alias("kind"))
    admission = [
        F.struct((slot(F.col("start")) - back).alias("slot"), F.col("start").alias("at"), F.lit(1).alias("kind"))
        for back in (0, 1)
    ]
    completed = F.col("end") >= F.col("start")
    events = stays.where(F.col("start").isNotNull()).select(
        "encounter_id",
        "patient_id",
        F.inline(F.when(completed, F.array(discharge, *admission)).otherwise(F.array(*admission))),
    )
    # Read backwards in time, the last admission seen is the next one.
    backwards = Window.partitionBy("patient_id", "slot").orderBy(F.desc("at"), F.desc("kind"), F.desc("encounter_id"))
    arrived = F.when(F.col("kind") == 1, F.struct("encounter_id", "at"))
    later = F.last(arrived, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    # A stay without length meets its own admission first, so each admission also carries the next.
    pair = F.when(F.col("kind") == 1, F.struct(arrived.alias("first"), F.col("later").alias("second")))
    seen = F.last(pair, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = events.withColumn("later", later).withColumn("seen", seen).where(F.col("kind") == 0)
    is_self = F.col("seen.first.encounter_id") == F.col("encounter_id")
    following = found.withColumn("next", F.when(is_self, F.col("seen.second")).otherwise(F.col("seen.first")))
    in_time = F.col("next.at") - F.col("at") <= F.lit(span)
    return following.select(
        "encounter_id",
        "patient_id",
        F.timestamp_micros("at").alias("discharged_at"),
        F.when(in_time, F.col("next.encounter_id")).alias("readmission_encounter_id"),
        F.when(in_time, F.timestamp_micros("next.at")).alias("readmitted_at"),
    )
