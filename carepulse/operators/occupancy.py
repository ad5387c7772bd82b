"""Stays in time: how full the beds are day by day, and who comes back soon after leaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepulse.functions.parse import whole_number
from carepulse.functions.rounding import ratio_half_up

#: Days after a discharge within which another admission is a readmission.
SOON = 30
#: Stays that a task puts in order at a time; more stays are dealt to more tasks.
STAYS_PER_TASK = 250_000


def merged_stays(stays: DataFrame, keys: list[str]) -> DataFrame:
    """Overlapping or touching stays of the same keys joined into one; `until` is the day after the last one."""
    order = Window.partitionBy(*keys).orderBy("since", "until")
    so_far = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.coalesce((F.col("since") > so_far).cast("int"), F.lit(1))
    runs = stays.select(*keys, "since", "until").distinct().withColumn("opened", opened)
    runs = runs.withColumn("run", F.sum("opened").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "run").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("run")


def patients_by_month(stays: DataFrame, year: int, tasks: int) -> DataFrame:
    """(facility_id, year_month, patient_days, peak_patients) of the months of a year with a patient.

    The starts and ends of all stays are added up per facility and day. Between two such days the number of patients
    doesn't change, so no stay is ever spread over its days. A day without change at the start of each month carries the
    number over from the month before. Facilities are dealt to `tasks` tasks.
    """
    first, end = F.lit(f"{year}-01-01").cast("date"), F.lit(f"{year + 1}-01-01").cast("date")
    inside = stays.select("facility_id", F.greatest("since", first).alias("since"), F.least("until", end).alias("until"))
    change = F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("by")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("by"))))
    changes = inside.filter("since < until").select("facility_id", change.alias("x")).groupBy("facility_id", "x.day").agg(F.sum("x.by").alias("by"))
    months = F.explode(F.sequence(first, end, F.expr("interval 1 month"))).alias("day")
    starts = changes.select("facility_id").distinct().select("facility_id", months, F.lit(0).cast("long").alias("by"))
    days = changes.union(starts).repartition(tasks, "facility_id").groupBy("facility_id", "day").agg(F.sum("by").alias("by"))
    order = Window.partitionBy("facility_id").orderBy("day")
    days = days.withColumn("patients", F.sum("by").over(order)).withColumn("days", F.date_diff(F.lead("day").over(order), "day"))
    found = days.filter("patients > 0").groupBy("facility_id", (F.year("day") * 100 + F.month("day")).alias("year_month"))
    return found.agg(F.sum(F.col("patients") * F.col("days")).alias("patient_days"), F.max("patients").alias("peak_patients"))


def bed_occupancy(admissions: DataFrame, bronze_beds: DataFrame, year: int) -> DataFrame:
    """Patient days, most patients on one day and the share of beds in use per facility and month.

    `admissions` are typed admissions with their authorisation `N_AIH`. One authorisation occupies a bed from the day of
    admission to the day before discharge, at least one day, and once a day however often its record is repeated. Rows
    without facility or dates or with a discharge before admission are left out. Months with bed rows but no patient have 0.
    """
    dated = admissions.filter("facility_id is not null and discharged_on >= admitted_on")
    until = F.greatest("discharged_on", F.date_add("admitted_on", 1)).alias("until")
    stays = dated.select("facility_id", "N_AIH", F.col("admitted_on").alias("since"), until)
    tasks = 1 + stays.count() // STAYS_PER_TASK
    stays = merged_stays(stays.repartition(tasks, "facility_id", "N_AIH"), ["facility_id", "N_AIH"])
    patients = patients_by_month(stays, year, tasks)
    beds = bronze_beds.select(whole_number("CNES").alias("facility_id"), F.col("COMP").alias("year_month"), "LEITOS_EXISTENTES")
    beds = beds.filter("facility_id is not null").groupBy("facility_id", "year_month").agg(F.avg("LEITOS_EXISTENTES").alias("beds"))
    both = patients.join(beds, ["facility_id", "year_month"], "full").fillna(0, ["patient_days", "peak_patients"])
    length = F.dayofmonth(F.last_day(F.to_date(F.col("year_month").cast("string"), "yyyyMM")))
    occupied = F.when(F.col("beds") > 0, F.col("patient_days") / (F.col("beds") * length))
    return both.select("facility_id", "year_month", "patient_days", "peak_patients", "beds", occupied.alias("occupancy"))


def readmissions(admissions: DataFrame) -> DataFrame:
    """Per facility, the stays that the patient survived and those followed by another admission anywhere within 30 days.

    `admissions` are valid admissions with the raw columns N_AIH, NASC, SEXO, CEP and MORTE. A patient is known by birth
    date, sex and postcode; rows that lack one of these, the facility or a date are left out. An admission on the day of
    discharge is a transfer and doesn't count, nor does another record of the same authorisation.
    """
    who = ["NASC", "SEXO", "CEP"]
    known = " and ".join(f"{x} <> ''" for x in who)
    rows = admissions.filter(f"facility_id is not null and discharged_on >= admitted_on and {known}")
    stays = rows.groupBy("N_AIH", "facility_id", "admitted_on", "discharged_on", *who).agg(
        F.max(F.coalesce(F.col("MORTE") == "1", F.lit(False))).alias("fatal")
    )
    day = F.unix_date("admitted_on")
    starts = stays.select("N_AIH", *who, day.alias("day")).distinct()
    # Each admission and each discharge is one event of the patient; a discharge looks 1 to 30 days ahead. The least and
    # the greatest authorisation admitted there tell whether there is another one than its own.
    left = stays.filter("not fatal").select("N_AIH", *who, F.unix_date("discharged_on").alias("day"), "facility_id")
    events = starts.withColumns({"facility_id": F.lit(None).cast("int"), "admitted": F.col("N_AIH")})
    events = events.unionByName(left.withColumn("admitted", F.lit(None).cast("string")))
    ahead = Window.partitionBy(*who).orderBy("day").rangeBetween(1, SOON)
    other = (F.min("admitted").over(ahead) != F.col("N_AIH")) | (F.max("admitted").over(ahead) != F.col("N_AIH"))
    found = events.withColumn("again", F.coalesce(other, F.lit(False))).filter("facility_id is not null").groupBy("facility_id")
    found = found.agg(F.count("*").alias("stays"), F.count(F.when(F.col("again"), 1)).alias("readmitted"))
    return found.withColumn("readmission_rate", ratio_half_up(F.col("readmitted"), F.col("stays"), 3))
