"""Tables for analysts: patients and treatments with what belongs to them, an extract without personal data, claims to audit."""

from __future__ import annotations

import datetime as dt
import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.functions.expressions import completed_years, date_lit, norm_gender, norm_state
from carenet.operators.medians import group_medians
from carenet.plans.paths import treatments
from carenet.session import scratch_path
from carenet.sources.io import read_table, write_table
from carenet.sources.tables import Tables, as_tables

SECRET = "spark.carenet.pseudonymSecret"


def _units(t: Tables) -> DataFrame:
    """Distinct prescriptions with their total quantity."""
    per = t.lines().groupBy("prescriptionID").agg(F.sum("quantity").alias("units"))
    return t.prescriptions().join(per, "prescriptionID", "left")


def _known_gender() -> Column:
    gender = norm_gender("gender")
    return F.when(gender.isin("male", "female"), gender)


def _zero(*columns: str) -> list[Column]:
    return [F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in columns]


def patient_summary(spark: SparkSession, tables: "str | Tables", as_of: str | None = None) -> DataFrame:
    """One row per patient: age on ``as_of`` (None: today in UTC) and totals of treatments, claims and prescriptions.

    Every total is reduced to one row per patient before it is joined, so
    none is multiplied by another.
    """
    t = as_tables(spark, tables)
    day = date_lit(as_of or dt.datetime.now(dt.timezone.utc).date())
    tr = treatments(t)
    known = t.disease.select("diseaseID", F.col("diseaseID").alias("known"))
    treated = (tr.join(known, "diseaseID", "left").groupBy("patientID", "known").agg(F.count(F.lit(1)).alias("n"), F.max("date").alias("last"))
                 .groupBy("patientID").agg(F.sum("n").alias("treatments"), F.count("known").alias("diseases"), F.max("last").alias("last_treated")))
    claims = (tr.where(F.col("claimID").isNotNull()).select("claimID", "patientID").distinct().join(t.claims(), "claimID")
                .groupBy("patientID").agg(F.count(F.lit(1)).alias("claims"), F.sum("balance").alias("claimed")))
    scripts = (_units(t).join(tr.select("treatmentID", "patientID"), "treatmentID")
               .groupBy("patientID").agg(F.count(F.lit(1)).alias("prescriptions"), F.sum("units").alias("units")))
    out = t.patients().select("patientID", completed_years("dob", day).alias("age"))
    for totals in (treated, claims, scripts):
        out = out.join(totals, "patientID", "left")
    return out.select("patientID", "age", *_zero("treatments", "diseases"), "last_treated", *_zero("claims"),
                      F.coalesce("claimed", F.lit(0)).cast("decimal(28,2)").alias("claimed"), *_zero("prescriptions", "units"))


def treatment_facts(spark: SparkSession, tables: "str | Tables", path: str | None = None) -> DataFrame:
    """One wide row per treatment with its patient, disease, insurer, claim and prescriptions, written as a table to ``path``.

    Each run adds a version, which becomes current once it is complete.
    """
    t = as_tables(spark, tables)
    states = t.address.select("addressID", norm_state("state").alias("state"))
    patients = (t.patients().join(states, "addressID", "left")
                .select("patientID", _known_gender().alias("gender"), "dob", "state"))
    insurers = t.plans().join(t.insurancecompany.select("companyID", F.col("companyName").alias("insurer")), "companyID").select("uin", "companyID", "insurer")
    claims = t.claims().join(insurers, "uin", "left").select(F.col("claimID").alias("filed"), "uin", "balance", "companyID", "insurer")
    scripts = _units(t).groupBy("treatmentID").agg(F.count(F.lit(1)).alias("prescriptions"), F.sum("units").alias("units"))
    # Treatments without a claim match none; their own id spreads them over all tasks.
    claim = F.coalesce("claimID", "treatmentID") == F.col("filed")
    facts = (treatments(t).join(patients, "patientID", "left").join(t.disease.select("diseaseID", F.col("diseaseName").alias("disease")), "diseaseID", "left")
             .join(claims, claim & F.col("claimID").isNotNull(), "left").join(scripts, "treatmentID", "left"))
    path = path or scratch_path(spark, "treatment-facts")
    write_table(facts.select("treatmentID", "date", "patientID", "gender", completed_years("dob", "date").alias("age"), "state", "disease",
                             "claimID", "uin", "balance", "companyID", "insurer", *_zero("prescriptions", "units")), path)
    return read_table(spark, path)


def _pseudonym(spark: SparkSession, column: Column) -> Column:
    """HMAC-SHA-256 of ``column`` under the session's secret.

    The keys are read as a value while the query runs, so they aren't part of
    its plan.  Without a secret in the settings a random one serves this call
    only, and codes can't be compared with those of other runs.
    """
    secret = (spark.conf.get(SECRET, None) or secrets.token_hex(32)).encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(64, b"\0")
    padded = [bytearray(b ^ pad for b in block) for pad in (0x36, 0x5C)]
    keys = spark.createDataFrame([tuple(padded)], "inner_key binary, outer_key binary").select(F.struct("*").alias("keys")).scalar()
    inner = F.unhex(F.sha2(F.concat(keys["inner_key"], F.encode(column.cast("string"), "UTF-8")), 256))
    return F.sha2(F.concat(keys["outer_key"], inner), 256)


def deidentified_treatments(spark: SparkSession, tables: "str | Tables", k: int = 10) -> DataFrame:
    """All treatments without personal data, for research.

    Patients get a code that only the holder of the session's secret
    (``spark.carenet.pseudonymSecret``) can compute.  Patients whose state,
    gender and decade of birth fewer than ``k`` treated patients share are
    left out with all their treatments.
    """
    t = as_tables(spark, tables)
    tr = treatments(t)
    traits = ["state", "gender", "birth_decade"]
    states = t.address.select("addressID", norm_state("state").alias("state"))
    treated = (t.patients().join(tr.select("patientID"), "patientID", "left_semi").join(states, "addressID", "left")
               .select("patientID", "state", _known_gender().alias("gender"), (F.floor(F.year("dob") / 10) * 10).cast("int").alias("birth_decade")))
    common = treated.groupBy(*traits).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= k).select(F.struct(*traits).alias("traits"))
    shown = treated.join(common, F.struct(*[treated[c] for c in traits]).eqNullSafe(F.col("traits")), "left_semi")
    shown = shown.select("patientID", _pseudonym(spark, F.col("patientID")).alias("patient"), *traits)
    return (tr.join(shown, "patientID").join(t.disease.select("diseaseID", F.col("diseaseName").alias("disease")), "diseaseID", "left")
              .select("patient", *traits, F.year("date").alias("year"), "disease", F.col("claimID").isNotNull().alias("claimed")))


def claims_to_audit(spark: SparkSession, tables: "str | Tables", times: int = 20) -> DataFrame:
    """Treatments whose claim is more than ``times`` the median claim for the disease."""
    t = as_tables(spark, tables)
    claimed = (treatments(t).where(F.col("claimID").isNotNull()).select("treatmentID", "claimID", "diseaseID")
               .join(t.claims().where(F.col("balance").isNotNull()), "claimID").join(t.disease.select("diseaseID", "diseaseName"), "diseaseID"))
    middle = group_medians(claimed, "diseaseID", "balance")
    both = F.col("low") + F.col("high")
    return (claimed.join(middle, "diseaseID").where(F.col("balance") * 2 > both * times)
                   .select("treatmentID", "claimID", "uin", "diseaseID", "diseaseName", "balance", (both / 2).cast("decimal(20,3)").alias("usual")))


# ---- reference SQL (DuckDB, tables as views under their names) ----------

_BASE = """t AS (SELECT DISTINCT * FROM treatment), c AS (SELECT DISTINCT * FROM claim),
p AS (SELECT personID AS patientID, struct_extract(patient, 'dob') AS dob, upper(trim(state)) AS state,
             CASE WHEN lower(trim(gender)) IN ('male', 'female') THEN lower(trim(gender)) END AS gender
      FROM person LEFT JOIN address USING (addressID) WHERE patient IS NOT NULL),
r AS (SELECT treatmentID, count(DISTINCT prescriptionID) AS prescriptions, coalesce(sum(quantity), 0) AS units
      FROM (SELECT DISTINCT * FROM prescription) LEFT JOIN (SELECT DISTINCT * FROM contain) USING (prescriptionID) GROUP BY 1)"""
_YEARS = "CAST(trunc((CAST(strftime({end}, '%Y%m%d') AS INT) - CAST(strftime(dob, '%Y%m%d') AS INT)) / 10000) AS INT)"

PATIENT_SUMMARY_SQL = f"""
WITH {_BASE},
x AS (SELECT patientID, count(*) AS treatments, count(DISTINCT d.diseaseID) AS diseases, max(date) AS last_treated,
             sum(prescriptions) AS prescriptions, sum(units) AS units
      FROM t LEFT JOIN disease d USING (diseaseID) LEFT JOIN r USING (treatmentID) GROUP BY 1),
y AS (SELECT patientID, count(*) AS claims, sum(balance) AS claimed FROM (SELECT DISTINCT patientID, claimID FROM t) JOIN c USING (claimID) GROUP BY 1)
SELECT patientID, {_YEARS.format(end="(now() AT TIME ZONE 'UTC')")} AS age, coalesce(treatments, 0) AS treatments, coalesce(diseases, 0) AS diseases,
       last_treated, coalesce(claims, 0) AS claims, coalesce(claimed, 0) AS claimed, coalesce(prescriptions, 0) AS prescriptions, coalesce(units, 0) AS units
FROM p LEFT JOIN x USING (patientID) LEFT JOIN y USING (patientID)
"""

TREATMENT_FACTS_SQL = f"""
WITH {_BASE}, l AS (SELECT uin, arg_max(companyID, dump_line) AS companyID FROM insuranceplan GROUP BY 1)
SELECT treatmentID, date, patientID, gender, {_YEARS.format(end='date')} AS age, state, diseaseName AS disease, t.claimID, c.uin, balance,
       i.companyID, companyName AS insurer, coalesce(prescriptions, 0) AS prescriptions, coalesce(units, 0) AS units
FROM t LEFT JOIN p USING (patientID) LEFT JOIN disease USING (diseaseID) LEFT JOIN c ON c.claimID = t.claimID
LEFT JOIN l ON l.uin = c.uin LEFT JOIN insurancecompany i ON i.companyID = l.companyID LEFT JOIN r USING (treatmentID)
"""

# All columns of deidentified_treatments but the secret code.
DEIDENTIFIED_COLUMNS_SQL = f"""
WITH {_BASE},
q AS (SELECT *, CAST(year(dob) // 10 * 10 AS INT) AS birth_decade FROM p WHERE patientID IN (SELECT patientID FROM t)),
n AS (SELECT *, count(*) OVER (PARTITION BY state, gender, birth_decade) AS n FROM q)
SELECT state, gender, birth_decade, CAST(year(date) AS INT) AS year, diseaseName AS disease, claimID IS NOT NULL AS claimed
FROM t JOIN n USING (patientID) LEFT JOIN disease USING (diseaseID) WHERE n >= 10
"""

CLAIMS_TO_AUDIT_SQL = f"""
WITH {_BASE},
b AS (SELECT t.treatmentID, claimID, uin, diseaseID, diseaseName, balance FROM t JOIN c USING (claimID) JOIN disease USING (diseaseID) WHERE balance IS NOT NULL),
m AS (SELECT *, row_number() OVER (PARTITION BY diseaseID ORDER BY balance) AS i, count(*) OVER (PARTITION BY diseaseID) AS n FROM b),
u AS (SELECT diseaseID, sum(balance) / count(*) AS usual FROM m WHERE i IN ((n + 1) // 2, n // 2 + 1) GROUP BY 1)
SELECT b.*, usual FROM b JOIN u USING (diseaseID) WHERE balance > 20 * usual
"""
