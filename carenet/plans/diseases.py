"""Disease reports: gender splits, claims, places where diseases cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.functions.expressions import contains_ci, date_lit, norm_gender, norm_text, ratio
from carenet.operators.scalars import attach
from carenet.operators.ranking import flag_extremes, keep_max, pick_one, rank_within
from carenet.plans.paths import treatments, visits
from carenet.sources.tables import Tables, as_tables, year_filter


def _count():
    return F.count(F.lit(1))


def _gender_counts(df: DataFrame) -> list:
    return [F.count_if(F.col("gender") == "male").alias("males"),
            F.count_if(F.col("gender") == "female").alias("females")]


def disease_gender_ratio(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Per disease, treatments by male and female patients, shares and ratio."""
    t = as_tables(spark, tables)
    v = visits(t, disease=True)
    agg = v.groupBy("diseaseID", "diseaseName").agg(_count().alias("treatments"), *_gender_counts(v))
    return agg.select("diseaseID", "diseaseName", "treatments", "males", "females",
                      ratio("males", "treatments").alias("male_share"),
                      ratio("females", "treatments").alias("female_share"),
                      ratio("males", "females").alias("male_to_female"))


def disease_gender_ratio_in_year(spark: SparkSession, tables: "str | Tables", year: int = 2021) -> DataFrame:
    """Per disease, one year's treatments by gender and both gender ratios."""
    t = as_tables(spark, tables)
    v = visits(t, year_filter("date", year), disease=True)
    agg = v.groupBy("diseaseID", "diseaseName").agg(_count().alias("total"), *_gender_counts(v))
    return agg.select("diseaseID", "diseaseName", "total", "males", "females",
                      ratio("males", "females").alias("male_to_female"),
                      ratio("females", "males").alias("female_to_male"))


def disease_gender_report(spark: SparkSession, tables: "str | Tables",
                          disease_id: int | None = None) -> DataFrame:
    """Per disease, male and female treatments and which gender is treated more.

    The treated person need not be registered as a patient here.
    """
    t = as_tables(spark, tables)
    tr = treatments(t)
    if disease_id is not None:
        tr = tr.where(F.col("diseaseID") == F.lit(disease_id))
    people = t.person.select(F.col("personID").alias("patientID"), norm_gender("gender").alias("gender"))
    v = (tr.join(people, "patientID", "inner")
           .join(t.disease.select("diseaseID", "diseaseName"), "diseaseID", "inner"))
    agg = v.groupBy("diseaseID", "diseaseName").agg(*_gender_counts(v))
    verdict = (F.when(F.col("males") > F.col("females"), "male")
                .when(F.col("males") < F.col("females"), "female").otherwise("same"))
    return agg.withColumn("more_treated", verdict)


def disease_claim_level(spark: SparkSession, tables: "str | Tables",
                        disease_id: int | None = None) -> DataFrame:
    """Whether each disease's claims are above the mean over claimed diseases.

    The mean is one aggregate over the per-disease counts, attached to every
    disease row as a scalar subquery.
    """
    t = as_tables(spark, tables)
    diseases = t.disease.select("diseaseID", "diseaseName")
    per = (treatments(t).groupBy("diseaseID").agg(F.count("claimID").alias("claims"))
           .join(diseases.select("diseaseID"), "diseaseID", "left_semi"))
    average = per.where(F.col("claims") > 0).agg(F.avg(F.col("claims").cast("double")).alias("average"))
    out = attach(diseases.join(per, "diseaseID", "left")
                 .withColumn("claims", F.coalesce("claims", F.lit(0)).cast("long")), average)
    if disease_id is not None:
        out = out.where(F.col("diseaseID") == F.lit(disease_id))
    verdict = F.when(F.col("claims") > F.col("average"), "claimed higher than average") \
               .otherwise("claimed lower than average")
    return out.select("diseaseID", "diseaseName", "claims", "average", verdict.alias("verdict"))


def claims_by_disease_name(spark: SparkSession, tables: "str | Tables", text: str = "p") -> DataFrame:
    """Claim counts of treated diseases whose name contains ``text`` (any case)."""
    t = as_tables(spark, tables)
    diseases = t.disease.where(contains_ci("diseaseName", text)).select("diseaseID", "diseaseName")
    return (treatments(t).join(diseases, "diseaseID", "inner")
            .groupBy("diseaseID", "diseaseName").agg(F.count("claimID").alias("claims")))


def household_clusters(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Per disease, households (addresses) with two or more distinct treated patients."""
    t = as_tables(spark, tables)
    v = visits(t, address=True, disease=True)
    members = v.select("diseaseID", "diseaseName", "addressID", "patientID").distinct()
    homes = (members.groupBy("diseaseID", "diseaseName", "addressID").agg(_count().alias("n"))
             .where(F.col("n") >= 2))
    return homes.groupBy("diseaseID", "diseaseName").agg(_count().alias("households"))


def _city_disease_counts(t: Tables, state: str | None = None) -> DataFrame:
    v = visits(t, address=True, disease=True).where(F.col("city").isNotNull())
    if state is not None:
        v = v.where(F.col("state") == F.lit(state.strip().upper()))
    return v.groupBy("city", "diseaseID", "diseaseName").agg(
        _count().alias("treatments"), F.count_distinct("patientID").alias("patients"))


def top_disease_per_city(spark: SparkSession, tables: "str | Tables", state: str = "AL") -> DataFrame:
    """For each city of a state, the most treated disease (ties kept)."""
    t = as_tables(spark, tables)
    v = visits(t, address=True, disease=True).where(
        F.col("city").isNotNull() & (F.col("state") == F.lit(state.strip().upper())))
    counts = v.groupBy("city", "diseaseID", "diseaseName").agg(_count().alias("treatments"))
    return keep_max(counts, ["city"], "treatments")


def top_disease_per_city_summary(spark: SparkSession, tables: "str | Tables", state: str = "AL") -> DataFrame:
    """Per city of a state, how many diseases tie for first and their treatments.

    Winners are not beaten on treatments, then not beaten on distinct patients.
    """
    t = as_tables(spark, tables)
    counts = _city_disease_counts(t, state)
    first = keep_max(counts, ["city"], "treatments")
    winners = keep_max(first, ["city"], "patients")
    return winners.groupBy("city").agg(_count().alias("top_diseases"),
                                       F.sum("treatments").cast("long").alias("treatments"))


def top_cities_per_disease(spark: SparkSession, tables: "str | Tables", k: int = 3) -> DataFrame:
    """Per disease, cities ranked by treatments (ties share, gaps follow), top ``k``."""
    t = as_tables(spark, tables)
    v = visits(t, address=True, disease=True).where(F.col("city").isNotNull())
    counts = v.groupBy("diseaseID", "diseaseName", "city").agg(_count().alias("treatments"))
    return rank_within(counts, ["diseaseID"], [F.col("treatments").desc()], k, dense=False)


def top_diseases_per_city(spark: SparkSession, tables: "str | Tables", k: int = 3) -> DataFrame:
    """Per city, diseases in the top ``k`` dense ranks by treatments."""
    t = as_tables(spark, tables)
    v = visits(t, address=True, disease=True).where(F.col("city").isNotNull())
    counts = v.groupBy("city", "diseaseID", "diseaseName").agg(_count().alias("treatments"))
    return rank_within(counts, ["city"], [F.col("treatments").desc()], k, dense=True)


def _state_disease_counts(t: Tables, year: int | None) -> DataFrame:
    when = year_filter("date", year) if year is not None else None
    v = visits(t, when, address=True, disease=True).where(F.col("state").isNotNull())
    return v.groupBy("state", "diseaseID", "diseaseName").agg(_count().alias("treatments"))


def disease_extremes_by_state(spark: SparkSession, tables: "str | Tables", year: int | None = 2022) -> DataFrame:
    """Per patient state, the most and least treated diseases (ties kept)."""
    t = as_tables(spark, tables)
    return flag_extremes(_state_disease_counts(t, year), ["state"], "treatments")


def disease_extremes_by_state_single(spark: SparkSession, tables: "str | Tables", year: int = 2022) -> DataFrame:
    """Per patient state exactly one most and one least treated disease (ties by id)."""
    t = as_tables(spark, tables)
    counts = _state_disease_counts(t, year)
    fields = ["diseaseID", "diseaseName", "treatments"]
    most = pick_one(counts, ["state"], [-F.col("treatments"), F.col("diseaseID")], fields)
    least = pick_one(counts, ["state"], [F.col("treatments"), F.col("diseaseID")], fields)
    return (most.withColumn("extreme", F.lit("most"))
                .unionByName(least.withColumn("extreme", F.lit("least")))
                .select("state", "extreme", *fields))


def disease_extreme_pairs(spark: SparkSession, tables: "str | Tables", year: int = 2022) -> DataFrame:
    """Per patient state, every most treated disease paired with every least treated.

    Pairs are formed on the per-state aggregate, whose size is bounded by the
    disease list, never on raw treatments.
    """
    t = as_tables(spark, tables)
    flagged = flag_extremes(_state_disease_counts(t, year), ["state"], "treatments")
    most = flagged.where("is_most").select("state", F.col("diseaseID").alias("most_diseaseID"),
                                           F.col("treatments").alias("most_treatments"))
    least = flagged.where("is_least").select("state", F.col("diseaseID").alias("least_diseaseID"),
                                             F.col("treatments").alias("least_treatments"))
    return most.join(least, "state", "inner")


def claim_ratio_by_state(spark: SparkSession, tables: "str | Tables",
                         start: str = "2021-04-01", end: str = "2022-03-31") -> DataFrame:
    """Per patient state, treatments per claim and claims per treatment in a date range."""
    t = as_tables(spark, tables)
    when = (F.col("date") >= date_lit(start)) & (F.col("date") <= date_lit(end))
    v = visits(t, when, address=True).where(F.col("state").isNotNull())
    agg = v.groupBy("state").agg(_count().alias("treatments"), F.count("claimID").alias("claims"))
    return agg.select("state", "treatments", "claims",
                      ratio("treatments", "claims").alias("treatments_per_claim"),
                      ratio("claims", "treatments").alias("claim_rate"))


def unclaimed_share_by_state(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Per patient state, the percentage of treatments with no claim on file."""
    t = as_tables(spark, tables)
    v = visits(t, address=True).where(F.col("state").isNotNull())
    on_file = t.claims().select("claimID", F.lit(True).alias("_on_file"))
    # Counted before the join: treatments without a claim are then one row per state.
    v = v.groupBy("state", "claimID").agg(_count().alias("n")).join(on_file, "claimID", "left")
    agg = v.groupBy("state").agg(F.sum("n").alias("treatments"),
                                 F.sum(F.when(F.col("_on_file"), F.col("n")).otherwise(0)).alias("claims"))
    pct = F.lit(100.0) * (F.col("treatments") - F.col("claims")) / F.col("treatments")
    return agg.withColumn("pct", pct)


def top_disease_in_state(spark: SparkSession, tables: "str | Tables", state: str = "AL",
                         year: int = 2022) -> DataFrame:
    """The most treated disease(s) among a state's patients in a year, ties kept."""
    t = as_tables(spark, tables)
    v = visits(t, year_filter("date", year), address=True, disease=True).where(
        F.col("state") == F.lit(state.strip().upper()))
    counts = v.groupBy("diseaseID", "diseaseName").agg(_count().alias("treatments"))
    return keep_max(counts, [], "treatments")


def treated_in_city(spark: SparkSession, tables: "str | Tables", disease: str = "Asthma",
                    city: str = "Marrowfield", year: int = 2021) -> DataFrame:
    """Treatments and distinct patients for a disease in a city and year (one row)."""
    t = as_tables(spark, tables)
    v = visits(t, year_filter("date", year), address=True, disease=True).where(
        (norm_text("diseaseName") == F.lit(disease.strip().lower()))
        & (F.col("city") == F.lit(city.strip().lower())))
    return v.agg(_count().alias("treatments"), F.count_distinct("patientID").alias("patients"))


# ---- reference SQL (DuckDB, tables as views under their names) ----------

_T = "SELECT DISTINCT * FROM treatment"
_P = """SELECT personID AS patientID, lower(trim(gender)) AS gender, addressID,
               struct_extract(patient, 'dob') AS dob FROM person WHERE patient IS NOT NULL"""
_A = "SELECT addressID, upper(trim(state)) AS state, lower(trim(city)) AS city FROM address"
_V = f"""t AS ({_T}), p AS ({_P}), a AS ({_A}),
v AS (SELECT t.*, p.gender, p.addressID, a.state, a.city, d.diseaseName
      FROM t JOIN p USING (patientID) JOIN a USING (addressID) JOIN disease d USING (diseaseID))"""
_VD = f"""t AS ({_T}), p AS ({_P}),
v AS (SELECT t.*, p.gender, d.diseaseName FROM t JOIN p USING (patientID) JOIN disease d USING (diseaseID))"""

DISEASE_GENDER_RATIO_SQL = f"""
WITH {_VD}
SELECT diseaseID, diseaseName, count(*) AS treatments,
       count_if(gender = 'male') AS males, count_if(gender = 'female') AS females,
       count_if(gender = 'male') / count(*) AS male_share,
       count_if(gender = 'female') / count(*) AS female_share,
       count_if(gender = 'male') / NULLIF(count_if(gender = 'female'), 0) AS male_to_female
FROM v GROUP BY 1, 2
"""

DISEASE_GENDER_RATIO_IN_YEAR_SQL = f"""
WITH {_VD}
SELECT diseaseID, diseaseName, count(*) AS total,
       count_if(gender = 'male') AS males, count_if(gender = 'female') AS females,
       count_if(gender = 'male') / NULLIF(count_if(gender = 'female'), 0) AS male_to_female,
       count_if(gender = 'female') / NULLIF(count_if(gender = 'male'), 0) AS female_to_male
FROM v WHERE year(date) = 2021 GROUP BY 1, 2
"""

DISEASE_GENDER_REPORT_SQL = f"""
WITH t AS ({_T}),
v AS (SELECT t.diseaseID, d.diseaseName, lower(trim(p.gender)) AS gender
      FROM t JOIN person p ON p.personID = t.patientID JOIN disease d USING (diseaseID)),
c AS (SELECT diseaseID, diseaseName, count_if(gender = 'male') AS males,
             count_if(gender = 'female') AS females FROM v GROUP BY 1, 2)
SELECT *, CASE WHEN males > females THEN 'male' WHEN males < females THEN 'female' ELSE 'same' END
          AS more_treated FROM c
"""

DISEASE_CLAIM_LEVEL_SQL = f"""
WITH t AS ({_T}),
c AS (SELECT d.diseaseID, d.diseaseName, count(t.claimID) AS claims
      FROM disease d LEFT JOIN t USING (diseaseID) GROUP BY 1, 2),
m AS (SELECT avg(claims) AS average FROM c WHERE claims > 0)
SELECT diseaseID, diseaseName, claims, average,
       CASE WHEN claims > average THEN 'claimed higher than average'
            ELSE 'claimed lower than average' END AS verdict
FROM c, m
"""

CLAIMS_BY_DISEASE_NAME_SQL = f"""
WITH t AS ({_T})
SELECT d.diseaseID, d.diseaseName, count(t.claimID) AS claims
FROM t JOIN disease d USING (diseaseID) WHERE lower(d.diseaseName) LIKE '%p%' GROUP BY 1, 2
"""

HOUSEHOLD_CLUSTERS_SQL = f"""
WITH {_V},
h AS (SELECT diseaseID, diseaseName, addressID FROM v GROUP BY 1, 2, 3 HAVING count(DISTINCT patientID) >= 2)
SELECT diseaseID, diseaseName, count(*) AS households FROM h GROUP BY 1, 2
"""

TOP_DISEASE_PER_CITY_SQL = f"""
WITH {_V},
c AS (SELECT city, diseaseID, diseaseName, count(*) AS treatments FROM v
      WHERE state = 'AL' AND city IS NOT NULL GROUP BY 1, 2, 3)
SELECT * FROM c WHERE treatments = (SELECT max(treatments) FROM c c2 WHERE c2.city = c.city)
"""

TOP_DISEASE_PER_CITY_SUMMARY_SQL = f"""
WITH {_V},
c AS (SELECT city, diseaseID, count(*) AS treatments, count(DISTINCT patientID) AS patients FROM v
      WHERE state = 'AL' AND city IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, rank() OVER (PARTITION BY city ORDER BY treatments DESC, patients DESC) AS rk FROM c)
SELECT city, count(*) AS top_diseases, CAST(sum(treatments) AS BIGINT) AS treatments FROM r WHERE rk = 1 GROUP BY 1
"""

TOP_CITIES_PER_DISEASE_SQL = f"""
WITH {_V},
c AS (SELECT diseaseID, diseaseName, city, count(*) AS treatments FROM v WHERE city IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY diseaseID ORDER BY treatments DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

TOP_DISEASES_PER_CITY_SQL = f"""
WITH {_V},
c AS (SELECT city, diseaseID, diseaseName, count(*) AS treatments FROM v WHERE city IS NOT NULL GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY city ORDER BY treatments DESC) AS INT) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3
"""

_STATE_COUNTS = f"""{_V},
c AS (SELECT state, diseaseID, diseaseName, count(*) AS treatments FROM v
      WHERE state IS NOT NULL AND year(date) = 2022 GROUP BY 1, 2, 3),
f AS (SELECT *, treatments = max(treatments) OVER (PARTITION BY state) AS is_most,
             treatments = min(treatments) OVER (PARTITION BY state) AS is_least FROM c)"""

DISEASE_EXTREMES_BY_STATE_SQL = f"""
WITH {_STATE_COUNTS}
SELECT * FROM f WHERE is_most OR is_least
"""

DISEASE_EXTREMES_BY_STATE_SINGLE_SQL = f"""
WITH {_STATE_COUNTS},
r AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY treatments DESC, diseaseID) AS top,
             row_number() OVER (PARTITION BY state ORDER BY treatments, diseaseID) AS bottom FROM c)
SELECT state, 'most' AS extreme, diseaseID, diseaseName, treatments FROM r WHERE top = 1
UNION ALL
SELECT state, 'least', diseaseID, diseaseName, treatments FROM r WHERE bottom = 1
"""

DISEASE_EXTREME_PAIRS_SQL = f"""
WITH {_STATE_COUNTS}
SELECT m.state, m.diseaseID AS most_diseaseID, m.treatments AS most_treatments,
       l.diseaseID AS least_diseaseID, l.treatments AS least_treatments
FROM f m JOIN f l ON m.state = l.state AND m.is_most AND l.is_least
"""

CLAIM_RATIO_BY_STATE_SQL = f"""
WITH t AS ({_T}), p AS ({_P}), a AS ({_A}),
v AS (SELECT a.state, t.claimID FROM t JOIN p USING (patientID) JOIN a USING (addressID)
      WHERE t.date BETWEEN DATE '2021-04-01' AND DATE '2022-03-31' AND a.state IS NOT NULL)
SELECT state, count(*) AS treatments, count(claimID) AS claims,
       count(*) / NULLIF(count(claimID), 0) AS treatments_per_claim, count(claimID) / count(*) AS claim_rate
FROM v GROUP BY 1
"""

UNCLAIMED_SHARE_BY_STATE_SQL = f"""
WITH t AS ({_T}), p AS ({_P}), a AS ({_A}), cl AS (SELECT DISTINCT claimID FROM claim),
v AS (SELECT a.state, cl.claimID AS matched FROM t JOIN p USING (patientID) JOIN a USING (addressID)
      LEFT JOIN cl ON cl.claimID = t.claimID WHERE a.state IS NOT NULL)
SELECT state, count(*) AS treatments, count(matched) AS claims,
       100.0 * (count(*) - count(matched)) / count(*) AS pct
FROM v GROUP BY 1
"""

TOP_DISEASE_IN_STATE_SQL = f"""
WITH {_V},
c AS (SELECT diseaseID, diseaseName, count(*) AS treatments FROM v
      WHERE state = 'AL' AND year(date) = 2022 GROUP BY 1, 2)
SELECT * FROM c WHERE treatments = (SELECT max(treatments) FROM c)
"""

TREATED_IN_CITY_SQL = f"""
WITH {_V}
SELECT count(*) AS treatments, count(DISTINCT patientID) AS patients FROM v
WHERE lower(trim(diseaseName)) = 'asthma' AND city = 'marrowfield' AND year(date) = 2021
"""
