"""Lookups as SQL functions, for analysts who work in Spark SQL.

``register_sql_routines`` registers the tables and their cleaned views as
temporary views, then temporary SQL functions over them:

* ``treated_in_city(disease, city, year)`` -> table (treatments, patients)
* ``top_disease_in_state(state, year)`` -> table (diseaseID, diseaseName, treatments)
* ``find_pharmacies(product)`` -> table (pharmacyID, pharmacyName, phone, medicineID)
* ``treatments_in_city(disease, city, year)`` -> the treatment count alone
* ``average_balance(company)`` -> mean claim balance of 2022 over insurers of that name
* ``average_cost(pharmacy, year)`` -> the pharmacy's mean prescription cost
* ``top_pharmacies(disease)`` -> table (position, pharmacyID, prescriptions)

The last three can be called for every row of a table: they look their answer
up in a view that holds all answers, so Spark joins the rows to one aggregate
instead of running the lookup once a row.  ``lookup_answers`` does that.

They state the same rules as the DataFrame reports of the same names and
are planned by Catalyst like any query over the views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carenet.plans import insurance, pharmacies
from carenet.sources.io import register_views, stage_result
from carenet.sources.tables import Tables, as_tables

_TREATED = """
SELECT t.treatmentID, t.patientID FROM treatments t
JOIN patients p ON p.patientID = t.patientID
JOIN address a ON a.addressID = p.addressID
JOIN disease d ON d.diseaseID = t.diseaseID
WHERE lower(trim(d.diseaseName)) = lower(trim({fn}.disease))
  AND lower(trim(a.city)) = lower(trim({fn}.city))
  AND t.date >= make_date({fn}.yr, 1, 1) AND t.date < make_date({fn}.yr + 1, 1, 1)"""

ROUTINES = {
    "treated_in_city": f"""
CREATE OR REPLACE TEMPORARY FUNCTION treated_in_city(disease STRING, city STRING, yr INT)
RETURNS TABLE (treatments BIGINT, patients BIGINT)
RETURN SELECT count(*), count(DISTINCT patientID) FROM ({_TREATED.format(fn='treated_in_city')})
""",
    "treatments_in_city": f"""
CREATE OR REPLACE TEMPORARY FUNCTION treatments_in_city(disease STRING, city STRING, yr INT)
RETURNS BIGINT
RETURN (SELECT count(*) FROM ({_TREATED.format(fn='treatments_in_city')}))
""",
    "top_disease_in_state": """
CREATE OR REPLACE TEMPORARY FUNCTION top_disease_in_state(state STRING, yr INT)
RETURNS TABLE (diseaseID BIGINT, diseaseName STRING, treatments BIGINT)
RETURN WITH c AS (
  SELECT d.diseaseID, d.diseaseName, count(*) AS treatments FROM treatments t
  JOIN patients p ON p.patientID = t.patientID
  JOIN address a ON a.addressID = p.addressID
  JOIN disease d ON d.diseaseID = t.diseaseID
  WHERE upper(trim(a.state)) = upper(trim(top_disease_in_state.state))
    AND t.date >= make_date(top_disease_in_state.yr, 1, 1)
    AND t.date < make_date(top_disease_in_state.yr + 1, 1, 1)
  GROUP BY d.diseaseID, d.diseaseName)
SELECT diseaseID, diseaseName, treatments FROM c WHERE treatments = (SELECT max(treatments) FROM c)
""",
    "find_pharmacies": """
CREATE OR REPLACE TEMPORARY FUNCTION find_pharmacies(product STRING)
RETURNS TABLE (pharmacyID BIGINT, pharmacyName STRING, phone BIGINT, medicineID BIGINT)
RETURN SELECT s.pharmacyID, ph.pharmacyName, ph.phone, s.medicineID FROM current_stock s
JOIN pharmacy ph ON ph.pharmacyID = s.pharmacyID
JOIN medicine m ON m.medicineID = s.medicineID
WHERE lower(trim(m.productName)) = lower(trim(find_pharmacies.product))
""",
    "average_balance": """
CREATE OR REPLACE TEMPORARY FUNCTION average_balance(company STRING)
RETURNS DECIMAL(22,3)
RETURN (SELECT max(b.balance) FROM balances_by_company_name b WHERE b.companyName = average_balance.company)
""",
    "average_cost": """
CREATE OR REPLACE TEMPORARY FUNCTION average_cost(pharmacy BIGINT, yr INT)
RETURNS DECIMAL(15,3)
RETURN (SELECT max(c.cost) FROM prescription_costs c WHERE c.pharmacyID = average_cost.pharmacy AND c.year = average_cost.yr)
""",
    "top_pharmacies": """
CREATE OR REPLACE TEMPORARY FUNCTION top_pharmacies(disease STRING)
RETURNS TABLE (position INT, pharmacyID BIGINT, prescriptions BIGINT)
RETURN SELECT p.position, p.pharmacyID, p.prescriptions FROM top_pharmacies_by_disease p
WHERE p.disease = lower(trim(top_pharmacies.disease))
""",
}

# Answers for all arguments of the lookups that are called row by row.
ANSWERS = {
    "balances_by_company_name": insurance.balances_by_company_name,
    "prescription_costs": pharmacies.prescription_costs,
    "top_pharmacies_by_disease": pharmacies.top_pharmacies_by_disease,
}

ALL_ANSWERS = """
SELECT 'average_balance' AS lookup, companyName AS argument, 1 AS position, CAST(NULL AS BIGINT) AS pharmacyID,
       average_balance(companyName) AS value
FROM (SELECT DISTINCT companyName FROM insurancecompany)
UNION ALL
SELECT 'average_cost', CAST(pharmacyID AS STRING), 1, pharmacyID, CAST(average_cost(pharmacyID, 2022) AS DECIMAL(22,3))
FROM (SELECT DISTINCT pharmacyID FROM pharmacy)
UNION ALL
SELECT 'top_pharmacies', d.diseaseName, p.position, p.pharmacyID, CAST(p.prescriptions AS DECIMAL(22,3))
FROM (SELECT DISTINCT diseaseName FROM disease) d, LATERAL top_pharmacies(d.diseaseName) p
"""


def register_sql_routines(spark: SparkSession, tables: "str | Tables") -> list[str]:
    """Register the views and the SQL lookup functions; returns the function names."""
    t = as_tables(spark, tables)
    register_views(spark, t)
    for name, answers in ANSWERS.items():
        stage_result(spark, answers(spark, t), name)
    for statement in ROUTINES.values():
        spark.sql(statement)
    return list(ROUTINES)


def lookup_answers(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """What the row-by-row lookups answer for every insurer name, pharmacy (in 2022) and disease name.

    An insurer or pharmacy without data has a null value; a disease without prescriptions has no row.
    """
    register_sql_routines(spark, tables)
    return spark.sql(ALL_ANSWERS)


# ---- reference SQL (DuckDB, tables as views under their names) ----------

LOOKUP_ANSWERS_SQL = """
WITH t AS (SELECT DISTINCT * FROM treatment), pr AS (SELECT DISTINCT * FROM prescription),
pl AS (SELECT uin, arg_max(companyID, dump_line) AS companyID FROM insuranceplan GROUP BY 1),
c AS (SELECT DISTINCT * FROM claim WHERE claimID IN (SELECT claimID FROM t WHERE year(date) = 2022)),
b AS (SELECT companyName, sum(balance) AS s, count(balance) AS n
      FROM c JOIN pl USING (uin) JOIN insurancecompany USING (companyID) GROUP BY 1),
per AS (SELECT pharmacyID, prescriptionID, avg(CAST(maxPrice AS DOUBLE)) AS cost
        FROM pr JOIN t USING (treatmentID) JOIN (SELECT DISTINCT * FROM contain) USING (prescriptionID) JOIN medicine USING (medicineID)
        WHERE year(date) = 2022 AND maxPrice IS NOT NULL GROUP BY 1, 2),
k AS (SELECT lower(trim(diseaseName)) AS disease, pharmacyID, count(*) AS n
      FROM pr JOIN t USING (treatmentID) JOIN disease USING (diseaseID) JOIN pharmacy USING (pharmacyID)
      WHERE year(date) IN (2021, 2022) GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY disease ORDER BY n DESC, pharmacyID) AS INT) AS position FROM k)
SELECT 'average_balance' AS lookup, companyName AS argument, 1 AS position, NULL::BIGINT AS pharmacyID,
       CAST((CAST(s * 100 AS HUGEINT) * 20 + n) // (2 * n) AS DECIMAL(25,3)) / 1000 AS value
FROM (SELECT DISTINCT companyName FROM insurancecompany) LEFT JOIN b USING (companyName)
UNION ALL
SELECT 'average_cost', CAST(pharmacyID AS VARCHAR), 1, pharmacyID, round(avg(cost), 3) FROM pharmacy LEFT JOIN per USING (pharmacyID) GROUP BY pharmacyID
UNION ALL
SELECT 'top_pharmacies', diseaseName, position, r.pharmacyID, r.n
FROM (SELECT DISTINCT diseaseName FROM disease) JOIN r ON r.disease = lower(trim(diseaseName)) WHERE position <= 3
"""
