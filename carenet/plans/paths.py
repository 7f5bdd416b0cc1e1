"""The join paths the reports share.

* visits: treatment -> the treated patient (person with a patient record)
  -> optionally the patient's address and the disease;
* claimed: treatment -> claim -> plan (latest dump line) -> insurer;
* scripts: prescription -> treatment (date, disease) -> pharmacy;
* lines: prescription -> contain lines -> medicine.

Date filters are applied to treatment before anything else, as half-open
date ranges that reach the Parquet scan.  Joins are left to Spark: small
dimension sides are broadcast when their measured size is under the
broadcast threshold, other joins shuffle on the key, with adaptive skew
handling for hot keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carenet.functions.expressions import norm_city, norm_gender, norm_state
from carenet.sources.tables import Tables


def treatments(t: Tables, when: Column | None = None) -> DataFrame:
    """Distinct treatments, optionally filtered on their date first."""
    return t.treatments(when)


def _of_disease(t: Tables, tr: DataFrame) -> DataFrame:
    """Treatments with their disease's name, before any larger join: a report on one disease joins only its treatments."""
    return tr.join(t.disease.select("diseaseID", "diseaseName"), "diseaseID", "inner")


def visits(t: Tables, when: Column | None = None, address: bool = False,
           disease: bool = False) -> DataFrame:
    """Treatments of known patients, with the patient's columns.

    Columns: treatmentID, date, patientID, diseaseID, claimID, personName,
    gender (normalised), raw_gender, addressID, dob; with ``address`` also
    state and city (normalised; rows without an address drop); with
    ``disease`` also diseaseName (unknown diseases drop).
    """
    tr = _of_disease(t, treatments(t, when)) if disease else treatments(t, when)
    pts = t.patients().select("patientID", "personName",
                              norm_gender("gender").alias("gender"),
                              F.col("gender").alias("raw_gender"), "addressID", "dob")
    if address:
        # Patients meet their addresses first (person-sized), so treatments
        # are shuffled once, on patientID, rather than again on addressID.
        addr = t.address.select("addressID", norm_state("state").alias("state"),
                                norm_city("city").alias("city"))
        pts = pts.join(addr, "addressID", "inner")
    return tr.join(pts, "patientID", "inner")


def claimed(t: Tables, when: Column | None = None, insurer: bool = False) -> DataFrame:
    """Treatments whose claim exists and whose claim's plan exists.

    Columns: treatmentID, date, patientID, diseaseID, claimID, uin, planName,
    companyID; with ``insurer`` also companyName (unknown insurers drop).
    """
    tr = treatments(t, when).where(F.col("claimID").isNotNull())
    cl = t.claims().select("claimID", "uin")
    plans = t.plans().select("uin", "planName", "companyID")
    out = tr.join(cl, "claimID", "inner").join(plans, "uin", "inner")
    if insurer:
        out = out.join(t.insurancecompany.select("companyID", "companyName"), "companyID", "inner")
    return out


def scripts(t: Tables, when: Column | None = None, disease: bool = False) -> DataFrame:
    """Distinct prescriptions whose pharmacy and treatment exist.

    Columns: prescriptionID, pharmacyID, pharmacyName, treatmentID, date,
    diseaseID; with ``disease`` also diseaseName (unknown diseases drop).
    """
    tr = treatments(t, when).select("treatmentID", "date", "diseaseID")
    if disease:
        tr = _of_disease(t, tr)
    pr = t.prescriptions()
    ph = t.pharmacy.select("pharmacyID", "pharmacyName")
    return pr.join(tr, "treatmentID", "inner").join(ph, "pharmacyID", "inner")


def stock(t: Tables) -> DataFrame:
    """Current stock lines whose pharmacy and medicine exist, with both."""
    cur = t.current_stock()
    ph = t.pharmacy.select("pharmacyID", "pharmacyName", "phone")
    med = t.medicine
    return cur.join(ph, "pharmacyID", "inner").join(med, "medicineID", "inner")
