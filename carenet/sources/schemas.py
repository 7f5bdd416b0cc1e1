"""Declared schemas, keys and foreign keys of the health network tables.

Schemas are declared, never inferred, so every job reads the same types
whatever the files hold.  Identifiers are 64-bit integers; money is decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PATIENT_TYPE = T.StructType([T.StructField("ssn", I, True), T.StructField("dob", D, True)])

SCHEMAS: dict[str, T.StructType] = {
    "address": _schema(("addressID", L), ("address1", S), ("city", S), ("state", S),
                       ("zip", I), ("added_at", TS)),
    "person": _schema(("personID", L), ("personName", S), ("phoneNumber", L), ("gender", S),
                      ("addressID", L), ("patient", PATIENT_TYPE)),
    "disease": _schema(("diseaseID", L), ("diseaseName", S), ("description", S)),
    "pharmacy": _schema(("pharmacyID", L), ("pharmacyName", S), ("phone", L), ("addressID", L)),
    "insurancecompany": _schema(("companyID", L), ("companyName", S), ("addressID", L)),
    "insuranceplan": _schema(("uin", S), ("planName", S), ("companyID", L), ("dump_line", I)),
    "medicine": _schema(("medicineID", L), ("companyName", S), ("productName", S),
                        ("description", S), ("substanceName", S), ("productType", I),
                        ("taxCriteria", S), ("hospitalExclusive", S),
                        ("governmentDiscount", S), ("taxImunity", S),
                        ("maxPrice", T.DecimalType(12, 2))),
    "treatment": _schema(("treatmentID", L), ("date", D), ("patientID", L), ("diseaseID", L),
                         ("claimID", L)),
    "claim": _schema(("claimID", L), ("uin", S), ("balance", T.DecimalType(18, 2))),
    "prescription": _schema(("prescriptionID", L), ("pharmacyID", L), ("treatmentID", L)),
    "contain": _schema(("prescriptionID", L), ("medicineID", L), ("quantity", I)),
    "keep": _schema(("pharmacyID", L), ("medicineID", L), ("quantity", I), ("discount", I),
                    ("seq", L), ("updated_at", TS)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

# Key columns per table, in the order they are reported.
KEYS: dict[str, tuple[str, ...]] = {
    "address": ("addressID",),
    "person": ("personID",),
    "disease": ("diseaseID",),
    "pharmacy": ("pharmacyID",),
    "insurancecompany": ("companyID",),
    "insuranceplan": ("uin",),
    "medicine": ("medicineID",),
    "treatment": ("treatmentID",),
    "claim": ("claimID",),
    "prescription": ("prescriptionID",),
    "contain": ("prescriptionID", "medicineID", "quantity"),
    "keep": ("seq",),
}

# Foreign-key edges: (child table, child column, parent table, parent column).
# treatment.patientID points at people who are patients (patient not null).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("person", "addressID", "address", "addressID"),
    ("pharmacy", "addressID", "address", "addressID"),
    ("insurancecompany", "addressID", "address", "addressID"),
    ("insuranceplan", "companyID", "insurancecompany", "companyID"),
    ("claim", "uin", "insuranceplan", "uin"),
    ("treatment", "patientID", "person", "personID"),
    ("treatment", "diseaseID", "disease", "diseaseID"),
    ("treatment", "claimID", "claim", "claimID"),
    ("prescription", "pharmacyID", "pharmacy", "pharmacyID"),
    ("prescription", "treatmentID", "treatment", "treatmentID"),
    ("contain", "prescriptionID", "prescription", "prescriptionID"),
    ("contain", "medicineID", "medicine", "medicineID"),
    ("keep", "pharmacyID", "pharmacy", "pharmacyID"),
    ("keep", "medicineID", "medicine", "medicineID"),
)

# Columns that must not be null: each table's first column, every column of
# disease and pharmacy, and the stock quantity and discount.
NOT_NULL: dict[str, tuple[str, ...]] = {
    name: (schema.fields[0].name,) for name, schema in SCHEMAS.items()
}
NOT_NULL["disease"] = tuple(f.name for f in SCHEMAS["disease"].fields)
NOT_NULL["pharmacy"] = tuple(f.name for f in SCHEMAS["pharmacy"].fields)
NOT_NULL["keep"] = ("pharmacyID", "quantity", "discount")

# Declared text lengths (Unicode characters).
MAX_LENGTH: dict[tuple[str, str], int] = {
    ("address", "address1"): 200,
    ("address", "city"): 100,
    ("address", "state"): 20,
    ("person", "personName"): 22,
    ("disease", "diseaseName"): 100,
    ("disease", "description"): 1000,
    ("pharmacy", "pharmacyName"): 33,
    ("insurancecompany", "companyName"): 100,
    ("insuranceplan", "uin"): 25,
    ("insuranceplan", "planName"): 100,
}

# Allowed values, compared exactly: a list of values or an inclusive range.
ALLOWED: dict[tuple[str, str], tuple] = {
    ("person", "gender"): ("in", ("male", "female")),
    ("medicine", "taxCriteria"): ("in", ("I", "II")),
    ("medicine", "hospitalExclusive"): ("in", ("S", "N")),
    ("medicine", "governmentDiscount"): ("in", ("S", "N")),
    ("medicine", "taxImunity"): ("in", ("S", "N")),
    ("medicine", "productType"): ("range", (1, 8)),
    ("keep", "discount"): ("range", (0, 100)),
}

# Product types 1-8 of the medicine catalogue, in code order.
PRODUCT_TYPES = ("Generic", "Patent", "Reference", "Similar", "New", "Specific",
                 "Biological", "Dinamized")

REPLACEMENT_CHAR = "�"
