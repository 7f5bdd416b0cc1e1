"""Small hand-built table bundles for boundary tests.

All names, ids and values here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from carenet.sources.schemas import SCHEMAS
from carenet.sources.tables import Tables


def bundle(spark, **rows) -> Tables:
    """A Tables bundle whose tables hold the given rows (others empty).

    Rows are dicts; missing columns are null.
    """
    frames = {}
    for name, schema in SCHEMAS.items():
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows.get(name, [])]
        frames[name] = spark.createDataFrame(data, schema)
    return Tables.from_frames(spark, frames)


def person(pid, gender="male", address=1, dob=None, patient=True, name=None):
    return {"personID": pid, "personName": name or f"Person {pid}", "phoneNumber": 5550000000 + pid,
            "gender": gender, "addressID": address,
            "patient": {"ssn": pid, "dob": dob} if patient else None}


def treatment(tid, patient, disease=1, date=dt.date(2022, 6, 1), claim=None):
    return {"treatmentID": tid, "date": date, "patientID": patient, "diseaseID": disease, "claimID": claim}


def address(aid, city="Springfield", state="AL"):
    return {"addressID": aid, "address1": f"{aid} Main St", "city": city, "state": state, "zip": 10000,
            "added_at": dt.datetime(2020, 1, 1) + dt.timedelta(hours=aid)}


def disease(did, name=None):
    return {"diseaseID": did, "diseaseName": name or f"Disease {did}", "description": "made up"}


def pharmacy(pid, name="Corner Rx", address=1):
    return {"pharmacyID": pid, "pharmacyName": name, "phone": 5551230000 + pid, "addressID": address}


def medicine(mid, price="10.00", exclusive="N", tax="I", ptype=1, substance="water", company="Maker A",
             product=None):
    return {"medicineID": mid, "companyName": company, "productName": product or f"Product {mid}",
            "description": "made up", "substanceName": substance, "productType": ptype, "taxCriteria": tax,
            "hospitalExclusive": exclusive, "governmentDiscount": "N", "taxImunity": "N",
            "maxPrice": None if price is None else Decimal(price)}


def keep(pharmacy_id, medicine_id, quantity, discount=0, seq=1):
    return {"pharmacyID": pharmacy_id, "medicineID": medicine_id, "quantity": quantity, "discount": discount,
            "seq": seq, "updated_at": dt.datetime(2023, 1, 1) + dt.timedelta(minutes=seq)}
