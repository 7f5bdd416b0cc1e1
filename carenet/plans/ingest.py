"""Clean snapshot ingest and the nightly refresh of every report.

Ingest reads the twelve raw tables with their declared schemas, removes
exact repeats, resolves insurance plans to one row per code, and splits the
remaining rows into a clean table and a quarantine (rows breaking a
not-null or length rule, or referencing a missing parent row).  Each table's
flagged rows are written once to the checkpoint folder, so the clean and
quarantine writes read the same rows and lineage is cut.

Each run writes to a folder of its own, which becomes the current snapshot
once all tables are written: a run that stops half-way leaves the current
snapshot as it was and can simply be started again.

The nightly refresh ingests, then runs every report with its default
parameters on the clean tables and writes each result to its own folder
beside them.  Repeats are removed once for all reports (``prepared/``), and a
few reports run at a time.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carenet.operators.scalars import attach
from carenet.plans import care, diseases, insurance, patients, pharmacies, quality, research, supply, totals, trends
from carenet.session import checkpoint_root, scratch_path, side_by_side
from carenet.sources.io import current_folder, new_folder, publish
from carenet.sources.schemas import FOREIGN_KEYS, MAX_LENGTH, NOT_NULL, TABLE_NAMES
from carenet.sources.tables import Tables, as_tables, latest_by


def _deduplicated(t: Tables, name: str) -> DataFrame:
    df = t.raw[name].distinct()
    if name == "insuranceplan":
        df = latest_by(df, ["uin"], "dump_line").select(*t.raw[name].columns)
    return df


def _flag(t: Tables, name: str, df: DataFrame) -> DataFrame:
    """Add ``failed_rules``: the names of the rules a row breaks (empty if none).

    References are checked by value: those that no parent row has are written
    first, so that Spark knows how many there are.  While they are few, they are
    broadcast and the table's rows stay where they are.
    """
    checks = []
    for col in NOT_NULL.get(name, ()):
        checks.append(F.when(F.col(col).isNull(), F.lit(f"not_null:{col}")))
    for (tab, col), limit in MAX_LENGTH.items():
        if tab == name:
            checks.append(F.when(F.char_length(F.col(col)) > limit, F.lit(f"max_length:{col}")))
    for child, column, parent, pcol in FOREIGN_KEYS:
        if child != name:
            continue
        flag, path = f"_no_{column}", scratch_path(t.spark, f"orphans-{child}-{column}")
        quality.orphan_values(t, child, column, parent, pcol).write.parquet(path)
        orphans = t.spark.read.schema(df.select(F.col(column).alias("_v")).schema).parquet(path).withColumnRenamed("_v", flag)
        # Rows without a reference match nothing; a hash of the row spreads them over all tasks.
        own = F.coalesce(df[column], F.xxhash64(*[df[c] for c in t.raw[name].columns]).cast(df.schema[column].dataType))
        df = df.join(orphans, (own == orphans[flag]) & df[column].isNotNull(), "left")
        checks.append(F.when(F.col(flag).isNotNull(), F.lit(f"foreign_key:{column}")))
    flagged = df.withColumn("failed_rules", F.filter(F.array(*checks), lambda x: x.isNotNull()))
    return flagged.select(*t.raw[name].columns, "failed_rules")


def ingest_clean_snapshot(spark: SparkSession, tables: "str | Tables", out_path: str | None = None) -> DataFrame:
    """Write clean and quarantined tables as the current snapshot under ``out_path``; report counts per table.

    A snapshot holds ``clean/<table>.parquet`` (the source columns, unchanged)
    and ``quarantine/<table>.parquet`` (plus table_name and failed_rules);
    :func:`clean_tables` reads the current one.  Earlier snapshots stay.  The
    default ``out_path`` is a new folder under the checkpoint root.
    """
    t = as_tables(spark, tables)
    checkpoint_root(spark)
    path = out_path or scratch_path(spark, "clean-snapshot")
    out = new_folder(path)

    def split(name: str) -> DataFrame:
        flagged = _flag(t, name, _deduplicated(t, name)).checkpoint(eager=True)
        clean = flagged.where(F.size("failed_rules") == 0).drop("failed_rules")
        bad = flagged.where(F.size("failed_rules") > 0).withColumn("table_name", F.lit(name))
        clean.write.mode("errorifexists").parquet(os.path.join(out, "clean", f"{name}.parquet"))
        bad.write.mode("errorifexists").parquet(os.path.join(out, "quarantine", f"{name}.parquet"))
        read = t.raw[name].agg(F.count(F.lit(1)).alias("rows_read"))
        counts = flagged.agg(F.count_if(F.size("failed_rules") == 0).alias("rows_written"),
                             F.count_if(F.size("failed_rules") > 0).alias("rows_quarantined"))
        return attach(read, counts).select(F.lit(name).alias("table_name"), "*")

    rows = side_by_side(split, TABLE_NAMES)
    publish(spark, path, out)
    return reduce(DataFrame.unionByName, rows)


def clean_tables(spark: SparkSession, path: str) -> Tables | None:
    """The clean tables of the current snapshot under ``path`` (None if no run has finished)."""
    folder = current_folder(spark, path)
    return None if folder is None else Tables.load(spark, os.path.join(folder, "clean"))


# Every report with its default parameters, as the nightly refresh runs them.
REPORTS = {
    "treatments_by_age_band": patients.treatments_by_age_band,
    "treatments_by_age": patients.treatments_by_age,
    "treatments_by_current_age": patients.treatments_by_current_age,
    "repeat_patients": patients.repeat_patients,
    "patient_cohorts": patients.patient_cohorts,
    "top_cohort_per_disease": patients.top_cohort_per_disease,
    "claim_ratio_by_gender": patients.claim_ratio_by_gender,
    "people_per_patient_by_state": patients.people_per_patient_by_state,
    "patient_share_by_city": patients.patient_share_by_city,
    "city_entity_counts": patients.city_entity_counts,
    "approx_patients_by_state_year": patients.approx_patients_by_state_year,
    "disease_gender_ratio": diseases.disease_gender_ratio,
    "disease_gender_ratio_in_year": diseases.disease_gender_ratio_in_year,
    "disease_gender_report": diseases.disease_gender_report,
    "disease_claim_level": diseases.disease_claim_level,
    "claims_by_disease_name": diseases.claims_by_disease_name,
    "household_clusters": diseases.household_clusters,
    "top_disease_per_city": diseases.top_disease_per_city,
    "top_disease_per_city_summary": diseases.top_disease_per_city_summary,
    "top_cities_per_disease": diseases.top_cities_per_disease,
    "top_diseases_per_city": diseases.top_diseases_per_city,
    "disease_extremes_by_state": diseases.disease_extremes_by_state,
    "disease_extremes_by_state_single": diseases.disease_extremes_by_state_single,
    "disease_extreme_pairs": diseases.disease_extreme_pairs,
    "claim_ratio_by_state": diseases.claim_ratio_by_state,
    "unclaimed_share_by_state": diseases.unclaimed_share_by_state,
    "top_disease_in_state": diseases.top_disease_in_state,
    "treated_in_city": diseases.treated_in_city,
    "inventory_value": pharmacies.inventory_value,
    "inventory_value_lines": pharmacies.inventory_value_lines,
    "medicines_per_prescription": pharmacies.medicines_per_prescription,
    "prescription_quantity_stats": pharmacies.prescription_quantity_stats,
    "underserved_cities": pharmacies.underserved_cities,
    "exclusive_prescribers": pharmacies.exclusive_prescribers,
    "exclusive_stock": pharmacies.exclusive_stock,
    "taxed_quantity_by_pharmacy": pharmacies.taxed_quantity_by_pharmacy,
    "medicine_types_by_tax": pharmacies.medicine_types_by_tax,
    "stocked_medicine_types": pharmacies.stocked_medicine_types,
    "prescription_size_tags": pharmacies.prescription_size_tags,
    "prescription_size_tags_compact": pharmacies.prescription_size_tags_compact,
    "stock_discount_mismatch": pharmacies.stock_discount_mismatch,
    "exclusive_price_outliers": pharmacies.exclusive_price_outliers,
    "prescriptions_by_year": pharmacies.prescriptions_by_year,
    "exclusive_share": pharmacies.exclusive_share,
    "top_makers_of_substance": pharmacies.top_makers_of_substance,
    "top_stockists_of_substance": pharmacies.top_stockists_of_substance,
    "medicine_price_extremes": pharmacies.medicine_price_extremes,
    "stocked_price_extremes": pharmacies.stocked_price_extremes,
    "large_prescriptions": pharmacies.large_prescriptions,
    "large_prescriptions_in_year": pharmacies.large_prescriptions_in_year,
    "top_pharmacies_for_disease": pharmacies.top_pharmacies_for_disease,
    "shared_top_pharmacies": pharmacies.shared_top_pharmacies,
    "persistent_top_pharmacies": pharmacies.persistent_top_pharmacies,
    "find_pharmacies": pharmacies.find_pharmacies,
    "average_prescription_cost": pharmacies.average_prescription_cost,
    "average_stock_price": pharmacies.average_stock_price,
    "plan_extremes_by_disease": insurance.plan_extremes_by_disease,
    "plan_claim_counts": insurance.plan_claim_counts,
    "plan_extremes_by_company": insurance.plan_extremes_by_company,
    "plan_extremes_by_company_wide": insurance.plan_extremes_by_company_wide,
    "insurer_target_states": insurance.insurer_target_states,
    "plan_leaderboard": insurance.plan_leaderboard,
    "insurer_plan_performance": insurance.insurer_plan_performance,
    "state_insurer_recommendation": insurance.state_insurer_recommendation,
    "state_insurer_recommendation_mean": insurance.state_insurer_recommendation_mean,
    "average_claim_balance": insurance.average_claim_balance,
    "average_claim_balance_like": insurance.average_claim_balance_like,
    "disease_state_gender_totals": totals.disease_state_gender_totals,
    "plan_year_totals": totals.plan_year_totals,
    "state_disease_totals": totals.state_disease_totals,
    "pharmacy_disease_totals": totals.pharmacy_disease_totals,
    "disease_gender_totals": totals.disease_gender_totals,
    "disease_gender_totals_wide": totals.disease_gender_totals_wide,
    "conform_columns": quality.conform_columns,
    "check_unique_keys": quality.check_unique_keys,
    "check_foreign_keys": quality.check_foreign_keys,
    "claim_balance_by_state_year": trends.claim_balance_by_state_year,
    "stock_movements_by_pharmacy_month": trends.stock_movements_by_pharmacy_month,
    "unclaimed_prescriptions_by_year": trends.unclaimed_prescriptions_by_year,
    "disease_outbreaks": care.disease_outbreaks,
    "care_episodes": care.care_episodes,
    "patient_pathways": care.patient_pathways,
    "stock_outages": supply.stock_outages,
    "stock_reconciliation": supply.stock_reconciliation,
    "reorder_list": supply.reorder_list,
    "co_prescribed_medicines": supply.co_prescribed_medicines,
    "patient_summary": research.patient_summary,
    "deidentified_treatments": research.deidentified_treatments,
    "claims_to_audit": research.claims_to_audit,
    "duplicate_patients": patients.duplicate_patients,
    "treatment_forecast": care.treatment_forecast,
}


def nightly_report_refresh(spark: SparkSession, tables: "str | Tables", out_path: str | None = None) -> DataFrame:
    """Ingest a clean snapshot, run every report on it and write each result.

    Results go to ``reports/<report>`` in the snapshot's folder under
    ``out_path`` (default: a new folder under the checkpoint root); returns
    one row per report with the folder and the number of rows written.
    """
    path = out_path or scratch_path(spark, "nightly")
    ingest_clean_snapshot(spark, tables, path)
    clean, out = clean_tables(spark, path), current_folder(spark, path)
    clean = clean.prepared(os.path.join(out, "prepared"))

    def refresh(name: str) -> DataFrame:
        folder = os.path.join(out, "reports", name)
        REPORTS[name](spark, clean).write.mode("errorifexists").parquet(folder)
        return (spark.read.parquet(folder).agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("report"), F.lit(folder).alias("path"), "rows"))

    return reduce(DataFrame.unionByName, side_by_side(refresh, REPORTS))
