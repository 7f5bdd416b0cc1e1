"""Pharmacy reports: stock value, prescriptions, product classes and lookups.

Prescription lines (contain, the largest table) are reduced to one row per
prescription before they meet any other table wherever the report allows,
so joins see prescriptions rather than lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carenet.functions.expressions import contains_ci, mean_half_up, norm_city, norm_state, norm_text, ratio
from carenet.operators.scalars import attach
from carenet.operators.ranking import rank_within, top_k
from carenet.plans.paths import scripts, stock, treatments
from carenet.sources.schemas import PRODUCT_TYPES
from carenet.sources.tables import Tables, as_tables, year_filter, years_filter


def _count():
    return F.count(F.lit(1))


def _dated_prescriptions(t: Tables, when: Column | None, pharmacy_known: bool = True) -> DataFrame:
    """Distinct prescriptions whose treatment exists (dated per ``when``)."""
    tr = treatments(t, when).select("treatmentID")
    pr = t.prescriptions().join(tr, "treatmentID", "left_semi")
    if pharmacy_known:
        pr = pr.join(t.pharmacy.select("pharmacyID"), "pharmacyID", "left_semi")
    return pr


def _named_pharmacies(t: Tables, name: str) -> DataFrame:
    return t.pharmacy.where(norm_text("pharmacyName") == F.lit(name.strip().lower()))


def inventory_value(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Per pharmacy, units in current stock, retail value and discounted value.

    Values are exact decimal sums, rounded half-up to cents at the end; the
    discount is a percentage off the price.
    """
    t = as_tables(spark, tables)
    s = stock(t)
    qty = F.col("quantity").cast("decimal(10,0)")
    retail = qty * F.col("maxPrice")
    discounted100 = retail * (F.lit(100) - F.col("discount")).cast("decimal(10,0)")
    agg = s.groupBy("pharmacyID", "pharmacyName").agg(
        F.sum("quantity").cast("long").alias("units"),
        F.sum(retail).alias("_retail"), F.sum(discounted100).alias("_disc100"))
    return agg.select("pharmacyID", "pharmacyName", "units",
                      F.round(F.col("_retail"), 2).cast("decimal(38,2)").alias("retail_value"),
                      F.round(F.col("_disc100") * F.lit(0.01).cast("decimal(2,2)"), 2)
                       .cast("decimal(38,2)").alias("discounted_value"))


def inventory_value_lines(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Per current stock line, its discounted value (quantity x price x (100-discount)/100)."""
    t = as_tables(spark, tables)
    s = stock(t)
    value100 = (F.col("quantity").cast("decimal(10,0)") * F.col("maxPrice")
                * (F.lit(100) - F.col("discount")).cast("decimal(10,0)"))
    value = F.round(value100 * F.lit(0.01).cast("decimal(2,2)"), 2).cast("decimal(38,2)")
    return s.select("pharmacyID", "medicineID", "quantity", "maxPrice", "discount", value.alias("value"))


def medicines_per_prescription(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Per pharmacy, largest, smallest and mean distinct medicines per prescription."""
    t = as_tables(spark, tables)
    pr = _dated_prescriptions(t, None)
    lines = (t.contain.select("prescriptionID", "medicineID")
             .join(t.medicine.select("medicineID"), "medicineID", "left_semi"))
    per = (lines.groupBy("prescriptionID").agg(F.count_distinct("medicineID").alias("n"))
           .join(pr.select("prescriptionID", "pharmacyID"), "prescriptionID", "inner"))
    agg = per.groupBy("pharmacyID").agg(F.max("n").cast("long").alias("max_medicines"),
                                        F.min("n").cast("long").alias("min_medicines"),
                                        F.avg("n").alias("avg_medicines"))
    return (agg.join(t.pharmacy.select("pharmacyID", "pharmacyName"), "pharmacyID", "inner")
               .select("pharmacyID", "pharmacyName", "max_medicines", "min_medicines", "avg_medicines"))


def _prescription_totals(t: Tables) -> DataFrame:
    """Per prescription with lines: total, max, min, mean line quantity."""
    return t.lines().groupBy("prescriptionID").agg(
        F.sum("quantity").cast("long").alias("total"),
        F.max("quantity").alias("max_quantity"), F.min("quantity").alias("min_quantity"),
        F.avg("quantity").alias("avg_quantity"))


def prescription_quantity_stats(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Per prescription at a known pharmacy: total, largest, smallest and mean line quantity."""
    t = as_tables(spark, tables)
    pr = (t.prescriptions().select("prescriptionID", "pharmacyID")
          .join(t.pharmacy.select("pharmacyID"), "pharmacyID", "left_semi"))
    return (_prescription_totals(t).join(pr, "prescriptionID", "inner")
            .select("pharmacyID", "prescriptionID", "total", "max_quantity", "min_quantity", "avg_quantity"))


def underserved_cities(spark: SparkSession, tables: "str | Tables", over: int = 100, k: int = 3) -> DataFrame:
    """Among cities with more than ``over`` prescriptions, the ``k`` with fewest
    pharmacies per prescription.  Idle pharmacies count."""
    t = as_tables(spark, tables)
    addr = t.address.select("addressID", norm_city("city").alias("city")).where(F.col("city").isNotNull())
    ph = t.pharmacy.select("pharmacyID", "addressID").join(addr, "addressID", "inner")
    per_pharmacy = t.prescriptions().groupBy("pharmacyID").agg(_count().alias("n"))
    per_city = (ph.join(per_pharmacy, "pharmacyID", "left")
                  .groupBy("city").agg(F.count_distinct("pharmacyID").alias("pharmacies"),
                                       F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("prescriptions"))
                  .where(F.col("prescriptions") > over)
                  .withColumn("ratio", ratio("pharmacies", "prescriptions")))
    return top_k(per_city, [F.col("ratio").asc(), F.col("city").asc()], k)


def _lines_of(t: Tables, pr: DataFrame) -> DataFrame:
    return t.lines().join(pr, "prescriptionID", "inner")


def exclusive_prescribers(spark: SparkSession, tables: "str | Tables", years=(2021, 2022)) -> DataFrame:
    """Per pharmacy, prescription lines of hospital-exclusive medicines in the years."""
    t = as_tables(spark, tables)
    pr = _dated_prescriptions(t, years_filter("date", years)).select("prescriptionID", "pharmacyID")
    excl = t.medicine.where(F.col("hospitalExclusive") == "S").select("medicineID")
    return (_lines_of(t, pr).join(excl, "medicineID", "left_semi")
            .groupBy("pharmacyID").agg(_count().alias("lines")))


def exclusive_stock(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Current stock lines of hospital-exclusive medicines, per pharmacy."""
    t = as_tables(spark, tables)
    return (stock(t).where(F.col("hospitalExclusive") == "S")
            .select("pharmacyID", "pharmacyName", "medicineID", "productName", "quantity"))


def taxed_quantity_by_pharmacy(spark: SparkSession, tables: "str | Tables", state: str = "AZ",
                               tax: str = "I", year: int = 2021) -> DataFrame:
    """Per pharmacy of a state, units prescribed in a year under one tax class."""
    t = as_tables(spark, tables)
    addr = t.address.where(norm_state("state") == F.lit(state.strip().upper())).select("addressID")
    ph = t.pharmacy.join(addr, "addressID", "left_semi").select("pharmacyID", "pharmacyName")
    tr = treatments(t, year_filter("date", year)).select("treatmentID")
    pr = (t.prescriptions().join(tr, "treatmentID", "left_semi")
          .join(ph.select("pharmacyID"), "pharmacyID", "left_semi").select("prescriptionID", "pharmacyID"))
    taxed = t.medicine.where(F.col("taxCriteria") == F.lit(tax)).select("medicineID")
    per = (_lines_of(t, pr).join(taxed, "medicineID", "left_semi")
           .groupBy("pharmacyID").agg(F.sum("quantity").cast("long").alias("quantity")))
    return per.join(ph, "pharmacyID", "inner").select("pharmacyID", "pharmacyName", "quantity")


def _type_name(col: str, names) -> Column:
    expr = None
    for code, name in enumerate(names, start=1):
        expr = (F.when(F.col(col) == code, name) if expr is None
                else expr.when(F.col(col) == code, name))
    return expr


def medicine_types_by_tax(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """Medicines whose product type fits their tax class, with the type named.

    Tax class I covers types 1-3, class II types 4-6.
    """
    t = as_tables(spark, tables)
    m = t.medicine
    fits = (((F.col("taxCriteria") == "I") & F.col("productType").isin(1, 2, 3))
            | ((F.col("taxCriteria") == "II") & F.col("productType").isin(4, 5, 6)))
    return m.where(fits).select("medicineID", _type_name("productType", PRODUCT_TYPES).alias("product_type"))


def stocked_medicine_types(spark: SparkSession, tables: "str | Tables",
                           pharmacy: str = "Harborline Mail Pharmacy") -> DataFrame:
    """Product category and derived tax class of a named pharmacy's current stock."""
    t = as_tables(spark, tables)
    ph = _named_pharmacies(t, pharmacy).select("pharmacyID")
    cur = t.current_stock().join(ph, "pharmacyID", "left_semi")
    s = cur.join(t.medicine, "medicineID", "inner")
    tax = (F.when(F.col("productType").isin(1, 2, 3), "I")
            .when(F.col("productType").isin(4, 5, 6), "II"))
    return s.select("pharmacyID", "medicineID", "productName",
                    _type_name("productType", [n.lower() for n in PRODUCT_TYPES]).alias("product_category"),
                    tax.alias("tax_category"))


def _size_tag(col: str) -> Column:
    return (F.when(F.col(col) < 20, "low quantity").when(F.col(col) < 50, "Medium Quantity")
             .otherwise("High Quantity"))


def prescription_size_tags(spark: SparkSession, tables: "str | Tables",
                           pharmacy: str = "Bellwether Apothecary") -> DataFrame:
    """Each prescription of a named pharmacy, its total quantity and size tag."""
    t = as_tables(spark, tables)
    ph = _named_pharmacies(t, pharmacy).select("pharmacyID", "pharmacyName")
    pr = t.prescriptions().join(ph, "pharmacyID", "inner").select("prescriptionID", "pharmacyID", "pharmacyName")
    totals = t.lines().join(pr.select("prescriptionID"), "prescriptionID", "left_semi") \
        .groupBy("prescriptionID").agg(F.sum("quantity").cast("long").alias("quantity"))
    return (totals.join(pr, "prescriptionID", "inner")
            .select("pharmacyID", "pharmacyName", "prescriptionID", "quantity", _size_tag("quantity").alias("tag")))


def prescription_size_tags_compact(spark: SparkSession, tables: "str | Tables",
                                   pharmacy: str = "Bellwether Apothecary") -> DataFrame:
    """The size-tag report without the pharmacy columns."""
    return prescription_size_tags(spark, tables, pharmacy).select("prescriptionID", "quantity", "tag")


def stock_discount_mismatch(spark: SparkSession, tables: "str | Tables", pharmacy: str = "Quillon Drugs") -> DataFrame:
    """A named pharmacy's stock lines whose discount contradicts the quantity held.

    Little stock (under 1000) with a high discount (30 or more), or much
    stock (7500 or more) with no discount.
    """
    t = as_tables(spark, tables)
    ph = _named_pharmacies(t, pharmacy).select("pharmacyID", "pharmacyName")
    cur = (t.current_stock().join(ph, "pharmacyID", "inner")
           .join(t.medicine.select("medicineID"), "medicineID", "left_semi"))
    q, d = F.col("quantity"), F.col("discount")
    bad = ((q < 1000) & (d >= 30)) | ((q >= 7500) & (d == 0))
    qtag = F.when(q < 1000, "low quantity").when(q >= 7500, "High Quantity")
    dtag = F.when(d >= 30, "High").when(d == 0, "None")
    return cur.where(bad).select("pharmacyID", "pharmacyName", "medicineID", "quantity",
                                 qtag.alias("quantity_tag"), "discount", dtag.alias("discount_tag"))


def exclusive_price_outliers(spark: SparkSession, tables: "str | Tables", pharmacy: str | None = None) -> DataFrame:
    """Hospital-exclusive medicines under half or over twice the mean catalogue price.

    The mean is compared exactly: price < mean / 2 is 2 * n * price < sum.
    With ``pharmacy``, only medicines in that pharmacy's current stock.
    """
    t = as_tables(spark, tables)
    m = t.medicine
    stats = (m.where(F.col("maxPrice").isNotNull())
              .agg(F.sum("maxPrice").alias("_sum"), F.count(F.lit(1)).alias("_n")))
    cand = m.where(F.col("hospitalExclusive") == "S")
    if pharmacy is not None:
        ph = _named_pharmacies(t, pharmacy).select("pharmacyID")
        held = t.current_stock().join(ph, "pharmacyID", "left_semi").select("medicineID")
        cand = cand.join(held, "medicineID", "left_semi")
    priced_n = F.col("maxPrice") * F.col("_n").cast("decimal(20,0)")
    tag = (F.when(priced_n * 2 < F.col("_sum"), "Affordable")
            .when(priced_n > F.col("_sum") * 2, "costly"))
    out = (attach(cand, stats)
           .select("medicineID", "productName", "maxPrice", tag.alias("tag")))
    return out.where(F.col("tag").isNotNull())


def prescriptions_by_year(spark: SparkSession, tables: "str | Tables", years=(2021, 2022)) -> DataFrame:
    """Per pharmacy and disease, prescriptions in each of two years side by side."""
    t = as_tables(spark, tables)
    y1, y2 = years
    s = scripts(t, years_filter("date", (y1, y2)), disease=True)
    return s.groupBy("pharmacyID", "pharmacyName", "diseaseID", "diseaseName").agg(
        F.count_if(year_filter("date", y1)).alias(f"in_{y1}"),
        F.count_if(year_filter("date", y2)).alias(f"in_{y2}"))


def exclusive_share(spark: SparkSession, tables: "str | Tables", year: int = 2022) -> DataFrame:
    """Per pharmacy, a year's prescribed units and the hospital-exclusive share."""
    t = as_tables(spark, tables)
    pr = _dated_prescriptions(t, year_filter("date", year)).select("prescriptionID", "pharmacyID")
    meds = t.medicine.select("medicineID", (F.col("hospitalExclusive") == "S").alias("_excl"))
    lines = _lines_of(t, pr).join(meds, "medicineID", "inner")
    agg = lines.groupBy("pharmacyID").agg(
        F.sum("quantity").cast("long").alias("quantity"),
        F.coalesce(F.sum(F.when(F.col("_excl"), F.col("quantity"))), F.lit(0)).cast("long")
         .alias("exclusive_quantity"))
    agg = agg.withColumn("pct", F.lit(100.0) * ratio("exclusive_quantity", "quantity"))
    return (agg.join(t.pharmacy.select("pharmacyID", "pharmacyName"), "pharmacyID", "inner")
               .select("pharmacyID", "pharmacyName", "quantity", "exclusive_quantity", "pct"))


def top_makers_of_substance(spark: SparkSession, tables: "str | Tables", text: str = "ranitidin",
                            k: int = 3) -> DataFrame:
    """The ``k`` manufacturers with most products containing a substance."""
    t = as_tables(spark, tables)
    m = t.medicine.where(contains_ci("substanceName", text))
    counts = m.groupBy("companyName").agg(_count().alias("medicines"))
    return top_k(counts, [F.col("medicines").desc(), F.col("companyName").asc()], k)


def top_stockists_of_substance(spark: SparkSession, tables: "str | Tables", text: str = "ranitidin",
                               k: int = 3) -> DataFrame:
    """The ``k`` pharmacies holding most units of medicines containing a substance."""
    t = as_tables(spark, tables)
    meds = t.medicine.where(contains_ci("substanceName", text)).select("medicineID")
    cur = t.current_stock().join(meds, "medicineID", "left_semi")
    units = (cur.groupBy("pharmacyID").agg(F.sum("quantity").cast("long").alias("units"))
             .join(t.pharmacy.select("pharmacyID", "pharmacyName"), "pharmacyID", "inner"))
    return top_k(units.select("pharmacyID", "pharmacyName", "units"),
                 [F.col("units").desc(), F.col("pharmacyID").asc()], k)


def _price_category(low, high) -> Column:
    return (F.when(F.col("maxPrice") > F.lit(high), "pricey")
             .when(F.col("maxPrice") < F.lit(low), "affordable"))


def medicine_price_extremes(spark: SparkSession, tables: "str | Tables", low=5, high=1000) -> DataFrame:
    """Medicines priced above ``high`` (pricey) or below ``low`` (affordable)."""
    t = as_tables(spark, tables)
    m = t.medicine.withColumn("category", _price_category(low, high)).where(F.col("category").isNotNull())
    return m.select("medicineID", "companyName", "productName", "description", "maxPrice", "category")


def stocked_price_extremes(spark: SparkSession, tables: "str | Tables", low=5, high=1000) -> DataFrame:
    """Pricey and affordable medicines, one row per pharmacy holding them now."""
    t = as_tables(spark, tables)
    s = stock(t).withColumn("category", _price_category(low, high)).where(F.col("category").isNotNull())
    return s.select("pharmacyID", "pharmacyName", "medicineID", "productName", "maxPrice", "category")


def _above_mean(totals: DataFrame) -> DataFrame:
    """Rows whose total exceeds the mean of all totals, compared exactly."""
    return _above(totals, totals)


def _above(rows: DataFrame, population: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose quantity exceeds the mean quantity of ``population``."""
    stats = population.agg(F.sum("quantity").cast("decimal(38,0)").alias("_sum"),
                           F.count(F.lit(1)).alias("_n"))
    return (attach(rows, stats)
            .where(F.col("quantity").cast("decimal(38,0)") * F.col("_n").cast("decimal(20,0)") > F.col("_sum"))
            .drop("_sum", "_n"))


def large_prescriptions(spark: SparkSession, tables: "str | Tables", year: int = 2022) -> DataFrame:
    """A year's prescriptions whose total quantity exceeds the mean over all prescriptions."""
    t = as_tables(spark, tables)
    pr = t.prescriptions().select("prescriptionID", "pharmacyID", "treatmentID")
    totals = (t.lines().groupBy("prescriptionID").agg(F.sum("quantity").cast("long").alias("quantity"))
              .join(pr, "prescriptionID", "inner"))
    dated = treatments(t, year_filter("date", year)).select("treatmentID")
    in_year = totals.join(dated, "treatmentID", "left_semi")
    return _above(in_year, totals).select("pharmacyID", "prescriptionID", "quantity")


def large_prescriptions_in_year(spark: SparkSession, tables: "str | Tables", year: int = 2022) -> DataFrame:
    """A year's prescriptions whose total quantity exceeds that year's mean total."""
    t = as_tables(spark, tables)
    dated = treatments(t, year_filter("date", year)).select("treatmentID")
    pr = (t.prescriptions().join(dated, "treatmentID", "left_semi")
          .select("prescriptionID", "pharmacyID"))
    totals = (t.lines().groupBy("prescriptionID").agg(F.sum("quantity").cast("long").alias("quantity"))
              .join(pr, "prescriptionID", "inner"))
    return _above_mean(totals).select("pharmacyID", "prescriptionID", "quantity")


def _disease_scripts(t: Tables, disease: str, years) -> DataFrame:
    s = scripts(t, years_filter("date", years), disease=True)
    return s.where(norm_text("diseaseName") == F.lit(disease.strip().lower()))


def top_pharmacies_for_disease(spark: SparkSession, tables: "str | Tables", disease: str = "Asthma",
                               years=(2021, 2022), k: int = 3) -> DataFrame:
    """The ``k`` pharmacies filling most prescriptions for a disease, years pooled."""
    t = as_tables(spark, tables)
    s = _disease_scripts(t, disease, years)
    counts = s.groupBy("pharmacyID", "pharmacyName").agg(
        F.max("diseaseName").alias("diseaseName"), _count().alias("prescriptions"))
    return top_k(counts.select("diseaseName", "pharmacyID", "pharmacyName", "prescriptions"),
                 [F.col("prescriptions").desc(), F.col("pharmacyID").asc()], k)


def _dense_top(counts: DataFrame, k: int, rank_name: str) -> DataFrame:
    return rank_within(counts, [], [F.col("prescriptions").desc()], k, dense=True, name=rank_name)


def shared_top_pharmacies(spark: SparkSession, tables: "str | Tables", disease_a: str = "Asthma",
                          disease_b: str = "Psoriasis", years=(2021, 2022), k: int = 3) -> DataFrame:
    """Pharmacies in the top ``k`` dense ranks for two diseases at once."""
    t = as_tables(spark, tables)

    def ranked(disease: str, suffix: str) -> DataFrame:
        c = _disease_scripts(t, disease, years).groupBy("pharmacyID", "pharmacyName") \
            .agg(_count().alias("prescriptions"))
        r = _dense_top(c, k, f"rank_{suffix}")
        return r.select("pharmacyID", "pharmacyName", F.col(f"rank_{suffix}").cast("int"),
                        F.col("prescriptions").alias(f"prescriptions_{suffix}"))

    a = ranked(disease_a, "a")
    b = ranked(disease_b, "b").drop("pharmacyName")
    return a.join(b, "pharmacyID", "inner").select(
        "pharmacyID", "pharmacyName", "rank_a", "prescriptions_a", "rank_b", "prescriptions_b")


def persistent_top_pharmacies(spark: SparkSession, tables: "str | Tables", disease: str = "Asthma",
                              years=(2021, 2022), k: int = 3) -> DataFrame:
    """Pharmacies in the top ``k`` dense ranks for a disease in each of two years."""
    t = as_tables(spark, tables)
    out = None
    for y in years:
        c = _disease_scripts(t, disease, [y]).groupBy("pharmacyID", "pharmacyName") \
            .agg(_count().alias("prescriptions"))
        r = _dense_top(c, k, "_rank").select("pharmacyID", "pharmacyName",
                                              F.col("prescriptions").alias(f"prescriptions_{y}"))
        out = r if out is None else out.join(r.drop("pharmacyName"), "pharmacyID", "inner")
    return out


def find_pharmacies(spark: SparkSession, tables: "str | Tables", product: str = "Calmora 20 mg tablets",
                    company: str | None = None) -> DataFrame:
    """Pharmacies holding a named product in current stock (any quantity)."""
    t = as_tables(spark, tables)
    meds = t.medicine.where(norm_text("productName") == F.lit(product.strip().lower()))
    if company is not None:
        meds = meds.where(norm_text("companyName") == F.lit(company.strip().lower()))
    cur = t.current_stock().join(meds.select("medicineID"), "medicineID", "left_semi")
    return (cur.join(t.pharmacy.select("pharmacyID", "pharmacyName", "phone"), "pharmacyID", "inner")
            .select("pharmacyID", "pharmacyName", "phone", "medicineID"))


def _mean_costs(t: Tables, prescriptions: DataFrame, keys: list[str]) -> DataFrame:
    """Mean cost of ``prescriptions`` (prescriptionID and ``keys``) per key: the mean of their mean unit prices."""
    priced = t.medicine.where(F.col("maxPrice").isNotNull()).select("medicineID", "maxPrice")
    lines = t.lines().join(prescriptions, "prescriptionID", "inner").join(priced, "medicineID", "inner")
    per = lines.groupBy("prescriptionID", *keys).agg(F.sum("maxPrice").alias("_s"), _count().alias("_n"))
    per = per.select(*keys, (F.col("_s").cast("decimal(38,18)") / F.col("_n").cast("decimal(20,0)"))
                     .cast("decimal(38,18)").alias("_mean"))
    agg = per.groupBy(*keys).agg(F.sum("_mean").cast("decimal(38,18)").alias("_total"), _count().alias("_count"))
    return agg.select(*keys, mean_half_up("_total", "_count", 18, 3, 15).alias("cost"))


def average_prescription_cost(spark: SparkSession, tables: "str | Tables",
                              pharmacy_id: int = 1099511627777, year: int = 2022) -> DataFrame:
    """A pharmacy's mean prescription cost in a year (one row).

    Per prescription the plain mean unit price of its priced lines, then the
    plain mean of those, rounded half-up to three decimals.
    """
    t = as_tables(spark, tables)
    dated = treatments(t, year_filter("date", year)).select("treatmentID")
    pr = (t.prescriptions().where(F.col("pharmacyID") == F.lit(pharmacy_id))
          .join(dated, "treatmentID", "left_semi").select("prescriptionID"))
    return _mean_costs(t, pr, [])


def prescription_costs(spark: SparkSession, tables: "str | Tables") -> DataFrame:
    """The mean prescription cost of every pharmacy and year, as :func:`average_prescription_cost` has it for one."""
    t = as_tables(spark, tables)
    dated = treatments(t).select("treatmentID", F.year("date").alias("year"))
    pr = t.prescriptions().join(dated, "treatmentID", "inner").select("prescriptionID", "pharmacyID", "year")
    return _mean_costs(t, pr, ["pharmacyID", "year"])


def top_pharmacies_by_disease(spark: SparkSession, tables: "str | Tables", years=(2021, 2022), k: int = 3) -> DataFrame:
    """For every disease name, trimmed and lower-cased, the ``k`` pharmacies filling most prescriptions for it.

    One pass over the prescriptions gives what :func:`top_pharmacies_for_disease` gives for one disease.
    """
    t = as_tables(spark, tables)
    s = scripts(t, years_filter("date", years), disease=True).withColumn("disease", norm_text("diseaseName"))
    counts = s.groupBy("disease", "pharmacyID").agg(_count().alias("prescriptions"))
    best = Window.partitionBy("disease").orderBy(F.desc("prescriptions"), "pharmacyID")
    return counts.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k)


def average_stock_price(spark: SparkSession, tables: "str | Tables",
                        pharmacy_id: int = 1099511627777) -> DataFrame:
    """Mean discounted unit price over a pharmacy's current stock lines (one row)."""
    t = as_tables(spark, tables)
    cur = t.current_stock().where(F.col("pharmacyID") == F.lit(pharmacy_id))
    priced = t.medicine.where(F.col("maxPrice").isNotNull()).select("medicineID", "maxPrice")
    lines = cur.join(priced, "medicineID", "inner")
    unit100 = F.col("maxPrice") * (F.lit(100) - F.col("discount")).cast("decimal(10,0)")
    agg = lines.agg(F.sum(unit100).alias("_total100"), _count().alias("_count"))
    return agg.select(mean_half_up(F.col("_total100") * F.lit(0.01).cast("decimal(2,2)"),
                                   "_count", 4, 3, 15).alias("cost"))


# ---- reference SQL (DuckDB, tables as views under their names) ----------

_CUR = """SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pharmacyID, medicineID ORDER BY seq DESC) AS rn FROM keep)
  WHERE rn = 1"""
_STOCK = f"""cur AS ({_CUR}),
s AS (SELECT cur.*, ph.pharmacyName, ph.phone, m.* EXCLUDE (medicineID)
      FROM cur JOIN pharmacy ph USING (pharmacyID) JOIN medicine m USING (medicineID))"""
_PR = "SELECT DISTINCT prescriptionID, pharmacyID, treatmentID FROM prescription"
_LINES = "SELECT DISTINCT * FROM contain"


def _dated(years: str) -> str:
    return f"""pr AS (SELECT * FROM ({_PR}) WHERE pharmacyID IN (SELECT pharmacyID FROM pharmacy)
           AND treatmentID IN (SELECT treatmentID FROM treatment WHERE year(date) IN ({years})))"""


INVENTORY_VALUE_SQL = f"""
WITH {_STOCK}
SELECT pharmacyID, pharmacyName, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(round(sum(quantity * maxPrice), 2) AS DECIMAL(38,2)) AS retail_value,
       CAST(round(sum(quantity * maxPrice * (100 - discount)) * 0.01, 2) AS DECIMAL(38,2)) AS discounted_value
FROM s GROUP BY 1, 2
"""

INVENTORY_VALUE_LINES_SQL = f"""
WITH {_STOCK}
SELECT pharmacyID, medicineID, quantity, maxPrice, discount,
       CAST(round(quantity * maxPrice * (100 - discount) * 0.01, 2) AS DECIMAL(38,2)) AS value
FROM s
"""

MEDICINES_PER_PRESCRIPTION_SQL = f"""
WITH pr AS (SELECT * FROM ({_PR}) WHERE pharmacyID IN (SELECT pharmacyID FROM pharmacy)
            AND treatmentID IN (SELECT treatmentID FROM treatment)),
n AS (SELECT c.prescriptionID, count(DISTINCT c.medicineID) AS n FROM contain c
      JOIN medicine m USING (medicineID) GROUP BY 1)
SELECT pr.pharmacyID, ph.pharmacyName, max(n) AS max_medicines, min(n) AS min_medicines, avg(n) AS avg_medicines
FROM pr JOIN n USING (prescriptionID) JOIN pharmacy ph USING (pharmacyID) GROUP BY 1, 2
"""

PRESCRIPTION_QUANTITY_STATS_SQL = f"""
WITH pr AS (SELECT * FROM ({_PR}) WHERE pharmacyID IN (SELECT pharmacyID FROM pharmacy)), l AS ({_LINES})
SELECT pr.pharmacyID, prescriptionID, CAST(sum(quantity) AS BIGINT) AS total, max(quantity) AS max_quantity,
       min(quantity) AS min_quantity, avg(quantity) AS avg_quantity
FROM pr JOIN l USING (prescriptionID) GROUP BY 1, 2
"""

UNDERSERVED_CITIES_SQL = f"""
WITH ph AS (SELECT p.pharmacyID, lower(trim(a.city)) AS city FROM pharmacy p JOIN address a USING (addressID)
            WHERE a.city IS NOT NULL),
pr AS ({_PR}),
c AS (SELECT city, count(DISTINCT ph.pharmacyID) AS pharmacies, count(DISTINCT pr.prescriptionID) AS prescriptions
      FROM ph LEFT JOIN pr USING (pharmacyID) GROUP BY 1)
SELECT city, pharmacies, prescriptions, pharmacies / prescriptions AS ratio FROM c
WHERE prescriptions > 100 ORDER BY ratio, city LIMIT 3
"""

EXCLUSIVE_PRESCRIBERS_SQL = f"""
WITH {_dated('2021, 2022')}, l AS ({_LINES})
SELECT pr.pharmacyID, count(*) AS lines FROM pr JOIN l USING (prescriptionID) JOIN medicine m USING (medicineID)
WHERE m.hospitalExclusive = 'S' GROUP BY 1
"""

EXCLUSIVE_STOCK_SQL = f"""
WITH {_STOCK}
SELECT pharmacyID, pharmacyName, medicineID, productName, quantity FROM s WHERE hospitalExclusive = 'S'
"""

TAXED_QUANTITY_BY_PHARMACY_SQL = f"""
WITH ph AS (SELECT p.* FROM pharmacy p JOIN address a USING (addressID) WHERE upper(trim(a.state)) = 'AZ'),
pr AS (SELECT * FROM ({_PR}) WHERE treatmentID IN (SELECT treatmentID FROM treatment WHERE year(date) = 2021)),
l AS ({_LINES})
SELECT ph.pharmacyID, ph.pharmacyName, CAST(sum(l.quantity) AS BIGINT) AS quantity
FROM ph JOIN pr USING (pharmacyID) JOIN l USING (prescriptionID) JOIN medicine m USING (medicineID)
WHERE m.taxCriteria = 'I' GROUP BY 1, 2
"""

MEDICINE_TYPES_BY_TAX_SQL = """
SELECT medicineID, CASE productType WHEN 1 THEN 'Generic' WHEN 2 THEN 'Patent' WHEN 3 THEN 'Reference'
                   WHEN 4 THEN 'Similar' WHEN 5 THEN 'New' WHEN 6 THEN 'Specific' END AS product_type
FROM medicine
WHERE (taxCriteria = 'I' AND productType IN (1, 2, 3)) OR (taxCriteria = 'II' AND productType IN (4, 5, 6))
"""

STOCKED_MEDICINE_TYPES_SQL = f"""
WITH {_STOCK}
SELECT pharmacyID, medicineID, productName,
       CASE productType WHEN 1 THEN 'generic' WHEN 2 THEN 'patent' WHEN 3 THEN 'reference' WHEN 4 THEN 'similar'
            WHEN 5 THEN 'new' WHEN 6 THEN 'specific' WHEN 7 THEN 'biological' WHEN 8 THEN 'dinamized' END
         AS product_category,
       CASE WHEN productType IN (1, 2, 3) THEN 'I' WHEN productType IN (4, 5, 6) THEN 'II' END AS tax_category
FROM s WHERE lower(trim(pharmacyName)) = 'harborline mail pharmacy'
"""

_SIZE = f"""ph AS (SELECT * FROM pharmacy WHERE lower(trim(pharmacyName)) = 'bellwether apothecary'),
pr AS ({_PR}), l AS ({_LINES}),
q AS (SELECT ph.pharmacyID, ph.pharmacyName, pr.prescriptionID, CAST(sum(l.quantity) AS BIGINT) AS quantity
      FROM ph JOIN pr USING (pharmacyID) JOIN l USING (prescriptionID) GROUP BY 1, 2, 3)"""
_TAG = """CASE WHEN quantity < 20 THEN 'low quantity' WHEN quantity < 50 THEN 'Medium Quantity'
            ELSE 'High Quantity' END"""

PRESCRIPTION_SIZE_TAGS_SQL = f"""
WITH {_SIZE}
SELECT pharmacyID, pharmacyName, prescriptionID, quantity, {_TAG} AS tag FROM q
"""

PRESCRIPTION_SIZE_TAGS_COMPACT_SQL = f"""
WITH {_SIZE}
SELECT prescriptionID, quantity, {_TAG} AS tag FROM q
"""

STOCK_DISCOUNT_MISMATCH_SQL = f"""
WITH {_STOCK}
SELECT pharmacyID, pharmacyName, medicineID, quantity,
       CASE WHEN quantity < 1000 THEN 'low quantity' WHEN quantity >= 7500 THEN 'High Quantity' END AS quantity_tag,
       discount, CASE WHEN discount >= 30 THEN 'High' WHEN discount = 0 THEN 'None' END AS discount_tag
FROM s WHERE lower(trim(pharmacyName)) = 'quillon drugs'
  AND ((quantity < 1000 AND discount >= 30) OR (quantity >= 7500 AND discount = 0))
"""

EXCLUSIVE_PRICE_OUTLIERS_SQL = """
WITH st AS (SELECT sum(maxPrice) AS total, count(*) AS n FROM medicine WHERE maxPrice IS NOT NULL),
c AS (SELECT m.medicineID, m.productName, m.maxPrice,
             CASE WHEN m.maxPrice * st.n * 2 < st.total THEN 'Affordable'
                  WHEN m.maxPrice * st.n > st.total * 2 THEN 'costly' END AS tag
      FROM medicine m, st WHERE m.hospitalExclusive = 'S')
SELECT * FROM c WHERE tag IS NOT NULL
"""

PRESCRIPTIONS_BY_YEAR_SQL = f"""
WITH pr AS ({_PR}), t AS (SELECT DISTINCT * FROM treatment)
SELECT ph.pharmacyID, ph.pharmacyName, d.diseaseID, d.diseaseName,
       count_if(year(t.date) = 2021) AS in_2021, count_if(year(t.date) = 2022) AS in_2022
FROM pr JOIN t USING (treatmentID) JOIN pharmacy ph ON ph.pharmacyID = pr.pharmacyID
JOIN disease d ON d.diseaseID = t.diseaseID
WHERE year(t.date) IN (2021, 2022) GROUP BY 1, 2, 3, 4
"""

EXCLUSIVE_SHARE_SQL = f"""
WITH {_dated('2022')}, l AS ({_LINES}),
x AS (SELECT pr.pharmacyID, CAST(sum(l.quantity) AS BIGINT) AS quantity,
             CAST(coalesce(sum(CASE WHEN m.hospitalExclusive = 'S' THEN l.quantity END), 0) AS BIGINT)
               AS exclusive_quantity
      FROM pr JOIN l USING (prescriptionID) JOIN medicine m USING (medicineID) GROUP BY 1)
SELECT x.pharmacyID, ph.pharmacyName, quantity, exclusive_quantity,
       100.0 * exclusive_quantity / NULLIF(quantity, 0) AS pct
FROM x JOIN pharmacy ph USING (pharmacyID)
"""

TOP_MAKERS_OF_SUBSTANCE_SQL = """
SELECT companyName, count(*) AS medicines FROM medicine WHERE lower(substanceName) LIKE '%ranitidin%'
GROUP BY 1 ORDER BY medicines DESC, companyName LIMIT 3
"""

TOP_STOCKISTS_OF_SUBSTANCE_SQL = f"""
WITH {_STOCK}
SELECT pharmacyID, pharmacyName, CAST(sum(quantity) AS BIGINT) AS units FROM s
WHERE lower(substanceName) LIKE '%ranitidin%' GROUP BY 1, 2 ORDER BY units DESC, pharmacyID LIMIT 3
"""

MEDICINE_PRICE_EXTREMES_SQL = """
SELECT medicineID, companyName, productName, description, maxPrice,
       CASE WHEN maxPrice > 1000 THEN 'pricey' ELSE 'affordable' END AS category
FROM medicine WHERE maxPrice > 1000 OR maxPrice < 5
"""

STOCKED_PRICE_EXTREMES_SQL = f"""
WITH {_STOCK}
SELECT pharmacyID, pharmacyName, medicineID, productName, maxPrice,
       CASE WHEN maxPrice > 1000 THEN 'pricey' ELSE 'affordable' END AS category
FROM s WHERE maxPrice > 1000 OR maxPrice < 5
"""

LARGE_PRESCRIPTIONS_SQL = f"""
WITH pr AS ({_PR}), l AS ({_LINES}),
tot AS (SELECT pr.pharmacyID, pr.prescriptionID, pr.treatmentID, CAST(sum(l.quantity) AS BIGINT) AS quantity
        FROM pr JOIN l USING (prescriptionID) GROUP BY 1, 2, 3)
SELECT pharmacyID, prescriptionID, quantity FROM tot
WHERE treatmentID IN (SELECT treatmentID FROM treatment WHERE year(date) = 2022)
  AND quantity * (SELECT count(*) FROM tot) > (SELECT sum(quantity) FROM tot)
"""

LARGE_PRESCRIPTIONS_IN_YEAR_SQL = f"""
WITH pr AS ({_PR}), l AS ({_LINES}),
tot AS (SELECT pr.pharmacyID, pr.prescriptionID, CAST(sum(l.quantity) AS BIGINT) AS quantity
        FROM pr JOIN l USING (prescriptionID)
        WHERE pr.treatmentID IN (SELECT treatmentID FROM treatment WHERE year(date) = 2022) GROUP BY 1, 2)
SELECT pharmacyID, prescriptionID, quantity FROM tot
WHERE quantity * (SELECT count(*) FROM tot) > (SELECT sum(quantity) FROM tot)
"""

_DISEASE_SCRIPTS = f"""pr AS ({_PR}), t AS (SELECT DISTINCT * FROM treatment),
ds AS (SELECT pr.prescriptionID, ph.pharmacyID, ph.pharmacyName, d.diseaseName, year(t.date) AS yr
       FROM pr JOIN t USING (treatmentID) JOIN pharmacy ph ON ph.pharmacyID = pr.pharmacyID
       JOIN disease d ON d.diseaseID = t.diseaseID WHERE year(t.date) IN (2021, 2022))"""

TOP_PHARMACIES_FOR_DISEASE_SQL = f"""
WITH {_DISEASE_SCRIPTS}
SELECT max(diseaseName) AS diseaseName, pharmacyID, pharmacyName, count(*) AS prescriptions
FROM ds WHERE lower(trim(diseaseName)) = 'asthma' GROUP BY 2, 3 ORDER BY prescriptions DESC, pharmacyID LIMIT 3
"""

SHARED_TOP_PHARMACIES_SQL = f"""
WITH {_DISEASE_SCRIPTS},
c AS (SELECT lower(trim(diseaseName)) AS dn, pharmacyID, pharmacyName, count(*) AS prescriptions
      FROM ds GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(dense_rank() OVER (PARTITION BY dn ORDER BY prescriptions DESC) AS INT) AS rk FROM c)
SELECT a.pharmacyID, a.pharmacyName, a.rk AS rank_a, a.prescriptions AS prescriptions_a,
       b.rk AS rank_b, b.prescriptions AS prescriptions_b
FROM r a JOIN r b ON a.pharmacyID = b.pharmacyID
WHERE a.dn = 'asthma' AND b.dn = 'psoriasis' AND a.rk <= 3 AND b.rk <= 3
"""

PERSISTENT_TOP_PHARMACIES_SQL = f"""
WITH {_DISEASE_SCRIPTS},
c AS (SELECT yr, pharmacyID, pharmacyName, count(*) AS prescriptions FROM ds
      WHERE lower(trim(diseaseName)) = 'asthma' GROUP BY 1, 2, 3),
r AS (SELECT *, dense_rank() OVER (PARTITION BY yr ORDER BY prescriptions DESC) AS rk FROM c)
SELECT a.pharmacyID, a.pharmacyName, a.prescriptions AS prescriptions_2021, b.prescriptions AS prescriptions_2022
FROM r a JOIN r b ON a.pharmacyID = b.pharmacyID
WHERE a.yr = 2021 AND b.yr = 2022 AND a.rk <= 3 AND b.rk <= 3
"""

FIND_PHARMACIES_SQL = f"""
WITH {_STOCK}
SELECT pharmacyID, pharmacyName, phone, medicineID FROM s WHERE lower(trim(productName)) = 'calmora 20 mg tablets'
"""

AVERAGE_PRESCRIPTION_COST_SQL = f"""
WITH pr AS (SELECT * FROM ({_PR}) WHERE pharmacyID = 1099511627777
            AND treatmentID IN (SELECT treatmentID FROM treatment WHERE year(date) = 2022)),
l AS ({_LINES}),
per AS (SELECT pr.prescriptionID, avg(m.maxPrice) AS mean_price
        FROM pr JOIN l USING (prescriptionID) JOIN medicine m USING (medicineID)
        WHERE m.maxPrice IS NOT NULL GROUP BY 1)
SELECT CAST(round(avg(mean_price), 3) AS DECIMAL(15,3)) AS cost FROM per
"""

AVERAGE_STOCK_PRICE_SQL = f"""
WITH cur AS ({_CUR})
SELECT CAST(round(avg(m.maxPrice * (100 - cur.discount) * 0.01), 3) AS DECIMAL(15,3)) AS cost
FROM cur JOIN medicine m USING (medicineID) WHERE cur.pharmacyID = 1099511627777 AND m.maxPrice IS NOT NULL
"""
