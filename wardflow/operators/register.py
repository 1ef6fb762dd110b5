"""A register of persons, from patient rows that were entered more than once and in different ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import blank_as_null


def _digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^0-9]", "")


def has_person_number(ssn: str = "ssn") -> Column:
    """True where an ssn has nine digits, whatever stands between them."""
    return F.coalesce(F.length(_digits(F.col(ssn))) == 9, F.lit(False))


def patient_register(patient: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One entry per person with every name, address and telephone on record; and the rows without a nine-digit ssn.

    Texts lose spaces at both ends, a zip what follows its first ``-`` and a telephone all but digits; an empty text is a
    missing one. Short zips get their leading zeros back. Case and accents tell values apart. Each list holds distinct values
    in order, missing parts first; names and addresses of which every part is missing are left out. A list is never null.
    """
    known = has_person_number()
    clean = {x: F.trim(F.col(x)) for x in ("first_name", "last_name", "street", "town", "zip", "telephone")}
    clean["zip"] = F.substring_index(clean["zip"], "-", 1)
    clean["telephone"] = _digits(clean["telephone"])
    clean = {name: blank_as_null(x) for name, x in clean.items()}
    clean["zip"] = F.when(F.length(clean["zip"]) < 5, F.lpad(clean["zip"], 5, "0")).otherwise(clean["zip"])
    rows = patient.where(known).select(_digits(F.col("ssn")).alias("ssn"), *[x.alias(name) for name, x in clean.items()])

    def recorded(*parts: str) -> Column:
        """Distinct values of some columns together, but for those without any part."""
        return F.sort_array(F.collect_set(F.when(F.coalesce(*parts).isNotNull(), F.struct(*parts))))

    register = rows.groupBy("ssn").agg(
        recorded("first_name", "last_name").alias("names"),
        recorded("street", "town", "zip").alias("addresses"),
        F.sort_array(F.collect_set("telephone")).alias("telephones"),
        F.count(F.lit(1)).alias("record_count"),
    )
    return register, patient.where(~known)


PATIENT_REGISTER_SQL = """
WITH p AS (
  SELECT regexp_replace(ssn, '[^0-9]', '', 'g') AS ssn, nullif(trim(first_name, ' '), '') AS first_name,
    nullif(trim(last_name, ' '), '') AS last_name, nullif(trim(street, ' '), '') AS street, nullif(trim(town, ' '), '') AS town,
    nullif(split_part(trim(zip, ' '), '-', 1), '') AS z, nullif(regexp_replace(telephone, '[^0-9]', '', 'g'), '') AS telephone
  FROM patient
),
q AS (SELECT *, CASE WHEN length(z) < 5 THEN lpad(z, 5, '0') ELSE z END AS zip FROM p WHERE length(ssn) = 9),
names AS (
  SELECT ssn, list({'first_name': first_name, 'last_name': last_name} ORDER BY first_name NULLS FIRST, last_name NULLS FIRST) AS names
  FROM (SELECT DISTINCT ssn, first_name, last_name FROM q WHERE coalesce(first_name, last_name) IS NOT NULL) GROUP BY ssn
),
addresses AS (
  SELECT ssn, list({'street': street, 'town': town, 'zip': zip}
                   ORDER BY street NULLS FIRST, town NULLS FIRST, zip NULLS FIRST) AS addresses
  FROM (SELECT DISTINCT ssn, street, town, zip FROM q WHERE coalesce(street, town, zip) IS NOT NULL) GROUP BY ssn
),
telephones AS (
  SELECT ssn, list(DISTINCT telephone ORDER BY telephone) AS telephones FROM q WHERE telephone IS NOT NULL GROUP BY ssn
)
SELECT ssn, coalesce(any_value(names), []) AS names, coalesce(any_value(addresses), []) AS addresses,
  coalesce(any_value(telephones), []) AS telephones, count(*) AS record_count
FROM q LEFT JOIN names USING (ssn) LEFT JOIN addresses USING (ssn) LEFT JOIN telephones USING (ssn)
GROUP BY ssn
"""
