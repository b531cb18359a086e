"""Patient entities from registration versions (``person_versions``).

A patient is (groupid, client_ds_id, pat_id).  Its versions are ordered
newest first (update time, NULLs last, then file id).  Field survivorship
is one ``groupBy`` per table with ``max_by`` over that order, so each job
shuffles the versions once, with map-side partial aggregation.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harmonia.functions import text as T
from harmonia.functions.hashing import composite_hash, sha256_hex
from harmonia.operators.conform import conform
from harmonia.operators.links import master_ids
from harmonia.operators.versions import latest_record, newest_first, newest_non_null, survive_fields
from harmonia.operators.vocab import code_set, map_codes
from harmonia.session import read_marker, resumable_dir, write_marker
from harmonia.sources.delivery import writes_table
from harmonia.sources.tables import Staging, locate_table

PATIENT_KEY = ["groupid", "client_ds_id", "pat_id"]

PATIENT_COLUMNS = [
    ("groupid", "string"),
    ("client_ds_id", "int"),
    ("patientid", "string"),
    ("dateofbirth", "date"),
    ("dateofdeath", "date"),
    ("medicalrecordnumber", "string"),
    ("inactive_flag", "string"),
]

# Birth dates outside this window, and the 1900-01-01 placeholder, are not believed.
EARLIEST_BIRTH = "1860-01-01"
LATEST_BIRTH = "2024-12-31"
PLACEHOLDER_BIRTH = "1900-01-01"


def newest(update: str = "updt_dt_tm", fileid: str = "fileid") -> Column:
    """Sort key whose maximum is the newest version (NULL update times rank last)."""
    return F.struct(F.col(update), F.col(fileid))


def valid_birth_date(ts: Column) -> Column:
    d = F.to_date(ts)
    return F.when(
        (d != F.lit(PLACEHOLDER_BIRTH).cast("date"))
        & (d >= F.lit(EARLIEST_BIRTH).cast("date"))
        & (d <= F.lit(LATEST_BIRTH).cast("date")),
        d,
    )


def is_test_record() -> Column:
    last = F.lower(F.trim(F.col("name_last")))
    first = F.lower(F.trim(F.col("name_first")))
    return F.coalesce((
        last.startswith("zz")
        | ((first == "test") & (last == "patient"))
        | (F.upper(F.trim(F.col("test_yn"))) == "Y")
    ), F.lit(False))


def real_patient_versions(versions: DataFrame) -> DataFrame:
    """Versions of patients none of whose versions is a test record."""
    tests = versions.where(is_test_record()).select(*PATIENT_KEY).distinct()
    return versions.join(tests, PATIENT_KEY, "left_anti")


def patient_rollup(versions: DataFrame, current_fields: dict[str, Column] | None = None) -> DataFrame:
    """The canonical patient row per patient, test patients removed.

    ``current_fields`` adds columns taken from the newest version as is
    (NULL or not), for jobs that need the current registration beside the
    surviving fields.
    """
    order = newest()
    current_fields = dict(current_fields or {})
    current = F.struct(F.col("active_ind").alias("active_ind"), *[v.alias(k) for k, v in current_fields.items()])
    rolled = versions.groupBy(*PATIENT_KEY).agg(
        F.max(is_test_record().cast("int")).alias("_test"),
        newest_non_null(valid_birth_date(F.col("birth_dt_tm")), order).alias("dateofbirth"),
        newest_non_null(F.to_date("deceased_dt_tm"), order).alias("dateofdeath"),
        newest_non_null(F.trim("pat_mrn_id"), order).alias("medicalrecordnumber"),
        F.max_by(current, F.struct(order.alias("o"), current.alias("v"))).alias("_current"),
    )
    out = rolled.where(F.col("_test") == 0).select(
        "groupid",
        "client_ds_id",
        F.col("pat_id").alias("patientid"),
        "dateofbirth",
        "dateofdeath",
        "medicalrecordnumber",
        F.when(F.col("_current.active_ind") == 0, F.lit("Y")).otherwise(F.lit("N")).alias("inactive_flag"),
        *[F.col(f"_current.{k}").alias(k) for k in current_fields],
    )
    return out


def patients(versions: DataFrame) -> DataFrame:
    return conform(patient_rollup(versions), PATIENT_COLUMNS)


DETAIL_ATTRIBUTES = {
    "sex_cd": "GENDER",
    "race_cd": "RACE",
    "ethnic_cd": "ETHNICITY",
    "language_cd": "LANGUAGE",
    "marital_cd": "MARITAL",
}


def patient_details(versions: DataFrame) -> DataFrame:
    """Every distinct demographic value a patient had, with the latest time it was recorded."""
    pairs = F.array(
        *[F.struct(F.lit(label).alias("t"), T.trim_upper(F.col(src)).alias("v")) for src, label in DETAIL_ATTRIBUTES.items()]
    )
    long = versions.select(*PATIENT_KEY, "updt_dt_tm", F.inline(pairs)).where(F.col("v").isNotNull() & (F.col("v") != ""))
    return long.groupBy(*PATIENT_KEY, "t", "v").agg(F.max("updt_dt_tm").alias("patdetail_timestamp")).select(
        "groupid",
        "client_ds_id",
        F.col("pat_id").alias("patientid"),
        F.col("t").alias("patientdetailtype"),
        F.col("v").alias("localvalue"),
        "patdetail_timestamp",
    )


def patient_identifiers(versions: DataFrame) -> DataFrame:
    """Typed identifiers (SSN, MRN) from the newest version holding a valid value."""
    mrn = F.trim(F.col("pat_mrn_id"))
    ids = F.array(
        F.struct(F.lit("SSN").alias("idtype"), T.clean_ssn(F.col("ssn")).alias("idvalue")),
        F.struct(F.lit("MRN").alias("idtype"), F.when(mrn != "", mrn).alias("idvalue")),
    )
    long = versions.select(*PATIENT_KEY, "updt_dt_tm", "fileid", F.inline(ids)).where(F.col("idvalue").isNotNull())
    out = long.groupBy(*PATIENT_KEY, "idtype").agg(newest_non_null(F.col("idvalue"), newest()).alias("idvalue"))
    return out.select("groupid", "client_ds_id", F.col("pat_id").alias("patientid"), "idtype", "idvalue")


def has_text(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def patient_addresses(versions: DataFrame) -> DataFrame:
    """Current address per patient: newest version with a valid ZIP and another address part."""
    ok = T.valid_zip(F.col("zip")) & (has_text(F.col("add_line_1")) | has_text(F.col("city")) | has_text(F.col("state")))
    # Versions tied on time and file resolve to the largest address, so the choice is repeatable.
    tie = newest_first(F.trim("add_line_1"), F.trim("city"), T.trim_upper(F.col("state")), F.trim("zip"))
    best = latest_record(versions.where(ok), PATIENT_KEY, newest_first("updt_dt_tm", "fileid") + tie)
    return best.select(
        "groupid",
        "client_ds_id",
        F.col("pat_id").alias("patientid"),
        F.col("updt_dt_tm").alias("address_date"),
        F.trim("add_line_1").alias("address_line1"),
        F.trim("city").alias("city"),
        T.trim_upper(F.col("state")).alias("state"),
        T.zip5(F.col("zip")).alias("zipcode"),
    )


def patient_contacts(versions: DataFrame) -> DataFrame:
    """Latest well-formed home phone and email per patient."""
    out = survive_fields(
        versions,
        PATIENT_KEY,
        newest(),
        {
            "homephone": T.phone_from_parts(F.col("home_ph_area"), F.col("home_ph_exch"), F.col("home_ph_num")),
            "personalemail": T.clean_email(F.col("email")),
        },
    )
    return out.where(F.col("homephone").isNotNull() | F.col("personalemail").isNotNull()).select(
        "groupid", "client_ds_id", F.col("pat_id").alias("patientid"), "homephone", "personalemail"
    )


def identifier_hashes(versions: DataFrame, salt: str) -> DataFrame:
    """Hashes of each local patient id: alone, with its tenant and feed, and salted."""
    ids = versions.select(*PATIENT_KEY).distinct()
    return ids.select(
        "groupid",
        "client_ds_id",
        sha256_hex(F.col("pat_id")).alias("id_hash"),
        composite_hash([F.col("groupid"), F.col("client_ds_id"), F.col("pat_id")]).alias("key_hash"),
        sha256_hex(F.col("pat_id"), salt=salt).alias("salted_hash"),
    )


def generalized_birth_year(dob: Column, as_of_year: int) -> Column:
    """Birth year for release: 9999 unknown, 0 implausible, capped at 90 years of age."""
    y = F.year(dob)
    return (
        F.when(dob.isNull(), F.lit(9999))
        .when((dob < F.lit(EARLIEST_BIRTH).cast("date")) | (y > as_of_year), F.lit(0))
        .when(F.lit(as_of_year) - y > 89, F.lit(as_of_year - 90))
        .otherwise(y)
        .cast("int")
    )


def generalized_gender(c: Column) -> Column:
    g = T.trim_upper(c)
    return F.when(g.startswith("M"), F.lit("M")).when(g.startswith("F"), F.lit("F")).otherwise(F.lit("U"))


def generalized_demographics(versions: DataFrame, concepts: DataFrame, as_of_year: int = 2024) -> DataFrame:
    """Release-safe demographics per real patient: birth year, ZIP3, gender letter, state."""
    rows = patient_rollup(versions, {"sex_cd": F.col("sex_cd"), "zip": F.col("zip"), "state": F.col("state")})
    states = code_set(concepts, "STATE").select(F.col("local_code").alias("_state")).distinct().withColumn("_known", F.lit(True))
    st = T.trim_upper(F.col("state"))
    out = rows.withColumn("_state", st).join(states, ["_state"], "left")
    zip_text = F.trim(F.col("zip"))
    return out.select(
        "groupid",
        "client_ds_id",
        "patientid",
        generalized_birth_year(F.col("dateofbirth"), as_of_year).alias("birth_year"),
        F.when(T.valid_zip(F.col("zip")), F.substring(zip_text, 1, 3)).otherwise(F.lit("000")).alias("zip3"),
        generalized_gender(F.col("sex_cd")).alias("gender"),
        F.when(F.col("_known"), F.col("_state")).otherwise(F.lit("UN")).alias("state"),
    )


def person_summary(versions: DataFrame, xwalk: DataFrame) -> DataFrame:
    """One row per master person (hgpid) across every linked local record."""
    links = xwalk.select("groupid", "client_ds_id", F.col("patientid").alias("pat_id"), "hgpid").distinct()
    rows = versions.join(links, PATIENT_KEY)
    return rows.groupBy("hgpid").agg(
        F.min(valid_birth_date(F.col("birth_dt_tm"))).alias("birth_date"),
        F.max(F.to_date("deceased_dt_tm")).alias("death_date"),
        F.max(T.trim_upper(F.col("sex_cd"))).alias("sex"),
        F.max(T.trim_upper(F.col("race_cd"))).alias("race"),
        F.max(T.trim_upper(F.col("ethnic_cd"))).alias("ethnicity"),
        F.max(T.trim_upper(F.col("language_cd"))).alias("language"),
        F.max(F.substring(F.trim(F.col("zip")), 1, 5)).alias("zip5"),
        F.count_distinct("groupid", "client_ds_id", "pat_id").alias("source_count"),
    )


MART_CODES = {
    "gender_cui": ("sex_cd", "GENDER"),
    "race_cui": ("race_cd", "RACE"),
    "ethnicity_cui": ("ethnic_cd", "ETHNICITY"),
    "language_cui": ("language_cd", "LANGUAGE"),
    "marital_cui": ("marital_cd", "MARITAL"),
}


def patient_mart(versions: DataFrame, xwalk: DataFrame, concepts: DataFrame) -> DataFrame:
    """One wide row per master patient with mapped demographic concepts."""
    real = real_patient_versions(versions)
    linked = master_ids(real.withColumnRenamed("pat_id", "patientid"), xwalk)
    order = newest()
    fields = {
        "dateofbirth": valid_birth_date(F.col("birth_dt_tm")),
        "dateofdeath": F.to_date("deceased_dt_tm"),
        **{src: F.col(src) for src, _ in MART_CODES.values()},
    }
    rolled = linked.groupBy("groupid", "grp_mpi").agg(
        *[newest_non_null(e, order).alias(k) for k, e in fields.items()]
    ).where(F.col("dateofbirth").isNotNull())
    mapped = map_codes(rolled, concepts, MART_CODES)
    return mapped.select("groupid", "grp_mpi", "dateofbirth", "dateofdeath", *MART_CODES.keys())


# Incremental upsert ----------------------------------------------------------------

def _pointer(table_dir: str) -> str:
    return f"{table_dir.rstrip('/')}/_current"


def store_patients(spark: SparkSession, table_dir: str, df: DataFrame, version: str) -> DataFrame:
    """Write a full table version and make it current only once it is complete."""
    target = f"{table_dir.rstrip('/')}/{version}"
    df.write.mode("overwrite").parquet(target)
    write_marker(spark, _pointer(table_dir), version)
    return spark.read.parquet(target)


def merge_patient_delivery(spark: SparkSession, table_dir: str, all_versions: DataFrame, delivery: DataFrame) -> DataFrame:
    """Upsert the patients touched by ``delivery`` into the stored patient table.

    Touched patients are rebuilt from all their versions; a patient that is
    now a test record disappears; untouched rows are copied.  The new table
    is written as a new version folder and becomes current with an atomic
    pointer swap, so a stop part way leaves the previous version current and
    a rerun produces the same table.
    """
    current = read_marker(spark, _pointer(table_dir))
    if current is None:
        raise FileNotFoundError(f"no stored patient table under {table_dir}")
    stored = spark.read.parquet(f"{table_dir.rstrip('/')}/{current}")
    touched = delivery.select(*PATIENT_KEY).distinct()
    rebuilt = patients(all_versions.join(touched, PATIENT_KEY, "left_semi"))
    touched_ids = touched.withColumnRenamed("pat_id", "patientid")
    kept = stored.join(touched_ids, ["groupid", "client_ds_id", "patientid"], "left_anti")
    merged = conform(kept.unionByName(rebuilt), PATIENT_COLUMNS)
    number = int(current.split("-")[-1]) + 1
    return store_patients(spark, table_dir, merged, f"v-{number:06d}")


def patient_increment_merge(spark: SparkSession, root: str, split_fileid: int = 100300, table_dir: str | None = None) -> DataFrame:
    """Store the patient table of the base load, then upsert the later delivery into it."""
    s = Staging(spark, root)
    versions = s.person_versions
    base = versions.where(F.col("fileid") < split_fileid)
    delivery = versions.where(F.col("fileid") >= split_fileid)
    table_dir = table_dir or resumable_dir(spark, "patient-store", locate_table(root, "person_versions"), str(split_fileid))
    if read_marker(spark, _pointer(table_dir)) is None:
        store_patients(spark, table_dir, patients(base), "v-000000")
    return merge_patient_delivery(spark, table_dir, versions, delivery)


# Jobs over a staging root --------------------------------------------------------


@writes_table
def patient_table(spark: SparkSession, root: str) -> DataFrame:
    return patients(Staging(spark, root).person_versions)


@writes_table
def patient_detail_table(spark: SparkSession, root: str) -> DataFrame:
    return patient_details(Staging(spark, root).person_versions)


@writes_table
def patient_identifier_table(spark: SparkSession, root: str) -> DataFrame:
    return patient_identifiers(Staging(spark, root).person_versions)


@writes_table
def patient_address_table(spark: SparkSession, root: str) -> DataFrame:
    return patient_addresses(Staging(spark, root).person_versions)


@writes_table
def patient_contact_table(spark: SparkSession, root: str) -> DataFrame:
    return patient_contacts(Staging(spark, root).person_versions)


def hashed_patient_ids(spark: SparkSession, root: str, salt: str = "k3y-2027") -> DataFrame:
    return identifier_hashes(Staging(spark, root).person_versions, salt)


def release_demographics(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return generalized_demographics(s.person_versions, s.concept_map)


def master_person_summary(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return person_summary(s.person_versions, s.patient_xwalk)


@writes_table
def patient_mart_table(spark: SparkSession, root: str) -> DataFrame:
    s = Staging(spark, root)
    return patient_mart(s.person_versions, s.patient_xwalk, s.concept_map)
