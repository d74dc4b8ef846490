"""Applicant-level jobs over the two application tables.

Both tables are taken together (train rows carry TARGET, test rows a null
TARGET); statistics fitted "on all applicants" use both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.normal import erfinv
from ..functions.safe import flag, ratio
from ..operators.aggregate import to_long
from ..operators.clean import numeric_columns, sentinel_to_null, string_columns
from ..operators.encode import factorize, fit_one_hot, map_values, one_hot
from ..operators.moments import column_moments
from ..operators.peers import peer_residuals, peer_stats
from ..operators.quantiles import column_medians
from ..operators.ranking import global_rank
from ..operators.rowwise import row_kurtosis, row_null_count, row_stat
from ..session import work_dir, stored
from ..sources.feature_store import FeatureStore
from ..sources.fitted import Part, fresh
from ..sources.tables import applications, read_table

EXT = ["EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
PEER_COLUMNS = ["AMT_CREDIT", "AMT_ANNUITY", "AMT_INCOME_TOTAL", "AMT_GOODS_PRICE", "EXT_SOURCE_1",
                "EXT_SOURCE_2", "EXT_SOURCE_3", "OWN_CAR_AGE", "REGION_POPULATION_RELATIVE",
                "DAYS_REGISTRATION", "CNT_CHILDREN", "CNT_FAM_MEMBERS", "DAYS_ID_PUBLISH", "DAYS_BIRTH",
                "DAYS_EMPLOYED"]

# Peer key sets of the second-generation job and the statistics taken per set.
_RECENCY_FULL = [(c, s) for c in PEER_COLUMNS for s in ("min", "mean", "max")]
RECENCY_PEERS = [
    (["NAME_EDUCATION_TYPE", "CODE_GENDER"], _RECENCY_FULL),
    (["NAME_FAMILY_STATUS", "NAME_EDUCATION_TYPE"], _RECENCY_FULL),
    (["NAME_FAMILY_STATUS", "CODE_GENDER"], _RECENCY_FULL),
    (["CODE_GENDER", "ORGANIZATION_TYPE"],
     [(c, "mean") for c in ["AMT_ANNUITY", "AMT_INCOME_TOTAL", "DAYS_REGISTRATION", "EXT_SOURCE_1"]]),
    (["CODE_GENDER", "REG_CITY_NOT_WORK_CITY"],
     [(c, "mean") for c in ["AMT_ANNUITY", "CNT_CHILDREN", "DAYS_ID_PUBLISH"]]),
    (["CODE_GENDER", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"],
     [(c, "mean") for c in ["EXT_SOURCE_1", "EXT_SOURCE_2"]]),
    (["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"],
     [(c, "mean") for c in ["AMT_CREDIT", "AMT_REQ_CREDIT_BUREAU_YEAR", "APARTMENTS_AVG", "BASEMENTAREA_AVG",
                            "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "NONLIVINGAREA_AVG", "OWN_CAR_AGE",
                            "YEARS_BUILD_AVG"]]),
    (["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"],
     [(c, "mean") for c in ["ELEVATORS_AVG", "EXT_SOURCE_1"]]),
    (["OCCUPATION_TYPE"],
     [(c, "mean") for c in ["AMT_ANNUITY", "CNT_CHILDREN", "CNT_FAM_MEMBERS", "DAYS_BIRTH", "DAYS_EMPLOYED",
                            "DAYS_ID_PUBLISH", "DAYS_REGISTRATION", "EXT_SOURCE_1", "EXT_SOURCE_2",
                            "EXT_SOURCE_3"]]),
]

_PERSONAL = ["AMT_ANNUITY", "CNT_CHILDREN", "CNT_FAM_MEMBERS", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_ID_PUBLISH",
             "DAYS_REGISTRATION", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3"]
# Peer statistics of the first-generation job (75 in all).
CLASSIC_PEERS = [
    (["CODE_GENDER", "NAME_EDUCATION_TYPE"], [("AMT_INCOME_TOTAL", "median")]),
    (["CODE_GENDER", "NAME_EDUCATION_TYPE"], [("AMT_ANNUITY", "max"), ("AMT_CREDIT", "max"), ("EXT_SOURCE_1", "mean"),
                                              ("EXT_SOURCE_2", "mean"), ("OWN_CAR_AGE", "max"),
                                              ("OWN_CAR_AGE", "sum")]),
    (["CODE_GENDER", "ORGANIZATION_TYPE"], [(c, "mean") for c in ["AMT_ANNUITY", "AMT_INCOME_TOTAL",
                                                                   "DAYS_REGISTRATION", "EXT_SOURCE_1"]]),
    (["CODE_GENDER", "REG_CITY_NOT_WORK_CITY"], [(c, "mean") for c in ["AMT_ANNUITY", "CNT_CHILDREN",
                                                                        "DAYS_ID_PUBLISH"]]),
    (["CODE_GENDER", "NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"],
     [("EXT_SOURCE_1", "mean"), ("EXT_SOURCE_2", "mean")]),
    (["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE", "REG_CITY_NOT_WORK_CITY"],
     [("ELEVATORS_AVG", "mean"), ("EXT_SOURCE_1", "mean")]),
    (["NAME_EDUCATION_TYPE", "OCCUPATION_TYPE"],
     [(c, "mean") for c in ["AMT_CREDIT", "AMT_REQ_CREDIT_BUREAU_YEAR", "APARTMENTS_AVG", "BASEMENTAREA_AVG",
                            "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "NONLIVINGAREA_AVG", "OWN_CAR_AGE",
                            "YEARS_BUILD_AVG"]]),
    (["OCCUPATION_TYPE"], [(c, "mean") for c in ["AMT_CREDIT"] + _PERSONAL[1:]]),
    (["CODE_GENDER", "OCCUPATION_TYPE"], [(c, "mean") for c in _PERSONAL]),
    (["REG_CITY_NOT_WORK_CITY", "OCCUPATION_TYPE"], [(c, "mean") for c in _PERSONAL]),
    (["NAME_INCOME_TYPE", "OCCUPATION_TYPE"],
     [(c, "mean") for c in ["AMT_ANNUITY", "DAYS_BIRTH", "DAYS_EMPLOYED", "EXT_SOURCE_1", "AMT_CREDIT",
                            "AMT_GOODS_PRICE", "AMT_INCOME_TOTAL"]]),
    (["ORGANIZATION_TYPE", "OCCUPATION_TYPE"], [(c, "mean") for c in _PERSONAL]),
]

BUILDING = ["APARTMENTS_AVG", "BASEMENTAREA_AVG", "YEARS_BUILD_AVG", "ELEVATORS_AVG", "NONLIVINGAREA_AVG"]
SCORE_AND_BUILDING = EXT + BUILDING


def classic_peer_name(col: str, keys: list[str], s: str) -> str:
    return f"{col}_BY_{'_'.join(keys)}_{s.upper()}"


# ---------------------------------------------------------------- row features

def row_feature_columns() -> list[Column]:
    """The 28 ratio, difference and external-score features (second generation).
    Expects DAYS_EMPLOYED 365243 and DAYS_LAST_PHONE_CHANGE 0 already null."""
    c = F.col
    non_child = c("CNT_FAM_MEMBERS") - c("CNT_CHILDREN")
    return [
        ratio("AMT_ANNUITY", 1 + c("AMT_INCOME_TOTAL")).alias("annuity_income_percentage"),
        ratio("OWN_CAR_AGE", "DAYS_BIRTH").alias("car_to_birth_ratio"),
        ratio("OWN_CAR_AGE", "DAYS_EMPLOYED").alias("car_to_employ_ratio"),
        ratio("CNT_CHILDREN", "CNT_FAM_MEMBERS").alias("children_ratio"),
        ratio("AMT_CREDIT", "AMT_ANNUITY").alias("credit_to_annuity_ratio"),
        ratio("AMT_CREDIT", "AMT_GOODS_PRICE").alias("credit_to_goods_ratio"),
        ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("credit_to_income_ratio"),
        ratio("DAYS_EMPLOYED", "DAYS_BIRTH").alias("days_employed_percentage"),
        ratio("AMT_INCOME_TOTAL", "AMT_CREDIT").alias("income_credit_percentage"),
        ratio("AMT_INCOME_TOTAL", 1 + c("CNT_CHILDREN")).alias("income_per_child"),
        ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("income_per_person"),
        ratio("AMT_ANNUITY", "AMT_CREDIT").alias("payment_rate"),
        ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH").alias("phone_to_birth_ratio"),
        ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED").alias("phone_to_employ_ratio"),
        (c("EXT_SOURCE_1") * 2 + c("EXT_SOURCE_2") * 3 + c("EXT_SOURCE_3") * 4).alias("external_sources_weighted"),
        non_child.cast("double").alias("cnt_non_child"),
        ratio("CNT_CHILDREN", non_child).alias("child_to_non_child_ratio"),
        ratio("AMT_INCOME_TOTAL", non_child).alias("income_per_non_child"),
        ratio("AMT_CREDIT", "CNT_FAM_MEMBERS").alias("credit_per_person"),
        ratio("AMT_CREDIT", 1 + c("CNT_CHILDREN")).alias("credit_per_child"),
        ratio("AMT_CREDIT", non_child).alias("credit_per_non_child"),
        row_stat(EXT, "min").alias("external_sources_min"),
        row_stat(EXT, "max").alias("external_sources_max"),
        row_stat(EXT, "sum").alias("external_sources_sum"),
        row_stat(EXT, "mean").alias("external_sources_mean"),
        row_stat(EXT, "median").alias("external_sources_nanmedian"),
        flag(c("DAYS_EMPLOYED") < -2000).alias("long_employment"),
        flag(c("DAYS_BIRTH") < -14000).alias("retirement_age"),
    ]


def application_row_features(spark: SparkSession, source_dir: str) -> DataFrame:
    apps = sentinel_to_null(applications(spark, source_dir),
                            {"DAYS_EMPLOYED": [365243], "DAYS_LAST_PHONE_CHANGE": [0]})
    return apps.select("SK_ID_CURR", *row_feature_columns())


# ------------------------------------------------------------------ life stage

def life_stage(apps: DataFrame) -> DataFrame:
    """Age bands, employment-tenure and life-stage ownership flags."""
    age = F.col("DAYS_BIRTH") / F.lit(-365.0)
    years_emp = F.when(F.col("DAYS_EMPLOYED") != 365243, F.col("DAYS_EMPLOYED")) / F.lit(-365.0)
    base = apps.where(~F.col("CODE_GENDER").eqNullSafe("XNA")).select(
        "SK_ID_CURR", age.alias("age"), years_emp.alias("YEARS_EMPLOYED"), "FLAG_OWN_CAR", "FLAG_OWN_REALTY")
    a, ye = F.col("age"), F.col("YEARS_EMPLOYED")
    bands = [(lo, lo + 5) for lo in range(20, 50, 5)]
    car_y, house_y = F.col("FLAG_OWN_CAR") == "Y", F.col("FLAG_OWN_REALTY") == "Y"
    car_n, house_n = F.col("FLAG_OWN_CAR") == "N", F.col("FLAG_OWN_REALTY") == "N"
    return base.select(
        "SK_ID_CURR", "age",
        *[((a > lo) & (a <= hi)).cast("double").alias(f"is_age_betwee_{lo}_and_{hi}") for lo, hi in bands],
        (a >= 50).cast("double").alias("is_age_above_50"),
        "YEARS_EMPLOYED",
        flag(ye <= 0.5).alias("maybe_they_have_no_job_before_half_year"),
        flag((ye >= 0.5) & (ye <= 1)).alias("maybe_they_have_no_job_before_1_or_half_year"),
        flag(ye > 1).alias("they_must_do_other_thing_to_survive"),
        flag((a < 22) & car_y).alias("fresh_have_car"),
        flag((a < 22) & house_y).alias("fresh_have_house"),
        flag((a < 22) & car_y & house_y).alias("fresh_have_house_and_car"),
        flag((a > 50) & car_n).alias("old_no_car"),
        flag((a > 50) & house_n).alias("old_no_house"),
        flag((a > 50) & car_n & house_n).alias("old_no_house_and_car"),
    )


def feature_store(spark: SparkSession) -> FeatureStore:
    return FeatureStore(spark, work_dir(spark, "feature_store"))


def life_stage_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Life-stage flags, saved as the feature set ``life_stage`` and read back."""
    path = feature_store(spark).save("life_stage", life_stage(applications(spark, source_dir)))
    return spark.read.parquet(path)


# ------------------------------------------------------------- peer residuals

def education_gender_residuals(apps: DataFrame, part: Part = fresh) -> DataFrame:
    """Each applicant against its (education, gender) peers."""
    apps = sentinel_to_null(apps,
                            {"CODE_GENDER": ["XNA"], "DAYS_EMPLOYED": [365243], "DAYS_LAST_PHONE_CHANGE": [0]})
    spec = [(["NAME_EDUCATION_TYPE", "CODE_GENDER"], _RECENCY_FULL)]
    cols = ["SK_ID_CURR", "NAME_EDUCATION_TYPE", "CODE_GENDER", *PEER_COLUMNS]
    wide = peer_residuals(apps.select(*cols), spec, part=part)
    return wide.select("SK_ID_CURR", *[c for c in wide.columns if c not in cols])


def peer_group_residuals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each applicant against its (education, gender) peers, long form."""
    return to_long(education_gender_residuals(applications(spark, source_dir)), ["SK_ID_CURR"])


# --------------------------------------------------------------- generations

RECENCY_SENTINELS = {"CODE_GENDER": ["XNA"], "DAYS_LAST_PHONE_CHANGE": [0], "DAYS_EMPLOYED": [365243],
                     "NAME_FAMILY_STATUS": ["Unknown"], "ORGANIZATION_TYPE": ["XNA"]}


def recency_application(apps: DataFrame, part: Part = fresh) -> DataFrame:
    """Second-generation applicant block: cleaning, the 28 row features and
    332 peer residuals over nine key sets (peer statistics not kept)."""
    clean = sentinel_to_null(apps, RECENCY_SENTINELS)
    with_rows = clean.select("*", *row_feature_columns())
    return peer_residuals(with_rows, RECENCY_PEERS, part=part)


def application_features_recency(spark: SparkSession, source_dir: str) -> DataFrame:
    return recency_application(applications(spark, source_dir))


def classic_application(apps: DataFrame, nan_as_category: bool = False, part: Part = fresh) -> DataFrame:
    """First-generation applicant block: cleaning, ratios, flag statistics,
    score deviations, 75 peer statistics, binary codes and one-hot columns."""
    spark = apps.sparkSession
    c = F.col
    clean = sentinel_to_null(apps, {"CODE_GENDER": ["XNA"], "DAYS_LAST_PHONE_CHANGE": [0],
                                    "DAYS_EMPLOYED": [365243]})
    docs = [x for x in clean.columns if x.startswith("FLAG_DOCUMENT_")]
    live = [x for x in numeric_columns(clean) if x.startswith("FLAG_") and not x.startswith("FLAG_DOCUMENT_")]
    ext_mean = row_stat(EXT, "mean")
    non_child = c("CNT_FAM_MEMBERS") - c("CNT_CHILDREN")
    feats = clean.select(
        "*",
        ratio("AMT_CREDIT", "AMT_ANNUITY").alias("NUM_INSTALMENTS"),
        (c("AMT_CREDIT") - c("AMT_GOODS_PRICE")).alias("DIFF_CREDIT_AND_GOODS_RATIO"),
        row_kurtosis(docs).alias("NEW_DOC_IND_KURT"),
        row_stat(live, "sum").alias("NEW_LIVE_IND_SUM"),
        row_kurtosis(live).alias("NEW_LIVE_IND_KURT"),
        ratio("AMT_INCOME_TOTAL", 1 + c("CNT_CHILDREN")).alias("NEW_INC_PER_CHLD"),
        ratio("DAYS_EMPLOYED", "DAYS_BIRTH").alias("NEW_EMPLOY_TO_BIRTH_RATIO"),
        ratio("AMT_ANNUITY", 1 + c("AMT_INCOME_TOTAL")).alias("NEW_ANNUITY_TO_INCOME_RATIO"),
        (c("EXT_SOURCE_1") * c("EXT_SOURCE_2") * c("EXT_SOURCE_3")).alias("NEW_SOURCES_PROD"),
        ext_mean.alias("NEW_EXT_SOURCES_MEAN"),
        ratio("AMT_INCOME_TOTAL", "AMT_GOODS_PRICE").alias("INCOME_TO_GOODS_PRICE_RATIO"),
        (c("AMT_INCOME_TOTAL") - c("AMT_GOODS_PRICE")).alias("DIFF_INCOME_AND_GOODS_PRICE"),
        ratio("AMT_CREDIT", "AMT_INCOME_TOTAL").alias("NEW_CREDIT_TO_INCOME_RATIO"),
        ratio("OWN_CAR_AGE", "DAYS_BIRTH").alias("car_to_birth_ratio"),
        ratio("OWN_CAR_AGE", "DAYS_EMPLOYED").alias("car_to_employ_ratio"),
        ratio("CNT_CHILDREN", "CNT_FAM_MEMBERS").alias("children_ratio"),
        ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("income_per_person"),
        ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_BIRTH").alias("phone_to_birth_ratio"),
        ratio("DAYS_LAST_PHONE_CHANGE", "DAYS_EMPLOYED").alias("phone_to_employ_ratio"),
        non_child.cast("double").alias("cnt_non_child"),
        ratio("CNT_CHILDREN", non_child).alias("child_to_non_child_ratio"),
        ratio("AMT_INCOME_TOTAL", non_child).alias("income_per_non_child"),
        ratio("AMT_CREDIT", "CNT_FAM_MEMBERS").alias("credit_per_person"),
        ratio("AMT_CREDIT", 1 + c("CNT_CHILDREN")).alias("credit_per_child"),
        ratio("AMT_CREDIT", non_child).alias("credit_per_non_child"),
        *[F.pow(c(e) - ext_mean, 2).alias(f"{e}_VAR") for e in EXT],
        (c("OBS_30_CNT_SOCIAL_CIRCLE") + c("DEF_30_CNT_SOCIAL_CIRCLE") + 2 * c("OBS_60_CNT_SOCIAL_CIRCLE")
         + 2 * c("DEF_60_CNT_SOCIAL_CIRCLE")).alias("SOCIAL_PRED"),
    )
    feats = feats.transform(stored)
    # squared deviations: missing cells take that column's median
    medians = part("score_medians", lambda: spark.createDataFrame(
        list(column_medians(feats, [f"{e}_VAR" for e in EXT]).items()), "column_name string, median double"))
    feats = feats.withColumns({r["column_name"]: F.coalesce(c(r["column_name"]), F.lit(r["median"]))
                               for r in medians.collect() if r["median"] is not None})
    # organisation median income, attached by organisation type (a broadcast
    # of one row per organisation, no join on the applicant key)
    feats = peer_stats(feats, [(["ORGANIZATION_TYPE"], [("AMT_INCOME_TOTAL", "median")])],
                       name=lambda col, keys, s: "NEW_INC_BY_ORG", part=part, part_name="organisations")
    feats = peer_stats(feats, CLASSIC_PEERS, name=classic_peer_name, part=part).transform(stored)
    feats = factorize(feats, ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"], order="SK_ID_CURR", part=part)
    cats = string_columns(feats)
    encoded, _ = one_hot(feats, fit_one_hot(feats, cats, part=part), null_indicator=nan_as_category)
    return encoded


def application_features_classic(spark: SparkSession, source_dir: str) -> DataFrame:
    return classic_application(applications(spark, source_dir))


# --------------------------------------------------------- small transforms

def auto_log(df: DataFrame, key: str = "SK_ID_CURR", exclude: tuple[str, ...] = ("SK_ID_CURR", "TARGET"),
             threshold: float = 100.0) -> tuple[DataFrame, list[str]]:
    """Fit and apply the automatic log: numeric columns with min > 0 and
    max > ``threshold`` become ``log_<c>`` = ln(1 + c).  Returns the frame
    with the replaced columns and the chosen source names."""
    cols = numeric_columns(df, exclude)
    chosen = [c for c, m in column_moments(df, cols).items() if m.low is not None and m.low > 0 and m.high > threshold]
    out = df.select(*[F.log1p(F.col(c).cast("double")).alias(f"log_{c}") if c in chosen else F.col(c)
                      for c in df.columns])
    return out, chosen


def auto_log_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    apps = applications(spark, source_dir)
    logged, chosen = auto_log(apps)
    names = [f"log_{c}" for c in chosen]
    return to_long(logged.select("SK_ID_CURR", *names), ["SK_ID_CURR"], names, "column_name", "value")


def rank_gauss(df: DataFrame, col: str, key: str, out: str = "rank_gauss") -> DataFrame:
    """erfinv((2r - N + 1) / N) for 0-based rank r (ties by key), centred on
    its mean; nulls stay null."""
    present = df.select(key, col).where(F.col(col).isNotNull())
    ranked = global_rank(present, [F.col(col).asc(), F.col(key).asc()])
    n = ranked.count()
    raw = ranked.select(key, erfinv((2 * F.col("_rank") - n + 1) / F.lit(float(n))).alias("_raw"))
    mean = raw.agg(F.avg("_raw")).first()[0]
    scored = raw.select(key, (F.col("_raw") - F.lit(mean)).alias(out))
    return df.join(scored, key, "left")


def rank_gauss_transform(spark: SparkSession, source_dir: str) -> DataFrame:
    apps = applications(spark, source_dir).select("SK_ID_CURR", "AMT_INCOME_TOTAL")
    return rank_gauss(apps, "AMT_INCOME_TOTAL", "SK_ID_CURR").select("SK_ID_CURR", "rank_gauss")


def external_score_transforms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Logit, mean- and median-centred external scores, a centred ratio and a
    halving decay of the yearly bureau enquiries."""
    apps = applications(spark, source_dir)
    means = apps.agg(*[F.avg(e).alias(e) for e in EXT]).first()
    meds = column_medians(apps, EXT)
    cols = [F.col("SK_ID_CURR")]
    for e in EXT:
        p = F.col(e)
        cols += [F.when((p > 0) & (p < 1), F.log(p / (1 - p))).alias(f"{e}_logit"),
                 (p - F.lit(means[e])).alias(f"{e}_mean_centred"),
                 (p - F.lit(meds[e])).alias(f"{e}_median_centred")]
    out = apps.select(*cols, "AMT_REQ_CREDIT_BUREAU_YEAR")
    return out.select(
        *[c for c in out.columns if c != "AMT_REQ_CREDIT_BUREAU_YEAR"],
        ratio("EXT_SOURCE_1_mean_centred", "EXT_SOURCE_2_mean_centred").alias("centred_ratio_1_2"),
        (F.lit(100.0) / F.pow(F.lit(2.0), F.col("AMT_REQ_CREDIT_BUREAU_YEAR"))).alias("decay_REQ"))


# Hand-written ordinal scores of education levels used by early model versions.
EDUCATION_SCORES = {"Academic degree": 4, "Higher education": 3, "Incomplete higher": 2.5,
                    "Secondary / secondary special": 2, "Lower secondary": 1}


def education_score_map(spark: SparkSession, source_dir: str) -> DataFrame:
    apps = applications(spark, source_dir)
    return apps.select("SK_ID_CURR", map_values("NAME_EDUCATION_TYPE", EDUCATION_SCORES).alias("education_score"))


def factorize_binary_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    cols = ["CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY"]
    apps = applications(spark, source_dir).select("SK_ID_CURR", *cols)
    return factorize(apps, cols, order="SK_ID_CURR").select("SK_ID_CURR", *cols)


def complete_score_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    train = read_table(spark, source_dir, "application_train")
    return train.where(F.col("EXT_SOURCE_1").isNotNull() & F.col("EXT_SOURCE_2").isNotNull()
                       & F.col("EXT_SOURCE_3").isNotNull()).select("SK_ID_CURR", "TARGET", *EXT)


def row_null_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing cells per applicant over every column but the key and label."""
    train = read_table(spark, source_dir, "application_train")
    test = read_table(spark, source_dir, "application_test")
    feats = [c for c in train.columns if c not in ("SK_ID_CURR", "TARGET")]
    both = train.select("SK_ID_CURR", *feats).unionByName(test.select("SK_ID_CURR", *feats))
    return both.select("SK_ID_CURR", row_null_count(feats).cast("int").alias("n_null"))
