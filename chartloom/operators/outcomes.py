"""Mortality and length-of-stay labels for admission texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartloom.functions.stays import stay_class, stay_days
from chartloom.functions.text import scrub_label_leaks

MORTALITY_LABELS = ("0", "1")
STAY_LABELS = ("0", "1", "2", "3")


def survivor_stays(admissions: DataFrame) -> DataFrame:
    """Compute the length of stay and its class for survivors with both admission and discharge times.

    In-hospital deaths are excluded because they truncate the stay.
    """
    days = stay_days(F.col("admittime"), F.col("dischtime"))
    survivors_df = admissions.filter(F.col("hospital_expire_flag") == 0)
    valid_df = survivors_df.filter(F.isnotnull("admittime") & F.isnotnull("dischtime"))
    return valid_df.select(
        "hadm_id", days.alias("stay_days"), stay_class(days).alias("los_label")
    )


def label_mortality(texts: DataFrame, admissions: DataFrame) -> DataFrame:
    """Add ``hospital_expire_flag`` where it is known, and scrub phrases that give a death away from every text."""
    flags_df = admissions.filter(F.isnotnull("hospital_expire_flag")).select(
        "hadm_id", "hospital_expire_flag"
    )
    return texts.join(flags_df, "hadm_id").withColumn(
        "text", scrub_label_leaks(F.col("text"))
    )


def label_stay(texts: DataFrame, admissions: DataFrame) -> DataFrame:
    """Add ``los_label``, the length-of-stay class, keeping survivors only."""
    return texts.join(survivor_stays(admissions).drop("stay_days"), "hadm_id")
